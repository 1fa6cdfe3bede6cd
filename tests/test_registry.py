"""Plant registry and readings repaired on hand-made rows, and forecasts from hand-made histories."""

from __future__ import annotations

import datetime

from gridlake import schemas
from gridlake.operators.forecast import forecast_plants
from gridlake.operators.registry import conform_plants
from gridlake.plans.corrections import current_readings
from tests.fixtures import bronze


def test_towns_are_repaired_only_where_one_fits(spark):
    towns = spark.createDataFrame(
        [
            ("Maria", "SP", "Sudeste", "Sudeste", 1),
            ("MARIA", "SP", "Sul", "Sul", 2),
            ("Açaí", "PA", "Norte", "Norte", None),
            ("Açaí", "PA", "Norte", "Norte", None),
        ],
        schemas.TOWNS_SCHEMA,
    )
    plant = lambda i, town, state, source="Solar", fuel=None: (i, "U", source, fuel, 1.0, town, state, 2000)
    plants = spark.createDataFrame(
        [
            plant(1, " acai ", "pa", " TERMELETRICA", "gas natural"),
            plant(2, "Maria", "SP"),
            plant(3, "maria", "SP", "Eólica"),
            plant(4, None, "PA", None),
        ],
        schemas.PLANTS_SCHEMA,
    )
    repaired = conform_plants(plants, towns)
    rows = {r.id_usina: r for r in repaired.collect()}
    assert (rows[1].fonte, rows[1].combustivel, rows[1].municipio, rows[1].uf) == (
        "Termelétrica",
        "Gás Natural",
        "Açaí",
        "PA",
    )
    assert rows[1].submercado_sin == "Norte" and rows[1].corrigido
    assert rows[2].regiao == "Sudeste" and not rows[2].corrigido
    assert rows[3].municipio == "maria" and rows[3].regiao is None and not rows[3].corrigido
    assert rows[4].municipio is None and rows[4].regiao is None and not rows[4].corrigido
    again = {r.id_usina: r for r in conform_plants(repaired, towns).collect()}
    assert not any(r.corrigido for r in again.values())
    assert all(again[i][:-1] == rows[i][:-1] for i in rows)


def test_forecast_uses_only_the_past(spark):
    """Energy equals the hour of the day, but for the horizon and one earlier outage."""
    start = datetime.datetime(2025, 6, 1)
    arrival = datetime.datetime(2025, 7, 1)

    def reading(hour, plant):
        energy = 1000.0 if hour >= 24 * 7 else 0.0 if hour == 30 else float(hour % 24)
        time = str(start + datetime.timedelta(hours=hour))
        return (plant * 1000 + hour, plant, plant, time, energy, 0.0, 1.0, 30.0, "a.csv", arrival)

    hours = [reading(h, 1) for h in range(24 * 10)] + [reading(24 * 9, 2), reading(0, 77)]
    fact = spark.createDataFrame(hours, schemas.FACT_SCHEMA)
    rows = forecast_plants(current_readings(fact), bronze(spark).plants).collect()
    assert len(rows) == 72 and {r.id_usina for r in rows} == {1}
    assert all(r.geracao_real_mwh == 1000.0 and r.geracao_prevista_mwh == r.data_hora.hour for r in rows)


def test_forecast_beats_repeating_the_last_days(spark):
    import os

    from gridlake import jobs

    rows = jobs.forecast_plant_generation(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    measured = {(r.id_usina, r.data_hora): r.geracao_real_mwh for r in rows}
    first = min(r.data_hora for r in rows)
    assert len({r.data_hora for r in rows}) == 72 and all(r.geracao_prevista_mwh >= 0 for r in rows)
    day = datetime.timedelta(hours=24)
    pairs = [
        (abs(r.geracao_real_mwh - r.geracao_prevista_mwh), abs(r.geracao_real_mwh - measured[r.id_usina, r.data_hora - day]))
        for r in rows
        if r.data_hora - day >= first and None not in (r.geracao_real_mwh, measured[r.id_usina, r.data_hora - day])
    ]
    assert sum(own for own, _ in pairs) < 0.9 * sum(repeated for _, repeated in pairs)


def test_forecast_of_no_readings_is_empty(spark):
    empty = spark.createDataFrame([], schemas.FACT_SCHEMA)
    assert forecast_plants(current_readings(empty), bronze(spark).plants).count() == 0
