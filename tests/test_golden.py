"""Silver, gold and dashboard results on the hand-checkable fixture."""

from __future__ import annotations

import pytest

from gridlake.operators import dashboard, gold, silver
from tests.fixtures import bronze


@pytest.fixture(scope="module")
def b(spark):
    return bronze(spark)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def test_silver_readings_keep_valid_rows(b):
    s = silver.silver_readings(b.fact)
    assert sorted(r.id_leitura for r in s.collect()) == [1, 2, 3, 4, 5, 6, 7]
    shifts = {r.id_leitura: r.turno for r in s.collect()}
    assert shifts == {1: "Madrugada", 2: "Manhã", 3: "Manhã", 4: "Tarde", 5: "Tarde", 6: "Noite", 7: "Noite"}


def test_silver_plants_age_and_geography(b):
    p = silver.silver_plants(b.plants, b.towns, 2025)
    got = rows(p, "id_usina", "idade_anos", "regiao", "submercado_sin", "populacao")
    assert got == [
        (1, 12, "Nordeste", "Norte", 1000),
        (2, 5, "Nordeste", "Nordeste", 2000),
        (3, 1, "Nordeste", "Nordeste", 3000),
        (4, 0, None, None, None),
    ]


def test_unit_performance(b):
    u = silver.silver_unit_performance(silver.silver_readings(b.fact), b.units, b.manufacturers)
    got = rows(
        u, "id_unidade", "geracao_media_mwh", "geracao_total_mwh", "disponibilidade_media", "num_leituras",
        "fator_capacidade", "gap_vs_referencia",
    )
    assert got == [
        (1, 80.0, 240.0, 0.9, 3, 0.8, -0.16),
        (2, 240.0, 240.0, 0.95, 1, 0.8, None),
        (3, 7.5, 15.0, 0.5, 2, None, None),
        (9, 5.0, 5.0, 0.85, 1, None, None),
    ]


def test_gold_by_plant(b):
    g = gold.gold_by_plant(silver.silver_readings(b.fact), silver.silver_plants(b.plants, b.towns, 2025))
    got = rows(
        g, "id_usina", "nome_usina", "geracao_total_mwh", "disponibilidade_media", "consumo_combustivel_total",
        "ranking", "pct_participacao",
    )
    assert got == [
        (1, "Alfa", 240.0, 0.9, 48.0, 1, 48.0),
        (2, "Beta", 240.0, 0.95, 96.0, 2, 48.0),
        (3, "Gama", 15.0, 0.5, 0.0, 3, 3.0),
        (9, None, 5.0, 0.85, 1.0, 4, 1.0),
    ]


def test_gold_by_source(b):
    g = gold.gold_by_source(silver.silver_readings(b.fact), silver.silver_plants(b.plants, b.towns, 2025))
    got = rows(g, "fonte", "combustivel", "geracao_total_mwh", "geracao_media_mwh", "num_usinas", "disponibilidade_media")
    assert got == [
        ("Solar", "Fotovoltaica", 15.0, 7.5, 1, 0.5),
        ("Termelétrica", "Carvão Mineral", 240.0, 240.0, 1, 0.95),
        ("Termelétrica", "Gás Natural", 240.0, 80.0, 1, 0.9),
        (None, None, 5.0, 5.0, 1, 0.85),
    ]


def test_gold_by_submarket_means_per_reading(b):
    g = gold.gold_by_submarket(silver.silver_readings(b.fact), silver.silver_plants(b.plants, b.towns, 2025))
    got = rows(g, "submercado_sin", "regiao", "geracao_total_mwh", "num_usinas", "num_estados", "disponibilidade_media")
    assert got[0][:5] == ("Nordeste", "Nordeste", 255.0, 2, 2)
    assert got[0][5] == pytest.approx(0.65)  # a mean of plant means would give 0.725
    assert got[1:] == [("Norte", "Nordeste", 240.0, 1, 1, 0.9), (None, None, 5.0, 1, 0, 0.85)]


def test_kpi_counts_named_plants_only(b):
    g = gold.gold_by_plant(silver.silver_readings(b.fact), silver.silver_plants(b.plants, b.towns, 2025))
    (k,) = dashboard.kpi_summary(g).collect()
    assert tuple(k) == (500.0, 3, 0.8, 145.0)
    (t,) = dashboard.kpi_summary_pt_br(g).collect()
    assert tuple(t) == ("500 MWh", "3", "80,0%", "145")


def test_generation_by_shift_order(b):
    d = dashboard.generation_by_shift(silver.silver_readings(b.fact), b.plants)
    assert [tuple(r) for r in d.collect()] == [
        ("Madrugada", "Termelétrica", 80.0),
        ("Manhã", "Termelétrica", 160.0),
        ("Tarde", "Solar", 15.0),
        ("Tarde", "Termelétrica", 240.0),
        ("Noite", None, 5.0),
        ("Noite", "Solar", 0.0),
    ]


def test_unit_outage_events_group_consecutive_hours(spark):
    import datetime

    from gridlake import schemas
    from gridlake.operators.analytics import unit_outage_events

    arrival = datetime.datetime(2025, 6, 2)

    def reading(i, unit, hour, g, d):
        return (i, unit, 1, f"2025-06-01 {hour:02d}:00:00", g, 0.0, d, 40.0, "f.csv", arrival)

    rows = [
        reading(1, 7, 1, 0.0, 0.1),
        reading(2, 7, 2, 0.0, 0.2),
        reading(3, 7, 3, 0.0, 0.0),
        reading(4, 7, 4, 10.0, 0.9),
        reading(5, 7, 5, 0.0, 0.3),
        reading(6, 7, 6, 0.0, 0.9),  # zero output while available: not an outage
        reading(7, 7, 7, 0.0, 0.4),
        reading(8, 7, 7, 5.0, 0.4),  # a second reading in hour 7 with output: hour 7 is not down
    ]
    fact = spark.createDataFrame(rows, schemas.FACT_SCHEMA)
    plants = spark.createDataFrame(
        [(1, "Alfa", "Termelétrica", "Gás Natural", 100.0, "Lagoa", "MA", 2013)], schemas.PLANTS_SCHEMA
    )
    from gridlake.operators.silver import silver_readings

    got = sorted((r.inicio.hour, r.fim.hour, r.horas) for r in unit_outage_events(silver_readings(fact), plants).collect())
    assert got == [(1, 3, 3), (5, 5, 1)]


@pytest.mark.parametrize(
    "selection, expected",
    [
        ({"uf": "CE"}, [(2, 1, 100.0)]),
        ({"submercado": "Nordeste"}, [(2, 1, 94.12), (3, 2, 5.88)]),
        ({"fonte": "Termelétrica", "submercado": "Norte"}, [(1, 1, 100.0)]),
        ({"fonte": "Solar", "uf": "RN"}, []),
    ],
)
def test_filtered_dashboard_ranks_within_selection(b, selection, expected):
    readings = silver.silver_readings(b.fact)
    plants = silver.silver_plants(b.plants, b.towns, 2025)
    got = dashboard.filtered_plant_dashboard(readings, plants, **selection)
    assert rows(got, "id_usina", "ranking", "pct_participacao") == expected
