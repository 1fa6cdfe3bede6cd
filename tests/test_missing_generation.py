"""Hours without a valid reading get the unit's usual energy at that time of day."""

from __future__ import annotations

import datetime

from gridlake.operators.units import estimate_missing_generation
from gridlake.plans.corrections import current_readings
from gridlake.schemas import FACT_SCHEMA


def test_measured_hours_are_shuffled_once_for_both_joins(spark):
    arrival = datetime.datetime(2025, 6, 3)
    row = lambda i, unit, time, energy: (i, unit, 1, time, energy, 0.0, 0.9, 30.0, "a.csv", arrival)
    fact = spark.createDataFrame(
        [
            row(1, 1, "2025-06-01 10:00:00", 4.0),
            row(2, 1, "2025-06-02 11:30:00", 6.0),
            row(3, None, "2025-06-01 10:00:00", 8.0),
            row(4, 9, "2025-06-01 12:00:00", 8.0),
        ],
        FACT_SCHEMA,
    )
    units = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id_unidade long")
    found = estimate_missing_generation(fact, current_readings(fact), units)
    rows = found.collect()
    assert "ReusedExchange [id_unidade" in found._jdf.queryExecution().executedPlan().toString()
    with_energy = [(r.data_hora.day, r.data_hora.hour, r.geracao_mwh, r.origem) for r in rows if r.origem != "sem_base"]
    once = [(1, 10, 4.0, "medida"), (1, 11, 6.0, "estimada"), (2, 10, 4.0, "estimada"), (2, 11, 6.0, "medida")]
    assert sorted(with_energy) == sorted(once * 2)
    assert len(rows) == 4 * 26
    assert {r.id_unidade for r in rows if r.geracao_mwh is not None} == {1}
