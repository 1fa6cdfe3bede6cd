"""Profiles, monthly factors and delivery delays against results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from gridlake.operators import analytics
from gridlake.operators.synthetic import generate_readings

READINGS = "id_usina long, id_unidade long, data_hora timestamp_ntz, geracao_mwh double"
PLANTS = "id_usina long, fonte string, combustivel string, submercado_sin string"


def _readings(spark):
    rows = [
        (1, 10, datetime(2025, 5, 31, 7), 2.0),
        (1, 11, datetime(2025, 5, 31, 7), 3.0),
        (1, 10, datetime(2025, 6, 1, 7), 4.0),
        (2, 20, datetime(2025, 6, 1, 7), 1.0),
        (9, 90, datetime(2025, 6, 1, 8), 7.0),
        (1, 10, None, 100.0),
    ]
    return spark.createDataFrame(rows, READINGS)


def _plants(spark):
    return spark.createDataFrame([(1, "Solar", None, "Sul"), (2, "Solar", None, "Sul")], PLANTS)


def test_submarket_hourly_profile(spark):
    got = analytics.submarket_hourly_profile(_readings(spark), _plants(spark)).collect()
    assert {tuple(r) for r in got} == {("Sul", "Solar", 7, 10.0, 2, 5.0), (None, None, 8, 7.0, 1, 7.0)}


def test_monthly_capacity_factor_by_source(spark):
    units = spark.createDataFrame(
        [(10, 1, 5.0), (11, 1, 0.0), (20, 2, 3.0), (90, 8, 9.0)], "id_unidade long, id_usina long, potencia_nominal_mw double"
    )
    got = analytics.monthly_capacity_factor_by_source(_readings(spark), units, _plants(spark)).collect()
    assert {tuple(r) for r in got} == {(2025, 5, "Solar", 1, 2.0, 5.0, 0.4), (2025, 6, "Solar", 2, 5.0, 8.0, 0.625)}


def test_days_without_unit_ids_have_no_estimate(spark):
    rows = [(1, None, datetime(2025, 6, 1), 1.0), (1, 5, datetime(2025, 6, 2), 1.0)]
    got = analytics.approx_distinct_units_per_day(spark.createDataFrame(rows, READINGS)).collect()
    assert [(r.data, r.unidades_estimadas) for r in got] == [(date(2025, 6, 2), 1.0)]


def test_no_hours_give_no_readings(spark):
    units = spark.createDataFrame([(10, 1, 5.0)], "id_unidade long, id_usina long, potencia_nominal_mw double")
    assert generate_readings(units, _plants(spark), hours=0).count() == 0
