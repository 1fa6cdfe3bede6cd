"""Approximate aggregates stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import functions as F

from gridlake.operators import analytics, silver
from gridlake.sources.bronze import load_bronze
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def src(spark):
    b = load_bronze(spark, data_dir("sf0.01"))
    return silver.silver_readings(b.fact), silver.silver_plants(b.plants, b.towns, 2025)


def test_percentiles_within_one_percent_of_rank(src):
    readings, plants = src
    got = {r.fonte: r for r in analytics.approx_generation_percentiles_by_source(readings, plants).collect()}
    values = {}
    joined = readings.join(plants.select("id_usina", "fonte"), "id_usina", "left")
    for r in joined.select("fonte", "geracao_mwh").collect():
        values.setdefault(r.fonte, []).append(r.geracao_mwh)
    assert set(got) == set(values)
    for fonte, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[fonte].n == n
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            v = got[fonte][column]
            # positions (1-based) holding v in the sorted values
            low, high = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            assert low <= high, f"{v} is not a value of the group"
            distance = 0 if low <= target <= high else min(abs(low - target), abs(high - target))
            assert distance <= 0.01 * n


def test_distinct_units_within_five_percent(src):
    readings, _ = src
    approx = {r.data: r.unidades_estimadas for r in analytics.approx_distinct_units_per_day(readings).collect()}
    exact = {
        r.data: r.n
        for r in readings.filter(F.col("data_hora").isNotNull())
        .groupBy(F.to_date("data_hora").alias("data"))
        .agg(F.count_distinct("id_unidade").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n
        assert approx[day] > 0
