"""Properties that hold on any input: totals reconcile, ranks are 1..n, shares add up,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridlake.operators import gold, silver
from gridlake.sources.bronze import load_bronze
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return load_bronze(spark, data_dir("odd"))


def test_gold_totals_equal_silver_total(odd):
    readings = silver.silver_readings(odd.fact)
    plants = silver.silver_plants(odd.plants, odd.towns, 2025)
    total = readings.agg(F.sum(F.col("geracao_mwh").cast("decimal(18,6)"))).first()[0]
    for table in (gold.gold_by_plant, gold.gold_by_source, gold.gold_by_submarket):
        got = table(readings, plants).agg(F.sum(F.col("geracao_total_mwh").cast("decimal(18,6)"))).first()[0]
        assert got == total


def test_ranks_are_consecutive_and_shares_add_up(odd):
    g = gold.gold_by_plant(silver.silver_readings(odd.fact), silver.silver_plants(odd.plants, odd.towns, 2025))
    rows = g.collect()
    assert sorted(r.ranking for r in rows) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.ranking)
    for a, b in zip(ordered, ordered[1:]):
        assert (a.geracao_total_mwh, -(a.id_usina or 10**18)) >= (b.geracao_total_mwh, -(b.id_usina or 10**18))
    assert sum(r.pct_participacao for r in rows) == pytest.approx(100, abs=0.01 * len(rows))


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_results_do_not_depend_on_partitioning(odd, partitions):
    plants = silver.silver_plants(odd.plants, odd.towns, 2025)
    base = gold.gold_by_plant(silver.silver_readings(odd.fact), plants).collect()
    shuffled = gold.gold_by_plant(silver.silver_readings(odd.fact.repartition(partitions)), plants).collect()
    assert sorted(map(tuple, base), key=str) == sorted(map(tuple, shuffled), key=str)
