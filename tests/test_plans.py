"""Plan shape: filters reach the scan, the fact path stays in the JVM, lookups are
broadcast, and no window gathers a whole table into one task."""

from __future__ import annotations

import contextlib
import io

import pytest

from gridlake.operators import gold, silver
from gridlake.sources.bronze import load_bronze
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def src(spark):
    return load_bronze(spark, data_dir("sf0.01"))


def test_validity_filter_reaches_the_scan(src):
    text = plan(silver.silver_readings(src.fact))
    assert "GreaterThanOrEqual(geracao_mwh,0.0)" in text
    assert "LessThanOrEqual(disponibilidade,1.0)" in text
    assert "Exchange" not in text


def test_fact_path_has_no_python(src):
    readings = silver.silver_readings(src.fact)
    plants = silver.silver_plants(src.plants, src.towns, 2025)
    for df in (readings, gold.plant_reading_totals(readings), gold.gold_by_source(readings, plants)):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_town_lookup_is_broadcast(src):
    text = plan(silver.silver_plants(src.plants, src.towns, 2025))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_fact_is_aggregated_before_the_plant_join(src):
    readings = silver.silver_readings(src.fact)
    plants = silver.silver_plants(src.plants, src.towns, 2025)
    text = plan(gold.gold_by_source(readings, plants))
    assert "partial_sum" in text


def test_ranking_window_only_spans_partition_offsets(src):
    readings = silver.silver_readings(src.fact)
    plants = silver.silver_plants(src.plants, src.towns, 2025)
    text = plan(gold.gold_by_plant(readings, plants))
    # The only window numbers the checkpoint's partitions (one row each); the plant rows
    # themselves are never gathered into a single partition.
    assert "row_number" not in text
    assert text.count("Window") <= 2
    assert "BroadcastExchange" in text
