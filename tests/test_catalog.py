"""Catalog publishing: identifiers, replacement of tables, comments kept across rewrites."""

from __future__ import annotations

import os

import pytest
from gridlake.sources.catalog import (
    drop_schema,
    ensure_schema,
    normalize_identifier,
    publish_table,
    read_table,
    remove_replaced_versions,
    switch_table,
    write_version,
)


def test_normalize_identifier():
    assert normalize_identifier("  Maria Silva ") == "maria_silva"
    for bad in ["", "   ", "joão", "a-b"]:
        with pytest.raises(ValueError):
            normalize_identifier(bad)


def test_partitioned_tables_are_written_without_sorting_rows(spark):
    rows = spark.range(1000).selectExpr("id", "id % 3 AS parte")
    publish_table(rows, "partes", "gridlake_unsorted", partition_by=["parte"])
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    write = [plan for plan in plans if "/partes-" in plan and "InsertIntoHadoopFsRelationCommand" in plan][-1]
    assert "Sort" not in write
    assert spark.table("gridlake_unsorted.partes").groupBy("parte").count().orderBy("parte").collect() == [
        (0, 334), (1, 333), (2, 333)
    ]
