"""The medallion refresh and the jobs around it: repeatable, counted, commented, exportable."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from gridlake import jobs, schemas
from gridlake.functions.time import parse_reading_time
from gridlake.operators import gold, silver
from gridlake.plans import medallion
from gridlake.sources.bronze import load_bronze
from tests.conftest import data_dir

SOURCE = "odd"


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_exports_read_back_the_gold_rows(spark):
    source = data_dir(SOURCE)
    b = load_bronze(spark, source)
    expected = gold.gold_by_plant(silver.silver_readings(b.fact), silver.silver_plants(b.plants, b.towns, 2025))
    assert same(jobs.export_gold_csv(spark, source), expected)
    manifest = jobs.export_plant_workbooks(spark, source).collect()
    per_state = {r.uf: r.n for r in expected.groupBy("uf").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {m.uf: m.linhas for m in manifest} == per_state


def test_schema_report_counts_unreadable_times(spark):
    source = data_dir(SOURCE)
    report = {(r.tabela, r.coluna): r for r in jobs.validate_bronze_schema(spark, source).collect()}
    row = report[(schemas.FACT, "data_hora")]
    assert (row.tipo_atual, row.tipo_esperado, row.confere) == ("string", "timestamp_ntz", False)
    fact = load_bronze(spark, source).fact
    unreadable = fact.filter(F.col("data_hora").isNotNull() & parse_reading_time(F.col("data_hora")).isNull()).count()
    assert row.valores_invalidos == unreadable > 0
    others = [r for k, r in report.items() if k != (schemas.FACT, "data_hora")]
    assert all(r.confere and r.valores_invalidos == 0 for r in others)


def test_preview_takes_the_first_readings(spark):
    fact = load_bronze(spark, data_dir(SOURCE)).fact
    got = jobs.preview_readings(spark, data_dir(SOURCE), 10).collect()
    smallest = sorted(r.id_leitura for r in fact.select("id_leitura").collect())[:10]
    assert [r.id_leitura for r in got] == smallest
