"""Readings are spread over the cluster before their versions are compared, so no task sorts all that it reads."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from gridlake.plans import corrections
from gridlake.plans.corrections import current_readings
from gridlake.schemas import FACT_SCHEMA


@pytest.mark.parametrize("step", [current_readings])
def test_ids_meet_only_after_the_exchange(spark, step):
    rows = spark.createDataFrame([], FACT_SCHEMA)
    plan = step(rows)._jdf.queryExecution().executedPlan().toString()
    by_id = [line for line in plan.splitlines() if re.search(r"Aggregate\(keys?=\[[^\]]*id_leitura", line)]
    below = plan[plan.rindex("REPARTITION_BY_") :]
    assert by_id and not any(line in below for line in by_id)


def test_more_readings_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(corrections, "ROWS_PER_TASK", 50)
    count = 50 * 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA if f.name != "id_leitura"]
    rows = spark.range(count).select(F.col("id").alias("id_leitura"), *others)
    found = corrections.current_versions(corrections.shape_versions(rows))
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == count
    assert max(sizes) <= 2 * 50
