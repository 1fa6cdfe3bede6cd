"""Gold tables and dashboard datasets kept current as readings stream in.

The stream keeps running sums and counts per key (plant, plant and shift, or unit) in the
state store of its checkpoint; sums are exact decimals, so any batching gives the same
totals. After each micro-batch the complete per-key state, one row per key, is turned into
the published table with the same functions the batch build uses. The table switches to it, and only
the latest versions stay stored. Re-running a batch after a failure rewrites the same table, so the output is
exactly-once. No watermark: late readings count whatever their hour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlake import schemas
from gridlake.operators import dashboard, gold, silver
from gridlake.plans.medallion import TABLE_COMMENTS, publish
from gridlake.sources.catalog import (
    DEFAULT_SCHEMA,
    ensure_schema,
    publish_table,
    qualified,
    remove_replaced_versions,
)
from gridlake.sources.merge import BUCKET, replace_rows
from gridlake.streaming.sources import landing_stream

KPI_TABLE = "painel_indicadores"
SHIFT_TABLE = "painel_geracao_por_turno"


def start_state_refresh(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    state: Callable[[DataFrame], DataFrame],
    build: Callable[[DataFrame], DataFrame],
    table: str,
    schema: str = DEFAULT_SCHEMA,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Generic refresh: keyed running state from valid readings, rebuilt table per batch."""
    schema = ensure_schema(spark, schema)
    readings = silver.silver_readings(landing_stream(spark, landing_dir, max_files_per_trigger))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        publish(build(batch), table, schema)
        remove_replaced_versions(spark, table, schema)

    writer = (
        state(readings)
        .writeStream.outputMode("complete")
        .foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_gold_by_plant_refresh(
    spark: SparkSession, landing_dir: str, checkpoint: str, plants: DataFrame, schema: str = DEFAULT_SCHEMA, **kw
) -> StreamingQuery:
    """gold_geracao_por_usina, re-ranked over all plants after every batch."""
    return start_state_refresh(
        spark,
        landing_dir,
        checkpoint,
        gold.plant_reading_totals,
        lambda totals: gold.gold_by_plant_from_totals(totals, plants),
        schemas.GOLD_BY_PLANT,
        schema,
        **kw,
    )


def start_gold_by_source_refresh(
    spark: SparkSession, landing_dir: str, checkpoint: str, plants: DataFrame, schema: str = DEFAULT_SCHEMA, **kw
) -> StreamingQuery:
    """gold_geracao_por_fonte; distinct plants and per-reading means cover all data so far."""
    return start_state_refresh(
        spark,
        landing_dir,
        checkpoint,
        gold.plant_reading_totals,
        lambda totals: gold.gold_by_source_from_totals(totals, plants),
        schemas.GOLD_BY_SOURCE,
        schema,
        **kw,
    )


def start_gold_by_submarket_refresh(
    spark: SparkSession, landing_dir: str, checkpoint: str, plants: DataFrame, schema: str = DEFAULT_SCHEMA, **kw
) -> StreamingQuery:
    """gold_geracao_por_submercado; distinct plant and state counts cover all data so far."""
    return start_state_refresh(
        spark,
        landing_dir,
        checkpoint,
        gold.plant_reading_totals,
        lambda totals: gold.gold_by_submarket_from_totals(totals, plants),
        schemas.GOLD_BY_SUBMARKET,
        schema,
        **kw,
    )


def start_kpi_refresh(
    spark: SparkSession, landing_dir: str, checkpoint: str, plants: DataFrame, schema: str = DEFAULT_SCHEMA, **kw
) -> StreamingQuery:
    """The dashboard headline row, from per-plant state."""
    return start_state_refresh(
        spark,
        landing_dir,
        checkpoint,
        gold.plant_reading_totals,
        lambda totals: dashboard.kpi_summary(gold.plant_totals_with_attributes(totals, plants)),
        KPI_TABLE,
        schema,
        **kw,
    )


def start_shift_totals_refresh(
    spark: SparkSession, landing_dir: str, checkpoint: str, raw_plants: DataFrame, schema: str = DEFAULT_SCHEMA, **kw
) -> StreamingQuery:
    """Energy per shift and source (source from the raw plant registry)."""
    return start_state_refresh(
        spark,
        landing_dir,
        checkpoint,
        dashboard.shift_sums,
        lambda sums: dashboard.generation_by_shift_from_sums(sums, raw_plants),
        SHIFT_TABLE,
        schema,
        **kw,
    )


UNITS_PER_BUCKET = 10_000


def start_unit_performance_refresh(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    units: DataFrame,
    manufacturers: DataFrame,
    schema: str = DEFAULT_SCHEMA,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    units_per_bucket: int = UNITS_PER_BUCKET,
) -> StreamingQuery:
    """silver_desempenho_unidades; capacity factor and gap recomputed from running sums.

    Only units with new readings are computed again, and only the buckets of unit ids (column faixa) that
    hold such units are written again. The first batch replaces the table.
    """
    schema = ensure_schema(spark, schema)
    readings = silver.silver_readings(landing_stream(spark, landing_dir, max_files_per_trigger))
    bucket = F.coalesce(F.floor(F.col("id_unidade") / F.lit(int(units_per_bucket))), F.lit(-1)).cast("long")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        totals = silver.unit_totals_from_sums(batch)
        changed = silver.unit_performance_from_totals(totals, units, manufacturers)
        if batch_id == 0:
            publish_table(
                changed.withColumn(BUCKET, bucket),
                schemas.SILVER_UNIT_PERFORMANCE,
                schema,
                comment=TABLE_COMMENTS[schemas.SILVER_UNIT_PERFORMANCE],
                partition_by=[BUCKET],
            )
        else:
            replace_rows(changed, schemas.SILVER_UNIT_PERFORMANCE, schema, ["id_unidade", "id_usina"], bucket)
        # The batch has a session of its own; the caller's must not go on with the files it knows.
        spark.catalog.refreshTable(qualified(schema, schemas.SILVER_UNIT_PERFORMANCE))

    writer = (
        silver.unit_reading_sums(readings)
        .writeStream.outputMode("update")
        .foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
