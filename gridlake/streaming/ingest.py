"""Incremental ingest: newly landed reading files through the silver rules, each file once.

Valid rows are appended to silver_geracao and, optionally, rejected rows with their reason
to a quarantine table. Both sinks are file sinks with their own commit log, so a stopped
run resumes without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridlake import schemas
from gridlake.operators.quality import quarantine_invalid_readings
from gridlake.operators.silver import silver_readings
from gridlake.plans.corrections import merge_delivery
from gridlake.sources.catalog import DEFAULT_SCHEMA, ensure_schema, qualified, table_location
from gridlake.streaming.sources import landing_stream

QUARANTINE_TABLE = "quarentena_geracao"


def _append_to_table(df, spark: SparkSession, table: str, schema: str, checkpoint: str, available_now: bool):
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_location(spark, schema, table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.toTable(qualified(schema, table))


def start_incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    schema: str = DEFAULT_SCHEMA,
    table: str = schemas.SILVER_READINGS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the valid readings of newly landed files to the silver table."""
    schema = ensure_schema(spark, schema)
    readings = silver_readings(landing_stream(spark, landing_dir, max_files_per_trigger))
    return _append_to_table(readings, spark, table, schema, f"{checkpoint}/silver", available_now)


def start_ingest_with_quarantine(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    schema: str = DEFAULT_SCHEMA,
    silver_table: str = schemas.SILVER_READINGS,
    quarantine_table: str = QUARANTINE_TABLE,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Valid rows to silver and rejected rows, with the first failing reason, to quarantine.

    Two queries over the same landing folder, one per sink, each with its own progress.
    """
    schema = ensure_schema(spark, schema)
    raw = landing_stream(spark, landing_dir, max_files_per_trigger)
    return [
        _append_to_table(silver_readings(raw), spark, silver_table, schema, f"{checkpoint}/silver", available_now),
        _append_to_table(
            quarantine_invalid_readings(raw), spark, quarantine_table, schema, f"{checkpoint}/quarantine", available_now
        ),
    ]


def start_corrections_merge(
    spark: SparkSession,
    landing_dir: str,
    checkpoint: str,
    schema: str = DEFAULT_SCHEMA,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of newly landed files into the current readings table.

    The merge keeps the latest delivered version per reading id and is idempotent, so a
    micro-batch re-run after a failure leaves the table as it was after the first run.
    """
    schema = ensure_schema(spark, schema)

    def merge(batch, batch_id: int) -> None:
        merge_delivery(batch.sparkSession, batch, schema)

    writer = (
        landing_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
