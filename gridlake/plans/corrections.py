"""Merging re-sent and corrected readings into a current readings table.

For each reading id the current version is the delivered row with the latest recebido_em;
ties go to the larger arquivo_origem, then to the larger measures and references as delivered
(null lowest). The versions table keeps the current version of every id, valid or not, so
that re-applying an older delivery can never bring back a superseded row; the current
readings view shows the valid ones in silver shape.

Layout: the versions table is partitioned by a range bucket of the reading id (`faixa`).
Reading ids grow with time, so a new delivery touches the newest buckets plus the few
buckets its corrections fall in, and a merge rewrites only those partitions (dynamic
partition overwrite) instead of the whole history. A merge is idempotent: applying the same
or an earlier delivery again leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.functions.quality import valid_reading
from gridlake.operators.silver import SILVER_READING_COLUMNS, SILVER_READINGS_SQL, with_time_parts
from gridlake.schemas import SILVER_READINGS
from gridlake.sources.catalog import DEFAULT_SCHEMA, declare_partitioned_table, ensure_schema, qualified
from gridlake.sources.merge import overwrite_partitions

VERSIONS_TABLE = "leituras_versao_corrente"
CURRENT_VIEW = "silver_geracao_corrente"
BUCKET_WIDTH = 10_000_000
FILES_PER_BUCKET = 16
ROWS_PER_TASK = 1_000_000

# Order of preference between versions of one reading id (largest wins).
_PREFERENCE = [
    "recebido_em",
    "arquivo_origem",
    "geracao_mwh",
    "disponibilidade",
    "id_unidade",
    "id_usina",
    "data_hora_entregue",
    "consumo_combustivel",
    "temperatura_c",
]
_VERSION_COLUMNS = SILVER_READING_COLUMNS + ["data_hora_entregue", "valida"]


def shape_versions(delivery: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Delivered rows in silver shape, flagged valid or not, with their id bucket.

    The reading time stays as delivered too, since versions are compared by that text.
    """
    return _shaped(
        delivery.withColumn("faixa", F.floor(F.col("id_leitura") / F.lit(int(bucket_width))).cast("long"))
    )


def _shaped(delivered: DataFrame) -> DataFrame:
    flagged = delivered.withColumns({"valida": valid_reading(), "data_hora_entregue": F.col("data_hora")})
    return with_time_parts(flagged).select(*_VERSION_COLUMNS, "faixa")


def current_versions(
    versions: DataFrame, spread_by: Sequence[str] = ("id_leitura",), count: int | None = None
) -> DataFrame:
    """One row per id: the preferred version.

    Most ids have one version, so rows are spread first and compared only then: comparing them where they
    are read would sort all rows of a task for nothing. Only the columns as delivered travel; the others
    follow from them. spread_by: columns that follow from the id. count: the number of versions, if known.
    """
    keys = list(dict.fromkeys(["id_leitura", "faixa", *spread_by]))
    best = (
        _spread(versions.select(*keys, *_PREFERENCE), spread_by, count)
        .groupBy(*keys)
        .agg(F.max(F.struct(*_PREFERENCE)).alias("v"))
        .select("id_leitura", "faixa", *[F.col(f"v.{c}").alias(c) for c in _PREFERENCE])
    )
    return _shaped(best.withColumn("data_hora", F.col("data_hora_entregue")))


def _spread(rows: DataFrame, columns: Sequence[str], count: int | None = None) -> DataFrame:
    """The rows dealt by some columns to so many tasks that none has to sort many more than ROWS_PER_TASK."""
    tasks = -(-(rows.count() if count is None else count) // ROWS_PER_TASK)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *columns) if tasks > usual else rows.repartition(*columns)


def current_readings(fact: DataFrame) -> DataFrame:
    """The current version of every reading in silver shape, where it is valid."""
    return current_versions(shape_versions(fact)).filter("valida").select(*SILVER_READING_COLUMNS)


def replace_month(spark: SparkSession, fact: DataFrame, year: int, month: int, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Replace one month of the published readings with the current version of its readings.

    Only that month's stored data changes, and a second run changes nothing. fact: raw readings, which must not
    come from the published table. Returns the whole table.
    """
    table = qualified(schema, SILVER_READINGS)
    in_month = (F.col("ano") == int(year)) & (F.col("mes") == int(month))
    stored = [c for c in SILVER_READING_COLUMNS if c not in ("ano", "mes")]
    month_rows = current_readings(fact).where(in_month).select(*stored)
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION (ano = {int(year)}, mes = {int(month)}) "
        f"({', '.join(stored)}) SELECT {', '.join(stored)} FROM {{rows}}",
        rows=month_rows,
    )
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*SILVER_READING_COLUMNS)


def merge_delivery(
    spark: SparkSession,
    delivery: DataFrame,
    schema: str = DEFAULT_SCHEMA,
    bucket_width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Merge one delivery of raw readings into the versions table; returns the current view."""
    schema = ensure_schema(spark, schema)
    shaped = shape_versions(delivery, bucket_width)
    # Declare the table over its location first: it picks up versions written by earlier
    # sessions, or starts empty, so a merge never mistakes an unregistered table for none.
    target = declare_partitioned_table(spark, schema, VERSIONS_TABLE, shaped.schema, "faixa")
    # The bucket list is bounded by the id range of one delivery divided by the bucket width.
    touched = dict(shaped.groupBy("faixa").agg(F.count(F.lit(1))).collect())
    existing = spark.table(target).filter(F.col("faixa").isin(list(touched))).select(*_VERSION_COLUMNS, "faixa")
    # Spread by slices of a bucket, or every task would write a file into every bucket.
    slices = F.floor(F.col("id_leitura") * F.lit(FILES_PER_BUCKET) / F.lit(int(bucket_width)))
    versions = existing.unionByName(shaped).withColumn("fatia", slices)
    merged = current_versions(versions, ["faixa", "fatia"], existing.count() + sum(touched.values()))
    # The buckets are read and written in one job: the new files replace the old ones only when all are written.
    overwrite_partitions(merged, target)
    columns = ", ".join(f"`{c}`" for c in SILVER_READING_COLUMNS)
    spark.sql(
        f"CREATE OR REPLACE VIEW {qualified(schema, CURRENT_VIEW)} AS SELECT {columns} FROM {target} WHERE valida"
    )
    return spark.table(qualified(schema, CURRENT_VIEW))


# Reference SQL (DuckDB dialect): the delivered row that is each reading's current version, and these
# rows by the silver rules.
CURRENT_VERSIONS_SQL = """
SELECT * FROM fato_geracao
QUALIFY row_number() OVER (PARTITION BY id_leitura ORDER BY
  recebido_em DESC NULLS LAST, arquivo_origem DESC NULLS LAST, geracao_mwh DESC NULLS LAST,
  disponibilidade DESC NULLS LAST, id_unidade DESC NULLS LAST, id_usina DESC NULLS LAST, data_hora DESC NULLS LAST,
  consumo_combustivel DESC NULLS LAST, temperatura_c DESC NULLS LAST) = 1
"""
CURRENT_READINGS_SQL = f"""
WITH atuais AS ({CURRENT_VERSIONS_SQL})
SELECT * FROM ({SILVER_READINGS_SQL.replace("fato_geracao", "atuais")}) s
"""


def over_current_readings(sql: str) -> str:
    """A query that names the current readings `atuais`, with their definition put before it."""
    return f"WITH atuais AS ({CURRENT_READINGS_SQL})\nSELECT * FROM ({sql}) q"
