"""Publishing tables in a catalog, with comments that survive rewrites.

Tables are Parquet folders below the schema's location, registered with an explicit path. Each
publication writes a version of the table to a folder of its own and then switches the table to it,
so several tables can be written first and switched together.

A schema is named `schema` or `catalog.schema`; without a catalog it lies in the session's current one.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridlake.functions.text import WHITESPACE
from gridlake.session import delete_folder, scratch_path, unsorted_writes

DEFAULT_SCHEMA = "gridlake"

_IDENTIFIER = re.compile(r"^[a-z0-9_]+$")

# Spark's own catalog. Tables of other catalogs are written through those catalogs.
SESSION_CATALOG = "spark_catalog"

# How many versions of a table a refresh leaves in storage, the live one included.
DEFAULT_VERSIONS = 3

# Threads of one application change a table's catalog entry one after the other.
_switching = threading.Lock()

# The folders that this process has published for each table, oldest first.
_published: dict[str, list[str]] = {}


def normalize_identifier(name: str) -> str:
    """Schema or table identifier from free text: trimmed, lower-cased, spaces as '_'.

    Raises ValueError when nothing usable remains, or when characters other than ASCII
    letters, digits and '_' are left (the session catalog rejects them).
    """
    cleaned = name.strip(WHITESPACE).lower().replace(" ", "_") if name is not None else ""
    if not cleaned:
        raise ValueError("empty identifier")
    if not _IDENTIFIER.match(cleaned):
        raise ValueError(f"identifier {cleaned!r} must use only a-z, 0-9 and '_'")
    return cleaned


def schema_name(schema: str, catalog: str | None = None) -> str:
    """Name of a schema from free text, in the given catalog or else in the session's current one."""
    name = normalize_identifier(schema)
    if catalog is None:
        return name
    if not re.match(r"^\w+$", catalog):
        raise ValueError(f"catalog name {catalog!r} must use only letters, digits and '_'")
    return f"{catalog}.{name}"


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def qualified(schema: str, table: str) -> str:
    return f"{_quoted(schema)}.`{table}`"


def _parsed(schema: str) -> str:
    catalog, _, name = schema.rpartition(".")
    return schema_name(name, catalog or None)


def ensure_schema(spark: SparkSession, schema: str = DEFAULT_SCHEMA) -> str:
    """Create the schema if it is missing and return its normalized name."""
    name = _parsed(schema)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quoted(name)}")
    return name


def drop_schema(spark: SparkSession, schema: str) -> None:
    """Drop a schema, its tables and their stored data."""
    spark.sql(f"DROP SCHEMA IF EXISTS {_quoted(_parsed(schema))} CASCADE")


def table_location(spark: SparkSession, schema: str, table: str) -> str:
    return f"{spark.catalog.getDatabase(schema).locationUri.rstrip('/')}/{table}"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def apply_comments(
    spark: SparkSession,
    schema: str,
    table: str,
    comment: str | None = None,
    column_comments: dict[str, str] | None = None,
) -> None:
    name = qualified(schema, table)
    if comment:
        spark.sql(f"COMMENT ON TABLE {name} IS {_sql_string(comment)}")
    for column, text in (column_comments or {}).items():
        spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{column}` COMMENT {_sql_string(text)}")


@dataclass(frozen=True)
class Version:
    """Rows of a table, stored in a folder of their own until the table is switched to them."""

    schema: str
    table: str
    folder: str
    rows: DataFrame
    partition_by: tuple[str, ...]


def write_version(
    df: DataFrame, table: str, schema: str = DEFAULT_SCHEMA, partition_by: Sequence[str] = ()
) -> Version:
    """Store new rows for a table without changing the table."""
    spark = df.sparkSession
    schema = ensure_schema(spark, schema)
    if _in_session_catalog(schema):
        folder = f"{table_location(spark, schema, table)}-{uuid.uuid4().hex}"
    else:
        folder = scratch_path(spark, table)
    with unsorted_writes(spark):
        df.write.partitionBy(*partition_by).parquet(folder)
    rows = spark.read.schema(df.schema).parquet(folder).select(*[f"`{c}`" for c in df.columns])
    return Version(schema, table, folder, rows, tuple(partition_by))


def _in_session_catalog(schema: str) -> bool:
    return schema.rpartition(".")[0] in ("", SESSION_CATALOG)


def _fits(spark: SparkSession, name: str, version: Version) -> bool:
    """Whether the table has the columns and partitions of a version, so that it can point to it."""
    columns = {c.name: (c.dataType, c.isPartition) for c in spark.catalog.listColumns(name)}
    return columns == {c: (t, c in version.partition_by) for c, t in version.rows.dtypes}


def _create_table(spark: SparkSession, name: str, version: Version) -> None:
    """Register a folder as a table.

    Partitions are found in the folder when the table is read, not kept in the catalog, so that
    switching the folder switches them too.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in version.rows.schema.fields)
    partitions = ", ".join(f"`{c}`" for c in version.partition_by)
    setting = "spark.sql.hive.manageFilesourcePartitions"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet "
            + (f"PARTITIONED BY ({partitions}) " if partitions else "")
            + f"LOCATION {_sql_string(version.folder)}"
        )
    finally:
        spark.conf.set(setting, previous)


def switch_table(
    spark: SparkSession, version: Version, comment: str | None = None, column_comments: dict[str, str] | None = None
) -> DataFrame:
    """Make a stored version the content of its table, and return its rows."""
    name = qualified(version.schema, version.table)
    with _switching:
        if not _in_session_catalog(version.schema):
            version.rows.writeTo(name).using("parquet").createOrReplace()
        elif table_exists(spark, version.table, version.schema) and _fits(spark, name, version):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_string(version.folder)}")
        else:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            _create_table(spark, name, version)
        apply_comments(spark, version.schema, version.table, comment, column_comments)
        spark.catalog.refreshTable(name)
        if _in_session_catalog(version.schema):
            _published.setdefault(name, []).append(version.folder)
    return version.rows


def publish_table(
    df: DataFrame,
    table: str,
    schema: str = DEFAULT_SCHEMA,
    comment: str | None = None,
    column_comments: dict[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Create or replace a Parquet table and return the rows written by this call.

    The rows go to a new folder and the table is pointed at it afterwards. So readers see the old
    rows until all new ones are there, a failed write changes nothing, and of several runs that
    publish one table at once each returns its own rows. Replaced versions stay for those who still
    read them; remove_replaced_versions removes them.
    """
    return switch_table(df.sparkSession, write_version(df, table, schema, partition_by), comment, column_comments)


def live_folder(spark: SparkSession, table: str, schema: str = DEFAULT_SCHEMA) -> str:
    """The folder that a published table points at."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(schema, table)}")
    return described.where("col_name = 'Location'").first()["data_type"]


def remove_replaced_versions(
    spark: SparkSession, table: str, schema: str = DEFAULT_SCHEMA, versions: int = DEFAULT_VERSIONS
) -> None:
    """Remove the oldest versions of a table until `versions` are left, the live one included.

    The live version always stays, and so does the one before it, which readers may still use. Only
    versions that this process has published are removed; folders that earlier runs left behind
    are for the storage's operator to clear, who can tell the live one by live_folder.
    """
    if versions < 2:
        raise ValueError("keep at least two versions: the live one and the one before it")
    with _switching:
        folders = _published.get(qualified(schema, table), [])
        live = live_folder(spark, table, schema).rsplit("/", 1)[-1]
        replaced = [folder for folder in folders if folder.rsplit("/", 1)[-1] != live]
        for folder in replaced[: max(0, len(replaced) - versions + 1)]:
            delete_folder(spark, folder)
            folders.remove(folder)


def declare_partitioned_table(
    spark: SparkSession, schema: str, table: str, columns: StructType, partition_column: str
) -> str:
    """Register a partitioned Parquet table at the schema's location if the catalog lacks it.

    Partitions written by earlier sessions are recovered from the folder, so a new session
    sees the whole table rather than only what it writes itself. Returns the qualified name.
    """
    name = qualified(schema, table)
    if not table_exists(spark, table, schema):
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet PARTITIONED BY (`{partition_column}`) "
            f"LOCATION '{table_location(spark, schema, table)}'"
        )
        try:
            spark.catalog.recoverPartitions(name)
        except Exception as error:
            # A folder that does not exist yet simply means an empty table.
            if "does not exist" not in str(error):
                raise
    return name


def table_exists(spark: SparkSession, table: str, schema: str = DEFAULT_SCHEMA) -> bool:
    return spark.catalog.tableExists(f"{schema}.{table}")


def read_table(spark: SparkSession, table: str, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    return spark.table(qualified(schema, table))
