"""Loading landing files into bronze tables.

Files of the five known tables are read with their declared schema and published unchanged: no
filtering, deduplication, trimming or type repair. Any other file can be loaded too: its columns come
from its header and their types from all its values, and the user may correct those types.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.functions.text import WHITESPACE
from gridlake.functions.time import parse_reading_time
from gridlake.functions.types import has_value, text_as
from gridlake.session import delete_folder
from gridlake.sources.catalog import (
    DEFAULT_SCHEMA,
    Version,
    ensure_schema,
    normalize_identifier,
    publish_table,
    switch_table,
    write_version,
)
from gridlake.sources.files import read_csv, read_csv_as_text
from gridlake.sources.xlsx import read_workbooks, read_workbooks_as_text

CSV, XLSX = "csv", "xlsx"


def read_landing_file(spark: SparkSession, table: str, fmt: str, path: str) -> DataFrame:
    declared = schemas.BRONZE_SCHEMAS[table]
    if fmt == CSV:
        # Readings hold no line breaks, so their large files can be split; names may.
        return read_csv(spark, path, declared, multi_line=table != schemas.FACT)
    if fmt == XLSX:
        return read_workbooks(spark, path, declared)
    raise ValueError(f"unknown landing format {fmt!r}")


def ingest_files(
    spark: SparkSession, sources: Mapping[str, tuple[str, str]], schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Publish each (format, path) source as the bronze table of that name.

    Returns (tabela, linhas): rows written, checked against the rows read from the files in
    the same pass; a mismatch raises.
    """
    schema = ensure_schema(spark, schema)
    results = []
    for table, (fmt, path) in sources.items():
        seen = Observation(f"ingest_{table}")
        source = read_landing_file(spark, table, fmt, path).observe(seen, F.count(F.lit(1)).alias("lidas"))
        published = publish_table(source, table, schema)
        written = published.count()
        read = int(seen.get["lidas"])
        if written != read:
            raise RuntimeError(f"{table}: read {read} rows but the table holds {written}")
        results.append((table, written))
    return spark.createDataFrame(results, "tabela string, linhas bigint")


# Types that a column can turn out to have, in the order in which they are tried.
FOUND_TYPES = ("bigint", "double", "timestamp_ntz")

# Rows that are looked at for the types to try when all rows are converted.
FIRST_ROWS = 1000


def find_types(text: DataFrame) -> dict[str, str]:
    """The type of each text column: the first that fits all values of all rows, else string.

    Nulls and blank texts fit every type, and a column without other values is text.
    """
    counts = []
    for i, column in enumerate(text.columns):
        value = F.col(f"`{column}`")
        counts.append(F.count_if(has_value(value)).alias(f"all_{i}"))
        counts += [F.count_if(text_as(value, found).isNotNull()).alias(f"{found}_{i}") for found in FOUND_TYPES]
    row = text.agg(*counts).first()
    types = {}
    for i, column in enumerate(text.columns):
        fitting = [found for found in FOUND_TYPES if row[f"{found}_{i}"] == row[f"all_{i}"] > 0]
        types[column] = fitting[0] if fitting else "string"
    return types


def _types_to_try(text: DataFrame, corrections: Mapping[str, str]) -> dict[str, str]:
    """The corrected types, and for the other columns the type that fits their first rows.

    What one value rules out is out for its column, so a column has this type unless a later value doesn't
    fit it. A column without values in the first rows gets its type from all rows.
    """
    first = text.take(FIRST_ROWS)
    columns = pa.schema([(c, pa.string()) for c in text.columns])
    rows = pa.Table.from_pylist([row.asDict() for row in first], columns)
    types = find_types(text.sparkSession.createDataFrame(rows)) | corrections
    unseen = [
        f"`{c}`"
        for i, c in enumerate(text.columns)
        if c not in corrections and not any((row[i] or "").strip(WHITESPACE) for row in first)
    ]
    return types | (find_types(text.select(*unseen)) if unseen else {})


def _converted(table: str, column: str, data_type: str) -> Column:
    value = F.col(f"`{column}`")
    if data_type == schemas.SILVER_TYPE_OVERRIDES.get((table, column)):
        return parse_reading_time(value)
    return text_as(value, data_type)


def _write_typed(
    text: DataFrame, types: Mapping[str, str], table: str, schema: str
) -> tuple[Version, dict[str, int], list[str]]:
    """Store text columns in the given types, without changing the table yet.

    Also returns how many values each column holds, and the columns with values that did not convert.
    """
    both, measures = [], []
    for i, (column, data_type) in enumerate(types.items()):
        both += [F.col(f"`{column}`").alias(f"text_{i}"), _converted(table, column, data_type).alias(f"typed_{i}")]
        typed = F.col(f"typed_{i}")
        filled = typed.isNotNull() if data_type in FOUND_TYPES else has_value(typed.cast("string"))
        measures.append(F.count_if(filled).alias(f"filled_{i}"))
        measures.append(F.count_if(typed.isNull() & has_value(F.col(f"text_{i}"))).alias(f"lost_{i}"))
    seen = Observation(f"ingest_{table}")
    rows = text.select(*both).observe(seen, *measures).select(*[F.col(f"typed_{i}").alias(c) for i, c in enumerate(types)])
    version = write_version(rows, table, schema)
    counts = seen.get
    filled = {c: int(counts[f"filled_{i}"]) for i, c in enumerate(types)}
    return version, filled, [c for i, c in enumerate(types) if counts[f"lost_{i}"]]


def ingest_untyped_files(
    spark: SparkSession,
    sources: Mapping[str, tuple[str, str]],
    schema: str = DEFAULT_SCHEMA,
    corrections: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish each (format, path) source, whose columns nobody declared, as a table of that name.

    corrections maps `table.column` to a type that replaces the one found; values that don't convert to
    it become null. The reading time of the readings table converts as it does for the silver table.
    Returns one row per column: tabela, coluna, tipo as stored and valores, the number of its values
    that are neither null nor blank.
    """
    schema = ensure_schema(spark, schema)
    corrections = dict(corrections or {})
    texts = {}
    for name, (fmt, path) in sources.items():
        if fmt not in (CSV, XLSX):
            raise ValueError(f"unknown landing format {fmt!r}")
        texts[normalize_identifier(name)] = (read_csv_as_text if fmt == CSV else read_workbooks_as_text)(spark, path)
    unknown = corrections.keys() - {f"{table}.{column}" for table, text in texts.items() for column in text.columns}
    if unknown:
        raise ValueError(f"no such columns to correct: {sorted(unknown)}")
    results = []
    for table, text in texts.items():
        corrected = {c: corrections[f"{table}.{c}"] for c in text.columns if f"{table}.{c}" in corrections}
        types = _types_to_try(text, corrected)
        version, filled, lossy = _write_typed(text, types, table, schema)
        if misjudged := [f"`{c}`" for c in lossy if c not in corrected]:
            delete_folder(spark, version.folder)
            types |= find_types(text.select(*misjudged))
            version, filled, _ = _write_typed(text, types, table, schema)
        results += [(table, c, t, filled[c]) for c, t in switch_table(spark, version).dtypes]
    return spark.createDataFrame(results, "tabela string, coluna string, tipo string, valores bigint")
