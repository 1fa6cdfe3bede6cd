"""Checks of the bronze tables: row counts, column types, keys, type inference, samples."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake import schemas
from gridlake.functions.text import trim_ws
from gridlake.functions.time import parse_reading_time
from gridlake.functions.types import DECIMAL_SHAPE, INTEGER_SHAPE
from gridlake.session import write_once

OK, MISMATCH, MISSING, FAILED = "ok", "divergente", "ausente", "falha"
OVERALL = "*"


def validate_row_counts(
    spark: SparkSession, loaders: Mapping[str, Callable[[], DataFrame]], expected: Mapping[str, int]
) -> DataFrame:
    """Per expected table: actual rows (null when the table cannot be read), expected rows
    and status ok / divergente / ausente, plus an overall row '*' that is ok or falha.

    Each table is counted on its own, so that any failure while binding or reading one
    table marks that table missing without hiding the others.
    """
    found = []
    for name in expected:
        try:
            found.append((name, int(loaders[name]().count())))
        except Exception:
            found.append((name, None))
    counts = spark.createDataFrame(found, "tabela string, linhas_atuais bigint")
    wanted = spark.createDataFrame(
        [(name, int(n), i) for i, (name, n) in enumerate(expected.items())],
        "tabela string, linhas_esperadas bigint, _ord int",
    )
    status = (
        F.when(F.col("linhas_atuais").isNull(), F.lit(MISSING))
        .when(F.col("linhas_atuais") == F.col("linhas_esperadas"), F.lit(OK))
        .otherwise(F.lit(MISMATCH))
    )
    per_table = wanted.join(counts, "tabela", "left").withColumn("status", status)
    overall = per_table.agg(
        F.lit(OVERALL).alias("tabela"),
        F.lit(None).cast("bigint").alias("linhas_atuais"),
        F.lit(None).cast("bigint").alias("linhas_esperadas"),
        F.when(F.count_if(F.col("status") != OK) == 0, F.lit(OK)).otherwise(F.lit(FAILED)).alias("status"),
        F.lit(len(expected)).alias("_ord"),
    )
    return (
        per_table.select("tabela", "linhas_atuais", "linhas_esperadas", "status", "_ord")
        .unionByName(overall)
        .orderBy("_ord")
        .drop("_ord")
    )


def _converts(value: F.Column, type_name: str, table: str, column: str) -> F.Column:
    if (table, column) in schemas.SILVER_TYPE_OVERRIDES:
        return parse_reading_time(value).isNotNull()
    return value.try_cast(type_name).isNotNull()


def validate_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column of each table: stored type, the type silver needs, whether they agree, and
    how many non-null values would not convert. One aggregate pass per table."""
    parts = []
    for table, df in tables.items():
        measures = []
        meta = []
        for field in df.schema.fields:
            actual = field.dataType.simpleString()
            wanted = schemas.expected_type(table, field.name) or actual
            c = F.col(f"`{field.name}`")
            if actual == wanted:
                bad = F.lit(0).cast("bigint")
            else:
                bad = F.count_if(c.isNotNull() & ~_converts(c, wanted, table, field.name))
            measures.append(bad.alias(f"bad_{len(meta)}"))
            meta.append((field.name, actual, wanted))
        wide = df.agg(*measures)
        stack = F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("coluna"),
                        F.lit(actual).alias("tipo_atual"),
                        F.lit(wanted).alias("tipo_esperado"),
                        F.col(f"bad_{i}").cast("bigint").alias("valores_invalidos"),
                    )
                    for i, (name, actual, wanted) in enumerate(meta)
                ]
            )
        )
        parts.append(wide.select(F.lit(table).alias("tabela"), stack))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "tabela",
        "coluna",
        "tipo_atual",
        "tipo_esperado",
        (F.col("tipo_atual") == F.col("tipo_esperado")).alias("confere"),
        "valores_invalidos",
    )


# Keys of the star schema: (table, key columns) and references (table, columns, target
# table, target columns), in the order they are reported.
PRIMARY_KEYS = [
    (schemas.FACT, ["id_leitura"]),
    (schemas.PLANTS, ["id_usina"]),
    (schemas.UNITS, ["id_unidade"]),
    (schemas.TOWNS, ["municipio", "uf"]),
    (schemas.MANUFACTURERS, ["fabricante"]),
]
FOREIGN_KEYS = [
    (schemas.FACT, ["id_unidade"], schemas.UNITS, ["id_unidade"]),
    (schemas.FACT, ["id_usina"], schemas.PLANTS, ["id_usina"]),
    (schemas.UNITS, ["id_usina"], schemas.PLANTS, ["id_usina"]),
    (schemas.UNITS, ["fabricante"], schemas.MANUFACTURERS, ["fabricante"]),
    (schemas.PLANTS, ["municipio", "uf"], schemas.TOWNS, ["municipio", "uf"]),
]


def _any_null(cols: list[str]) -> F.Column:
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def _row(table: str, cols: list[str], check: str, n: F.Column) -> list[F.Column]:
    return [
        F.lit(table).alias("tabela"),
        F.lit(",".join(cols)).alias("chave"),
        F.lit(check).alias("verificacao"),
        F.coalesce(n, F.lit(0)).cast("bigint").alias("linhas"),
    ]


def validate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Duplicate and null keys, null and orphan references of the star schema, as row counts.

    Each table is read once per key and once for all its references: their distinct combinations are
    stored with their row counts, and both the null and the orphan references are counted from them.
    """
    parts = []
    for table, cols in PRIMARY_KEYS:
        per_key = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        null = _any_null(cols)
        counts = per_key.agg(
            F.sum(F.when(~null & (F.col("n") > 1), F.col("n"))).alias("repeated"),
            F.sum(F.when(null, F.col("n"))).alias("null"),
        )
        parts += [
            counts.select(*_row(table, cols, "chave_repetida", F.col("repeated"))),
            counts.select(*_row(table, cols, "chave_nula", F.col("null"))),
        ]
    combinations = {}
    for table in dict.fromkeys(reference[0] for reference in FOREIGN_KEYS):
        columns = dict.fromkeys(c for name, cols, _, _ in FOREIGN_KEYS if name == table for c in cols)
        per_combination = tables[table].groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
        combinations[table] = write_once(per_combination, f"references-{table}")
    for table, cols, target, target_cols in FOREIGN_KEYS:
        rows = combinations[table]
        parts.append(rows.agg(*_row(table, cols, "referencia_nula", F.sum(F.when(_any_null(cols), F.col("n"))))))
        known = tables[target].select(*[F.col(t).alias(c) for c, t in zip(cols, target_cols)]).distinct()
        orphans = rows.filter(~_any_null(cols)).join(known, cols, "left_anti")
        parts.append(orphans.agg(*_row(table, cols, "referencia_orfa", F.sum("n"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _keys_sql() -> str:
    parts = []

    def any_null(cols):
        return " OR ".join(f"{c} IS NULL" for c in cols)

    for table, cols in PRIMARY_KEYS:
        key, name = ", ".join(cols), ",".join(cols)
        parts.append(
            f"SELECT '{table}' AS tabela, '{name}' AS chave, 'chave_repetida' AS verificacao, "
            f"CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS linhas "
            f"FROM (SELECT {key}, count(*) AS n FROM {table} WHERE NOT ({any_null(cols)}) GROUP BY {key})"
        )
        parts.append(
            f"SELECT '{table}', '{name}', 'chave_nula', count(*) FILTER (WHERE {any_null(cols)}) FROM {table}"
        )
    for table, cols, target, target_cols in FOREIGN_KEYS:
        name = ",".join(cols)
        match = " AND ".join(f"r.{c} = t.{tc}" for c, tc in zip(cols, target_cols))
        parts.append(f"SELECT '{table}', '{name}', 'referencia_nula', count(*) FILTER (WHERE {any_null(cols)}) FROM {table}")
        parts.append(
            f"SELECT '{table}', '{name}', 'referencia_orfa', count(*) FROM {table} r "
            f"WHERE NOT ({any_null(cols)}) AND NOT EXISTS (SELECT 1 FROM {target} t WHERE {match})"
        )
    return "\nUNION ALL ".join(parts)


# Reference SQL (DuckDB dialect) for the key checks, built from the same key lists.
VALIDATE_KEYS_SQL = _keys_sql()


def infer_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Propose bigint, double, timestamp_ntz or string for every text column, as an upload
    step does: the first type every non-blank value converts to. One pass per table."""
    parts = []
    for table, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_cols:
            continue
        measures = []
        for i, name in enumerate(text_cols):
            v = trim_ws(F.col(f"`{name}`"))
            counted = F.col(f"`{name}`").isNotNull() & (v != "")
            as_long = v.rlike(INTEGER_SHAPE) & v.try_cast("bigint").isNotNull()
            as_double = v.rlike(DECIMAL_SHAPE) & v.try_cast("double").isNotNull()
            as_time = parse_reading_time(F.col(f"`{name}`")).isNotNull()
            measures += [
                F.count_if(counted).alias(f"n_{i}"),
                F.count_if(counted & as_long).alias(f"l_{i}"),
                F.count_if(counted & as_double).alias(f"d_{i}"),
                F.count_if(counted & as_time).alias(f"t_{i}"),
            ]
        wide = df.agg(*measures)
        rows = []
        for i, name in enumerate(text_cols):
            n = F.col(f"n_{i}")
            proposed = (
                F.when(n == 0, F.lit("string"))
                .when(F.col(f"l_{i}") == n, F.lit("bigint"))
                .when(F.col(f"d_{i}") == n, F.lit("double"))
                .when(F.col(f"t_{i}") == n, F.lit("timestamp_ntz"))
                .otherwise(F.lit("string"))
            )
            rows.append(
                F.struct(
                    F.lit(name).alias("coluna"),
                    n.alias("valores"),
                    F.col(f"t_{i}").alias("valores_timestamp"),
                    proposed.alias("tipo_proposto"),
                )
            )
        parts.append(wide.select(F.lit(table).alias("tabela"), F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_rows(df: DataFrame, order_by: list[str], n: int = 10) -> DataFrame:
    """The first n rows by the given columns (a distributed top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def preview_readings(fact: DataFrame, n: int = 10) -> DataFrame:
    """The first n raw readings by id, then arrival, then file."""
    return preview_rows(fact, ["id_leitura", "recebido_em", "arquivo_origem"], n)


def _infer_types_sql() -> str:
    parsed = (
        "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        "THEN try_strptime(replace(trim({c}), 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
    )
    parts = []
    for table, schema in schemas.BRONZE_SCHEMAS.items():
        for field in schema.fields:
            if not isinstance(field.dataType, T.StringType):
                continue
            c = field.name
            counted = f"({c} IS NOT NULL AND trim({c}) <> '')"
            as_long = f"(regexp_full_match(trim({c}), '{INTEGER_SHAPE[1:-1]}') AND TRY_CAST(trim({c}) AS BIGINT) IS NOT NULL)"
            as_double = f"(regexp_full_match(trim({c}), '{DECIMAL_SHAPE[1:-1]}') AND TRY_CAST(trim({c}) AS DOUBLE) IS NOT NULL)"
            as_time = f"({parsed.format(c=c)} IS NOT NULL)"
            n = f"count(*) FILTER (WHERE {counted})"
            parts.append(
                f"SELECT '{table}' AS tabela, '{c}' AS coluna, {n} AS valores, "
                f"count(*) FILTER (WHERE {counted} AND {as_time}) AS valores_timestamp, "
                f"CASE WHEN {n} = 0 THEN 'string' "
                f"WHEN count(*) FILTER (WHERE {counted} AND {as_long}) = {n} THEN 'bigint' "
                f"WHEN count(*) FILTER (WHERE {counted} AND {as_double}) = {n} THEN 'double' "
                f"WHEN count(*) FILTER (WHERE {counted} AND {as_time}) = {n} THEN 'timestamp_ntz' "
                f"ELSE 'string' END AS tipo_proposto FROM {table}"
            )
    return "\nUNION ALL ".join(parts)


# Reference SQL (DuckDB dialect) for the proposed types of the text columns.
INFER_COLUMN_TYPES_SQL = _infer_types_sql()
