"""Rebuild the three silver and three gold tables from bronze, in a fixed order.

Each step stores its rows and the next steps read them back, so every gold table starts from stored
silver files rather than from a recomputed lineage: a lost executor costs at most the step that was
running. Only when all six are stored do the tables switch to them, so a run that fails half-way
leaves all old tables in place. Re-running replaces every table and gives identical contents.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.functions.numeric import as_double, exact_sum
from gridlake.functions.quality import valid_reading
from gridlake.operators import gold, silver
from gridlake.sources.bronze import Bronze, load_bronze_from_catalog
from gridlake.sources.catalog import (
    DEFAULT_SCHEMA,
    DEFAULT_VERSIONS,
    Version,
    ensure_schema,
    publish_table,
    read_table,
    remove_replaced_versions,
    schema_name,
    switch_table,
    table_exists,
    write_version,
)
from gridlake.sources.ingest import ingest_files

# Catalog descriptions of the published tables, in Portuguese like the data.
TABLE_COMMENTS = {
    schemas.SILVER_READINGS: "Leituras horárias válidas, com data e hora tipadas, partes da data e turno.",
    schemas.SILVER_PLANTS: "Usinas com região, submercado do SIN, população do município e idade em anos.",
    schemas.SILVER_UNIT_PERFORMANCE: "Desempenho por unidade geradora: energia, disponibilidade, fator de capacidade e "
    "diferença para a disponibilidade de referência do fabricante.",
    schemas.GOLD_BY_PLANT: "Geração total, disponibilidade média, consumo de combustível, ranking e participação "
    "percentual por usina.",
    schemas.GOLD_BY_SOURCE: "Geração total e média por leitura, número de usinas e disponibilidade média por fonte "
    "e combustível.",
    schemas.GOLD_BY_SUBMARKET: "Geração total, número de usinas e de estados e disponibilidade média por submercado "
    "do SIN e região.",
}

COLUMN_COMMENTS = {
    schemas.GOLD_BY_PLANT: {
        "geracao_total_mwh": "Soma de geracao_mwh das leituras válidas desta usina; leituras repetidas contam.",
        "disponibilidade_media": "Média simples da fração de cada hora em que as unidades podiam gerar.",
        "pct_participacao": "Quanto esta usina pesa na soma de todas as usinas: 100 seria a frota inteira.",
        "ranking": "Lugar na lista ordenada da usina que mais gerou para a que menos gerou.",
    },
    schemas.GOLD_BY_SOURCE: {
        "geracao_total_mwh": "Soma de geracao_mwh das usinas que têm esta fonte e este combustível.",
    },
    schemas.GOLD_BY_SUBMARKET: {
        "geracao_total_mwh": "Soma de geracao_mwh das usinas cujo município fica neste submercado e região.",
    },
}

# Readings are stored by month, so that questions about a month read only that month.
PARTITION_COLUMNS = {schemas.SILVER_READINGS: ("ano", "mes")}

GOLD_TABLES = (schemas.GOLD_BY_PLANT, schemas.GOLD_BY_SOURCE, schemas.GOLD_BY_SUBMARKET)

log = logging.getLogger(__name__)


def publish(df: DataFrame, table: str, schema: str) -> DataFrame:
    """Publish one derived table with its layout and catalog comments."""
    return publish_table(
        df,
        table,
        schema,
        comment=TABLE_COMMENTS.get(table),
        column_comments=COLUMN_COMMENTS.get(table),
        partition_by=PARTITION_COLUMNS.get(table, ()),
    )


@dataclass
class SilverReadingsResult:
    table: DataFrame
    rows_read: int
    rows_kept: int
    metrics: dict = field(default_factory=dict)

    @property
    def rows_rejected(self) -> int:
        return self.rows_read - self.rows_kept


def publish_silver_readings(fact: DataFrame, schema: str = DEFAULT_SCHEMA) -> SilverReadingsResult:
    """Publish silver_geracao and count read, kept and rejected rows in the same pass."""
    seen = Observation("silver_geracao")
    counted = fact.observe(
        seen,
        F.count(F.lit(1)).alias("lidas"),
        F.count_if(valid_reading()).alias("aceitas"),
    )
    table = publish(silver.silver_readings(counted), schemas.SILVER_READINGS, schema)
    metrics = seen.get
    result = SilverReadingsResult(table, int(metrics["lidas"]), int(metrics["aceitas"]), metrics)
    log.info(
        "%s: %d readings read, %d kept, %d rejected",
        schemas.SILVER_READINGS,
        result.rows_read,
        result.rows_kept,
        result.rows_rejected,
    )
    return result


def refresh_medallion_tables(
    spark: SparkSession,
    bronze: Bronze,
    schema: str = DEFAULT_SCHEMA,
    as_of_year: int | None = None,
    versions: int = DEFAULT_VERSIONS,
) -> DataFrame:
    """Run the six builds in order and return (tabela, linhas) for each derived table.

    Row counts are observed while each table is written, so no table is scanned again. Of the versions
    that this process has published of each table, the latest `versions` stay stored.
    """
    schema = ensure_schema(spark, schema)
    written: dict[str, Version] = {}
    counts: dict[str, int] = {}

    def write(df: DataFrame, table: str) -> DataFrame:
        seen = Observation(f"written_{table}")
        counted = df.observe(seen, F.count(F.lit(1)).alias("linhas"))
        written[table] = write_version(counted, table, schema, PARTITION_COLUMNS.get(table, ()))
        counts[table] = int(seen.get["linhas"])
        return written[table].rows

    readings = write(silver.silver_readings(bronze.fact), schemas.SILVER_READINGS)
    plants = write(silver.silver_plants(bronze.plants, bronze.towns, as_of_year), schemas.SILVER_PLANTS)
    write(
        silver.silver_unit_performance(readings, bronze.units, bronze.manufacturers), schemas.SILVER_UNIT_PERFORMANCE
    )
    # The three gold tables share one per-plant aggregation of the stored silver readings.
    totals = gold.plant_reading_totals(readings).persist()
    try:
        write(gold.gold_by_plant_from_totals(totals, plants), schemas.GOLD_BY_PLANT)
        write(gold.gold_by_source_from_totals(totals, plants), schemas.GOLD_BY_SOURCE)
        write(gold.gold_by_submarket_from_totals(totals, plants), schemas.GOLD_BY_SUBMARKET)
    finally:
        totals.unpersist()
    for table, version in written.items():
        switch_table(spark, version, TABLE_COMMENTS.get(table), COLUMN_COMMENTS.get(table))
        remove_replaced_versions(spark, table, schema, versions)
    missing = [t for t in schemas.DERIVED_TABLES if not table_exists(spark, t, schema)]
    if missing:
        raise RuntimeError(f"refresh finished without tables {missing}")
    return spark.createDataFrame([(t, counts[t]) for t in schemas.DERIVED_TABLES], "tabela string, linhas bigint")


# The column of each derived table whose sum is the energy of all valid readings.
ENERGY_COLUMNS = {
    schemas.SILVER_READINGS: "geracao_mwh",
    schemas.SILVER_UNIT_PERFORMANCE: "geracao_total_mwh",
    schemas.GOLD_BY_PLANT: "geracao_total_mwh",
    schemas.GOLD_BY_SOURCE: "geracao_total_mwh",
    schemas.GOLD_BY_SUBMARKET: "geracao_total_mwh",
}


def refresh_from_landing_files(
    spark: SparkSession,
    sources: Mapping[str, tuple[str, str]],
    schema: str,
    catalog: str | None = None,
    as_of_year: int | None = None,
) -> DataFrame:
    """Load the five landing files and rebuild all derived tables from them in one schema.

    sources maps each bronze table to its (format, path). The schema's name may be free text and is
    created if missing, in the session's current catalog unless another is named. The derived tables are
    built from the bronze tables as the catalog holds them. Returns one row per table: esquema, tabela,
    camada (bronze, silver or gold), linhas and geracao_total_mwh, the energy in it, which is the same
    in all derived tables that hold energy.
    """
    target = ensure_schema(spark, schema_name(schema, catalog))
    bronze = ingest_files(spark, sources, target)
    derived = refresh_medallion_tables(spark, load_bronze_from_catalog(spark, target), target, as_of_year)
    energy = None
    for table, column in ENERGY_COLUMNS.items():
        total = as_double(exact_sum(F.col(column))).alias("geracao_total_mwh")
        one = read_table(spark, table, target).agg(total).withColumn("tabela", F.lit(table))
        energy = one if energy is None else energy.unionByName(one)
    layer = F.when(F.col("tabela").isin(*schemas.BRONZE_TABLES), "bronze").otherwise(
        F.substring_index("tabela", "_", 1)
    )
    return (
        bronze.unionByName(derived)
        .join(energy, "tabela", "left")
        .select(
            F.lit(target.rpartition(".")[2]).alias("esquema"),
            "tabela",
            layer.alias("camada"),
            "linhas",
            "geracao_total_mwh",
        )
    )


def derived_table_counts(spark: SparkSession, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """For each of the six derived tables: tabela, existe and linhas (null when missing).

    The row counts of all existing tables are computed in one job.
    """
    counts = None
    for name in schemas.DERIVED_TABLES:
        if table_exists(spark, name, schema):
            one = read_table(spark, name, schema).agg(F.count(F.lit(1)).alias("linhas")).select(
                F.lit(name).alias("tabela"), "linhas"
            )
            counts = one if counts is None else counts.unionByName(one)
    names = spark.createDataFrame([(n, i) for i, n in enumerate(schemas.DERIVED_TABLES)], "tabela string, _ord int")
    if counts is None:
        counts = spark.createDataFrame([], "tabela string, linhas bigint")
    return (
        names.join(counts, "tabela", "left")
        .orderBy("_ord")
        .select("tabela", F.col("linhas").isNotNull().alias("existe"), "linhas")
    )


def gold_comments(spark: SparkSession, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """The comments the catalog holds on the gold tables and their columns."""
    rows = []
    for table in GOLD_TABLES:
        if not table_exists(spark, table, schema):
            continue
        description = spark.catalog.getTable(f"{schema}.{table}").description
        if description:
            rows.append((table, None, description))
        for column in spark.catalog.listColumns(f"{schema}.{table}"):
            if column.description:
                rows.append((table, column.name, column.description))
    return spark.createDataFrame(rows, "tabela string, coluna string, comentario string")


def _counts_sql(with_exists: bool) -> str:
    builds = [
        (schemas.SILVER_READINGS, silver.SILVER_READINGS_SQL),
        (schemas.SILVER_PLANTS, silver.SILVER_PLANTS_SQL),
        (schemas.SILVER_UNIT_PERFORMANCE, silver.UNIT_PERFORMANCE_SQL),
        (schemas.GOLD_BY_PLANT, gold.GOLD_BY_PLANT_SQL),
        (schemas.GOLD_BY_SOURCE, gold.GOLD_BY_SOURCE_SQL),
        (schemas.GOLD_BY_SUBMARKET, gold.GOLD_BY_SUBMARKET_SQL),
    ]
    exists = "TRUE AS existe, " if with_exists else ""
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS tabela, {exists}count(*) AS linhas FROM ({sql}) AS t{i}"
        for i, (table, sql) in enumerate(builds)
    )


# Reference SQL (DuckDB dialect): the row count of each derived table, from the build SQL.
REFRESH_COUNTS_SQL = _counts_sql(with_exists=False)
DERIVED_TABLES_REPORT_SQL = _counts_sql(with_exists=True)
