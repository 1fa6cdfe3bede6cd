"""Refresh every dashboard dataset from the published silver and gold tables in one run.

Each dataset is published as its own table (so a dashboard tool reads a small, ready
table), and the run returns one row per dataset with its table name and row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.operators import dashboard
from gridlake.sources.catalog import DEFAULT_SCHEMA, publish_table, read_table

# Dashboard dataset titles and the tables they are published as.
DATASETS = {
    "indicadores": "painel_indicadores",
    "geracao_por_fonte": "painel_geracao_por_fonte",
    "ranking_usinas": "painel_ranking_usinas",
    "geracao_por_submercado": "painel_geracao_por_submercado",
    "geracao_por_turno": "painel_geracao_por_turno",
    "disponibilidade_usinas": "painel_disponibilidade_usinas",
}


def build_datasets(readings: DataFrame, raw_plants: DataFrame, by_plant: DataFrame, by_source: DataFrame,
                   by_submarket: DataFrame) -> dict[str, DataFrame]:
    return {
        "indicadores": dashboard.kpi_summary(by_plant),
        "geracao_por_fonte": dashboard.generation_by_source(by_source),
        "ranking_usinas": dashboard.plant_ranking(by_plant),
        "geracao_por_submercado": dashboard.generation_by_submarket(by_submarket),
        "geracao_por_turno": dashboard.generation_by_shift(readings, raw_plants),
        "disponibilidade_usinas": dashboard.plant_availability(by_plant),
    }


def refresh_dashboard_datasets(spark: SparkSession, raw_plants: DataFrame, schema: str = DEFAULT_SCHEMA) -> DataFrame:
    """Publish the six datasets from the published tables; returns (conjunto, tabela, linhas)."""
    datasets = build_datasets(
        read_table(spark, schemas.SILVER_READINGS, schema),
        raw_plants,
        read_table(spark, schemas.GOLD_BY_PLANT, schema),
        read_table(spark, schemas.GOLD_BY_SOURCE, schema),
        read_table(spark, schemas.GOLD_BY_SUBMARKET, schema),
    )
    counts = None
    for order, (name, df) in enumerate(datasets.items()):
        table = DATASETS[name]
        published = publish_table(df, table, schema)
        one = published.agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(order).alias("_ord"), F.lit(name).alias("conjunto"), F.lit(table).alias("tabela"), "linhas"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts.orderBy("_ord").drop("_ord")
