"""Publishing only deliveries that pass a check.

A delivery is all readings of one landing file. Each is judged by itself, before any row is published;
those with too many invalid readings are held back whole, in a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake import schemas
from gridlake.functions.numeric import as_double, exact_sum
from gridlake.functions.quality import valid_reading
from gridlake.operators import gold, silver
from gridlake.operators.sqlref import dsum
from gridlake.plans.medallion import publish
from gridlake.session import write_once
from gridlake.sources.catalog import DEFAULT_SCHEMA

HELD_BACK_TABLE = "entregas_retidas"


def judge_deliveries(fact: DataFrame, limit: float) -> DataFrame:
    """Per landing file: its rows, those that the silver rules reject, and whether it is accepted."""
    rejected = F.count_if(~F.coalesce(valid_reading(), F.lit(False)))
    return (
        fact.groupBy("arquivo_origem")
        .agg(F.count(F.lit(1)).alias("linhas"), rejected.alias("linhas_rejeitadas"))
        .withColumn("aceita", F.col("linhas_rejeitadas") / F.col("linhas") <= F.lit(float(limit)))
    )


def publish_checked_deliveries(
    spark: SparkSession, fact: DataFrame, plants: DataFrame, limit: float = 0.02, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Publish silver_geracao and gold_geracao_por_usina from accepted deliveries only.

    plants is silver_usinas. Returns one row per delivery: the verdict, and what of it was published.
    """
    verdicts = write_once(judge_deliveries(fact, limit), "verdicts")
    accepted = verdicts.where("aceita").select("arquivo_origem")
    held_back = verdicts.where("NOT aceita").select("arquivo_origem")
    publish(fact.join(held_back, "arquivo_origem", "left_semi").select(fact.columns), HELD_BACK_TABLE, schema)
    readings = publish(
        silver.silver_readings(fact.join(accepted, "arquivo_origem", "left_semi")), schemas.SILVER_READINGS, schema
    )
    publish(gold.gold_by_plant(readings, plants), schemas.GOLD_BY_PLANT, schema)
    published = readings.groupBy("arquivo_origem").agg(
        F.count(F.lit(1)).alias("linhas_publicadas"),
        as_double(exact_sum(F.col("geracao_mwh"))).alias("geracao_publicada_mwh"),
    )
    return verdicts.join(published, "arquivo_origem", "left").na.fill(
        {"linhas_publicadas": 0, "geracao_publicada_mwh": 0.0}
    )


# Reference SQL (DuckDB dialect) over the bronze tables registered as views.
CHECKED_DELIVERIES_SQL = f"""
WITH s AS (SELECT arquivo_origem, count(*) AS n, {dsum('geracao_mwh')} AS g
           FROM ({silver.SILVER_READINGS_SQL}) r GROUP BY arquivo_origem),
f AS (SELECT arquivo_origem, count(*) AS linhas FROM fato_geracao GROUP BY arquivo_origem),
v AS (SELECT f.*, linhas - coalesce(n, 0) AS linhas_rejeitadas, (linhas - coalesce(n, 0)) / linhas <= 0.02 AS aceita, n, g
      FROM f LEFT JOIN s ON s.arquivo_origem = f.arquivo_origem)
SELECT arquivo_origem, linhas, linhas_rejeitadas, aceita,
       CASE WHEN aceita THEN coalesce(n, 0) ELSE 0 END AS linhas_publicadas,
       CASE WHEN aceita THEN coalesce(g, 0) ELSE 0 END AS geracao_publicada_mwh
FROM v
"""
