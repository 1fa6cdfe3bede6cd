"""Gold layer: generation per plant, per source and fuel, and per grid submarket and region.

All three start from the same per-plant sums of the valid readings. Aggregating before
joining the plant attributes means the fact is never shuffled by plant: partial
aggregation collapses a hot plant to one row per task before the exchange, and the joins
and roll-ups then run on one row per plant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.numeric import as_double, exact_sum, share_pct
from gridlake.operators.ranking import add_row_number, grand_total
from gridlake.operators.silver import SILVER_PLANTS_SQL, SILVER_READINGS_SQL
from gridlake.operators.sqlref import davg, dsum

GOLD_PLANT_COLUMNS = [
    "id_usina",
    "nome_usina",
    "fonte",
    "combustivel",
    "uf",
    "regiao",
    "submercado_sin",
    "potencia_instalada_mw",
    "geracao_total_mwh",
    "disponibilidade_media",
    "consumo_combustivel_total",
    "ranking",
    "pct_participacao",
]
GOLD_SOURCE_COLUMNS = [
    "fonte",
    "combustivel",
    "geracao_total_mwh",
    "geracao_media_mwh",
    "num_usinas",
    "disponibilidade_media",
]
GOLD_SUBMARKET_COLUMNS = [
    "submercado_sin",
    "regiao",
    "geracao_total_mwh",
    "num_usinas",
    "num_estados",
    "disponibilidade_media",
]

PLANT_ATTRIBUTES = ["nome_usina", "fonte", "combustivel", "uf", "regiao", "submercado_sin", "potencia_instalada_mw"]


def reading_totals(readings: DataFrame, *keys: str) -> DataFrame:
    """Per key: energy sum, reading count, availability sum, fuel sum.

    Exact decimal sums and counts rather than means, so coarser groups roll up exactly and
    per-reading means stay per reading.
    """
    return readings.groupBy(*keys).agg(
        exact_sum(F.col("geracao_mwh")).alias("g_sum"),
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col("disponibilidade")).alias("d_sum"),
        exact_sum(F.col("consumo_combustivel")).alias("fuel_sum"),
    )


def merged_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Totals of coarser groups from those of finer ones."""
    return totals.groupBy(*keys).agg(
        exact_sum(F.col("g_sum")).alias("g_sum"),
        F.sum("n").alias("n"),
        exact_sum(F.col("d_sum")).alias("d_sum"),
        exact_sum(F.col("fuel_sum")).alias("fuel_sum"),
    )


def plant_reading_totals(readings: DataFrame) -> DataFrame:
    """The totals of each id_usina (null is one group)."""
    return reading_totals(readings, "id_usina")


def plant_totals_with_attributes(totals: DataFrame, plants: DataFrame) -> DataFrame:
    """Per-plant gold measures with the plant's attributes; unranked."""
    attrs = plants.select("id_usina", *PLANT_ATTRIBUTES)
    return totals.join(attrs, "id_usina", "left").select(
        "id_usina",
        *PLANT_ATTRIBUTES,
        as_double(F.col("g_sum")).alias("geracao_total_mwh"),
        as_double(F.col("d_sum") / F.col("n")).alias("disponibilidade_media"),
        as_double(F.col("fuel_sum")).alias("consumo_combustivel_total"),
    )


def generation_order() -> list:
    """Generation order of plants: most energy first, ties to the smaller id, null id last."""
    return [F.col("geracao_total_mwh").desc_nulls_last(), F.col("id_usina").asc_nulls_last()]


def add_share(per_plant: DataFrame) -> DataFrame:
    """Add each plant's share of the grand total energy in percent, 2 decimals (null when
    the total is 0). The total is a scalar subquery, not a window over all rows."""
    total = grand_total(per_plant, "geracao_total_mwh")
    return per_plant.withColumn("pct_participacao", share_pct(F.col("geracao_total_mwh"), total))


def rank_and_share(per_plant: DataFrame) -> DataFrame:
    """Add ranking (1..n in generation order) and the share of the grand total."""
    ranked = add_row_number(per_plant, generation_order(), "ranking").withColumn("ranking", F.col("ranking").cast("int"))
    return add_share(ranked).select(*GOLD_PLANT_COLUMNS)


def gold_by_plant_from_totals(totals: DataFrame, plants: DataFrame) -> DataFrame:
    return rank_and_share(plant_totals_with_attributes(totals, plants))


def gold_by_plant(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """gold_geracao_por_usina: per plant energy, mean availability, fuel, rank and share."""
    return gold_by_plant_from_totals(plant_reading_totals(readings), plants)


def gold_by_source_from_totals(totals: DataFrame, plants: DataFrame) -> DataFrame:
    joined = totals.join(plants.select("id_usina", "fonte", "combustivel"), "id_usina", "left")
    return (
        joined.groupBy("fonte", "combustivel")
        .agg(
            as_double(exact_sum(F.col("g_sum"))).alias("geracao_total_mwh"),
            as_double(exact_sum(F.col("g_sum")) / F.sum("n")).alias("geracao_media_mwh"),
            # One row per plant after the per-plant aggregation: counting ids counts plants.
            F.count("id_usina").alias("num_usinas"),
            as_double(exact_sum(F.col("d_sum")) / F.sum("n")).alias("disponibilidade_media"),
        )
        .select(*GOLD_SOURCE_COLUMNS)
    )


def gold_by_source(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """gold_geracao_por_fonte: energy, mean per reading, plants and availability per
    (fonte, combustivel); spelling variants and nulls form their own groups."""
    return gold_by_source_from_totals(plant_reading_totals(readings), plants)


def gold_by_submarket_from_totals(totals: DataFrame, plants: DataFrame) -> DataFrame:
    joined = totals.join(plants.select("id_usina", "submercado_sin", "regiao", "uf"), "id_usina", "left")
    return (
        joined.groupBy("submercado_sin", "regiao")
        .agg(
            as_double(exact_sum(F.col("g_sum"))).alias("geracao_total_mwh"),
            F.count("id_usina").alias("num_usinas"),
            F.count_distinct("uf").alias("num_estados"),
            as_double(exact_sum(F.col("d_sum")) / F.sum("n")).alias("disponibilidade_media"),
        )
        .select(*GOLD_SUBMARKET_COLUMNS)
    )


def gold_by_submarket(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """gold_geracao_por_submercado: energy, plants, states and availability per
    (submercado_sin, regiao); a submarket may span several regions."""
    return gold_by_submarket_from_totals(plant_reading_totals(readings), plants)


def _ranked_energy(readings: DataFrame, suffix: str) -> DataFrame:
    """Energy, reading count and rank of each plant, in columns that end in suffix."""
    totals = plant_reading_totals(readings).select(
        "id_usina", as_double(F.col("g_sum")).alias("geracao_total_mwh"), F.col("n").alias(f"leituras_{suffix}s")
    )
    return add_row_number(totals, generation_order(), "_rank").select(
        F.col("id_usina").alias(f"_{suffix}"),
        F.lit(True).alias(f"_in_{suffix}"),
        F.col("geracao_total_mwh").alias(f"geracao_{suffix}_mwh"),
        f"leituras_{suffix}s",
        F.col("_rank").cast("int").alias(f"_rank_{suffix}"),
    )


def restatement_by_plant(readings: DataFrame, current: DataFrame, plants: DataFrame) -> DataFrame:
    """What corrections change in the published figures of each plant.

    readings are all valid readings as delivered, current holds each reading once in its latest version.
    A plant that one side lacks has null energy and rank and no readings there.
    """
    published, corrected = _ranked_energy(readings, "publicada"), _ranked_energy(current, "corrigida")
    energy = [F.coalesce(f"geracao_{side}_mwh", F.lit(0.0)) for side in ("publicada", "corrigida")]
    plant = F.when(F.col("_in_publicada"), F.col("_publicada")).otherwise(F.col("_corrigida"))
    return (
        published.join(corrected, F.col("_publicada").eqNullSafe(F.col("_corrigida")), "full")
        .withColumn("id_usina", plant)
        .join(plants.select("id_usina", "nome_usina"), "id_usina", "left")
        .select(
            "id_usina",
            "nome_usina",
            "geracao_publicada_mwh",
            "geracao_corrigida_mwh",
            F.round(energy[0] - energy[1], 3).alias("diferenca_mwh"),
            F.coalesce("leituras_publicadas", F.lit(0)).alias("leituras_publicadas"),
            F.coalesce("leituras_corrigidas", F.lit(0)).alias("leituras_corrigidas"),
            F.col("_rank_publicada").alias("ranking_publicado"),
            F.col("_rank_corrigida").alias("ranking_corrigido"),
        )
    )


# Reference SQL (DuckDB dialect) over the bronze tables registered as views.
GOLD_BY_PLANT_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL}), p AS ({SILVER_PLANTS_SQL}),
agg AS (
  SELECT id_usina, {dsum('geracao_mwh')} AS geracao_total_mwh, {davg('disponibilidade')} AS disponibilidade_media,
         {dsum('consumo_combustivel')} AS consumo_combustivel_total
  FROM s GROUP BY id_usina
),
j AS (
  SELECT a.id_usina, p.nome_usina, p.fonte, p.combustivel, p.uf, p.regiao, p.submercado_sin,
         p.potencia_instalada_mw, a.geracao_total_mwh, a.disponibilidade_media, a.consumo_combustivel_total
  FROM agg a LEFT JOIN p ON a.id_usina = p.id_usina
)
SELECT j.*,
       CAST(row_number() OVER (ORDER BY geracao_total_mwh DESC, id_usina ASC NULLS LAST) AS INTEGER) AS ranking,
       CASE WHEN sum(geracao_total_mwh) OVER () <> 0 THEN CAST(round(CAST(
         100 * geracao_total_mwh / sum(geracao_total_mwh) OVER () AS DECIMAL(38, 10)), 2) AS DOUBLE) END
         AS pct_participacao
FROM j
"""

GOLD_BY_SOURCE_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL}), p AS ({SILVER_PLANTS_SQL})
SELECT p.fonte, p.combustivel, {dsum('s.geracao_mwh')} AS geracao_total_mwh,
       {davg('s.geracao_mwh')} AS geracao_media_mwh,
       count(DISTINCT s.id_usina) AS num_usinas, {davg('s.disponibilidade')} AS disponibilidade_media
FROM s LEFT JOIN p ON s.id_usina = p.id_usina
GROUP BY p.fonte, p.combustivel
"""

GOLD_BY_SUBMARKET_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL}), p AS ({SILVER_PLANTS_SQL})
SELECT p.submercado_sin, p.regiao, {dsum('s.geracao_mwh')} AS geracao_total_mwh,
       count(DISTINCT s.id_usina) AS num_usinas, count(DISTINCT p.uf) AS num_estados,
       {davg('s.disponibilidade')} AS disponibilidade_media
FROM s LEFT JOIN p ON s.id_usina = p.id_usina
GROUP BY p.submercado_sin, p.regiao
"""

# Over the bronze tables and `atuais`, the current readings.
RESTATEMENT_BY_PLANT_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL}),
p AS (SELECT id_usina, {dsum('geracao_mwh')} AS g, count(*) AS n FROM s GROUP BY id_usina),
c AS (SELECT id_usina, {dsum('geracao_mwh')} AS g, count(*) AS n FROM atuais GROUP BY id_usina),
pr AS (SELECT *, row_number() OVER (ORDER BY g DESC, id_usina NULLS LAST) AS r FROM p),
cr AS (SELECT *, row_number() OVER (ORDER BY g DESC, id_usina NULLS LAST) AS r FROM c),
ids AS (SELECT id_usina FROM p UNION SELECT id_usina FROM c)
SELECT ids.id_usina, u.nome_usina, pr.g AS geracao_publicada_mwh, cr.g AS geracao_corrigida_mwh,
       CAST(round(CAST(coalesce(pr.g, 0) AS DECIMAL(38, 6)) - CAST(coalesce(cr.g, 0) AS DECIMAL(38, 6)), 3) AS DOUBLE)
         AS diferenca_mwh,
       coalesce(pr.n, 0) AS leituras_publicadas, coalesce(cr.n, 0) AS leituras_corrigidas,
       CAST(pr.r AS INTEGER) AS ranking_publicado, CAST(cr.r AS INTEGER) AS ranking_corrigido
FROM ids LEFT JOIN pr ON pr.id_usina IS NOT DISTINCT FROM ids.id_usina
LEFT JOIN cr ON cr.id_usina IS NOT DISTINCT FROM ids.id_usina
LEFT JOIN dim_usinas u ON u.id_usina = ids.id_usina
"""
