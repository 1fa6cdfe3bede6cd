"""Business questions over the gold tables, each a small parameterised query."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.numeric import as_double, exact_sum, share_pct
from gridlake.operators import gold
from gridlake.operators.gold import GOLD_BY_PLANT_SQL, GOLD_BY_SOURCE_SQL, GOLD_BY_SUBMARKET_SQL
from gridlake.operators.silver import SILVER_PLANTS_SQL, SILVER_READINGS_SQL
from gridlake.operators.sqlref import davg, dsum, share


def top_plant(by_plant: DataFrame, metric: str = "geracao_total_mwh") -> DataFrame:
    """The plant with the largest metric (total energy by default); ties to the smaller id."""
    return (
        by_plant.filter(F.col("id_usina").isNotNull())
        .orderBy(F.col(metric).desc_nulls_last(), F.col("id_usina").asc())
        .limit(1)
        .select("id_usina", "nome_usina", "geracao_total_mwh", "pct_participacao")
    )


def _share_by(df: DataFrame, key: str) -> DataFrame:
    grouped = df.groupBy(key).agg(as_double(exact_sum(F.col("geracao_total_mwh"))).alias("geracao_total_mwh"))
    total = df.select(as_double(exact_sum(F.col("geracao_total_mwh")))).scalar()
    return grouped.withColumn("pct_participacao", share_pct(F.col("geracao_total_mwh"), total))


def source_share(by_source: DataFrame) -> DataFrame:
    """Each fonte's share of total generation (summed over fuels), percent with 2 decimals."""
    return _share_by(by_source, "fonte")


def fuel_share(by_source: DataFrame) -> DataFrame:
    """Each combustivel's share of total generation (summed over sources): the pie split."""
    return _share_by(by_source, "combustivel")


def submarket_share(by_submarket: DataFrame) -> DataFrame:
    """Each submarket's share of total generation, summed across the regions it spans."""
    return _share_by(by_submarket, "submercado_sin")


DEFAULT_FUELS = ("Gás Natural", "Carvão Mineral")


def compare_fuels(readings: DataFrame, plants: DataFrame, fuels: tuple[str, ...] = DEFAULT_FUELS) -> DataFrame:
    """Energy, mean energy per reading, mean availability and plant count per listed fuel."""
    totals = gold.plant_reading_totals(readings)
    joined = totals.join(plants.select("id_usina", "combustivel"), "id_usina", "inner").filter(
        F.col("combustivel").isin(list(fuels))
    )
    return joined.groupBy("combustivel").agg(
        as_double(exact_sum(F.col("g_sum"))).alias("geracao_total_mwh"),
        as_double(exact_sum(F.col("g_sum")) / F.sum("n")).alias("geracao_media_mwh"),
        as_double(exact_sum(F.col("d_sum")) / F.sum("n")).alias("disponibilidade_media"),
        F.count_distinct("id_usina").alias("num_usinas"),
    )


def top_submarket(by_submarket: DataFrame) -> DataFrame:
    """The submarket with the most energy over all its regions; ties to the smaller name."""
    return (
        by_submarket.filter(F.col("submercado_sin").isNotNull())
        .groupBy("submercado_sin")
        .agg(as_double(exact_sum(F.col("geracao_total_mwh"))).alias("geracao_total_mwh"))
        .orderBy(F.col("geracao_total_mwh").desc(), F.col("submercado_sin").asc())
        .limit(1)
    )


THERMAL = "Termelétrica"
SOLAR = "Solar"


def source_availability(by_plant: DataFrame, fonte: str = THERMAL) -> DataFrame:
    """Unweighted mean of plant mean availability for one source, and how many plants."""
    return by_plant.filter(F.col("fonte") == F.lit(fonte)).agg(
        F.lit(fonte).alias("fonte"),
        F.avg("disponibilidade_media").alias("disponibilidade_media"),
        F.count(F.lit(1)).alias("num_usinas"),
    )


def total_fuel(by_plant: DataFrame) -> DataFrame:
    """Total fuel consumed; fuels of different kinds are added as they are."""
    return by_plant.agg(as_double(exact_sum(F.col("consumo_combustivel_total"))).alias("consumo_combustivel_total"))


def top_plants_by_share(by_plant: DataFrame, k: int = 5) -> DataFrame:
    """The k plants with the largest share of the mix (ranks 1..k).

    Takes ranked gold rows, or unranked per-plant rows with their share: then the top k are
    taken with a distributed top-k first and numbered afterwards, over k rows only.
    """
    if "ranking" in by_plant.columns:
        top = by_plant.filter(F.col("ranking") <= k)
    else:
        first = by_plant.orderBy(*gold.generation_order()).limit(k)
        top = first.withColumn("ranking", F.row_number().over(Window.orderBy(*gold.generation_order())).cast("int"))
    return top.orderBy("ranking").select("ranking", "id_usina", "nome_usina", "pct_participacao")


def hourly_profile(readings: DataFrame, plants: DataFrame, fonte: str = SOLAR) -> DataFrame:
    """Total and mean energy and reading count by hour of day for one source.

    Night zeros stay in the mean. Readings are summed per (id_usina, hora) before the plant
    selection is applied, so the fact is never shuffled by plant.
    """
    per_plant_hour = (
        readings.filter(F.col("hora").isNotNull())
        .groupBy("id_usina", "hora")
        .agg(exact_sum(F.col("geracao_mwh")).alias("g"), F.count(F.lit(1)).alias("n"))
    )
    chosen = plants.filter(F.col("fonte") == F.lit(fonte)).select("id_usina")
    return (
        per_plant_hour.join(chosen, "id_usina", "left_semi")
        .groupBy("hora")
        .agg(
            as_double(exact_sum(F.col("g"))).alias("geracao_total_mwh"),
            as_double(exact_sum(F.col("g")) / F.sum("n")).alias("geracao_media_mwh"),
            F.sum("n").alias("num_leituras"),
        )
    )


# Reference SQL (DuckDB dialect) over the bronze tables registered as views.
TOP_PLANT_SQL = f"""
WITH g AS ({GOLD_BY_PLANT_SQL})
SELECT id_usina, nome_usina, geracao_total_mwh, pct_participacao FROM g
WHERE id_usina IS NOT NULL ORDER BY geracao_total_mwh DESC, id_usina LIMIT 1
"""


def _share_sql(gold_sql: str, key: str) -> str:
    return f"""
WITH g AS ({gold_sql})
SELECT {key}, {dsum('geracao_total_mwh')} AS geracao_total_mwh,
       {share('sum(geracao_total_mwh)', '(SELECT sum(geracao_total_mwh) FROM g)')} AS pct_participacao
FROM g GROUP BY {key}
"""


SOURCE_SHARE_SQL = _share_sql(GOLD_BY_SOURCE_SQL, "fonte")
FUEL_SHARE_SQL = _share_sql(GOLD_BY_SOURCE_SQL, "combustivel")
SUBMARKET_SHARE_SQL = _share_sql(GOLD_BY_SUBMARKET_SQL, "submercado_sin")

COMPARE_FUELS_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL}), p AS ({SILVER_PLANTS_SQL})
SELECT p.combustivel, {dsum('s.geracao_mwh')} AS geracao_total_mwh, {davg('s.geracao_mwh')} AS geracao_media_mwh,
       {davg('s.disponibilidade')} AS disponibilidade_media, count(DISTINCT s.id_usina) AS num_usinas
FROM s JOIN p ON s.id_usina = p.id_usina
WHERE p.combustivel IN ('Gás Natural', 'Carvão Mineral')
GROUP BY p.combustivel
"""

TOP_SUBMARKET_SQL = f"""
WITH g AS ({GOLD_BY_SUBMARKET_SQL})
SELECT submercado_sin, {dsum('geracao_total_mwh')} AS geracao_total_mwh FROM g
WHERE submercado_sin IS NOT NULL GROUP BY submercado_sin
ORDER BY geracao_total_mwh DESC, submercado_sin LIMIT 1
"""

THERMAL_AVAILABILITY_SQL = f"""
WITH g AS ({GOLD_BY_PLANT_SQL})
SELECT 'Termelétrica' AS fonte, avg(disponibilidade_media) AS disponibilidade_media, count(*) AS num_usinas
FROM g WHERE fonte = 'Termelétrica'
"""

TOTAL_FUEL_SQL = f"""
WITH g AS ({GOLD_BY_PLANT_SQL}) SELECT {dsum('consumo_combustivel_total')} AS consumo_combustivel_total FROM g
"""

TOP_PLANTS_BY_SHARE_SQL = f"""
WITH g AS ({GOLD_BY_PLANT_SQL})
SELECT ranking, id_usina, nome_usina, pct_participacao FROM g WHERE ranking <= 5 ORDER BY ranking
"""

SOLAR_HOURLY_PROFILE_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL}), p AS ({SILVER_PLANTS_SQL})
SELECT hora, {dsum('geracao_mwh')} AS geracao_total_mwh, {davg('geracao_mwh')} AS geracao_media_mwh,
       count(*) AS num_leituras
FROM s WHERE hora IS NOT NULL AND id_usina IN (SELECT id_usina FROM p WHERE fonte = 'Solar')
GROUP BY hora
"""
