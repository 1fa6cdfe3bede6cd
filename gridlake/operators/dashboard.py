"""Dashboard datasets: headline figures, charts by source, submarket, shift and plant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.numeric import as_double, exact_sum, share_pct
from gridlake.functions.text import format_pt_br
from gridlake.functions.time import shift_order
from gridlake.operators import gold
from gridlake.operators.gold import GOLD_BY_PLANT_SQL, GOLD_BY_SOURCE_SQL, GOLD_BY_SUBMARKET_SQL
from gridlake.operators.silver import SILVER_PLANTS_SQL, SILVER_READINGS_SQL
from gridlake.operators.sqlref import davg, dec_sum, dsum, rounded, share
from gridlake.session import write_once


def kpi_summary(by_plant: DataFrame) -> DataFrame:
    """One row: total energy (2 dp), distinct plant names, mean of plant mean availability
    (4 dp) and total fuel (2 dp). Plants sharing a name count once; null names not at all."""
    return by_plant.agg(
        as_double(F.round(exact_sum(F.col("geracao_total_mwh")), 2)).alias("geracao_total_mwh"),
        F.count_distinct("nome_usina").alias("usinas_ativas"),
        F.round(F.avg("disponibilidade_media"), 4).alias("disponibilidade_media"),
        as_double(F.round(exact_sum(F.col("consumo_combustivel_total")), 2)).alias("combustivel_total"),
    )


def kpi_summary_pt_br(by_plant: DataFrame) -> DataFrame:
    """The headline figures as Brazilian text: '48.230 MWh', '15', '95,3%', '12.977'."""
    raw = by_plant.agg(
        exact_sum(F.col("geracao_total_mwh")).alias("g"),
        F.count_distinct("nome_usina").alias("n"),
        F.avg("disponibilidade_media").alias("d"),
        exact_sum(F.col("consumo_combustivel_total")).alias("f"),
    )
    return raw.select(
        format_pt_br(F.col("g"), 0, " MWh").alias("geracao_total"),
        F.col("n").cast("string").alias("usinas_ativas"),
        format_pt_br(F.col("d") * 100, 1, "%").alias("disponibilidade_media"),
        format_pt_br(F.col("f"), 0).alias("combustivel_total"),
    )


def generation_by_source(by_source: DataFrame) -> DataFrame:
    """Energy (2 dp) and plants per (fonte, combustivel), largest unrounded total first."""
    return by_source.orderBy(
        F.col("geracao_total_mwh").desc(), F.col("fonte").asc_nulls_first(), F.col("combustivel").asc_nulls_first()
    ).select("fonte", "combustivel", F.round("geracao_total_mwh", 2).alias("geracao_mwh"), "num_usinas")


def plant_ranking(by_plant: DataFrame) -> DataFrame:
    """Plants by rank with name, source, state, energy (2 dp) and share."""
    return by_plant.orderBy("ranking").select(
        "ranking",
        "nome_usina",
        "fonte",
        "uf",
        F.round("geracao_total_mwh", 2).alias("geracao_mwh"),
        "pct_participacao",
    )


def generation_by_submarket(by_submarket: DataFrame) -> DataFrame:
    """Energy (2 dp), plants and states per (submercado_sin, regiao), largest first."""
    return by_submarket.orderBy(
        F.col("geracao_total_mwh").desc(),
        F.col("submercado_sin").asc_nulls_first(),
        F.col("regiao").asc_nulls_first(),
    ).select(
        "submercado_sin",
        "regiao",
        F.round("geracao_total_mwh", 2).alias("geracao_mwh"),
        "num_usinas",
        "num_estados",
    )


def shift_sums(readings: DataFrame) -> DataFrame:
    """Exact energy sums per (id_usina, turno); they merge across batches."""
    return readings.groupBy("id_usina", "turno").agg(exact_sum(F.col("geracao_mwh")).alias("g"))


def generation_by_shift_from_sums(sums: DataFrame, raw_plants: DataFrame) -> DataFrame:
    """Energy (2 dp) per (turno, fonte) from per-plant shift sums, in dashboard order."""
    joined = sums.join(raw_plants.select("id_usina", "fonte"), "id_usina", "left")
    return (
        joined.groupBy("turno", "fonte")
        .agg(as_double(F.round(exact_sum(F.col("g")), 2)).alias("geracao_mwh"))
        .orderBy(shift_order(F.col("turno")), F.col("turno").asc_nulls_first(), F.col("fonte").asc_nulls_first())
    )


def generation_by_shift(readings: DataFrame, raw_plants: DataFrame) -> DataFrame:
    """Energy (2 dp) per (turno, fonte), fonte taken from the raw plant registry.

    Readings are first summed per (id_usina, turno) so only per-plant rows meet the registry.
    Order: dawn, morning, afternoon, other shifts; then fonte with nulls first.
    """
    return generation_by_shift_from_sums(shift_sums(readings), raw_plants)


def plant_availability(by_plant: DataFrame) -> DataFrame:
    """Each plant's mean availability in percent (1 dp), highest first, ties by id."""
    return by_plant.orderBy(
        F.col("disponibilidade_media").desc_nulls_last(), F.col("id_usina").asc_nulls_last()
    ).select("nome_usina", "fonte", F.round(F.col("disponibilidade_media") * 100, 1).alias("disponibilidade_pct"))


def expected_availability(units: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Per plant, the mean reference availability of its units' manufacturers (units whose
    manufacturer is known and has a reference; each unit counts once)."""
    refs = manufacturers.filter(F.col("fator_disponibilidade_ref").isNotNull()).select(
        "fabricante", "fator_disponibilidade_ref"
    )
    return (
        units.select("id_unidade", "id_usina", "fabricante")
        .join(refs, "fabricante", "inner")
        .groupBy("id_usina")
        .agg(F.avg("fator_disponibilidade_ref").alias("disponibilidade_esperada"))
    )


def plants_below_expected_availability(
    by_plant: DataFrame, units: DataFrame, manufacturers: DataFrame
) -> DataFrame:
    """Plants whose mean availability is strictly below what their manufacturers lead one
    to expect; plants with no expectation are left out."""
    expected = expected_availability(units, manufacturers)
    return (
        by_plant.filter(F.col("id_usina").isNotNull())
        .join(expected, "id_usina", "inner")
        .filter(F.col("disponibilidade_media") < F.col("disponibilidade_esperada"))
        .select("id_usina", "nome_usina", "disponibilidade_media", "disponibilidade_esperada")
    )


def filter_plants(
    plants: DataFrame, fonte: str | None = None, uf: str | None = None, submercado: str | None = None
) -> DataFrame:
    """Plants matching every given selection, compared exactly."""
    selected = plants
    if fonte is not None:
        selected = selected.filter(F.col("fonte") == F.lit(fonte))
    if uf is not None:
        selected = selected.filter(F.col("uf") == F.lit(uf))
    if submercado is not None:
        selected = selected.filter(F.col("submercado_sin") == F.lit(submercado))
    return selected


def filtered_plant_dashboard(
    readings: DataFrame,
    plants: DataFrame,
    fonte: str | None = None,
    uf: str | None = None,
    submercado: str | None = None,
) -> DataFrame:
    """The per-plant gold table recomputed for one selection, ranked and shared within it.

    Readings are summed per plant first and only then restricted to the selected plants, so
    the selection never forces a shuffle of the fact.
    """
    selected = filter_plants(plants, fonte, uf, submercado)
    totals = gold.plant_reading_totals(readings).join(selected.select("id_usina"), "id_usina", "left_semi")
    return gold.gold_by_plant_from_totals(totals, selected)


# The columns of the combined dashboard result, in order, with their types.
DATASET_COLUMNS = {
    "ranking": "int",
    "nome_usina": "string",
    "fonte": "string",
    "combustivel": "string",
    "uf": "string",
    "submercado_sin": "string",
    "regiao": "string",
    "turno": "string",
    "geracao_mwh": "double",
    "pct_participacao": "double",
    "num_usinas": "bigint",
    "num_estados": "bigint",
    "disponibilidade_pct": "double",
    "geracao_total_mwh": "double",
    "usinas_ativas": "bigint",
    "disponibilidade_media": "double",
    "combustivel_total": "double",
}


def filtered_datasets(
    readings: DataFrame,
    plants: DataFrame,
    fonte: str | None = None,
    uf: str | None = None,
    submercado: str | None = None,
) -> dict[str, DataFrame]:
    """The six dashboard datasets for one selection; ranks, shares and counts lie within it.

    The readings are scanned once, into one row per selected plant and shift. These rows are stored and
    feed every dataset.
    """
    selected = filter_plants(plants, fonte, uf, submercado)
    shifts = write_once(
        gold.reading_totals(readings, "id_usina", "turno").join(selected.select("id_usina"), "id_usina", "left_semi"),
        "selected-shifts",
    )
    totals = gold.merged_totals(shifts, "id_usina")
    by_plant = gold.gold_by_plant_from_totals(totals, selected)
    return {
        "kpi_summary": kpi_summary(by_plant),
        "generation_by_source": generation_by_source(gold.gold_by_source_from_totals(totals, selected)),
        "plant_ranking": plant_ranking(by_plant),
        "generation_by_submarket": generation_by_submarket(gold.gold_by_submarket_from_totals(totals, selected)),
        "generation_by_shift": generation_by_shift_from_sums(shifts.withColumnRenamed("g_sum", "g"), selected),
        "plant_availability": plant_availability(by_plant),
    }


def combined_datasets(datasets: dict[str, DataFrame]) -> DataFrame:
    """All rows of several dashboard datasets: conjunto names the dataset, and columns it lacks are null."""
    combined = None
    for name, dataset in datasets.items():
        columns = [
            (F.col(c) if c in dataset.columns else F.lit(None)).cast(data_type).alias(c)
            for c, data_type in DATASET_COLUMNS.items()
        ]
        rows = dataset.select(F.lit(name).alias("conjunto"), *columns)
        combined = rows if combined is None else combined.unionByName(rows)
    return combined


def plant_count(by_plant: DataFrame) -> DataFrame:
    """Number of rows of the per-plant gold table, the null-plant group included."""
    return by_plant.agg(F.count(F.lit(1)).alias("total_usinas"))


def generation_by_state(by_plant: DataFrame) -> DataFrame:
    """Energy, plant count and share of the total per state (exact text, null a group)."""
    per_state = by_plant.groupBy("uf").agg(
        as_double(exact_sum(F.col("geracao_total_mwh"))).alias("geracao_total_mwh"),
        F.count("id_usina").alias("num_usinas"),
    )
    total = by_plant.select(as_double(exact_sum(F.col("geracao_total_mwh")))).scalar()
    return per_state.withColumn("pct_participacao", share_pct(F.col("geracao_total_mwh"), total))


# Reference SQL (DuckDB dialect) over the bronze tables registered as views.
KPI_SUMMARY_SQL = f"""
WITH g AS ({GOLD_BY_PLANT_SQL})
SELECT {rounded(dec_sum('geracao_total_mwh'), 2)} AS geracao_total_mwh, count(DISTINCT nome_usina) AS usinas_ativas,
       {rounded('avg(disponibilidade_media)', 4)} AS disponibilidade_media,
       {rounded(dec_sum('consumo_combustivel_total'), 2)} AS combustivel_total
FROM g
"""

KPI_SUMMARY_PT_BR_SQL = f"""
WITH g AS ({GOLD_BY_PLANT_SQL}),
k AS (SELECT {dec_sum('geracao_total_mwh')} AS g, count(DISTINCT nome_usina) AS n,
             avg(disponibilidade_media) AS d, {dec_sum('consumo_combustivel_total')} AS f FROM g)
SELECT translate(format('{{:,.0f}}', {rounded('g', 0)}), ',.', '.,') || ' MWh' AS geracao_total,
       CAST(n AS VARCHAR) AS usinas_ativas,
       translate(format('{{:,.1f}}', {rounded('d * 100', 1)}), ',.', '.,') || '%' AS disponibilidade_media,
       translate(format('{{:,.0f}}', {rounded('f', 0)}), ',.', '.,') AS combustivel_total
FROM k
"""

GENERATION_BY_SOURCE_SQL = f"""
WITH g AS ({GOLD_BY_SOURCE_SQL})
SELECT fonte, combustivel, {rounded('geracao_total_mwh', 2)} AS geracao_mwh, num_usinas
FROM g ORDER BY geracao_total_mwh DESC, fonte NULLS FIRST, combustivel NULLS FIRST
"""

PLANT_RANKING_SQL = f"""
WITH g AS ({GOLD_BY_PLANT_SQL})
SELECT ranking, nome_usina, fonte, uf, {rounded('geracao_total_mwh', 2)} AS geracao_mwh, pct_participacao
FROM g ORDER BY ranking
"""

GENERATION_BY_SUBMARKET_SQL = f"""
WITH g AS ({GOLD_BY_SUBMARKET_SQL})
SELECT submercado_sin, regiao, {rounded('geracao_total_mwh', 2)} AS geracao_mwh, num_usinas, num_estados
FROM g ORDER BY geracao_total_mwh DESC, submercado_sin NULLS FIRST, regiao NULLS FIRST
"""

GENERATION_BY_SHIFT_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL})
SELECT s.turno, p.fonte, {rounded(dec_sum('s.geracao_mwh'), 2)} AS geracao_mwh
FROM s LEFT JOIN dim_usinas p ON s.id_usina = p.id_usina
GROUP BY s.turno, p.fonte
ORDER BY CASE s.turno WHEN 'Madrugada' THEN 0 WHEN 'Manhã' THEN 1 WHEN 'Tarde' THEN 2 ELSE 3 END,
         s.turno NULLS FIRST, p.fonte NULLS FIRST
"""

PLANT_AVAILABILITY_SQL = f"""
WITH g AS ({GOLD_BY_PLANT_SQL})
SELECT nome_usina, fonte, {rounded('disponibilidade_media * 100', 1)} AS disponibilidade_pct
FROM g ORDER BY disponibilidade_media DESC NULLS LAST, id_usina NULLS LAST
"""

PLANTS_BELOW_EXPECTED_AVAILABILITY_SQL = f"""
WITH g AS ({GOLD_BY_PLANT_SQL}),
e AS (SELECT u.id_usina, avg(m.fator_disponibilidade_ref) AS disponibilidade_esperada
      FROM dim_unidades_geradoras u JOIN enriquecimento_fabricantes m ON u.fabricante = m.fabricante
      WHERE m.fator_disponibilidade_ref IS NOT NULL GROUP BY u.id_usina)
SELECT g.id_usina, g.nome_usina, g.disponibilidade_media, e.disponibilidade_esperada
FROM g JOIN e ON g.id_usina = e.id_usina
WHERE g.disponibilidade_media < e.disponibilidade_esperada
"""

FILTERED_PLANT_DASHBOARD_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL}), p AS ({SILVER_PLANTS_SQL}),
sel AS (SELECT * FROM p WHERE fonte = 'Solar'),
agg AS (SELECT id_usina, {dsum('geracao_mwh')} AS geracao_total_mwh,
               {davg('disponibilidade')} AS disponibilidade_media,
               {dsum('consumo_combustivel')} AS consumo_combustivel_total
        FROM s WHERE id_usina IN (SELECT id_usina FROM sel) GROUP BY id_usina),
j AS (SELECT a.id_usina, p.nome_usina, p.fonte, p.combustivel, p.uf, p.regiao, p.submercado_sin,
             p.potencia_instalada_mw, a.geracao_total_mwh, a.disponibilidade_media, a.consumo_combustivel_total
      FROM agg a JOIN sel p ON a.id_usina = p.id_usina)
SELECT j.*,
       CAST(row_number() OVER (ORDER BY geracao_total_mwh DESC, id_usina ASC NULLS LAST) AS INTEGER) AS ranking,
       {share('geracao_total_mwh', 'sum(geracao_total_mwh) OVER ()')} AS pct_participacao
FROM j
"""



def _filtered_datasets_sql(condition: str) -> str:
    """The SQL of all six datasets over the readings of the plants that meet a condition."""
    datasets = {
        "kpi_summary": KPI_SUMMARY_SQL,
        "generation_by_source": GENERATION_BY_SOURCE_SQL,
        "plant_ranking": PLANT_RANKING_SQL,
        "generation_by_submarket": GENERATION_BY_SUBMARKET_SQL,
        "generation_by_shift": GENERATION_BY_SHIFT_SQL,
        "plant_availability": PLANT_AVAILABILITY_SQL,
    }
    parts = [f"SELECT '{name}' AS conjunto, d.* FROM ({sql.replace('fato_geracao', 'leituras')}) d"
             for name, sql in datasets.items()]
    rows = "\nUNION ALL BY NAME ".join(parts)
    return f"""
WITH leituras AS (SELECT * FROM fato_geracao WHERE id_usina IN (
  SELECT id_usina FROM ({SILVER_PLANTS_SQL}) s WHERE {condition}))
SELECT conjunto, {', '.join(DATASET_COLUMNS)} FROM ({rows}) r
"""


FILTERED_DATASETS_SQL = _filtered_datasets_sql("fonte = 'Termelétrica' AND submercado_sin = 'Norte'")

PLANT_COUNT_SQL = f"WITH g AS ({GOLD_BY_PLANT_SQL}) SELECT count(*) AS total_usinas FROM g"

GENERATION_BY_STATE_SQL = f"""
WITH g AS ({GOLD_BY_PLANT_SQL})
SELECT uf, {dsum('geracao_total_mwh')} AS geracao_total_mwh, count(id_usina) AS num_usinas,
       {share('sum(geracao_total_mwh)', '(SELECT sum(geracao_total_mwh) FROM g)')} AS pct_participacao
FROM g GROUP BY uf
"""
