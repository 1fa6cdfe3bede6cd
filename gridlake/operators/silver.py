"""Silver layer: typed valid readings, plants with geography, and per-unit performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.functions.numeric import as_double, exact_sum
from gridlake.functions.quality import valid_reading
from gridlake.functions.time import parse_reading_time, shift_of
from gridlake.operators.sqlref import davg, dsum

READING_COLUMNS = [
    "id_leitura",
    "id_unidade",
    "id_usina",
    "data_hora",
    "geracao_mwh",
    "consumo_combustivel",
    "disponibilidade",
    "temperatura_c",
    "arquivo_origem",
    "recebido_em",
]
SILVER_READING_COLUMNS = READING_COLUMNS + ["ano", "mes", "dia", "hora", "turno"]

PLANT_COLUMNS = [
    "id_usina",
    "nome_usina",
    "fonte",
    "combustivel",
    "potencia_instalada_mw",
    "municipio",
    "uf",
    "ano_operacao",
]
SILVER_PLANT_COLUMNS = PLANT_COLUMNS + ["regiao", "submercado_sin", "populacao", "idade_anos"]

UNIT_PERFORMANCE_COLUMNS = [
    "id_unidade",
    "id_usina",
    "geracao_media_mwh",
    "geracao_total_mwh",
    "disponibilidade_media",
    "num_leituras",
    "codigo_unidade",
    "tecnologia",
    "fabricante",
    "potencia_nominal_mw",
    "ano_instalacao",
    "pais_origem",
    "eficiencia_nominal_pct",
    "fator_disponibilidade_ref",
    "ano_fundacao",
    "fator_capacidade",
    "gap_vs_referencia",
]


def with_time_parts(readings: DataFrame) -> DataFrame:
    """Type data_hora as a zone-less time and add ano, mes, dia, hora and turno."""
    ts = F.col("data_hora")
    return readings.withColumn("data_hora", parse_reading_time(ts)).withColumns(
        {
            "ano": F.year(ts),
            "mes": F.month(ts),
            "dia": F.dayofmonth(ts),
            "hora": F.hour(ts),
        }
    ).withColumn("turno", shift_of(F.col("hora")))


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast columns to the types of a declared schema; values that do not convert become
    null (validate_schema counts them first). Columns the schema does not name pass through.
    Reading-time text is left as text: silver parses it with its own stricter rule."""
    declared = {f.name: f.dataType for f in schema.fields}
    return df.select(
        *[
            F.col(f"`{c}`").try_cast(declared[c]).alias(c)
            if c in declared and df.schema[c].dataType != declared[c]
            else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def filter_valid_readings(fact: DataFrame) -> DataFrame:
    """Readings with energy >= 0 and availability within [0, 1]; null or NaN fails."""
    return fact.filter(valid_reading())


def silver_readings(fact: DataFrame) -> DataFrame:
    """silver_geracao: readings with valid energy and availability, typed, with time parts.

    Repeated rows are kept as delivered. A reading time that cannot be read becomes null and
    the row stays, in the dawn shift. No shuffle: a filter and projections over the scan.
    """
    return with_time_parts(filter_valid_readings(fact)).select(*SILVER_READING_COLUMNS)


def distinct_towns(towns: DataFrame) -> DataFrame:
    """One town row per (municipio, uf); rows sharing that key are copies."""
    return towns.dropDuplicates(["municipio", "uf"]).select(
        "municipio", "uf", "regiao", "submercado_sin", "populacao"
    )


def silver_plants(plants: DataFrame, towns: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """silver_usinas: every plant with its town's region, submarket and population, and age.

    Town keys match byte for byte; plants without a match keep null geography. The age is
    as_of_year - ano_operacao, as_of_year defaulting to the current year.
    """
    year = F.lit(int(as_of_year)) if as_of_year is not None else F.year(F.current_date())
    # The town lookup is a fixed list of a few dozen rows; the planner's size statistics put
    # it under the broadcast threshold, so the plants are never shuffled for this join.
    lookup = distinct_towns(towns)
    return (
        plants.select(*PLANT_COLUMNS)
        .join(lookup, ["municipio", "uf"], "left")
        .withColumn("idade_anos", (year - F.col("ano_operacao")).cast("int"))
        .select(*SILVER_PLANT_COLUMNS)
    )


def unit_reading_sums(readings: DataFrame) -> DataFrame:
    """Per (id_unidade, id_usina): exact energy and availability sums and the reading count.

    Sums merge across batches, so the same state serves the batch and the streaming build.
    """
    return readings.groupBy("id_unidade", "id_usina").agg(
        exact_sum(F.col("geracao_mwh")).alias("g_sum"),
        exact_sum(F.col("disponibilidade")).alias("d_sum"),
        F.count(F.lit(1)).alias("n"),
    )


def unit_totals_from_sums(sums: DataFrame) -> DataFrame:
    """Per-unit mean and total energy, mean availability and reading count from the sums."""
    return sums.select(
        "id_unidade",
        "id_usina",
        as_double(F.col("g_sum") / F.col("n")).alias("geracao_media_mwh"),
        as_double(F.col("g_sum")).alias("geracao_total_mwh"),
        as_double(F.col("d_sum") / F.col("n")).alias("disponibilidade_media"),
        F.col("n").alias("num_leituras"),
    )


def unit_reading_totals(readings: DataFrame) -> DataFrame:
    """Per (id_unidade, id_usina): mean and total energy, mean availability, reading count."""
    return unit_totals_from_sums(unit_reading_sums(readings))


def capacity_factor(mean_energy: str, rated_power: str) -> F.Column:
    """Mean hourly output over rated power, 4 decimals; null when the power is 0 or null."""
    return F.when(F.col(rated_power) != 0, F.round(F.try_divide(F.col(mean_energy), F.col(rated_power)), 4))


def unit_performance_from_totals(totals: DataFrame, units: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """Join per-unit totals to the unit registry and manufacturer lookup and derive the
    capacity factor and its gap to the manufacturer's reference availability."""
    unit_attrs = units.select(
        "id_unidade",
        "id_usina",
        "codigo_unidade",
        "tecnologia",
        "fabricante",
        "potencia_nominal_mw",
        "ano_instalacao",
    )
    maker_attrs = manufacturers.select(
        "fabricante", "pais_origem", "eficiencia_nominal_pct", "fator_disponibilidade_ref", "ano_fundacao"
    )
    # Aggregated totals arrive hash-partitioned on (id_unidade, id_usina); a sort-merge join
    # on the same keys only shuffles the registry side.
    joined = totals.join(unit_attrs, ["id_unidade", "id_usina"], "left").join(maker_attrs, "fabricante", "left")
    factor = capacity_factor("geracao_media_mwh", "potencia_nominal_mw")
    return (
        joined.withColumn("fator_capacidade", factor)
        .withColumn(
            "gap_vs_referencia",
            F.round(F.col("fator_capacidade") - F.col("fator_disponibilidade_ref"), 4),
        )
        .select(*UNIT_PERFORMANCE_COLUMNS)
    )


def silver_unit_performance(readings: DataFrame, units: DataFrame, manufacturers: DataFrame) -> DataFrame:
    """silver_desempenho_unidades: per unit energy, availability, capacity factor and gap.

    Aggregates first (map-side partial aggregation absorbs hot units), then joins the
    registry and the manufacturer lookup on the much smaller per-unit rows.
    """
    return unit_performance_from_totals(unit_reading_totals(readings), units, manufacturers)


# Reference SQL (DuckDB dialect) over the bronze tables registered as views, used to test
# the DataFrame versions above. Rounding goes through DECIMAL so ties round half away from
# zero on the decimal value, as Spark does.
SILVER_READINGS_SQL = """
SELECT id_leitura, id_unidade, id_usina, ts AS data_hora, geracao_mwh, consumo_combustivel,
       disponibilidade, temperatura_c, arquivo_origem, recebido_em,
       CAST(year(ts) AS INTEGER) AS ano, CAST(month(ts) AS INTEGER) AS mes,
       CAST(day(ts) AS INTEGER) AS dia, CAST(hour(ts) AS INTEGER) AS hora,
       CASE WHEN hour(ts) BETWEEN 6 AND 11 THEN 'Manhã'
            WHEN hour(ts) BETWEEN 12 AND 17 THEN 'Tarde'
            WHEN hour(ts) BETWEEN 18 AND 23 THEN 'Noite'
            ELSE 'Madrugada' END AS turno
FROM (
  SELECT *, CASE WHEN regexp_full_match(trim(data_hora),
                      '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(replace(trim(data_hora), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM fato_geracao
) f
WHERE geracao_mwh >= 0 AND NOT isnan(geracao_mwh)
  AND disponibilidade BETWEEN 0 AND 1 AND NOT isnan(disponibilidade)
"""

SILVER_PLANTS_SQL = """
SELECT p.id_usina, p.nome_usina, p.fonte, p.combustivel, p.potencia_instalada_mw, p.municipio, p.uf,
       p.ano_operacao, t.regiao, t.submercado_sin, t.populacao,
       CAST(2025 - p.ano_operacao AS INTEGER) AS idade_anos
FROM dim_usinas p
LEFT JOIN (SELECT DISTINCT municipio, uf, regiao, submercado_sin, populacao FROM enriquecimento_municipios) t
  ON p.municipio = t.municipio AND p.uf = t.uf
"""

UNIT_PERFORMANCE_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL}),
agg AS (
  SELECT id_unidade, id_usina, {davg('geracao_mwh')} AS geracao_media_mwh,
         {dsum('geracao_mwh')} AS geracao_total_mwh,
         {davg('disponibilidade')} AS disponibilidade_media, count(*) AS num_leituras
  FROM s GROUP BY id_unidade, id_usina
),
j AS (
  SELECT a.*, u.codigo_unidade, u.tecnologia, u.fabricante, u.potencia_nominal_mw, u.ano_instalacao,
         m.pais_origem, m.eficiencia_nominal_pct, m.fator_disponibilidade_ref, m.ano_fundacao,
         CASE WHEN u.potencia_nominal_mw <> 0 THEN
           CAST(round(CAST(a.geracao_media_mwh / u.potencia_nominal_mw AS DECIMAL(38, 10)), 4) AS DOUBLE) END
           AS fator_capacidade
  FROM agg a
  LEFT JOIN dim_unidades_geradoras u ON a.id_unidade = u.id_unidade AND a.id_usina = u.id_usina
  LEFT JOIN enriquecimento_fabricantes m ON u.fabricante = m.fabricante
)
SELECT id_unidade, id_usina, geracao_media_mwh, geracao_total_mwh, disponibilidade_media, num_leituras,
       codigo_unidade, tecnologia, fabricante, potencia_nominal_mw, ano_instalacao, pais_origem,
       eficiencia_nominal_pct, fator_disponibilidade_ref, ano_fundacao, fator_capacidade,
       CAST(round(CAST(fator_capacidade - fator_disponibilidade_ref AS DECIMAL(38, 10)), 4) AS DOUBLE)
         AS gap_vs_referencia
FROM j
"""
