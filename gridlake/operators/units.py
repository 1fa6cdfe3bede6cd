"""What single generating units do beside their own past and beside their plant's other units.

The functions take current readings: each reading once, in its latest version, where it is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.numeric import as_double, exact_sum
from gridlake.functions.time import hours_since_epoch, parse_reading_time, truncate_to_hour
from gridlake.operators.sqlref import dsum

MEASURED, ESTIMATED, NO_BASIS = "medida", "estimada", "sem_base"
MIN_PEERS = 3


def hourly_unit_energy(current: DataFrame) -> DataFrame:
    """Energy of each unit in each hour for which it has readings."""
    return (
        current.where("id_unidade IS NOT NULL AND data_hora IS NOT NULL")
        .groupBy("id_unidade", truncate_to_hour(F.col("data_hora")).alias("data_hora"))
        .agg(as_double(exact_sum(F.col("geracao_mwh"))).alias("geracao_mwh"))
    )


def estimate_missing_generation(fact: DataFrame, current: DataFrame, units: DataFrame) -> DataFrame:
    """Energy of every registered unit in every hour of the observed period.

    An hour without valid readings gets the mean energy of the unit's measured hours at the same time of
    day; origem tells measured from estimated hours and from those that nothing can be said of.
    """
    named = parse_reading_time(F.col("data_hora"))
    hour = hours_since_epoch(named)
    period = fact.where(named.isNotNull()).agg(F.struct(F.min(hour).alias("first"), F.max(hour).alias("last"))).scalar()
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    grid = units.select(
        "id_unidade", F.explode(F.sequence(period.getField("first"), period.getField("last"))).alias("_hour")
    ).select("id_unidade", (epoch + F.make_dt_interval(F.lit(0), F.col("_hour").cast("int"))).alias("data_hora"))
    # Both joins look for their keys in these rows. With the filters that they imply written out, the plans of the
    # measured hours are equal, so Spark computes and shuffles them once for both.
    measured = hourly_unit_energy(current).where(F.col("data_hora").isNotNull() & F.hour("data_hora").isNotNull())
    usual = measured.groupBy("id_unidade", F.hour("data_hora").alias("_time")).agg(F.avg("geracao_mwh").alias("_usual"))
    return (
        grid.join(measured, ["id_unidade", "data_hora"], "left")
        .withColumn("_time", F.hour("data_hora"))
        .join(usual, ["id_unidade", "_time"], "left")
        .select(
            "id_unidade",
            "data_hora",
            F.coalesce("geracao_mwh", "_usual").alias("geracao_mwh"),
            F.when(F.col("geracao_mwh").isNotNull(), MEASURED)
            .when(F.col("_usual").isNotNull(), ESTIMATED)
            .otherwise(NO_BASIS)
            .alias("origem"),
        )
    )


def _finite_positive(column: str) -> F.Column:
    return (F.col(column) > 0) & (F.col(column) < float("inf"))


def abnormal_fuel_use(current: DataFrame, units: DataFrame, limit: float = 0.12) -> DataFrame:
    """Readings whose fuel per MWh differs from the unit's own median by more than a share of it."""
    counted = (
        current.where(_finite_positive("geracao_mwh") & _finite_positive("consumo_combustivel"))
        .join(units.select("id_unidade"), "id_unidade", "left_semi")
        .withColumn("intensidade", F.col("consumo_combustivel") / F.col("geracao_mwh"))
    )
    normal = counted.groupBy("id_unidade").agg(F.median("intensidade").alias("intensidade_normal"))
    excess = F.col("consumo_combustivel") - F.col("intensidade_normal") * F.col("geracao_mwh")
    difference = F.abs(F.col("intensidade") - F.col("intensidade_normal"))
    return (
        counted.join(normal, "id_unidade")
        .where(difference > F.lit(float(limit)) * F.col("intensidade_normal"))
        .select(
            "id_leitura",
            "id_unidade",
            "data_hora",
            "geracao_mwh",
            "consumo_combustivel",
            "intensidade",
            "intensidade_normal",
            excess.alias("excesso_combustivel"),
        )
    )


def units_against_plant_peers(current: DataFrame, units: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Each unit's energy against what its plant's median unit would have made of the same rated power.

    Only hours in which at least min_peers of the plant's units report count.
    """
    rated = units.where(_finite_positive("potencia_nominal_mw")).select("id_unidade", "id_usina", "potencia_nominal_mw")
    hourly = (
        hourly_unit_energy(current)
        .join(rated, "id_unidade")
        .withColumn("_yield", F.col("geracao_mwh") / F.col("potencia_nominal_mw"))
    )
    norms = (
        hourly.groupBy("id_usina", "data_hora")
        .agg(F.median("_yield").alias("_norm"), F.count(F.lit(1)).alias("_units"))
        .where(F.col("_units") >= min_peers)
    )
    return (
        hourly.join(norms, ["id_usina", "data_hora"])
        .groupBy("id_unidade", "id_usina")
        .agg(
            F.count(F.lit(1)).alias("horas"),
            as_double(exact_sum(F.col("geracao_mwh"))).alias("geracao_mwh"),
            F.sum(F.col("_norm") * F.col("potencia_nominal_mw")).alias("geracao_esperada_mwh"),
        )
        .withColumn("indice", F.try_divide("geracao_mwh", "geracao_esperada_mwh"))
    )


# Reference SQL (DuckDB dialect) over the bronze tables and `atuais`, the current readings.
HOURLY_UNIT_ENERGY_SQL = f"""
SELECT id_unidade, date_trunc('hour', data_hora) AS data_hora, {dsum('geracao_mwh')} AS geracao_mwh
FROM atuais WHERE id_unidade IS NOT NULL AND data_hora IS NOT NULL GROUP BY ALL
"""

ESTIMATED_GENERATION_SQL = f"""
WITH medidas AS ({HOURLY_UNIT_ENERGY_SQL}),
usual AS (SELECT id_unidade, hour(data_hora) AS h, avg(geracao_mwh) AS g FROM medidas GROUP BY ALL),
lidas AS (
  SELECT try_strptime(replace(trim(data_hora), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS ts FROM fato_geracao
  WHERE regexp_full_match(trim(data_hora), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
),
horas AS (
  SELECT unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS data_hora
  FROM lidas
)
SELECT u.id_unidade, h.data_hora, coalesce(m.geracao_mwh, s.g) AS geracao_mwh,
       CASE WHEN m.geracao_mwh IS NOT NULL THEN 'medida' WHEN s.g IS NOT NULL THEN 'estimada' ELSE 'sem_base' END AS origem
FROM dim_unidades_geradoras u CROSS JOIN horas h
LEFT JOIN medidas m ON m.id_unidade = u.id_unidade AND m.data_hora = h.data_hora
LEFT JOIN usual s ON s.id_unidade = u.id_unidade AND s.h = hour(h.data_hora)
"""

ABNORMAL_FUEL_USE_SQL = """
WITH c AS (
  SELECT *, consumo_combustivel / geracao_mwh AS intensidade FROM atuais
  WHERE geracao_mwh > 0 AND isfinite(geracao_mwh) AND consumo_combustivel > 0 AND isfinite(consumo_combustivel)
    AND id_unidade IN (SELECT id_unidade FROM dim_unidades_geradoras)
), n AS (SELECT *, median(intensidade) OVER (PARTITION BY id_unidade) AS intensidade_normal FROM c)
SELECT id_leitura, id_unidade, data_hora, geracao_mwh, consumo_combustivel, intensidade, intensidade_normal,
       consumo_combustivel - intensidade_normal * geracao_mwh AS excesso_combustivel
FROM n WHERE abs(intensidade - intensidade_normal) > 0.12 * intensidade_normal
"""

UNITS_AGAINST_PEERS_SQL = f"""
WITH h AS (
  SELECT m.*, u.id_usina, u.potencia_nominal_mw AS p, m.geracao_mwh / u.potencia_nominal_mw AS rendimento
  FROM ({HOURLY_UNIT_ENERGY_SQL}) m JOIN dim_unidades_geradoras u ON m.id_unidade = u.id_unidade
  WHERE u.potencia_nominal_mw > 0 AND isfinite(u.potencia_nominal_mw)
), n AS (SELECT id_usina, data_hora, median(rendimento) AS norma FROM h GROUP BY ALL HAVING count(*) >= 3)
SELECT id_unidade, h.id_usina, count(*) AS horas, {dsum('geracao_mwh')} AS geracao_mwh,
       sum(norma * p) AS geracao_esperada_mwh,
       CASE WHEN sum(norma * p) <> 0 THEN {dsum('geracao_mwh')} / sum(norma * p) END AS indice
FROM h JOIN n ON h.id_usina = n.id_usina AND h.data_hora = n.data_hora GROUP BY ALL
"""
