"""Operational analytics over the silver and gold layers.

Patterns used throughout, so each query stays cheap as the fleet grows:
  * readings are aggregated to per-plant or per-unit rows before any plant attribute is
    joined, so a plant holding a large share of the readings never skews a join;
  * "row with the largest X per group" is a max over a struct ordered by (X, tie-breaks),
    a partial-aggregating hash aggregate rather than a window that sorts each group;
  * windows are only partitioned (per plant, per source or per submarket) over rows that
    were aggregated first, so no window ever gathers a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.numeric import as_double, exact_sum, ratio, share_pct
from gridlake.functions.time import hours_since_epoch, truncate_to_hour
from gridlake.operators import gold
from gridlake.operators.gold import GOLD_BY_PLANT_SQL
from gridlake.operators.silver import SILVER_PLANTS_SQL, SILVER_READINGS_SQL, UNIT_PERFORMANCE_SQL
from gridlake.operators.sqlref import davg, dec_sum, dsum, rounded, share

THERMAL = "Termelétrica"

# KLL sketch size for approximate percentiles: a normalized rank error well under 1%.
KLL_K = 2000
# HLL sketch size (log2 of the register count) for approximate distinct counts: 2^14
# registers give a relative standard error of about 0.8%.
HLL_LG_K = 14


def daily_generation_by_source(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Per (calendar date, fonte): energy, distinct reporting units, mean availability."""
    per_unit_day = (
        readings.filter(F.col("data_hora").isNotNull())
        .groupBy("id_usina", "id_unidade", F.to_date("data_hora").alias("data"))
        .agg(
            exact_sum(F.col("geracao_mwh")).alias("g"),
            F.count(F.lit(1)).alias("n"),
            exact_sum(F.col("disponibilidade")).alias("d"),
        )
    )
    joined = per_unit_day.join(plants.select("id_usina", "fonte"), "id_usina", "left")
    return joined.groupBy("data", "fonte").agg(
        as_double(exact_sum(F.col("g"))).alias("geracao_total_mwh"),
        F.count_distinct("id_unidade").alias("num_unidades"),
        as_double(exact_sum(F.col("d")) / F.sum("n")).alias("disponibilidade_media"),
    )


def capacity_factor_by_plant(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Plant capacity factor: energy / (installed power x distinct hours reported), 4 dp."""
    valid_plants = readings.filter(F.col("id_usina").isNotNull())
    totals = gold.plant_reading_totals(valid_plants)
    hours = (
        valid_plants.filter(F.col("data_hora").isNotNull())
        .select("id_usina", "data_hora")
        .distinct()
        .groupBy("id_usina")
        .agg(F.count(F.lit(1)).alias("horas"))
    )
    per_plant = gold.plant_totals_with_attributes(totals, plants)
    power = F.col("potencia_instalada_mw")
    horas = F.coalesce(F.col("horas"), F.lit(0))
    return (
        per_plant.join(hours, "id_usina", "left")
        .withColumn("horas", horas)
        .withColumn(
            "fator_capacidade_usina",
            F.when(
                (power > 0) & (F.col("horas") > 0),
                F.round(F.try_divide(F.col("geracao_total_mwh"), power * F.col("horas")), 4),
            ),
        )
        .select("id_usina", "nome_usina", "potencia_instalada_mw", "geracao_total_mwh", "horas", "fator_capacidade_usina")
    )


def top_unit_per_plant(unit_performance: DataFrame) -> DataFrame:
    """Per plant, the unit with the highest capacity factor; ties to the smaller unit id."""
    best = F.max(
        F.struct(
            F.col("fator_capacidade"),
            F.col("id_unidade").isNotNull(),
            (-F.col("id_unidade")).alias("neg_id"),
            F.col("id_unidade"),
            F.col("codigo_unidade"),
        )
    )
    return (
        unit_performance.filter(F.col("id_usina").isNotNull() & F.col("fator_capacidade").isNotNull())
        .groupBy("id_usina")
        .agg(best.alias("b"))
        .select("id_usina", "b.id_unidade", "b.codigo_unidade", "b.fator_capacidade")
    )


def manufacturer_performance(unit_performance: DataFrame) -> DataFrame:
    """Per manufacturer (null includes unmatched units): units, energy, mean capacity factor,
    mean unit availability, the reference availability and the mean gap to it."""
    return unit_performance.groupBy("fabricante").agg(
        F.count(F.lit(1)).alias("num_unidades"),
        as_double(exact_sum(F.col("geracao_total_mwh"))).alias("geracao_total_mwh"),
        F.avg("fator_capacidade").alias("fator_capacidade_medio"),
        F.avg("disponibilidade_media").alias("disponibilidade_media"),
        F.max("fator_disponibilidade_ref").alias("fator_disponibilidade_ref"),
        F.avg("gap_vs_referencia").alias("gap_medio"),
    )


def source_mix_by_submarket(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Energy per (submercado_sin, fonte) and its share of the submarket's energy."""
    totals = gold.plant_reading_totals(readings)
    joined = totals.join(plants.select("id_usina", "submercado_sin", "fonte"), "id_usina", "left")
    grouped = joined.groupBy("submercado_sin", "fonte").agg(exact_sum(F.col("g_sum")).alias("g"))
    # Null submarkets form one partition of the window, as they form one group.
    submarket_total = F.sum("g").over(Window.partitionBy("submercado_sin"))
    return grouped.select(
        "submercado_sin",
        "fonte",
        as_double(F.col("g")).alias("geracao_total_mwh"),
        share_pct(as_double(F.col("g")), as_double(submarket_total)).alias("pct_no_submercado"),
    )


def shift_share_by_source(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Energy per (fonte, turno) and its share of the source's energy."""
    per_plant = readings.groupBy("id_usina", "turno").agg(exact_sum(F.col("geracao_mwh")).alias("g"))
    joined = per_plant.join(plants.select("id_usina", "fonte"), "id_usina", "left")
    grouped = joined.groupBy("fonte", "turno").agg(exact_sum(F.col("g")).alias("g"))
    source_total = F.sum("g").over(Window.partitionBy("fonte"))
    return grouped.select(
        "fonte",
        "turno",
        as_double(F.col("g")).alias("geracao_total_mwh"),
        share_pct(as_double(F.col("g")), as_double(source_total)).alias("pct_da_fonte"),
    )


def peak_hour_by_plant(readings: DataFrame) -> DataFrame:
    """Per plant, the hour of day with the most energy in total (ties to the smaller hour)."""
    per_hour = (
        readings.filter(F.col("id_usina").isNotNull() & F.col("hora").isNotNull())
        .groupBy("id_usina", "hora")
        .agg(exact_sum(F.col("geracao_mwh")).alias("g"))
    )
    best = F.max(F.struct(F.col("g"), (-F.col("hora")).alias("neg_hora"), F.col("hora")))
    return per_hour.groupBy("id_usina").agg(best.alias("b")).select(
        "id_usina", F.col("b.hora").alias("hora_pico"), as_double(F.col("b.g")).alias("geracao_hora_pico_mwh")
    )


def fuel_intensity_by_plant(by_plant: DataFrame) -> DataFrame:
    """Fuel used per MWh generated, per plant; null when fuel is null or energy is 0."""
    return by_plant.filter(F.col("id_usina").isNotNull()).select(
        "id_usina",
        "nome_usina",
        "combustivel",
        "geracao_total_mwh",
        "consumo_combustivel_total",
        ratio(F.col("consumo_combustivel_total"), F.col("geracao_total_mwh")).alias("consumo_especifico"),
    )


def fuel_intensity_by_source(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Fuel per MWh per (fonte, combustivel), over readings that report fuel."""
    per_plant = (
        readings.filter(F.col("consumo_combustivel").isNotNull())
        .groupBy("id_usina")
        .agg(exact_sum(F.col("geracao_mwh")).alias("g"), exact_sum(F.col("consumo_combustivel")).alias("f"))
    )
    joined = per_plant.join(plants.select("id_usina", "fonte", "combustivel"), "id_usina", "left")
    return (
        joined.groupBy("fonte", "combustivel")
        .agg(as_double(exact_sum(F.col("g"))).alias("geracao_total_mwh"), as_double(exact_sum(F.col("f"))).alias("consumo_total"))
        .withColumn("consumo_especifico", ratio(F.col("consumo_total"), F.col("geracao_total_mwh")))
    )


def units_below_reference_availability(unit_performance: DataFrame) -> DataFrame:
    """Units whose mean availability is strictly below their manufacturer's reference."""
    ref, mean = F.col("fator_disponibilidade_ref"), F.col("disponibilidade_media")
    return unit_performance.filter(ref.isNotNull() & (mean < ref)).select(
        "id_unidade", "id_usina", "fabricante", "disponibilidade_media", "fator_disponibilidade_ref",
        (ref - mean).alias("deficit"),
    )


def thermal_idle_available_hours(
    readings: DataFrame, plants: DataFrame, limite: float = 0.9, fonte: str = THERMAL
) -> DataFrame:
    """Per thermal plant: readings, readings with zero output while available (>= limite),
    and their share in percent. Zero output while available means not dispatched."""
    idle = (F.col("geracao_mwh") == 0) & (F.col("disponibilidade") >= F.lit(float(limite)))
    per_plant = readings.groupBy("id_usina").agg(
        F.count(F.lit(1)).alias("leituras"), F.count_if(idle).alias("leituras_paradas_disponiveis")
    )
    thermal = plants.filter(F.col("fonte") == F.lit(fonte)).select("id_usina")
    return per_plant.join(thermal, "id_usina", "left_semi").withColumn(
        "pct_paradas", share_pct(F.col("leituras_paradas_disponiveis"), F.col("leituras"))
    )


def unit_outage_events(readings: DataFrame, plants: DataFrame, limite: float = 0.5, fonte: str = THERMAL) -> DataFrame:
    """Forced-outage events of the units of one source (default thermal): runs of
    consecutive reading hours in which every valid reading of the unit shows zero output
    and availability below `limite`.

    Readings are first reduced to one row per (unit, hour); consecutive outage hours of a
    unit share the value (hour number - position among its outage hours), which names the
    event. The window is partitioned by unit and holds at most one row per hour.
    """
    hour = truncate_to_hour(F.col("data_hora"))
    down = (F.col("geracao_mwh") == 0) & (F.col("disponibilidade") < F.lit(float(limite)))
    chosen = plants.filter(F.col("fonte") == F.lit(fonte)).select("id_usina")
    per_hour = (
        readings.filter(F.col("id_unidade").isNotNull() & F.col("data_hora").isNotNull())
        .join(chosen, "id_usina", "left_semi")
        .groupBy("id_unidade", "id_usina", hour.alias("hora_leitura"))
        .agg(F.min(down.cast("int")).alias("parada"), F.avg("disponibilidade").alias("disp"))
        .filter(F.col("parada") == 1)
    )
    hour_number = hours_since_epoch(F.col("hora_leitura"))
    position = F.row_number().over(Window.partitionBy("id_unidade", "id_usina").orderBy("hora_leitura"))
    events = per_hour.withColumn("evento", hour_number - position)
    return (
        events.groupBy("id_unidade", "id_usina", "evento")
        .agg(
            F.min("hora_leitura").alias("inicio"),
            F.max("hora_leitura").alias("fim"),
            F.count(F.lit(1)).alias("horas"),
            F.avg("disp").alias("disponibilidade_media"),
        )
        .drop("evento")
    )


def availability_loss_by_plant(readings: DataFrame, units: DataFrame, plants: DataFrame) -> DataFrame:
    """Energy a plant could not generate because its units were unavailable: for each valid
    reading, the unit's rated power times the unavailable fraction of the hour (1 -
    disponibilidade), summed per plant, beside the energy generated and the share lost.

    Readings are reduced to per-unit counts and availability sums first; only those rows meet
    the unit registry (for rated power) and the plant attributes. Readings of units missing
    from the registry or without rated power carry no estimate and are left out of the loss.
    """
    per_unit = readings.groupBy("id_unidade", "id_usina").agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col("disponibilidade")).alias("d_sum"),
        exact_sum(F.col("geracao_mwh")).alias("g_sum"),
    )
    power = units.select("id_unidade", "id_usina", "potencia_nominal_mw")
    lost = F.col("potencia_nominal_mw") * as_double(F.col("n") - F.col("d_sum"))
    per_plant = (
        per_unit.join(power, ["id_unidade", "id_usina"], "left")
        .groupBy("id_usina")
        .agg(
            as_double(exact_sum(F.col("g_sum"))).alias("geracao_total_mwh"),
            F.sum(lost).alias("energia_indisponivel_mwh"),
        )
    )
    potential = F.col("geracao_total_mwh") + F.col("energia_indisponivel_mwh")
    return (
        per_plant.filter(F.col("id_usina").isNotNull())
        .join(plants.select("id_usina", "nome_usina", "fonte"), "id_usina", "left")
        .select(
            "id_usina",
            "nome_usina",
            "fonte",
            "geracao_total_mwh",
            "energia_indisponivel_mwh",
            share_pct(F.col("energia_indisponivel_mwh"), potential).alias("pct_perdido"),
        )
    )


def latest_reading_per_unit(readings: DataFrame) -> DataFrame:
    """The most recent valid reading of each unit (by data_hora, then arrival, file, id)."""
    latest = F.max(
        F.struct("data_hora", "recebido_em", "arquivo_origem", "id_leitura", "geracao_mwh", "disponibilidade")
    )
    return (
        readings.filter(F.col("id_unidade").isNotNull() & F.col("data_hora").isNotNull())
        .groupBy("id_unidade")
        .agg(latest.alias("r"))
        .select("id_unidade", "r.id_leitura", "r.data_hora", "r.geracao_mwh", "r.disponibilidade", "r.recebido_em")
    )


def hourly_fleet_generation(readings: DataFrame) -> DataFrame:
    """Per reading hour: fleet energy, distinct reporting units and readings."""
    return (
        readings.filter(F.col("data_hora").isNotNull())
        .groupBy("data_hora")
        .agg(
            as_double(exact_sum(F.col("geracao_mwh"))).alias("geracao_total_mwh"),
            F.count_distinct("id_unidade").alias("num_unidades"),
            F.count(F.lit(1)).alias("num_leituras"),
        )
    )


def cumulative_generation_by_plant(readings: DataFrame) -> DataFrame:
    """Daily energy per plant and its running total since the plant's first day."""
    daily = (
        readings.filter(F.col("id_usina").isNotNull() & F.col("data_hora").isNotNull())
        .groupBy("id_usina", F.to_date("data_hora").alias("data"))
        .agg(exact_sum(F.col("geracao_mwh")).alias("g"))
    )
    running = Window.partitionBy("id_usina").orderBy("data").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "id_usina",
        "data",
        as_double(F.col("g")).alias("geracao_dia_mwh"),
        as_double(F.sum("g").over(running)).alias("geracao_acumulada_mwh"),
    )


def submarket_hourly_profile(readings: DataFrame, plants: DataFrame) -> DataFrame:
    """Energy by grid submarket, source and hour of the day: in total and on a mean day.

    Only days on which the group has readings in that hour count.
    """
    per_plant = (
        readings.filter(F.col("data_hora").isNotNull())
        .groupBy("id_usina", F.to_date("data_hora").alias("data"), F.hour("data_hora").alias("hora"))
        .agg(exact_sum(F.col("geracao_mwh")).alias("g"))
    )
    groups = ["submercado_sin", "fonte", "hora"]
    total = as_double(exact_sum(F.col("g")))
    return (
        per_plant.join(plants.select("id_usina", "submercado_sin", "fonte"), "id_usina", "left")
        .groupBy(*groups, "data")
        .agg(exact_sum(F.col("g")).alias("g"))
        .groupBy(*groups)
        .agg(total.alias("geracao_total_mwh"), F.count(F.lit(1)).alias("dias"))
        .withColumn("geracao_media_mwh", F.col("geracao_total_mwh") / F.col("dias"))
    )


def monthly_capacity_factor_by_source(readings: DataFrame, units: DataFrame, plants: DataFrame) -> DataFrame:
    """Energy per month and source against what the reporting units could give at rated power.

    Each reading stands for one hour, so hours without a reading count on neither side. Units that
    aren't registered at the reading's plant, or have no rated power, are left out.
    """
    per_unit = (
        readings.filter(F.col("data_hora").isNotNull())
        .groupBy(F.year("data_hora").alias("ano"), F.month("data_hora").alias("mes"), "id_usina", "id_unidade")
        .agg(exact_sum(F.col("geracao_mwh")).alias("g"), F.count(F.lit(1)).alias("n"))
    )
    power = F.col("potencia_nominal_mw")
    rated = units.filter((power > 0) & ~F.isnan(power)).select("id_usina", "id_unidade", "potencia_nominal_mw")
    return (
        per_unit.join(rated, ["id_usina", "id_unidade"])
        .join(plants.select("id_usina", "fonte"), "id_usina", "left")
        .groupBy("ano", "mes", "fonte")
        .agg(
            F.sum("n").alias("leituras"),
            as_double(exact_sum(F.col("g"))).alias("geracao_total_mwh"),
            as_double(exact_sum(power * F.col("n"))).alias("geracao_nominal_mwh"),
        )
        .withColumn("fator_capacidade", F.round(F.col("geracao_total_mwh") / F.col("geracao_nominal_mwh"), 4))
    )


def approx_distinct_units_per_day(readings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct reporting units per day from HyperLogLog sketches (about 0.8%
    relative standard error at the default size). Sketches merge, so partial aggregation
    keeps one fixed-size sketch per day and task whatever the number of readings. A day without
    any unit id isn't listed."""
    sketch = F.hll_sketch_agg(F.col("id_unidade"), F.lit(int(lg_k)))
    return (
        readings.filter(F.col("data_hora").isNotNull() & F.col("id_unidade").isNotNull())
        .groupBy(F.to_date("data_hora").alias("data"))
        .agg(F.hll_sketch_estimate(sketch).cast("double").alias("unidades_estimadas"))
    )


def approx_generation_percentiles_by_source(
    readings: DataFrame, plants: DataFrame, k: int = KLL_K
) -> DataFrame:
    """Approximate p50, p90 and p99 of energy per reading by source, with exact counts.

    One KLL sketch per plant is built with partial aggregation, the per-plant sketches meet
    the plant registry, and are merged per source: the fact is never joined or shuffled by
    plant, and every sketch has a fixed size.
    """
    per_plant = readings.groupBy("id_usina").agg(
        F.kll_sketch_agg_double("geracao_mwh", F.lit(k)).alias("sk"), F.count(F.lit(1)).alias("n")
    )
    joined = per_plant.join(plants.select("id_usina", "fonte"), "id_usina", "left")
    merged = joined.groupBy("fonte").agg(F.kll_merge_agg_double("sk", F.lit(k)).alias("sk"), F.sum("n").alias("n"))
    return merged.select(
        "fonte",
        "n",
        F.kll_sketch_get_quantile_double("sk", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("sk", F.lit(0.9)).alias("p90"),
        F.kll_sketch_get_quantile_double("sk", F.lit(0.99)).alias("p99"),
    )


# Reference SQL (DuckDB dialect) over the bronze tables registered as views.
_READINGS_WITH_PLANT = f"""
s AS ({SILVER_READINGS_SQL}), p AS ({SILVER_PLANTS_SQL}),
sp AS (SELECT s.*, p.fonte, p.combustivel, p.submercado_sin FROM s LEFT JOIN p ON s.id_usina = p.id_usina)
"""

DAILY_GENERATION_BY_SOURCE_SQL = f"""
WITH {_READINGS_WITH_PLANT}
SELECT CAST(data_hora AS DATE) AS data, fonte, {dsum('geracao_mwh')} AS geracao_total_mwh,
       count(DISTINCT id_unidade) AS num_unidades, {davg('disponibilidade')} AS disponibilidade_media
FROM sp WHERE data_hora IS NOT NULL GROUP BY CAST(data_hora AS DATE), fonte
"""

CAPACITY_FACTOR_BY_PLANT_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL}), g AS ({GOLD_BY_PLANT_SQL}),
h AS (SELECT id_usina, count(DISTINCT data_hora) AS horas FROM s WHERE id_usina IS NOT NULL GROUP BY id_usina)
SELECT g.id_usina, g.nome_usina, g.potencia_instalada_mw, g.geracao_total_mwh, coalesce(h.horas, 0) AS horas,
       CASE WHEN g.potencia_instalada_mw > 0 AND coalesce(h.horas, 0) > 0 THEN
         {rounded('g.geracao_total_mwh / (g.potencia_instalada_mw * h.horas)', 4)} END AS fator_capacidade_usina
FROM g LEFT JOIN h ON g.id_usina = h.id_usina WHERE g.id_usina IS NOT NULL
"""

TOP_UNIT_PER_PLANT_SQL = f"""
WITH u AS ({UNIT_PERFORMANCE_SQL})
SELECT id_usina, id_unidade, codigo_unidade, fator_capacidade FROM (
  SELECT *, row_number() OVER (PARTITION BY id_usina ORDER BY fator_capacidade DESC, id_unidade NULLS LAST) AS rn
  FROM u WHERE id_usina IS NOT NULL AND fator_capacidade IS NOT NULL) WHERE rn = 1
"""

MANUFACTURER_PERFORMANCE_SQL = f"""
WITH u AS ({UNIT_PERFORMANCE_SQL})
SELECT fabricante, count(*) AS num_unidades, {dsum('geracao_total_mwh')} AS geracao_total_mwh,
       avg(fator_capacidade) AS fator_capacidade_medio, avg(disponibilidade_media) AS disponibilidade_media,
       max(fator_disponibilidade_ref) AS fator_disponibilidade_ref, avg(gap_vs_referencia) AS gap_medio
FROM u GROUP BY fabricante
"""

SOURCE_MIX_BY_SUBMARKET_SQL = f"""
WITH {_READINGS_WITH_PLANT},
g AS (SELECT submercado_sin, fonte, {dsum('geracao_mwh')} AS geracao_total_mwh FROM sp
      GROUP BY submercado_sin, fonte)
SELECT *, {share('geracao_total_mwh', 'sum(geracao_total_mwh) OVER (PARTITION BY submercado_sin)')}
          AS pct_no_submercado
FROM g
"""

SHIFT_SHARE_BY_SOURCE_SQL = f"""
WITH {_READINGS_WITH_PLANT},
g AS (SELECT fonte, turno, {dsum('geracao_mwh')} AS geracao_total_mwh FROM sp GROUP BY fonte, turno)
SELECT *, {share('geracao_total_mwh', 'sum(geracao_total_mwh) OVER (PARTITION BY fonte)')} AS pct_da_fonte
FROM g
"""

PEAK_HOUR_BY_PLANT_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL}),
h AS (SELECT id_usina, hora, {dsum('geracao_mwh')} AS g FROM s
      WHERE id_usina IS NOT NULL AND hora IS NOT NULL GROUP BY id_usina, hora)
SELECT id_usina, hora AS hora_pico, g AS geracao_hora_pico_mwh FROM (
  SELECT *, row_number() OVER (PARTITION BY id_usina ORDER BY g DESC, hora) AS rn FROM h) WHERE rn = 1
"""

FUEL_INTENSITY_BY_PLANT_SQL = f"""
WITH g AS ({GOLD_BY_PLANT_SQL})
SELECT id_usina, nome_usina, combustivel, geracao_total_mwh, consumo_combustivel_total,
       CASE WHEN geracao_total_mwh <> 0 THEN consumo_combustivel_total / geracao_total_mwh END AS consumo_especifico
FROM g WHERE id_usina IS NOT NULL
"""

FUEL_INTENSITY_BY_SOURCE_SQL = f"""
WITH {_READINGS_WITH_PLANT}
SELECT fonte, combustivel, {dsum('geracao_mwh')} AS geracao_total_mwh, {dsum('consumo_combustivel')} AS consumo_total,
       CASE WHEN {dsum('geracao_mwh')} <> 0 THEN {dsum('consumo_combustivel')} / {dsum('geracao_mwh')} END
         AS consumo_especifico
FROM sp WHERE consumo_combustivel IS NOT NULL GROUP BY fonte, combustivel
"""

UNITS_BELOW_REFERENCE_AVAILABILITY_SQL = f"""
WITH u AS ({UNIT_PERFORMANCE_SQL})
SELECT id_unidade, id_usina, fabricante, disponibilidade_media, fator_disponibilidade_ref,
       fator_disponibilidade_ref - disponibilidade_media AS deficit
FROM u WHERE fator_disponibilidade_ref IS NOT NULL AND disponibilidade_media < fator_disponibilidade_ref
"""

THERMAL_IDLE_AVAILABLE_HOURS_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL}), p AS ({SILVER_PLANTS_SQL}),
c AS (SELECT id_usina, count(*) AS leituras,
             count(*) FILTER (WHERE geracao_mwh = 0 AND disponibilidade >= 0.9) AS leituras_paradas_disponiveis
      FROM s WHERE id_usina IN (SELECT id_usina FROM p WHERE fonte = 'Termelétrica') GROUP BY id_usina)
SELECT *, {share('leituras_paradas_disponiveis', 'leituras')} AS pct_paradas FROM c
"""

LATEST_READING_PER_UNIT_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL})
SELECT id_unidade, id_leitura, data_hora, geracao_mwh, disponibilidade, recebido_em FROM (
  SELECT *, row_number() OVER (PARTITION BY id_unidade
                               ORDER BY data_hora DESC, recebido_em DESC, arquivo_origem DESC, id_leitura DESC) AS rn
  FROM s WHERE id_unidade IS NOT NULL AND data_hora IS NOT NULL) WHERE rn = 1
"""

HOURLY_FLEET_GENERATION_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL})
SELECT data_hora, {dsum('geracao_mwh')} AS geracao_total_mwh, count(DISTINCT id_unidade) AS num_unidades,
       count(*) AS num_leituras
FROM s WHERE data_hora IS NOT NULL GROUP BY data_hora
"""

CUMULATIVE_GENERATION_BY_PLANT_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL}),
d AS (SELECT id_usina, CAST(data_hora AS DATE) AS data, {dec_sum('geracao_mwh')} AS g FROM s
      WHERE id_usina IS NOT NULL AND data_hora IS NOT NULL GROUP BY id_usina, CAST(data_hora AS DATE))
SELECT id_usina, data, CAST(g AS DOUBLE) AS geracao_dia_mwh,
       CAST(sum(g) OVER (PARTITION BY id_usina ORDER BY data
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS geracao_acumulada_mwh
FROM d
"""

AVAILABILITY_LOSS_BY_PLANT_SQL = f"""
WITH s AS ({SILVER_READINGS_SQL}), p AS ({SILVER_PLANTS_SQL}),
u AS (SELECT id_unidade, id_usina, count(*) AS n, {dec_sum('disponibilidade')} AS d_sum,
             {dec_sum('geracao_mwh')} AS g_sum
      FROM s GROUP BY id_unidade, id_usina),
pl AS (SELECT u.id_usina, CAST(sum(u.g_sum) AS DOUBLE) AS geracao_total_mwh,
              sum(g.potencia_nominal_mw * CAST(u.n - u.d_sum AS DOUBLE)) AS energia_indisponivel_mwh
       FROM u LEFT JOIN dim_unidades_geradoras g ON u.id_unidade = g.id_unidade AND u.id_usina = g.id_usina
       GROUP BY u.id_usina)
SELECT pl.id_usina, p.nome_usina, p.fonte, pl.geracao_total_mwh, pl.energia_indisponivel_mwh,
       {share('energia_indisponivel_mwh', '(geracao_total_mwh + energia_indisponivel_mwh)')} AS pct_perdido
FROM pl LEFT JOIN p ON pl.id_usina = p.id_usina WHERE pl.id_usina IS NOT NULL
"""
