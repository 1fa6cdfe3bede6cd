"""Seeded synthetic generating units and hourly readings, at any scale.

Every random value is a keyed hash of (seed, quantity, row keys), so the same seed gives
the same rows however the plants or units are partitioned. Units are produced by exploding
each plant into its unit sequence, and readings by exploding each unit into its hours: no
cross join, and the work spreads over the input partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.random import integer_between, uniform_between
from gridlake.operators.ranking import add_row_number

SOLAR_FUEL, COAL_FUEL = "Fotovoltaica", "Carvão Mineral"
SOLAR_SOURCE = "Solar"

# Technologies by fuel: solar inverters, coal steam turbines, and for other fuels an
# internal-combustion engine or a gas turbine.
SOLAR_TECHNOLOGY = "Inversor Solar"
COAL_TECHNOLOGY = "Turbina a Vapor"
OTHER_TECHNOLOGIES = ("Motor de Combustão Interna", "Turbina a Gás")

UNIT_COLUMNS = [
    "id_unidade",
    "codigo_unidade",
    "id_usina",
    "tecnologia",
    "fabricante",
    "potencia_nominal_mw",
    "ano_instalacao",
]
READING_COLUMNS = [
    "id_leitura",
    "id_unidade",
    "id_usina",
    "data_hora",
    "geracao_mwh",
    "consumo_combustivel",
    "disponibilidade",
    "temperatura_c",
]


def generate_units(plants: DataFrame, manufacturers: DataFrame, seed: int = 42) -> DataFrame:
    """Expand each plant into units: solar 6-10, coal 1-2, others 3-8; one manufacturer per
    plant; power split evenly (1 dp); installed 0-2 years after opening; consecutive ids
    in (id_usina, seq) order."""
    plant = F.col("id_usina")
    fuel = F.col("combustivel")
    count = (
        F.when(fuel == SOLAR_FUEL, integer_between(6, 10, seed, "unidades", plant))
        .when(fuel == COAL_FUEL, integer_between(1, 2, seed, "unidades", plant))
        .otherwise(integer_between(3, 8, seed, "unidades", plant))
    )
    technology = (
        F.when(fuel == SOLAR_FUEL, F.lit(SOLAR_TECHNOLOGY))
        .when(fuel == COAL_FUEL, F.lit(COAL_TECHNOLOGY))
        .when(uniform_between(0, 1, seed, "tecnologia", plant) < 0.5, F.lit(OTHER_TECHNOLOGIES[0]))
        .otherwise(F.lit(OTHER_TECHNOLOGIES[1]))
    )
    # The manufacturer lookup is a fixed list of a few rows: number it once, pick by index.
    makers = manufacturers.select("fabricante").distinct()
    numbered = makers.withColumn("_idx", F.row_number().over(Window.orderBy("fabricante")) - 1)
    maker_count = makers.select(F.count(F.lit(1))).scalar()
    per_plant = plants.select(
        "id_usina",
        "potencia_instalada_mw",
        "ano_operacao",
        count.alias("_n"),
        technology.alias("tecnologia"),
        F.floor(uniform_between(0, 1, seed, "fabricante", plant) * maker_count).cast("int").alias("_idx"),
    ).join(numbered, "_idx", "left")
    units = per_plant.select("*", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_seq"))
    shaped = units.select(
        F.format_string("UG-%02d-%02d", F.col("id_usina"), F.col("_seq")).alias("codigo_unidade"),
        "id_usina",
        "tecnologia",
        "fabricante",
        F.round(F.try_divide(F.col("potencia_instalada_mw"), F.col("_n")), 1).alias("potencia_nominal_mw"),
        (F.col("ano_operacao") + integer_between(0, 2, seed, "instalacao", plant, F.col("_seq"))).cast("int").alias(
            "ano_instalacao"
        ),
        "_seq",
    )
    numbered_units = add_row_number(shaped, [F.col("id_usina").asc(), F.col("_seq").asc()], "id_unidade")
    return numbered_units.select(*UNIT_COLUMNS)


def generate_readings(
    units: DataFrame,
    plants: DataFrame,
    start: str = "2025-06-01 00:00:00",
    hours: int = 72,
    seed: int = 42,
) -> DataFrame:
    """One reading per unit per hour with the daylight curve for solar plants, uniform load
    for thermal plants, and fuel, availability and temperature draws; hour-major ids."""
    ranked = add_row_number(units.select("id_unidade", "id_usina", "potencia_nominal_mw"), [F.col("id_unidade")], "_r")
    unit_count = units.select(F.count(F.lit(1))).scalar()
    kinds = plants.select("id_usina", "fonte", "combustivel")
    rows = ranked.join(kinds, "id_usina", "left").select(
        "*", F.explode(F.slice(F.sequence(F.lit(0), F.lit(max(hours, 1) - 1)), 1, max(hours, 0))).alias("_h")
    )
    unit, h = F.col("id_unidade"), F.col("_h")
    ts = F.lit(start).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), h)
    hour = F.hour(ts)
    solar = F.coalesce(F.col("fonte") == SOLAR_SOURCE, F.lit(False))
    coal = F.coalesce(F.col("combustivel") == COAL_FUEL, F.lit(False))
    daylight = F.greatest(F.lit(0.0), F.lit(1.0) - F.abs(hour - 12) / 7.0)
    load = (
        F.when(solar & hour.between(6, 18), daylight * uniform_between(0.75, 0.98, seed, "carga", unit, h))
        .when(solar, F.lit(0.0))
        .otherwise(uniform_between(0.70, 0.97, seed, "carga", unit, h))
    )
    energy = F.round(F.col("potencia_nominal_mw") * load, 3)
    fuel = (
        F.when(solar, F.lit(0.0))
        .when(coal, F.round(energy * uniform_between(0.38, 0.45, seed, "combustivel", unit, h), 3))
        .otherwise(F.round(energy * uniform_between(0.17, 0.21, seed, "combustivel", unit, h), 3))
    )
    temperature = F.when(solar, uniform_between(25, 60, seed, "temperatura", unit, h)).otherwise(
        uniform_between(35, 95, seed, "temperatura", unit, h)
    )
    return rows.select(
        (h.cast("long") * unit_count + F.col("_r")).alias("id_leitura"),
        "id_unidade",
        "id_usina",
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("data_hora"),
        energy.alias("geracao_mwh"),
        fuel.alias("consumo_combustivel"),
        F.round(uniform_between(0.90, 1.0, seed, "disponibilidade", unit, h), 4).alias("disponibilidade"),
        F.round(temperature, 1).alias("temperatura_c"),
    )
