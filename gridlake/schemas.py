"""Table names and the declared types of the five bronze tables.

The bronze tables are the raw landing data: a fact of hourly meter readings, the plant and
generating-unit registries, and two small lookups (towns and manufacturers).
"""

from __future__ import annotations

from pyspark.sql import types as T

FACT = "fato_geracao"
PLANTS = "dim_usinas"
UNITS = "dim_unidades_geradoras"
TOWNS = "enriquecimento_municipios"
MANUFACTURERS = "enriquecimento_fabricantes"

BRONZE_TABLES = (FACT, PLANTS, UNITS, TOWNS, MANUFACTURERS)

SILVER_READINGS = "silver_geracao"
SILVER_PLANTS = "silver_usinas"
SILVER_UNIT_PERFORMANCE = "silver_desempenho_unidades"
GOLD_BY_PLANT = "gold_geracao_por_usina"
GOLD_BY_SOURCE = "gold_geracao_por_fonte"
GOLD_BY_SUBMARKET = "gold_geracao_por_submercado"

DERIVED_TABLES = (
    SILVER_READINGS,
    SILVER_PLANTS,
    SILVER_UNIT_PERFORMANCE,
    GOLD_BY_PLANT,
    GOLD_BY_SOURCE,
    GOLD_BY_SUBMARKET,
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("id_leitura", T.LongType()),
        T.StructField("id_unidade", T.LongType()),
        T.StructField("id_usina", T.LongType()),
        T.StructField("data_hora", T.StringType()),
        T.StructField("geracao_mwh", T.DoubleType()),
        T.StructField("consumo_combustivel", T.DoubleType()),
        T.StructField("disponibilidade", T.DoubleType()),
        T.StructField("temperatura_c", T.DoubleType()),
        T.StructField("arquivo_origem", T.StringType()),
        T.StructField("recebido_em", T.TimestampNTZType()),
    ]
)

PLANTS_SCHEMA = T.StructType(
    [
        T.StructField("id_usina", T.LongType()),
        T.StructField("nome_usina", T.StringType()),
        T.StructField("fonte", T.StringType()),
        T.StructField("combustivel", T.StringType()),
        T.StructField("potencia_instalada_mw", T.DoubleType()),
        T.StructField("municipio", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("ano_operacao", T.IntegerType()),
    ]
)

UNITS_SCHEMA = T.StructType(
    [
        T.StructField("id_unidade", T.LongType()),
        T.StructField("codigo_unidade", T.StringType()),
        T.StructField("id_usina", T.LongType()),
        T.StructField("tecnologia", T.StringType()),
        T.StructField("fabricante", T.StringType()),
        T.StructField("potencia_nominal_mw", T.DoubleType()),
        T.StructField("ano_instalacao", T.IntegerType()),
    ]
)

TOWNS_SCHEMA = T.StructType(
    [
        T.StructField("municipio", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("regiao", T.StringType()),
        T.StructField("submercado_sin", T.StringType()),
        T.StructField("populacao", T.LongType()),
    ]
)

MANUFACTURERS_SCHEMA = T.StructType(
    [
        T.StructField("fabricante", T.StringType()),
        T.StructField("pais_origem", T.StringType()),
        T.StructField("eficiencia_nominal_pct", T.DoubleType()),
        T.StructField("fator_disponibilidade_ref", T.DoubleType()),
        T.StructField("ano_fundacao", T.IntegerType()),
    ]
)

BRONZE_SCHEMAS = {
    FACT: FACT_SCHEMA,
    PLANTS: PLANTS_SCHEMA,
    UNITS: UNITS_SCHEMA,
    TOWNS: TOWNS_SCHEMA,
    MANUFACTURERS: MANUFACTURERS_SCHEMA,
}

# Types the silver layer needs; only the reading time changes type on the way to silver.
SILVER_TYPE_OVERRIDES = {(FACT, "data_hora"): "timestamp_ntz"}


def expected_type(table: str, column: str) -> str | None:
    """The Spark type name silver expects for a bronze column, or None for unknown columns."""
    override = SILVER_TYPE_OVERRIDES.get((table, column))
    if override:
        return override
    schema = BRONZE_SCHEMAS.get(table)
    if schema is None or column not in schema.fieldNames():
        return None
    return schema[column].dataType.simpleString()
