"""Repair of registry texts and of the references and times in readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.text import folded_key, trim_ws
from gridlake.functions.time import parse_reading_time
from gridlake.operators.silver import PLANT_COLUMNS, READING_COLUMNS, distinct_towns

SOURCES = ("Termelétrica", "Solar")
FUELS = ("Gás Natural", "Carvão Mineral", "Fotovoltaica")

CONFORMED_TEXTS = ("fonte", "combustivel", "municipio", "uf")


def known_spelling(c: Column, spellings: tuple[str, ...]) -> Column:
    """The spelling that a text is alike to, or the text itself."""
    return F.coalesce(*[F.when(folded_key(c) == folded_key(F.lit(s)), F.lit(s)) for s in spellings], c)


def conform_plants(plants: DataFrame, towns: DataFrame) -> DataFrame:
    """Every plant with its source, fuel and town in their known spelling, and its town's attributes.

    Texts are alike if only surrounding white space, case, accents or cedillas differ. The town is the
    one equal in name and state or else the only one alike in both; with none or several alike, name and
    state stay as they are and the attributes are null. corrigido tells whether any text changed.
    Repairing the result again changes nothing.
    """
    town = F.struct("municipio", "uf", "regiao", "submercado_sin", "populacao")
    lookup = distinct_towns(towns)
    equal = lookup.select("municipio", "uf", town.alias("_equal"))
    alike = (
        lookup.groupBy(folded_key(F.col("municipio")).alias("_town"), folded_key(F.col("uf")).alias("_state"))
        .agg(F.count(F.lit(1)).alias("_n"), F.first(town).alias("_alike"))
        .where("_n = 1")
    )
    found = F.coalesce("_equal", "_alike")
    repaired = {
        "fonte": known_spelling(F.col("fonte"), SOURCES),
        "combustivel": known_spelling(F.col("combustivel"), FUELS),
        "municipio": F.coalesce(found["municipio"], "municipio"),
        "uf": F.coalesce(found["uf"], "uf"),
    }
    changed = [~repaired[c].eqNullSafe(F.col(c)) for c in CONFORMED_TEXTS]
    return (
        plants.select(*PLANT_COLUMNS)
        .withColumns({"_town": folded_key(F.col("municipio")), "_state": folded_key(F.col("uf"))})
        .join(equal, ["municipio", "uf"], "left")
        .join(alike, ["_town", "_state"], "left")
        .select(
            *[repaired.get(c, F.col(c)).alias(c) for c in PLANT_COLUMNS],
            found["regiao"].alias("regiao"),
            found["submercado_sin"].alias("submercado_sin"),
            found["populacao"].alias("populacao"),
            (changed[0] | changed[1] | changed[2] | changed[3]).alias("corrigido"),
        )
    )


# Day first, without seconds, as some meters write the reading time: 31/05/2025 07:00.
DAY_FIRST_SHAPE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"


def conform_readings(fact: DataFrame, units: DataFrame) -> DataFrame:
    """Every delivered reading with its time typed and its plant taken from the unit registry.

    Times written day first are read too, which data_recuperada marks. Readings of unknown units keep
    the plant they name; usina_corrigida marks the others whose plant changed.
    """
    delivered = trim_ws(F.col("data_hora"))
    day_first = F.when(
        delivered.rlike(DAY_FIRST_SHAPE),
        F.regexp_replace(delivered, DAY_FIRST_SHAPE, "$3-$2-$1 $4:$5:00").try_cast("timestamp_ntz"),
    )
    time = parse_reading_time(F.col("data_hora"))
    plant = F.coalesce("_registered", "id_usina")
    conformed = {"id_usina": plant, "data_hora": F.coalesce(time, day_first)}
    return fact.join(
        units.select("id_unidade", F.col("id_usina").alias("_registered")), "id_unidade", "left"
    ).select(
        *[conformed.get(c, F.col(c)).alias(c) for c in READING_COLUMNS],
        (time.isNull() & day_first.isNotNull()).alias("data_recuperada"),
        (~plant.eqNullSafe(F.col("id_usina"))).alias("usina_corrigida"),
    )


def _key_sql(text: str) -> str:
    return f"lower(strip_accents(trim({text})))"


def _spelling_sql(column: str, spellings: tuple[str, ...]) -> str:
    cases = " ".join(f"WHEN {_key_sql(column)} = {_key_sql(repr(s))} THEN {s!r}" for s in spellings)
    return f"CASE {cases} ELSE {column} END"


# Reference SQL (DuckDB dialect) over the bronze tables registered as views.
CONFORMED_PLANTS_SQL = f"""
WITH t AS (SELECT DISTINCT municipio, uf, regiao, submercado_sin, populacao FROM enriquecimento_municipios),
p AS (
  SELECT id_usina, {_spelling_sql('fonte', SOURCES)} AS nova_fonte, {_spelling_sql('combustivel', FUELS)} AS novo_comb,
         coalesce(
           (SELECT any_value(t) FROM t WHERE t.municipio = u.municipio AND t.uf = u.uf),
           (SELECT CASE WHEN count(*) = 1 THEN any_value(t) END FROM t
            WHERE {_key_sql('t.municipio')} = {_key_sql('u.municipio')} AND {_key_sql('t.uf')} = {_key_sql('u.uf')})
         ) AS town
  FROM dim_usinas u
)
SELECT u.id_usina, nome_usina, nova_fonte AS fonte, novo_comb AS combustivel, potencia_instalada_mw,
       coalesce(town.municipio, u.municipio) AS municipio, coalesce(town.uf, u.uf) AS uf, ano_operacao,
       town.regiao AS regiao, town.submercado_sin AS submercado_sin, town.populacao AS populacao,
       nova_fonte IS DISTINCT FROM fonte OR novo_comb IS DISTINCT FROM combustivel
         OR coalesce(town.municipio, u.municipio) IS DISTINCT FROM u.municipio
         OR coalesce(town.uf, u.uf) IS DISTINCT FROM u.uf AS corrigido
FROM dim_usinas u JOIN p ON p.id_usina = u.id_usina
"""

CONFORMED_READINGS_SQL = """
SELECT id_leitura, f.id_unidade, coalesce(u.id_usina, f.id_usina) AS id_usina, coalesce(ts, dia_primeiro) AS data_hora,
       geracao_mwh, consumo_combustivel, disponibilidade, temperatura_c, arquivo_origem, recebido_em,
       ts IS NULL AND dia_primeiro IS NOT NULL AS data_recuperada,
       coalesce(u.id_usina, f.id_usina) IS DISTINCT FROM f.id_usina AS usina_corrigida
FROM (
  SELECT *, CASE WHEN regexp_full_match(trim(data_hora), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(replace(trim(data_hora), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
            CASE WHEN regexp_full_match(trim(data_hora), '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                 THEN try_strptime(trim(data_hora), '%d/%m/%Y %H:%M') END AS dia_primeiro
  FROM fato_geracao
) f LEFT JOIN dim_unidades_geradoras u ON f.id_unidade = u.id_unidade
"""
