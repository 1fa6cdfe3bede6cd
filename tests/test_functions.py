"""Column expressions: reading-time parsing, shifts, rejection reasons, pt-BR formatting."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from gridlake.functions.quality import rejection_reason
from gridlake.functions.text import format_pt_br
from gridlake.functions.time import parse_reading_time, shift_of


def test_parse_reading_time(spark):
    cases = [
        ("2025-05-20 01:00:00", datetime.datetime(2025, 5, 20, 1)),
        (" 2025-05-20T01:00:00\t", datetime.datetime(2025, 5, 20, 1)),
        ("20/05/2025 01:00", None),
        ("2025-5-20 1:00:00", None),
        ("2025-02-30 01:00:00", None),
        ("2025-05-20 24:00:00", None),
        ("2025-05-20 01:00:60", None),
        ("2025-05-20 01:00:00.5", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_reading_time(F.col("s"))).collect()]
    assert got == [e for _, e in cases]


def test_shift_boundaries(spark):
    df = spark.createDataFrame([(h,) for h in [None, 0, 5, 6, 11, 12, 17, 18, 23]], "h int")
    got = [r[0] for r in df.select(shift_of(F.col("h"))).collect()]
    assert got == ["Madrugada", "Madrugada", "Madrugada", "Manhã", "Manhã", "Tarde", "Tarde", "Noite", "Noite"]


def test_rejection_reason_order(spark):
    nan = float("nan")
    rows = [(None, 0.5), (nan, 0.5), (-1.0, None), (1.0, None), (1.0, nan), (1.0, -0.1), (1.0, 1.01), (0.0, 0.0), (1.0, 1.0)]
    df = spark.createDataFrame(rows, "geracao_mwh double, disponibilidade double")
    got = [r[0] for r in df.select(rejection_reason()).collect()]
    assert got == [
        "geracao_nula",
        "geracao_nula",
        "geracao_negativa",
        "disponibilidade_nula",
        "disponibilidade_nula",
        "disponibilidade_fora_da_faixa",
        "disponibilidade_fora_da_faixa",
        None,
        None,
    ]


def test_format_pt_br(spark):
    df = spark.createDataFrame([(48230.4,), (1234567.5,), (-1234.0,), (0.953449,)], "x double")
    got = [r[0] for r in df.select(format_pt_br(F.col("x"), 0, " MWh")).collect()]
    assert got == ["48.230 MWh", "1.234.568 MWh", "-1.234 MWh", "1 MWh"]
    pct = [r[0] for r in df.select(format_pt_br(F.col("x") * 100, 1, "%")).collect()]
    assert pct[3] == "95,3%"


def test_conform_types_casts_and_nulls_bad_values(spark):
    from pyspark.sql import types as T

    from gridlake.operators.silver import conform_types

    raw = spark.createDataFrame([("1", "2.5", "x"), ("abc", " 3 ", "y")], "a string, b string, c string")
    target = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DoubleType())])
    got = conform_types(raw, target)
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["bigint", "double", "string"]
    assert [tuple(r) for r in got.collect()] == [(1, 2.5, "x"), (None, 3.0, "y")]


def test_hour_functions_ignore_the_session_time_zone(spark):
    from gridlake.functions.time import hours_since_epoch, truncate_to_hour

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 does not exist on this wall clock in New York: a zone-based truncation moves it.
        df = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00' AS t")
        (row,) = df.select(truncate_to_hour(F.col("t")), hours_since_epoch(F.col("t"))).collect()
        assert row[0] == datetime.datetime(2025, 3, 9, 2, 0)
        assert row[1] == (datetime.datetime(2025, 3, 9, 2) - datetime.datetime(1970, 1, 1)) // datetime.timedelta(hours=1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_row_count_validation_marks_unreadable_tables(spark):
    from gridlake.operators.validation import validate_row_counts

    def broken():
        raise OSError("unreadable")

    loaders = {"a": lambda: spark.range(3), "b": broken, "c": lambda: spark.range(2)}
    got = {r.tabela: (r.linhas_atuais, r.status) for r in validate_row_counts(spark, loaders, {"a": 3, "b": 1, "c": 5}).collect()}
    assert got == {"a": (3, "ok"), "b": (None, "ausente"), "c": (2, "divergente"), "*": (None, "falha")}
