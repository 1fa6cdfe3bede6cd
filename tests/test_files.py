"""CSV and spreadsheet files read back exactly what was written, and landing files ingest
into bronze tables unchanged."""

from __future__ import annotations

import datetime
import os
from pyspark.sql import types as T

from gridlake import schemas
from gridlake.sources import ingest, xlsx

SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("texto", T.StringType()),
        T.StructField("valor", T.DoubleType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("quando", T.TimestampNTZType()),
    ]
)
ROWS = [
    (1, 'vírgula, "aspas" e\nquebra', 0.1, 2020, datetime.datetime(2025, 5, 20, 1, 2, 3, 456789)),
    (2, "", float("nan"), None, None),
    (3, None, -0.0, 1999, datetime.datetime(2025, 5, 20)),
    (4, "  espaços  ", 1e-300, 0, datetime.datetime(2025, 5, 20)),
    (5, "ação _x0041_ \x01 fim", 123456.789, -5, datetime.datetime(2025, 5, 20)),
]


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_workbook_round_trip(spark, scratch_dir):
    df = spark.createDataFrame([r[:4] for r in ROWS], T.StructType(SCHEMA.fields[:4]))
    path = os.path.join(scratch_dir, "workbooks")
    manifest = xlsx.write_workbooks(df, path, by="ano").collect()
    assert sum(m.linhas for m in manifest) == len(ROWS)
    assert len(manifest) == 5
    back = xlsx.read_workbooks(spark, path, df.schema)
    assert same(df, back)


def test_reader_handles_shared_strings_booleans_and_skipped_cells(spark, scratch_dir):
    import zipfile

    # A small workbook laid out as spreadsheet applications save it (made up for the test):
    # text in a shared-strings table, a boolean cell, and a row whose middle cell is absent.
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet = (
        f'<worksheet xmlns="{ns}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2"><v>7</v></c><c r="B2" t="s"><v>3</v></c><c r="C2" t="b"><v>1</v></c></row>'
        '<row r="3"><c r="A3"><v>8</v></c><c r="C3" t="b"><v>0</v></c></row>'
        "</sheetData></worksheet>"
    )
    shared = (
        f'<sst xmlns="{ns}"><si><t>id</t></si><si><t>nome</t></si><si><t>ativo</t></si>'
        "<si><r><t>São </t></r><r><t>Luís</t></r></si></sst>"
    )
    workbook = f'<workbook xmlns="{ns}" xmlns:r="{rel}"><sheets><sheet name="Planilha" sheetId="1" r:id="rId1"/></sheets></workbook>'
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    )
    folder = os.path.join(scratch_dir, "foreign-workbook")
    os.makedirs(folder)
    with zipfile.ZipFile(os.path.join(folder, "cadastro.xlsx"), "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", shared)
    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("nome", T.StringType()), T.StructField("ativo", T.BooleanType())]
    )
    got = sorted(tuple(r) for r in xlsx.read_workbooks(spark, folder, schema).collect())
    assert got == [(7, "São Luís", True), (8, None, False)]


def test_workbook_round_trip_of_times_dates_and_decimals(spark, scratch_dir):
    import decimal

    schema = T.StructType(
        [
            T.StructField("quando", T.TimestampNTZType()),
            T.StructField("dia", T.DateType()),
            T.StructField("valor", T.DecimalType(18, 6)),
        ]
    )
    rows = [
        (datetime.datetime(2025, 5, 20, 1, 2, 3, 456789), datetime.date(2025, 5, 20), decimal.Decimal("12.345678")),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch_dir, "workbooks-times")
    xlsx.write_workbooks(df, path).collect()
    assert same(df, xlsx.read_workbooks(spark, path, schema))


def test_large_tables_become_several_workbooks(spark, scratch_dir):
    df = spark.range(10).coalesce(1)
    path = os.path.join(scratch_dir, "workbooks-several")
    manifest = xlsx.write_workbooks(df, path, rows_per_workbook=4).collect()
    assert sorted(m.linhas for m in manifest) == [2, 4, 4]
    assert same(df, xlsx.read_workbooks(spark, path, df.schema))
