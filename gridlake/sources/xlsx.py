"""Spreadsheet (XLSX) workbooks written and read on the executors.

Writing: every workbook has a single sheet named "Dados", with a header row and then the data rows,
and is written by the task that holds the rows: one workbook per group, or as many as a table's
partitions need. Reading: each workbook is one binaryFile row; its first sheet is decoded in the
task and cast to a declared schema, so a table may be spread over a folder of workbooks. The
decoder also understands shared strings, boolean cells and skipped columns.
"""

from __future__ import annotations

import datetime
import decimal
import hashlib
import io
import math
import re
import sys
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from xml.etree import ElementTree as ET
from xml.sax.saxutils import XMLGenerator

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# The encoder and decoder run inside Python workers; shipping this module by value means
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET_NAME = "Dados"
MAX_SHEET_ROWS = 1_048_576

_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

_PACKAGE = "http://schemas.openxmlformats.org/package/2006"
_MIME = "application/vnd.openxmlformats-"

# Characters XML 1.0 cannot carry are written as _xHHHH_; a literal _xHHHH_ in the text is
# protected by escaping its underscore (_x005F_), as spreadsheet applications do.
_ESCAPED = re.compile(r"_x[0-9A-Fa-f]{4}_")
_ILLEGAL = re.compile("[\x00-\x08\x0b-\x1f￾￿]")
_UNESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _encode_text(text: str) -> str:
    text = _ESCAPED.sub(lambda m: "_x005F" + m.group(0), text)
    text = _ILLEGAL.sub(lambda m: f"_x{ord(m.group(0)):04X}_", text)
    return text


def _decode_text(text: str) -> str:
    return _UNESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


def _part(root: str, namespace: str, children: list[tuple[str, dict[str, str]]]) -> bytes:
    """A small XML part: a root element and its empty child elements."""
    element = ET.Element(root, xmlns=namespace)
    for tag, attributes in children:
        ET.SubElement(element, tag, attributes)
    return ET.tostring(element, encoding="UTF-8", xml_declaration=True)


def _link(kind: str, target: str) -> bytes:
    """The relationships part that names one target as rId1."""
    relation = {"Id": "rId1", "Type": f"{_REL_NS}/{kind}", "Target": target}
    return _part("Relationships", f"{_PACKAGE}/relationships", [("Relationship", relation)])


def _write_value(xml: XMLGenerator, value: object) -> None:
    """One cell. Finite numbers and booleans are numeric, a null is an empty cell, and all else
    (text, dates, decimals, NaN) is text, which the reader converts by the declared type."""
    numeric = isinstance(value, int) or (isinstance(value, float) and math.isfinite(value))
    path = [] if value is None else ["v"] if numeric else ["is", "t"]
    xml.startElement("c", {"t": "inlineStr"} if len(path) == 2 else {})
    for tag in path:
        xml.startElement(tag, {"xml:space": "preserve"} if tag == "t" else {})
    if path:
        xml.characters(str(int(value) if isinstance(value, bool) else value) if numeric else _encode_text(str(value)))
    for tag in reversed(path):
        xml.endElement(tag)
    xml.endElement("c")


def workbook_bytes(columns: list[str], rows: Iterable[Sequence]) -> bytes:
    """A workbook with one sheet: a row of column names, then the rows.

    Cells carry no references; each takes the place after the one before it.
    """
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        with package.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as part:
            xml = XMLGenerator(part, "UTF-8", short_empty_elements=True)
            xml.startDocument()
            xml.startElement("worksheet", {"xmlns": _NS})
            xml.startElement("sheetData", {})
            for n, row in enumerate(chain([columns], rows)):
                if n == MAX_SHEET_ROWS:
                    raise ValueError(f"a sheet holds {MAX_SHEET_ROWS} rows at most")
                xml.startElement("row", {})
                for value in row:
                    _write_value(xml, value)
                xml.endElement("row")
            xml.endElement("sheetData")
            xml.endElement("worksheet")
            xml.endDocument()
        sheets = ET.Element("workbook", {"xmlns": _NS, "xmlns:r": _REL_NS})
        ET.SubElement(ET.SubElement(sheets, "sheets"), "sheet", {"name": SHEET_NAME, "sheetId": "1", "r:id": "rId1"})
        package.writestr("xl/workbook.xml", ET.tostring(sheets, encoding="UTF-8", xml_declaration=True))
        package.writestr("xl/_rels/workbook.xml.rels", _link("worksheet", "worksheets/sheet1.xml"))
        package.writestr("_rels/.rels", _link("officeDocument", "xl/workbook.xml"))
        kinds = [
            ("Default", {"Extension": "rels", "ContentType": f"{_MIME}package.relationships+xml"}),
            ("Default", {"Extension": "xml", "ContentType": f"{_MIME}officedocument.spreadsheetml.worksheet+xml"}),
            ("Override", {"PartName": "/xl/workbook.xml", "ContentType": f"{_MIME}officedocument.spreadsheetml.sheet.main+xml"}),
        ]
        package.writestr("[Content_Types].xml", _part("Types", f"{_PACKAGE}/content-types", kinds))
    return buffer.getvalue()


def workbook_name(key) -> str:
    """File name for a group key: readable, and unique even for keys differing only in case."""
    text = "null" if key is None else str(key)
    readable = re.sub(r"[^A-Za-z0-9_-]+", "_", text)[:40] or "vazio"
    digest = hashlib.sha1(("\x00" if key is None else "\x01" + text).encode("utf-8")).hexdigest()[:10]
    return f"{readable}-{digest}.xlsx"


def _write_file(path: str, data: bytes) -> None:
    from pyarrow import fs

    filesystem, file_path = fs.FileSystem.from_uri(path)
    parent = file_path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    with filesystem.open_output_stream(file_path) as stream:
        stream.write(data)


def write_workbooks(
    df: DataFrame, out_dir: str, by: str | None = None, rows_per_workbook: int = MAX_SHEET_ROWS - 1
) -> DataFrame:
    """Write df into out_dir as workbooks: one per value of `by`, or else one per so many rows.

    Returns a manifest with the group key (null without `by`), the workbook path and its row
    count. Without `by` no rows are moved: each task writes its own rows, as several workbooks if
    there are more than rows_per_workbook. A group of `by` must fit in one sheet. Arrow keeps nulls
    apart from NaN.
    """
    columns = df.columns
    manifest = T.StructType(
        [
            T.StructField(by or "grupo", df.schema[by].dataType if by else T.StringType()),
            T.StructField("arquivo", T.StringType()),
            T.StructField("linhas", T.LongType()),
        ]
    )
    manifest_arrow = to_arrow_schema(manifest)
    base = out_dir.rstrip("/")

    def write(data: pa.Table, key: object, name: str) -> pa.Table:
        path = f"{base}/{name}"
        _write_file(path, workbook_bytes(columns, zip(*data.to_pydict().values(), strict=True)))
        entry = {manifest[0].name: [key], "arquivo": [path], "linhas": [len(data)]}
        return pa.Table.from_pydict(entry, schema=manifest_arrow)

    def write_group(data: pa.Table) -> pa.Table:
        key = data[by][0].as_py()
        return write(data, key, workbook_name(key))

    def write_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, part = [], 0, TaskContext.get().partitionId()
        for batch in chain(batches, [None]):
            held += [batch] if batch is not None and len(batch) else []
            while held and (batch is None or sum(map(len, held)) >= rows_per_workbook):
                rows = pa.Table.from_batches(held)
                yield from write(rows[:rows_per_workbook], None, f"parte-{part:05}-{n:05}.xlsx").to_batches()
                held, n = rows[rows_per_workbook:].to_batches(), n + 1

    return df.groupBy(by).applyInArrow(write_group, manifest) if by else df.mapInArrow(write_task, manifest)


def _sheet_rows(data: bytes) -> list[list]:
    """Decode the first sheet of a workbook into rows of Python values (None for blanks)."""
    ns = {"m": _NS}
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", ns):
                shared.append(_decode_text("".join(t.text or "" for t in si.iter(f"{{{_NS}}}t"))))
        sheet = "xl/worksheets/sheet1.xml"
        if "xl/workbook.xml" in names and "xl/_rels/workbook.xml.rels" in names:
            wb = ET.fromstring(z.read("xl/workbook.xml"))
            first = wb.find("m:sheets/m:sheet", ns)
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            rid = first.get(f"{{{_REL_NS}}}id") if first is not None else None
            for rel in rels:
                if rel.get("Id") == rid:
                    target = rel.get("Target").lstrip("/")
                    sheet = target if target.startswith("xl/") else "xl/" + target
        root = ET.fromstring(z.read(sheet))
    rows = []
    for row in root.iter(f"{{{_NS}}}row"):
        values: dict[int, object] = {}
        position = 0
        for c in row.findall("m:c", ns):
            ref = c.get("r")
            if ref:
                letters = re.match(r"[A-Z]+", ref).group(0)
                position = 0
                for ch in letters:
                    position = position * 26 + (ord(ch) - 64)
                position -= 1
            kind = c.get("t")
            v = c.find("m:v", ns)
            if kind == "inlineStr":
                value = _decode_text("".join(t.text or "" for t in c.iter(f"{{{_NS}}}t")))
            elif kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "b" and v is not None:
                value = v.text == "1"
            elif kind in ("str", "e") and v is not None:
                value = _decode_text(v.text or "")
            elif v is not None and v.text is not None:
                text = v.text
                value = int(text) if re.fullmatch(r"-?[0-9]+", text) else float(text)
            else:
                value = None
            values[position] = value
            position += 1
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _convert(value, data_type: T.DataType):
    if value is None:
        return None
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        if isinstance(value, bool):
            return int(value)
        if isinstance(value, float):
            if not value.is_integer():
                raise ValueError(f"{value!r} is not an integer")
            return int(value)
        return int(value)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        if isinstance(value, str):
            return float(value)
        return float(value)
    if isinstance(data_type, T.BooleanType):
        return bool(value)
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return datetime.datetime.fromisoformat(str(value))
    if isinstance(data_type, T.DateType):
        return datetime.date.fromisoformat(str(value)[:10])
    if isinstance(data_type, T.DecimalType):
        return decimal.Decimal(str(value))
    if isinstance(data_type, T.StringType):
        if isinstance(value, float):
            return repr(value)
        return str(value)
    return value


def _workbooks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path).select("content")


def read_workbooks_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read workbooks of unknown columns: names from row 1, all values as text.

    All workbooks under path must have the same row 1.
    """

    def first_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_sheet_rows(content)[:1] for content in batch.column("content").to_pylist()]
            names = [["" if name is None else str(name) for name in row[0]] for row in rows if row]
            yield pa.RecordBatch.from_pydict({"nomes": pa.array(names, pa.list_(pa.string()))})

    headers = _workbooks(spark, path).mapInArrow(first_row, "nomes array<string>").distinct().limit(2).collect()
    if len(headers) != 1:
        raise ValueError(f"workbooks in {path} have {'different' if headers else 'no'} columns")
    return read_workbooks(spark, path, T.StructType([T.StructField(n, T.StringType()) for n in headers[0].nomes]))


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the first sheet of every workbook under path (row 1 is the header) into schema.

    Columns are matched by header name; workbooks decode in parallel, one per task row.
    """
    fields = schema.fields
    arrow_schema = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content").to_pylist():
                rows = _sheet_rows(content)
                if not rows:
                    continue
                header = ["" if h is None else str(h) for h in rows[0]]
                index = {name: i for i, name in enumerate(header)}
                missing = [f.name for f in fields if f.name not in index]
                if missing:
                    raise ValueError(f"workbook lacks columns {missing}")
                records = {f.name: [] for f in fields}
                for row in rows[1:]:
                    for f in fields:
                        i = index[f.name]
                        records[f.name].append(_convert(row[i] if i < len(row) else None, f.dataType))
                yield pa.RecordBatch.from_pydict(records, schema=arrow_schema)

    return _workbooks(spark, path).mapInArrow(decode, schema)
