"""Files whose columns nobody declared: names from the header, types from all values."""

from __future__ import annotations

import datetime
import os
import uuid

import pytest
from pyspark.sql import functions as F

from gridlake.functions.text import folded_key

HEADER = "id,medida,quando,nota,vazia,mista\n"
ROWS = [
    '1,0.5,2025-05-20T01:02:03.456789,"vírgula, ""aspas""",,1\n',
    '2,NaN,2025-05-21 00:00:00,"",,x\n',
    '-3, 7 ,,"duas\nlinhas",  ,2\n',
]


def write(folder, *parts):
    path = os.path.join(folder, uuid.uuid4().hex)
    os.makedirs(path)
    for i, text in enumerate(parts):
        with open(os.path.join(path, f"{i}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return path


def test_folded_keys_ignore_case_accents_and_outer_spaces(spark):
    texts = spark.createDataFrame([(" AÇÃO\t",), ("ação",), ("Água Azul",), (None,)], "t string")
    assert [r.k for r in texts.select(folded_key(F.col("t")).alias("k")).collect()] == ["acao", "acao", "agua azul", None]
