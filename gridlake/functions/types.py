"""Which type a column of text values has: whole number, decimal number, time or text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlake.functions.text import trim_ws

# Shapes a text value must have to be taken for a number (surrounding white space allowed).
INTEGER_SHAPE = r"^[+-]?[0-9]+$"
DECIMAL_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A time to the microsecond, as files hold them: 2025-05-20T01:02:03.456789 or with a space.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

NOT_A_NUMBER = "NaN"


def has_value(text: Column) -> Column:
    """True for text that is neither null nor blank."""
    return text.isNotNull() & (trim_ws(text) != "")


def text_as(text: Column, data_type: str) -> Column:
    """The value that a text stands for in a type, or null where it stands for none."""
    if data_type == "string":
        return text
    value = trim_ws(text)
    if data_type == "bigint":
        return F.when(value.rlike(INTEGER_SHAPE), value.try_cast("bigint"))
    if data_type == "double":
        return F.when(value.rlike(DECIMAL_SHAPE) | (value == NOT_A_NUMBER), value.try_cast("double"))
    if data_type == "timestamp_ntz":
        return F.when(value.rlike(TIME_SHAPE), value.try_cast("timestamp_ntz"))
    return value.try_cast(data_type)
