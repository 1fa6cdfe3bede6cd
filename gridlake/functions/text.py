"""Text helpers: white-space trimming, tidy comparison keys, names and pt-BR number formatting."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters removed around values (space, tab, line feed, carriage return,
# form feed, vertical tab).
WHITESPACE = " \t\n\r\f\u000b"


def trim_ws(c: Column) -> Column:
    return F.trim(c, F.lit(WHITESPACE))


def tidy_key(c: Column) -> Column:
    """Comparison key that ignores surrounding white space and case; accents are kept."""
    return F.lower(trim_ws(c))


# Lower-case Latin letters with accents or cedillas, and the plain letters below them.
_ACCENTED = [c for c in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]) if c.islower()]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _ACCENTED]


def folded_key(c: Column) -> Column:
    """Comparison key that ignores surrounding white space, case, accents and cedillas."""
    plain = F.translate(tidy_key(c), "".join(_ACCENTED), "".join(_PLAIN))
    return F.regexp_replace(plain, r"\p{M}", "")


def normalize_name(c: Column) -> Column:
    """Identifier from free text: trimmed, lower-cased, spaces as '_'; null when empty."""
    return F.nullif(F.replace(F.lower(trim_ws(c)), F.lit(" "), F.lit("_")), F.lit(""))


def format_pt_br(c: Column, decimals: int, suffix: str = "") -> Column:
    """Brazilian number text: '.' groups thousands and ',' marks decimals, e.g. 48.230 MWh.

    The value is rounded half away from zero first, so formatting never rounds again.
    """
    text = F.format_number(F.round(c, decimals), decimals)
    return F.concat(F.translate(text, ",.", ".,"), F.lit(suffix))
