"""Column expressions shared by the operators. All run JVM-side inside whole-stage codegen."""

from gridlake.functions.numeric import ratio, round_half_up, share_pct
from gridlake.functions.quality import (
    availability_ok,
    energy_ok,
    rejection_reason,
    valid_reading,
)
from gridlake.functions.text import format_pt_br, normalize_name, tidy_key, trim_ws
from gridlake.functions.time import parse_reading_time, shift_of, shift_order

__all__ = [
    "availability_ok",
    "energy_ok",
    "format_pt_br",
    "normalize_name",
    "parse_reading_time",
    "ratio",
    "rejection_reason",
    "round_half_up",
    "share_pct",
    "shift_of",
    "shift_order",
    "tidy_key",
    "trim_ws",
    "valid_reading",
]
