"""Column expressions used by the cleaning and extraction jobs."""

from panelstar.functions.text import (
    collapse_ws,
    is_number,
    norm_name,
    parse_grouped_whole,
    parse_percent,
    to_number,
    trim_ws,
)
from panelstar.functions.levels import conflict_level, decade

__all__ = [
    "collapse_ws",
    "conflict_level",
    "decade",
    "is_number",
    "norm_name",
    "parse_grouped_whole",
    "parse_percent",
    "to_number",
    "trim_ws",
]
