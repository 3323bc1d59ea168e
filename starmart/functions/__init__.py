"""Column expressions used by the warehouse: all built-in Spark functions."""

from starmart.functions.temporal import (
    DEFAULT_TIME_FORMAT,
    CALENDAR_START,
    CALENDAR_END,
    parse_timestamp,
    date_parts,
    time_parts,
    season,
    format_clock,
    format_date,
    timestamp_from_parts,
    minutes_between,
    local_to_utc,
    convert_epoch,
    date_from_key,
    date_to_key,
    crime_minute,
)
from starmart.functions.text import split_block, zero_pad, join_parts, normalize_text
from starmart.functions.geometry import distance, grid_cell

__all__ = [
    "DEFAULT_TIME_FORMAT",
    "CALENDAR_START",
    "CALENDAR_END",
    "parse_timestamp",
    "date_parts",
    "time_parts",
    "season",
    "format_clock",
    "format_date",
    "timestamp_from_parts",
    "minutes_between",
    "local_to_utc",
    "convert_epoch",
    "date_from_key",
    "date_to_key",
    "crime_minute",
    "split_block",
    "zero_pad",
    "join_parts",
    "normalize_text",
    "distance",
    "grid_cell",
]
