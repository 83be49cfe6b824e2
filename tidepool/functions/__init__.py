"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tidepool.functions.text import is_blank
from tidepool.functions.time import (
    calendar_parts,
    day_of_week,
    parse_iso_timestamp,
    utc_date,
    utc_hour,
    utc_hour_start,
    week_start,
)
from tidepool.functions.keys import date_key, text_key, weighted_choice

__all__ = [
    "calendar_parts",
    "date_key",
    "day_of_week",
    "is_blank",
    "parse_iso_timestamp",
    "text_key",
    "utc_date",
    "utc_hour",
    "utc_hour_start",
    "week_start",
    "weighted_choice",
]
