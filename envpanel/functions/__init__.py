"""Column expressions: parsers of raw text, key normalization, rounding and the event taxonomy."""

from envpanel.functions.parsing import (
    county_key,
    is_amount,
    is_number,
    month_start,
    nan_to_null,
    parse_amount,
    parse_event_day,
    parse_iso_day,
    parse_number,
    round_half_even,
    wall_clock_day,
)
from envpanel.functions.taxonomy import EVENT_GROUPS, event_group, is_mapped

__all__ = [
    "EVENT_GROUPS",
    "county_key",
    "event_group",
    "is_amount",
    "is_mapped",
    "is_number",
    "month_start",
    "nan_to_null",
    "parse_amount",
    "parse_event_day",
    "parse_iso_day",
    "parse_number",
    "round_half_even",
    "wall_clock_day",
]
