"""Column expressions shared by every job: time parsing, text cleaning and delivery flags."""

from parcelscope.functions.delivery import delivered_flag, late_flag
from parcelscope.functions.text import blank_to_null, has_text, norm_city, norm_state, trim_ws
from parcelscope.functions.time import (
    calendar_days,
    hours_crossed,
    parse_time,
    parse_time_or_date,
    sunday_zero_weekday,
)

__all__ = [
    "blank_to_null",
    "calendar_days",
    "delivered_flag",
    "has_text",
    "hours_crossed",
    "late_flag",
    "norm_city",
    "norm_state",
    "parse_time",
    "parse_time_or_date",
    "sunday_zero_weekday",
    "trim_ws",
]
