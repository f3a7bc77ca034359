"""Column expressions shared by the reports: rates, rounding, lists, time fields."""

from flowmart.functions.epoch import utc_day, utc_hour_of_day, utc_hour_start
from flowmart.functions.lists import distinct_list
from flowmart.functions.rates import (
    exact_percent,
    rounded_decimal,
    rounded_integer_mean,
    rounded_percent_double,
    rounded_whole,
    truncated_percent,
    truncated_percent_double,
)

__all__ = [
    "distinct_list",
    "exact_percent",
    "rounded_decimal",
    "rounded_integer_mean",
    "rounded_percent_double",
    "rounded_whole",
    "truncated_percent",
    "truncated_percent_double",
    "utc_day",
    "utc_hour_of_day",
    "utc_hour_start",
]
