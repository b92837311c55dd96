"""Column expressions shared by the metrics: text keys, time bounds, field
extraction, JSON numbers, caps, percentages and labels."""

from lendwatch.functions.text import norm, norm_in, is_blank
from lendwatch.functions.time import (
    as_date,
    day_start,
    day_end,
    ts_literal,
    trailing_window,
    within_days,
    day_label,
    month_start,
)
from lendwatch.functions.fields import param_field, wait_text, wait_value, digits_value, loan_key
from lendwatch.functions.numbers import is_json_object, json_number, capped, percent_trunc, round_even, distinct_estimate

__all__ = [
    "norm",
    "norm_in",
    "is_blank",
    "as_date",
    "day_start",
    "day_end",
    "ts_literal",
    "trailing_window",
    "within_days",
    "day_label",
    "month_start",
    "param_field",
    "wait_text",
    "wait_value",
    "digits_value",
    "loan_key",
    "is_json_object",
    "json_number",
    "capped",
    "percent_trunc",
    "round_even",
    "distinct_estimate",
]
