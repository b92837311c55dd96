"""Numeric helpers: JSON numbers, caps, percentages and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds in one agent interval; logged and occupied time is capped at it.
INTERVAL_CAP_SECONDS = 900

# Precision of the distinct-count sketches: 2 ** 14 buckets, about 0.8%
# relative error once a sketch leaves its exact small-set mode.
SKETCH_LG_K = 14


JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def is_json_object(c: Column | str) -> Column:
    """True when the text is one complete JSON object (``{}`` included) with
    nothing after it: as the only element, it makes an array of length 1."""
    x = F.col(c) if isinstance(c, str) else c
    alone = F.json_array_length(F.concat(F.lit("["), x, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(x).isNotNull() & alone, F.lit(False))


def json_number(json_text_field: Column | str) -> Column:
    """A JSON value read as text (by ``from_json`` into a string field) as a
    double: numbers and strings holding a number, as JSON writes it, count;
    anything else, such as ``900d`` or ``NaN``, is NULL."""
    c = F.col(json_text_field) if isinstance(json_text_field, str) else json_text_field
    return F.when(c.rlike(JSON_NUMBER), c.try_cast("double"))


def capped(c: Column | str, cap: float = INTERVAL_CAP_SECONDS) -> Column:
    """``cap`` when the value is above it, else the value; NULL stays NULL
    (``least`` would turn NULL into the cap)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x > F.lit(cap), F.lit(float(cap))).otherwise(x)


def percent_trunc(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` truncated toward zero, as a bigint; NULL when
    ``whole`` is 0 or NULL.  Integral division, as the lending database
    divides integers."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.when(
        w != 0, F.call_function("div", p.cast("bigint") * 100, w.cast("bigint"))
    ).cast("bigint")


def round_even(c: Column | str) -> Column:
    """Round a double to a whole number, exact halves to even."""
    x = F.col(c) if isinstance(c, str) else c
    return F.bround(x, 0)


def distinct_estimate(c: Column | str, lg_config_k: int = SKETCH_LG_K) -> Column:
    """Estimated number of distinct non-NULL values, from a mergeable HLL
    sketch.  Small sets are counted almost exactly (the sketch keeps a list
    of hashed coupons until it fills), larger ones with a relative error of
    about 1.04 / sqrt(2 ** lg_config_k)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(x, lg_config_k)).cast("double")
