"""Positional fields of the call ``params`` text.

``params`` is ``key=value`` fields joined by ``:`` and read by position.
The n-th field is taken with nested ``substring_index`` so that a text with
fewer fields yields its last field (``split_part`` would give ``''``), and the
value is what follows the field's last ``=`` (the whole field when it has
none).  Fields split on every ``:``, so a later field holding ``:`` does not
move an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WAIT_FIELD = 3
LOAN_FIELD = 1


def param_field(params: Column | str, n: int) -> Column:
    """Value of the n-th ``:`` field (or the last when there are fewer)."""
    c = F.col(params) if isinstance(params, str) else params
    field = F.substring_index(F.substring_index(c, ":", n), ":", -1)
    return F.substring_index(field, "=", -1)


def wait_text(params: Column | str) -> Column:
    """The minutes-waited text: the third field's value."""
    return param_field(params, WAIT_FIELD)


def loan_key(params: Column | str) -> Column:
    """The loan number carried in the first (``id``) field."""
    return param_field(params, LOAN_FIELD)


def wait_value(text: Column | str) -> Column:
    """Number a wait text stands for in the contact-time metric.

    Texts of two or more characters are NULL (the metric drops them); a
    single ASCII digit is its value; any other single character or the empty
    text counts as 0, as the source database coerces it.
    """
    c = F.col(text) if isinstance(text, str) else text
    return (
        F.when(c.isNull() | (F.length(c) >= 2), F.lit(None).cast("double"))
        .when(c.rlike("^[0-9]$"), c.cast("double"))
        .otherwise(F.lit(0.0))
    )


def digits_value(text: Column | str) -> Column:
    """The number of a text made only of one or more ASCII digits, else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike("^[0-9]+\\z"), c.cast("double"))
