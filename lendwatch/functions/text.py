"""Text keys.

The source systems compare text ignoring case and trailing spaces, but a
leading space is significant (' ST01-LeadBuy-ELW' is a different store from
'ST01-LeadBuy-ELW').  Every status, store, campaign and peer comparison in
the library goes through :func:`norm` so that rule lives in one place.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Comparison key: lower case, trailing spaces removed, leading kept."""
    return F.lower(F.rtrim(_col(c)))


def norm_in(c: Column | str, values: Iterable[str]) -> Column:
    """True when the text, compared as the sources compare it, is one of
    ``values``; NULL text gives NULL (false in a filter)."""
    return norm(c).isin([v.rstrip(" ").lower() for v in values])


def is_blank(c: Column | str) -> Column:
    """True for empty text or text of only spaces; NULL stays NULL."""
    return F.rtrim(_col(c)) == F.lit("")
