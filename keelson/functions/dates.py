"""Dates kept as text: read them strictly, turning impossible dates into NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four, two and two ASCII digits separated by hyphens, nothing else.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """The DATE a ``YYYY-MM-DD`` string names, or NULL.

    NULL for anything that is not exactly ``YYYY-MM-DD`` (``1987-6-3``,
    ``01/02/1990``, surrounding spaces) or does not name a real calendar day
    (``0000-00-00``, ``2026-02-30``, ``1999-02-29``).  Year 0 is not a
    calendar year.  Never raises, also under ANSI mode.
    """
    c = _col(c)
    shaped = c.rlike(ISO_DATE_PATTERN) & (F.substring(c, 1, 4) != "0000")
    return F.when(shaped, c.try_cast("date"))


def is_strict_date(c: Column | str) -> Column:
    """True when the string names a real day as ``YYYY-MM-DD``; False otherwise, also for NULL."""
    return F.coalesce(strict_date(c).isNotNull(), F.lit(False))
