"""Integers kept as text, read strictly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, with no spaces or other characters.
SIGNED_DIGITS_PATTERN = r"\A[+-]?[0-9]+\z"


def strict_int32(c: Column | str) -> Column:
    """The INT a string spells as an optional sign then digits, else NULL.

    Leading zeros are allowed.  Spaces (`` 2``), fractions (``1.5``, ``42.0``),
    words and values outside the 32-bit signed range give NULL.  A plain
    cast would trim spaces and accept more, so the shape is checked first.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(SIGNED_DIGITS_PATTERN), c.try_cast("int"))
