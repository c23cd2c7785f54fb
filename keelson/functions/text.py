"""Message bytes as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid subsequence with U+FFFD.

    NULL stays NULL and empty bytes give the empty string.  Unlike
    ``decode``, this never fails on bad input.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c: Column | str) -> Column:
    """True when the bytes are valid UTF-8, False otherwise, NULL for NULL."""
    return F.is_valid_utf8(_col(c).cast("string"))
