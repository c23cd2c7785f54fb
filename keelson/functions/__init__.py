"""Column functions: strict parsing of dates, integers, UTF-8 text and messages.

All are compositions of Spark built-ins, so they stay inside whole-stage
code generation and run on the executors.
"""

from keelson.functions.dates import is_strict_date, strict_date
from keelson.functions.numbers import strict_int32
from keelson.functions.text import decode_utf8, is_valid_utf8

__all__ = ["decode_utf8", "is_strict_date", "is_valid_utf8", "strict_date", "strict_int32"]
