"""Comma-separated records inside a string column.

A record is split at commas that are outside double quotes.  Quotes are
removed from each field and a doubled quote inside quotes stands for one
literal quote.  An unterminated quote runs to the end of the record.
Everything is done with JVM regular expressions, so parsing stays in
generated code rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a leading delimiter: quoted segments (doubled quotes allowed,
# possibly unterminated) or runs of characters that are neither comma nor quote.
# Possessive quantifiers keep long fields from backtracking or deep recursion;
# \G makes each match start where the previous one ended.
_FIELD = r'\G,((?:"(?:[^"]++|"")*+(?:"|\z)|[^,"]++)*+)'
# A quoted segment inside a field, and a doubled quote left inside its content.
_QUOTED = r'"((?:[^"]++|"")*+)(?:"|\z)'


def raw_fields(text: Column) -> Column:
    """ARRAY<STRING> of the record's fields, still quoted; NULL for NULL text.

    The empty record has one empty field, and a trailing comma adds an empty
    last field.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove quotes from one field and turn doubled quotes into single ones.

    Most fields hold no quote, and skip both regular expressions.
    """
    inner = F.regexp_replace(field, F.lit(_QUOTED), F.lit("$1"))
    return F.when(field.contains('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(text: Column) -> Column:
    """ARRAY<STRING> of unquoted fields, empty fields kept as empty strings.

    A record without any quote character is split with a plain
    single-character split; only records holding quotes go through the
    regular expressions.
    """
    quoted = F.transform(raw_fields(text), unquote)
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def split_record(text: Column) -> Column:
    """ARRAY<STRING> of unquoted fields, an empty field becoming NULL."""
    return F.transform(split_fields(text), lambda f: F.nullif(f, F.lit("")))
