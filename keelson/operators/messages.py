"""Sales messages: decode, parse and validate CSV or JSON payloads.

A sales message carries ``fname, lname, url, product, cnt``: a customer, the
page, the product and a signed increment.  Parsing is permissive (every
message gets a row and a corrupt flag); validation is strict and gives the
first rule a message breaks, so invalid messages can be quarantined with a
reason instead of reaching the counters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.delimited import split_fields
from keelson.functions.jsonmsg import int32_member, parse_object, string_member
from keelson.functions.numbers import strict_int32
from keelson.functions.text import decode_utf8, is_valid_utf8

SALES_FIELDS = ("fname", "lname", "url", "product")
SALES_SCHEMA = "fname STRING, lname STRING, url STRING, product STRING, cnt INT"
COUNTER_KEY = SALES_FIELDS

# Reasons a message is rejected, in the order they are checked.
NULL_PAYLOAD = "null_payload"
BAD_ENCODING = "bad_encoding"
WRONG_FIELD_COUNT = "wrong_field_count"
MISSING_FIELD = "missing_field"
BAD_CNT = "bad_cnt"
NOT_AN_OBJECT = "not_an_object"
WRONG_TYPE = "wrong_type"


def with_parsed(messages: DataFrame, parsed: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once per row.

    The struct goes through a generator (``inline`` of a one-element array).
    Later filters and projections refer to its output columns; through a
    plain projection Catalyst would inline an expensive parse once per
    reference, including into pushed-down filters.
    """
    return messages.select(*[F.col(c) for c in messages.columns], F.inline(F.array(parsed)))


def _decoded(messages: DataFrame, value: str) -> DataFrame:
    """Add ``_text`` (payload as UTF-8, invalid bytes replaced) and ``_valid``."""
    v = F.col(value)
    return with_parsed(messages, F.struct(decode_utf8(v).alias("_text"), is_valid_utf8(v).alias("_valid")))


def _csv_fields(messages: DataFrame, value: str, trim_cnt: bool = False) -> DataFrame:
    """Add the parsed CSV sales fields and the facts validation needs.

    fname, lname, url, product: NULL when empty or missing; cnt: an optional
    sign then digits in the 32-bit range, else NULL; ``_n`` the number of
    fields; ``_cnt_text`` the fifth field.
    """
    split = with_parsed(_decoded(messages, value), F.struct(split_fields(F.col("_text")).alias("_fields")))
    fields = F.col("_fields")
    last = F.get(fields, 4)
    cnt_text = F.nullif(F.trim(last) if trim_cnt else last, F.lit(""))  # trim takes U+0020 only
    return split.select(
        *[F.col(c) for c in split.columns if c != "_fields"],
        *[F.nullif(F.get(fields, i), F.lit("")).alias(name) for i, name in enumerate(SALES_FIELDS)],
        strict_int32(cnt_text).alias("cnt"),
        F.size(fields).alias("_n"),
        cnt_text.alias("_cnt_text"),
    )


def parse_csv_sales(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add fname, lname, url, product, cnt and corrupt for a CSV payload column.

    corrupt is true when the text has other than five fields, or the fifth
    field is non-empty but not a 32-bit integer.  NULL and empty payloads
    give all fields NULL and corrupt false.
    """
    out = _csv_fields(messages, value)
    blank = F.col(value).isNull() | (F.col("_text") == "")
    corrupt = (F.col("_n") != 5) | (F.col("_cnt_text").isNotNull() & F.col("cnt").isNull())
    return out.select(
        *[F.col(c) for c in messages.columns],
        *[F.when(~blank, F.col(n)).alias(n) for n in (*SALES_FIELDS, "cnt")],
        F.when(blank, F.lit(False)).otherwise(corrupt).alias("corrupt"),
    )


def classify_csv_sales(messages: DataFrame, value: str = "value", trim_cnt: bool = False) -> DataFrame:
    """Add the parsed sales fields, the payload text and ``reject_reason``.

    reject_reason is NULL for a valid message, else the first broken rule:
    null_payload, bad_encoding, wrong_field_count (an empty payload is one
    field), missing_field (an empty fname, lname, url or product) or bad_cnt.
    ``payload`` is the text, NULL for the first two reasons.  ``trim_cnt`` lets
    spaces around the count pass.
    """
    out = _csv_fields(messages, value, trim_cnt)
    missing = F.lit(False)
    for name in SALES_FIELDS:
        missing = missing | F.col(name).isNull()
    reason = (
        F.when(F.col(value).isNull(), F.lit(NULL_PAYLOAD))
        .when(~F.col("_valid"), F.lit(BAD_ENCODING))
        .when(F.col("_n") != 5, F.lit(WRONG_FIELD_COUNT))
        .when(missing, F.lit(MISSING_FIELD))
        .when(F.col("cnt").isNull(), F.lit(BAD_CNT))
    )
    return out.select(
        *[F.col(c) for c in messages.columns],
        *[F.col(n) for n in (*SALES_FIELDS, "cnt")],
        F.when(F.col(value).isNotNull() & F.col("_valid"), F.col("_text")).alias("payload"),
        reason.alias("reject_reason"),
    )


def _json_fields(messages: DataFrame, value: str) -> DataFrame:
    """Add the parsed JSON sales fields, ``_object`` and ``_wrong_type``."""
    parsed = with_parsed(_decoded(messages, value), F.struct(parse_object(F.col("_text")).alias("_obj")))
    obj = F.col("_obj")
    members = [string_member(obj, n) for n in SALES_FIELDS]
    cnt, cnt_wrong = int32_member(obj, "cnt")
    wrong = cnt_wrong
    for _, w in members:
        wrong = wrong | w
    return parsed.select(
        *[F.col(c) for c in parsed.columns if c != "_obj"],
        *[v.alias(n) for (v, _), n in zip(members, SALES_FIELDS)],
        cnt.alias("cnt"),
        obj.isNotNull().alias("_object"),
        wrong.alias("_wrong_type"),
    )


def parse_json_sales(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add fname, lname, url, product, cnt and corrupt for a JSON payload column.

    A member of the wrong type is NULL and marks the record corrupt; text that
    is not one JSON object gives all NULL and corrupt true; a NULL payload
    gives all NULL and corrupt false.
    """
    out = _json_fields(messages, value)
    corrupt = F.when(F.col(value).isNull(), F.lit(False)).otherwise(~F.col("_object") | F.col("_wrong_type"))
    return out.select(
        *[F.col(c) for c in messages.columns],
        *[F.col(n) for n in (*SALES_FIELDS, "cnt")],
        corrupt.alias("corrupt"),
    )


def classify_json_sales(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed fields, payload and ``reject_reason`` for JSON payloads.

    Valid: non-NULL valid UTF-8 holding one JSON object whose fname, lname,
    url and product are non-empty strings and whose cnt is a JSON integer in
    the 32-bit range.  Reasons in order: null_payload, bad_encoding,
    not_an_object, wrong_type, missing_field, bad_cnt.
    """
    out = _json_fields(messages, value)
    missing = F.lit(False)
    for name in SALES_FIELDS:
        missing = missing | (F.coalesce(F.col(name), F.lit("")) == "")
    reason = (
        F.when(F.col(value).isNull(), F.lit(NULL_PAYLOAD))
        .when(~F.col("_valid"), F.lit(BAD_ENCODING))
        .when(~F.col("_object"), F.lit(NOT_AN_OBJECT))
        .when(F.col("_wrong_type"), F.lit(WRONG_TYPE))
        .when(missing, F.lit(MISSING_FIELD))
        .when(F.col("cnt").isNull(), F.lit(BAD_CNT))
    )
    return out.select(
        *[F.col(c) for c in messages.columns],
        *[F.col(n) for n in (*SALES_FIELDS, "cnt")],
        F.when(F.col(value).isNotNull() & F.col("_valid"), F.col("_text")).alias("payload"),
        reason.alias("reject_reason"),
    )
