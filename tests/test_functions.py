"""Column functions against plain-Python statements of the same rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keelson.functions.dates import strict_date
from keelson.functions.delimited import split_record
from keelson.functions.numbers import strict_int32


def split_brute(text: str) -> list:
    """Split at commas outside double quotes; "" inside quotes is a literal quote."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(text):
        ch = text[i]
        if ch == '"':
            if quoted and i + 1 < len(text) and text[i + 1] == '"':
                cur.append('"')
                i += 2
                continue
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return [f if f else None for f in fields]


records = st.lists(st.text(alphabet='ab ,"é\n', max_size=14), min_size=150, max_size=150)


@settings(max_examples=3, deadline=None)
@given(records)
def test_split_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.f for r in df.select(split_record(F.col("t")).alias("f")).collect()]
    assert got == [split_brute(t) for t in texts]


def test_split_long_fields(spark):
    texts = ["x" * 20000 + ',"' + "y," * 5000 + '",z', '"' + 'a""' * 3000 + '"']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.f for r in df.select(split_record(F.col("t")).alias("f")).collect()]
    assert got == [split_brute(t) for t in texts]


def _date_rule(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s) or s.startswith("0000"):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def _int_rule(s):
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def test_strict_dates_and_ints(spark):
    # made-up odd values of the kinds loaders receive
    dates = ["2026-02-28", "2026-02-29", "2024-02-29", "0000-00-00", "0000-01-01", "1987-6-3", "01/02/1990",
             " 2020-01-01", "2020-01-01 ", "2020-01-01\n", "2001-13-01", "", None, "9999-12-31", "2020-1-01"]
    ints = ["42", "+42", "-0", "007", " 2", "2 ", "1.5", "42.0", "x", "", None, "2147483647", "2147483648",
            "-2147483648", "-2147483649", "99999999999999999999", "٣"]
    df = spark.createDataFrame([(d, i) for d, i in zip(dates + [None] * 5, ints)], "d string, i string")
    rows = df.select("d", "i", strict_date("d").alias("sd"), strict_int32("i").alias("si")).collect()
    for r in rows:
        assert r.sd == _date_rule(r.d), r.d
        assert r.si == _int_rule(r.i), r.i
