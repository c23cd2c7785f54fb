import re

import pytest
from pyspark.sql import functions as F

from keelson.operators import sketches
from keelson.plans import message_jobs as jobs
from tests.oracle import duck_rows

QUERIES = [
    "counter_totals", "json_messages", "duplicate_message_copies", "suspected_retries", "partition_load",
    "late_messages", "offset_log_checks", "stream_skip_backlog", "stream_pending_messages",
    "top_counter_keys", "hourly_product_counts", "stream_product_totals",
]


def test_payload_to_string_matches_python_decoding(spark, odd_dir):
    out = {(r.topic, r.partition, r.offset): (r.text, r.valid_utf8) for r in jobs.payload_to_string(spark, odd_dir).collect()}
    raw = duck_rows('SELECT topic, "partition", "offset", value FROM topic_messages', odd_dir)
    assert len(out) == len({r[:3] for r in raw})
    for topic, part, off, value in raw:
        text, valid = out[(topic, part, off)]
        if value is None:
            assert text is None and valid is None
        else:
            assert text == bytes(value).decode("utf-8", "replace")
            try:
                bytes(value).decode("utf-8")
                assert valid is True
            except UnicodeDecodeError:
                assert valid is False


def test_csv_messages_on_odd_rows(spark, odd_dir):
    rows = jobs.csv_messages(spark, odd_dir)
    assert rows.columns == ["partition", "offset", "fname", "lname", "url", "product", "cnt", "corrupt"]
    ids = duck_rows("SELECT COUNT(DISTINCT (\"partition\", \"offset\")) FROM topic_messages WHERE topic = 'sales'", odd_dir)
    assert rows.count() == ids[0][0]
    # every valid counted message parses clean
    clean = rows.where(~F.col("corrupt") & F.col("cnt").isNotNull() & F.col("fname").isNotNull())
    assert clean.count() > 0


def _exact_counts(spark, data_dir):
    v = jobs.valid_sales(jobs._topic(spark, data_dir, "sales"))
    return v, {tuple(r[:4]): r[4] for r in v.groupBy(*jobs.COUNTER_KEY).count().collect()}


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_heavy_hitters_error_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    v, exact = _exact_counts(spark, data_dir)
    n = sum(exact.values())
    got = {tuple(r[:4]): r[4] for r in jobs.heavy_hitter_keys_approx(spark, data_dir).collect()}
    for k, f in exact.items():
        if f >= 0.01 * n:
            assert k in got
        if f < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n


def test_heavy_hitters_on_built_rows(spark):
    # one key with 30% of the rows, a handful near the threshold, a long tail
    rows = [("hot", "x", "u", "p")] * 3000
    rows += [(f"mid{i}", "x", "u", "p") for i in range(5) for _ in range(105)]
    rows += [(f"tail{i}", "x", "u", "p") for i in range(6475)]
    df = spark.createDataFrame(rows, "fname string, lname string, url string, product string").repartition(7)
    got = {r.fname: r.est_messages for r in sketches.heavy_hitters(df, ["fname", "lname", "url", "product"]).collect()}
    assert got["hot"] == 3000
    assert set(got) == {"hot", *[f"mid{i}" for i in range(5)]}


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_distinct_buyers_error_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    v, _ = _exact_counts(spark, data_dir)
    exact = {r.product: r.n for r in v.groupBy("product").agg(F.count_distinct("fname", "lname").alias("n")).collect()}
    got = {r.product: r.buyers_est for r in jobs.distinct_buyers_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= (2 if n < 40 else 0.05 * n)


def test_rejected_sales_equal_stream_quarantine(spark, odd_dir):
    from keelson.plans import stream_jobs

    batch = sorted(map(tuple, jobs.rejected_sales(spark, odd_dir).collect()))
    streamed = sorted(map(tuple, stream_jobs.stream_rejects(spark, odd_dir).collect()))
    assert batch == streamed


def _csv_rule(value):
    """The CSV message rules in plain Python: fields, cnt and the corrupt flag."""
    from tests.test_functions import split_brute

    if value is None:
        return (None,) * 5 + (False,)
    text = bytes(value).decode("utf-8", "replace")
    if text == "":
        return (None,) * 5 + (False,)
    fields = split_brute(text)
    def get(i):
        return fields[i] if i < len(fields) else None

    raw_cnt = get(4)
    cnt = None
    if raw_cnt is not None and re.fullmatch(r"[+-]?[0-9]+", raw_cnt) and -(2**31) <= int(raw_cnt) < 2**31:
        cnt = int(raw_cnt)
    corrupt = len(fields) != 5 or (raw_cnt is not None and cnt is None)
    return (get(0), get(1), get(2), get(3), cnt, corrupt)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_csv_messages_match_python_rules(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.partition, r.offset): tuple(r)[2:] for r in jobs.csv_messages(spark, data_dir).collect()}
    raw = duck_rows("SELECT \"partition\", \"offset\", value FROM topic_messages WHERE topic = 'sales'", data_dir)
    want = {(p, o): _csv_rule(v) for p, o, v in raw}
    assert got == want


def _json_rule(value):
    """The JSON message rules in plain Python: fields, cnt and the corrupt flag."""
    import json

    if value is None:
        return (None,) * 5 + (False,)

    def no_duplicates(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate member")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    text = bytes(value).decode("utf-8", "replace")
    try:
        obj = json.loads(text, object_pairs_hook=no_duplicates, parse_constant=no_constants)
    except ValueError:
        return (None,) * 5 + (True,)
    if not isinstance(obj, dict):
        return (None,) * 5 + (True,)
    wrong = False
    out = []
    for name in ("fname", "lname", "url", "product"):
        v = obj.get(name)
        if v is not None and not isinstance(v, str):
            wrong, v = True, None
        out.append(v)
    cnt = obj.get("cnt")
    if cnt is not None and (isinstance(cnt, bool) or not isinstance(cnt, int) or not -(2**31) <= cnt < 2**31):
        wrong, cnt = True, None
    return (*out, cnt, wrong)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_json_messages_match_python_rules(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.partition, r.offset): tuple(r)[2:] for r in jobs.json_messages(spark, data_dir).collect()}
    raw = duck_rows("SELECT \"partition\", \"offset\", value FROM topic_messages WHERE topic = 'sales_json'", data_dir)
    want = {(p, o): _json_rule(v) for p, o, v in raw}
    assert got == want


def test_json_rules_on_built_payloads(spark):
    # made-up payloads covering the type rules
    payloads = [
        b'{"fname":"a","lname":"b","url":"u","product":"p","cnt":3}', b'{"fname":"a","cnt":"3"}',
        b'{"fname":"a","cnt":1.5}', b'{"fname":"a","cnt":1e3}', b'{"cnt":2147483648}', b'{"cnt":-2147483648}',
        b'{"fname":true}', b'{"cnt":true}', b'{"fname":null,"cnt":null}', b'{"Cnt":2}', b'[]', b'"x"', b'',
        b'{"a":1} trailing', b'{"a":1},{"b":2}', b'{"fname":"\\u00e9"}', b'{"fname":{"x":1}}', b'  {"cnt":7}  ',
        b'{"fname":"a"', None,
    ]
    df = spark.createDataFrame([(i, 0, p) for i, p in enumerate(payloads)], "`partition` INT, `offset` BIGINT, value BINARY")
    from keelson.operators.messages import parse_json_sales

    got = {r.partition: tuple(r)[3:] for r in parse_json_sales(df).collect()}
    assert got == {i: _json_rule(p) for i, p in enumerate(payloads)}


def test_distinct_counts_on_built_rows(spark):
    hot = spark.range(200_000).select(
        F.lit("hot").alias("product"), (F.col("id") % 50_000).cast("string").alias("fname"), F.lit("x").alias("lname")
    )
    small = spark.range(90).select(
        F.lit("small").alias("product"), (F.col("id") % 30).cast("string").alias("fname"), F.lit("y").alias("lname")
    )
    rows = hot.unionByName(small).repartition(16)
    got = {r.product: r.n for r in sketches.distinct_count_by(rows, ["product"], ["fname", "lname"], "n").collect()}
    assert abs(got["hot"] - 50_000) <= 0.05 * 50_000
    assert abs(got["small"] - 30) <= 2


def test_disjoint_ranges(spark):
    from keelson.operators.audits import disjoint_ranges

    rows = [(0, 0, 5), (0, 3, 8), (0, 8, 10), (0, 12, 14), (1, 5, 9), (1, 1, 20), (2, 4, 6)]
    df = spark.createDataFrame(rows, "`partition` INT, start_offset BIGINT, end_offset BIGINT")
    got = sorted(map(tuple, disjoint_ranges(df).select("partition", "start_offset", "end_offset").collect()))
    assert got == [(0, 0, 10), (0, 12, 14), (1, 1, 20), (2, 4, 6)]


def test_late_messages_across_offset_ranges(spark):
    import datetime as dt
    import random

    from keelson.operators.audits import OFFSET_RANGE_WIDTH, late_messages

    rng = random.Random(3)
    base = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    rows = []
    for part in (0, 1):
        offsets = sorted(rng.sample(range(3 * OFFSET_RANGE_WIDTH), 400)) + [OFFSET_RANGE_WIDTH - 1, OFFSET_RANGE_WIDTH]
        for off in sorted(set(offsets)):
            # mostly in order, some hours or days late
            shift = rng.choice([0, 0, 0, -2, -30, 5]) * 3600 + off // 1000
            rows.append(("t", part, off, base + dt.timedelta(seconds=shift)))
    rows += rows[:5]  # archive copies
    df = spark.createDataFrame(rows, "topic STRING, `partition` INT, `offset` BIGINT, `timestamp` TIMESTAMP")
    got = {(r.partition, r.offset): r.lateness_seconds for r in late_messages(df).collect()}
    want = {}
    for part in (0, 1):
        msgs = sorted({(o, t) for tp, p, o, t in rows if p == part})
        newest = None
        for off, ts in msgs:
            if newest is not None and (newest - ts).total_seconds() > 3600:
                want[(part, off)] = (newest - ts).total_seconds()
            newest = ts if newest is None else max(newest, ts)
    assert got == want and want


def test_resume_points_without_committed_batches(spark):
    from keelson.operators.audits import resume_points, uncommitted_ranges

    schema = (
        "query_name STRING, batch_id BIGINT, topic STRING, `partition` INT, start_offset BIGINT, "
        "end_offset BIGINT, committed BOOLEAN"
    )
    log = spark.createDataFrame(
        [
            ("q", 0, "sales", 0, 100, 150, True), ("q", 1, "sales", 0, 150, 170, False),
            ("q", 0, "sales", 1, 40, 60, False),  # nothing committed in partition 1
            ("other", 0, "sales", 2, 0, 10, True),
        ],
        schema,
    )
    got = {r.partition: r.resume_offset for r in resume_points(log, "q", "sales").collect()}
    assert got == {0: 150, 1: 40}
    ranges = sorted(tuple(r) for r in uncommitted_ranges(log, "q", "sales").collect())
    assert ranges == [(0, 1, 40, 60), (1, 0, 150, 170)]
