"""Shared counter tables, replays, hourly drift, start offsets and matched customers. Payloads are made up for the tests."""

import datetime as dt
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keelson.operators.counters import batch_path, hourly_totals
from keelson.plans import message_jobs, stream_jobs
from keelson.sources import topics
from keelson.sources.tables import OFFSET_LOG, TOPIC_MESSAGES, read_table
from keelson.streaming import counters as cs
from keelson.streaming import replay
from tests.test_messages import _csv_rule

NOON = dt.datetime(2026, 10, 1, 12, tzinfo=dt.timezone.utc)


def archive(spark, folder, payloads, topic="sales"):
    """Write payloads as messages of partition 0, an hour apart, and read them back."""
    rows = [(None, p, topic, 0, i, NOON + dt.timedelta(hours=i), 0) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, TOPIC_MESSAGES).write.mode("append").parquet(str(folder))
    return spark.read.schema(TOPIC_MESSAGES).parquet(str(folder))


def table(spark, path):
    return {tuple(r[:4]): r[4] for r in cs.counter_table(spark, str(path)).collect()}


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_shared_table_holds_both_streams(spark, request, which):
    data_dir = request.getfixturevalue(which)
    wanted = Counter()
    for job in (stream_jobs.stream_counters, stream_jobs.stream_counters_json):
        for *key, cnt in job(spark, data_dir).collect():
            wanted[tuple(key)] += cnt
    assert {tuple(r[:4]): r[4] for r in stream_jobs.stream_counters_shared_table(spark, data_dir).collect()} == dict(wanted)


def test_streams_quarantine_with_their_topic_in_any_order(spark, tmp_path):
    archive(spark, tmp_path / "in", [b"a,b,u,p,2", b"bad"])
    archive(spark, tmp_path / "in", [b'{"fname":"a","lname":"b","url":"u","product":"p","cnt":5}', b"{}"], "sales_json")
    streams = [("sales", "csv"), ("sales_json", "json")]
    for order in (streams, streams[::-1]):
        out = tmp_path / order[0][0]
        for topic, kind in order:
            cs.run_counter_stream(spark, str(tmp_path / "in"), f"{out}/c", f"{out}/r", f"{out}/{topic}", topic=topic, payload_format=kind, writer=topic)
        assert table(spark, out / "c") == {("a", "b", "u", "p"): 7}
        found = {(r["topic"], r["partition"], r["offset"], r["reason"]) for r in cs.read_rejects(spark, f"{out}/r").collect()}
        assert found == {("sales", 0, 1, "wrong_field_count"), ("sales_json", 0, 1, "missing_field")}


def test_restart_replaces_a_batch_that_was_written_but_not_committed(spark, tmp_path):
    messages = archive(spark, tmp_path / "in", [b"a,b,u,p,1", b"a,b,u,p,10"])
    paths = [str(tmp_path / x) for x in ("c", "r", "first")]
    cs.run_counter_stream(spark, str(tmp_path / "in"), *paths)  # its only batch is in the table; the log below has it as planned
    log = spark.createDataFrame([("sales_counters", 0, "sales", 0, 0, 2, NOON, False)], OFFSET_LOG)
    archive(spark, tmp_path / "in", [b"x", b"x", b"a,b,u,p,100"])
    for _ in range(2):
        cs.restart_counter_stream(spark, str(tmp_path / "in"), messages, log, *paths[:2], str(tmp_path / "second"))
        assert table(spark, tmp_path / "c") == {("a", "b", "u", "p"): 111}
    cs.run_counter_stream(spark, str(tmp_path / "in"), *paths[:2], str(tmp_path / "third"))
    with pytest.raises(ValueError, match="several streams"):
        cs.restart_counter_stream(spark, str(tmp_path / "in"), messages, log, *paths[:2], str(tmp_path / "fourth"))


def repaired(value):
    """The sale a payload gives after both repairs, by the plain rules for CSV messages."""
    if value is None:
        return None
    try:
        text = bytes(value).decode()
    except UnicodeDecodeError:
        text = bytes(value).decode("latin-1")
    head, comma, last = text.rpartition(",")
    quoted = len(last) > 1 and last[0] == last[-1] == '"'
    last = f'"{last[1:-1].strip(" ")}"' if quoted else last.strip(" ")
    *fields, corrupt = _csv_rule((head + comma + last).encode())
    return None if corrupt or None in fields else tuple(fields)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_replay_adds_repaired_messages(spark, request, which):
    data_dir = request.getfixturevalue(which)
    before, wanted = stream_jobs.stream_counters(spark, data_dir), Counter()
    for *key, cnt in before.collect():
        wanted[tuple(key)] = cnt
    ids = message_jobs.rejected_sales(spark, data_dir).select("partition", "offset")
    rejected = read_table(spark, data_dir, "topic_messages").where("topic = 'sales'").join(ids, ["partition", "offset"]).select("partition", "offset", "value").distinct()
    fixed = [sale for r in rejected.collect() if (sale := repaired(r["value"]))]
    for *key, cnt in fixed:
        wanted[tuple(key)] += cnt
    assert fixed and {tuple(r[:4]): r[4] for r in stream_jobs.stream_rejects_replay(spark, data_dir).collect()} == dict(wanted)


def test_second_replay_changes_nothing(spark, tmp_path):
    payloads = [b"a,b,u,p,1", "é,b,u,p,2".encode("latin-1"), b"a,b,u,p, 4 ", b'a,b,u,p," 8"', b"a,b,u,p,x", None, b"", b"a,b,u,p,\t5", b"a,,u,p, 1"]
    messages = archive(spark, tmp_path / "in", payloads)
    counters, rejects = str(tmp_path / "c"), str(tmp_path / "r")
    cs.run_counter_stream(spark, str(tmp_path / "in"), counters, rejects, str(tmp_path / "ck"))
    for _ in range(3):
        replay.replay_rejects(messages.unionAll(messages), counters, rejects)
        assert table(spark, counters) == {("a", "b", "u", "p"): 13, ("é", "b", "u", "p"): 2}
        assert {r["offset"] for r in replay.quarantined(spark, counters, rejects).collect()} == {4, 5, 6, 7, 8}


def test_no_drift_when_every_message_counts_once(spark, odd_dir):
    rows = stream_jobs.counter_drift_by_hour(spark, odd_dir).collect()
    assert rows and all(r["drift"] == 0 and r["streamed_messages"] == r["recount_messages"] for r in rows)
    hours = message_jobs.hourly_product_counts(spark, odd_dir).groupBy("window_start").agg(F.sum("messages"), F.sum("cnt"))
    assert {(r["window_start"], r["recount_messages"], r["recount_cnt"]) for r in rows} == set(map(tuple, hours.collect()))


def test_lost_batch_shows_in_its_hours(spark, tmp_path):
    counters = str(tmp_path / "c")
    for name, payloads in (("one", [b"a,b,u,p,1", b"a,b,u,p,2"]), ("two", [None, None, None, b"a,b,u,q,-7"])):
        archive(spark, tmp_path / name, payloads)
        cs.run_counter_stream(spark, str(tmp_path / name), counters, str(tmp_path / "r"), str(tmp_path / f"ck-{name}"), hourly=True)
    assert table(spark, counters) == {("a", "b", "u", "p"): 3, ("a", "b", "u", "q"): -7}
    lost = spark.createDataFrame([(NOON + dt.timedelta(hours=h), cnt) for h, cnt in ((0, 1), (0, 4), (1, 2), (3, -7))], "timestamp timestamp, cnt int")
    drift = stream_jobs.hourly_drift(cs.hourly_increments(spark, counters), hourly_totals(lost))
    assert sorted(tuple(r)[1:] for r in drift.collect()) == [(1, 1, -7, -7, 0), (1, 1, 2, 2, 0), (1, 2, 1, 5, -4)]
    assert batch_path(counters, "w", 3).endswith("writer=w/batch=3")


def test_every_partition_gets_one_start(spark, tmp_path):
    seen = [("sales", p) for p in (0, 1, 2, 2)] + [("Sales", 0), ("other", 7)]
    messages = spark.createDataFrame([(None, None, t, p, o, NOON, 0) for t, p in seen for o in (3, 9)], TOPIC_MESSAGES)
    log = [("q", 0, "sales", 0, 1, 4, True), ("q", 1, "sales", 0, 4, 8, False), ("q", 2, "sales", 1, 6, 7, False), ("q", 1, "sales", 1, 5, 6, False),
           ("q", 0, "sales", 5, 0, 2, True), ("another", 0, "other", 7, 0, 2, True)]
    progress = spark.createDataFrame([(*x[:6], NOON, x[6]) for x in log], OFFSET_LOG)
    plan = topics.start_plan(messages, progress, "q")
    assert sorted(map(tuple, plan.collect())) == [
        ("Sales", 0, -1, "first_start"), ("other", 7, -1, "first_start"),
        ("sales", 0, 4, "resumed"), ("sales", 1, 5, "planned"), ("sales", 2, -2, "new_partition"), ("sales", 5, 2, "resumed"),
    ]
    taken = topics.from_starts(messages, topics.resolved_starts(plan, messages)).select("topic", "partition", "offset").distinct()
    assert sorted(map(tuple, taken.collect())) == [("sales", 0, 9), ("sales", 1, 9), ("sales", 2, 3), ("sales", 2, 9)]
    with pytest.raises(Exception, match="no start for partition"):
        topics.from_starts(messages, plan.where("topic = 'sales'")).collect()


def test_start_offsets_job_covers_the_archive(spark, odd_dir):
    starts = stream_jobs.stream_start_offsets(spark, odd_dir)
    assert starts.columns == ["topic", "partition", "start_offset", "origin"]
    partitions = read_table(spark, odd_dir, "topic_messages").select("topic", "partition").distinct()
    assert starts.count() == starts.select("topic", "partition").distinct().count() and partitions.join(starts, ["topic", "partition"], "left_anti").isEmpty()


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_customers_match_whatever_their_spelling(spark, request, which):
    data_dir = request.getfixturevalue(which)
    form = lambda s: unicodedata.normalize("NFC", unicodedata.normalize("NFD", s.strip(" ")).casefold())
    wanted = defaultdict(lambda: [0, 0, set()])
    for r in message_jobs.counted_sales(spark, data_dir).collect():
        entry = wanted[form(r["fname"]), form(r["lname"])]
        entry[0] += r["cnt"]
        entry[1] += 1
        entry[2].add((r["fname"], r["lname"]))
    got = message_jobs.customer_totals_matched(spark, data_dir).collect()
    assert {tuple(r) for r in got} == {(*k, cnt, n, len(spellings)) for k, (cnt, n, spellings) in wanted.items()}
    assert len(got) == len(wanted)


def test_composed_and_decomposed_names_are_one_customer(spark):
    from keelson.operators.customers import matched_totals

    names = [" Ana", "ANA", "ana ", "José", "José", "STRASSE", "straße", "  ", ""]
    sales = spark.createDataFrame([(n, "x", 1) for n in names], "fname string, lname string, cnt int")
    assert {r["fname"]: r["spellings"] for r in matched_totals(sales).collect()} == {"ana": 3, "josé": 2, "strasse": 2, "": 2}
