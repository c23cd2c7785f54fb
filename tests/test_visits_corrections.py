"""Visits, corrected retries and cell histories. Messages and cells are made up for the tests."""

import datetime as dt

import pytest
from keelson.sources.cell_history import OPEN_END
from keelson.sources.tables import TOPIC_MESSAGES
from keelson.streaming import corrections, visits
from keelson.streaming import counters as cs

NOON = dt.datetime(2026, 10, 1, 12, tzinfo=dt.timezone.utc)


def archive(spark, folder, messages, first=0):
    """Append (key, payload, minutes after noon) messages to partition 0."""
    rows = [(k, p, "sales", 0, first + i, NOON + dt.timedelta(minutes=m), 0) for i, (k, p, m) in enumerate(messages)]
    spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(str(folder))


def test_late_message_joins_two_visits_after_a_restart(spark, tmp_path):
    paths = [str(tmp_path / x) for x in ("in", "slots", "checkpoint")]
    found = lambda: sorted((bytes(r[0]), *[int((t - NOON.replace(tzinfo=None)).total_seconds() // 60) for t in r[1:3]], *r[3:]) for r in visits.read_visits(spark, paths[1]).collect())
    archive(spark, paths[0], [(b"k", b"a,b,u,p,1", 0), (b"k", b"a,b,u,q,2", 60), (None, b"a,b,u,p,5", 0), (b"k", b"bad", 30), (b"e", b"a,b,u,p,0", 0), (b"e", b"a,b,u,p,0", 30)])
    visits.run_visit_stream(spark, *paths)
    assert found() == [(b"e", 0, 30, 2, 1, 0), (b"k", 0, 0, 1, 1, 1), (b"k", 60, 60, 1, 1, 2)]
    archive(spark, paths[0], [(b"k", b"a,b,u,p,4", 30), (b"k", b"a,b,u,p,8", 91)], first=6)
    visits.run_visit_stream(spark, *paths)
    assert found() == [(b"e", 0, 30, 2, 1, 0), (b"k", 0, 60, 3, 2, 7), (b"k", 91, 91, 1, 1, 8)]
    visits.run_visit_stream(spark, *paths)
    assert len(found()) == 3


def test_retries_are_taken_back_once(spark, tmp_path):
    schema = "partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP, fname STRING, lname STRING, url STRING, product STRING, cnt INT"
    sale = lambda offset, key, cnt: (0, offset, key, str(cnt).encode(), NOON, "a", "b", "u", "p", cnt)
    counted = spark.createDataFrame([sale(1, None, 5), sale(2, None, 5), sale(3, b"k", 5), sale(4, None, 5), sale(5, None, 7)], schema)
    table = str(tmp_path / "counters")
    cs.write_increments(counted, table, "sales_counters", 0)
    for _ in range(2):
        corrections.take_back_retries(counted, table)
        assert [r["cnt"] for r in cs.counter_table(spark, table).collect()] == [17]
        assert sorted(r["offset"] for r in corrections.corrections(spark, table).collect()) == [2, 4]
