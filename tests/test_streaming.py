import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keelson.operators.counters import write_increments
from keelson.plans import message_jobs, stream_jobs
from keelson.streaming import counters as cs


def test_stream_source_delivers_each_message_once(spark, odd_dir):
    out = stream_jobs.stream_source(spark, odd_dir)
    stored = spark.read.parquet(os.path.join(odd_dir, "topic_messages.parquet")).dropDuplicates(
        ["topic", "partition", "offset"]
    )
    assert out.count() == stored.count()
    assert out.exceptAll(stored.select(*out.columns)).count() == 0


def test_foreach_batch_ledger_counts_every_message(spark, odd_dir):
    ledger = stream_jobs.stream_foreach_batch(spark, odd_dir)
    total = ledger.agg(F.sum("messages")).first()[0]
    stored = spark.read.parquet(os.path.join(odd_dir, "topic_messages.parquet")).dropDuplicates(
        ["topic", "partition", "offset"]
    )
    assert total == stored.count()


def _stage_archive(data_dir: str, pieces: int) -> tuple[str, list[str]]:
    """Split the archive into several files so a stream sees several micro-batches."""
    table = pq.read_table(os.path.join(data_dir, "topic_messages.parquet"))
    folder = tempfile.mkdtemp(prefix="archive-")
    step = (table.num_rows + pieces - 1) // pieces
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return folder, paths


def test_totals_do_not_depend_on_batches_or_restarts(spark, odd_dir, tmp_path):
    expected = sorted(map(tuple, stream_jobs.stream_counters(spark, odd_dir).collect()))
    staged, paths = _stage_archive(odd_dir, 6)
    starting = message_jobs.starting_offsets(
        spark.read.parquet(os.path.join(odd_dir, "offset_log.parquet")), "sales_counters", "sales"
    )
    # first run sees half the files, one per micro-batch; second run resumes from the checkpoint
    first = tmp_path / "first"
    first.mkdir()
    for p in paths[:3]:
        os.link(p, first / os.path.basename(p))
    work = str(tmp_path)
    cs.run_counter_stream(spark, str(first), f"{work}/c", f"{work}/r", f"{work}/ck",
                          starting=starting, max_files_per_trigger=1)
    for p in paths[3:]:
        os.link(p, first / os.path.basename(p))
    cs.run_counter_stream(spark, str(first), f"{work}/c", f"{work}/r", f"{work}/ck",
                          starting=starting, max_files_per_trigger=1)
    batches = {p.name for p in next((tmp_path / "c").glob("writer=sales_counters-*")).iterdir() if p.name.startswith("batch=")}
    assert len(batches) == 6
    got = sorted(map(tuple, cs.counter_table(spark, f"{work}/c").collect()))
    assert got == expected


def test_retried_batch_replaces_itself(spark, tmp_path):
    rows = [("a", "b", "u", "p", 2), ("a", "b", "u", "p", -5), ("c", "d", "u", "p", 0)]
    df = spark.createDataFrame(rows, "fname string, lname string, url string, product string, cnt int")
    table = str(tmp_path / "counters")
    write_increments(df, table, "w", 7)
    write_increments(df, table, "w", 7)
    write_increments(df.limit(1), table, "w", 8)
    got = {tuple(r[:4]): r[4] for r in cs.counter_table(spark, table).collect()}
    assert got == {("a", "b", "u", "p"): -1, ("c", "d", "u", "p"): 0}


def test_counter_reconciliation_is_empty(spark, odd_dir):
    out = stream_jobs.counter_reconciliation(spark, odd_dir)
    assert out.columns == ["fname", "lname", "url", "product", "streamed", "recounted"]
    assert out.count() == 0


def test_compaction_keeps_totals(spark, tmp_path):
    from keelson.operators.counters import compact

    rows = [("a", "b", "u", "p", 3), ("a", "b", "u", "p", -1), ("c", "d", "u", "q", 5)]
    df = spark.createDataFrame(rows, "fname string, lname string, url string, product string, cnt int")
    table = str(tmp_path / "counters")
    for batch in range(3):
        write_increments(df, table, "w", batch)
    before = sorted(map(tuple, cs.counter_table(spark, table).collect()))
    compacted = compact(spark, table, cs.COUNTER_SCHEMA, str(tmp_path / "compacted"))
    assert sorted(map(tuple, cs.counter_table(spark, compacted).collect())) == before == [
        ("a", "b", "u", "p", 6), ("c", "d", "u", "q", 15)
    ]


def test_stream_source_independent_of_micro_batches(spark, odd_dir, tmp_path):
    from keelson.streaming.source import deliver_messages

    staged, _ = _stage_archive(odd_dir, 5)
    one = deliver_messages(spark, staged, str(tmp_path / "a"), str(tmp_path / "ca"))
    many = deliver_messages(spark, staged, str(tmp_path / "b"), str(tmp_path / "cb"), max_files_per_trigger=1)
    assert one.count() == many.count()
    assert one.exceptAll(many).count() == 0
    again = deliver_messages(spark, staged, str(tmp_path / "b"), str(tmp_path / "cb"), max_files_per_trigger=1)
    assert again.count() == many.count()  # a restart from the checkpoint delivers nothing twice


def test_restart_twice_counts_each_message_once(spark, tmp_path):
    import datetime as dt

    # made-up archive: two partitions, offsets 0-9, a copy of one message, one bad payload
    ts = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    rows = []
    for part in (0, 1):
        for off in range(10):
            payload = f"f{off % 3},l,u,p{part},{off - 4}".encode()
            rows.append((None, payload, "sales", part, off, ts, 0))
    rows.append((None, b"f0,l,u,p0,-4", "sales", 0, 0, ts, 0))
    rows.append((None, b"bad,row", "sales", 1, 10, ts, 0))
    archive = tmp_path / "archive"
    schema = "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, `timestamp` TIMESTAMP, timestampType INT"
    messages = spark.createDataFrame(rows, schema)
    messages.write.parquet(str(archive))
    messages = spark.read.schema(schema).parquet(str(archive))
    log_schema = (
        "query_name STRING, batch_id BIGINT, topic STRING, `partition` INT, start_offset BIGINT, "
        "end_offset BIGINT, planned_at TIMESTAMP, committed BOOLEAN"
    )
    # offsets 0-1 are backlog; batch 0 covers 2-4 (committed), batch 1 covers 5-7 (planned only)
    log = spark.createDataFrame(
        [("sales_counters", b, "sales", p, s, e, ts, b == 0) for p in (0, 1) for b, s, e in ((0, 2, 5), (1, 5, 8))],
        log_schema,
    )
    counters, rejects = str(tmp_path / "counters"), str(tmp_path / "rejects")
    committed = log.where("committed")
    cs.redo_batch(spark, messages, committed, 0, counters, rejects)
    for _ in range(2):
        cs.restart_counter_stream(
            spark, str(archive), messages, log, counters, rejects, str(tmp_path / "checkpoint"),
            file_glob="*.parquet",
        )
    got = {tuple(r[:4]): r[4] for r in cs.counter_table(spark, counters).collect()}
    want = {}
    for part in (0, 1):
        for off in range(2, 10):
            key = (f"f{off % 3}", "l", "u", f"p{part}")
            want[key] = want.get(key, 0) + off - 4
    assert got == want
    assert [tuple(r[:2]) for r in cs.read_rejects(spark, rejects).select("partition", "offset").distinct().collect()] == [(1, 10)]


def test_continuous_stream_picks_up_new_files(spark, odd_dir, tmp_path):
    staged, paths = _stage_archive(odd_dir, 4)
    live = tmp_path / "live"
    live.mkdir()
    os.link(paths[0], live / os.path.basename(paths[0]))
    work = str(tmp_path)
    q = cs.start_counter_stream(spark, str(live), f"{work}/c", f"{work}/r", f"{work}/ck", available_now=False)
    try:
        q.processAllAvailable()
        for p in paths[1:]:
            os.link(p, live / os.path.basename(p))
        q.processAllAvailable()
    finally:
        q.stop()
    expected = sorted(map(tuple, message_jobs.counter_totals(spark, odd_dir).collect()))
    assert sorted(map(tuple, cs.counter_table(spark, f"{work}/c").collect())) == expected


def test_stream_from_any_kafka_shaped_source(spark, odd_dir, tmp_path):
    from keelson.sources.topics import read_archive_stream

    stream = read_archive_stream(spark, odd_dir, "topic_messages.parquet")
    work = str(tmp_path)
    q = cs.start_counter_stream_from(stream, f"{work}/c", f"{work}/r", f"{work}/ck")
    q.awaitTermination()
    expected = sorted(map(tuple, message_jobs.counter_totals(spark, odd_dir).collect()))
    assert sorted(map(tuple, cs.counter_table(spark, f"{work}/c").collect())) == expected
    # without deduplication, archive copies are counted again
    q = cs.start_counter_stream_from(stream, f"{work}/c2", f"{work}/r2", f"{work}/ck2", deduplicate=False)
    q.awaitTermination()
    assert sorted(map(tuple, cs.counter_table(spark, f"{work}/c2").collect())) != expected


def test_streams_read_a_table_of_part_files_whole(spark, tiny_dir, tmp_path):
    from pathlib import Path

    from keelson.plans import stream_jobs

    for table in ("topic_messages", "offset_log"):
        spark.read.parquet(f"{tiny_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    assert len(list(Path(tmp_path, "topic_messages.parquet").glob("part-*"))) == 3
    for job in (stream_jobs.stream_counters, stream_jobs.stream_counters_json, stream_jobs.stream_rejects, stream_jobs.stream_source):
        whole, parts = job(spark, tiny_dir), job(spark, str(tmp_path))
        assert parts.count() == whole.count() > 0
        assert parts.exceptAll(whole).isEmpty()
    assert stream_jobs.counter_reconciliation(spark, str(tmp_path)).isEmpty()


def test_a_new_checkpoint_adds_to_the_counters(spark, tiny_dir, tmp_path):
    from keelson.streaming import counters as cs

    def run(checkpoint):
        cs.run_counter_stream(spark, tiny_dir, f"{tmp_path}/c", f"{tmp_path}/r", f"{tmp_path}/{checkpoint}", file_glob="topic_messages.parquet")
        return cs.counter_table(spark, f"{tmp_path}/c").agg({"cnt": "sum"}).first()[0]

    once = run("first")
    assert run("first") == once
    assert run("second") == 2 * once
