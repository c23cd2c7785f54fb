"""The sales counter stream: messages in, additive counters and rejects out.

Plan per micro-batch: keep records of one topic at or after the starting
offsets, drop archive copies of a record (streaming deduplication on
(partition, offset), state kept in the checkpoint), parse and validate the
payload, then hand the batch with its id to :func:`write_counter_batch`,
which writes the summed increments and the rejects under that batch id.

Exactly once.  ``foreachBatch`` may run a batch again after a failure; the
batch writes overwrite their own folders, and the counter table is summed
on read, so a retried batch replaces itself.  Restarting from the
checkpoint resumes after the last committed batch.  Several streams can add to
one table, also at once: each writes below its own writer id, which a stream
keeps in its checkpoint.

State.  The deduplication state holds one entry per message id seen, which
grows with the stream, so streams start with the RocksDB state store
provider (state on local disk, checkpointed to the checkpoint folder)
unless the session names another provider.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.operators.counters import hourly_totals, read_counters, write_increments, write_summed
from keelson.operators.messages import COUNTER_KEY, classify_csv_sales, classify_json_sales
from keelson.sources.topics import at_or_after, broadcast_if_bounded, read_archive_stream
from keelson.workspace import read_if_written

COUNTER_SCHEMA = "fname STRING, lname STRING, url STRING, product STRING, cnt BIGINT"
HOURLY_SCHEMA = COUNTER_SCHEMA + ", window_start TIMESTAMP, messages BIGINT"
REJECT_SCHEMA = "topic STRING, partition INT, offset BIGINT, payload STRING, reason STRING"
PARSERS: dict[str, Callable[[DataFrame], DataFrame]] = {"csv": classify_csv_sales, "json": classify_json_sales}
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider itself."""
    if spark.conf.get(STATE_PROVIDER_CONF, DEFAULT_PROVIDER) == DEFAULT_PROVIDER:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def stream_writer(spark: SparkSession, checkpoint: str, writer: str) -> str:
    """The id that the stream with this checkpoint writes its batches under.

    A new checkpoint counts batches from 0 again, so the id names the checkpoint's stream.
    """
    return f"{writer}-{spark.read.json(f'{checkpoint}/metadata').first()['id']}"


def rejects_path(table: str, writer: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/writer={writer}/batch={int(batch_id)}"


def write_counter_batch(batch: DataFrame, batch_id: int, counters: str, rejects: str, writer: str, hourly: bool = False) -> None:
    """Write one classified micro-batch: increments summed per key, and its rejects.

    ``hourly`` keeps increments apart by the hour of the producer's timestamp
    and counts their messages.  The batch is persisted for the two writes so
    the source is read once.
    """
    batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = batch.where(F.col("reject_reason").isNull())
        if hourly:
            write_summed(hourly_totals(valid, COUNTER_KEY), counters, writer, batch_id)
        else:
            write_increments(valid.select(*COUNTER_KEY, "cnt"), counters, writer, batch_id)
        bad = batch.where(F.col("reject_reason").isNotNull()).select(
            "topic", "partition", "offset", "payload", F.col("reject_reason").alias("reason")
        )
        bad.write.mode("overwrite").parquet(rejects_path(rejects, writer, batch_id))
    finally:
        batch.unpersist()


def classified_messages(
    messages: DataFrame,
    topic: str,
    payload_format: str,
    starting: dict[int, int] | None,
    deduplicate: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Records of ``topic`` at or after ``starting`` (all if None), one per
    (partition, offset), with parsed fields, ``reject_reason`` and the record's columns ``keep``."""
    m = messages.where(F.col("topic") == topic)
    if starting is not None:
        m = m.where(at_or_after(starting))
    m = m.select("topic", "partition", "offset", "timestamp", "value", *keep)
    if deduplicate:
        m = m.dropDuplicates(["partition", "offset"])
    return PARSERS[payload_format](m)


def start_counter_stream_from(
    messages: DataFrame,
    counters: str,
    rejects: str,
    checkpoint: str,
    *,
    topic: str = "sales",
    payload_format: str = "csv",
    starting: dict[int, int] | None = None,
    writer: str = "sales_counters",
    deduplicate: bool = True,
    hourly: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the counter stream over any streaming DataFrame of Kafka records.

    ``messages`` needs the ``topic``, ``partition``, ``offset``, ``timestamp`` and
    ``value`` columns, as ``spark.readStream.format("kafka")`` or
    :func:`read_archive_stream` give them.  ``deduplicate`` drops repeated
    (partition, offset) records, which an archive may hold and a live topic
    does not; turning it off for a live topic keeps the stream stateless.
    """
    use_disk_state(messages.sparkSession)
    classified = classified_messages(messages, topic, payload_format, starting, deduplicate)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_counter_batch(batch, batch_id, counters, rejects, stream_writer(batch.sparkSession, checkpoint, writer), hourly)

    w = classified.writeStream.foreachBatch(sink).outputMode("update").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def start_counter_stream(
    spark: SparkSession,
    source_dir: str,
    counters: str,
    rejects: str,
    checkpoint: str,
    *,
    topic: str = "sales",
    payload_format: str = "csv",
    starting: dict[int, int] | None = None,
    writer: str = "sales_counters",
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    hourly: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the counter stream over an archive folder.

    ``starting`` maps topic partition to its first offset, like Kafka's
    ``startingOffsets``: records before it are backlog and skipped, and
    partitions not listed are left out.  None reads from the earliest
    record.  With ``available_now`` the query processes what is there and
    stops; otherwise it keeps running.
    """
    stream = read_archive_stream(spark, source_dir, file_glob, max_files_per_trigger)
    return start_counter_stream_from(
        stream, counters, rejects, checkpoint, topic=topic, payload_format=payload_format,
        starting=starting, writer=writer, hourly=hourly, available_now=available_now,
    )


def run_counter_stream(spark: SparkSession, source_dir: str, counters: str, rejects: str, checkpoint: str, **kw) -> None:
    """Run the counter stream until it has processed every available record."""
    query = start_counter_stream(spark, source_dir, counters, rejects, checkpoint, available_now=True, **kw)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """Every quarantined message the stream wrote (one row per message and batch)."""
    return read_if_written(spark, rejects, REJECT_SCHEMA)


def counter_table(spark: SparkSession, counters: str) -> DataFrame:
    """The counter table: one row per key with its total."""
    return read_counters(spark, counters, COUNTER_SCHEMA)


def hourly_increments(spark: SparkSession, counters: str) -> DataFrame:
    """What streams with ``hourly`` wrote, per hour: window_start, messages, cnt."""
    written = read_if_written(spark, counters, HOURLY_SCHEMA)
    return written.groupBy("window_start").agg(F.sum("messages").alias("messages"), F.sum("cnt").alias("cnt"))


def interrupted_writer(spark: SparkSession, counters: str, writer: str, batch_id: int) -> str:
    """The writer id under which a stopped stream of this name wrote a batch that it did not commit.

    The plain name if nothing of the batch is in the table.
    """
    stored = read_if_written(spark, counters, f"{COUNTER_SCHEMA}, writer STRING, batch BIGINT")
    own = F.col("writer").startswith(f"{writer}-") & ~F.col("writer").startswith(f"{writer}-resumed-")
    found = stored.where((F.col("batch") == batch_id) & (own | (F.col("writer") == writer))).select("writer").distinct()
    names = [r["writer"] for r in found.limit(2).collect()]
    if len(names) > 1:
        raise ValueError(f"several streams wrote batch {batch_id}, such as {names}; name the stopped one's writer id")
    return names[0] if names else writer


def redo_batch(
    spark: SparkSession,
    messages: DataFrame,
    ranges: DataFrame,
    batch_id: int,
    counters: str,
    rejects: str,
    *,
    topic: str = "sales",
    payload_format: str = "csv",
    writer: str = "sales_counters",
) -> None:
    """Process one planned batch again from its recorded per-partition offset ranges.

    ``ranges`` holds (partition, start_offset, end_offset) rows, one per topic
    partition, so it is broadcast after a size check.  The batch is written
    under its own id and replaces whatever a crashed attempt left.
    """
    r = broadcast_if_bounded(ranges.select("partition", "start_offset", "end_offset"))
    in_batch = messages.where(F.col("topic") == topic).join(
        r,
        (messages["partition"] == r["partition"])
        & (messages["offset"] >= r["start_offset"])
        & (messages["offset"] < r["end_offset"]),
        "left_semi",
    )
    m = in_batch.select("topic", "partition", "offset", "timestamp", "value").dropDuplicates(["partition", "offset"])
    write_counter_batch(PARSERS[payload_format](m), batch_id, counters, rejects, writer)


def restart_counter_stream(
    spark: SparkSession,
    source_dir: str,
    messages: DataFrame,
    progress_log: DataFrame,
    counters: str,
    rejects: str,
    checkpoint: str,
    *,
    query_name: str = "sales_counters",
    topic: str = "sales",
    payload_format: str = "csv",
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    stopped_writer: str | None = None,
) -> None:
    """Resume a stopped counter stream from its progress log.

    Batches the log marks uncommitted are processed again with their recorded
    offset ranges and written under their own ids, as the stopped stream's: that
    replaces what it had written of them.  Its writer id (:func:`stream_writer`)
    is looked up in the counter table unless ``stopped_writer`` names it.
    The stream then continues from the end of the last planned batch in
    each partition, with its own checkpoint at ``checkpoint``; committed
    batches are never counted again.
    """
    log = progress_log.where((F.col("query_name") == query_name) & (F.col("topic") == topic))
    pending = log.where(~F.col("committed"))
    for row in pending.select("batch_id").distinct().orderBy("batch_id").collect():
        ranges = pending.where(F.col("batch_id") == row["batch_id"])
        redo_batch(spark, messages, ranges, row["batch_id"], counters, rejects,
                   topic=topic, payload_format=payload_format,
                   writer=stopped_writer or interrupted_writer(spark, counters, query_name, row["batch_id"]))
    ends = log.groupBy("partition").agg(F.max("end_offset").alias("end_offset")).collect()
    resume = {r["partition"]: r["end_offset"] for r in ends}
    run_counter_stream(
        spark, source_dir, counters, rejects, checkpoint,
        topic=topic, payload_format=payload_format, starting=resume, writer=f"{query_name}-resumed",
        file_glob=file_glob, max_files_per_trigger=max_files_per_trigger,
    )
