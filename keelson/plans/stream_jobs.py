"""Streaming jobs over the archived sales topics.

Each job runs a Structured Streaming query over the archive folder with an
``availableNow`` trigger (process what is there, then stop), writing to a
fresh folder below ``spark.checkpoint.dir``, and returns its sink read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.counters import hourly_totals, totals
from keelson.operators.messages import COUNTER_KEY
from keelson.plans.message_jobs import counted_sales
from keelson.sources.tables import read_table
from keelson.sources.topics import start_plan, starting_offsets
from keelson.streaming import counters as cs
from keelson.streaming.corrections import corrections, take_back_retries
from keelson.streaming.replay import replay_rejects
from keelson.streaming.source import batch_ledger, deliver_messages
from keelson.streaming.visits import read_visits, run_visit_stream
from keelson.workspace import fresh_dir

ARCHIVE_GLOB = "topic_messages.parquet"
COUNTER_QUERY = "sales_counters"


def _run_csv_counters(spark: SparkSession, data_dir: str, name: str, hourly: bool = False) -> str:
    work = fresh_dir(spark, name)
    log = read_table(spark, data_dir, "offset_log")
    cs.run_counter_stream(
        spark, data_dir, f"{work}/counters", f"{work}/rejects", f"{work}/checkpoint",
        topic="sales", payload_format="csv", starting=starting_offsets(log, COUNTER_QUERY, "sales"),
        writer=COUNTER_QUERY, file_glob=ARCHIVE_GLOB, hourly=hourly,
    )
    return work


def stream_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV sales messages from the recorded first-start offsets into counters.

    Backlog before the offsets the job recorded at its first start is
    skipped; invalid messages go to a rejects table; each micro-batch's
    increments are written once under its batch id.
    """
    work = _run_csv_counters(spark, data_dir, "stream_counters")
    return cs.counter_table(spark, f"{work}/counters")


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter stream's quarantine: each invalid message with its position and reason."""
    work = _run_csv_counters(spark, data_dir, "stream_rejects")
    return cs.read_rejects(spark, f"{work}/rejects").select("partition", "offset", "payload", "reason")


def stream_counters_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter stream for the JSON topic, read from the earliest offset."""
    work = fresh_dir(spark, "stream_counters_json")
    cs.run_counter_stream(
        spark, data_dir, f"{work}/counters", f"{work}/rejects", f"{work}/checkpoint",
        topic="sales_json", payload_format="json", starting=None, writer="sales_json_counters",
        file_glob=ARCHIVE_GLOB,
    )
    return cs.counter_table(spark, f"{work}/counters")


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived topics delivered as a stream, each message once, all columns as stored."""
    work = fresh_dir(spark, "stream_source")
    return deliver_messages(spark, data_dir, f"{work}/messages", f"{work}/checkpoint", ARCHIVE_GLOB)


def stream_foreach_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each micro-batch handed with its id to a batch writer that writes it once.

    Returns the writer's ledger: per batch id and topic, the messages delivered.
    """
    work = fresh_dir(spark, "stream_foreach_batch")
    return batch_ledger(spark, data_dir, f"{work}/ledger", f"{work}/checkpoint", ARCHIVE_GLOB)


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose streamed total differs from a batch recount of the same messages.

    Runs the counter stream, recounts the messages it should have counted in
    batch, and compares per key (a key missing on one side counts as a
    difference).  An empty result means every message was counted exactly
    once.
    """
    streamed = stream_counters(spark, data_dir).withColumnRenamed("cnt", "streamed")
    recounted = totals(counted_sales(spark, data_dir)).withColumnRenamed("cnt", "recounted")
    both = streamed.join(recounted, ["fname", "lname", "url", "product"], "full_outer")
    return both.where(~F.col("streamed").eqNullSafe(F.col("recounted")))


def stream_counters_shared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One counter table fed by two streams at once: the CSV topic and the JSON topic.

    Each stream has its own checkpoint and writes its batches under its own
    writer id, so neither replaces what the other added.  Both quarantine their
    invalid messages in one table, with the topic.
    """
    work = fresh_dir(spark, "stream_counters_shared_table")
    log = read_table(spark, data_dir, "offset_log")
    running = [
        cs.start_counter_stream(
            spark, data_dir, f"{work}/counters", f"{work}/rejects", f"{work}/checkpoint-{topic}",
            topic=topic, payload_format=payload_format, starting=starting, writer=writer, file_glob=ARCHIVE_GLOB,
        )
        for topic, payload_format, starting, writer in (
            ("sales", "csv", starting_offsets(log, COUNTER_QUERY, "sales"), COUNTER_QUERY),
            ("sales_json", "json", None, "sales_json_counters"),
        )
    ]
    for query in running:
        query.awaitTermination()
    return cs.counter_table(spark, f"{work}/counters")


def stream_rejects_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter table after quarantined messages that can be repaired were added, each once."""
    work = _run_csv_counters(spark, data_dir, "stream_rejects_replay")
    replay_rejects(read_table(spark, data_dir, "topic_messages"), f"{work}/counters", f"{work}/rejects")
    return cs.counter_table(spark, f"{work}/counters")


def counter_retry_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter table after what producer retries added was taken back, with the retries per counter."""
    table = f"{_run_csv_counters(spark, data_dir, 'counter_retry_corrections')}/counters"
    take_back_retries(counted_sales(spark, data_dir, extra=("key", "value", "timestamp")), table)
    taken = corrections(spark, table).groupBy(*COUNTER_KEY).agg(F.count(F.lit(1)).alias("retries"))
    corrected = cs.counter_table(spark, table).join(taken, list(COUNTER_KEY), "left")
    return corrected.select(*COUNTER_KEY, F.coalesce("retries", F.lit(0)).alias("retries"), "cnt")


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's visits: runs of sales messages with no pause of more than 30 minutes."""
    work = fresh_dir(spark, "stream_customer_visits")
    starting = starting_offsets(read_table(spark, data_dir, "offset_log"), COUNTER_QUERY, "sales")
    run_visit_stream(spark, data_dir, f"{work}/slots", f"{work}/checkpoint", starting=starting, file_glob=ARCHIVE_GLOB)
    return read_visits(spark, f"{work}/slots")


def counter_drift_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of producer time, what the counter stream wrote against a batch recount.

    Hours that differ show where messages were lost or counted twice.
    """
    work = _run_csv_counters(spark, data_dir, "counter_drift_by_hour", hourly=True)
    recount = hourly_totals(counted_sales(spark, data_dir, extra=("timestamp",)))
    return hourly_drift(cs.hourly_increments(spark, f"{work}/counters"), recount)


def hourly_drift(streamed: DataFrame, recount: DataFrame) -> DataFrame:
    """Compare (window_start, messages, cnt) rows of both sides; a side without the hour has 0."""
    sides = {"streamed": streamed, "recount": recount}
    renamed = [rows.select("window_start", F.col("messages").alias(f"{side}_messages"), F.col("cnt").alias(f"{side}_cnt")) for side, rows in sides.items()]
    columns = ["streamed_messages", "recount_messages", "streamed_cnt", "recount_cnt"]
    both = renamed[0].join(renamed[1], "window_start", "full_outer").fillna(0, columns)
    return both.select("window_start", *columns, (F.col("streamed_cnt") - F.col("recount_cnt")).alias("drift"))


def stream_start_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a stream over all archived topics starts in each partition, and a stream run from there.

    Partitions and topics that the progress log doesn't know get a start, too.
    The stream's source takes exactly these starts.
    """
    work = fresh_dir(spark, "stream_start_offsets")
    plan = start_plan(read_table(spark, data_dir, "topic_messages"), read_table(spark, data_dir, "offset_log"), COUNTER_QUERY)
    plan.write.parquet(f"{work}/starts")
    starts = spark.read.schema(plan.schema).parquet(f"{work}/starts")
    deliver_messages(spark, data_dir, f"{work}/messages", f"{work}/checkpoint", ARCHIVE_GLOB, starts=starts)
    return starts
