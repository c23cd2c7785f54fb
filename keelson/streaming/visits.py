"""Customers' visits from a message stream, right however late messages arrive.

A visit is a run of a customer's messages without a pause longer than the gap.
Session windows would have to drop late messages or keep every visit open for
ever.  Here each micro-batch is summed per customer, product and slot of time as
long as the gap: messages of one slot always belong to one visit, since less than
the gap lies between them.  Slots add up over batches in any order, and visits are
runs of slots, joined when the table is read.  A late message thus also joins two
visits that were apart before.

A batch is written under its batch id, so a repeated batch replaces itself.
However busy a customer is, reading orders at most one row per slot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.counters import write_summed
from keelson.sources.topics import read_archive_stream
from keelson.streaming.counters import classified_messages, stream_writer, use_disk_state
from keelson.workspace import read_if_written

GAP = dt.timedelta(minutes=30)
SLOT_SCHEMA = "key BINARY, slot BIGINT, product STRING, first TIMESTAMP, last TIMESTAMP, messages BIGINT, cnt BIGINT"


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def slots(sales: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Valid sales messages summed per key, slot and product; messages without a key are left out."""
    micros = F.unix_micros("timestamp")
    slot = (micros - F.pmod(micros, F.lit(_micros(gap)))).alias("slot")
    return sales.where(F.col("key").isNotNull()).groupBy("key", slot, "product").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("cnt").cast("bigint")).alias("cnt"),
    )


def visits(summed: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """The visits in a stored table of slots: key, visit_start, visit_end, messages, products, cnt."""
    by_time = Window.partitionBy("key").orderBy("slot")
    times = summed.groupBy("key", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    starts = times.select("key", "slot", F.when(pause.isNull() | (pause > _micros(gap)), F.col("first")).alias("start"))
    runs = starts.select("key", "slot", F.last("start", ignorenulls=True).over(by_time).alias("visit_start"))
    products = summed.join(runs, ["key", "slot"]).groupBy("key", "visit_start", "product").agg(
        F.max("last").alias("last"), F.sum("messages").alias("messages"), F.sum("cnt").alias("cnt")
    )
    return products.groupBy("key", "visit_start").agg(
        F.max("last").alias("visit_end"), F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("products"), F.sum("cnt").alias("cnt")
    )


def run_visit_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    checkpoint: str,
    *,
    topic: str = "sales",
    starting: dict[int, int] | None = None,
    gap: dt.timedelta = GAP,
    writer: str = "visits",
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Add every message that is new since the checkpoint to the table of slots, then stop."""
    use_disk_state(spark)
    stream = read_archive_stream(spark, source_dir, file_glob, max_files_per_trigger)
    valid = classified_messages(stream, topic, "csv", starting, keep=("key",)).where(F.col("reject_reason").isNull())

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_summed(slots(batch, gap), table, stream_writer(batch.sparkSession, checkpoint, writer), batch_id)

    started = valid.writeStream.foreachBatch(sink).outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    started.awaitTermination()


def read_visits(spark: SparkSession, table: str, gap: dt.timedelta = GAP) -> DataFrame:
    """The visits so far, those still open included.  ``gap`` must be the one that the stream ran with."""
    return visits(read_if_written(spark, table, SLOT_SCHEMA), gap)
