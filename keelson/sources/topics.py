"""Archived message-queue topics, read in batch or as a stream.

An archive holds Kafka records (key, value, topic, partition, offset,
timestamp, timestampType).  A record is identified by (topic, partition,
offset); the archive may hold several copies of one record, which are the
same message and must be processed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import TOPIC_MESSAGES

MESSAGE_ID = ("topic", "partition", "offset")

# Starting offsets are kept per topic partition, like Kafka's startingOffsets;
# a topic has at most this many partitions.
MAX_TOPIC_PARTITIONS = 100_000


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message: copies of a record agree in every column.

    Whole-row deduplication is a hash aggregation keyed on all columns (no
    ``first()`` buffers, no sort) and shuffles on them; the message id among
    them is unique per message, so no task gets more than its share however
    skewed the producers are.  Project the message id and only the columns
    a job needs (derived from the record alone) before calling this.
    """
    return messages.distinct()


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_TOPIC_PARTITIONS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    For per-partition tables (offsets, offset ranges), whose size follows the
    topic's partition count rather than the data.  The row count is checked
    first; beyond the bound the frame is returned unmarked and Spark plans an
    ordinary shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def read_archive_stream(
    spark: SparkSession,
    directory: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The archive folder as an unbounded table with the declared Kafka schema.

    ``file_glob`` names files, or folders that are read whole.
    New files dropped into ``directory`` are picked up by later
    micro-batches.  ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(TOPIC_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not set(file_glob) & set("*?[{"):
        # a stream's path may be a folder or a pattern, but not a single file
        file_glob = f"{file_glob[:-1]}[{file_glob[-1]}]"
    return reader.parquet(f"{directory.rstrip('/')}/{file_glob}")


def starting_offsets(offset_log: DataFrame, query_name: str, topic: str) -> dict[int, int]:
    """Per-partition offsets a job recorded at its first start (batch 0).

    This is what Kafka's ``startingOffsets`` holds: one number per topic
    partition, so its size is bounded by the partition count and it is
    safe to bring to the driver.
    """
    rows = (
        offset_log.where(
            (F.col("query_name") == query_name) & (F.col("topic") == topic) & (F.col("batch_id") == 0)
        )
        .groupBy("partition")
        .agg(F.min("start_offset").alias("start_offset"))
        .collect()
    )
    return {r["partition"]: r["start_offset"] for r in rows}


def at_or_after(offsets: dict[int, int], partition: Column | None = None, offset: Column | None = None) -> Column:
    """True for records at or after the given per-partition offsets.

    Records in partitions not listed are excluded.  The offsets become a map
    literal, so the test is a single lookup per record.
    """
    partition = F.col("partition") if partition is None else partition
    offset = F.col("offset") if offset is None else offset
    if not offsets:
        return F.lit(False)
    parts = sorted(offsets)
    lookup = F.map_from_arrays(
        F.array(*[F.lit(p).cast("int") for p in parts]),
        F.array(*[F.lit(offsets[p]).cast("bigint") for p in parts]),
    )
    start = F.try_element_at(lookup, partition)
    return F.coalesce(offset >= start, F.lit(False))


# Starts that name no offset, as Kafka's startingOffsets writes them.
LATEST, EARLIEST = -1, -2


def start_plan(messages: DataFrame, progress_log: DataFrame, query_name: str) -> DataFrame:
    """Where a stream must start in every partition of the archive or the log, and why.

    ``origin`` is ``resumed`` after the partition's last committed batch,
    ``planned`` at the start of its first batch if none was committed,
    ``new_partition`` from the earliest offset if the log has only the topic, and
    ``first_start`` at the latest one if it doesn't have the topic either.
    Output: topic, partition, start_offset, origin.
    """
    log = progress_log.where(F.col("query_name") == query_name)
    known = log.groupBy("topic", "partition").agg(
        F.max(F.when(F.col("committed"), F.col("end_offset"))).alias("_resume"),
        F.min(F.struct("batch_id", "start_offset"))["start_offset"].alias("_planned"),
    )
    topics = log.select("topic", F.lit(True).alias("_topic")).distinct()
    found = messages.select("topic", "partition").distinct()
    plan = found.join(known, ["topic", "partition"], "full_outer").join(topics, "topic", "left")
    offset = F.coalesce("_resume", "_planned", F.when(F.col("_topic"), EARLIEST), F.lit(LATEST)).cast("bigint")
    origin = (
        F.when(F.col("_resume").isNotNull(), "resumed").when(F.col("_planned").isNotNull(), "planned")
        .when(F.col("_topic"), "new_partition").otherwise("first_start")
    )
    return plan.select("topic", "partition", offset.alias("start_offset"), origin.alias("origin"))


def resolved_starts(starts: DataFrame, archive: DataFrame) -> DataFrame:
    """Starts as offsets: the earliest is 0, the latest the one after the last archived message."""
    ends = archive.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_end"))
    latest = starts.join(ends, ["topic", "partition"], "left")
    offset = F.when(F.col("start_offset") == LATEST, F.coalesce("_end", F.lit(0))).when(F.col("start_offset") == EARLIEST, 0)
    return latest.select("topic", "partition", offset.otherwise(F.col("start_offset")).alias("start_offset"))


def from_starts(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after their partition's start; a partition without a start fails the job."""
    given = broadcast_if_bounded(starts.select("topic", "partition", F.col("start_offset").alias("_start")))
    unknown = F.raise_error(F.concat(F.lit("no start for partition "), F.col("partition").cast("string"), F.lit(" of "), F.col("topic")))
    start = F.coalesce(F.col("_start"), unknown.cast("bigint"))
    return messages.join(given, ["topic", "partition"], "left").where(F.col("offset") >= start).select(*messages.columns)
