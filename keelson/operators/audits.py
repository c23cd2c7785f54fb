"""Audits of archived topics and of a streaming job's progress log.

Message ids are unique, so shuffling on them never concentrates a hot
producer in one task; every per-key count below is aggregated partially on
the map side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.sources.topics import MESSAGE_ID, distinct_messages

# Offsets are grouped into fixed-width ranges so that ordered scans run per
# range (at most this many messages) rather than over a whole topic
# partition; the scan over ranges sees only non-empty ranges.
OFFSET_RANGE_WIDTH = 1 << 20


def duplicate_copies(messages: DataFrame) -> DataFrame:
    """Message ids stored more than once, with their number of copies."""
    return (
        messages.groupBy(*MESSAGE_ID)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def suspected_retries(messages: DataFrame) -> DataFrame:
    """Groups of two or more distinct messages with equal key, payload and timestamp.

    Grouped per (topic, partition); NULL keys equal each other, NULL payloads
    are left out.  Copies are removed first (a shuffle on the whole record,
    message id included), so the per-group minimum, maximum and count are
    partial aggregations and even a group of millions of retries never
    reaches one task as rows.
    """
    group = ["topic", "partition", "key", "value", "timestamp"]
    distinct = distinct_messages(messages.where(F.col("value").isNotNull()).select(*group, "offset"))
    return (
        distinct.groupBy(*group)
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("messages"),
        )
        .where(F.col("messages") >= 2)
        .select("topic", "partition", "key", "timestamp", "first_offset", "last_offset", "messages")
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, share of the topic, distinct keys and the hottest key.

    The hottest key has most messages, ties going to the smallest bytes; it
    is NULL (with 0 messages) when the partition has only NULL keys.
    """
    per_key = (
        distinct_messages(messages.select(*MESSAGE_ID, "key"))
        .groupBy("topic", "partition", "key")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    keyed = F.col("key").isNotNull()
    per_partition = per_key.groupBy("topic", "partition").agg(
        F.sum("_n").alias("messages"),
        F.count(F.when(keyed, 1)).alias("keys"),
        F.min(F.when(keyed, F.struct((-F.col("_n")).alias("neg"), F.col("key").alias("key")))).alias("_top"),
    )
    topic_total = F.sum("messages").over(Window.partitionBy("topic"))
    return per_partition.select(
        "topic",
        "partition",
        "messages",
        (F.col("messages") / topic_total).cast("double").alias("share"),
        "keys",
        F.col("_top")["key"].alias("top_key"),
        F.coalesce(-F.col("_top")["neg"], F.lit(0)).cast("bigint").alias("top_key_messages"),
    )


def late_messages(messages: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Messages whose timestamp is more than ``threshold_seconds`` before the
    newest timestamp of an earlier offset in the same topic partition.

    The running maximum is computed in two levels so no task scans a whole
    topic partition: the maximum per fixed offset range, a running maximum
    over those ranges (few rows per partition), then a running maximum
    inside each range.
    """
    m = distinct_messages(messages.select(*MESSAGE_ID, "timestamp")).withColumn(
        "_range", F.floor(F.col("offset") / F.lit(OFFSET_RANGE_WIDTH))
    )
    part = ["topic", "partition"]
    ranges = m.groupBy(*part, "_range").agg(F.max("timestamp").alias("_range_max"))
    before_range = Window.partitionBy(*part).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*part, "_range", F.max("_range_max").over(before_range).alias("_prior"))
    in_range = Window.partitionBy(*part, "_range").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    m = m.withColumn("_inner", F.max("timestamp").over(in_range))
    j = m.join(ranges, [*part, "_range"], "inner")
    newest = F.greatest(F.col("_inner"), F.col("_prior"))
    lateness = (F.unix_micros(newest) - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    out = j.select(
        "topic", "partition", "offset", "timestamp", newest.alias("newest_before"),
        lateness.cast("double").alias("lateness_seconds"),
    )
    return out.where(F.col("lateness_seconds") > F.lit(threshold_seconds))


def offset_log_checks(log: DataFrame) -> DataFrame:
    """Per (query, topic, partition): batches, first start, last end, breaks in the
    offset chain, uncommitted batches and committed batches after an uncommitted one.

    A progress log has one row per batch and partition, so each group is as
    long as the job's run; the ordered scan runs per group.
    """
    group = ["query_name", "topic", "partition"]
    by_batch = Window.partitionBy(*group).orderBy("batch_id")
    prev_end = F.lag("end_offset").over(by_batch)
    first_uncommitted = F.min(F.when(~F.col("committed"), F.col("batch_id"))).over(Window.partitionBy(*group))
    flagged = log.select(
        *group, "batch_id", "start_offset", "end_offset", "committed",
        F.coalesce(prev_end.isNotNull() & (F.col("start_offset") != prev_end), F.lit(False)).alias("_break"),
        F.coalesce(F.col("committed") & (F.col("batch_id") > first_uncommitted), F.lit(False)).alias("_after"),
    )
    return flagged.groupBy(*group).agg(
        F.count(F.lit(1)).alias("batches"),
        F.min_by("start_offset", "batch_id").alias("first_start"),
        F.max_by("end_offset", "batch_id").alias("last_end"),
        F.count(F.when(F.col("_break"), 1)).alias("breaks"),
        F.count(F.when(~F.col("committed"), 1)).alias("uncommitted"),
        F.count(F.when(F.col("_after"), 1)).alias("committed_after"),
    )


def resume_points(log: DataFrame, query_name: str, topic: str) -> DataFrame:
    """Per partition of a job's progress log: where a restart resumes.

    ``resume_offset`` is the greatest end offset of the committed batches, or
    batch 0's start offset when none is committed.
    """
    rows = log.where((F.col("query_name") == query_name) & (F.col("topic") == topic))
    return rows.groupBy("partition").agg(
        F.coalesce(
            F.max(F.when(F.col("committed"), F.col("end_offset"))),
            F.min(F.when(F.col("batch_id") == 0, F.col("start_offset"))),
        ).alias("resume_offset")
    )


def uncommitted_ranges(log: DataFrame, query_name: str, topic: str) -> DataFrame:
    """The [start_offset, end_offset) ranges of batches planned but not committed."""
    rows = log.where(
        (F.col("query_name") == query_name) & (F.col("topic") == topic) & ~F.col("committed")
    )
    return rows.select("batch_id", "partition", "start_offset", "end_offset").distinct()


def disjoint_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping [start_offset, end_offset) ranges per partition.

    Runs on a progress log's few ranges; afterwards each offset falls in at
    most one range, so a join against them matches a message at most once.
    """
    order = Window.partitionBy("partition").orderBy("start_offset", "end_offset")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    prior_end = F.max("end_offset").over(before)
    starts_new = F.coalesce(F.col("start_offset") > prior_end, F.lit(True)).cast("int")
    grouped = ranges.select("partition", "start_offset", "end_offset", starts_new.alias("_new")).withColumn(
        "_group", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return grouped.groupBy("partition", "_group").agg(
        F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset")
    ).drop("_group")
