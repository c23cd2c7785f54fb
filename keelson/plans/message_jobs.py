"""Sales-topic jobs in batch: parsing, recounts, archive audits and sketches.

The counter stream's rules are: topic ``sales``; one message per (partition,
offset); messages before the offsets the stream recorded at its first start
are backlog and skipped; only valid CSV messages count.  Jobs described as
"as the stream counts" apply exactly those rules to the archive in batch,
which gives the stream's result without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators import audits, customers, sketches
from keelson.operators.counters import hourly_totals, totals
from keelson.operators.messages import (
    COUNTER_KEY,
    SALES_FIELDS,
    classify_csv_sales,
    parse_csv_sales,
    parse_json_sales,
)
from keelson.functions.text import decode_utf8, is_valid_utf8
from keelson.sources.tables import read_table
from keelson.sources.topics import (
    MESSAGE_ID,
    at_or_after,
    broadcast_if_bounded,
    distinct_messages,
    starting_offsets,
)

CSV_TOPIC = "sales"
JSON_TOPIC = "sales_json"
COUNTER_QUERY = "sales_counters"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def _topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return _messages(spark, data_dir).where(F.col("topic") == topic)


def valid_sales(messages: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid CSV sales messages, one per (partition, offset), with parsed fields.

    Copies are dropped first: the deduplicating shuffle is keyed on the
    message id, so it also spreads the parsing evenly over the shuffle
    partitions, and no copy is parsed twice.
    """
    raw = distinct_messages(messages.select("partition", "offset", *dict.fromkeys(("value", *extra))))
    parsed = classify_csv_sales(raw)
    return parsed.where(F.col("reject_reason").isNull()).select("partition", "offset", *SALES_FIELDS, "cnt", *extra)


def stream_start_filter(spark: SparkSession, data_dir: str):
    """Predicate keeping messages at or after the counter stream's first-start offsets."""
    log = read_table(spark, data_dir, "offset_log")
    return at_or_after(starting_offsets(log, COUNTER_QUERY, CSV_TOPIC))


def counted_sales(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The messages the counter stream counts (see module doc)."""
    sales = _topic(spark, data_dir, CSV_TOPIC).where(stream_start_filter(spark, data_dir))
    return valid_sales(sales, extra)


def payload_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of both topics as text, invalid UTF-8 replaced and flagged."""
    m = distinct_messages(_messages(spark, data_dir).select(*MESSAGE_ID, "value"))
    return m.select(
        *MESSAGE_ID, decode_utf8("value").alias("text"), is_valid_utf8("value").alias("valid_utf8")
    )


def csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CSV sales message parsed permissively, with a corrupt flag."""
    m = distinct_messages(_topic(spark, data_dir, CSV_TOPIC).select("partition", "offset", "value"))
    return parse_csv_sales(m).drop("value")


def json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON sales message parsed permissively, with a corrupt flag."""
    m = distinct_messages(_topic(spark, data_dir, JSON_TOPIC).select("partition", "offset", "value"))
    return parse_json_sales(m).drop("value")


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch recount of the counters over the whole CSV archive, backlog included."""
    return totals(valid_sales(_topic(spark, data_dir, CSV_TOPIC)))


def duplicate_message_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids stored more than once in the archive."""
    return audits.duplicate_copies(_messages(spark, data_dir).select(*MESSAGE_ID))


def suspected_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages with equal key, payload and producer timestamp in one partition."""
    return audits.suspected_retries(_messages(spark, data_dir))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: load, share of the topic and hottest producer key."""
    return audits.partition_load(_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than an hour older than a message before them in their partition."""
    return audits.late_messages(_messages(spark, data_dir))


def offset_log_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset-chain checks of the stopped counter stream's progress log."""
    return audits.offset_log_checks(read_table(spark, data_dir, "offset_log"))


def stream_skip_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales messages a stream started at the latest offsets processes."""
    sales = _topic(spark, data_dir, CSV_TOPIC).where(stream_start_filter(spark, data_dir))
    return distinct_messages(sales.select("partition", "offset", "timestamp"))


def stream_pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition of the stopped stream: resume offset, messages still to process,
    and messages inside planned but uncommitted batches.

    The uncommitted ranges are merged into disjoint intervals first, so one
    broadcast left join marks each pending message at most once and the
    counts come from a single partial aggregation.
    """
    log = read_table(spark, data_dir, "offset_log")
    resume = broadcast_if_bounded(audits.resume_points(log, COUNTER_QUERY, CSV_TOPIC))
    ranges = broadcast_if_bounded(
        audits.disjoint_ranges(audits.uncommitted_ranges(log, COUNTER_QUERY, CSV_TOPIC))
        .withColumnRenamed("partition", "_r_partition")
    )
    ids = distinct_messages(_topic(spark, data_dir, CSV_TOPIC).select("partition", "offset"))
    pending = ids.join(resume, "partition").where(F.col("offset") >= F.col("resume_offset"))
    marked = pending.join(
        ranges,
        (F.col("partition") == F.col("_r_partition"))
        & (F.col("offset") >= F.col("start_offset"))
        & (F.col("offset") < F.col("end_offset")),
        "left",
    )
    counts = marked.groupBy("partition").agg(
        F.count(F.lit(1)).alias("pending_messages"), F.count("_r_partition").alias("uncommitted_messages")
    )
    all_partitions = audits.resume_points(log, COUNTER_QUERY, CSV_TOPIC)
    return all_partitions.join(counts, "partition", "left").select(
        "partition", "resume_offset",
        F.coalesce("pending_messages", F.lit(0)).alias("pending_messages"),
        F.coalesce("uncommitted_messages", F.lit(0)).alias("uncommitted_messages"),
    )


def heavy_hitter_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter keys carrying at least 1% of valid CSV messages (frequent-items sketch)."""
    return sketches.heavy_hitters(valid_sales(_topic(spark, data_dir, CSV_TOPIC)), COUNTER_KEY)


def distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct (fname, lname) buyers per product over the CSV archive (HyperLogLog++)."""
    valid = valid_sales(_topic(spark, data_dir, CSV_TOPIC))
    return sketches.distinct_count_by(valid, ["product"], ["fname", "lname"], "buyers_est").select(
        "product", F.col("buyers_est").cast("bigint").alias("buyers_est")
    )


def top_counter_keys(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` largest counters as the stream counts them, ranked 1 to n."""
    order = [F.col("cnt").desc(), *[F.col(k).asc() for k in COUNTER_KEY]]
    top = totals(counted_sales(spark, data_dir)).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *COUNTER_KEY, "cnt"
    )


def hourly_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages and summed cnt per UTC hour of the producer timestamp and product.

    Late messages count in their own hour however late they arrive.
    """
    sales = counted_sales(spark, data_dir, extra=("timestamp",))
    return hourly_totals(sales, ["product"]).select("window_start", "product", "messages", "cnt")


def customer_totals_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per customer, with spellings of a name that differ in case, outer spaces or Unicode form as one."""
    return customers.matched_totals(counted_sales(spark, data_dir))


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: summed cnt, valid messages and distinct buyers, as the stream counts.

    Aggregated first per (product, buyer), then per product, so a hot product
    reaches the last shuffle as one partial row per task.
    """
    per_buyer = counted_sales(spark, data_dir).groupBy("product", "fname", "lname").agg(
        F.sum(F.col("cnt").cast("bigint")).alias("_cnt"), F.count(F.lit(1)).alias("_messages")
    )
    return per_buyer.groupBy("product").agg(
        F.sum("_cnt").alias("cnt"), F.sum("_messages").alias("messages"), F.count(F.lit(1)).alias("buyers")
    )


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV messages the counter stream rejects, one per (partition, offset), with the reason."""
    sales = _topic(spark, data_dir, CSV_TOPIC).where(stream_start_filter(spark, data_dir))
    parsed = classify_csv_sales(distinct_messages(sales.select("partition", "offset", "value")))
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "payload", F.col("reject_reason").alias("reason")
    )


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the counter stream's quarantine: rejected messages per partition and reason."""
    return rejected_sales(spark, data_dir).groupBy("partition", "reason").agg(F.count(F.lit(1)).alias("messages"))
