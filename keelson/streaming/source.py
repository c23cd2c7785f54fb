"""Archived topics delivered as a stream, each message once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import TOPIC_MESSAGES
from keelson.sources.topics import MESSAGE_ID, from_starts, read_archive_stream, resolved_starts
from keelson.streaming.counters import use_disk_state


def deliver_messages(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Stream the archive into a Parquet sink, one row per message id.

    ``starts`` says where each partition starts (see :func:`~keelson.sources.topics.start_plan`);
    without it all messages are delivered.

    Nothing is parsed or filtered.  The file sink commits each micro-batch in
    its own log and the checkpoint records progress, so a restart delivers
    no message twice; archive copies are dropped by streaming deduplication.
    Returns the sink read back.
    """
    use_disk_state(spark)
    stream = read_archive_stream(spark, source_dir, file_glob, max_files_per_trigger)
    if starts is not None:
        archive = spark.read.schema(TOPIC_MESSAGES).option("pathGlobFilter", "*").parquet(f"{source_dir.rstrip('/')}/{file_glob}")
        stream = from_starts(stream, resolved_starts(starts, archive))
    q = (
        stream.dropDuplicates(list(MESSAGE_ID))
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(TOPIC_MESSAGES).parquet(sink_dir)


def batch_ledger(
    spark: SparkSession,
    source_dir: str,
    ledger_dir: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hand every micro-batch with its id to a batch writer, in update mode.

    The writer records, per batch id and topic, how many messages the batch
    delivered; it overwrites the batch's own folder, so a batch retried after
    a failure is written once.  Returns the ledger: batch_id, topic, messages.
    """
    use_disk_state(spark)
    stream = read_archive_stream(spark, source_dir, file_glob, max_files_per_trigger).dropDuplicates(
        list(MESSAGE_ID)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        summary = batch.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
        summary.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "topic", "messages").write.mode(
            "overwrite"
        ).parquet(f"{ledger_dir}/batch={int(batch_id)}")

    q = (
        stream.writeStream.foreachBatch(write)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema("batch_id BIGINT, topic STRING, messages BIGINT").parquet(ledger_dir)
