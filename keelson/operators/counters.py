"""Additive counters kept as a table of per-batch increments.

A counter table is a folder with one sub-folder per written batch
(``writer=<id>/batch=<n>``), each holding that batch's increments already
summed per key.  Writing a batch overwrites its own folder, so retrying a
batch id replaces it instead of counting it twice; reading sums over all
batches.  This is how a stream gets exactly-once totals out of an
at-least-once ``foreachBatch`` sink.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.messages import COUNTER_KEY
from keelson.workspace import read_if_written


def totals(increments: DataFrame, key: Sequence[str] = COUNTER_KEY, value: str = "cnt") -> DataFrame:
    """One row per key with the sum of its increments as BIGINT, kept when 0.

    Spark aggregates partially on the map side, so a hot key is summed in every
    task before the shuffle and never arrives as one huge group.
    """
    return increments.groupBy(*key).agg(F.sum(F.col(value).cast("bigint")).alias(value))


def batch_path(table: str, writer: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/writer={writer}/batch={int(batch_id)}"


def write_increments(
    increments: DataFrame,
    table: str,
    writer: str,
    batch_id: int,
    key: Sequence[str] = COUNTER_KEY,
    value: str = "cnt",
) -> None:
    """Sum one batch of increments per key and write it under its batch id.

    The folder is overwritten, so writing the same (writer, batch id) again
    replaces the earlier write.  ``writer`` separates runs whose batch ids
    restart from 0, such as a stream started with a new checkpoint.
    """
    write_summed(totals(increments, key, value), table, writer, batch_id)


def write_summed(summed: DataFrame, table: str, writer: str, batch_id: int) -> None:
    """Write increments that are summed already; columns besides the key and value are kept."""
    summed.write.mode("overwrite").parquet(batch_path(table, writer, batch_id))


def hour_of(timestamp: str = "timestamp") -> Column:
    """The start of the UTC hour of a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)


def hourly_totals(increments: DataFrame, key: Sequence[str] = (), value: str = "cnt") -> DataFrame:
    """Per key and hour of ``timestamp``: the sum of the increments and the number of messages."""
    return increments.groupBy(*key, hour_of().alias("window_start")).agg(
        F.sum(F.col(value).cast("bigint")).alias(value), F.count(F.lit(1)).alias("messages")
    )


def read_counters(
    spark: SparkSession,
    table: str,
    schema: str,
    key: Sequence[str] = COUNTER_KEY,
    value: str = "cnt",
) -> DataFrame:
    """The counter table: per key, the sum over every written batch."""
    return totals(read_if_written(spark, table, schema), key, value)


def compact(spark: SparkSession, table: str, schema: str, into: str, key: Sequence[str] = COUNTER_KEY) -> str:
    """Fold every batch of ``table`` into one batch of a new table at ``into``.

    Readers of a long-running counter table otherwise sum more and more
    batch folders; the compacted table holds one row per key.
    """
    write_increments(read_counters(spark, table, schema, key), into, "compacted", 0, key)
    return into
