"""Replay of quarantined messages: repair what can be repaired and count it once.

Two repairs are made: a payload that is not UTF-8 is read as ISO 8859-1, and
spaces around the count are dropped.  A message that then passes every rule is
added to the counter table.

The increments of a replay are stored per message, with the message id.  They are
the ledger of what was replayed: one write adds the counts and records the ids,
so a crash can't separate the two, and a later replay leaves these messages out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.text import is_valid_utf8
from keelson.operators.counters import write_summed
from keelson.operators.messages import COUNTER_KEY, classify_csv_sales
from keelson.sources.topics import MESSAGE_ID, distinct_messages
from keelson.streaming.counters import read_rejects
from keelson.workspace import read_if_written

REPLAY_WRITER = "replay"


def replayed_messages(spark: SparkSession, counters: str) -> DataFrame:
    """Ids of the messages that replays have added to the counter table, with the replay's number."""
    return read_if_written(spark, f"{counters.rstrip('/')}/writer={REPLAY_WRITER}", "topic STRING, partition INT, offset BIGINT, batch BIGINT")


def quarantined(spark: SparkSession, counters: str, rejects: str) -> DataFrame:
    """The rejected messages that no replay has repaired."""
    return read_rejects(spark, rejects).join(replayed_messages(spark, counters), list(MESSAGE_ID), "left_anti")


def repaired_sales(messages: DataFrame) -> DataFrame:
    """CSV messages that are valid once repaired: message id, fields and cnt."""
    value = F.col("value")
    text = F.when(is_valid_utf8("value"), value).otherwise(F.encode(F.decode(value, "ISO-8859-1"), "UTF-8"))
    parsed = classify_csv_sales(messages.select(*MESSAGE_ID, text.alias("value")), trim_cnt=True)
    return parsed.where(F.col("reject_reason").isNull()).select(*MESSAGE_ID, *COUNTER_KEY, "cnt")


def replay_rejects(messages: DataFrame, counters: str, rejects: str) -> None:
    """Repair quarantined CSV messages, given the archive with their bytes, and add them to the counter table.

    Running it again adds nothing, and neither does running it again after a crash.
    """
    spark = messages.sparkSession
    waiting = quarantined(spark, counters, rejects).select(*MESSAGE_ID).distinct()
    originals = distinct_messages(messages.select(*MESSAGE_ID, "value").join(waiting, list(MESSAGE_ID), "left_semi"))
    last = replayed_messages(spark, counters).agg(F.max("batch")).first()[0]
    summed = repaired_sales(originals).withColumn("cnt", F.col("cnt").cast("bigint"))
    write_summed(summed, counters, REPLAY_WRITER, 0 if last is None else last + 1)
