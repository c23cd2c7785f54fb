"""Take back what producer retries added to a counter table.

A producer that gets no answer sends its message again, and the stream counts
both.  Totals are never rewritten: for every retry a compensating increment is
appended.  It is stored with the id of its message, so one write corrects the
count and records the correction, and a later run leaves that message out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.counters import write_summed
from keelson.operators.messages import COUNTER_KEY
from keelson.streaming.counters import COUNTER_SCHEMA
from keelson.workspace import read_if_written

WRITER = "retry_corrections"
RETRY_OF = ("partition", "key", "value", "timestamp")


def corrections(spark: SparkSession, counters: str) -> DataFrame:
    """The compensating increments in a counter table, one per retried message, with the run's number."""
    schema = f"partition INT, offset BIGINT, {COUNTER_SCHEMA}, batch BIGINT"
    return read_if_written(spark, f"{counters.rstrip('/')}/writer={WRITER}", schema)


def retries(counted: DataFrame) -> DataFrame:
    """The messages that repeat an earlier one of their partition in key, value and timestamp (NULL equals NULL)."""
    firsts = counted.groupBy(*[F.col(c).alias(f"_{c}") for c in RETRY_OF]).agg(F.min("offset").alias("_first"), F.count(F.lit(1)).alias("_n"))
    same = F.col("offset") > F.col("_first")
    for c in RETRY_OF:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return counted.join(firsts.where("_n > 1"), same).select(*counted.columns)


def take_back_retries(counted: DataFrame, counters: str) -> None:
    """Append a compensating increment for every retry among the ``counted`` messages that has none yet.

    ``counted`` holds the valid messages that the table counts, once each, with
    the columns of RETRY_OF, offset, the counter key and cnt.  Running it again,
    also after a crash, changes nothing.
    """
    spark = counted.sparkSession
    done = corrections(spark, counters)
    last = done.agg(F.max("batch")).first()[0]
    new = retries(counted).join(done, ["partition", "offset"], "left_anti")
    back = new.select("partition", "offset", *COUNTER_KEY, (-F.col("cnt").cast("bigint")).alias("cnt"))
    write_summed(back, counters, WRITER, 0 if last is None else last + 1)
