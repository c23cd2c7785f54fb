"""Join facts to a type-2 dimension: the version in force on each fact's day.

A range join would compare every fact with every version of its key.  Here
facts and versions meet in one sorted sweep per key instead, and only days take
part in it: the versions of a day are reduced to the last one (the others have
no length), the facts of a day to the day itself.  However many facts or
versions a key has, the sweep sees at most two rows per calendar day.  The
answers join back to the facts on (key, day), an equality join whose hot
partitions Spark splits at run time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.history import OPEN_END


def versions_on_days(
    versions: DataFrame, days: DataFrame, key: str, start: str, order: str, attributes: Sequence[str], day: str, open_end: dt.date = OPEN_END
) -> DataFrame:
    """The version in force for every distinct (key, day) that has one: key, day, start, order, attributes.

    A key's versions are ordered by (start, order), greater text last; each ends
    where the next one starts, the last at ``open_end``.
    """
    last = F.max(F.struct(F.col(start), F.col(order), *[F.col(a) for a in attributes]))
    starts = versions.where(F.col(key).isNotNull() & F.col(start).isNotNull()).groupBy(key, F.col(start).alias("_day")).agg(last.alias("_v"))
    asked = days.where(F.col(key).isNotNull() & F.col(day).isNotNull()).select(key, F.col(day).alias("_day")).distinct()
    rows = starts.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    by_key = Window.partitionBy(key)
    swept = rows.select(
        key, "_day", "_asked",
        F.last("_v", ignorenulls=True).over(by_key.orderBy("_day", "_asked").rowsBetween(Window.unboundedPreceding, 0)).alias("_v"),
        F.max(F.when(~F.col("_asked"), F.col("_day"))).over(by_key).alias("_last_start"),
    )
    ended = (F.col("_day") >= F.lit(open_end)) & (F.col("_day") >= F.col("_last_start"))
    found = swept.where(F.col("_asked") & F.col("_v").isNotNull() & ~ended)
    return found.select(key, F.col("_day").alias(day), *[F.col("_v")[c].alias(c) for c in (start, order, *attributes)])


def join_versions(
    facts: DataFrame, versions: DataFrame, key: str, day: str, start: str, order: str, attributes: Sequence[str], open_end: dt.date = OPEN_END
) -> DataFrame:
    """Every fact once, with the start, order and attributes of its key's version in force on ``day``.

    They are NULL where the key or the day is NULL or no version is in force.
    ``facts`` is read twice; pass a stored table rather than a long computation.
    """
    found = versions_on_days(versions, facts, key, start, order, attributes, day, open_end)
    return facts.join(found, [key, day], "left").select(*[F.col(c) for c in facts.columns], start, order, *attributes)
