"""The versions of a cell store as a type-2 history: how each row changed, and when.

A row has a moment for every version among its mapped cells.  Its values at a
moment are each column's newest cell up to then, so values are carried forward
from earlier moments.  A long-lived row is not swept as a whole: days are swept
on their own, and one row per day carries values and ends across days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.sources.cells import ColumnMapping, _typed

#: Versions are milliseconds since 1970; this one is 2099-12-31.
OPEN_END = 4102358400000
DAY = 86_400_000


def version_history(cells: DataFrame, mapping: ColumnMapping, open_end: int = OPEN_END) -> DataFrame:
    """One row per row key and moment at which a typed value changed: key, columns, eff_start, eff_end, is_active.

    Cell text that does not fit its column's type gives NULL, not an older
    value.  Moments that change nothing are left out.  A row ends where the next
    one starts; the last one is active and ends at ``open_end``.  The key is the
    row key as stored.  An empty store gives an empty history.
    """
    names = [c.name for c in mapping.columns]
    day = F.col("version") - F.pmod(F.col("version"), F.lit(DAY))
    found = [
        F.max(F.when((F.col("family") == c.family) & (F.col("qualifier") == c.qualifier), F.col("value"))).alias(f"_{c.name}")
        for c in mapping.columns
    ]
    moments = cells.where(mapping.matches()).groupBy("row_key", day.alias("_day"), "version").agg(*found)

    def typed(value: dict[str, Column]) -> Column:
        return F.struct(*[_typed(value[c.name], c.type).alias(c.name) for c in mapping.columns])

    last = [F.max_by(f"_{n}", F.when(F.col(f"_{n}").isNotNull(), F.col("version"))).alias(f"_{n}") for n in names]
    earlier = Window.partitionBy("row_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("row_key", "_day").agg(*last).select(
        "row_key", "_day", F.count(F.lit(1)).over(earlier).alias("_earlier"),
        *[F.last(f"_{n}", ignorenulls=True).over(earlier).alias(f"_old_{n}") for n in names],
    )
    in_day = Window.partitionBy("row_key", "_day").orderBy("version")
    filled = {n: F.coalesce(F.last(f"_{n}", ignorenulls=True).over(in_day), F.col(f"_old_{n}")) for n in names}
    states = moments.join(carried, ["row_key", "_day"]).select(
        "row_key", "_day", "version", typed(filled).alias("_now"),
        F.when(F.col("_earlier") > 0, typed({n: F.col(f"_old_{n}") for n in names})).alias("_yesterday"),
    )
    before = F.coalesce(F.lag("_now").over(in_day), F.col("_yesterday"))
    changes = states.withColumn("_before", before).where(~F.col("_now").eqNullSafe(F.col("_before")))

    firsts = changes.groupBy("row_key", "_day").agg(F.min("version").alias("_first"))
    following = firsts.select("row_key", "_day", F.lead("_first").over(Window.partitionBy("row_key").orderBy("_day")).alias("_next_day"))
    end = F.coalesce(F.lead("version").over(in_day), F.col("_next_day"))
    return changes.join(following, ["row_key", "_day"]).withColumn("_end", end).select(
        F.col("row_key").alias(mapping.key), *[F.col("_now")[n].alias(n) for n in names], F.col("version").alias("eff_start"),
        F.coalesce("_end", F.lit(open_end)).alias("eff_end"), F.col("_end").isNull().alias("is_active"),
    )
