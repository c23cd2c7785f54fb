"""A version history kept as changes: each load writes only the rows that differ.

A ledger is a folder with one folder of changes per load and a log of the loads.
A change says how many copies of a history row a load added or took away.  The
history after any load is the sum of the changes up to it, so every earlier state
stays readable and a load never rewrites what it doesn't touch.

A load is prepared on a state and committed to it: if another load came first,
the commit is refused and nothing of it can be read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import history as h
from keelson.sources.commits import CommitLog

ROW = (h.KEY, *h.ATTRIBUTES, h.START, h.END, h.ACTIVE, h.ORDER)
CHANGE_SCHEMA = (
    "emp_id BIGINT, employee_name STRING, designation STRING, eff_start_date DATE, eff_end_date DATE, "
    "is_active BOOLEAN, change_id BIGINT, copies BIGINT"
)


class HistoryLedger:
    """The history at ``root`` (see module doc)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/log", "batch_id INT, changes STRING")

    def loads(self) -> list:
        """The committed loads in order: number, batch_id (None for the first state), folder of changes."""
        return self.log.entries()

    def changes(self, loads: list) -> DataFrame:
        """The changes of the given loads, with the load's ``number``."""
        if not loads:
            return self.spark.createDataFrame([], f"{CHANGE_SCHEMA}, number BIGINT")
        rows = self.spark.read.schema(f"{CHANGE_SCHEMA}, number BIGINT")
        return rows.parquet(*[load["changes"] for load in loads])

    def state(self, loads: list) -> DataFrame:
        """The history after the given loads: each different row with its ``copies``."""
        return self.changes(loads).groupBy(*ROW).agg(F.sum(h.COPIES).alias(h.COPIES)).where(F.col(h.COPIES) > 0)

    def commit(self, changes: DataFrame, batch_id: int | None, after: list) -> None:
        """Add a load that was prepared on the state after the loads ``after``; refused if that is outdated."""
        number = len(after)
        path = f"{self.root}/changes/load={uuid.uuid4().hex}"
        changes.withColumn("number", F.lit(number).cast("bigint")).write.parquet(path)
        self.log.append(number, batch_id=batch_id, changes=path)

    def load(self, changes: DataFrame, batch_id: int | None) -> bool:
        """Merge change rows into the latest state; False if the batch was loaded before.

        Only employees with a valid change are read in full and merged again, and
        only rows that differ afterwards are written.
        """
        loads = self.loads()
        if any(load["batch_id"] == batch_id for load in loads):
            return False
        self.commit(self.differences(changes, loads), batch_id, loads)
        return True

    def differences(self, changes: DataFrame, loads: list) -> DataFrame:
        """What merging the change rows changes in the state after the given loads."""
        columns = [h.KEY, *h.ATTRIBUTES, h.START, h.ORDER, h.COPIES]
        new = h.mergeable(changes).withColumn(h.COPIES, F.lit(1).cast("bigint"))
        if not loads:
            return h.close_counted(new)
        stored = self.changes(loads).join(h.affected_keys(changes), h.KEY, "left_semi").groupBy(*ROW).agg(F.sum(h.COPIES).alias(h.COPIES))
        merged = h.close_counted(stored.where(F.col(h.COPIES) > 0).select(*columns).unionByName(new.select(*columns)))
        both = merged.unionByName(stored.withColumn(h.COPIES, -F.col(h.COPIES)))
        return both.groupBy(*ROW).agg(F.sum(h.COPIES).alias(h.COPIES)).where(F.col(h.COPIES) != 0)

    def known_rows(self) -> DataFrame:
        """Every row that any state had, with the batch that brought it and the batch that took the last copy.

        ``known_from`` is NULL for the first state, ``known_to`` for rows that the latest state has.
        """
        loads = self.loads()
        batches = F.create_map(*[x for load in loads for x in (F.lit(load["number"]), F.lit(load["batch_id"]).cast("int"))]) if loads else None
        batch = (lambda number: F.try_element_at(batches, F.col(number))) if loads else (lambda number: F.lit(None).cast("int"))
        rows = self.changes(loads).groupBy(*ROW).agg(F.min("number").alias("_first"), F.max("number").alias("_last"), F.sum(h.COPIES).alias("_left"))
        return rows.select(*ROW, batch("_first").alias("known_from"), F.when(F.col("_left") == 0, batch("_last")).alias("known_to"))


def repeated(rows: DataFrame) -> DataFrame:
    """Each row as often as ``copies`` says, in chunks that keep the generated arrays small."""
    chunk = F.lit(h.COPY_CHUNK).cast("bigint")
    one = F.lit(1).cast("bigint")
    chunks = rows.withColumn("_at", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(h.COPIES) - 1, chunk)))
    return chunks.withColumn("_i", F.explode(F.sequence(one, F.least(chunk, F.col(h.COPIES) - F.col("_at"))))).drop(h.COPIES, "_at", "_i")
