"""Employee dimension jobs: merge changes into the type-2 history and report on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.dates import strict_date
from keelson.operators import history as h
from keelson.operators.facts import join_versions
from keelson.operators.columns import conform
from keelson.sources.ledger import HistoryLedger, repeated
from keelson.sources.snapshots import SnapshotTable
from keelson.sources.tables import read_table
from keelson.workspace import fresh_dir

AS_OF_DAY = dt.date(2026, 11, 1)
ALL_BATCHES = -1  # batch id of a load that takes every change row at once
MERGED_COLUMNS = (h.KEY, *h.ATTRIBUTES, h.START, h.END, h.ACTIVE, h.ORDER)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "staff_history"), read_table(spark, data_dir, "staff_changes")


# Layout of the rejected rows written beside a merged history.
QUARANTINE_SCHEMA = "emp_id BIGINT, change_id BIGINT, eff_start_date STRING, batch_id INT, reason STRING, source STRING"


def _quarantined(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Rejected rows of both inputs, lined up on one layout with their source table and reason."""
    stored = h.quarantine(history).withColumn("source", F.lit("staff_history"))
    incoming = h.quarantine(changes).withColumn("source", F.lit("staff_changes"))
    return conform(stored, QUARANTINE_SCHEMA).unionByName(conform(incoming, QUARANTINE_SCHEMA))


def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged dimension, not written: the input of the reporting jobs."""
    history, changes = _inputs(spark, data_dir)
    return h.merge(history, changes)


def scd2_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge staff_changes into staff_history and write the new history.

    Rejected rows of both inputs are written beside it with a reason.  The
    history is committed as a new snapshot of the table at ``out_dir``, so the
    previous one stays readable until the commit; change_id is kept so the
    result can be merged again.
    """
    history, changes = _inputs(spark, data_dir)
    table = SnapshotTable(spark, out_dir or fresh_dir(spark, "scd2_merge"), new=out_dir is None)
    _quarantined(history, changes).write.mode("overwrite").parquet(f"{table.root}/_rejects")
    path = table.commit(h.merge(history, changes))
    return spark.read.parquet(path).select(*MERGED_COLUMNS)


def load_batches(spark: SparkSession, data_dir: str, root: str) -> HistoryLedger:
    """Load the stored history and then every change batch, in order, into the ledger at ``root``.

    Each load writes only the rows it changes.  Batches that the ledger has are
    skipped, so a rerun adds nothing.  Invalid rows are written per batch.
    """
    history, changes = _inputs(spark, data_dir)
    ledger = HistoryLedger(spark, root)
    done = {load["batch_id"] for load in ledger.loads()}
    batches = sorted({r["batch_id"] for r in changes.select("batch_id").distinct().collect()} - done)
    # Replaces only the folders of the batches written now, so a rerun after a
    # failure rewrites those batches' rejects once.
    (
        h.quarantine(changes.where(F.col("batch_id").isin(batches))).write.partitionBy("batch_id").mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").parquet(f"{ledger.root}/rejects")
    )
    if None not in done:
        ledger.load(history, None)
    for batch in batches:
        ledger.load(changes.where(F.col("batch_id") == batch), batch)
    return ledger


def scd2_merge_by_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change batches one at a time in batch order, as a daily loader would.

    The result equals merging all batches at once.
    """
    ledger = load_batches(spark, data_dir, out_dir or fresh_dir(spark, "scd2_merge_by_batch"))
    return repeated(ledger.state(ledger.loads())).select(*MERGED_COLUMNS)


def scd2_bitemporal_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """What the dimension said after every load batch: each row with the batches that brought and removed it."""
    return load_batches(spark, data_dir, out_dir or fresh_dir(spark, "scd2_bitemporal_history")).known_rows()


def scd2_merge_affected_keys(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute only the employees the changes touch, and return their rows.

    The changes are one load into a ledger that holds the stored history; rows of
    other employees are neither merged nor written.
    """
    history, changes = _inputs(spark, data_dir)
    ledger = HistoryLedger(spark, out_dir or fresh_dir(spark, "scd2_merge_affected_keys"))
    if not ledger.loads():
        ledger.load(history, None)
    ledger.load(changes, ALL_BATCHES)
    touched = ledger.changes(ledger.loads()).join(h.affected_keys(changes), h.KEY, "left_semi")
    rows = touched.groupBy(*MERGED_COLUMNS).agg(F.sum(h.COPIES).alias(h.COPIES)).where(F.col(h.COPIES) > 0)
    return repeated(rows).select(*MERGED_COLUMNS)


def scd2_compact_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged dimension without zero-length versions and with equal neighbours joined.

    The compacted history is a table of its own; the stored history stays as it is.
    """
    history, changes = _inputs(spark, data_dir)
    rows = h.mergeable(history).unionByName(h.mergeable(changes))
    table = SnapshotTable(spark, out_dir or fresh_dir(spark, "scd2_compact_history"), new=out_dir is None)
    return spark.read.parquet(table.commit(h.compact_versions(rows))).select(*MERGED_COLUMNS)


def scd2_fact_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipped item with the order priority its customer had on the shipping day.

    A customer's priority changes with each order.  Items are written to the
    shared folder with their customer first, since the join reads them twice.
    """
    orders = read_table(spark, data_dir, "orders")
    items = read_table(spark, data_dir, "lineitem").join(
        orders.select(F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("custkey")), "l_orderkey", "left"
    )
    facts = items.select("l_orderkey", "l_linenumber", F.col("l_shipdate").cast("date").alias("ship_date"), "custkey")
    path = fresh_dir(spark, "shipped-items")
    facts.write.parquet(path)
    versions = orders.select(
        F.col("o_custkey").alias("custkey"), F.col("o_orderdate").cast("date").alias("version_start"),
        F.col("o_orderkey").alias("version_order"), F.col("o_orderpriority").alias("priority"),
    )
    found = join_versions(
        spark.read.schema(facts.schema).parquet(path), versions, "custkey", "ship_date", "version_start", "version_order", ["priority"]
    )
    return found.select("l_orderkey", "l_linenumber", "ship_date", "custkey", "priority", "version_start", "version_order")


def scd2_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's active version after merging the changes."""
    history, changes = _inputs(spark, data_dir)
    rows = h.mergeable(history).unionByName(h.mergeable(changes))
    return h.current_versions(rows)


def scd2_as_of(spark: SparkSession, data_dir: str, day: dt.date = AS_OF_DAY) -> DataFrame:
    """The version of each employee valid on ``day`` in the merged dimension."""
    history, changes = _inputs(spark, data_dir)
    rows = h.mergeable(history).unionByName(h.mergeable(changes))
    return h.as_of(rows, day).select(h.KEY, *h.ATTRIBUTES, h.START, h.END, h.ORDER)


def scd2_headcount_as_of(spark: SparkSession, data_dir: str, day: dt.date = AS_OF_DAY) -> DataFrame:
    """Headcount per job title on ``day``; titles compared exactly, NULL its own row."""
    return scd2_as_of(spark, data_dir, day).groupBy("designation").agg(F.count(F.lit(1)).alias("headcount"))


def scd2_history_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose stored versions have gaps, overlaps, zero lengths, bad dates
    or not exactly one open version."""
    return h.history_checks(read_table(spark, data_dir, "staff_history"))


def scd2_backdated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arriving changes that start before the employee's latest stored version."""
    history, changes = _inputs(spark, data_dir)
    return h.backdated_changes(history, changes)


def scd2_change_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows the merge rejects, one per change id, with the reason."""
    changes = read_table(spark, data_dir, "staff_changes")
    return (
        h.quarantine(changes)
        .select(h.ORDER, h.KEY, h.START, "batch_id", "reason")
        .dropDuplicates([h.ORDER])
    )


def lead_next_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored version with a valid start, the start of the employee's next version."""
    return h.next_starts(read_table(spark, data_dir, "staff_history")).select(
        h.KEY, h.ORDER, h.START, "next_start"
    )


def designation_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job title: closed versions with their mean length in days, and current holders."""
    merged = merged_history(spark, data_dir)
    closed = ~F.col(h.ACTIVE)
    return merged.groupBy("designation").agg(
        F.count(F.when(closed, 1)).alias("closed_versions"),
        F.avg(F.when(closed, F.datediff(h.END, h.START))).cast("double").alias("avg_days"),
        F.count(F.when(F.col(h.ACTIVE), 1)).alias("active_versions"),
    )


def designation_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one job title is followed by another in the merged dimension."""
    history, changes = _inputs(spark, data_dir)
    rows = h.mergeable(history).unionByName(h.mergeable(changes))
    return h.transitions(rows, "designation")


def change_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per change load batch: rows, distinct changes, rejects, back-dated changes, new employees.

    Copies share a change id, so rows are first collapsed per change id (with
    their copy count) and the per-batch figures are sums over that.
    """
    history, changes = _inputs(spark, data_dir)
    # One row per stored employee: its latest valid start (NULL if none), so a
    # single join tells both whether a change is back-dated and whether the
    # employee is new.
    stored = history.groupBy(h.KEY).agg(
        F.max(strict_date(h.START)).alias("latest_stored_start"), F.max(F.lit(True)).alias("_known")
    )
    start = strict_date(h.START)
    valid = h.reject_reason().isNull()
    flagged = (
        changes.join(stored, h.KEY, "left")
        .select(
            "batch_id", h.ORDER, h.KEY,
            (~valid).alias("_rejected"),
            F.coalesce(valid & (start < F.col("latest_stored_start")), F.lit(False)).alias("_backdated"),
            (valid & F.col("_known").isNull()).alias("_new"),
        )
    )
    per_change = flagged.groupBy("batch_id", h.ORDER).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max("_rejected").alias("_rejected"),
        F.max("_backdated").alias("_backdated"),
    )
    per_batch = per_change.groupBy("batch_id").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_changes"),
        F.count(F.when(F.col("_rejected"), 1)).alias("quarantined"),
        F.count(F.when(F.col("_backdated"), 1)).alias("backdated"),
    )
    # Distinct (batch, employee) pairs first, so a batch's employees are
    # counted by partial aggregation rather than gathered in one task.
    new_emps = (
        flagged.where(F.col("_new")).select("batch_id", h.KEY).distinct()
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_employees"))
    )
    return per_batch.join(new_emps, "batch_id", "left").select(
        "batch_id", "rows", "distinct_changes", "quarantined", "backdated",
        F.coalesce("new_employees", F.lit(0)).alias("new_employees"),
    )


def scd2_end_date_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a load before committing it: stored versions whose end date the merge
    rewrites (closed, reopened, moved, or repaired from a missing or invalid end)."""
    history, changes = _inputs(spark, data_dir)
    return h.end_date_changes(history, changes)
