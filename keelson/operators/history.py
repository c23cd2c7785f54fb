"""Type-2 slowly changing dimensions: merge changes into a version history.

A history holds one row per version of a key: attributes, a start date and
an end date, with intervals read as ``[start, end)``.  Merging appends change
rows and recomputes every end date: a version ends the day the next version
of its key starts; the last version gets the open end (``2099-12-31``) and
``is_active = true``, even when it starts in the future.  Versions are
ordered by start date, then by the change record that created them.  No
change is detected, deduplicated or deleted: copies stay copies, so a
replayed change becomes a zero-length version.

Skew.  The obvious plan is ``lead(start) over (partition by key order by
start)``, which sends every version of a key to one task.  Here the work is
split so no group can grow without bound:

* versions are counted per (key, start day, content) in one hash aggregation;
  partial aggregation collapses copies before the shuffle;
* each day's last version is its greatest content (order first), so no row
  ids are needed and results do not depend on how the input is partitioned;
* ``lead`` runs over one row per (key, day), and a key has at most one row per
  calendar day, so the window's groups are bounded by the calendar;
* the counted entries join back to their day (AQE broadcasts the day table or
  splits hot partitions) and are emitted again as that many rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from keelson.functions.dates import strict_date

KEY = "emp_id"
START = "eff_start_date"
END = "eff_end_date"
ACTIVE = "is_active"
ORDER = "change_id"
ATTRIBUTES = ("employee_name", "designation")
OPEN_END = dt.date(2099, 12, 31)

# Reasons a change row is kept out of a merge, in the order they are checked.
MISSING_KEY = "missing_emp_id"
BAD_START = "bad_start_date"


def reject_reason(key: str = KEY, start: str = START) -> Column:
    """NULL for a mergeable row, else why it is rejected.

    ``missing_emp_id`` when the key is NULL; otherwise ``bad_start_date`` when
    the start is NULL or not exactly ``YYYY-MM-DD`` naming a real day.
    NULL names or titles alone are accepted.
    """
    return F.when(F.col(key).isNull(), F.lit(MISSING_KEY)).when(
        strict_date(start).isNull(), F.lit(BAD_START)
    )


def quarantine(changes: DataFrame, key: str = KEY, start: str = START) -> DataFrame:
    """The rows a merge rejects, with a ``reason`` column."""
    return changes.withColumn("reason", reject_reason(key, start)).where(F.col("reason").isNotNull())


def mergeable(
    rows: DataFrame,
    key: str = KEY,
    start: str = START,
    order: str = ORDER,
    attributes: Sequence[str] = ATTRIBUTES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Valid rows only, as (key, attributes..., start DATE, order).

    Derived columns (end date, active flag) are dropped, so a merge result can
    be merged again; a DATE start (as in a merge result) is taken as it is.
    Text values are copied unchanged; ``carry`` names further columns to keep.
    """
    if isinstance(rows.schema[start].dataType, DateType):
        return rows.where(F.col(key).isNotNull() & F.col(start).isNotNull()).select(
            key, *attributes, start, order, *carry
        )
    return rows.where(reject_reason(key, start).isNull()).select(
        key, *attributes, strict_date(start).alias(start), order, *carry
    )


# Counted copies of a version are emitted again in chunks of at most this many rows.
COPY_CHUNK = 1 << 16


def with_successor(rows: DataFrame, key: str = KEY, start: str = START, order: str = ORDER) -> DataFrame:
    """Add ``_last_of_day`` and ``_next_day`` to versions with a DATE start.

    Within a key, versions are ordered by (start, order).  ``_last_of_day`` is
    true for exactly one row of each (key, start) day: the last one.
    ``_next_day`` is the next later start of the key, NULL for its last day.
    So a row's successor starts on ``_next_day`` when it is last of its day,
    and on its own day otherwise.

    Versions are first counted per (key, day, content); partial aggregation
    collapses copies before the one shuffle of the versions.  The last row of
    a day is chosen by content, the greatest (order, other columns), so the
    plan needs no row ids and gives the same answer however the input is
    partitioned.  Each counted entry is emitted again as that many rows,
    exactly one of them last when it is its day's chosen content, generated
    in chunks of at most ``COPY_CHUNK`` so memory stays bounded however many
    copies one version has.
    """
    flat = counted_with_successor(rows, key, start, order)
    # Each entry becomes _n rows, generated chunk by chunk so no array grows
    # beyond COPY_CHUNK elements; the first row of a last entry is the last one.
    chunk = F.lit(COPY_CHUNK).cast("bigint")
    generated = flat.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / chunk)))
    ).withColumn(
        "_i", F.explode(F.sequence(F.lit(0).cast("bigint"), F.least(chunk, F.col("_n") - F.col("_chunk") * chunk) - 1))
    )
    first = (F.col("_chunk") == 0) & (F.col("_i") == 0)
    return generated.select(*rows.columns, (F.col("_is_last") & first).alias("_last_of_day"), "_next_day")


def counted_with_successor(
    rows: DataFrame, key: str = KEY, start: str = START, order: str = ORDER, copies: str | None = None
) -> DataFrame:
    """Each different version once, with ``_n`` copies, ``_next_day`` and ``_is_last``.

    ``_is_last`` says that one of its copies is the last version of its day.
    ``copies`` names a column that counts copies in the input already.
    """
    content = [order] + [c for c in rows.columns if c not in (key, start, order, copies)]
    counted = rows.groupBy(key, start, F.struct(*[F.col(c) for c in content]).alias("_c")).agg(
        (F.sum(copies) if copies else F.count(F.lit(1))).alias("_n")
    )
    days = counted.groupBy(key, start).agg(F.max("_c").alias("_chosen"))
    days = days.withColumn("_next_day", F.lead(start).over(Window.partitionBy(key).orderBy(start)))
    entries = counted.join(days, [key, start], "inner").select(
        key, start, "_c", "_n", "_next_day", F.col("_c").eqNullSafe(F.col("_chosen")).alias("_is_last")
    )

    # Unpack the content before generating rows: nested-field pruning through
    # stacked generators can lose struct fields.
    fields = {c: F.col("_c")[c].alias(c) for c in content}
    fields[key], fields[start] = F.col(key), F.col(start)
    return entries.select(*[fields[c] for c in rows.columns if c != copies], "_n", "_is_last", "_next_day")


def successor_start(start: str = START) -> Column:
    """Start of the next version after ``with_successor``; NULL for the last one."""
    return F.when(F.col("_last_of_day"), F.col("_next_day")).otherwise(F.col(start))


def close_versions(
    rows: DataFrame,
    key: str = KEY,
    start: str = START,
    end: str = END,
    active: str = ACTIVE,
    order: str = ORDER,
    attributes: Sequence[str] = ATTRIBUTES,
    open_end: dt.date = OPEN_END,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Recompute end dates and active flags of valid versions (see module doc).

    ``carry`` names further input columns passed through to the output.
    """
    s = with_successor(rows, key, start, order)
    nxt = successor_start(start)
    return s.select(
        key,
        *attributes,
        start,
        F.coalesce(nxt, F.lit(open_end)).alias(end),
        nxt.isNull().alias(active),
        order,
        *carry,
    )


COPIES = "copies"


def close_counted(rows: DataFrame) -> DataFrame:
    """Like :func:`close_versions`, with the copies of a row counted in ``copies`` instead of repeated.

    Of a day's last version one copy lasts until the next day with a version;
    all others, and all other versions of the day, have no length.
    """
    s = counted_with_successor(rows, copies=COPIES)
    lasting = F.col("_is_last").cast("bigint")
    parts = F.array(
        F.struct(F.coalesce("_next_day", F.lit(OPEN_END)).alias(END), F.col("_next_day").isNull().alias(ACTIVE), lasting.alias(COPIES)),
        F.struct(F.col(START).alias(END), F.lit(False).alias(ACTIVE), (F.col("_n") - lasting).alias(COPIES)),
    )
    closed = s.select(KEY, *ATTRIBUTES, START, ORDER, F.inline(parts)).where(F.col(COPIES) > 0)
    return closed.select(KEY, *ATTRIBUTES, START, END, ACTIVE, ORDER, COPIES)


def merge(
    history: DataFrame,
    changes: DataFrame,
    key: str = KEY,
    start: str = START,
    end: str = END,
    active: str = ACTIVE,
    order: str = ORDER,
    attributes: Sequence[str] = ATTRIBUTES,
    open_end: dt.date = OPEN_END,
) -> DataFrame:
    """Merge change rows into a history and recompute every end date.

    Both inputs may hold text or DATE starts and may carry derived columns;
    invalid rows (NULL key, impossible start) are left out, see
    :func:`quarantine`.  Output: key, attributes, start, end, active, order,
    one row per valid input row.
    """
    cols = dict(key=key, start=start, order=order, attributes=attributes)
    rows = mergeable(history, **cols).unionByName(mergeable(changes, **cols))
    return close_versions(rows, key, start, end, active, order, attributes, open_end)


def affected_keys(changes: DataFrame, key: str = KEY, start: str = START) -> DataFrame:
    """Distinct keys with at least one valid change row."""
    return changes.where(reject_reason(key, start).isNull()).select(key).distinct()


def compact_versions(
    rows: DataFrame,
    key: str = KEY,
    start: str = START,
    end: str = END,
    active: str = ACTIVE,
    order: str = ORDER,
    attributes: Sequence[str] = ATTRIBUTES,
    open_end: dt.date = OPEN_END,
) -> DataFrame:
    """Close valid versions, drop those without length and join runs that say the same.

    Versions of one day have no length but for the last, so each day is reduced
    to it while its rows are counted together; however many versions a key has,
    the two windows see at most one row per calendar day.  A run keeps the start
    and order of its first version and ends where the next run starts.
    Compacting the result again changes nothing.
    """
    content = F.struct(*[F.col(a) for a in attributes])
    days = rows.groupBy(key, start).agg(F.max(F.struct(F.col(order), *[F.col(a) for a in attributes])).alias("_v"))
    versions = days.select(key, start, *[F.col("_v")[c].alias(c) for c in (order, *attributes)])
    by_start = Window.partitionBy(key).orderBy(start)
    same = F.lag(content).over(by_start).eqNullSafe(content)
    runs = versions.withColumn("_same", same).where(~F.col("_same"))
    following = F.lead(start).over(by_start)
    return runs.select(
        key, *attributes, start, F.coalesce(following, F.lit(open_end)).alias(end), following.isNull().alias(active), order
    )


def current_versions(
    rows: DataFrame,
    key: str = KEY,
    start: str = START,
    order: str = ORDER,
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """Each key's last version by (start, order): the active row after a merge.

    One aggregation with partial aggregation on the map side; rows sharing the
    last place give one row.
    """
    latest = F.max(F.struct(F.col(start), F.col(order), *[F.col(a) for a in attributes])).alias("_v")
    return rows.groupBy(key).agg(latest).select(
        key, *[F.col("_v")[a].alias(a) for a in attributes], F.col("_v")[start].alias(start),
        F.col("_v")[order].alias(order),
    )


def as_of(
    rows: DataFrame,
    day: dt.date,
    key: str = KEY,
    start: str = START,
    end: str = END,
    order: str = ORDER,
    attributes: Sequence[str] = ATTRIBUTES,
    open_end: dt.date = OPEN_END,
) -> DataFrame:
    """The version of each key valid on ``day``: start <= day < end.

    That is the last version starting on or before the day; its end is the
    key's first start after the day.  Zero-length versions never qualify.
    Computed with one aggregation per key instead of closing all versions.
    """
    d = F.lit(day)
    before = F.when(F.col(start) <= d, F.struct(F.col(start), F.col(order), *[F.col(a) for a in attributes]))
    agg = rows.groupBy(key).agg(
        F.max(before).alias("_v"), F.min(F.when(F.col(start) > d, F.col(start))).alias("_after")
    )
    closed = agg.where(F.col("_v").isNotNull()).select(
        key,
        *[F.col("_v")[a].alias(a) for a in attributes],
        F.col("_v")[start].alias(start),
        F.coalesce(F.col("_after"), F.lit(open_end)).alias(end),
        F.col("_v")[order].alias(order),
    )
    return closed.where(F.col(end) > d)


def next_starts(
    history: DataFrame, key: str = KEY, start: str = START, order: str = ORDER
) -> DataFrame:
    """For each stored version with a valid start, the start of the key's next version.

    Stored end dates play no part.  Output: key, order, start DATE, next_start.
    """
    valid = history.select(key, order, strict_date(start).alias(start)).where(F.col(start).isNotNull())
    s = with_successor(valid, key, start, order)
    return s.select(key, order, start, successor_start(start).alias("next_start"))


def history_checks(
    history: DataFrame,
    key: str = KEY,
    start: str = START,
    end: str = END,
    order: str = ORDER,
    open_end: dt.date = OPEN_END,
) -> DataFrame:
    """Per key: versions, gaps, overlaps, zero lengths, open versions and bad dates.

    Rows are ordered by (valid start, order); a row with a successor has a gap
    when its valid end is before the successor's start and an overlap when
    after.  Rows with an invalid start count only in ``versions`` and
    ``bad_dates``.  Only keys with a problem are returned.
    """
    h = history.select(
        key, order, strict_date(start).alias("_s"), strict_date(end).alias("_e"),
        (strict_date(start).isNull() | strict_date(end).isNull()).alias("_bad"),
    )
    dated = with_successor(h.where(F.col("_s").isNotNull()), key, "_s", order)
    nxt = successor_start("_s")
    flags = dated.select(
        key,
        F.col("_bad"),
        (F.col("_e") < nxt).alias("_gap"),
        (F.col("_e") > nxt).alias("_overlap"),
        (F.col("_e") == F.col("_s")).alias("_zero"),
        (F.col("_e") == F.lit(open_end)).alias("_open"),
    )
    undated = h.where(F.col("_s").isNull()).select(
        key, F.col("_bad"), *[F.lit(None).cast("boolean").alias(c) for c in ("_gap", "_overlap", "_zero", "_open")]
    )

    def n(c: str) -> Column:
        return F.count(F.when(F.col(c), 1)).alias(c.strip("_"))

    per_key = flags.unionByName(undated).groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"), n("_gap"), n("_overlap"), n("_zero"), n("_open"), n("_bad")
    )
    out = per_key.select(
        key, "versions", F.col("gap").alias("gaps"), F.col("overlap").alias("overlaps"),
        F.col("zero").alias("zero_length"), F.col("open").alias("open_versions"), F.col("bad").alias("bad_dates"),
    )
    problem = (
        (F.col("gaps") > 0) | (F.col("overlaps") > 0) | (F.col("zero_length") > 0)
        | (F.col("bad_dates") > 0) | (F.col("open_versions") != 1)
    )
    return out.where(problem)


def latest_starts(history: DataFrame, key: str = KEY, start: str = START) -> DataFrame:
    """Per key with a valid stored start: ``latest_stored_start``, the greatest one."""
    return (
        history.select(key, strict_date(start).alias("_s"))
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max("_s").alias("latest_stored_start"))
        .where(F.col("latest_stored_start").isNotNull())
    )


def backdated_changes(
    history: DataFrame,
    changes: DataFrame,
    key: str = KEY,
    start: str = START,
    order: str = ORDER,
    extra: Sequence[str] = ("batch_id",),
) -> DataFrame:
    """Valid change rows starting before the key's latest stored start, one per change id.

    They land inside the history rather than after it.  Keys absent from the
    history never appear.  ``days_back`` is how far before.
    """
    valid = (
        changes.where(reject_reason(key, start).isNull())
        .select(order, key, strict_date(start).alias(start), *extra)
        .dropDuplicates([order])
    )
    joined = valid.join(latest_starts(history, key, start), key, "inner")
    return joined.where(F.col(start) < F.col("latest_stored_start")).select(
        order, key, start, "latest_stored_start",
        F.datediff("latest_stored_start", start).alias("days_back"), *extra,
    )


def transitions(
    rows: DataFrame,
    attribute: str = "designation",
    key: str = KEY,
    start: str = START,
    order: str = ORDER,
) -> DataFrame:
    """Count how often one attribute value is followed by another within a key.

    Rows are ordered by (start, order); every row with a following row gives
    one (from, to) transition, equal values included.  Copies are collapsed
    before sorting: n copies give n - 1 self transitions, so only distinct
    versions are ever ordered, and the ordering runs per (key, day).
    """
    entries = rows.groupBy(key, start, order, attribute).agg(F.count(F.lit(1)).alias("_n"))
    in_day = Window.partitionBy(key, start).orderBy(order, attribute)
    entries = entries.withColumn("_next_in_day", F.lead(attribute).over(in_day)).withColumn(
        "_more_in_day", F.lead(order).over(in_day).isNotNull()
    )
    firsts = rows.groupBy(key, start).agg(F.min(F.struct(F.col(order), F.col(attribute))).alias("_first"))
    firsts = firsts.select(
        key, start,
        F.lead(F.col("_first")[attribute]).over(Window.partitionBy(key).orderBy(start)).alias("_next_day_first"),
        F.lead(start).over(Window.partitionBy(key).orderBy(start)).isNotNull().alias("_more_days"),
    )
    e = entries.join(firsts, [key, start], "inner")
    to = F.when(F.col("_more_in_day"), F.col("_next_in_day")).otherwise(F.col("_next_day_first"))
    has_next = F.col("_more_in_day") | F.col("_more_days")
    steps = e.where(has_next).select(
        F.col(attribute).alias("from_" + attribute), to.alias("to_" + attribute), F.lit(1).cast("bigint").alias("_w")
    )
    repeats = e.where(F.col("_n") > 1).select(
        F.col(attribute).alias("from_" + attribute), F.col(attribute).alias("to_" + attribute),
        (F.col("_n") - 1).alias("_w"),
    )
    return (
        steps.unionByName(repeats)
        .groupBy("from_" + attribute, "to_" + attribute)
        .agg(F.sum("_w").alias("transitions"))
    )


def end_date_changes(
    history: DataFrame,
    changes: DataFrame,
    key: str = KEY,
    start: str = START,
    end: str = END,
    order: str = ORDER,
    open_end: dt.date = OPEN_END,
) -> DataFrame:
    """Stored versions whose end date a merge of ``changes`` rewrites.

    Each valid stored row is merged with its stored end date carried along,
    then compared with its recomputed end.  ``change`` is ``closed`` (was
    open, now ends), ``reopened`` (was closed, now open), ``moved`` (ends on
    another day) or ``repaired`` (the stored end was missing or invalid).
    """
    stored_end = "_stored_end"
    cols = dict(key=key, start=start, order=order, attributes=(), carry=(stored_end,))
    old = mergeable(history.withColumn(stored_end, F.col(end)), **cols)
    new = mergeable(changes.withColumn(stored_end, F.lit(None).cast("string")).withColumn("_new", F.lit(True)),
                    key=key, start=start, order=order, attributes=(), carry=(stored_end, "_new"))
    rows = old.withColumn("_new", F.lit(False)).unionByName(new)
    merged = close_versions(rows, key, start, end, "_active", order, (), open_end, carry=(stored_end, "_new"))
    was = strict_date(stored_end)
    now = F.col(end)
    change = (
        F.when(was.isNull(), F.lit("repaired"))
        .when((was == F.lit(open_end)) & (now != F.lit(open_end)), F.lit("closed"))
        .when((was != F.lit(open_end)) & (now == F.lit(open_end)), F.lit("reopened"))
        .when(was != now, F.lit("moved"))
    )
    return merged.where(~F.col("_new")).select(
        key, order, start, F.col(stored_end).alias("stored_end_date"), now.alias("new_end_date"), change.alias("change")
    ).where(F.col("change").isNotNull())
