import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson.operators import history as h
from keelson.plans import history_jobs as jobs
from keelson.sources.commits import OutdatedState
from keelson.sources.ledger import HistoryLedger, repeated

D = dt.date


def _frames(spark, hist, changes):
    hdf = spark.createDataFrame(
        hist, "emp_id BIGINT, employee_name STRING, designation STRING, eff_start_date STRING, eff_end_date STRING, change_id BIGINT"
    )
    cdf = spark.createDataFrame(
        changes, "emp_id BIGINT, employee_name STRING, designation STRING, eff_start_date STRING, change_id BIGINT"
    )
    return hdf, cdf


def test_golden_example(spark):
    hist = [
        (31, "Ines", "Analyst", "2011-02-14", None, 1),
        (64, "Karl", "Clerk", "2013-09-02", "2014-01-01", 2),
        (31, "Ines", "Planner", "2016-05-30", "2099-12-31", 3),
    ]
    changes = [(31, "Ines", "Head of planning", "2021-11-08", 4), (64, "Karl", "Buyer", "2018-03-19", 5)]
    out = h.merge(*_frames(spark, hist, changes)).drop("change_id")
    want = {
        (31, "Ines", "Analyst", D(2011, 2, 14), D(2016, 5, 30), False),
        (31, "Ines", "Planner", D(2016, 5, 30), D(2021, 11, 8), False),
        (31, "Ines", "Head of planning", D(2021, 11, 8), D(2099, 12, 31), True),
        (64, "Karl", "Clerk", D(2013, 9, 2), D(2018, 3, 19), False),
        (64, "Karl", "Buyer", D(2018, 3, 19), D(2099, 12, 31), True),
    }
    rows = [tuple(r) for r in out.collect()]
    assert len(rows) == 5 and set(rows) == want


def test_odd_cases(spark):
    hist = [
        (1, "A", "t1", "2001-01-01", "2001-06-01", 1),
        (1, "A", "t1", "2001-01-01", "2001-06-01", 1),  # exact copy
        (1, "A", "t2", "2003-01-01", "2002-01-01", 2),  # bad stored end, ignored
        (2, "B", "t1", "2010-01-01", None, 3),
    ]
    changes = [
        (1, "A", "t3", "2002-01-01", 10),  # back-dated, lands in the middle
        (1, "A", "t4", "2030-01-01", 11),  # future start still becomes active
        (1, "A", "t4", "2030-01-01", 11),  # replayed change: zero-length copy
        (None, "Z", "t", "2020-01-01", 12),  # missing key
        (2, "B", "t2", "2026-02-30", 13),  # impossible day
        (3, "C", None, "2020-05-05", 14),  # new key, NULL title kept
    ]
    out = h.merge(*_frames(spark, hist, changes)).collect()
    assert len(out) == 4 + 3 + 1
    by_key = {}
    for r in out:
        by_key.setdefault(r.emp_id, []).append(r)
    for rows in by_key.values():
        assert sum(r.is_active for r in rows) == 1
        rows.sort(key=lambda r: (r.eff_start_date, r.change_id, r.eff_end_date))
        for a, b in zip(rows, rows[1:]):
            assert a.eff_end_date <= b.eff_start_date
    ends = sorted((r.eff_start_date, r.eff_end_date) for r in by_key[1])
    assert ends == [
        (D(2001, 1, 1), D(2001, 1, 1)),
        (D(2001, 1, 1), D(2002, 1, 1)),
        (D(2002, 1, 1), D(2003, 1, 1)),
        (D(2003, 1, 1), D(2030, 1, 1)),
        (D(2030, 1, 1), D(2030, 1, 1)),
        (D(2030, 1, 1), D(2099, 12, 31)),
    ]
    assert [r.designation for r in by_key[3]] == [None]


def test_merge_is_incremental(spark):
    hist = [(1, "A", "a", "2000-01-01", "2099-12-31", 1), (2, "B", "b", "2000-01-01", "2099-12-31", 2)]
    first = [(1, "A", "c", "2005-01-01", 3)]
    second = [(1, "A", "d", "2004-01-01", 4), (2, "B", "e", "2001-01-01", 5)]
    hdf, c1 = _frames(spark, hist, first)
    _, c2 = _frames(spark, [], second)
    stepwise = h.merge(h.merge(hdf, c1), c2)
    at_once = h.merge(hdf, c1.unionByName(c2))
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, at_once.collect()))


def test_empty_inputs(spark):
    hdf, cdf = _frames(spark, [], [])
    assert h.merge(hdf, cdf).count() == 0
    hdf, cdf = _frames(spark, [(1, "A", "a", "2000-01-01", None, 1)], [])
    assert [tuple(r) for r in h.merge(hdf, cdf).collect()] == [(1, "A", "a", D(2000, 1, 1), D(2099, 12, 31), True, 1)]


def test_merge_plan_has_no_python(spark, tiny_dir):
    plan = jobs.merged_history(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan


QUERIES = [
    "scd2_merge", "scd2_merge_by_batch", "scd2_merge_affected_keys", "scd2_current_versions", "scd2_as_of",
    "scd2_headcount_as_of", "scd2_history_checks", "scd2_backdated_changes", "scd2_change_quarantine",
    "lead_next_start", "designation_tenure", "designation_transitions", "change_batch_summary",
    "scd2_end_date_changes",
]


def test_batch_loader_skips_applied_batches(spark, odd_dir, tmp_path):
    out = str(tmp_path / "history")
    first = Counter(map(tuple, jobs.scd2_merge_by_batch(spark, odd_dir, out_dir=out).collect()))
    loads = HistoryLedger(spark, out).loads()
    again = Counter(map(tuple, jobs.scd2_merge_by_batch(spark, odd_dir, out_dir=out).collect()))
    assert again == first
    assert HistoryLedger(spark, out).loads() == loads
    batches = {r.batch_id for r in spark.read.parquet(odd_dir + "/staff_changes.parquet").select("batch_id").distinct().collect()}
    assert {load["batch_id"] for load in loads} == {None} | batches


def test_every_past_state_can_be_read(spark, odd_dir, tmp_path):
    known = jobs.scd2_bitemporal_history(spark, odd_dir, out_dir=str(tmp_path / "history"))
    rows = [(tuple(r)[:7], r["known_from"], r["known_to"]) for r in known.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    history, changes = jobs._inputs(spark, odd_dir)
    for batch in (0, 1, 5, 12):
        state = set(map(tuple, h.merge(history, changes.where(F.col("batch_id") <= batch)).collect()))
        assert {row for row, since, until in rows if (since is None or since <= batch) and (until is None or until > batch)} == state


def test_a_load_writes_only_what_it_changes(spark, tmp_path):
    ledger = HistoryLedger(spark, str(tmp_path / "history"))
    hist = [(k, "n", "t", "2020-01-01", None, k) for k in range(50)] + [(7, "n", "t", "2020-01-01", None, 7)] * 2
    hdf, cdf = _frames(spark, hist, [(7, "n", "u", "2021-01-01", 100), (7, "n", "u", "2021-01-01", 100), (None, "n", "u", "2021-01-01", 101)])
    assert ledger.load(hdf, None) and ledger.load(cdf, 1) and not ledger.load(cdf, 1)
    last = {(r["eff_end_date"], r["copies"]) for r in ledger.changes(ledger.loads()[1:]).collect()}
    assert last == {(h.OPEN_END, -1), (D(2021, 1, 1), 1), (h.OPEN_END, 1)}
    merged = Counter(map(tuple, h.merge(hdf, cdf).collect()))
    assert Counter(map(tuple, repeated(ledger.state(ledger.loads())).collect())) == merged


def test_loads_prepared_on_an_outdated_state_are_refused(spark, tmp_path):
    from keelson.sources.snapshots import SnapshotTable

    ledger = HistoryLedger(spark, str(tmp_path / "history"))
    hdf, cdf = _frames(spark, [(1, "n", "t", "2020-01-01", None, 1)], [(1, "n", "u", "2021-01-01", 2)])
    ledger.load(hdf, None)
    seen = ledger.loads()
    late = ledger.differences(cdf, seen)
    ledger.load(cdf, 1)
    with pytest.raises(OutdatedState):
        ledger.commit(late, 2, seen)
    assert [load["batch_id"] for load in ledger.loads()] == [None, 1]

    first, second = (SnapshotTable(spark, str(tmp_path / "table")) for _ in range(2))
    assert first.applied_batches() == second.applied_batches() == set()
    first.commit(cdf, 1)
    with pytest.raises(OutdatedState):
        second.commit(hdf, 2)
    assert SnapshotTable(spark, str(tmp_path / "table")).applied_batches() == {1}


def test_snapshot_commit_survives_an_abandoned_write(spark, tmp_path):
    from keelson.sources.snapshots import SnapshotTable

    root = str(tmp_path / "table")
    t = SnapshotTable(spark, root, new=True)
    first = t.commit(spark.createDataFrame([(1,)], "x INT"))
    # a crashed attempt: the next snapshot was written but never logged
    spark.createDataFrame([(99,)], "x INT").write.parquet(f"{root}/snapshot=00000001-crashed")
    reopened = SnapshotTable(spark, root)
    assert reopened.current_path() == first
    assert [r.x for r in reopened.read().collect()] == [1]
    second = reopened.commit(spark.createDataFrame([(2,)], "x INT"), batch_id=7)
    again = SnapshotTable(spark, root)
    assert again.current_path() == second != first
    assert [r.x for r in again.read().collect()] == [2] and again.applied_batches() == {7}


def test_merge_with_a_hot_employee_and_a_hot_day(spark):
    import random

    rng = random.Random(11)
    hist = []
    for i in range(25_000):  # one employee holding most versions
        day = D(1990, 1, 1) + dt.timedelta(days=rng.randrange(12_000))
        hist.append((1, "hot", f"t{i % 7}", day.isoformat(), None, i))
    hist += [(1, "hot", "same", "2001-02-03", None, 10**9)] * 5_000  # one day of exact copies
    hist += [(k, f"e{k}", "x", "2000-01-01", None, 2 * 10**9 + k) for k in range(2, 200)]
    changes = [(1, "hot", "late", "1995-05-05", 3 * 10**9), (1, "hot", "new", "2030-01-01", 3 * 10**9 + 1)]
    hdf, cdf = _frames(spark, hist, changes)
    got = Counter(tuple(r) for r in h.merge(hdf.repartition(16), cdf).collect())

    rows = [(k, n, t, dt.date.fromisoformat(s), c) for k, n, t, s, _, c in hist] + [
        (k, n, t, dt.date.fromisoformat(s), c) for k, n, t, s, c in changes
    ]
    want = Counter()
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: (r[3], r[4]))
        for a, b in zip(versions, versions[1:] + [None]):
            end = b[3] if b else D(2099, 12, 31)
            want[(a[0], a[1], a[2], a[3], end, b is None, a[4])] += 1
    assert got == want


def test_copies_are_reemitted_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(h, "COPY_CHUNK", 7)
    hist = [(1, "a", "t", "2001-01-01", None, 5)] * 50 + [(1, "a", "u", "2001-01-01", None, 4)] * 3
    hist += [(1, "a", "v", "2002-01-01", None, 6)]
    hdf, cdf = _frames(spark, hist, [])
    got = Counter(tuple(r) for r in h.merge(hdf.repartition(5), cdf).collect())
    assert got == Counter({
        (1, "a", "u", D(2001, 1, 1), D(2001, 1, 1), False, 4): 3,
        (1, "a", "t", D(2001, 1, 1), D(2001, 1, 1), False, 5): 49,
        (1, "a", "t", D(2001, 1, 1), D(2002, 1, 1), False, 5): 1,
        (1, "a", "v", D(2002, 1, 1), D(2099, 12, 31), True, 6): 1,
    })


def test_end_date_changes_on_built_rows(spark):
    hist = [
        (1, "A", "t1", "2000-01-01", "2099-12-31", 1),  # open, a later change closes it
        (2, "B", "t1", "2000-01-01", "2003-01-01", 2),  # ended, nothing follows: reopened
        (3, "C", "t1", "2000-01-01", "2005-01-01", 3),
        (3, "C", "t2", "2005-01-01", "2099-12-31", 4),  # a back-dated change moves the first end
        (4, "D", "t1", "2000-01-01", "2000-13-01", 5),  # invalid stored end: repaired
        (5, "E", "t1", "2000-01-01", "2099-12-31", 6),  # untouched and right: not reported
    ]
    changes = [(1, "A", "t2", "2010-01-01", 10), (3, "C", "t9", "2002-01-01", 11)]
    hdf, cdf = _frames(spark, hist, changes)
    got = {(r.emp_id, r.change_id): (r.new_end_date, r.change) for r in h.end_date_changes(hdf, cdf).collect()}
    assert got == {
        (1, 1): (D(2010, 1, 1), "closed"),
        (2, 2): (D(2099, 12, 31), "reopened"),
        (3, 3): (D(2002, 1, 1), "moved"),
        (4, 5): (D(2099, 12, 31), "repaired"),
    }
