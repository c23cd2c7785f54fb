"""Facts joined to versions, and compacted histories, against brute force."""

import datetime as dt
import random

import pytest

from keelson.operators import history as h
from keelson.operators.facts import join_versions
from keelson.plans import history_jobs
from tests.oracle import assert_same, expected_sql

DAY = dt.date(2026, 1, 1)


@pytest.mark.parametrize("name", ["scd2_fact_join", "scd2_compact_history"])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_against_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(history_jobs, name)(spark, data_dir), expected_sql(name), data_dir)


def in_force(versions, key, day):
    """The version a walk over the key's sorted versions ends at."""
    own = sorted((v for v in versions if v[0] == key and v[0] is not None and v[1] is not None), key=lambda v: v[1:3])
    ends = [v[1] for v in own[1:]] + [h.OPEN_END]
    found = [v for v, end in zip(own, ends) if day is not None and v[1] <= day < end]
    return found[0][1:] if found else (None, None, None)


def test_no_fact_is_lost_or_multiplied(spark):
    rng = random.Random(3)
    days = [None, *(DAY + dt.timedelta(n) for n in range(12)), h.OPEN_END, h.OPEN_END + dt.timedelta(9)]
    versions = [(rng.choice([None, 1, 2, 3]), rng.choice(days), n, rng.choice([None, "a", "b"])) for n in range(60)]
    facts = [(rng.choice([None, 1, 1, 1, 2, 4]), rng.choice(days), n % 50) for n in range(400)]
    got = join_versions(
        spark.createDataFrame(facts, "k long, day date, item int").repartition(5),
        spark.createDataFrame(versions, "k long, start date, n long, what string").repartition(3), "k", "day", "start", "n", ["what"],
    )
    order = lambda row: tuple((x is not None, x) for x in row)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(((*f, *in_force(versions, f[0], f[1])) for f in facts), key=order)


def test_compacting_twice_changes_nothing(spark, odd_dir):
    once = history_jobs.scd2_compact_history(spark, odd_dir)
    twice = h.compact_versions(h.mergeable(once)).select(*once.columns)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_every_day_says_the_same_after_compacting(spark, odd_dir):
    merged, compacted = history_jobs.merged_history(spark, odd_dir), history_jobs.scd2_compact_history(spark, odd_dir)
    for day in (dt.date(2005, 6, 1), dt.date(2020, 2, 29), dt.date(2026, 11, 1), dt.date(2090, 1, 1)):
        valid = [rows.where((rows[h.START] <= day) & (rows[h.END] > day)).select(h.KEY, *h.ATTRIBUTES) for rows in (merged, compacted)]
        assert valid[0].exceptAll(valid[1]).isEmpty() and valid[1].exceptAll(valid[0]).isEmpty()
