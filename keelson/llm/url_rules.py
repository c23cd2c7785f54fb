"""Allow and block rules on hosts and path prefixes, joined to urls by a sorted sweep.

A rule ``example.com/en/`` fits the host, all its subdomains, and paths that
start with ``/en/``.  Hosts are turned round (``com.example``), so that a rule
becomes a prefix of the keys it fits, and the keys it fits lie side by side.
A url stands in the sorted sequence once for each of its parent domains.  The
sweep over that sequence keeps a stack of the rules whose interval is still
open; they are nested, so the top of the stack is the longest that fits.

The sequence is range-partitioned.  Each part first reports the rules that are
still open at its end, and then starts with what the parts before it left open.

Defined results for odd rows: a null url or one without ``://`` has an empty
host and path and fits no rule; repeated rows are judged one by one; of equal
rules, block wins; no rules leave every url to the default verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_labels(name: Column) -> Column:
    return F.reverse(F.split(name, r"\.", -1))


class Stack:
    """Rules, as (key, rule, verdict), whose keys are prefixes of the current key."""

    def __init__(self, open_rules: list[tuple[str, str, str]] = ()):
        self.open = list(open_rules)

    def advance(self, key: str) -> None:
        while self.open and not key.startswith(self.open[-1][0]):
            self.open.pop()

    def push(self, key: str, rule: str, verdict: str) -> None:
        self.advance(key)
        if not self.open or self.open[-1][0] != key:
            self.open.append((key, rule, verdict))


def _swept(batches: Iterator[pd.DataFrame], stack: Stack) -> Iterator[pd.DataFrame]:
    """The url rows of a sorted part, each with the longest open rule."""
    for batch in batches:
        found = []
        for key, row, rule, verdict in zip(batch["key"], batch["row"], batch["rule"], batch["verdict"]):
            if rule is not None:
                stack.push(key, rule, verdict)
            else:
                stack.advance(key)
                if stack.open:
                    found.append((row, *stack.open[-1]))
        yield pd.DataFrame(found, columns=["row", "key", "rule", "verdict"])


def judge(urls: DataFrame, rules: DataFrame, row: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """One row per distinct ``row`` and ``url``: ``row``, ``host``, ``path``, the longest fitting ``rule`` or null, and the ``verdict``.

    ``rules`` has columns host, path and verdict (allow or block).
    """
    pages = urls.select(F.col(row).alias("row"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    none = F.lit(None).cast("string")
    # a url is looked up by its host and path, so equal ones are looked up once
    keys = pages.where("host != ''").select(F.struct("host", "path").alias("row")).distinct()
    labels = reversed_labels(F.col("row.host"))
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, F.lit(1), n), "."))
    keys = keys.select(F.explode(parents).alias("parent"), "row").select(
        F.concat("parent", F.lit("\u0000"), "row.path").alias("key"), F.lit(1).alias("kind"), F.to_json("row").alias("row"), none.alias("rule"), none.alias("verdict")
    )
    start = F.concat(F.array_join(reversed_labels(F.col("host")), "."), F.lit("\u0000"), F.coalesce("path", F.lit("")))
    marks = rules.where("host IS NOT NULL").select(
        start.alias("key"), F.lit(0).alias("kind"), none.alias("row"), F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"), "verdict"
    )
    order = ["key", "kind", F.col("verdict").desc(), "row"]
    line = marks.unionAll(keys).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    def last_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack, key, here = Stack(), None, TaskContext.get().partitionId()
        for batch in batches:
            for key, rule, verdict in zip(batch["key"], batch["rule"], batch["verdict"]):
                stack.push(key, rule, verdict) if rule is not None else stack.advance(key)
        if key is not None:
            yield pd.DataFrame([(here, key, *x) for x in [*stack.open, (None, None, None)]], columns=["part", "last", "key", "rule", "verdict"])

    # a few rows per part: nested rules are prefixes of one key
    ends = line.select("key", "rule", "verdict").mapInPandas(last_open, "part int, last string, key string, rule string, verdict string")
    inherited, stack = {}, Stack()
    for part, rows in ends.toPandas().groupby("part"):
        inherited[part] = list(stack.open)
        stack.advance(rows["last"].iloc[0])
        for x in rows[rows["key"].notna()].itertuples():
            stack.push(x.key, x.rule, x.verdict)

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _swept(batches, Stack(inherited.get(TaskContext.get().partitionId(), [])))

    found = line.drop("kind").mapInPandas(sweep, "row string, key string, rule string, verdict string")
    # the longest rule wins over all parent domains
    best = found.groupBy("row").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "key")).alias("best"))
    return pages.join(best, F.to_json(F.struct("host", "path")) == best["row"], "left").select(
        pages["row"], "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
