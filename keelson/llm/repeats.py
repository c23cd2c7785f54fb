"""Passages that occur more than once, found by equal windows of 50 words.

First only positions chosen by content are compared: those whose four-word gram
has the smallest hash among twelve neighbours.  Equal passages choose equal
positions, and every passage of 50 words has such a position among its first
twelve, with 39 words behind it.  Where just two positions agree in these words,
they are a pair.  Where more do, some may agree in little else, so all windows of
50 words around them are sorted, and neighbours with equal windows are pairs.
Pairs are extended to the left and right on the whole texts.

The sort is spread over range partitions, also for one passage that occurs
everywhere.  Each window meets only its neighbours, never a whole group.

Words stand between white space and are compared exactly.  Defined results for
odd rows: null and short texts have no repeats, and an empty table has none;
document ids are whole numbers, rows with a null id are left out, and of rows with
equal ids that with the greatest text counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.near_duplicates import mix
from keelson.workspace import fresh_dir

LEAST = 50
GRAM, NEIGHBOURS = 4, 12
BEHIND = LEAST - NEIGHBOURS + 1
#: Words that a task works on at a time.
CHUNK = 100_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _sliding(x: np.ndarray, pick: np.ufunc, rest: int) -> np.ndarray:
    """pick over x[i : i + 12], with ``rest`` behind the end."""
    x = np.append(x, np.full(NEIGHBOURS, rest, np.uint64))
    for step in (1, 2, 4):  # after these, over 8 places
        x = pick(x, np.append(x[step:], np.full(step, rest, np.uint64)))
    return pick(x, np.append(x[4:], np.full(4, rest, np.uint64)))[:-NEIGHBOURS]


def _hashed(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """The number of words of every text, where it starts among all words, and a function that hashes words from start to end."""
    split = [(t or "").split() for t in texts]
    known = {w: xxhash.xxh3_64_intdigest(w) for w in {w for words in split for w in words}}
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    n = int(sizes.sum())
    hashes = np.fromiter((known[w] for words in split for w in words), np.uint64, n)
    sums = np.append(np.uint64(0), np.cumsum(hashes * _powers(_BASE, n), dtype=np.uint64))
    inverse = _powers(_INVERSE, n + 1)
    return sizes, np.cumsum(sizes) - sizes, lambda start, end: mix((sums[end] - sums[start]) * inverse[start])


def suffixes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chosen positions of all texts: text number, word position and hash of the words behind."""
    sizes, starts, between = _hashed(texts)
    at, owner = np.arange(sizes.sum()), np.repeat(np.arange(len(sizes)), sizes)
    place = at - starts[owner]
    grams = between(at, np.minimum(at + GRAM, len(at)))
    least = _sliding(grams, np.minimum, 2**64 - 1)
    most = _sliding(least[::-1], np.maximum, 0)[::-1]
    chosen = np.flatnonzero((most == grams) & (sizes[owner] - place >= BEHIND))
    return owner[chosen], place[chosen], between(chosen, chosen + BEHIND)


def windows(texts: list[str | None], places: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of LEAST words that have one of their text's ``places`` among their first twelve words: text number, first word and hash."""
    sizes, starts, between = _hashed(texts)
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in places])
    first = np.concatenate([np.array(p, np.int64) for p in places])[:, None] - np.arange(NEIGHBOURS)
    whole = (first >= 0) & (first + LEAST <= sizes[owner][:, None])
    at = np.unique((first + starts[owner][:, None])[whole])
    owner = np.searchsorted(starts + sizes, at, side="right")
    return owner, at - starts[owner], between(at, at + LEAST)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chosen positions of texts; of texts that come with places, the windows there."""

    def work() -> pa.RecordBatch:
        owner, place, hashed = windows(texts, places) if places else suffixes(texts)
        columns = [hashed.view(np.int64), np.array(docs, np.int64)[owner], place]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["words", "doc", "at"])

    docs, texts, places, size = [], [], [], 0
    for batch in batches:
        for i, (doc, text) in enumerate(zip(batch["doc"].to_pylist(), batch["text"])):
            docs.append(doc)
            texts.append(text.as_py())
            if "places" in batch.schema.names:
                places.append(batch["places"][i].as_py())
            size += len(texts[-1] or "") // 6
            if size >= CHUNK:
                yield work()
                docs, texts, places, size = [], [], [], 0
    if docs:
        yield work()


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between neighbours with equal words; and the part's first and last window (other is null)."""
    part, names, last = TaskContext.get().partitionId(), ["part", "words", "doc", "at", "other", "other_at"], None

    def edge(row: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (part, *row.tolist(), None, None)], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch[c].to_numpy() for c in ("words", "doc", "at")])
        if last is None:
            yield edge(rows[:, 0])
        else:
            rows = np.concatenate([last[:, None], rows], axis=1)
        last = rows[:, -1]
        same = np.flatnonzero(rows[0, 1:] == rows[0, :-1])
        a, b = rows[:, same], rows[:, same + 1]
        columns = [np.full(len(same), part), a[0], a[1], a[2], b[1], b[2]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
    if last is not None:
        yield edge(last)


def extended(a: list[str], b: list[str], places: list[int], shift: int) -> Iterator[tuple[int, int]]:
    """The maximal equal passages of LEAST words or more around ``places`` of ``a``, which stand ``shift`` words later in ``b``."""
    end = -1
    for place in places:
        if place < end:
            continue
        start, end = place, place
        while start > 0 and start + shift > 0 and a[start - 1] == b[start + shift - 1]:
            start -= 1
        while end < len(a) and end + shift < len(b) and a[end] == b[end + shift]:
            end += 1
        if end - start >= LEAST:
            yield start, end


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every passage that two texts share, once from either side.  Texts are taken out of a batch one by one."""
    last, words = None, []
    for batch in batches:
        out = []
        for i in range(batch.num_rows):
            doc, other, shift, at = (batch[c][i].as_py() for c in ("doc", "other", "shift", "at"))
            if other != last:  # rows of one text follow each other
                last, words = other, batch["other_text"][i].as_py().split()
            for start, end in extended(batch["text"][i].as_py().split(), words, at, shift):
                out += [(doc, start, end, other, start + shift), (other, start + shift, end + shift, doc, start)]
        columns = zip(*out) if out else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "start", "end", "other", "other_start"])


def _one_per_id(texts: DataFrame) -> DataFrame:
    """``texts`` with one row per ``doc``: of rows that share one, that with the greatest text.  Only those rows are moved."""
    repeated = texts.groupBy("doc").count().where("count > 1").select("doc")
    path = fresh_dir(texts.sparkSession, "repeated-ids")
    repeated.write.parquet(path)
    repeated = texts.sparkSession.read.schema("doc long").parquet(path)
    if repeated.isEmpty():
        return texts
    chosen = texts.join(repeated, "doc", "left_semi").groupBy("doc").agg(F.max("text").alias("text"))
    chosen.write.parquet(f"{path}-texts")
    return texts.join(repeated, "doc", "left_anti").unionAll(texts.sparkSession.read.schema(texts.schema).parquet(f"{path}-texts"))


def repeated_passages(documents: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of at least 50 words that occur elsewhere: ``doc``, its words ``start`` to ``end`` (from 0, end
    excluded), and the neighbour in the sorted order that holds the same, ``other``, from its word ``other_start``."""
    spark = documents.sparkSession
    texts = _one_per_id(documents.where(F.col(doc).isNotNull()).select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text")))
    path = fresh_dir(spark, "repeats")
    texts.mapInArrow(_rows, "words long, doc long, at long").write.parquet(f"{path}-positions")
    positions, place = spark.read.parquet(f"{path}-positions"), F.struct("doc", "at")
    agreeing = positions.groupBy("words").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("a"), F.max(place).alias("b")).where("n > 1")
    agreeing.write.parquet(f"{path}-agreeing")
    agreeing = spark.read.parquet(f"{path}-agreeing")
    twos = agreeing.where("n = 2").select("a.doc", "a.at", F.col("b.doc").alias("other"), F.col("b.at").alias("other_at"))
    many = positions.join(agreeing.where("n > 2").select("words"), "words").groupBy("doc").agg(F.collect_set("at").alias("places"))
    order = ["words", "doc", "at"]
    line = texts.join(many, "doc").mapInArrow(_rows, "words long, doc long, at long").repartitionByRange(*order).sortWithinPartitions(*order)
    line.mapInArrow(_neighbours, "part long, words long, doc long, at long, other long, other_at long").write.parquet(path)
    found = spark.read.parquet(path)

    # two rows per part: its last window may agree with the next part's first
    edges = found.where("other IS NULL").groupBy("part").agg(
        F.min_by(F.struct("words", "doc", "at"), F.struct("words", "doc", "at")).alias("first"), F.max_by(F.struct("words", "doc", "at"), F.struct("words", "doc", "at")).alias("last")
    )
    edges = edges.withColumn("next", F.lead("first").over(Window.orderBy("part"))).where("last.words = next.words")
    links = found.where("other IS NOT NULL").select("doc", "at", "other", "other_at").unionAll(
        edges.select("last.doc", "last.at", F.col("next.doc").alias("other"), F.col("next.at").alias("other_at"))
    ).unionAll(twos)
    # each pair of places once, whichever side it was found from
    here, there = F.struct("doc", "at"), F.struct(F.col("other").alias("doc"), F.col("other_at").alias("at"))
    pairs = links.select(F.least(here, there).alias("a"), F.greatest(here, there).alias("b")).where("a != b")
    runs = pairs.groupBy(F.col("a.doc").alias("doc"), F.col("b.doc").alias("other"), (F.col("b.at") - F.col("a.at")).alias("shift"))
    runs.agg(F.array_sort(F.collect_set("a.at")).alias("at")).write.parquet(f"{path}-runs")
    runs = spark.read.parquet(f"{path}-runs")
    needed = texts.join(runs.select(F.explode(F.array("doc", "other")).alias("doc")).distinct(), "doc", "left_semi").groupBy("doc").agg(F.max("text").alias("text"))
    both = runs.join(needed, "doc").join(needed.select(F.col("doc").alias("other"), F.col("text").alias("other_text")), "other")
    return both.mapInArrow(_passages, "doc long, start long, end long, other long, other_start long")
