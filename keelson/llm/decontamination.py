"""Find and remove benchmark passages in training documents.

Every benchmark item is cut into windows of ``n`` consecutive words (a shorter
item is one window).  A window of 10 words that occurs in a document covers
exactly one of the document's 5-word blocks at positions 0, 6, 12, ... .  So
the 5-word pieces of all windows are broadcast as a hash table, only those
blocks of the documents probe it, and each hit is verified on the whole window.
This finds every occurrence once, with a sixth of the lookups.  A benchmark
with more pieces than fit one broadcast is probed in blocks, so the result is
the same at every size.

Words are runs of letters, digits and non-ASCII characters; only A-Z are
lower-cased.  Defined results for odd rows: a null text has no words and is
clean; null or empty items match nothing; documents that share an id (null
included) are judged together; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Pieces in one broadcast: with windows of ten words, well below 200 MB.
BLOCK = 500_000
#: Words of a document that are probed together.  Each probe carries them, so a long text is cut into parts.
PART = 1000


def words(text: Column) -> Column:
    """The words of a text in their own spelling; none for null."""
    return F.coalesce(F.array_remove(F.split(text, NOT_WORD, -1), ""), F.array().cast("array<string>"))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def piece(n: Column) -> Column:
    """Length of the pieces looked up for windows of ``n`` words; blocks start every n - piece + 1 words."""
    return F.floor((n + 1) / 2).cast("int")


def piece_key(found: Column | str, start: Column, n: Column) -> Column:
    """Hash of a piece that agrees whenever its words agree after lower_ascii."""
    return F.xxhash64(F.lower(F.array_join(F.slice(found, start, piece(n)), " ")))


def benchmark_pieces(benchmark: DataFrame, item: str, text: str, n: int) -> DataFrame:
    """Pieces of the distinct windows: hash ``key``, their ``place`` in the ``window`` (from 0) of ``size`` words, and the ``items`` that hold it."""
    w = benchmark.select(F.col(item).alias("item"), words(lower_ascii(F.col(text))).alias("w")).where(F.size("w") > 0)
    w = w.withColumn("size", F.least(F.lit(n), F.size("w")))
    starts = w.select("item", "w", "size", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("size") + 1)).alias("at"))
    windows = starts.groupBy("size", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ").alias("window")).agg(F.collect_set("item").alias("items"))
    places = F.explode(F.sequence(F.lit(0), F.col("size") - piece(F.col("size"))))
    return windows.select("*", places.alias("place")).withColumn("key", piece_key(F.split("window", " "), F.col("place") + 1, F.col("size")))


def window_hits(documents: DataFrame, pieces: DataFrame, doc: str, text: str, n: int) -> DataFrame:
    """Every occurrence of a benchmark window (doc, first word ``start`` from 1, ``end`` after the last, ``items``),
    and for every document rows in which these are null; all rows have its ``n_words``."""
    sizes = [r[0] for r in pieces.select("size").distinct().collect()] or [n]  # n values at most
    blocks = max(1, -(-pieces.count() // BLOCK))
    whole = documents.select(F.col(doc).alias("doc"), words(F.col(text)).alias("w"))
    # a part has the words of every window that starts in it
    parts = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("w") - 1, F.lit(0)), F.lit(PART)),
        lambda at: F.struct(at.alias("before"), F.slice("w", at + 1, PART + n - 1).alias("w")),
    )
    spread = whole.select("doc", F.size("w").cast("long").alias("n_words"), F.explode(parts).alias("part"))
    spread = spread.select("doc", "n_words", "part.*", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("n"))
    n_words, size = F.size("w"), F.col("n")
    step = size - piece(size) + 1
    last = F.floor((n_words - piece(size)) / step).cast("int")
    keys = F.transform(F.sequence(F.lit(0), last), lambda i: piece_key("w", i * step + 1, size))
    keys = F.when(n_words >= size, F.concat(F.array(F.lit(None).cast("long")), keys)).otherwise(F.array(F.lit(None).cast("long")))
    probes = spread.select("doc", "n_words", "before", "w", "n", F.posexplode(keys).alias("block", "key"))

    start = (F.col("block") - 1) * step + 1 - F.col("place")
    same = lower_ascii(F.array_join(F.slice("w", F.greatest(start, F.lit(1)), size), " ")) == F.col("window")
    # coalesce keeps the comparison of texts out of the join's keys, so that it runs for equal hashes only
    verified = F.coalesce((size == F.col("size")) & (start >= 1) & same, F.lit(False))

    def block(k: int) -> DataFrame:
        part = F.broadcast(pieces if blocks == 1 else pieces.where(F.pmod("key", F.lit(blocks)) == k))
        found = probes.join(part, "key", "left").where(F.col("key").isNull() | verified)
        first = F.col("before") + start
        return found.select("doc", "n_words", first.alias("start"), (first + size).alias("end"), "items")

    return reduce(DataFrame.unionAll, map(block, range(blocks)))


def contamination(
    documents: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", n: int = 10
) -> DataFrame:
    """One row per document id: ``doc``, ``n_words``, ``n_hit`` words inside benchmark windows, the ``items`` found
    and ``spans``, the merged runs of hit words as (first word from 1, word after the last)."""
    pieces = benchmark_pieces(benchmark, item, item_text, n)
    per_doc = window_hits(documents, pieces, doc, text, n).groupBy("doc").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set(F.when(F.col("start").isNotNull(), F.struct("start", "end")))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )

    def extend(spans: Column, hit: Column) -> Column:
        last = F.element_at(spans, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], hit["end"]).alias("end"))
        return F.when(hit["start"] <= last["end"], F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(longer))).otherwise(F.concat(spans, F.array(hit)))

    spans = F.aggregate(F.slice("hits", 2, F.size("hits")), F.slice("hits", 1, 1), extend)
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return per_doc.select("doc", "n_words", "items", spans.alias("spans")).withColumn("n_hit", length)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, doc: str = "doc_id", **options) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    found = contamination(documents, benchmark, doc=doc, **options).where("n_hit > 0").select(F.col("doc").alias("_contaminated"))
    return documents.join(found, F.col(doc).eqNullSafe(F.col("_contaminated")), "left_anti")
