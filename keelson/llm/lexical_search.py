"""Ranked lexical search: the best documents for every item, without an index of the documents.

The terms of all items go into one Aho-Corasick automaton, each between two
spaces, so that it finds whole terms only.  Every document is scanned once: the
automaton's hits are its term frequencies.  They are staged together with the
document's length, and corpus statistics come from the staged rows.  A second
pass leads each term to the items that hold it, adds up the scores and keeps
the best documents per item and task; Spark ranks what is left.

A term is a run of ASCII letters and digits and of all characters beyond ASCII;
only A-Z are lower-cased.  Items are taken in blocks of bounded size, and each
block scans all documents, so any number of items is served.

Defined results for odd rows: a null or empty text has no terms; a document
without an id can't be named and is left out of everything; rows with equal
document ids are ranked one by one; rows with equal item ids are one item with
the terms of all of them; items without terms, and tables without rows, have no
results.  Columns besides the named ones are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.workspace import fresh_dir

#: Bytes of item text that are searched in one scan of the documents.
BLOCK_BYTES = 4 << 20
#: Scores that a task holds at a time (documents times items).
CELLS = 4 << 20

#: Bytes of a text as the search reads them: A-Z in lower case, separators as spaces.
PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

COUNTED = "doc long, n long, terms array<int>, tfs array<long>"
SCORED = "item int, doc long, score long"


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, repeats included."""
    return text.translate(PLAIN).split()


def count_terms(texts: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Per row of ``texts`` (doc, text as bytes) that has terms: their number, and the frequencies of those in ``vocabulary``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for i, term in enumerate(vocabulary):
            automaton.add_word(f" {term.decode('latin-1')} ", i)
        automaton.make_automaton()
        ints, longs = pa.int32(), pa.int64()
        for batch in batches:
            docs, sizes, found = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                plain = (text.as_py() or b"").translate(PLAIN)
                if size := len(plain.split()):
                    docs.append(doc)
                    sizes.append(size)
                    found.append(Counter(map(itemgetter(1), automaton.iter(f" {plain.decode('latin-1')} "))))
            columns = [pa.array(docs, longs), pa.array(sizes, longs), pa.array(map(list, found), pa.list_(ints)), pa.array([list(x.values()) for x in found], pa.list_(longs))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "terms", "tfs"])

    return texts.mapInArrow(scan, COUNTED)


def best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of every item, equal ones by ascending document."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    first = np.flatnonzero(np.diff(item, prepend=-1))
    rank = np.arange(len(item)) - np.repeat(first, np.diff(first, append=len(item)))
    return item[rank < k], doc[rank < k], score[rank < k]


def score_documents(counted: DataFrame, weights: np.ndarray, holders: list[np.ndarray], n_items: int, documents: int, length: int, k: int) -> DataFrame:
    """The best ``k`` documents of every item in each task.

    ``weights`` has the weight of every term, ``holders`` the items that hold it.
    ``documents`` and ``length`` are the numbers of documents and of all their terms.
    """
    held = np.array([len(x) for x in holders], np.int64)
    begin, flat = np.cumsum(held) - held, np.concatenate(holders)
    step = max(1, CELLS // n_items)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                doc, n = (part.column(c).to_numpy() for c in (0, 1))
                term, tf = (part.column(c).flatten().to_numpy() for c in (2, 3))
                row = np.repeat(np.arange(len(doc)), part.column(2).value_lengths().to_numpy())
                m = 100 - 50 + (50 * n * documents) // length
                gain = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * m[row]))
                # one entry for every item that holds the term
                times = held[term]
                entry = np.repeat(begin[term] - (np.cumsum(times) - times), times) + np.arange(times.sum())
                cell = flat[entry] * len(doc) + np.repeat(row, times)
                # sums of whole numbers below 2**53 are exact in doubles
                scores = np.bincount(cell, np.repeat(gain, times), n_items * len(doc)).astype(np.int64).reshape(n_items, -1)
                least = np.partition(scores, -k, 1)[:, -k] if len(doc) > k else np.zeros(n_items, np.int64)
                item, column = np.nonzero(scores >= np.maximum(least, 1)[:, None])
                new = item, doc[column], scores[item, column]
                top = best(*(np.concatenate(x) for x in zip(top, new)), k)
        yield pa.RecordBatch.from_arrays([pa.array(top[0], pa.int32()), pa.array(top[1]), pa.array(top[2])], ["item", "doc", "score"])

    return counted.mapInArrow(score, SCORED)


def search_block(texts: DataFrame, items: dict[object, set[bytes]], item_type: str, k: int) -> DataFrame:
    """:func:`search` for items that fit into memory, given by their terms."""
    spark = texts.sparkSession
    vocabulary = sorted(set().union(*items.values()))
    number = {term: i for i, term in enumerate(vocabulary)}
    holders: list[list[int]] = [[] for _ in vocabulary]
    for i, held in enumerate(items.values()):
        for term in held:
            holders[number[term]].append(i)

    path = fresh_dir(spark, "term-counts")
    count_terms(texts, vocabulary).write.parquet(path)
    counted = spark.read.schema(COUNTED).parquet(path)
    documents, length = counted.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row per term of the block
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency.get(i, 0) + 1))) for i in range(len(vocabulary))]

    found = score_documents(counted, np.array(weights, np.int64), [np.array(x, np.int64) for x in holders], len(items), documents, max(length, 1), k)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(items)), f"item int, item_id {item_type}")  # as many rows as the block has items
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", F.col("doc").alias("doc_id"), "score")


def search(documents: DataFrame, items: DataFrame, k: int = 50, doc: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for every item: item_id, rank (from 1), doc_id, score.

    A term weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``, with N documents
    that have terms and df of them holding this one.  A document with n terms of
    all L has ``m = 50 + 50 n N div L``; its score adds ``w * (10^9 tf div
    (1000 tf + 20 m))`` over the item's terms.  Documents with score 0 are left out.
    """
    texts = documents.where(F.col(doc).isNotNull()).select(F.col(doc).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    queries = items.select(F.col(item).alias("item"), F.coalesce(F.col(item_text).cast("binary"), F.lit(b"")).alias("text"))
    item_type = queries.schema["item"].dataType.simpleString()
    blocks = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = []
    for block in range(blocks):
        held: dict[object, set[bytes]] = {}
        for row in queries.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toLocalIterator():
            if words := terms(bytes(row["text"])):
                held.setdefault(row["item"], set()).update(words)
        if held:
            found.append(search_block(texts, held, item_type, k))
    if not found:
        return documents.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, found)
