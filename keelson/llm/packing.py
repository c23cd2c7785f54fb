"""Packing documents into sequences of a fixed number of tokens, with as few sequences as possible.

Documents are tokenized once; only those longer than a sequence are cut.  How
pieces combine depends on their lengths alone, so the plan is made from the
number of pieces of each length, a table no longer than a sequence.  Starting
with the longest length, an index of single lengths and of the sums of two (with
one more length: three) finds what fills the gap exactly.  A combination is used
as often as its lengths are available.  Where nothing fills a gap exactly, the
pieces are left for the end and go where they leave the least space.

The plan says which run of pieces of a length goes to which sequences.  Pieces
are numbered within their length by tasks on their own and by the number of
pieces in the tasks before, so no task handles all pieces of a common length.

Defined results for odd rows: a null text counts as empty and has just the end
id; rows with equal ids, and null ids, are packed one by one; an empty table
gives no pieces.  Columns besides the named ones are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.token_files import word_tokenizer
from keelson.workspace import fresh_dir

#: Characters of text that are tokenized at a time.
CHUNK = 1 << 20
#: Bits of a piece's number within its length.
NUMBER_BITS = 44

PIECE_COLUMNS = "doc long, piece int, start long, length long, ids_crc32 long, part int, number long"


class Lengths:
    """How many pieces of each length are left, with an index of the sums of two."""

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.left = np.zeros_like(counts)
        self.pairs = np.zeros(len(counts), np.int64)  # pairs of available pieces by their total length
        for length in np.flatnonzero(counts):
            self.change(int(length), int(counts[length]))

    def change(self, length: int, n: int) -> None:
        """Add ``n`` pieces of ``length``, or take them away if it is negative."""
        before, after = int(self.left[length]), int(self.left[length]) + n
        self.left[length] = after
        if (before > 0) != (after > 0):
            partners = self.left[1 : self.capacity + 1 - length] > 0
            if len(partners) >= length:
                partners[length - 1] = False
            self.pairs[length + 1 :] += partners if after else -partners.astype(np.int64)
        if 2 * length <= self.capacity and (before > 1) != (after > 1):
            self.pairs[2 * length] += 1 if after > 1 else -1

    def pair(self, total: int) -> list[int] | None:
        """Two available pieces of ``total`` together, as unequal as possible."""
        if total < 2 or not self.pairs[total]:
            return None
        longer = np.arange((total + 1) // 2, total)
        fits = (self.left[longer] > 0) & (self.left[total - longer] > (longer * 2 == total))
        a = int(longer[np.flatnonzero(fits)[-1]])
        return [a, total - a]

    def exact(self, gap: int) -> list[int] | None:
        """One, two or three available pieces that fill ``gap``, long ones first."""
        if self.left[gap] > 0:
            return [gap]
        if found := self.pair(gap):
            return found
        longest = np.arange((gap + 2) // 3, gap - 1)
        for a in longest[(self.left[longest] > 0) & (self.pairs[gap - longest] > 0)][::-1]:
            self.change(int(a), -1)
            rest = self.pair(gap - int(a))
            self.change(int(a), 1)
            if rest:
                return [int(a), *rest]
        return None


@dataclass
class Plan:
    """Runs of equally long pieces and where they go.

    ``times`` pieces of a run go into each of its sequences, one behind the other from ``offset``.
    """

    sequences: int = 0
    runs: list[tuple[int, int, int, int, int]] = field(default_factory=list)  # length, first number, times, first sequence, offset
    used: Counter = field(default_factory=Counter)

    def add(self, pieces: Counter, sequences: int) -> None:
        """Fill new sequences with ``pieces`` each."""
        offset = 0
        for length, times in pieces.items():
            self.runs.append((length, self.used[length], times, self.sequences, offset))
            self.used[length] += times * sequences
            offset += length * times
        self.sequences += sequences

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given by length and number within the length."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 5)
        at = np.searchsorted((runs[:, 0] << NUMBER_BITS) + runs[:, 1], (lengths << NUMBER_BITS) + numbers, "right") - 1
        _, first, times, sequence, offset = runs[at].T
        return sequence + (numbers - first) // times, offset + (numbers - first) % times * lengths


def plan(counts: np.ndarray) -> Plan:
    """Pack ``counts[length]`` pieces of each length into sequences of up to ``len(counts) - 1`` tokens.

    Where most pieces are longer than half a sequence, exact combinations can use up
    short pieces that others need; best fit alone is taken if it needs fewer sequences.
    """
    plain = Plan()
    best_fit(counts, plain)
    return min(exact_complements(counts), plain, key=lambda p: p.sequences)


def exact_complements(counts: np.ndarray) -> Plan:
    """Fill sequences exactly as long as combinations can be found; the rest by best fit."""
    lengths, out = Lengths(counts), Plan()
    for longest in range(lengths.capacity, 0, -1):
        while lengths.left[longest]:
            pieces, gap = Counter([longest]), lengths.capacity - longest
            lengths.change(longest, -1)
            while gap:
                found = lengths.exact(gap)
                if not found:  # too wide for three pieces: put in the longest that fits
                    fitting = np.flatnonzero(lengths.left[: gap + 1])
                    found = [int(fitting[-1])] if len(fitting) else []
                for length in found:
                    lengths.change(length, -1)
                pieces.update(found)
                gap -= sum(found)
                if not found:
                    break
            more = 0 if gap else min(int(lengths.left[length]) // times for length, times in pieces.items())
            for length, times in pieces.items():
                lengths.change(length, times if gap else -times * more)
            if gap:
                break
            out.add(pieces, 1 + more)
    best_fit(lengths.left, out)
    return out


def best_fit(left: np.ndarray, out: Plan) -> None:
    """Add sequences for the pieces in ``left``: each goes where it leaves the least space, long ones first."""
    space: dict[int, list[tuple[Counter, int]]] = {}  # open sequences by the space in them: their pieces, their number
    for length in map(int, np.flatnonzero(left)[::-1]):
        n = int(left[length])
        while n:
            room = min((gap for gap in space if gap >= length), default=None)
            if room is None:
                gap, pieces, number = len(left) - 1, Counter(), n  # new sequences, as many as could be needed
            else:
                gap, (pieces, number) = room, space[room].pop()
            times = min(gap // length, n)
            filled = min(number, n // times)
            if room is not None:
                if number > filled:
                    space[room].append((pieces, number - filled))
                if not space[room]:
                    del space[room]
            space.setdefault(gap - times * length, []).append((pieces + Counter({length: times}), filled))
            n -= times * filled
    for groups in space.values():
        for pieces, number in groups:
            out.add(pieces, number)


def cut_documents(documents: DataFrame, definition: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """Tokenize (doc, text) rows and cut documents of more than ``capacity`` tokens.

    ``number`` counts the pieces of the same length in the same task, ``part``.
    """
    columns = PIECE_COLUMNS + ", ids array<int>" * with_ids
    names = [c.split()[0] for c in columns.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, seen = word_tokenizer(definition), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)

        def pieces(docs: list, texts: list) -> pa.RecordBatch:
            ids, sizes = tokenizer.encode(texts, end_id)
            ids, parts = ids.astype("<u4"), -(-sizes // capacity)
            piece = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            start = piece * capacity
            length = np.minimum(np.repeat(sizes, parts) - start, capacity)
            ends = np.cumsum(length)
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=capacity + 1)
            number = np.empty(len(length), np.int64)
            number[order] = seen[length[order]] + np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
            seen[:] += counts
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends - length, ends)]
            doc = pa.array(docs, pa.int64()).take(pa.array(np.repeat(np.arange(len(docs)), parts)))
            out = [doc, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64()), pa.array(np.full(len(piece), part, np.int32)), pa.array(number)]
            if with_ids:
                out.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32))))
            return pa.RecordBatch.from_arrays(out, names)

        for batch in batches:
            docs, texts, size = [], [], 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= CHUNK:
                    yield pieces(docs, texts)
                    docs, texts, size = [], [], 0
            if docs:
                yield pieces(docs, texts)

    return documents.mapInArrow(cut, columns)


def pack(documents: DataFrame, definition: str, capacity: int = 4096, end_id: int = 1, doc: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """Where every piece of every document goes.

    Returns doc_id, piece (from 0), start (the document's tokens before it),
    length, ids_crc32 (of its little-endian 32-bit ids), sequence_id and offset
    in the sequence, and, if asked for, the ``ids``.  ``definition`` is the JSON
    text of a tokenizer of the tokenizers library whose pieces don't span white space.
    """
    spark, path = documents.sparkSession, fresh_dir(documents.sparkSession, "pieces")
    texts = documents.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    staged = cut_documents(texts, definition, capacity, end_id, with_ids)
    staged.write.parquet(path)
    pieces = spark.read.schema(staged.schema).parquet(path)

    per_part = pieces.groupBy("length", "part").agg(F.count("number").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_part.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        counts[length] = n
    planned = plan(counts)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "part"]).withColumn("number", F.col("number") + F.col("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = planned.place(batch["length"].to_numpy(), batch["number"].to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:-1], "sequence_id", "offset"])

    kept = [F.col("doc").alias("doc_id"), "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    rows = numbered.select(*kept, "number")
    out = rows.drop("number").schema.add("sequence_id", "long").add("offset", "long")
    return rows.mapInArrow(place, out)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves, from :func:`pack` with ids: sequence_id, ids, and the documents and offsets of the pieces in order."""
    placed = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))  # bounded by the tokens of a sequence
    return pieces.groupBy("sequence_id").agg(placed.alias("p")).select(
        "sequence_id", F.flatten("p.ids").alias("ids"), F.col("p.doc_id").alias("doc_ids"), F.col("p.offset").alias("offsets")
    )
