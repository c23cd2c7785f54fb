"""Which tokens of two tokenizers stand for each other, by how many documents show it.

Both tokenizers cut a text, with one space before it, into byte ranges.  Where
tokens of both end at the same byte, a group ends; every token of A is linked to
every token of B in its group.  A pair of ids counts once for each document that
links it.  The pairs with the highest count of their A id are its best matches.

Neither tokenizer joins anything across a space after a visible character, so
texts are cut there, and a worker keeps the tokens and links of the segments it
has met.  Tasks write blocks of documents: their (pair, document) records, parted
by A id and sorted by A id, then B id, as zstd-compressed runs.  The counts of
runs are merged by a heap, a bounded number at a time, until each part has one
run.  All pairs of an A id lie side by side in it, which gives the highest count
in passing.  The totals then go to the runs of each part, where the records turn
them into sums per document; a block's documents add up their parts.

Defined results for odd rows: null and empty texts, and texts that one of the
tokenizers doesn't reproduce byte by byte, have no tokens, zero counts and an
empty text as digest; rows with equal ids, and null ids, are documents of their
own; an empty table gives no rows.  Columns besides the named ones are ignored.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from heapq import merge
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.token_files import totals
from keelson.workspace import fresh_dir

#: Records of a block; its last chunk of documents is never cut.
BLOCK = 1 << 21
#: Characters of text that are aligned at a time.
CHUNK = 1 << 20
#: Segments that a worker remembers before it forgets rare ones.
REMEMBERED = 250_000
#: New segments that are tokenized together.
TOGETHER = 500
#: Parts that the A ids are dealt into.
PARTS = 16
#: Runs that are merged, or given the totals, at a time.
RUNS = 16

#: A space after a visible character; a single space at the end stays with what is before it.
CUT = re.compile(r"(?<=\S)(?= (?!\Z))")

ABOUT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
STAGED = (
    "block long, part int, keys binary, holders binary, docs binary, links binary, about array<struct<"
    "doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>"
)


def byte_level_table() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def flattened(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and how many each list has."""
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int64, int(sizes.sum())), sizes


class Aligner:
    """Links between the tokens of tokenizer A (tokenizers library, byte-level) and B (sentencepiece)."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks fill the cores already
        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True  # their strings are plain text
        table = byte_level_table()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(table.get(c, 0) for c in name) for name in names]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("tokenizer B has pieces that span words")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = np.array([len(x) for x in self.a_bytes]), np.array([len(x) for x in self.b_bytes])
        self.n_b = len(pieces)
        # ids as text with what follows them: inside a group, at the end of its side, at the end of a segment
        self.a_text = np.array([f"{i}{mark}" for mark in ",|" for i in range(len(names))], object)
        self.b_text = np.array([f"{i}{mark}" for mark in ",;\n" for i in range(len(pieces))], object)
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.met = np.zeros(0, np.int64)  # chunks that had the segment
        self.numbers = np.zeros((0, 5), np.int64)  # tokens of A and B, groups, links, whether the bytes agree
        self.keys, self.links, self.ends = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def tidy(self) -> None:
        """Forget segments that only one chunk had."""
        kept = self.met > 1
        self.known = {s: i for i, s in enumerate([s for s, keep in zip(self.known, kept) if keep])}
        self.groups = [g for g, keep in zip(self.groups, kept) if keep]
        entries, n = np.repeat(kept, np.diff(self.ends)), np.diff(self.ends)[kept]
        self.keys, self.links, self.ends = self.keys[entries], self.links[entries], np.concatenate([[0], np.cumsum(n)])
        self.numbers, self.met = self.numbers[kept], np.zeros(len(n), np.int64)

    def encode_a(self, segments: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A's ids of all segments, and how many each has.  Segments of ``sizes`` bytes are sent together; the tokens' sizes tell where each ends."""
        groups = [segments[i : i + TOGETHER] for i in range(0, len(segments), TOGETHER)]
        flat, counts = [], []
        for i, encoded in enumerate(self.a.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)):
            ids, ends = np.array(encoded.ids, np.int64), np.cumsum(sizes[i * TOGETHER : (i + 1) * TOGETHER])
            reached = np.cumsum(self.a_sizes[ids])
            at = np.searchsorted(reached, ends)
            n = np.diff(at, prepend=-1)
            if not len(ids) or at[-1] != len(ids) - 1 or not np.array_equal(reached[at], ends):
                ids, n = self.encode_alone(groups[i])
            flat.append(ids)
            counts.append(n)
        return np.concatenate([*flat, np.zeros(0, np.int64)]), np.concatenate([*counts, np.zeros(0, np.int64)])

    def encode_alone(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flattened([x.ids for x in self.a.encode_batch_fast(segments, add_special_tokens=False)])

    def agreeing(self, raw: list[bytes], sizes: np.ndarray, *sides: tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]) -> np.ndarray:
        """Whether the tokens of each side (ids, how many each segment has, sizes and bytes of all tokens) give the segment's bytes."""
        agree = np.ones(len(raw), bool)
        for ids, n, token_sizes, _ in sides:
            agree &= totals(token_sizes[ids], n) == sizes
        own = np.frombuffer(b"".join(compress(raw, agree)), np.uint8)
        differs = np.zeros(len(own), bool)
        for ids, n, _, table in sides:
            differs |= np.frombuffer(b"".join([table[i] for i in ids[np.repeat(agree, n)].tolist()]), np.uint8) != own
        of = np.searchsorted(np.cumsum(sizes[agree]), np.flatnonzero(differs), side="right")
        agree[np.flatnonzero(agree)[of]] = False
        return agree

    def learn(self, segments: list[str]) -> None:
        closed = [s for s in segments if not s[-1].isspace()]  # only these can be followed by others
        opened = [s for s in segments if s[-1].isspace()]
        segments = closed + opened
        raw = [s.encode() for s in segments]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        x, n_a = map(np.concatenate, zip(self.encode_a(closed, sizes), self.encode_alone(opened)))
        y, n_b = flattened(self.b.encode([s[1:] for s in segments], num_threads=1))  # B adds the first space itself
        agree = self.agreeing(raw, sizes, (x, n_a, self.a_sizes, self.a_bytes), (y, n_b, self.b_sizes, self.b_bytes))
        fine = np.flatnonzero(agree)
        numbers, groups = np.zeros((len(segments), 5), np.int64), [""] * len(segments)
        numbers[:, 4] = agree
        n = np.zeros(len(segments), np.int64)
        if len(fine):
            numbers[fine, :4], texts, n[fine], keys, links = self.link(x[np.repeat(agree, n_a)], n_a[fine], y[np.repeat(agree, n_b)], n_b[fine])
            for i, text in zip(fine.tolist(), texts):
                groups[i] = text
            self.keys, self.links = np.concatenate([self.keys, keys]), np.concatenate([self.links, links])
        self.known.update(zip(segments, range(len(self.known), len(self.known) + len(segments))))
        self.groups += groups
        self.met = np.concatenate([self.met, np.zeros(len(segments), np.int64)])
        self.numbers = np.concatenate([self.numbers, numbers])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(n)])

    def link(self, x: np.ndarray, n_a: np.ndarray, y: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Groups and links of segments, from the ids of A and B and how many each segment has: tokens, groups and links of
        each, its groups as text, its entries; and the entries of all, pair and links.  A pair can have several entries."""
        end_x, end_y = np.cumsum(self.a_sizes[x]), np.cumsum(self.b_sizes[y])
        ends = np.intersect1d(end_x, end_y, assume_unique=True)  # every segment's end is among them
        last_x, last_y = np.searchsorted(end_x, ends), np.searchsorted(end_y, ends)  # last token of each group
        of_x, of_y = np.diff(last_x, prepend=-1), np.diff(last_y, prepend=-1)  # tokens of each group
        group_ends = np.searchsorted(ends, end_x[np.cumsum(n_a) - 1])  # last group of each segment
        n_groups = np.diff(group_ends, prepend=-1)

        mark_x, mark_y = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
        mark_x[last_x], mark_y[last_y] = 1, 1
        mark_y[np.cumsum(n_b) - 1] = 2
        text = np.empty(len(x) + len(y), object)
        text[np.arange(len(x)) + np.repeat(last_y + 1 - of_y, of_x)] = self.a_text[x + mark_x * len(self.a_sizes)]
        text[np.arange(len(y)) + np.repeat(last_x + 1, of_y)] = self.b_text[y + mark_y * self.n_b]
        texts = "".join(text.tolist()).split("\n")

        # all pairs of a group, side by side; where repeated ids make that long, different ids are paired instead
        pairs = of_x * of_y
        entries = pairs.copy()
        counted = {}
        for g in np.flatnonzero(pairs > 64).tolist():
            p, q = Counter(x[last_x[g] + 1 - of_x[g] : last_x[g] + 1].tolist()), Counter(y[last_y[g] + 1 - of_y[g] : last_y[g] + 1].tolist())
            counted[g] = [(i * self.n_b + j, m * n) for i, m in p.items() for j, n in q.items()]
            entries[g] = len(counted[g])
        begin = np.cumsum(entries) - entries
        within, group = np.arange(entries.sum()) - np.repeat(begin, entries), np.repeat(np.arange(len(ends)), entries)
        keys = x[(last_x + 1 - of_x)[group] + within // of_y[group] % of_x[group]] * self.n_b + y[(last_y + 1 - of_y)[group] + within % of_y[group]]
        links = np.ones(len(keys), np.int64)
        for g, found in counted.items():
            keys[begin[g] : begin[g] + len(found)], links[begin[g] : begin[g] + len(found)] = zip(*found)
        first = group_ends + 1 - n_groups
        return np.stack([n_a, n_b, n_groups, np.add.reduceat(pairs, first)], 1), texts, np.add.reduceat(entries, first), keys, links

    def segments(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all segments of the texts, and how many each text has."""
        split = [CUT.split(f" {t}") if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.tidy()
        if new := set(chain.from_iterable(split)).difference(self.known):
            self.learn(list(new))
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        self.met += np.bincount(at, minlength=len(self.met)) > 0
        return at, sizes


@lru_cache(1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One aligner per Python worker, so that tasks share the segments it has met."""
    return Aligner(definition, model)


def describe(known: Aligner, ids: list, texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
    """What is said about every document, and its records: document number, pair, links."""
    at, sizes = known.segments(texts)
    doc = np.repeat(np.arange(len(texts)), sizes)
    lost = np.bincount(doc[known.numbers[at, 4] == 0], minlength=len(texts)) > 0
    totals = np.zeros((len(texts), 4), np.int64)
    np.add.at(totals, doc, known.numbers[at, :4])
    totals[lost] = 0
    about, end = [], 0
    for row, size, numbers in zip(ids, sizes.tolist(), totals.tolist()):
        digest = ""
        if numbers[0]:
            digest = hashlib.sha256(";".join([known.groups[i] for i in at[end : end + size].tolist()]).encode()).hexdigest()
        about.append((row, *numbers, digest))
        end += size
    at, doc = at[~lost[doc]], doc[~lost[doc]]
    begin, n = known.ends[at], known.ends[at + 1] - known.ends[at]
    entry = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())
    return about, np.repeat(doc, n), known.keys[entry], known.links[entry]


def sorted_runs(docs: np.ndarray, keys: np.ndarray, links: np.ndarray, n_b: int) -> Iterator[tuple]:
    """The records of each part by pair and document: part, pairs, documents per pair, documents, links."""
    width, span = int(docs.max(initial=0)) + 1, int(keys.max(initial=0)) + 1
    record = (keys // n_b % PARTS * span + keys) * width + docs
    order = np.argsort(record)
    record, links = record[order], links[order]
    first = np.flatnonzero(np.diff(record, prepend=-1))
    record, links = record[first], np.add.reduceat(links, first) if len(first) else links
    pair, doc = record // width, (record % width).astype(np.int32)
    ends = np.searchsorted(pair, np.arange(PARTS + 1) * span)
    for part, (i, j) in enumerate(zip(ends, ends[1:])):
        pairs, holders = np.unique(pair[i:j] - part * span, return_counts=True)
        yield part, pairs, holders, doc[i:j], links[i:j]


def stage(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Blocks of documents from (doc, text) rows: a row with what is said about them, and one for the run of each part."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part_id, number = aligner(definition, model), TaskContext.get().partitionId(), 0
        about, held, size = [], [], 0
        longs = pa.int64()
        struct = pa.struct([pa.field(c, pa.string() if c == "groups_sha256" else longs) for c in ABOUT])
        schema = pa.schema([("block", longs), ("part", pa.int32()), *[(c, pa.binary()) for c in ("keys", "holders", "docs", "links")], ("about", pa.list_(struct))])

        def block() -> Iterator[pa.RecordBatch]:
            name = (part_id << 24) + number
            rows = [dict(zip(ABOUT, x)) for x in about]
            yield pa.RecordBatch.from_pylist([{"block": name, "part": -1, "about": rows}], schema)
            for part, *arrays in sorted_runs(*(np.concatenate(x) for x in zip(*held)), known.n_b):
                yield pa.RecordBatch.from_pylist([{"block": name, "part": part, **dict(zip(schema.names[2:6], (x.tobytes() for x in arrays)))}], schema)

        for ids, texts in chunks(batches):
            rows, docs, keys, links = describe(known, ids, texts)
            held.append((docs + len(about), keys, links))
            about += rows
            size += len(docs)
            if size >= BLOCK:
                yield from block()
                about, held, size, number = [], [], 0, number + 1
        if about:
            yield from block()

    return documents.mapInArrow(align, STAGED)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """(ids, texts) of a bounded number of characters at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc)
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= CHUNK:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def arrays(table: pa.Table, column: str, dtype: type = np.int64) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), dtype) for x in table[column]]


def merge_runs(table: pa.Table) -> pa.Table:
    """One run from several of the same part: every pair once, with all its documents counted."""
    runs = [zip(keys.tolist(), n.tolist()) for keys, n in zip(arrays(table, "keys"), arrays(table, "holders"))]
    merged = np.fromiter(merge(*runs), np.dtype([("key", np.int64), ("n", np.int64)]))
    first = np.flatnonzero(np.diff(merged["key"], prepend=-1))
    counts = np.add.reduceat(merged["n"], first) if len(first) else merged["n"]
    one = table.slice(0, 1)
    return pa.table({"block": one["block"], "part": one["part"], "keys": pa.array([merged["key"][first].tobytes()]), "holders": pa.array([counts.tobytes()])})


def pair_counts(runs: DataFrame, blocks: int) -> DataFrame:
    """One run per part with the documents of every pair, from the runs of all blocks."""
    while True:
        groups = -(-blocks // RUNS)
        runs = runs.groupBy("part", F.pmod(F.xxhash64("block", F.lit(blocks)), F.lit(groups))).applyInArrow(merge_runs, "block long, part int, keys binary, holders binary")
        if groups == 1:
            return runs
        blocks = groups


def align(documents: DataFrame, definition: str, model: bytes, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens, groups and links of every document, judged by the counts of all documents.

    ``definition`` is the JSON text of a byte-level tokenizer of the tokenizers
    library, ``model`` a sentencepiece model.  ``n_best`` counts links whose pair has
    the highest count of its A id, ``count_sum`` adds up the counts over all links.
    ``groups_sha256`` is the digest of the groups' ids (``a1,a2|b1;a3|b2,b3``).
    """
    spark, path = documents.sparkSession, fresh_dir(documents.sparkSession, "alignment")
    texts = documents.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    stage(texts, definition, model).write.option("compression", "zstd").parquet(path)
    staged = spark.read.schema(STAGED).parquet(path)
    about = staged.where("part < 0").select("block", "part", "about", F.lit(None).cast("binary").alias("best"), F.lit(None).cast("binary").alias("total"))
    runs = staged.where("part >= 0").drop("about")
    blocks = max(1, about.count())
    groups = -(-blocks // RUNS)
    totals = pair_counts(runs.select("block", "part", "keys", "holders"), blocks)
    n_b = aligner(definition, model).n_b

    def contribute(records: pa.Table, totals: pa.Table) -> pa.Table:
        """Per run, what its records add to each document."""
        keys, counts = arrays(totals, "keys")[0], arrays(totals, "holders")[0]
        first = np.flatnonzero(np.diff(keys // n_b, prepend=-1))
        highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(keys))) if len(keys) else counts
        best, total = [], []
        for own, holders, docs, links in zip(arrays(records, "keys"), arrays(records, "holders"), arrays(records, "docs", np.int32), arrays(records, "links")):
            at = np.repeat(np.searchsorted(keys, own), holders)
            size = int(docs.max()) + 1 if len(docs) else 0
            sums = np.zeros((2, size), np.int64)
            np.add.at(sums[0], docs, links * (counts[at] == highest[at]))
            np.add.at(sums[1], docs, links * counts[at])
            best.append(sums[0].tobytes())
            total.append(sums[1].tobytes())
        return pa.table({"block": records["block"], "part": records["part"], "best": pa.array(best, pa.binary()), "total": pa.array(total, pa.binary())})

    def finish(table: pa.Table) -> pa.Table:
        """Add up the parts of a block's documents."""
        rows = pa.concat_arrays([x.values for x in table["about"] if x.is_valid])
        sums = np.zeros((2, len(rows)), np.int64)
        parts = table.filter(table["best"].is_valid())
        for line, column in zip(sums, ("best", "total")):
            for found in arrays(parts, column):
                line[: len(found)] += found
        about = dict(zip(ABOUT, rows.flatten()))
        digest = about.pop("groups_sha256")
        return pa.table({**about, "n_best": sums[0], "count_sum": sums[1], "groups_sha256": digest})

    group = F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int")
    spread = totals.select("part", "keys", "holders", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    added = runs.withColumn("group", group).groupBy("part", "group").cogroup(spread.groupBy("part", "group")).applyInArrow(contribute, "block long, part int, best binary, total binary")
    sums = added.select("block", "part", F.lit(None).cast(about.schema["about"].dataType).alias("about"), "best", "total")
    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return about.unionAll(sums).groupBy("block").applyInArrow(finish, columns)
