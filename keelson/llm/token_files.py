"""Token-id files: documents as Huffman-coded token ids, in document order.

A token file is a folder with two Parquet tables (and the staged ids).  ``codebook`` has the code
length of every token id that occurs.  ``blocks`` has independent blocks of
whole documents: their ids and token counts, the packed bits, and the bit
offset of every 256th token.  ``part`` and ``start`` place a block: parts
follow each other in order of document id, ``start`` counts the tokens before
the block in its part.  Any block can be read alone.

Texts are sorted, tokenized once and staged as plain ids; their counts over
all documents give the code, and the staged blocks are then packed.  A
tokenizer that splits at white space gives each word the same ids everywhere,
so a worker keeps the ids of words it has met and sends only new words to the
tokenizers library.

Defined results for odd rows: a null text counts as empty and has just the end
id; null document ids come first; rows with equal ids stay side by side; an
empty table gives files without blocks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.huffman import Codec, code_lengths

#: Tokens after which a block is closed; its last document is never cut.
BLOCK = 1 << 19
#: Characters of text that are tokenized at a time.
CHUNK = 1 << 20
#: Words whose ids a worker remembers before it forgets rare ones.
REMEMBERED = 400_000
#: New words that are tokenized together.
TOGETHER = 500
#: Stands between new words that are tokenized together.
SEPARATOR = "\x00"
#: Marks that can close a word.
MARKS = ".,;:!?*#$%&"
#: Closing marks behind a letter of ASCII or Latin-1.
CLOSING_MARKS = rf"([a-zA-Z\x{{C0}}-\x{{D6}}\x{{D8}}-\x{{F6}}\x{{F8}}-\x{{FF}}])([{MARKS}]+)$"

BLOCK_COLUMNS = "part int, start long, n_tokens long, doc_ids array<long>, counts array<int>, offsets array<long>, bits binary"
DOCUMENT_COLUMNS = "doc_id long, part int, start_in_part long, n_tokens long, ids_crc32 long"


def gathered(flat: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``flat`` holds slices of these sizes: those with the numbers ``at``, one after the other."""
    n = sizes[at]
    return flat[np.repeat((np.cumsum(sizes) - sizes)[at] - np.cumsum(n) + n, n) + np.arange(n.sum())]


def totals(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sums of consecutive groups of these sizes."""
    return np.diff(np.append(0, np.cumsum(values))[np.cumsum(sizes)], prepend=0)


class WordTokenizer:
    """Token ids of texts by a tokenizer whose pieces never span white space."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks fill the cores already; each thread more keeps memory
        self.tokenizer = Tokenizer.from_str(definition)
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.separator = ids(SEPARATOR)
        # where case and closing marks don't change a word's ids, fewer different words are left
        self.ignores_case = ids("Ab") == ids("ab")
        runs = [x + y for x in MARKS for y in ["", *MARKS]]
        self.parts_marks = all(ids(word + run) == ids(word) + ids(run) for word in ("ab", "\u00e9") for run in runs)
        self.words = pa.array([], pa.large_string())
        self.flat, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self.met = np.zeros(0, np.int32)  # chunks that had the word

    def forget_rare(self) -> None:
        """Forget words that only one chunk had."""
        kept = self.met > 1
        self.words = self.words.filter(pa.array(kept))
        self.flat, self.sizes = self.flat[np.repeat(kept, self.sizes)], self.sizes[kept]
        self.met = np.zeros(len(self.sizes), np.int32)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has.  Words are sent together, which costs the library much less."""
        groups = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
        joined = self.tokenizer.encode_batch_fast([f" {SEPARATOR} ".join(g) for g in groups], add_special_tokens=False)
        flat, sizes = [], []
        for group, encoded in zip(groups, joined):
            ids = np.array(encoded.ids, np.int32)
            cuts = np.flatnonzero(ids == self.separator[0])
            if len(self.separator) == 1 and len(cuts) == len(group) - 1 and not any(SEPARATOR in w for w in group):
                flat.append(np.delete(ids, cuts))
                sizes.append(np.diff(cuts, prepend=-1, append=len(ids)) - 1)
            else:
                alone = [x.ids for x in self.tokenizer.encode_batch_fast(group, add_special_tokens=False)]
                flat.append(np.array([i for ids in alone for i in ids], np.int32))
                sizes.append(np.array([len(ids) for ids in alone]))
        return np.concatenate(flat), np.concatenate(sizes)

    def learn(self, words: pa.Array) -> None:
        flat, sizes = self.encode_words(words.to_pylist())
        self.words = pa.concat_arrays([self.words, words])
        self.sizes, self.flat = np.concatenate([self.sizes, sizes]), np.concatenate([self.flat, flat])
        self.met = np.concatenate([self.met, np.zeros(len(words), np.int32)])

    def find(self, words: pa.Array) -> np.ndarray:
        """The numbers of different words; new ones are learned."""
        if len(self.words) > REMEMBERED:
            self.forget_rare()
        at = pc.index_in(words, self.words)
        if at.null_count:
            new = words.filter(at.is_null())
            first = len(self.words)
            self.learn(new)
            at = pc.replace_with_mask(at, at.is_null(), pa.array(np.arange(first, len(self.words), dtype=np.int32)))
        self.met[at.to_numpy()] += 1
        return at.to_numpy()

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids with ``end_id`` after each text, and the number of ids per text."""
        whole = pa.array([t or "" for t in texts], pa.large_string())
        if self.ignores_case:  # marks of special tokens must stay as they are
            whole = pc.if_else(pc.match_substring(whole, "<|"), whole, pc.ascii_lower(whole))
        split = pc.ascii_split_whitespace(whole)
        words = split.flatten().dictionary_encode()  # each different word is looked up once
        different = words.dictionary
        if self.parts_marks:
            parted = pc.replace_substring_regex(different, CLOSING_MARKS, r"\1 \2")
            different = pc.if_else(pc.match_substring(different, "<|"), different, parted)
        parts = pc.ascii_split_whitespace(different)
        found = parts.flatten().dictionary_encode()
        at, n_parts = self.find(found.dictionary)[found.indices.to_numpy()], parts.value_lengths().to_numpy()
        flat, sizes = gathered(self.flat, self.sizes, at), totals(self.sizes[at], n_parts)
        codes = words.indices.to_numpy()
        ids, counts = gathered(flat, sizes, codes), totals(sizes[codes], split.value_lengths().to_numpy())
        return np.insert(ids, np.cumsum(counts), end_id), counts + 1


@lru_cache(1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that tasks share the words it has met."""
    return WordTokenizer(definition)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """(ids, texts) of a bounded number of characters at a time."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc)
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= CHUNK:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def write_token_files(documents: DataFrame, path: str, definition: str, doc: str = "doc_id", text: str = "text", end_id: int = 2) -> None:
    """Tokenize ``documents`` and write them below ``path`` in ascending order of ``doc``.

    ``definition`` is the JSON text of a tokenizer of the tokenizers library.
    """
    spark = documents.sparkSession

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start, held = word_tokenizer(definition), TaskContext.get().partitionId(), 0, []

        def block() -> pa.RecordBatch:
            ids = np.concatenate([x[1] for x in held])
            docs, counts = [d for x in held for d in x[0]], np.concatenate([x[2] for x in held])
            seen = np.bincount(ids)
            tokens = np.flatnonzero(seen)
            width = np.uint16 if len(seen) <= 1 << 16 else np.uint32
            row = [part, start, len(ids), docs, counts, ids.astype(width).tobytes(), tokens, seen[tokens]]
            return pa.RecordBatch.from_pylist([dict(zip(names, row))], schema)

        for docs, chunk in _chunks(batches):
            held.append((docs, *tokenizer.encode(chunk, end_id)))
            if (size := sum(len(x[1]) for x in held)) >= BLOCK:
                yield block()
                start, held = start + size, []
                pa.default_memory_pool().release_unused()  # workers live on, and so would what freed batches took
        if held:
            yield block()
        held.clear()
        pa.default_memory_pool().release_unused()

    longs, place = pa.list_(pa.int64()), [("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64())]
    schema = pa.schema([*place, ("doc_ids", longs), ("counts", pa.list_(pa.int32())), ("ids", pa.binary()), ("tokens", longs), ("seen", longs)])
    names = schema.names
    staged = f"{path}/staged"
    texts = documents.select(F.col(doc).cast("long").alias("doc_id"), F.col(text).alias("text"))
    columns = "part int, start long, n_tokens long, doc_ids array<long>, counts array<int>, ids binary, tokens array<long>, seen array<long>"
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(tokenize, columns).write.option("compression", "zstd").parquet(staged)

    blocks = spark.read.schema(columns).parquet(staged)
    seen = blocks.select(F.explode(F.arrays_zip("tokens", "seen")).alias("x")).groupBy("x.tokens").agg(F.sum("x.seen").alias("n"))
    counted = seen.toPandas()  # at most one row per id of the vocabulary
    counts = np.zeros(int(counted.tokens.max()) + 1 if len(counted) else 1, np.int64)
    counts[counted.tokens] = counted.n
    lengths = code_lengths(counts)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist())), "token long, length long").write.parquet(f"{path}/codebook")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(lengths)
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                raw = row["ids"][0].as_py()
                bits, offsets = codec.encode(np.frombuffer(raw, f"<u{len(raw) // row['n_tokens'][0].as_py()}"))
                kept = [row[c] for c in ("part", "start", "n_tokens", "doc_ids", "counts")]
                yield pa.RecordBatch.from_arrays([*kept, pa.array([offsets], longs), pa.array([bits])], [c.split()[0] for c in BLOCK_COLUMNS.split(", ")])

    packed = blocks.drop("tokens", "seen").mapInArrow(pack, BLOCK_COLUMNS)
    packed.write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_codebook(spark: SparkSession, path: str) -> np.ndarray:
    book = spark.read.parquet(f"{path}/codebook").toPandas()  # at most one row per id of the vocabulary
    lengths = np.zeros(int(book.token.max()) + 1 if len(book) else 1, np.int64)
    lengths[book.token] = book.length
    return lengths


def read_documents(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``,
    ``ids_crc32`` of its ids as little-endian 32-bit integers, and, unless switched off, the ``ids``."""
    lengths = read_codebook(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(lengths)
        for batch in batches:
            for b in batch.to_pylist():
                ids = codec.decode(b["bits"], b["offsets"], b["n_tokens"]).astype("<u4")
                counts = np.array(b["counts"], np.int64)
                ends = np.cumsum(counts)
                slices = [ids[e - n : e] for n, e in zip(counts, ends)]
                out = [
                    pa.array(b["doc_ids"], pa.int64()), pa.array(np.full(len(counts), b["part"], np.int32)), pa.array(b["start"] + ends - counts),
                    pa.array(counts), pa.array([zlib.crc32(x) for x in slices], pa.int64()),
                ]
                if with_ids:
                    out.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(out, [*(c.split()[0] for c in DOCUMENT_COLUMNS.split(", ")), *["ids"] * with_ids])

    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # one row per file
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before.alias("before"))
    found = blocks.mapInArrow(decode, DOCUMENT_COLUMNS + ", ids array<int>" * with_ids).join(F.broadcast(parts), "part")
    return found.select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
