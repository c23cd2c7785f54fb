"""Packing, tokenizer alignment and ranked search against brute force. All texts are made up for the tests."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from keelson.llm import alignment, lexical_search, packing

COLUMNS = "doc_id long, text string, part string, length int, score string"
TEXTS = [
    None, "", " ", "  two  spaces ", "one", "One, ONE; one!", "a\n b\nc ", "日本語の文 漢字", "\U0001f600\U0001f600 smile", "<|endoftext|> </s> <s>",
    "a▁b is not reproduced", "=" * 3000, "café café", "tab\tand \t more", "don't 've 's 12345", "the same text twice", "the same text twice", "word " * 9000, "x" * 5000,
]


def folder(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "clash", 1, None) for i, t in enumerate(TEXTS)], COLUMNS).repartition(3)


@pytest.mark.parametrize("counts", [
    {1: 5000}, {7: 3, 3: 3, 2: 1}, {10: 4}, {6: 9}, {}, {9: 1, 1: 1, 5: 3, 4: 1, 2: 2}, {n: 11 * n % 7 for n in range(1, 11)}, {4: 10**12, 3: 10**12, 6: 5},
])
def test_plan_fills_sequences_without_gaps(counts):
    table = np.array([counts.get(n, 0) for n in range(11)])
    planned = packing.plan(table)
    assert planned.sequences >= -(-sum(n * c for n, c in counts.items()) // 10)
    if table.sum() > 10**6:  # too many to list: each run's ends must still have a place
        assert all(planned.place(np.array([n]), np.array([c - 1]))[0][0] < planned.sequences for n, c in counts.items())
        return
    lengths = np.repeat(np.arange(11), table)
    sequence, offset = planned.place(lengths, np.concatenate([np.arange(c) for c in table]))
    filled = {}
    for s, o, n in sorted(zip(sequence.tolist(), offset.tolist(), lengths.tolist())):
        assert o == filled.get(s, 0)
        filled[s] = o + n
    assert len(filled) == planned.sequences and max(filled.values(), default=0) <= 10


def test_exact_combinations_leave_no_space():
    assert packing.plan(np.bincount([7, 3, 6, 2, 2, 5, 3, 1, 1], minlength=11)).sequences == 3


def test_packed_documents_can_be_put_together_again(spark, documents):
    from tokenizers import Tokenizer

    definition = folder("word_bpe_49k.json").read_text()
    tokenizer = Tokenizer.from_str(definition)
    packed = packing.pack(documents, definition, with_ids=True)
    pieces, built = packed.collect(), {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    for doc, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in pieces if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert [r["start"] for r in own] == list(range(0, len(ids), 4096))
        assert [i for r in own for i in built[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]]] == ids
        assert [r["ids_crc32"] for r in own] == [zlib.crc32(np.array(ids[i : i + 4096], "<u4")) for i in range(0, len(ids), 4096)]
    assert packing.pack(documents.limit(0), definition).isEmpty()


def aligned_by_hand(texts):
    """Every column but the id, from whole texts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(str(folder("byte_bpe_50k.json"))), SentencePieceProcessor(model_file=str(folder("piece_bpe_32k.model")))
    a.encode_special_tokens = True
    table, rows, holders = alignment.byte_level_table(), [], Counter()
    for text in texts:
        x, y = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        p = [bytes(table[c] for c in a.id_to_token(i)) for i in x]
        q = [bytes([int(t[3:5], 16)]) if b.is_byte(i) else t.replace("▁", " ").encode() for i in y for t in [b.id_to_piece(i)]]
        groups = []
        if text and b"".join(p) == b"".join(q) == f" {text}".encode():
            ends = [{sum(map(len, side[:i])) for i in range(len(side) + 1)} if len(side) < 500 else set(np.cumsum([0, *map(len, side)]).tolist()) for side in (p, q)]
            at = [np.cumsum([0, *map(len, side)]) for side in (p, q)]
            cuts = sorted(ends[0] & ends[1])
            groups = [([x[k] for k in range(*np.searchsorted(at[0], (i, j)))], [y[k] for k in range(*np.searchsorted(at[1], (i, j)))]) for i, j in zip(cuts, cuts[1:])]
        rows.append((len(x) if groups else 0, len(y) if groups else 0, groups, [(m, n) for g in groups for m in g[0] for n in g[1]]))
        holders.update(set(rows[-1][3]))
    highest = {}
    for (m, _), count in holders.items():
        highest[m] = max(count, highest.get(m, 0))
    for n_a, n_b, groups, links in rows:
        text = ";".join(f"{','.join(map(str, m))}|{','.join(map(str, n))}" for m, n in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        yield n_a, n_b, len(groups), len(links), sum(holders[x] == highest[x[0]] for x in links), sum(holders[x] for x in links), digest


def test_alignment_equals_brute_force(documents, monkeypatch):
    files = folder("byte_bpe_50k.json").read_text(), folder("piece_bpe_32k.model").read_bytes()
    wanted = [(i, *row) for i, row in enumerate(aligned_by_hand(TEXTS))]
    assert sorted(map(tuple, alignment.align(documents, *files).collect())) == wanted
    monkeypatch.setattr(alignment, "RUNS", 2)  # more rounds of merging
    assert sorted(map(tuple, alignment.align(documents, *files).collect())) == wanted
    assert alignment.align(documents.limit(0), *files).isEmpty()


def test_alignment_tells_texts_apart_that_a_tokenizer_changes_at_equal_length(spark):
    texts = ["one two three", "one … two", "ﬁne two", "one ½ two", "two three.\nOne", "Å two", "two\u3000three", "three … ", "one two"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = alignment.align(documents, folder("byte_bpe_50k.json").read_text(), folder("piece_bpe_32k.model").read_bytes())
    assert sorted(map(tuple, found.collect())) == [(i, *row) for i, row in enumerate(aligned_by_hand(texts))]


def ranked_by_hand(texts, items, k):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    counted = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    n_docs, length = len(counted), sum(c.total() for c in counted.values())
    for item in dict.fromkeys(i for i, _ in items):
        own, scores = {t for i, text in items if i == item for t in terms(text)}, []
        for doc, c in counted.items():
            m, score = 50 + 50 * c.total() * n_docs // length, 0
            for t in own & c.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in x for x in counted.values()) + 1)))
                score += weight * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            scores += [(-score, doc)] * (score > 0)
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("k", [2, 50])
def test_search_equals_brute_force(spark, documents, monkeypatch, k):
    items = [("a", "The SAME text, one two"), ("b", "café 漢字 word"), ("b", "smile"), ("c", None), ("d", "..."), (None, "text"), ("e", "nowhere to be found")]
    rows = spark.createDataFrame([(*x, 7) for x in items], "item_id string, text string, doc_id int")
    wanted = set(ranked_by_hand(TEXTS, items, k))
    assert set(map(tuple, lexical_search.search(documents, rows, k).collect())) == wanted
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 20)  # several scans
    assert set(map(tuple, lexical_search.search(documents, rows, k).collect())) == wanted
    assert lexical_search.search(documents.limit(0), rows).isEmpty() and lexical_search.search(documents, rows.limit(0)).isEmpty()
