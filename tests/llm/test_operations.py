"""Operations against brute force on small rows, odd ones included. All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import chat, decontamination, jobs, main_text, mixing, near_duplicates, quality, repeats, token_files, url_rules, warc
from keelson.llm.huffman import Codec, code_lengths

DOCUMENTS = "doc_id long, text string, lang string, source string, text_hash string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    base, passage = prose(1, 300), prose(2, 60)
    words = base.split()
    rows = [(1, base), (2, base), (3, " ".join([*words[:100], "changed", *words[101:]])), (4, None), (5, ""), (6, " \n "), (7, "two words")]
    rows += [(8, f"{prose(3, 80)} {passage} {prose(4, 30)}"), (9, f"{prose(5, 10)} {passage} {prose(6, 90)}"), (10, "same " * 400), (11, prose(7, 30_000))]
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "s", "clash") for i, t in rows], DOCUMENTS).repartition(3)


def test_near_duplicates_share_the_smallest_id(documents):
    found = {r["doc"]: r["group"] for r in near_duplicates.groups(documents).collect()}
    assert found == {i: 1 if i in (1, 2, 3) else i for i in range(1, 12)}
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == 9
    assert near_duplicates.groups(documents.limit(0)).isEmpty()


def test_repeated_passages_are_extended_to_their_ends(documents):
    found = {(r["doc"], r["other"]): (r["start"], r["end"]) for r in repeats.repeated_passages(documents.where("doc_id != 10")).collect()}
    assert found[8, 9] == (80, 140) and found[9, 8] == (10, 70)
    assert {d for pair in found for d in pair} == {1, 2, 3, 8, 9}


def test_quality_rules_keep_plain_prose_and_extra_columns(documents):
    kept = quality.keep_good(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 8, 9, 11}
    assert quality.keep_good(documents.limit(0)).isEmpty()
    assert quality.repeated_words(("a b c d e f g h x a b c d e f g h").encode().split()) == 16


def test_contamination_equals_brute_force(spark, documents):
    long = documents.where("doc_id = 8").first()["text"].split()
    items = [(1, " ".join(long[5:25]).upper()), (2, "Two, WORDS!"), (3, None), (4, "..."), (5, prose(99, 12))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc"]: (r["n_hit"], sorted(r["items"])) for r in decontamination.contamination(documents, benchmark).collect()}
    assert found == {i: {7: (2, [2]), 8: (20, [1])}.get(i, (0, [])) for i in range(1, 12)}
    assert {r["doc_id"] for r in decontamination.remove_contaminated(documents, benchmark).collect()} == {*range(1, 12)} - {7, 8}
    assert decontamination.remove_contaminated(documents, benchmark.limit(0)).count() == 11


def test_token_files_give_back_the_tokenizers_ids(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    odd = [(20, "It's 42, OK. <|endoftext|> <|ENDOFTEXT|> a\x00b \x00 É, É. ΟΔΟΣ x\x1cy z ,. ...,"), (None, "no id"), (20, "twice")]
    rows = documents.select("doc_id", "text").unionAll(spark.createDataFrame(odd, "doc_id long, text string"))
    token_files.write_token_files(rows, str(tmp_path / "t"), definition)
    found = sorted(token_files.read_documents(spark, str(tmp_path / "t")).collect(), key=lambda r: r["start"])
    expected = sorted(rows.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text"] is not None, r["text"] or ""))
    tokenizer, start = Tokenizer.from_str(definition), 0
    for row, got in zip(expected, found, strict=True):
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        assert (got["doc_id"], got["start"], got["ids"]) == (row["doc_id"], start, ids)
        assert got["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
        start += len(ids)


def test_closing_marks_make_no_new_words():
    from tokenizers import Tokenizer

    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    words, exact = token_files.WordTokenizer(definition), Tokenizer.from_str(definition)
    texts = ["word Word! word?? été;", None, " word,*** été: Été", "a<|endoftext|>! word"]
    ids, sizes = words.encode(texts, 2)
    expected = [[*exact.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    assert (ids.tolist(), sizes.tolist()) == (sum(expected, []), [len(x) for x in expected])
    met = len(words.words)
    words.encode(["word; été! WORD?? word,***"], 2)
    assert len(words.words) == met


def test_codes_are_short_complete_and_reversible():
    counts = np.array([2**k for k in range(40)] + [0, 1])
    lengths = code_lengths(counts, 12)
    assert lengths.max() <= 12 and lengths[40] == 0 and sum(2.0 ** -lengths[lengths > 0]) == 1
    symbols = np.random.default_rng(0).choice(np.flatnonzero(counts), 5000)
    codec = Codec(lengths)
    assert (codec.decode(*codec.encode(symbols), len(symbols)) == symbols).all()


def test_archives_survive_payloads_that_hold_records(spark, tmp_path):
    fake = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    rows = [(i, "http://a b/", fake * (i % 7) + f"WARC/1.0\r\nContent-Length: {i * 50}\r\n\r\n") for i in range(60)] + [(60, None, None), (61, "u", "é" * 900), (62, "u", "é" * 900)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    warc.write_archives(pages, str(tmp_path / "w"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        found = warc.read_archives(spark, str(tmp_path / "w")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    blocks = {int(re.search(r"<urn:page:(\d+)>", r["head"])[1]): bytes(r["block"]) for r in found}
    assert len(found) == 63 and blocks[61] == b""
    assert all(blocks[i] == (warc.HTTP + (html or "")).encode() for i, _, html in rows if i != 61)


def test_archives_are_written_without_a_shuffle_of_the_pages(spark):
    rows = [(i, None, f"<p>{'x' * 2000}{i % 3}</p>") for i in range(6)]
    records = warc.archive_records(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert "hashpartitioning" not in records._jdf.queryExecution().executedPlan().toString()
    assert sum("WARC-Type: revisit" in r["value"] for r in records.collect()) == 3


def test_chat_texts_are_read_back_from_every_layout(spark):
    text = "\\### <|end|> <\\| \\\\<|text|>"
    layouts = [
        "struct(t AS prompt, t AS response) r", "struct(t AS instruction, '' AS input, t AS output) r",
        "struct(array(struct('user' AS role, t AS content), struct('assistant' AS role, t AS content)) AS messages) r",
        "struct(array(struct('human' AS from, t AS value), struct('gpt' AS from, t AS value)) AS conversations) r",
    ]
    for layout in layouts:
        records = spark.createDataFrame([(text,)], "t string").selectExpr("'clash' AS text", layout)
        out = chat.training_texts(records, "r").select(chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("formatted"), F.col("mask")).alias("t")).first()
        assert [tuple(t) for t in out["turns"]] == [("user", text), ("assistant", text)] and out["t"] == text
    with pytest.raises(ValueError, match="no mapping"):
        chat.canonical_turns(spark.sql("SELECT struct(1 AS x) r"), "r")


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("w.a.com", "/x/", "allow")], "host string, path string, verdict string")
    urls = ["http://A.com/x/1", "http://w.a.com/x/", "http://v.a.com/x/?q", "http://a.com/y", "http://ba.com/x/", "a.com/x/", None, "http://org/#://a.com/x/"]
    found = {r["row"]: r["rule"] for r in url_rules.judge(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect()}
    assert [found[i] for i in range(len(urls))] == ["a.com/x/", "w.a.com/x/", "a.com/x/", "com/", "com/", None, None, None]


def test_main_text_leaves_out_what_stands_beside_it():
    page = """<html><head><title>t</title></head><body><header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies</div>
      <div id=content><h1>A &amp; B</h1><p>First, with <a href="x>y">a link</a>,<br>and&nbsp;more.<p>Second <b>bold, text.<script>var a="</p>"</script>
      <form>Name</form></div><div class="comments"><p>Nice, very nice, indeed!</p></div><aside>Other</aside><footer>End</footer>"""
    assert main_text.main_text(page) == "A & B\n\nFirst, with a link, and more.\n\nSecond bold, text."
    assert [main_text.main_text(x) for x in (None, "", "<p", "<nav>x</nav>")] == ["", "", "", ""]


def test_mixed_tokens_meet_their_targets(spark):
    rng = random.Random(0)
    rows = [(i, prose(i, 50) + (" zzz yyy xxx" if i % 4 == 0 else " uuu vvv"), "bad" if i % 4 == 0 else "good") for i in range(800)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixed = mixing.mix(table.drop("domain"), table.where("doc_id < 600").select("doc_id", "domain"), {"good": 0.95, "bad": 0.05})
    sums = mixed.selectExpr("sum(n_words * rate * p[0]) AS good", "sum(n_words * rate * p[1]) AS bad").first()
    assert sums["bad"] / (sums["good"] + sums["bad"]) == pytest.approx(0.05, abs=0.002)
    held_out = mixed.where("doc >= 600").selectExpr("avg(int((p[1] > 0.5) = (doc % 4 = 0)))").first()[0]
    assert held_out > 0.95


def test_turn_digests_ignore_row_order(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 1, "assistant", "b")]
    out = chat.describe(chat.training_texts(chat.conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")))).first()
    assert (out["n_turns"], out["loss_chars"]) == (3, 2)
    assert out["turns_sha256"] == hashlib.sha256(b"user\n\nassistant\nb\nassistant\nb\n").hexdigest()


def test_near_duplicates_equal_brute_force(spark):
    """Texts made up from a few words, so that many share bands without being near-duplicates."""
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(40):
        base = [f"w{i}" for i in rng.integers(0, 50, 120)]
        for changes in (0, 1, 2, 3, 6, 12):
            copy = list(base)
            for place in rng.integers(0, len(copy), changes):
                copy[place] = "new"
            texts.append(" ".join(copy))
    owner, shingle, weight = near_duplicates.shingles(texts)
    parts = [(shingle[owner == i], weight[owner == i]) for i in range(len(texts))]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and near_duplicates.similarity(parts[i], parts[j]) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc"]: r["group"] for r in near_duplicates.groups(documents).collect()}
    assert found == dict(enumerate(group))


def test_rates_stay_moderate_where_a_domain_has_hardly_any_tokens(spark):
    """One odd document must not stand in for a domain that no document belongs to."""
    rows = [(i, 500, [0.998, 0.002, 0.0]) for i in range(90)] + [(i, 500, [0.001, 0.0, 0.999]) for i in range(90, 100)] + [(100, 60, [0.11, 0.0003, 0.8897])]
    rated = mixing.fit_rates(spark.createDataFrame(rows, "doc long, n_words long, p array<double>"), [0.95, 0.04, 0.01])
    rates = {r["doc"]: r["rate"] for r in rated.collect()}
    assert 0.9 < rates[0] < 1.2 and rates[90] < 0.3 and rates[100] < 0.5


def test_near_duplicates_are_found_among_many_texts_with_a_common_passage(spark):
    """Made-up texts that share three quarters of their words: every band has large buckets, yet only pairs belong together."""
    passage, texts = prose(1, 150), []
    for i in range(300):
        own = prose(1000 + i, 50).split()
        texts += [f"{passage} {' '.join(own)}", f"{passage} {' '.join([*own[:-1], 'other'])}"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc"]: r["group"] for r in near_duplicates.groups(documents).collect()}
    assert found == {i: i - i % 2 for i in range(600)}


def test_lone_pairs_are_found_among_many_texts_with_a_common_passage(spark):
    """Made-up texts just too different to belong together, but for a few pairs that share three words more."""
    passage, texts = prose(1, 160), [f"{prose(1, 160)} {prose(5000 + i, 22)}" for i in range(1500)]
    for i in range(12):
        start = prose(9000 + i, 3)
        texts += [f"{passage} {start} {prose(7000 + i, 19)}", f"{passage} {start} {prose(8000 + i, 19)}"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc"]: r["group"] for r in near_duplicates.groups(documents).collect()}
    assert found == {i: i - i % 2 if i >= 1500 else i for i in range(len(texts))}


def test_copies_just_too_different_are_told_apart_without_comparing_most_of_them(spark, monkeypatch):
    """Made-up copies of one text, each with four words changed: most are too different from it and from each other."""
    base, texts = prose(1, 150).split(), []
    for i, places in enumerate(np.random.default_rng(3).integers(0, 150, (900, 4))):
        copy = list(base)
        for place in places:
            copy[place] = f"changed{i}x{place}"
        texts.append(" ".join(copy))
    texts[0] = " ".join(base)
    sets = [set(zip(*(t.split()[k:] for k in range(5)))) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    compared, likely = [], near_duplicates.likely

    def counted(pairs, *args):
        compared.append(pairs.count())
        return likely(pairs, *args)

    monkeypatch.setattr(near_duplicates, "likely", counted)
    found = {r["doc"]: r["group"] for r in near_duplicates.groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == dict(enumerate(group))
    assert compared[-1] < 5 * len(texts), compared  # the exact search, which comes last


def test_only_what_several_groups_add_to_a_common_passage_is_looked_up(spark, tmp_path):
    """Made-up texts: 0 and 1, of one group, begin alike after the passage, and so do 2 and 3, which nothing joins yet."""
    passage, starts, tables = prose(1, 160), {0: 2, 1: 2, 2: 3, 3: 3}, {}
    rows = [(i, f"{passage} {prose(starts.get(i, 100 + i), 8)} {prose(1000 + i, 14)}") for i in range(30)]
    documents = spark.createDataFrame(rows, "doc long, text string")

    def saved(frame, name):
        frame.write.parquet(str(tmp_path / name))
        tables[name] = spark.read.parquet(str(tmp_path / name))
        return tables[name]

    crowded = documents.selectExpr("doc", "if(doc = 1, 0, doc) AS root", "0L AS family")
    pairs = near_duplicates.crowded_pairs(crowded, documents, 0.8, saved)
    assert [tuple(r) for r in pairs.collect()] == [(2, 3)]
    looked_up = tables["departures"].where(F.col("departure") != near_duplicates.NO_MORE).groupBy("doc").count()
    assert {r["doc"]: r["count"] for r in looked_up.collect()} == {2: 8, 3: 8}


def test_repeated_passages_are_found_among_many_texts_with_a_part_of_them(spark):
    """Made-up texts: 45 words stand in all of them, and each of a few passages of 51 words in just two."""
    common = prose(1, 45)
    texts = [f"{prose(100 + i, 20)} {common} {prose(1000 + i, 20)}" for i in range(400)]
    for i in range(20):
        texts += [f"{prose(3000 + 2 * i + k, 20)} {prose(5000 + i, 3)} {common} {prose(6000 + i, 3)} {prose(7000 + 2 * i + k, 20)}" for k in (0, 1)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc"], r["other"], r["start"], r["end"]) for r in repeats.repeated_passages(documents).collect()}
    assert found == {(i, i ^ 1, 20, 71) for i in range(400, 440)}


def test_copies_meet_rates_near_whole_numbers(spark):
    rates = [0.0, 0.04, 0.93, 1.0, 1.08, 2.05]
    rows = spark.range(60_000).withColumn("rate", F.array(*map(F.lit, rates))[(F.col("id") % len(rates)).cast("int")])
    used = rows.groupBy("rate").agg(F.avg(mixing.copies(F.col("rate"), F.col("id"))).alias("copies")).collect()
    assert {r["rate"]: r["copies"] for r in used} == pytest.approx({r: r for r in rates}, abs=0.012)


def test_toxic_documents_go_however_few_they_are(spark):
    """Made-up texts, one in 150 of them marked as toxic."""
    kind = lambda i: "toxic" if i % 150 == 0 else "poor" if i % 25 == 1 else "good"
    signs = {"toxic": "zzz yyy xxx", "poor": "uuu vvv", "good": "rrr sss"}
    table = spark.createDataFrame([(i, f"{prose(i, 20)} {signs[kind(i)]}", kind(i)) for i in range(9000)], "doc_id long, text string, domain string")
    mixed = mixing.mix(table.drop("domain"), table.select("doc_id", "domain"), jobs.MIX)
    used = mixed.groupBy((F.col("doc") % 150 == 0).alias("toxic")).agg(F.sum("copies").alias("n")).collect()
    used = {r["toxic"]: r["n"] for r in used}
    assert used[True] == 0 and used[False] > 8500


@pytest.mark.parametrize("page, text", [
    ("<article><p>One, two.</p>" + "".join(f'<div class="x {c}"><p>{c}</p></div>' for c in ("ad-container", "main-menu", "article-comments", "share-wrapper", "relatedPosts")), "One, two."),
    ('<article><h2 id="share-prices">Share</h2><p>Up.</p><section id="search-algorithms"><p>Sort first.</p></section><div class="has-sidebar"><p>End.</p></div>', "Share\n\nUp.\n\nSort first.\n\nEnd."),
    ("<article><p title=it's>One.</p><p>Two.</p><p>It's three.</p>", "One.\n\nTwo.\n\nIt's three."),
    ("<p>A<!-->B</p><p>C<!--->D<!-- > -->E</p>", "AB\n\nCDE"),
    ("<body><div>Headline</div><div><p>First, long, text.</p><p>Second, text.</p></div><div>Last line</div>", "Headline\n\nFirst, long, text.\n\nSecond, text.\n\nLast line"),
    ("<div>" * 50_000 + "deep", "deep"),
])
def test_main_text_of_common_markup(page, text):
    assert main_text.main_text(page) == text


def test_small_groups_get_cutoffs_between_their_own_and_wider_ones(spark):
    """Cutoffs move little when a group gains a document, at any size."""
    def limit(n):
        rows = [("en", "a", 100, 5)] * n + [("en", "b", 100, 0)] * 1000
        measures = "named_struct('n_words', n, 'word_chars', 5 * n, 'n_symbols', s, 'n_dup_lines', 0L, 'n_repeat_words', 0L, 'upper_chars', 0L) m"
        frame = spark.createDataFrame(rows, "lang string, source string, n long, s long").selectExpr("lang", "source", measures)
        return quality.fences(frame).where("source = 'a'").first()["limits"]["symbols"]

    few, less, more, many = map(limit, (1, 199, 200, 5000))
    assert 0.2 <= few < less < more < many <= 0.25 and more - less < 0.001
    assert quality.fences(spark.createDataFrame([], "lang string, source string, m struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,upper_chars:long>")).count() == 0


def test_repeated_passages_with_shared_ids_and_without_rows(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "x"), (1, passage), (1, None), (2, f"before {passage}"), (3, passage), (None, passage), (4, None), (4, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc"] for r in repeats.repeated_passages(documents).collect()} == {2, 3}  # "x" is greater than the passage
    assert repeats.repeated_passages(documents.where("false")).count() == 0


def test_benchmark_windows_are_found_where_parts_of_long_texts_meet(spark):
    size = 5 * decontamination.PART
    item = " ".join(f"q{i}" for i in range(12))
    rows = []
    for k, at in enumerate([0, decontamination.PART - 11, decontamination.PART - 5, decontamination.PART, 2 * decontamination.PART - 1, size - 12]):
        filler = [f"f{i}" for i in range(size)]
        filler[at : at + 12] = item.split()
        rows.append((k, " ".join(filler), at))
    found = decontamination.contamination(spark.createDataFrame(rows, "doc_id long, text string, at long"), spark.createDataFrame([("i", item), ("s", "q3 q4")], "item_id string, text string"))
    assert {r["doc"]: (r["n_words"], r["n_hit"], [tuple(s) for s in r["spans"]], sorted(r["items"])) for r in found.collect()} == {
        k: (size, 12, [(at + 1, at + 13)], ["i", "s"]) for k, _, at in rows
    }
