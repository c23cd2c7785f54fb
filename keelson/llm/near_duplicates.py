"""Groups of near-duplicate documents by ProbMinHash.

A document is a weighted set of shingles: five consecutive lower-case words,
weighted by how often they occur.  Each shingle is a Poisson process whose rate
is its weight; its arrivals fall into random places of the signature, and each
place keeps its earliest arrival.  Two signatures agree in a place with the
probability Jaccard similarity of the documents (for shingles that occur once,
the ordinary Jaccard similarity).  A document's processes stop as soon as none
can still reach a place first.

Documents with equal shingles are grouped before anything is compared.  The
others meet in bands of the signature.  In each band's bucket all are compared
with one member, its centre: the one whose buckets hold most, since it is most
like the others.  Buckets that still hold several groups are then
compared in full if they are small; large ones are dealt into small random
parts, which joins large groups fast.

Large buckets that hold several groups even then, as when many documents share
a long passage, get an exact search.  There each document is described by how it
departs from what most of them have in common: the shingles it adds and those it
lacks.  Near-duplicates differ in little of their weight, so they depart in
little or share one of their rarest departures (see ``departures``), and all
pairs that do are compared.  Pairs with too different signatures are dropped;
all others are verified on whole texts.  Where a bucket holds several groups, most
pairs come close to the similarity without reaching it, so its documents get
signatures of many more places, which tell them apart without their texts.

Defined results for odd rows: null and blank texts are never duplicates; a text
of fewer than five words is one shingle; rows that share an id are one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.sources.topics import broadcast_if_bounded
from keelson.workspace import fresh_dir

SHINGLE = 5
BANDS, ROWS = 25, 5
PLACES = BANDS * ROWS
#: Words whose shingles are worked on at a time.
CHUNK = 100_000
#: Texts that get their longer signatures, or pairs that are verified, at the same time.
TOGETHER = 64
#: So many documents of a bucket are compared each with each.
SMALL = 16
#: Size of the random parts of larger buckets.
PART = 4
#: Places of the longer signatures in buckets with several groups.
MANY_PLACES = 2000
#: Signatures of a pair may agree in less than its texts have to, by so many
#: standard deviations.  At similarity 0.8 this misses about 1 pair in 100,000.
DEVIATIONS = 4.4
#: Documents that are looked up without a shuffle of all texts, if they are no more.
LOOKED_UP = 2_000_000
#: Shingles are counted in so many cells, as a power of two.
CELL_BITS = 22
#: Stands after a text's last departure from what its family has in common.
NO_MORE = 0


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed random function of 64-bit numbers (splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of every text: text number, hash and weight, sorted by the first two."""
    split = [(t or "").lower().split() for t in texts]
    known = {w: xxhash.xxh3_64_intdigest(w) for w in {w for words in split for w in words}}
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    hashes = np.fromiter((known[w] for words in split for w in words), np.uint64, int(sizes.sum()))
    owner = np.repeat(np.arange(len(split)), sizes)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rolled = np.zeros(len(hashes), np.uint64)
    padded = np.append(hashes, np.zeros(SHINGLE, np.uint64))
    left = sizes[owner] - place
    for k in range(SHINGLE):
        rolled = mix(rolled) + np.where(left > k, padded[k : k + len(hashes)], np.uint64(0))
    whole = (left >= SHINGLE) | (place == 0)
    owner, rolled = owner[whole], mix(rolled[whole])
    order = np.lexsort((rolled, owner))
    owner, rolled = owner[order], rolled[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (rolled[1:] != rolled[:-1])
    starts = np.flatnonzero(new)
    return owner[starts], rolled[starts], np.diff(np.append(starts, len(owner)))


def signatures(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int, places: int = PLACES) -> np.ndarray:
    """The ProbMinHash signatures of ``n`` documents: the shingle that arrives first in each place."""
    earliest = np.full(n * places, np.inf)
    winner = np.zeros(n * places, np.uint64)
    time, rate, state = np.zeros(len(owner)), weight.astype(float), shingle
    while len(owner):
        state = mix(state)
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / rate
        place = owner * places + (mix(state ^ np.uint64(0xA5A5A5A5)) % np.uint64(places)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        first = earliest[place] == time
        winner[place[first]] = shingle[first]
        active = time < earliest.reshape(n, places).max(axis=1)[owner]
        owner, shingle, time, rate, state = owner[active], shingle[active], time[active], rate[active], state[active]
    return winner.reshape(n, places)


def _sketch(texts: pd.Series) -> pd.DataFrame:
    """Per text a hash of its whole shingle profile (null without words), its band hashes and a byte for each place."""
    profiles, bands, places, held, size = [], [], [], [], 0

    def work() -> None:
        owner, shingle, weight = shingles(held)
        parts = mix(shingle ^ mix(weight.astype(np.uint64)))
        total = np.zeros(len(held), np.uint64)
        np.add.at(total, owner, parts)
        rows = signatures(owner, shingle, weight, len(held)).reshape(len(held), BANDS, ROWS)
        keys = np.zeros((len(held), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            keys = mix(keys ^ rows[:, :, k])
        filled = np.zeros(len(held), bool)
        filled[owner] = True
        profiles.extend(int(p) if f else None for p, f in zip(total.view(np.int64), filled))
        bands.extend(keys.view(np.int64))
        places.extend(row.tobytes() for row in rows.reshape(len(held), PLACES).astype(np.uint8))

    for text in texts:
        held.append(text)
        size += len(text or "") // 6
        if size >= CHUNK:
            work()
            held, size = [], 0
    if held:
        work()
    return pd.DataFrame({"profile": pd.Series(profiles, dtype="Int64"), "bands": bands, "places": places})


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two documents, each its sorted shingles and their weights."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(in_a):
        return 0.0
    x, y = a[1].astype(float), b[1].astype(float)
    x_both, y_both = x[in_a], y[in_b]
    ratios, total = x_both / y_both, 0.0
    x_only, y_only = x.sum() - x_both.sum(), y.sum() - y_both.sum()
    for r in np.unique(ratios):  # few: weights are small whole numbers
        total += y_both[ratios == r].sum() / (np.maximum(x_both / r, y_both).sum() + x_only / r + y_only)
    return total


def _similarities(a: pd.Series, b: pd.Series) -> pd.Series:
    out = []
    for at in range(0, len(a), TOGETHER):
        pairs = list(zip(a[at : at + TOGETHER], b[at : at + TOGETHER]))
        texts = {t: i for i, t in enumerate(dict.fromkeys(t for pair in pairs for t in pair))}
        owner, shingle, weight = shingles(list(texts))
        cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
        parts = [(shingle[i:j], weight[i:j]) for i, j in zip(cuts, cuts[1:])]
        out.extend(similarity(parts[texts[x]], parts[texts[y]]) for x, y in pairs)
    return pd.Series(out, dtype=float)


def verified(pairs: DataFrame, documents: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least that similar; ``documents`` has columns doc and text.

    ``pairs`` is read several times.
    """
    needed = broadcast_if_bounded(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), LOOKED_UP)
    texts = documents.join(needed, "doc", "left_semi").groupBy("doc").agg(F.first("text").alias("text"))
    both = pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("x")), "a")
    both = both.join(texts.select(F.col("doc").alias("b"), F.col("text").alias("y")), "b")
    return both.where(F.pandas_udf(_similarities, "double")("x", "y") >= least).select("a", "b")


def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of places in which two signatures agree."""
    shares = []
    for at in range(0, len(a), 1000):
        x, y = (np.frombuffer(b"".join(s[at : at + 1000]), np.uint8).reshape(len(s[at : at + 1000]), -1) for s in (a, b))
        shares.append((x == y).mean(axis=1))
    return pd.Series(np.concatenate(shares) if shares else [], dtype=float)


def likely(pairs: DataFrame, sketches: DataFrame, least: float, places: int = PLACES) -> DataFrame:
    """The pairs whose signatures allow that similarity, which spares dissimilar texts the exact comparison."""
    both = pairs.join(sketches.select(F.col("doc").alias("a"), F.col("places").alias("x")), "a")
    both = both.join(sketches.select(F.col("doc").alias("b"), F.col("places").alias("y")), "b")
    slack = DEVIATIONS * (least * (1 - least) / places) ** 0.5
    return both.where(F.pandas_udf(_agreement, "double")("x", "y") >= least - slack).select("a", "b")


def _portions(texts: pd.Series) -> Iterator[list[str | None]]:
    """The texts in order, a few at a time: enough to work in long arrays, not more than memory is meant for."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "") // 6
        if len(held) == TOGETHER or size >= CHUNK:
            yield held
            held, size = [], 0
    if held:
        yield held


def _long_signatures(texts: pd.Series) -> pd.Series:
    return pd.Series([row.tobytes() for some in _portions(texts) for row in signatures(*shingles(some), len(some), MANY_PLACES).astype(np.uint8)], dtype=object)


def sketch(text: Column) -> Column:
    return F.pandas_udf(_sketch, "profile long, bands array<long>, places binary")(text)


def _profile(texts: pd.Series) -> pd.DataFrame:
    """The distinct shingles of every text and its whole weight."""
    found = [shingles([text])[1:] for text in texts]
    return pd.DataFrame({"shingles": pd.Series([s.view(np.int64) for s, _ in found], dtype=object), "weight": [int(w.sum()) for _, w in found]})


def departures(
    text: str | None, counts: np.ndarray, common: np.ndarray, lacking: np.ndarray, longest: int, least: float
) -> list[tuple[int, int, int, int, float]]:
    """How ``text`` departs from the ``common`` shingles, as far as a near-duplicate can be met there, rarest first.

    Each departure is a shingle that is added or missing, with the weight added
    and the number missed before it, the text's whole weight, and the amount
    spent so far.  After all departures comes ``NO_MORE``, which all texts share.
    ``counts`` and ``lacking`` say how many texts depart there, or 1 if only one
    group does.  No other group can be met at those: they are spent, not returned.

    Let u and v be the shares of weight that two documents do not share.  Their
    similarity J obeys u / (1 - u) + v / (1 - v) <= 1 / J - 1: each shared
    shingle with shares p and q adds at most 1 / (1 / p + v / q), which is
    concave, so the sum is at most 1 / (1 / (1 - u) + v / (1 - v)).  In one
    order of all departures, those before the first shared one are not shared:
    what one document adds there the other has not, and what it misses there the
    other has, with a weight of 1 at least.  That bounds u and v from below (see
    ``crowded_pairs``).  With no text heavier than ``longest``, the amounts spent
    by both are together no more than 1 / least - 1.  This holds for any order
    and any ``common``; rare departures first make few documents meet.
    """
    _, shingle, weight = shingles([text])
    extra, missing = ~np.isin(shingle, common), ~np.isin(common, shingle)
    departure = np.concatenate([shingle[extra], common[missing]])
    departing = np.concatenate([counts[shingle[extra] >> np.uint64(64 - CELL_BITS)], lacking[missing]])
    order = np.lexsort((departure, departing))
    added = np.concatenate([weight[extra], np.zeros(missing.sum(), np.int64)])[order]
    added, missed = np.append(0, np.cumsum(added)), np.append(0, np.cumsum(added == 0))
    total = int(weight.sum())
    spent = added / np.maximum(total - added, 1) + missed / np.maximum(longest - missed, 1)
    near = (spent <= _budget(least)) & np.append(departing[order] > 1, True)
    departure = np.append(departure[order].view(np.int64), NO_MORE)
    return [(d, a, m, total, s) for d, a, m, s in zip(*(x[near].tolist() for x in (departure, added, missed, spent)))]


def _budget(least: float) -> float:
    return 1 / least - 1 + 1e-9


def families(members: DataFrame) -> DataFrame:
    """The documents of crowded buckets with their ``family``; those that share a bucket share a family.

    ``members`` has columns doc, root and bucket, and the bucket's size ``n`` and centre ``b``.  A family is
    named after the centre of the largest bucket that any member of the bucket is in.
    """
    widest = members.groupBy("doc").agg(F.max(F.struct("n", "b")).alias("widest"))
    named = members.join(widest, "doc").groupBy("bucket").agg(F.max("widest").getField("b").alias("family"))
    return members.join(named, "bucket").select("doc", "root", "family").distinct()


def crowded_pairs(crowded: DataFrame, documents: DataFrame, least: float, saved: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """All pairs (a, b) of ``crowded`` (doc, root, family) of one family and different roots that can be that similar."""
    texts = saved(documents.join(broadcast_if_bounded(crowded, LOOKED_UP), "doc"), "crowded-texts")
    profile = F.pandas_udf(_profile, "struct<shingles: array<long>, weight: long>")("text")
    profiles = saved(texts.select("family", "root", profile.alias("p")).select("family", "root", "p.*"), "crowded-profiles")
    held = profiles.select("family", "root", F.explode("shingles").alias("shingle")).groupBy("family", "shingle")
    held = saved(held.agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("lo"), F.max("root").alias("hi")), "crowded-shingles")
    departing = F.when(F.min("lo") == F.max("hi"), 1).otherwise(F.sum("n")).alias("n")
    cells = held.groupBy(F.shiftrightunsigned("shingle", 64 - CELL_BITS).alias("cell")).agg(departing).toArrow()
    counts = np.zeros(1 << CELL_BITS, np.int32)
    counts[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    sizes = profiles.groupBy("family").agg(F.count(F.lit(1)).alias("size"), F.max("weight").alias("longest"))
    # a family's shingles stay spread over all tasks until only the common ones are left
    most = held.join(broadcast_if_bounded(sizes.select("family", "size"), LOOKED_UP), "family").where("2 * n > size").groupBy("family").agg(F.collect_list(F.struct("shingle", (F.col("size") - F.col("n")).alias("lacking"))).alias("common"))
    described = sizes.select("family", "longest").join(most, "family", "left").select("family", "longest", *[F.coalesce(f"common.{c}", F.array().cast("array<long>")).alias(c) for c in ("shingle", "lacking")])

    def found(texts: pd.Series, common: pd.Series, lacking: pd.Series, longest: pd.Series) -> pd.Series:
        rows = zip(texts, common, lacking, longest)
        return pd.Series([departures(t, shared.value, np.asarray(c, np.int64).view(np.uint64), np.asarray(k, np.int64), m, least) for t, c, k, m in rows], dtype=object)

    kind = "array<struct<departure: long, added: long, missed: long, total: long, spent: double>>"
    entries = texts.join(saved(described, "crowded-common"), "family")
    entries = entries.select("doc", "root", "family", F.explode(F.pandas_udf(found, kind)("text", "shingle", "lacking", "longest")).alias("e")).select("doc", "root", "family", "e.*")
    entries = saved(entries, "departures")
    # of two documents, one has spent no more than half, and one is outside the group of the one that has spent least
    key = ["family", "departure"]
    met = entries.groupBy(*key).agg(F.min("root").alias("lo"), F.max("root").alias("hi"), F.min(F.struct("spent", "root")).alias("first"))
    met = met.where("lo != hi").where(F.col("first.spent") <= _budget(least) / 2).select(*key, F.col("first.root").alias("main"))
    entries = saved(entries.join(met, key), "departures-shared")
    others = entries.where("root != main").select(*key, *[F.col(c).alias(f"b_{c}") for c in ("doc", "root", "added", "missed", "total")])
    apart = "(added + b_missed) / greatest(total - added - b_missed, 1) + (b_added + missed) / greatest(b_total - b_added - missed, 1)"
    pairs = entries.join(others, key).where("root != b_root AND (root = main OR doc < b_doc)").where(F.expr(apart) <= _budget(least))
    return pairs.select(F.least("doc", "b_doc").alias("a"), F.greatest("doc", "b_doc").alias("b")).distinct()


def groups(documents: DataFrame, doc: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """One row per document: ``doc`` and ``group``, the smallest id among its near-duplicates (its own if it has none)."""
    spark = documents.sparkSession
    work = fresh_dir(spark, "near-duplicates")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work}/{name}")

    documents = documents.select(F.col(doc).alias("doc"), F.col(text).alias("text"))
    sketches = saved(documents.select("doc", sketch(F.col("text")).alias("s")).select("doc", "s.*"), "sketches")
    profiles = sketches.where("profile IS NOT NULL AND doc IS NOT NULL")
    equal = saved(profiles.groupBy("profile").agg(F.min_by(F.struct("doc", "bands", "places"), "doc").alias("r")).select("profile", "r.*"), "profiles")
    buckets = equal.select("doc", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = buckets.join(shared, "bucket").groupBy("doc").agg(F.sum("n").alias("met"), F.collect_list("bucket").alias("buckets"))
    buckets = saved(met.select("doc", "met", F.explode("buckets").alias("bucket")), "buckets")

    links, roots = None, None

    def rooted(frame: DataFrame) -> DataFrame:
        if roots is None:
            return frame.withColumn("root", F.col("doc"))
        return frame.join(roots.withColumnRenamed("node", "doc"), "doc", "left").withColumn("root", F.coalesce("root", "doc"))

    def mixed(members: DataFrame) -> DataFrame:
        """The buckets that hold several groups, with their centre ``b`` and size ``n``."""
        centre = F.max_by("doc", F.struct("met", F.xxhash64("doc"))).alias("b")
        return members.groupBy("bucket").agg(centre, F.min("root").alias("lo"), F.max("root").alias("hi"), F.count(F.lit(1)).alias("n")).where("lo != hi")

    def compare(pairs: DataFrame, name: str, signed: DataFrame = equal, places: int = PLACES) -> None:
        nonlocal links, roots
        found = saved(verified(saved(likely(pairs, signed, least, places), f"pairs-{name}"), documents, least), f"links-{name}")
        if not found.isEmpty():
            links = found if links is None else links.unionAll(found)
            roots = connected_components(links)

    members = rooted(buckets)
    pairs = members.join(mixed(members).select("bucket", "b"), "bucket").where("doc != b")
    compare(pairs.select(F.least("doc", "b").alias("a"), F.greatest("doc", "b").alias("b")).distinct(), "centres")

    members = rooted(buckets)
    left = mixed(members).where("n > 2")  # two have been compared with each other
    dealt = members.join(left.select("bucket", F.when(F.col("n") > SMALL, F.ceil(F.col("n") / PART)).otherwise(1).alias("parts")), "bucket")
    dealt = saved(dealt.withColumn("part", F.pmod(F.xxhash64("doc"), "parts")), "dealt")
    texts = documents.join(broadcast_if_bounded(dealt.select("doc").distinct(), LOOKED_UP), "doc")
    signed = texts.select("doc", F.pandas_udf(_long_signatures, "binary")("text").alias("places"))
    signed = saved(signed.groupBy("doc").agg(F.first("places").alias("places")), "signatures")
    others = dealt.select("bucket", "part", F.col("doc").alias("b"), F.col("root").alias("b_root"))
    pairs = dealt.join(others, ["bucket", "part"]).where("root != b_root AND doc < b")
    compare(pairs.select(F.col("doc").alias("a"), "b").distinct(), "parts", signed, MANY_PLACES)

    members = rooted(dealt.where("parts > 1").select("doc", "met", "bucket"))
    crowded = saved(families(saved(members.join(mixed(members).select("bucket", "n", "b"), "bucket"), "crowded-buckets")), "crowded")
    if not crowded.isEmpty():
        compare(crowded_pairs(crowded, documents, least, saved), "crowded", signed, MANY_PLACES)

    joined = equal.select("profile", F.col("doc").alias("first"))
    if roots is not None:
        joined = joined.join(roots, F.col("first") == F.col("node"), "left").select("profile", F.coalesce("root", "first").alias("first"))
    return sketches.select("doc", "profile").join(joined, "profile", "left").select("doc", F.coalesce("first", "doc").alias("group"))


def drop_near_duplicates(documents: DataFrame, doc: str = "doc_id", **options) -> DataFrame:
    """``documents`` with all their columns, but of each group only the one with the smallest id."""
    others = groups(documents, doc=doc, **options).where("doc != group").select(F.col("doc").alias("_other"))
    return documents.join(others, F.col(doc) == F.col("_other"), "left_anti")
