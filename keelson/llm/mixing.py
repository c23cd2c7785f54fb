"""Mix documents so that the expected tokens of each domain meet target weights.

Documents have no clear-cut domain.  A classifier, trained on a table of labels,
gives each one a posterior over the domains: half of the labels teach which
words speak for a domain, the other half what such evidence is worth.  A rate r >= 0 per document, how
often to use it, is then fitted by projected gradient descent on the squared
gap between expected and targeted domain tokens.  Only the sums over all
documents, one number per domain, travel between steps.

A domain's gap counts relative to the domain's size.  So every step of length 1
comes nearer to the targets, and a domain that hardly any document speaks for
cannot drive a few documents to enormous rates; it stays short of its target.
Rates start at 1, so documents of a domain that is already on target stay as
they are.

Defined results for odd rows: a null or blank text has no tokens, so its rate
counts for nothing and follows the prior; documents without a label only get
posteriors; documents that share an id share posterior and rate; without labels
fitting is impossible and raises.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.workspace import fresh_dir

#: Labelled documents to train on, about; more are thinned out by a hash of their id.
MAX_LABELLED = 20_000
#: Words in the model: those that tell domains apart best.
MAX_WORDS = 100_000
#: Documents that a word's evidence is shrunk by, so that rare words say little.
PRIOR = 10.0
#: Log ratio from which a word counts as evidence.
LEAST_EVIDENCE = 0.8
STEPS = 40
TOLERANCE = 1e-4


def words(text: Column) -> Column:
    return F.coalesce(F.array_remove(F.split(text, r"[\x09-\x0D\x20]+", -1), ""), F.array().cast("array<string>"))


def labelled_part(labels: DataFrame, half: int) -> DataFrame:
    """One of two disjoint samples of the labels, of about MAX_LABELLED / 2 rows at most."""
    share = min(1.0, MAX_LABELLED / max(labels.count(), 1)) / 2
    place = F.pmod(F.xxhash64("_doc"), F.lit(1 << 30)) / float(1 << 30)
    return labels.where((place >= half / 2) & (place < half / 2 + share))


def telling_words(documents: DataFrame, labels: DataFrame, domains: list[str], doc: str, text: str) -> DataFrame:
    """Words (hash ``word``) that speak for one domain (its index ``of``), and their ``evidence``, a log ratio."""
    known = documents.join(labels, F.col(doc) == F.col("_doc")).select("_domain", F.explode(F.array_distinct(words(F.col(text)))).alias("word"))
    counts = known.groupBy(F.xxhash64("word").alias("word")).agg(*[F.count_if(F.col("_domain") == d).alias(f"n{i}") for i, d in enumerate(domains)])
    path = fresh_dir(documents.sparkSession, "word-counts")
    counts.write.parquet(path)
    counts = documents.sparkSession.read.parquet(path)
    totals = [float(n or 0) for n in counts.agg(*[F.sum(f"n{i}") for i in range(len(domains))]).first()]
    seen = sum((F.col(f"n{i}") for i in range(1, len(domains))), F.col("n0"))
    found = [
        F.struct(F.log((F.col(f"n{i}") + PRIOR) / (seen * (n / max(sum(totals), 1.0)) + PRIOR)).alias("evidence"), F.lit(i).alias("of"))
        for i, n in enumerate(totals)
    ]
    best = counts.select("word", F.array_max(F.array(*found)).alias("best")).select("word", "best.*")
    return best.where(F.col("evidence") > LEAST_EVIDENCE).orderBy(F.desc("evidence"), "word").limit(MAX_WORDS)


def score(documents: DataFrame, model: DataFrame, n_domains: int, doc: str, text: str) -> DataFrame:
    """One row per id: ``doc``, its ``n_words`` and its ``cell``: the evidence for each domain in whole numbers up to 3."""
    found = documents.select(F.col(doc).alias("doc"), words(F.col(text)).alias("w"))
    # the null in front keeps a row for every document
    spread = found.select("doc", F.size("w").alias("n_words"), F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("w"))).alias("w"))
    key = F.when(F.col("w").isNotNull(), F.xxhash64("w"))
    # at most MAX_WORDS rows are broadcast
    hits = spread.select("doc", "n_words", key.alias("key")).join(F.broadcast(model), F.col("key") == F.col("word"), "left").where("key IS NULL OR word IS NOT NULL")
    sums = [F.coalesce(F.sum(F.when(F.col("of") == i, F.col("evidence"))), F.lit(0.0)) for i in range(n_domains)]
    levels = [F.least(F.lit(3), F.ceil(s)).cast("string") for s in sums]
    return hits.groupBy("doc").agg(F.max("n_words").cast("long").alias("n_words"), F.concat(*levels).alias("cell"))


def calibrate(scored: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """``scored`` with the posterior ``p``: the domains' shares among labelled documents of the same cell."""
    counts = [F.count_if(F.col("_domain") == d).cast("double") for d in domains]
    known = scored.join(labels, F.col("doc") == F.col("_doc"))
    overall = [(n + 1) / (known.count() + len(domains)) for n in known.agg(*counts).first()]
    shares = F.array(*[(n + share) / (F.count(F.lit(1)) + 1) for n, share in zip(counts, overall)])
    cells = known.groupBy("cell").agg(shares.alias("seen"))  # at most 4 ** len(domains) rows
    prior = F.array(*map(F.lit, overall))
    return scored.join(F.broadcast(cells), "cell", "left").select("doc", "n_words", F.coalesce("seen", prior).alias("p"))


def fit_rates(documents: DataFrame, weights: list[float], tokens: float | None = None) -> DataFrame:
    """``documents`` (with ``n_words`` and ``p``) with a ``rate`` each.

    ``weights`` are the domains' target shares of ``tokens`` in all; by default
    as many as keep the domain of the largest weight at its present size.
    Documents that belong to domains of weight 0 at least as likely as not get
    rate 0.
    """
    k = range(len(weights))
    share = np.array(weights, float) / sum(weights)
    steps: list[list[float]] = []

    unwanted = sum((F.col("p")[i] for i in k if not share[i]), F.lit(0.0)) >= 0.5

    def rate() -> Column:
        """All steps so far, each projected to rates of 0 or more."""
        return F.when(unwanted, 0.0).otherwise(stepped())

    def stepped() -> Column:
        if not steps:
            return F.lit(1.0)
        moves = F.from_json(F.lit(str(steps)), "array<array<double>>")
        return F.aggregate(moves, F.lit(1.0), lambda r, q: F.greatest(F.lit(0.0), r - sum((F.col("p")[i] * q[i] for i in k[1:]), F.col("p")[0] * q[0])))

    def measure() -> np.ndarray:
        """Expected tokens per domain."""
        n = F.col("n_words").cast("double") * rate()
        return np.array([x or 0.0 for x in documents.agg(*[F.sum(n * F.col("p")[i]) for i in k]).first()])

    now = size = measure()
    if tokens is None:
        tokens = now[share.argmax()] / share.max()
    before = np.inf
    for _ in range(STEPS):
        gap = now - share * tokens
        step = np.divide(gap, size, out=np.zeros(len(k)), where=size > 0)
        off = gap @ step
        if np.abs(gap).max() <= TOLERANCE * max(tokens, 1.0) or off > 0.999 * before:  # on target, or as near as the posteriors allow
            break
        before = off
        steps.append(step.tolist())
        now = measure()
    return documents.withColumn("rate", rate())


def copies(rate: Column, doc: Column) -> Column:
    """How often to use a document: the whole part of its rate, and once more with the chance of the rest.

    The chance is a hash of the id, so it is the same in every run.
    """
    chance = F.pmod(F.xxhash64(doc, F.lit("mixing")), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + chance).cast("int")


def mix(documents: DataFrame, labels: DataFrame, weights: dict[str, float], tokens: float | None = None, doc: str = "doc_id", text: str = "text", domain: str = "domain") -> DataFrame:
    """One row per id: ``doc``, ``n_words``, the posteriors ``p`` in the order of ``weights``, ``rate`` and ``copies``."""
    domains, spark = list(weights), documents.sparkSession
    labels = labels.where(F.col(domain).isin(domains)).select(F.col(doc).alias("_doc"), F.col(domain).alias("_domain"))
    if labels.isEmpty():
        raise ValueError("no labelled documents")
    model = telling_words(documents, labelled_part(labels, 0), domains, doc, text)
    path = fresh_dir(spark, "domain-posteriors")
    score(documents, model, len(domains), doc, text).write.parquet(f"{path}/scored")
    calibrate(spark.read.parquet(f"{path}/scored"), labelled_part(labels, 1), domains).write.parquet(f"{path}/posteriors")
    rated = fit_rates(spark.read.parquet(f"{path}/posteriors"), list(weights.values()), tokens)
    return rated.withColumn("copies", copies(F.col("rate"), F.col("doc")))


def apply_mix(documents: DataFrame, mixed: DataFrame, doc: str = "doc_id") -> DataFrame:
    """``documents`` with all their columns, each as often as ``mixed`` says."""
    times = mixed.where("copies > 0").select(F.col("doc").alias("_doc"), F.col("copies").alias("_times"))
    joined = documents.join(times, F.col(doc).eqNullSafe(F.col("_doc")))
    return joined.withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times")))).drop("_doc", "_times", "_time")
