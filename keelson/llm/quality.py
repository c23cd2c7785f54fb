"""Quality rules whose cutoffs follow the corpus.

Fixed cutoffs misjudge sources that write differently: a forum has shorter
lines than an encyclopaedia, a German word is longer than an English one.
Here every (language, source) group gets its own cutoffs from quantile
sketches.  Sketches merge, so every group's cutoffs are drawn towards those of its
language, and these towards the whole corpus's: the fewer documents, the more.

Steps: measure every text, sketch each ratio per group, turn quartiles into
fences, join the fences to the documents and judge them.

Defined results for odd rows: a null or blank text has no words and fails the
base rules; a null language or source is a group of its own; repeated rows are
judged one by one, all alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

WINDOW = 8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "upper_chars"]

#: Ratio of each document to judge -> the least distance that a fence keeps
#: from the upper quartile, so that uniform groups don't reject harmless texts.
RATIOS = {
    "symbols": ("try_divide(m.n_symbols, m.n_words)", 0.2),
    "repeats": ("try_divide(m.n_repeat_words, m.n_words)", 0.3),
    "upper": ("try_divide(m.upper_chars, m.word_chars)", 0.25),
    "word_length": ("try_divide(m.word_chars, m.n_words)", 4.0),
}

#: Distance of a fence from the upper quartile, in interquartile ranges.
SPREAD = 4.0
#: A group with this many documents counts as much as its language does for it, and a language as much as the whole corpus.
OWN_WEIGHT = 200


def repeated_words(words: list[bytes]) -> int:
    """Words inside any window of 8 words that occurs at least twice."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + WINDOW - max(at, end)
            end = at + WINDOW
    return covered


def measure_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The counts named in MEASURES for one whole text."""
    if not text:
        return 0, 0, 0, 0, 0, 0
    raw = text.encode()
    words = raw.split()  # bytes are split at ASCII white space only
    lines = [line for line in raw.split(b"\n") if line.strip()]
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    return (
        len(words), len(text) - without(b" \t\n\v\f\r"), without(b"#*$%&|<>"), len(lines) - len(set(lines)),
        repeated_words(words), without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    )


def _measure_batch(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(t) for t in texts], columns=MEASURES, dtype="int64")


def measure(text: Column) -> Column:
    """A struct of the counts named in MEASURES for every text."""
    kind = StructType([StructField(name, LongType()) for name in MEASURES])
    return F.pandas_udf(_measure_batch, kind)(text)


def fences(measured: DataFrame) -> DataFrame:
    """One row per (lang, source) with the highest acceptable value of every ratio.

    ``measured`` has columns lang, source and the measures ``m``.
    """
    cells = measured.where("m.n_words > 0").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(F.expr(ratio)).alias(name) for name, (ratio, _) in RATIOS.items()]
    )
    merged = [F.kll_merge_agg_double(name).alias(name) for name in RATIOS]
    languages = cells.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    everything = cells.groupBy().agg(F.sum("n").alias("n"), *merged)

    def limits(sketches: DataFrame, *keys: str) -> DataFrame:
        out = []
        for name, (_, least) in RATIOS.items():
            low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
            out.append((high + F.greatest(F.lit(least), SPREAD * (high - low))).alias(name))
        return sketches.where(F.col("n") > 0).select(*keys, "n", F.struct(*out).alias("limits"))

    def blended(wider: Column) -> Column:
        """A group's own limits and the wider ones, weighted by documents."""
        weight = F.col("n") / (F.col("n") + OWN_WEIGHT)
        return F.struct(*[(weight * F.col(f"limits.{r}") + (1 - weight) * wider[r]).alias(r) for r in RATIOS])

    overall = limits(everything).first()  # one row
    if overall is None:
        return limits(cells, "lang", "source").drop("n")
    everywhere = F.struct(*[F.lit(x).alias(name) for name, x in overall["limits"].asDict().items()])
    by_lang = limits(languages, "lang").select(F.col("lang").alias("l"), blended(everywhere).alias("wider"))
    own = limits(cells, "lang", "source").join(by_lang, F.col("lang").eqNullSafe(F.col("l")))
    return own.select("lang", "source", blended(F.col("wider")).alias("limits"))


def base_failed(m: str = "m") -> Column:
    """Too short, or mostly repeated passages, whatever the group."""
    n, repeats = F.col(f"{m}.n_words"), F.col(f"{m}.n_repeat_words")
    return (n < 20) | (100 * repeats > 30 * n)


def measure_documents(documents: DataFrame, *keep: str | Column, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The columns ``keep``, the document's lang and source, and its measures ``m``."""
    return documents.select(*keep, F.col(lang).alias("lang"), F.col(source).alias("source"), measure(F.col(text)).alias("m"))


def judge(measured: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``; the fences come from ``corpus``, by default from itself."""
    limits = fences(measured if corpus is None else corpus).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limits")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    passes = F.lit(True)
    for name, (ratio, _) in RATIOS.items():
        passes = passes & (F.expr(ratio) <= F.col(f"limits.{name}"))
    judged = measured.join(limits, same, "left").withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(passes, F.lit(False))).drop("_lang", "_source", "limits")


def keep_good(documents: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``documents`` that the rules accept, with all their columns.

    Texts are measured twice, once for the fences and once to be judged, which
    costs less than moving whole texts through a join by id.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    measured = measure_documents(documents, row, **columns)
    return judge(measured, measure_documents(documents, **columns)).where("kept").select("row.*")
