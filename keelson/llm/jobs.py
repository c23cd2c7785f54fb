"""Runnable jobs of the training-data operations: ``job(spark, data_dir)``.

``data_dir`` holds the tables as ``<name>.parquet``, a file or a folder each.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (
    alignment, chat, decontamination, lexical_search, main_text, mixing, near_duplicates, packing, quality, repeats, token_files, warc,
)
from keelson.workspace import fresh_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")

#: Target shares of the tokens, by what the labels say about a document.  Toxic ones go, however few they are.
MIX = {"good": 0.96, "poor": 0.04, "toxic": 0.0}


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read back, so that later steps don't compute it again."""
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the rules keep it."""
    measured = quality.measure_documents(_table(spark, data_dir, "documents"), "doc_id")
    judged = quality.judge(saved(measured, "quality-measures"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"m.{c}" for c in counts], "base_failed", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    documents, benchmark = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    items = F.array_sort(F.col("items").cast("array<string>"))
    return decontamination.contamination(documents, benchmark).select(
        F.col("doc").alias("doc_id"), "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_id_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files and describe each document as read back."""
    definition = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, definition)
    return token_files.read_documents(spark, path, with_ids=False)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and describe each record as read back."""
    path = fresh_dir(spark, "warc")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    records = warc.read_archives(spark, path)
    http = F.octet_length(F.substring_index(F.col("block").cast("string"), "\r\n\r\n", 1)) + 4
    payload = F.substring("block", http + 1, F.octet_length("block"))
    revisit = warc.header("head", "WARC-Type") == "revisit"

    def page(name: str) -> Column:
        return F.regexp_extract(warc.header("head", name), r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(revisit, warc.header("head", "X-Payload-Length").try_cast("long")).otherwise(F.octet_length(payload)).alias("payload_bytes"),
        F.when(revisit, F.substring_index(warc.header("head", "WARC-Payload-Digest"), ":", -1)).otherwise(F.sha1(payload)).alias("payload_digest"),
        warc.header("head", "WARC-Type").alias("record_type"), F.when(revisit, page("WARC-Refers-To")).alias("refers_to"),
    )


def domain_labels(labels: DataFrame) -> DataFrame:
    """The domain of every labelled document: toxic, else of poor quality, else good."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use every document so that the domains meet their target shares."""
    labels = domain_labels(_table(spark, data_dir, "labels"))
    mixed = mixing.mix(_table(spark, data_dir, "documents"), labels, MIX)
    shares = [F.col("p")[i].alias(f"p_{name}") for i, name in enumerate(MIX)]
    return mixed.select(F.col("doc").alias("doc_id"), "n_words", *shares, "rate", "copies")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and describe each as read back."""
    return chat.describe(chat.training_texts(chat.conversations(conversations)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, named by its smallest id."""
    found = near_duplicates.groups(_table(spark, data_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), F.col("group").alias("group_id"), (F.col("doc") == F.col("group")).alias("kept"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least 50 words that occur more than once in the documents."""
    found = repeats.repeated_passages(_table(spark, data_dir, "documents"))
    return found.select(
        F.col("doc").alias("doc_id"), F.col("start").alias("first_word"), (F.col("end") - F.col("start")).alias("n_words"),
        F.col("other").alias("other_doc_id"), F.col("other_start").alias("other_first_word"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and say where every piece goes."""
    definition = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    return packing.pack(_table(spark, data_dir, "documents"), definition)


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers stand for each other in every document."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    definition, model = (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()
    return alignment.align(_table(spark, data_dir, "documents"), definition, model)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that score highest for every benchmark item."""
    return lexical_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
