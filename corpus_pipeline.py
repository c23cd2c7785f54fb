"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes (spark, docs, data_dir) and returns what goes on.  All but the
last return documents with their columns; ``run`` writes each stage's result to
the shared folder and hands it to the next.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from keelson.llm import decontamination, jobs, mixing, near_duplicates, quality, token_files
from keelson.workspace import fresh_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the adaptive quality rules reject."""
    return quality.keep_good(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Use documents as often as the target shares of the domains ask for."""
    labels = jobs.domain_labels(spark.read.parquet(f"{data_dir}/labels.parquet"))
    return mixing.apply_mix(docs, mixing.mix(docs, labels, jobs.MIX))


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token-id files and list the documents in them."""
    path = fresh_dir(spark, "corpus-tokens")
    token_files.write_token_files(docs, path, Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    return token_files.read_documents(spark, path, with_ids=False)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("mixing to target weights", source_mixing),
    ("token-id files", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs, path = spark.read.parquet(f"{data_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        out = stage(spark, docs, data_dir)
        out.write.parquet(f"{path}/{number}")
        docs = spark.read.schema(out.schema).parquet(f"{path}/{number}")
    return docs
