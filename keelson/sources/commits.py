"""A commit log that one writer at a time can extend.

Entry ``n`` is one small JSON file, created only if it does not exist.  Two
writers that prepared the same next entry can't both create it, so the later one
learns that its state is outdated instead of overwriting or losing a commit.
"""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


class OutdatedState(Exception):
    """The commit was prepared on a state that is no longer the latest."""


class CommitLog:
    """The log in ``folder``; one entry per commit, so it is read whole."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema

    def entries(self) -> list:
        """All entries in order, as rows of the log's schema."""
        try:
            rows = self.spark.read.schema(f"number BIGINT, {self.schema}").json(self.folder).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(rows, key=lambda row: row["number"])

    def append(self, number: int, **entry: object) -> None:
        """Write entry ``number``; raises :class:`OutdatedState` if there is one already."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{number:012d}.json")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        try:
            out = files.create(path, False)
        except Py4JJavaError as error:
            if not files.exists(path):
                raise
            raise OutdatedState(f"commit {number} was made by another writer; prepare this one again") from error
        out.write(bytearray(json.dumps({"number": number, **entry}).encode()))
        out.close()
