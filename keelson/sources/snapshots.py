"""Tables that are replaced by writing a new snapshot, never in place.

A job cannot overwrite the files it is reading, and a reader should never
see a half-written table.  A snapshot table is a folder holding snapshot
folders and a commit log.  A commit writes the next snapshot into a folder of
its own, then appends one log entry naming it; the current table is the
snapshot of the last entry.  A crash before the entry leaves the previous
snapshot current, and the retried commit writes to a new folder beside the
abandoned one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from keelson.sources.commits import CommitLog


class SnapshotTable:
    """A replaceable table at ``root`` (see module doc)."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """Open the table at ``root``; ``new`` says the folder was just made
        empty by the caller, so there is no log to read."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/_log", "batch_id BIGINT, path STRING, committed_at TIMESTAMP")
        self._entries: list | None = [] if new else None

    def entries(self) -> list:
        """The commits that this object builds on: number, batch_id, path, committed_at."""
        if self._entries is None:
            self._entries = self.log.entries()
        return self._entries

    def current_path(self) -> str | None:
        return self.entries()[-1]["path"] if self.entries() else None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no snapshot committed under {self.root}")
        return self.spark.read.parquet(path)

    def applied_batches(self) -> set[int]:
        """Batch ids recorded by earlier commits."""
        return {e["batch_id"] for e in self.entries() if e["batch_id"] is not None}

    def commit(self, rows: DataFrame, batch_id: int | None = None) -> str:
        """Write ``rows`` as the next snapshot and make it current; returns its path.

        Refused with :class:`~keelson.sources.commits.OutdatedState` if another
        writer committed since this object read the log.
        """
        number = len(self.entries())
        path = f"{self.root}/snapshot={number:08d}-{uuid.uuid4().hex[:8]}"
        rows.write.mode("errorifexists").parquet(path)
        entry = {"batch_id": batch_id, "path": path}
        self.log.append(number, **entry, committed_at=dt.datetime.now(dt.timezone.utc).isoformat())
        self._entries = [*self.entries(), entry]
        return path
