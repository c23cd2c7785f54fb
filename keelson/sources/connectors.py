"""Options for the external stores' own Spark connectors.

The jobs run on plain Spark tables.  Where a deployment has the Kafka,
Cassandra or HBase connector on its classpath, these helpers produce the
reader and writer settings for the same data, so the operators can run
against the live stores.  They are exercised here only as option values:
the connectors are not part of Spark and no live store is reachable.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.cells import ColumnMapping

KAFKA_FORMAT = "kafka"
CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"
HBASE_FORMAT = "org.apache.hadoop.hbase.spark"


Offsets = dict[int, int] | str | None


def kafka_starting_offsets(topic: str, offsets: Offsets) -> str:
    """``startingOffsets`` for Kafka: ``earliest`` (also for None), ``latest``, or JSON of per-partition offsets."""
    if offsets is None or isinstance(offsets, str):
        if offsets not in (None, "earliest", "latest"):
            raise ValueError(f"a stream starts at 'earliest', 'latest' or given offsets, not {offsets!r}")
        return offsets or "earliest"
    return json.dumps({topic: {str(p): int(o) for p, o in sorted(offsets.items())}})


def kafka_source_options(servers: str, topic: str, offsets: Offsets = None) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` subscribing to one topic.

    ``offsets`` are the per-partition starting offsets (for example those a
    job recorded at its first start), or ``latest`` to skip what is there at the
    first start; None starts from the earliest.
    """
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": kafka_starting_offsets(topic, offsets),
        "failOnDataLoss": "true",
    }


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, offsets: Offsets = None) -> DataFrame:
    """The topic as a stream with Kafka's record schema (needs the Kafka connector)."""
    return spark.readStream.format(KAFKA_FORMAT).options(**kafka_source_options(servers, topic, offsets)).load()


def cassandra_options(keyspace: str, table: str, host: str) -> dict[str, str]:
    """Writer options for a Cassandra table; the host goes to the writer itself."""
    return {"keyspace": keyspace, "table": table, "spark.cassandra.connection.host": host}


def hbase_mapping(mapping: ColumnMapping) -> str:
    """``hbase.columns.mapping`` text for a column mapping (``name TYPE family:qualifier``)."""
    entries = [f"{mapping.key} {mapping.key_type} :{mapping.key}"]
    entries += [f"{c.name} {c.type} {c.family}:{c.qualifier}" for c in mapping.columns]
    return ", ".join(entries)


def hbase_options(table: str, mapping: ColumnMapping, connection: dict[str, str] | None = None) -> dict[str, str]:
    """Reader and writer options for an HBase table under a column mapping.

    ``connection`` holds the store's own settings, such as its ZooKeeper quorum;
    all of them are passed on.
    """
    return {**(connection or {}), "hbase.table": table, "hbase.columns.mapping": hbase_mapping(mapping)}


def cassandra_counter_writer(keyspace: str, table: str, host: str, key=("fname", "lname", "url", "product")):
    """A ``foreachBatch`` function adding each micro-batch to a Cassandra counter table.

    Increments are summed per key inside the batch first, so each key gets
    one counter update per batch.  Cassandra counter updates are not
    idempotent: a retried batch adds again.  Where exactly-once totals
    matter, use the batch-keyed counter table of ``keelson.operators.counters``.
    Needs the Cassandra connector on the classpath.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        summed = batch.groupBy(*key).agg(F.sum(F.col("cnt").cast("bigint")).alias("cnt"))
        summed.write.format(CASSANDRA_FORMAT).options(**cassandra_options(keyspace, table, host)).mode("append").save()

    return write


def read_hbase(spark: SparkSession, table: str, mapping: ColumnMapping, connection: dict[str, str] | None = None) -> DataFrame:
    """Typed rows of a live HBase table under ``mapping`` (needs the HBase connector)."""
    return spark.read.format(HBASE_FORMAT).options(**hbase_options(table, mapping, connection)).load()


def write_hbase(rows: DataFrame, table: str, mapping: ColumnMapping, connection: dict[str, str] | None = None) -> None:
    """Write rows to a live HBase table under ``mapping``; a row key written again
    replaces its cells (needs the HBase connector)."""
    rows.write.format(HBASE_FORMAT).options(**hbase_options(table, mapping, connection)).save()
