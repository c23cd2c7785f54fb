"""Declared schemas of the warehouse tables and a reader that enforces them.

Reading with a declared schema instead of inferring one keeps a job's types
stable when a file is written differently, and lets Spark prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Kafka's fixed record layout, as archived messages are stored.
TOPIC_MESSAGES = (
    "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
    "`timestamp` TIMESTAMP, timestampType INT"
)
# One row per (micro-batch, topic partition) of a streaming job's progress.
OFFSET_LOG = (
    "query_name STRING, batch_id BIGINT, topic STRING, `partition` INT, "
    "start_offset BIGINT, end_offset BIGINT, planned_at TIMESTAMP, committed BOOLEAN"
)
# Stored type-2 employee history; dates are text as loaded.
STAFF_HISTORY = (
    "emp_id BIGINT, employee_name STRING, designation STRING, eff_start_date STRING, "
    "eff_end_date STRING, change_id BIGINT"
)
# Incoming employee changes in load batches.
STAFF_CHANGES = (
    "change_id BIGINT, emp_id BIGINT, employee_name STRING, designation STRING, "
    "eff_start_date STRING, batch_id INT, loaded_at TIMESTAMP"
)
# Relational person table.
PEOPLE = "id BIGINT, name STRING, age BIGINT, dob STRING"
# Wide-column store, one row per cell version.
PERSON_CELLS = "row_key STRING, family STRING, qualifier STRING, value STRING, version BIGINT"
# Orders and their items, the parts that jobs here read.
ORDERS = "o_orderkey BIGINT, o_custkey BIGINT, o_orderdate TIMESTAMP, o_orderpriority STRING"
LINEITEM = "l_orderkey BIGINT, l_linenumber INT, l_shipdate TIMESTAMP"

SCHEMAS = {
    "topic_messages": TOPIC_MESSAGES,
    "offset_log": OFFSET_LOG,
    "staff_history": STAFF_HISTORY,
    "staff_changes": STAFF_CHANGES,
    "people": PEOPLE,
    "person_cells": PERSON_CELLS,
    "orders": ORDERS,
    "lineitem": LINEITEM,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
