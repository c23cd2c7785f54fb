import datetime as dt
import json

import pytest

from keelson.operators.columns import conform, fill_nulls, flatten
from keelson.sources import connectors


def test_conform_lines_up_a_union(spark):
    history = spark.createDataFrame([(1, "a", "2000-01-01", "2005-01-01")], "emp_id BIGINT, name STRING, s STRING, e STRING")
    changes = spark.createDataFrame([("b", 1, "2005-01-01")], "name STRING, emp_id INT, s STRING")
    schema = "emp_id BIGINT, name STRING, s DATE, e DATE"
    both = conform(history, schema).unionByName(conform(changes, schema))
    assert both.schema.simpleString() == "struct<emp_id:bigint,name:string,s:date,e:date>"
    assert sorted(map(tuple, both.collect())) == [(1, "a", dt.date(2000, 1, 1), dt.date(2005, 1, 1)), (1, "b", dt.date(2005, 1, 1), None)]
    bad = spark.createDataFrame([("x",)], "s STRING")
    assert conform(bad, "s DATE", try_cast=True).first()[0] is None


def test_flatten_and_fill(spark):
    df = spark.createDataFrame([(1, ("a", None))], "id INT, data STRUCT<f: STRING, d: DATE>")
    flat = flatten(df, "data")
    assert flat.columns == ["id", "f", "d"]
    filled = fill_nulls(flat, {"d": "2099-12-31"})
    assert filled.first()["d"] == dt.date(2099, 12, 31)
    assert filled.schema["d"].dataType.simpleString() == "date"


def test_kafka_options():
    opts = connectors.kafka_source_options("broker:9092", "sales", {1: 20, 0: 10})
    assert opts["subscribe"] == "sales"
    assert json.loads(opts["startingOffsets"]) == {"sales": {"0": 10, "1": 20}}
    assert connectors.kafka_source_options("b", "t")["startingOffsets"] == "earliest"
    assert connectors.kafka_source_options("b", "t", "latest")["startingOffsets"] == "latest"
    with pytest.raises(ValueError):
        connectors.kafka_source_options("b", "t", "newest")
