"""Customers whose name is spelled in several ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def matching_form(names: pd.Series) -> pd.Series:
    """Names without outer spaces (U+0020), with full case folding, composed.

    Spark has neither Unicode normalization nor full case folding, so this runs in
    Python; call it on distinct names.  NULL stays NULL.
    """
    def form(name: str | None) -> str | None:
        return None if name is None else unicodedata.normalize("NFC", unicodedata.normalize("NFD", name.strip(" ")).casefold())

    return names.map(form)


def matched_totals(sales: DataFrame) -> DataFrame:
    """Per customer in matching form: summed cnt, messages, and how many spellings the name has.

    Sales are summed per exact spelling first, so each spelling is folded once and
    a busy customer reaches the shuffles as a few rows.
    """
    spelled = sales.groupBy("fname", "lname").agg(F.sum(F.col("cnt").cast("bigint")).alias("cnt"), F.count(F.lit(1)).alias("messages"))
    folded = spelled.select(matching_form("fname").alias("fname"), matching_form("lname").alias("lname"), "cnt", "messages")
    return folded.groupBy("fname", "lname").agg(F.sum("cnt").alias("cnt"), F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("spellings"))
