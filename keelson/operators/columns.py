"""Line up, flatten and fill columns so two inputs can be combined.

These are thin compositions of ``select``/``cast``/``na.fill`` that the jobs
use to make inputs agree on names, order and types before a union.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, schema: StructType | str, try_cast: bool = False) -> DataFrame:
    """Select the schema's columns in its order and types.

    Columns the frame lacks are added as typed NULLs; extra columns are
    dropped.  With ``try_cast`` values that do not convert become NULL
    instead of failing (for untrusted text).
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    have = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            c = F.col(field.name)
            c = c.try_cast(field.dataType) if try_cast else c.cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def flatten(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column by its fields as top-level columns."""
    others = [F.col(c) for c in df.columns if c != column]
    return df.select(*others, f"{column}.*")


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs per column with a default of the column's type (dates too)."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )
