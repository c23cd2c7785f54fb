"""Approximate answers from mergeable sketches, aggregated in one pass.

Both sketches are built per task and merged, so the shuffle carries small
fixed-size summaries instead of rows, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items the frequent-items sketch tracks.  Its count error is at most about
# 3.5 / (tracked / 0.75 rounded up to a power of two) of all rows, here
# under 0.0003 of the rows.
TRACKED_ITEMS = 10_000


def heavy_hitters(
    rows: DataFrame,
    key: Sequence[str],
    min_share: float = 0.01,
    shards: int = 64,
) -> DataFrame:
    """Keys carrying at least ``min_share`` of the rows, with estimated counts.

    Uses Spark's frequent-items sketch.  Every key with a true share of at
    least ``min_share`` is reported; keys below ``min_share`` minus twice the
    sketch error are not; estimates are within the sketch error.  The key
    columns are packed into one JSON array so any text, including
    separators, stays distinct.

    Sketches merge in a tree: each input partition builds one sketch, the
    sketches are combined in ``shards`` groups in parallel, and only those
    shard sketches reach the final task.  Merging keeps the error bound
    relative to all rows.
    """
    least = min_share - 0.0005
    # no more keys than this can reach the least share
    reported = min(TRACKED_ITEMS, int(1 / least) + 1) if least > 0 else TRACKED_ITEMS
    packed = F.to_json(F.array(*[F.col(k) for k in key]))
    shard = F.pmod(F.spark_partition_id(), F.lit(shards))
    per_shard = (
        rows.select(packed.alias("_k"), shard.alias("_shard"))
        .groupBy("_shard")
        .agg(
            F.expr(f"approx_top_k_accumulate(_k, {TRACKED_ITEMS})").alias("_sketch"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    merged = per_shard.agg(
        F.expr("approx_top_k_combine(_sketch)").alias("_sketch"), F.sum("_n").alias("_n")
    )
    items = merged.select(
        F.explode(F.expr(f"approx_top_k_estimate(_sketch, {reported})")).alias("_i"), "_n"
    )
    cut = F.col("_n") * F.lit(least)
    fields = F.from_json(F.col("_i")["item"], "array<string>")
    return items.where(F.col("_i")["count"] >= cut).select(
        *[F.get(fields, i).alias(k) for i, k in enumerate(key)],
        F.col("_i")["count"].cast("bigint").alias("est_messages"),
    )


def distinct_count_by(
    rows: DataFrame,
    group: Sequence[str],
    counted: Sequence[str],
    name: str,
    lg_config_k: int = 14,
    shards: int = 64,
) -> DataFrame:
    """Approximate number of distinct ``counted`` tuples per ``group`` (HLL sketches).

    ``lg_config_k`` = 14 gives a relative standard error near 0.8%; small
    counts are kept exactly.  Copies do not change a distinct count, so no
    deduplication is needed.  Sketches merge in a tree: one per (group,
    input-partition shard), then one union per group, so a hot group's
    final task receives at most ``shards`` sketches.
    """
    packed = F.to_json(F.array(*[F.col(c) for c in counted]))
    shard = F.pmod(F.spark_partition_id(), F.lit(shards))
    per_shard = rows.select(*group, packed.alias("_v"), shard.alias("_shard")).groupBy(*group, "_shard").agg(
        F.hll_sketch_agg("_v", lg_config_k).alias("_sketch")
    )
    return per_shard.groupBy(*group).agg(F.hll_sketch_estimate(F.hll_union_agg("_sketch")).alias(name))
