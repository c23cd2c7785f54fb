"""Connected components of a graph in tables, without collecting any part of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.workspace import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, for every node in ``links`` (a, b).

    Each round hooks every root to the smallest root it has a link to, and then
    shortens all paths to the roots.  Rounds grow with the logarithm of the
    longest path.  Tables in the shared folder carry each round's result, so a
    lost executor costs no more than the current round.
    """
    spark = links.sparkSession
    work = fresh_dir(spark, "components")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work}/{name}")

    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    roots = saved(nodes.select("node", F.col("node").alias("root")), "roots-0")
    edges, k = links.select("a", "b"), 0
    while True:
        k += 1
        a, b = roots.select(F.col("node").alias("a"), F.col("root").alias("ra")), roots.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        edges = edges.join(a, "a").join(b, "b").where("ra != rb").select(F.greatest("ra", "rb").alias("a"), F.least("ra", "rb").alias("b"))
        edges = saved(edges.distinct(), f"edges-{k}")
        if edges.isEmpty():
            return roots
        hooks = saved(edges.groupBy("a").agg(F.min("b").alias("to")), f"hooks-{k}")
        for step in range(64):
            further = hooks.select(F.col("a").alias("to"), F.col("to").alias("next"))
            longer = hooks.join(further, "to", "left").select("a", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved"))
            longer = saved(longer, f"hooks-{k}-{step}")
            hooks = longer.drop("moved")
            if longer.where("moved").isEmpty():
                break
        moved = roots.join(hooks.withColumnRenamed("a", "root"), "root", "left")
        roots = saved(moved.select("node", F.coalesce("to", "root").alias("root")), f"roots-{k}")
