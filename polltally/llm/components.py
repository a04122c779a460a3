"""Connected components of a graph that is never gathered in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polltally.session import new_run_dir


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) of every node in ``links`` (``a``, ``b``);
    a component is named by its smallest node.

    Large-star and small-star steps alternate: each hangs nodes on the smallest
    neighbour, until every component is one star. Their number grows with the
    logarithm of the longest path. Each step is written to the shared folder, so
    a lost executor costs one step at most.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")

    def stored(df: DataFrame, step: int) -> DataFrame:
        df.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    def hang(sides: DataFrame) -> DataFrame:
        """Each ``v`` and its ``u`` on the smallest of u and all v beside it."""
        least = sides.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return sides.join(least, "u")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), 0)
    before, step = state(edges), 0
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = hang(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        hung = hang(large)
        small = hung.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            hung.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
        step += 1
        edges = stored(small, step)
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
