"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navlens.session import stage_table


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: columns ``node`` and ``root``, its smallest node.

    ``edges`` has two bigint columns. Each round ties the larger neighbours of every
    node, then the smaller ones, to the smallest node around it; the number of rounds
    grows with the logarithm of the graph's size. Only sums travel to the driver.
    """
    a, b = edges.columns
    now = stage_table(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "edges")
    state = None
    while True:
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.greatest("v", "m").alias("a"), F.least("v", "m").alias("b")).union(
            least.select("u", "m")).toDF("u", "v").where("u > v").distinct()
        now = stage_table(small, "edges")
        new = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            break
        state = new
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).union(now.select("v", "v").distinct())
