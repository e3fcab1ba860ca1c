"""Connected components of links between documents, found by Spark without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node with a link to another; links are pairs a, b.

    Alternates two steps until nothing changes: each node's larger neighbours move to its smallest neighbour, then
    its smaller ones do. Long chains halve each time, so the rounds grow with the logarithm of a component's size.
    """
    stars = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root").distinct()
    state = None
    while True:
        stars = materialize(stars)
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).head()
        if found == state:
            return stars
        state = found
        both = stars.union(stars.select("root", "node")).toDF("u", "v")
        smallest = both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
        moved = both.where("v > u").join(smallest, "u").select(F.col("v").alias("node"), F.col("m").alias("root"))
        lowest = moved.groupBy("node").agg(F.min("root").alias("m"))
        # A node keeps its lowest root; its other roots get linked to that one.
        stars = moved.join(lowest, "node").select(
            F.when(F.col("root") == F.col("m"), F.col("node")).otherwise(F.col("root")).alias("node"),
            F.col("m").alias("root")).distinct()
