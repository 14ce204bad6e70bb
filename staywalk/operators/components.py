"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywalk.runtime import materialize


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest reachable id) for every id in ``links(a, b)``.

    Alternates two steps until nothing changes: each node points its larger neighbours, then its
    smaller ones, to the smallest node it knows. The number of rounds grows with the logarithm of
    the longest chain, and no step gathers a node's neighbours. Each round is written to the
    shared checkpoint folder, so that a lost executor repeats one round at most.
    """
    links = materialize(links.where("a != b").select("a", "b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.selectExpr("b as a", "a as b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").selectExpr("b as a", "m as b")
        large = large.where("a != b").distinct()
        # Each row now points from a larger to a smaller node.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.selectExpr("b as a", "m as b").where("a != b").unionByName(least.selectExpr("a", "m as b"))
        links = materialize(small.distinct(), "links")
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.selectExpr("a as id", "b as component").unionByName(roots)
