"""Which products the viewers of a product are drawn to: the graph's two-step walk between products.

The similarity of q to p is the chance that a walk from p to one of its clients, and on to one of that
client's products, ends at q. Summed over clients this is a product of the sparse graph with itself: every
two products of a client make a pair.

A client with very many products would make all its pairs in one task. Its products are therefore dealt
into parts, and each two parts meet under a key of their own, so a task gets pairs of a bounded number
whoever they come from. Sums are combined before they are shuffled, and each task sends on only the best
few of a product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywalk.config import TOP_K

# Products of one client that meet those of another part: at most about a million pairs for each key.
PART_PRODUCTS = 1_000
# Similarities are compared after rounding to this many decimals.
SIMILARITY_DIGITS = 9

MEETING = ["country", "client_id", "first_part", "second_part"]


def dealt_sides(edges: DataFrame, part_products: int = PART_PRODUCTS) -> tuple[DataFrame, DataFrame]:
    """The first and the second products of all pairs, to be joined on ``MEETING``.

    ``to_client`` is the chance to go from the first product to the client, ``to_product`` that from the
    client to the second.
    """
    weights = edges.select("country", "client_id", "product_id", "weight")
    clients = weights.groupBy("country", "client_id").agg(
        F.sum("weight").alias("client_total"), F.ceil(F.count("*") / part_products).cast("int").alias("parts")
    )
    products = weights.groupBy("country", "product_id").agg(F.sum("weight").alias("product_total"))
    placed = weights.join(clients, ["country", "client_id"]).withColumn(
        "part", F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int")
    )
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    first = placed.join(products, ["country", "product_id"]).select(
        "country", "client_id", "product_id", (F.col("weight") / F.col("product_total")).alias("to_client"),
        F.col("part").alias("first_part"), every.alias("second_part"),
    )
    second = placed.select(
        "country", "client_id", F.col("product_id").alias("similar_id"),
        (F.col("weight") / F.col("client_total")).alias("to_product"), F.col("part").alias("second_part"), every.alias("first_part"),
    )
    return first, second


def product_pairs(edges: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """``country``, ``product_id``, ``similar_id`` and ``similarity`` of every two products with a common client.

    A product is paired with itself too; then its similarities sum to 1. ``edges`` holds one positive
    ``weight`` for each country, client and product, and is read several times, so it should be stored.
    """
    first, second = dealt_sides(edges, part_products)
    return first.join(second, MEETING).groupBy("country", "product_id", "similar_id").agg(
        F.sum(F.col("to_client") * F.col("to_product")).alias("similarity")
    )


def similar_products(edges: DataFrame, k: int = TOP_K, part_products: int = PART_PRODUCTS) -> DataFrame:
    """The ``k`` most similar other products of every product in each country, by ``rank`` from 1.

    Equal similarities go by ``similar_id``. A product whose viewers saw nothing else there has no row.
    """
    others = product_pairs(edges, part_products).where("product_id != similar_id")
    best = Window.partitionBy("country", "product_id").orderBy(F.round("similarity", SIMILARITY_DIGITS).desc(), "similar_id")
    return (
        others.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("country", "product_id", "similar_id", "rank", "similarity")
    )
