"""Products for clients who searched but viewed nothing that a walk could start from.

The booking model sees only a product's features and a search's four values. Products with equal features
and searches with equal values therefore score alike, so the model runs once for each kind of search and
kind of product, and never for each client and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywalk.config import PRODUCT_FEATURES, SEARCH_FEATURES, TOP_K
from staywalk.functions.columns import int_or_zero
from staywalk.operators.features import LATEST_ORDER
from staywalk.operators.scoring import score_propensity
from staywalk.runtime import materialize, shuffle_partitions

# Decimals at which predictions count as equal when ranking products.
RANK_DIGITS = 9


def product_profiles(product_pages: DataFrame) -> DataFrame:
    """``product_id``, ``viewers`` (distinct clients) and the integer features of its latest view by any client."""
    latest = F.max(F.struct(*LATEST_ORDER, "client_id", *PRODUCT_FEATURES)).alias("latest")
    pairs = product_pages.where("product_id is not null").groupBy("product_id", "client_id").agg(latest)
    products = pairs.groupBy("product_id").agg(F.max("latest").alias("latest"), F.count("*").alias("viewers"))
    return products.select("product_id", "viewers", *[int_or_zero(f"latest.{c}").alias(c) for c in PRODUCT_FEATURES])


def cold_clients(audience: DataFrame, preferences: DataFrame, edges: DataFrame) -> DataFrame:
    """The search preferences of audience clients that searched and have no edge."""
    clients = audience.select(F.col("clientId").alias("client_id")).distinct()
    return clients.join(preferences, "client_id").join(edges.select("client_id").distinct(), "client_id", "left_anti")


def cold_start_recommendations(clients: DataFrame, products: DataFrame, model: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` products that each client would most likely book: ``client_id``, ``rank``, ``product_id``, ``prediction``.

    ``clients`` holds search preferences and ``products`` the profiles of the candidates. Equal predictions
    are ranked by viewers, then by ``product_id``. Clients with equal preferences get equal lists.
    """
    clients = materialize(clients, "cold-clients")
    popular = [F.col("viewers").desc(), F.col("product_id")]
    # Products of a kind score alike, so only its k most viewed can be listed.
    own = Window.partitionBy(*PRODUCT_FEATURES).orderBy(*popular)
    products = materialize(products.withColumn("place", F.row_number().over(own)).where(F.col("place") <= k), "candidates")

    # Every kind of search meets every kind of product, dealt over the tasks by the latter.
    tasks = shuffle_partitions(clients.sparkSession)
    kinds = products.where("place = 1").withColumn("task", F.pmod(F.xxhash64("product_id"), F.lit(tasks)).cast("int"))
    searches = clients.select(*SEARCH_FEATURES).distinct().withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    keys = [*SEARCH_FEATURES, *PRODUCT_FEATURES]
    pairs = searches.join(kinds, "task").select(*keys, "viewers", "product_id")
    scored = score_propensity(pairs, model, [*keys, "viewers", "product_id"])

    # A kind behind k others, each judged by its most viewed product, has none among the first k.
    best = Window.partitionBy(*SEARCH_FEATURES).orderBy(F.round("prediction", RANK_DIGITS).desc(), *popular)
    kinds = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    listed = kinds.select(*keys, "prediction").join(products, list(PRODUCT_FEATURES))
    listed = listed.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    lists = listed.groupBy(*SEARCH_FEATURES).agg(F.collect_list(F.struct("rank", "product_id", "prediction")).alias("list"))
    return clients.join(lists, list(SEARCH_FEATURES)).select("client_id", F.inline("list"))
