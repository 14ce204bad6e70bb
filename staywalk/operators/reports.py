"""Monitoring reports: product reach, list eligibility and the hit rate of delivered lists."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywalk.config import as_date
from staywalk.operators.ordering import prefix_sum
from staywalk.runtime import materialize
from staywalk.sources.catalogs import listed_pairs

# log2 of the sketch's register count: relative error about 1.04 / sqrt(2^14) = 0.8%.
VIEWER_SKETCH_LG_K = 14


def approx_viewers(clicks: DataFrame, lg_k: int = VIEWER_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct viewers of each (product_id, country) from mergeable HLL sketches.

    Each task builds partial sketches that are merged after the shuffle, so a popular product
    costs one sketch per task, not one row per viewer. Small sets are counted exactly by the
    sketch's list mode.
    """
    return clicks.groupBy("product_id", "country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", lg_k)).alias("viewers")
    )


def hit_rate(lists: DataFrame, purchases: DataFrame) -> DataFrame:
    """Listed clients, those who bought anything in the horizon, and those who bought a listed product.

    ``purchases`` holds distinct (client_id, product_id) pairs of the horizon.
    """
    listed = lists.select("client_id", F.explode("reco").alias("product_id"))
    buyers = lists.select("client_id").join(purchases.select("client_id").distinct(), "client_id", "left_semi")
    hits = listed.join(purchases, ["client_id", "product_id"], "left_semi").select("client_id").distinct()
    tagged = (
        lists.select(F.lit("listed").alias("tag"))
        .unionByName(buyers.select(F.lit("buyer").alias("tag")))
        .unionByName(hits.select(F.lit("hit").alias("tag")))
    )
    return tagged.agg(
        F.count_if(F.col("tag") == "listed").alias("listed_clients"),
        F.count_if(F.col("tag") == "buyer").alias("buyers"),
        F.count_if(F.col("tag") == "hit").alias("hits"),
    )


def booking_paths(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """What each buyer viewed before booking a property.

    Both inputs have (client_id, hit_sec, product_id). One row per purchased (client_id, product_id):
    ``booked_sec`` (its first purchase), ``first_view_sec`` and ``views`` of that product before, and
    ``other_products`` (distinct others viewed before). Hits without a time do not count. Other
    products come from a running count over each client's first views, so a client with many
    views and purchases needs one row for each and not one for each pair.
    """
    key = ["client_id", "product_id"]
    views = materialize(views.where("hit_sec is not null").select(*key, "hit_sec").distinct(), "views")
    booked = purchases.where("hit_sec is not null").groupBy(*key).agg(F.min("hit_sec").alias("booked_sec"))
    booked = materialize(booked, "booked")
    own = booked.join(views, key).where("hit_sec < booked_sec").groupBy(*key)
    own = own.agg(F.min("hit_sec").alias("first_view_sec"), F.count("*").alias("views"))
    # At equal seconds a purchase comes first: only earlier views count.
    firsts = views.groupBy(*key).agg(F.min("hit_sec").alias("sec"), F.lit(1).alias("viewed"))
    events = booked.select(*key, F.col("booked_sec").alias("sec"), F.lit(0).alias("viewed")).unionByName(firsts)
    seen = prefix_sum(materialize(events, "events"), ["client_id"], ["sec", "viewed", "product_id"], "viewed", "seen", stored=True)
    paths = booked.join(seen.where("viewed = 0").select(*key, "seen"), key).join(own, key, "left")
    count = F.coalesce("views", F.lit(0))
    return paths.select(
        *key, "booked_sec", "first_view_sec", count.alias("views"),
        (F.col("seen") - F.when(count > 0, 1).otherwise(0)).cast("long").alias("other_products"),
    )


def unlisted_products(clicks: DataFrame, main: DataFrame, partner: DataFrame, day) -> DataFrame:
    """Clicked products that neither catalog lists on ``day``, whose clicks a run therefore loses.

    ``clicks`` and ``clients`` tell how much is lost. ``listed_as`` is the listed product that differs only
    in case or in spaces around it, and ``last_listed`` the latest earlier day that listed the product as
    it is. Clicks without a time don't count.
    """
    pairs = listed_pairs(main, partner).select("product_id", "day").distinct()
    listed = pairs.where(F.col("day") == F.lit(as_date(day))).select("product_id")

    def plain(name: str) -> Column:
        return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)

    lost = clicks.where("hit_sec is not null").join(listed, "product_id", "left_anti")
    lost = lost.groupBy("product_id").agg(F.count("*").alias("clicks"), F.count_distinct("client_id").alias("clients"))
    similar = listed.groupBy(plain("product_id").alias("plain")).agg(F.min("product_id").alias("listed_as"))
    before = pairs.where(F.col("day") < F.lit(as_date(day))).groupBy("product_id").agg(F.max("day").alias("last_listed"))
    return (
        lost.withColumn("plain", plain("product_id")).join(similar, "plain", "left").join(before, "product_id", "left")
        .select("product_id", "clicks", "clients", "listed_as", "last_listed")
    )
