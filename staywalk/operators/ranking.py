"""Turning visit counts or expected visits into ranked product lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywalk.config import MIN_LIST_SIZE, TOP_K


def ranked_lists(scored: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` products of each client in ``order``, as an ordered array ``reco``.

    Each client's group holds at most walks x length products, and the row-number filter keeps
    only ``k`` of them while sorting.
    """
    w = Window.partitionBy("client_id").orderBy(*order)
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.groupBy("client_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "product_id"))).alias("ranked")
    ).select("client_id", F.transform("ranked", lambda r: r["product_id"]).alias("reco"))


def top_k_recommendations(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Most visited first; equal visits keep the order of first visit."""
    return ranked_lists(counts, [F.col("visits").desc(), F.col("first_seen").asc()], k)


def filter_min_list_size(recos: DataFrame, n: int = MIN_LIST_SIZE) -> DataFrame:
    return recos.where(F.size("reco") >= n)


def expected_top_k(expected: DataFrame, k: int = TOP_K, n: int = MIN_LIST_SIZE) -> DataFrame:
    """Largest expected visits first; values equal to 9 decimals by product id."""
    lists = ranked_lists(
        expected, [F.round("expected", 9).desc(), F.col("product_id").asc()], k
    )
    enough = expected.groupBy("client_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= n)
    return lists.join(enough.select("client_id"), "client_id", "left_semi")
