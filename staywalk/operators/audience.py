"""The push audience: who can be walked, their dense index and their delivery order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywalk.operators.ordering import global_row_number


def filter_known_clients(audience: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct audience clients that have at least one graph edge (no cold-start fallback)."""
    return (
        audience.select(F.col("clientId").alias("client_id"))
        .distinct()
        .join(edges.select("client_id").distinct(), "client_id", "left_semi")
    )


def lookup_client_index(audience: DataFrame, index: DataFrame) -> DataFrame:
    """Every audience row with the client's dense index, or -1 for clients without clicks."""
    return (
        audience.select(F.col("clientId").alias("client_id"), "last_date")
        .join(index, "client_id", "left")
        .select("client_id", "last_date", F.coalesce("client_idx", F.lit(-1).cast("long")).alias("client_idx"))
    )


def recent_clients(sessions: DataFrame) -> DataFrame:
    """The push audience: every client of the visits given, with the date of its latest shard as text."""
    return sessions.where(F.col("clientId").isNotNull()).groupBy("clientId").agg(
        F.date_format(F.max("date"), "yyyy-MM-dd").alias("last_date")
    )


def audience_priority(audience: DataFrame) -> DataFrame:
    """One row per client with its latest date, numbered from 0: newest first, then by id."""
    latest = audience.groupBy(F.col("clientId").alias("client_id")).agg(
        F.max("last_date").alias("last_date")
    )
    ordered = global_row_number(
        latest, [F.col("last_date").desc_nulls_last(), F.col("client_id").asc()], "position", start=0
    )
    return ordered.select("client_id", "last_date", "position")


def audience_coverage(audience: DataFrame, known: DataFrame) -> DataFrame:
    """Rows, distinct clients, walkable and unknown clients, repeats and missing dates."""
    tagged = audience.select(F.lit(True).alias("in_audience"), "clientId", "last_date").unionByName(
        known.select(
            F.lit(False).alias("in_audience"),
            F.col("client_id").alias("clientId"),
            F.lit(None).cast("string").alias("last_date"),
        )
    )
    counts = tagged.agg(
        F.count_if("in_audience").alias("audience_rows"),
        F.count_distinct(F.when(F.col("in_audience"), F.col("clientId"))).alias("audience_clients"),
        F.count_if(~F.col("in_audience")).alias("known_clients"),
        F.count_if(F.col("in_audience") & F.col("last_date").isNull()).alias("null_dates"),
    )
    return counts.select(
        "audience_rows",
        "audience_clients",
        "known_clients",
        (F.col("audience_clients") - F.col("known_clients")).alias("unknown_clients"),
        (F.col("audience_rows") - F.col("audience_clients")).alias("repeated_rows"),
        "null_dates",
    )
