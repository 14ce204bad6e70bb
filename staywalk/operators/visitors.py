"""Which browser cookies belong to one visitor, told by shared logins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywalk.operators.components import components

# The custom dimension that holds the id of the user who is logged in, and values that are no id.
USER_DIMENSION = 2
NO_USER = ("", "NaN", "None", "Not Applicable")


def client_users(sessions: DataFrame) -> DataFrame:
    """Distinct (client_id, user_id) of all hits; both are compared exactly as written."""
    dimensions = sessions.where("clientId is not null").select("clientId", F.explode("hits.customDimensions").alias("held"))
    values = dimensions.select(F.col("clientId").alias("client_id"), F.explode("held").alias("d")).where(F.col("d.index") == USER_DIMENSION)
    users = values.select("client_id", F.col("d.value").alias("user_id"))
    return users.where((F.trim("user_id") != "") & ~F.col("user_id").isin(*NO_USER)).distinct()


def link_visitors(clients: DataFrame, users: DataFrame) -> DataFrame:
    """``visitor_id`` (the smallest client id), ``clients`` and ``user_ids`` of the visitor behind each client.

    ``clients`` holds every ``client_id`` once. Clients are one visitor if they share a user id in ``users``,
    directly or through a chain of others. One without a user id stands alone.
    """
    # Both kinds of ids are nodes of one graph; clients sort before users.
    links = users.select(F.concat(F.lit("c"), "client_id").alias("a"), F.concat(F.lit("u"), "user_id").alias("b"))
    found = components(links)
    is_client = F.col("id").startswith("c")
    sizes = found.groupBy("component").agg(F.count_if(is_client).alias("clients"), F.count_if(~is_client).alias("user_ids"))
    members = found.where(is_client).select(F.expr("substring(id, 2)").alias("client_id"), "component")
    linked = clients.select("client_id").join(members, "client_id", "left").join(sizes, "component", "left")
    return linked.select(
        "client_id",
        F.coalesce(F.expr("substring(component, 2)"), "client_id").alias("visitor_id"),
        F.coalesce("clients", F.lit(1)).cast("long").alias("clients"),
        F.coalesce("user_ids", F.lit(0)).cast("long").alias("user_ids"),
    )
