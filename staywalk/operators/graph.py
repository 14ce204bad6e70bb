"""Per-country weighted client-product graphs as edge tables.

Every country's graph is a set of rows keyed by ``country``; nothing loops over countries. Each
node's neighbours are ordered by id as text, and an edge covers the interval ``[lo, hi)`` of its
node's cumulative weight, so that a uniform draw in ``[0, total)`` picks a neighbour with
probability proportional to its weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywalk.operators.ordering import global_row_number, prefix_sum

CLIENT = "client"
PRODUCT = "product"


def bucket_width():
    """Bucket width of a node's weight range: ceil(total / degree), at least 1."""
    return F.expr("(total + degree - 1) div degree")


def dense_client_index(affinity: DataFrame) -> DataFrame:
    """Numbers the distinct clients 1..N in ascending text order of their ids."""
    clients = affinity.select("client_id").distinct()
    return global_row_number(clients, ["client_id"], "client_idx")


def positive_edges(weighted: DataFrame) -> DataFrame:
    return weighted.where(F.col("weight") >= 1)


def client_product_edges(edges: DataFrame, index: DataFrame) -> DataFrame:
    """Edges with the client's dense index attached."""
    return edges.join(index, "client_id", "inner")


def cumulative_client_weights(edges: DataFrame) -> DataFrame:
    """Running weight of each client's products within a country, in product-id order.

    ``edges`` is a stored table.
    """
    base = edges.select("country", "client_id", "product_id", "weight")
    out = prefix_sum(base, ["country", "client_id"], ["product_id"], "weight", "hi", stored=True)
    return out.withColumn("lo", F.col("hi") - F.col("weight")).select(
        "country", "client_id", "product_id", "weight", "lo", "hi"
    )


def cumulative_product_weights(edges: DataFrame) -> DataFrame:
    """Running weight of each product's clients within a country, in client-id order.

    ``edges`` is a stored table.
    """
    base = edges.select("country", "product_id", "client_id", "weight")
    out = prefix_sum(base, ["country", "product_id"], ["client_id"], "weight", "hi", stored=True)
    return out.withColumn("lo", F.col("hi") - F.col("weight")).select(
        "country", "product_id", "client_id", "weight", "lo", "hi"
    )


def node_total_weight(edges: DataFrame) -> DataFrame:
    """Total weight and degree of every client and product node of each country graph."""

    def side(name: str, node_col: str) -> DataFrame:
        return edges.groupBy("country", node_col).agg(
            F.sum("weight").alias("total"), F.count(F.lit(1)).alias("degree")
        ).select("country", F.lit(name).alias("side"), F.col(node_col).alias("node"), "total", "degree")

    return side(CLIENT, "client_id").unionByName(side(PRODUCT, "product_id"))


def bipartite_graph(edges: DataFrame) -> DataFrame:
    """Both directions of every edge as interval rows with the source node's total.

    Columns: country, side, src, dst, lo, hi, total, degree. ``side`` names the source side.
    """
    by_client = cumulative_client_weights(edges).select(
        "country",
        F.lit(CLIENT).alias("side"),
        F.col("client_id").alias("src"),
        F.col("product_id").alias("dst"),
        "lo",
        "hi",
    )
    by_product = cumulative_product_weights(edges).select(
        "country",
        F.lit(PRODUCT).alias("side"),
        F.col("product_id").alias("src"),
        F.col("client_id").alias("dst"),
        "lo",
        "hi",
    )
    totals = node_total_weight(edges).withColumnRenamed("node", "src")
    return by_client.unionByName(by_product).join(totals, ["country", "side", "src"], "inner")


def adjacency_lists(graph: DataFrame) -> DataFrame:
    """Ordered (dst, hi) neighbour list of every node, for export.

    A node's list holds its degree many entries, so this is for inspection and export, not for
    the walk, which reads the interval rows directly.
    """
    return graph.groupBy("country", "side", "src").agg(
        F.array_sort(F.collect_list(F.struct("hi", "dst"))).alias("pairs")
    ).select(
        "country",
        "side",
        F.col("src").alias("node"),
        F.transform("pairs", lambda p: F.struct(p["dst"].alias("dst"), p["hi"].alias("hi"))).alias(
            "neighbours"
        ),
    )


def distinct_countries(edges: DataFrame) -> DataFrame:
    return edges.select("country").distinct()


def guide_table(graph: DataFrame) -> DataFrame:
    """Interval rows copied to fixed-width buckets of each node's weight range.

    With ``width = ceil(total / degree)`` a draw ``r`` falls in bucket ``r div width``, and each
    bucket overlaps about two intervals, so looking a draw up is an equi-join on (node, bucket)
    with a range test instead of a scan of all the node's neighbours. Each edge is copied to the
    buckets its interval spans; the table holds at most twice as many rows as the graph.
    """
    buckets = F.sequence(F.expr("lo div width"), F.expr("(hi - 1) div width"))
    return graph.withColumn("width", bucket_width()).select(
        "country", "side", "src", F.explode(buckets).alias("bucket"), "lo", "hi", "dst"
    )


def weighted_neighbor_pick(draws: DataFrame, graph: DataFrame) -> DataFrame:
    """For each (country, side, src, draw), the neighbour whose interval holds the draw.

    That is the first neighbour in list order whose cumulative weight exceeds the draw, since the
    intervals tile ``[0, total)``.
    """
    widths = graph.select("country", "side", "src", bucket_width().alias("width")).distinct()
    located = draws.join(widths, ["country", "side", "src"], "inner").withColumn(
        "bucket", F.expr("draw div width")
    )
    return (
        located.join(guide_table(graph), ["country", "side", "src", "bucket"], "inner")
        .where((F.col("lo") <= F.col("draw")) & (F.col("draw") < F.col("hi")))
        .select("country", "side", "src", "draw", "dst")
    )


def graph_summary(edges: DataFrame) -> DataFrame:
    """Nodes, edges, total weight and largest degrees of each country graph."""
    client_deg = edges.groupBy("country", "client_id").agg(F.count(F.lit(1)).alias("d"))
    product_deg = edges.groupBy("country", "product_id").agg(F.count(F.lit(1)).alias("d"))
    sizes = edges.groupBy("country").agg(
        F.count(F.lit(1)).alias("edges"), F.sum("weight").alias("total_weight")
    )
    clients = client_deg.groupBy("country").agg(
        F.count(F.lit(1)).alias("clients"), F.max("d").alias("max_client_degree")
    )
    products = product_deg.groupBy("country").agg(
        F.count(F.lit(1)).alias("products"), F.max("d").alias("max_product_degree")
    )
    return sizes.join(clients, "country").join(products, "country").select(
        "country",
        "clients",
        "products",
        "edges",
        F.col("total_weight").cast("long").alias("total_weight"),
        "max_client_degree",
        "max_product_degree",
    )


def top_degree_nodes(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nodes of largest degree per (country, side); ties by total, then node id.

    The window keeps only ``k`` rows per group while sorting (a group-limited window), so a side
    with many nodes costs a partial sort, not a full one.
    """
    w = Window.partitionBy("country", "side").orderBy(
        F.col("degree").desc(), F.col("total").desc(), F.col("node").asc()
    )
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country", "side", F.col("rank").cast("int").alias("rank"), "node", "degree", "total")
    )
