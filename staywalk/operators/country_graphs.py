"""Work on a whole country graph inside a task, for many walkers at once.

The walkers of each country are dealt to blocks of about equal size, and every block gets a copy of its
country's edges, much as a broadcast join would give it, but of no other country's and not through Spark's
driver. There are a few blocks for each core, so the copies grow with the edges only. A task reads the
edges of a block first, and then its walkers a few at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staywalk.operators.graph import CLIENT

BLOCKS_PER_CORE = 3
# Numbers that a task holds at once in each of its arrays.
CELLS = 2_000_000


@dataclass
class Side:
    """The edges that leave the nodes of one side, in the order of these nodes and of their neighbours.

    ``first`` is each node's first edge, ``before`` the weight of all edges before it and ``total`` the node's own.
    ``ends`` is the running sum of the weights, and ``arriving`` the chance that the neighbour takes the edge back.
    """

    first: np.ndarray
    before: np.ndarray
    total: np.ndarray
    target: np.ndarray
    ends: np.ndarray
    arriving: np.ndarray

    @classmethod
    def of(cls, source: np.ndarray, target: np.ndarray, weight: np.ndarray) -> Side:
        first, ends = np.flatnonzero(np.diff(source, prepend=-1)), np.cumsum(weight)
        back = np.bincount(target, weight)
        return cls(first, ends[first] - weight[first], np.add.reduceat(weight, first), target, ends, weight / back[target])


@dataclass
class CountryGraph:
    """Clients and products are numbered in the order of their ids as text."""

    clients: pa.Array
    products: pa.Array
    from_client: Side
    from_product: Side

    @classmethod
    def of(cls, edges: pa.Table) -> CountryGraph:
        """``edges`` are sorted by client and product."""
        client = edges["client_id"].combine_chunks().dictionary_encode()
        product = edges["product_id"].combine_chunks().dictionary_encode()
        order = pc.array_sort_indices(product.dictionary).to_numpy()
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        c, p, weight = client.indices.to_numpy().astype(np.int64), number[product.indices.to_numpy()], edges["value"].to_numpy()
        back = np.argsort(p, kind="stable")
        return cls(client.dictionary, product.dictionary.take(order), Side.of(c, p, weight), Side.of(p[back], c[back], weight[back]))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """The batches, cut where the block changes or its walkers begin."""
    for batch in batches:
        block, walker = batch["block"].to_numpy(), batch["walker"].to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(walker.astype(np.int8)) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(block)]):
            if b > a:
                yield block[a], walker[a], batch.slice(a, b - a)


def fits_tasks(graph: DataFrame, max_edges: int) -> bool:
    """Whether no country has more than ``max_edges``, so that a task can hold any country's graph."""
    edges = graph.where(F.col("side") == CLIENT).groupBy("country").count()
    return (edges.agg(F.max("count")).first()[0] or 0) <= max_edges


def on_country_graphs(
    walkers: DataFrame,
    graph: DataFrame,
    work: Callable[[CountryGraph, pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """What ``work`` returns for the walkers of each country.

    ``walkers`` holds (client_id, country, value), the value being a long of any meaning. ``work`` gets a country's
    graph, some of its walkers and their numbers in the graph. Walkers without edges are left out.
    """
    spark = walkers.sparkSession
    tasks = BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    size = walkers.count() // tasks + 1
    # One row for each country, so a single task is enough.
    upto = Window.orderBy("country").rowsBetween(Window.unboundedPreceding, -1)
    dealt = walkers.groupBy("country").agg(F.ceil(F.count("*") / size).alias("parts"))
    dealt = dealt.withColumn("start", F.coalesce(F.sum("parts").over(upto), F.lit(0)))

    own = F.col("start") + F.pmod(F.xxhash64("client_id"), F.col("parts"))
    rows = walkers.join(dealt, "country").select(
        own.alias("block"), F.lit(True).alias("walker"), "client_id", F.lit(None).cast("string").alias("product_id"), "value", "country"
    )
    edges = graph.where(F.col("side") == CLIENT).join(dealt, "country").select(
        F.explode(F.sequence("start", F.col("start") + F.col("parts") - 1)).alias("block"), F.lit(False).alias("walker"),
        F.col("src").alias("client_id"), F.col("dst").alias("product_id"), (F.col("hi") - F.col("lo")).alias("value"),
        F.lit(None).cast(walkers.schema["country"].dataType).alias("country"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges, found, last = [], None, None
        for block, walker, rows in _runs(batches):
            if block != last:
                edges, found, last = [], None, block
            if not walker:
                edges.append(rows.select(["client_id", "product_id", "value"]))
            elif edges or found:
                if edges:
                    found, edges = CountryGraph.of(pa.Table.from_batches(edges)), []
                known = pc.index_in(rows["client_id"], found.clients)
                yield from work(found, rows.filter(known.is_valid()), known.drop_null().to_numpy())

    spread = rows.unionByName(edges).repartitionById(tasks, F.pmod("block", F.lit(tasks)).cast("int"))
    return spread.sortWithinPartitions("block", "walker", "client_id", "product_id").mapInArrow(run, schema)
