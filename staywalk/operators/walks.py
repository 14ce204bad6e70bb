"""Weighted random walks on the country graphs, run for all walkers at once.

A walker is an audience client with edges; it walks only in its home-country graph. Each walk
alternates client -> product -> client hops. Draws come from a hash of (seed, walker, walk, hop), so
results depend on the seed only, never on partitioning, task order or retried tasks.

A task that holds a country's graph takes a walk from its first step to its last, so nothing is shuffled
but the graph and the walkers, see :mod:`staywalk.operators.country_graphs`. When a count shows a country
graph of more than ``broadcast_max_rows`` edges, each hop is a join of every walker's state with the bucketed
interval table (:func:`staywalk.operators.graph.guide_table`) instead. The table is stored once, bucketed by
the join key, every hop shuffles only the walkers onto it, and their state is written every few hops so that a
lost executor costs at most those hops. A node has about as many join keys as neighbours, so a busy one is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staywalk.config import DEFAULT_SEED, MIN_LIST_SIZE, WALK_LENGTH, WALKS_PER_CLIENT
from staywalk.functions import draws
from staywalk.functions.columns import seeded_draw
from staywalk.operators.components import components
from staywalk.operators.country_graphs import CELLS, CountryGraph, Side, fits_tasks, on_country_graphs
from staywalk.operators.graph import CLIENT, PRODUCT, bucket_width, guide_table
from staywalk.runtime import materialize, materialize_bucketed, shuffle_partitions

# Edges of one country that a task holds, at about 100 bytes each.
DEFAULT_BROADCAST_MAX_ROWS = 4_000_000

# Walks that one task carries from hop to hop.
WALKS_PER_TASK = 500_000


def walkers(audience: DataFrame, edges: DataFrame, home: DataFrame) -> DataFrame:
    """Distinct audience clients that have edges, each with its home country."""
    known = (
        audience.select(F.col("clientId").alias("client_id"))
        .distinct()
        .join(edges.select("client_id").distinct(), "client_id", "left_semi")
    )
    return known.join(home, "client_id", "inner").select("client_id", "country")


class WalkGraph:
    """The graph prepared for walking: as it is if tasks can hold it, or else with integer node ids.

    Node ids come from ``monotonically_increasing_id`` on a materialised node table, so they are
    unique and fixed for the life of the object; results never depend on them, because
    neighbours are ordered by their text ids before the intervals are cut and draws are hashed
    from the walker's text id. Joining on two longs per hop is much cheaper than on strings.
    """

    def __init__(self, graph: DataFrame, broadcast_max_rows: int = DEFAULT_BROADCAST_MAX_ROWS):
        self.graph = graph
        self.n_parts = shuffle_partitions(graph.sparkSession)
        self.broadcast = fits_tasks(graph, broadcast_max_rows)

    @cached_property
    def nodes(self) -> DataFrame:
        return materialize(
            self.graph.select("country", "side", "src", "total", "degree")
            .distinct()
            .withColumn("width", bucket_width())
            .withColumn("nid", F.monotonically_increasing_id())
        )

    @cached_property
    def lookup(self) -> DataFrame:
        """The bucketed interval table."""
        src = self.nodes.select("country", "side", "src", F.col("nid").alias("slot_nid"))
        # A neighbour's own total and width travel with the edge, so that one join moves a walker.
        dst = self.nodes.select(
            "country",
            F.when(F.col("side") == CLIENT, F.lit(PRODUCT)).otherwise(F.lit(CLIENT)).alias("side"),
            F.col("src").alias("dst"),
            F.col("nid").alias("dst_nid"),
            F.col("total").alias("dst_total"),
            F.col("width").alias("dst_width"),
        )
        guide = (
            guide_table(self.graph)
            .join(src, ["country", "side", "src"])
            .join(dst, ["country", "side", "dst"])
            .select("slot_nid", F.col("bucket").alias("slot_bucket"), "lo", "hi", "dst_nid", "dst_total", "dst_width")
        )
        return materialize_bucketed(guide, ["slot_nid", "slot_bucket"], self.n_parts).hint("merge")

    def starts(self, walker_rows: DataFrame) -> DataFrame:
        """Walkers with their node id, total and bucket width in their home-country graph."""
        clients = self.nodes.where(F.col("side") == CLIENT).select(
            "country",
            F.col("src").alias("client_id"),
            F.col("nid").alias("cur"),
            F.col("total").alias("cur_total"),
            F.col("width").alias("cur_width"),
        )
        return walker_rows.join(clients, ["country", "client_id"], "inner")

    def named(self, found: DataFrame) -> DataFrame:
        """``found`` with ``client_id`` and ``product_id`` for its nodes ``walker`` and ``product``."""
        if self.broadcast:
            return found.withColumnsRenamed({"walker": "client_id", "product": "product_id"})
        clients = self.nodes.where(F.col("side") == CLIENT).select(F.col("nid").alias("walker"), F.col("src").alias("client_id"))
        products = self.nodes.where(F.col("side") == PRODUCT).select(F.col("nid").alias("product"), F.col("src").alias("product_id"))
        return found.join(products, "product").join(clients, "walker")


def _some(rows: pa.RecordBatch, numbers: np.ndarray, cells: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """As many walkers at once as give about ``CELLS`` numbers, at ``cells`` for each."""
    size = max(CELLS // cells, 1)
    for at in range(0, len(numbers), size):
        yield rows.slice(at, size), numbers[at : at + size]


def _products_walked(found: CountryGraph, rows: pa.RecordBatch, numbers: np.ndarray, walks: int, length: int) -> np.ndarray:
    """The products of every walker, walk and step."""
    keys = rows["value"].to_numpy().view(np.uint64)
    state = draws.draw_state(draws.hash_int(np.arange(walks), keys[:, None]).ravel())
    at = np.repeat(numbers, walks)
    path = np.empty((len(at), length), np.int64)
    for hop in range(2 * length - 1):
        side = found.from_product if hop % 2 else found.from_client
        at = side.target[np.searchsorted(side.ends, side.before[at] + draws.draw(state, hop, side.total[at]), "right")]
        if hop % 2 == 0:
            path[:, hop // 2] = at
    return path.reshape(len(rows), walks * length)


def _seeded(walker_rows: DataFrame, seed: int) -> DataFrame:
    return walker_rows.select("client_id", "country", F.xxhash64(F.lit(int(seed)), "client_id").alias("value"))


def walk_paths(
    walker_rows: DataFrame,
    walk_graph: WalkGraph,
    walks: int = WALKS_PER_CLIENT,
    length: int = WALK_LENGTH,
    seed: int = DEFAULT_SEED,
    checkpoint_every: int = 4,
) -> DataFrame:
    """One row per (walker, walk) with the ``length`` visited products, see :meth:`WalkGraph.named`.

    Step ``s`` of walk ``w`` uses hop ``2s`` (client to product) and, before the next step, hop
    ``2s + 1`` (product back to a client); the hop after the last product is never needed. Each
    step's product goes to its own column, so no array grows from join to join.
    """
    if walk_graph.broadcast:

        def walk(found: CountryGraph, rows: pa.RecordBatch, numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
            for some, own in _some(rows, numbers, walks * length):
                path = _products_walked(found, some, own, walks, length).ravel()
                clients = some["client_id"].take(np.repeat(np.arange(len(own)), walks))
                ends = pa.array(np.arange(0, len(path) + 1, length, dtype=np.int32))
                columns = [clients, pa.array(np.tile(np.arange(walks, dtype=np.int32), len(own))), pa.ListArray.from_arrays(ends, found.products.take(path))]
                yield pa.RecordBatch.from_arrays(columns, ["walker", "walk", "path"])

        return on_country_graphs(_seeded(walker_rows, seed), walk_graph.graph, walk, "walker string, walk int, path array<string>")

    steps = [f"_step{s}" for s in range(length)]
    tasks = max(walk_graph.n_parts, walker_rows.count() * walks // WALKS_PER_TASK + 1)
    state = (
        walk_graph.starts(walker_rows)
        .withColumn("walk", F.explode(F.sequence(F.lit(0), F.lit(walks - 1))))
        .withColumn("walk_hash", walk_hash(seed, "client_id", "walk"))
        .select(F.col("cur").alias("walker"), "walk", "walk_hash", "cur", "cur_total", "cur_width")
        .repartition(tasks, "walker", "walk")
    )
    carried = ["walker", "walk", "walk_hash"]
    for hop in range(2 * length - 1):
        # The draw and its bucket are declared non-null, so the optimizer has no null check to
        # infer and copy into the previous hop's join condition; each hash is computed once.
        probe = state.withColumn(
            "draw", F.coalesce(hop_draw("walk_hash", hop, "cur_total"), F.lit(0).cast("long"))
        ).withColumn("bucket", F.coalesce(F.expr("draw div cur_width"), F.lit(0).cast("long")))
        on = (F.col("cur") == F.col("slot_nid")) & (F.col("bucket") == F.col("slot_bucket"))
        moved = probe.join(walk_graph.lookup, on, "inner").where(
            (F.col("lo") <= F.col("draw")) & (F.col("draw") < F.col("hi"))
        )
        new_step = [F.col("dst_nid").alias(steps[hop // 2])] if hop % 2 == 0 else []
        state = moved.select(
            *carried,
            F.col("dst_nid").alias("cur"),
            F.col("dst_total").alias("cur_total"),
            F.col("dst_width").alias("cur_width"),
            *new_step,
        )
        if hop % 2 == 0:
            carried = carried + [steps[hop // 2]]
        if (hop + 1) % checkpoint_every == 0:
            state = materialize(state, "walk-state")
    return state.select("walker", "walk", F.array(*steps).alias("path"))


def walk_hash(seed: int, client_col: str, walk_col: str):
    """A 64-bit hash identifying one walk of one walker under ``seed``."""
    return F.xxhash64(F.lit(int(seed)), F.col(client_col), F.col(walk_col))


def hop_draw(walk_hash_col: str, hop: int, total_col: str):
    """Uniform integer in [0, total) for one hop of one walk."""
    return seeded_draw(0, total_col, walk_hash_col, F.lit(hop))


def random_walk_visits(paths: DataFrame, walk_graph: WalkGraph) -> DataFrame:
    """One row per (client_id, walk, step) with the product visited at that step."""
    steps = paths.select("walker", "walk", F.posexplode("path").alias("step", "product"))
    return walk_graph.named(steps).select(
        "client_id", F.col("walk").cast("int").alias("walk"), F.col("step").cast("int").alias("step"), "product_id"
    )


def visit_counts(paths: DataFrame, walk_graph: WalkGraph, length: int = WALK_LENGTH) -> DataFrame:
    """Visits per (client_id, product_id) and the position of the first visit.

    Only the aggregated rows get their names.
    """
    steps = paths.select("walker", "walk", F.posexplode("path").alias("step", "product"))
    counts = steps.groupBy("walker", "product").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min(F.col("walk").cast("long") * F.lit(length) + F.col("step")).alias("first_seen"),
    )
    return walk_graph.named(counts).select("client_id", "product_id", "visits", "first_seen")


def count_visits(
    walker_rows: DataFrame,
    walk_graph: WalkGraph,
    walks: int = WALKS_PER_CLIENT,
    length: int = WALK_LENGTH,
    seed: int = DEFAULT_SEED,
    most: int | None = None,
) -> DataFrame:
    """Walks and counts as :func:`walk_paths` and :func:`visit_counts` do, without storing the paths.

    With ``most``, each client keeps at least its so many most visited products, the first visited among equals.
    """
    if not walk_graph.broadcast:
        return visit_counts(materialize(walk_paths(walker_rows, walk_graph, walks, length, seed)), walk_graph, length)
    steps = walks * length

    def count(found: CountryGraph, rows: pa.RecordBatch, numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
        for some, own in _some(rows, numbers, steps):
            walked = _products_walked(found, some, own, walks, length)
            pairs = walked + np.arange(len(own))[:, None] * len(found.products)
            # Sorted by walker, product and position, so a pair begins with its first visit.
            pairs = np.sort((pairs * steps + np.arange(steps)).ravel())
            first = np.flatnonzero(np.diff(pairs // steps, prepend=-1))
            visits, seen, pair = np.diff(first, append=len(pairs)), pairs[first] % steps, pairs[first] // steps
            client, product = np.divmod(pair, len(found.products))
            if most:
                order = np.argsort((client * (steps + 1) + steps - visits) * steps + seen)
                begin = np.searchsorted(client, np.arange(len(own)))
                kept = order[np.arange(len(order)) - begin[client[order]] < most]
                visits, seen, client, product = visits[kept], seen[kept], client[kept], product[kept]
            columns = [some["client_id"].take(client), found.products.take(product), pa.array(visits), pa.array(seen)]
            yield pa.RecordBatch.from_arrays(columns, ["client_id", "product_id", "visits", "first_seen"])

    schema = "client_id string, product_id string, visits long, first_seen long"
    return on_country_graphs(_seeded(walker_rows, seed), walk_graph.graph, count, schema)


def walk_draws(
    walker_rows: DataFrame,
    walk_graph: WalkGraph,
    walks: int = WALKS_PER_CLIENT,
    length: int = WALK_LENGTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """The generator's draws for every walker, walk and hop against the walker's own total.

    This is the same hash the walk uses; during a walk the total is that of the node reached.
    """
    return (
        walk_graph.starts(walker_rows)
        .withColumn("walk", F.explode(F.sequence(F.lit(0), F.lit(walks - 1))))
        .withColumn("walk_hash", walk_hash(seed, "client_id", "walk"))
        .withColumn("hop", F.explode(F.sequence(F.lit(0), F.lit(2 * length - 2))))
        .select(
            "client_id",
            "walk",
            "hop",
            F.col("cur_total").alias("total"),
            seeded_draw(0, "cur_total", "walk_hash", "hop").alias("draw"),
        )
    )


def expected_walk_visits(
    walker_rows: DataFrame,
    graph: DataFrame,
    walks: int = WALKS_PER_CLIENT,
    length: int = WALK_LENGTH,
    most: int | None = None,
) -> DataFrame:
    """Exact expected visits of each walker's products: (client_id, product_id, expected)."""
    return expected_visits(walker_rows, graph, walks, length, most).drop("country")


def expected_visits(
    walker_rows: DataFrame, graph: DataFrame, walks: int, length: int, most: int | None = None,
    max_edges: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Exact expected visits of products, by propagating transition probabilities.

    ``country`` names the graph that a client walks in; a client may walk in several. Of ``graph``, a stored
    table, only the rows that leave clients are read. With ``most``, each walker keeps at least its so many products
    of largest expected visits, and all that equal the last of them to 9 decimals.

    A task spreads the probabilities of some walkers over a whole country graph at once. Larger graphs are joined.
    """
    if not fits_tasks(graph, max_edges):
        return _joined_visits(walker_rows, graph, walks, length)

    def move(mass: np.ndarray, back: Side) -> np.ndarray:
        """Moves each row's probabilities to the nodes that ``back`` leaves."""
        arriving = np.take(mass, back.target, axis=1)
        arriving *= back.arriving
        return np.add.reduceat(arriving, back.first, axis=1)

    def spread(found: CountryGraph, rows: pa.RecordBatch, numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
        # Few walkers at once, so that their numbers stay in the processor's cache.
        for some, own in _some(rows, numbers, 8 * len(found.from_client.target)):
            mass, total = np.zeros((len(own), len(found.clients))), np.zeros((len(own), len(found.products)))
            mass[np.arange(len(own)), own] = 1
            for step in range(length):
                if step:
                    mass = move(reached, found.from_client)
                reached = move(mass, found.from_product)
                total += reached
            total *= walks
            least = np.zeros(len(own))
            if most and most < total.shape[1]:
                least = np.partition(total, -most, axis=1)[:, -most] - 2e-9
            client, product = np.nonzero((total > 0) & (total >= least[:, None]))
            columns = [some["client_id"].take(client), some["country"].take(client), found.products.take(product), pa.array(total[client, product])]
            yield pa.RecordBatch.from_arrays(columns, ["client_id", "country", "product_id", "expected"])

    schema = StructType().add("client_id", "string").add("country", walker_rows.schema["country"].dataType)
    schema = schema.add("product_id", "string").add("expected", "double")
    walker_rows = walker_rows.select("client_id", "country", F.lit(0).cast("long").alias("value"))
    return on_country_graphs(walker_rows, graph, spread, schema)


def _joined_visits(walker_rows: DataFrame, graph: DataFrame, walks: int, length: int) -> DataFrame:
    """The expected visits by one join for each hop.

    The state holds one row per (walker, reachable node), which grows with the reachable part of
    the graph; it is materialised after every step.
    """
    edges = graph.where(F.col("side") == CLIENT)
    edges = edges.select("country", "src", "dst", (F.col("hi") - F.col("lo")).cast("double").alias("weight"), "total")
    totals = edges.groupBy("country", "dst").agg(F.sum("weight").alias("back"))
    to_product = edges.select("country", F.col("src").alias("node"), "dst", (F.col("weight") / F.col("total")).alias("p"))
    to_client = edges.join(totals, ["country", "dst"]).select(
        "country", F.col("dst").alias("node"), F.col("src").alias("dst"), (F.col("weight") / F.col("back")).alias("p")
    )
    x = walker_rows.select(
        F.col("client_id").alias("walker"), "country", F.col("client_id").alias("node"), F.lit(1.0).alias("mass")
    )
    per_step = []
    for s in range(1, length + 1):
        y = materialize(
            x.join(to_product, ["country", "node"])
            .groupBy("walker", "country", "dst")
            .agg(F.sum(F.col("mass") * F.col("p")).alias("mass"))
            .withColumnRenamed("dst", "node")
        )
        per_step.append(y)
        if s < length:
            x = materialize(
                y.join(to_client, ["country", "node"])
                .groupBy("walker", "country", "dst")
                .agg(F.sum(F.col("mass") * F.col("p")).alias("mass"))
                .withColumnRenamed("dst", "node")
            )
    union = per_step[0]
    for y in per_step[1:]:
        union = union.unionByName(y)
    return (
        union.groupBy("walker", "country", "node")
        .agg((F.sum("mass") * F.lit(float(walks))).alias("expected"))
        .where(F.col("expected") > 0)
        .select(F.col("walker").alias("client_id"), "country", F.col("node").alias("product_id"), "expected")
    )


def _spread(found: DataFrame, edges: DataFrame, source: str, target: str, enough: int) -> DataFrame:
    """What the neighbours of every ``target`` node have found, as rows (country, ``target``, item).

    A node with ``enough`` items is one row with a null item, so no node has more rows than that.
    """
    rows = edges.join(found, ["country", source]).select("country", target, "item").distinct()
    done = (F.count("item") >= enough) | F.bool_or(F.col("item").isNull())
    nodes = rows.groupBy("country", target).agg(done.alias("done"))
    full = nodes.where("done").select("country", target, F.lit(None).cast("string").alias("item"))
    return full.unionByName(rows.join(nodes.where("not done"), ["country", target], "left_semi"))


def _clients_by_steps(edges: DataFrame, length: int, enough: int) -> DataFrame:
    """The clients that reach ``enough`` products within ``length`` steps.

    Every node hands on the products that it reaches, all nodes at once, and once it has ``enough``,
    only that fact: whoever reaches such a node has enough too. It ends early when a step finds nothing new.
    """
    found = _spread(edges.selectExpr("country", "product_id", "product_id as item").distinct(), edges, "product_id", "client_id", enough)
    found, before = materialize(found, "reach"), None
    for _ in range(length - 1):
        size = found.agg(F.count_if(F.col("item").isNull()), F.count("item")).first()
        if size == before:
            break
        before = size
        by_product = materialize(_spread(found, edges, "client_id", "product_id", enough), "reach")
        found = materialize(_spread(by_product, edges, "product_id", "client_id", enough), "reach")
    return found.where("item is null").select("country", "client_id")


def _clients_of_large_parts(edges: DataFrame, enough: int) -> DataFrame:
    """The clients in connected parts of at least ``enough`` products.

    Most share a product with a client who viewed ``enough``. Only the edges of the others are searched for
    connected parts, in which one node stands for everything that is known to be large.
    """
    busy = edges.groupBy("country", "client_id").count().where(F.col("count") >= enough)
    known = edges.join(busy, ["country", "client_id"], "left_semi").select("country", "product_id").distinct()
    near = edges.join(known, ["country", "product_id"], "left_semi").select("country", "client_id").distinct()
    near = materialize(near, "near")
    rest = materialize(edges.join(near, ["country", "client_id"], "left_anti"), "rest")

    def node(side: str, name: Column) -> Column:
        return F.struct("country", F.lit(side).alias("side"), name.alias("name"))

    # The large node comes before all others of its country, so it names its part.
    large, product = node("", F.lit("")), node(PRODUCT, F.col("product_id"))
    open_products = rest.select("country", "product_id").distinct()
    touched = edges.join(open_products, ["country", "product_id"], "left_semi").join(near, ["country", "client_id"], "left_semi")
    links = rest.select(node(CLIENT, F.col("client_id")).alias("a"), product.alias("b"))
    links = links.unionByName(touched.select("country", "product_id").distinct().select(large.alias("a"), product.alias("b")))
    parts = components(links)
    full = parts.groupBy("component").agg(F.count_if(F.col("id.side") == PRODUCT).alias("products"))
    full = full.where((F.col("component.side") == "") | (F.col("products") >= enough))
    found = parts.where(F.col("id.side") == CLIENT).join(full, "component", "left_semi")
    return near.unionByName(found.select("id.country", F.col("id.name").alias("client_id")))


def _walkers_in_large_parts(walker_rows: DataFrame, graph: DataFrame, enough: int) -> DataFrame:
    """The walkers in connected parts of at least ``enough`` products, found inside tasks that hold a country's graph."""

    def search(found: CountryGraph, rows: pa.RecordBatch, numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
        there, back = found.from_client, found.from_product
        # A part is known by its first product. Each product takes the first one that it knows of, and then that one's own.
        part, before = np.arange(len(found.products)), None
        while before is None or (part != before).any():
            before = part
            of_client = np.minimum.reduceat(part[there.target], there.first)
            part = np.minimum.reduceat(of_client[back.target], back.first)
            part = part[part]
        large = np.bincount(part)[of_client[numbers]] >= enough
        yield rows.select(["client_id", "country"]).filter(pa.array(large))

    schema = StructType().add("client_id", "string").add("country", walker_rows.schema["country"].dataType)
    return on_country_graphs(walker_rows.select("client_id", "country", F.lit(0).cast("long").alias("value")), graph, search, schema)


def enough_reachable_products(
    walker_rows: DataFrame,
    edges: DataFrame,
    length: int = WALK_LENGTH,
    enough: int = MIN_LIST_SIZE,
    max_edges: int = DEFAULT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """``walker_rows`` with ``eligible``: whether each can reach at least ``enough`` products within ``length`` steps.

    Until a walker has seen its whole connected part of the graph, each step can reach a further product. With at
    least ``enough`` steps it is thus the size of the part that decides, and no steps need to be followed. The work
    grows with the edges, not with walkers times what they reach. Country graphs of more than ``max_edges`` are joined.
    """
    one = F.lit(1).cast("long")
    graph = edges.select("country", F.lit(CLIENT).alias("side"), F.col("client_id").alias("src"), F.col("product_id").alias("dst"), F.lit(0).alias("lo"), one.alias("hi"))
    edges = edges.select("country", "client_id", "product_id").distinct()
    if length < enough:
        full = _clients_by_steps(edges, length, enough)
    elif fits_tasks(graph, max_edges):
        full = _walkers_in_large_parts(walker_rows, graph, enough)
    else:
        full = _clients_of_large_parts(edges, enough)
    full = full.select("country", "client_id", F.lit(True).alias("full"))
    return walker_rows.join(full, ["country", "client_id"], "left").select(
        *walker_rows.columns, F.coalesce("full", F.lit(False)).alias("eligible")
    )
