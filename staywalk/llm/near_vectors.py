"""Near-duplicate embeddings by passes over vectors sorted by random hashes.

In each pass the vectors of a label are sorted by the signs of random projections, one after the other,
and each is compared with those of its own and the previous block of the sorted order. Vectors at a small
angle share most signs and so mostly meet. The number of passes follows from the size of the label and from
how unevenly the signs fall, so that a pair at the threshold is all but surely found in one of them.

Where more vectors crowd around one than a window holds, some never meet it. The windows show who lives in
such a crowd, and only these are then compared in whole buckets, block against block. The links of all
passes are united into components, inside which each vector's links are counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywalk.operators.components import components
from staywalk.operators.ordering import prefix_sum
from staywalk.runtime import materialize

COSINE = 0.98
_CODE_BITS = 62
# The signs that decide most of the order, by which the unevenness of all is judged.
_LEADING = 16

# Vectors that are compared with others at once. A window is one to two blocks long on each side.
BLOCK_VECTORS = 4_096
# The chance that a pair just at the threshold does not meet in any pass.
MISSED = 1e-5
# A vector lives in a crowd if this share of a block is about as near to it as links of one vector are to each other.
CROWD = 1 / 8


def _unit(column: pa.Array) -> np.ndarray:
    """Rows of unit length, in double precision; all vectors of the column have the same length."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose vectors have the same length."""
    sizes = batch.column("size").to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(sizes)]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def _codes(vectors: DataFrame, number: int) -> DataFrame:
    """``label``, ``size``, ``vec_id`` and ``code``: the signs of this pass's projections, the first one highest."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _by_size(whole)):
            unit = _unit(batch.column("embedding"))
            planes = np.random.default_rng([number, unit.shape[1]]).standard_normal((unit.shape[1], _CODE_BITS))
            codes = ((unit @ planes > 0) << np.arange(_CODE_BITS, dtype=np.int64)[::-1]).sum(1)
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in own), pa.array(codes)], [*own, "code"])

    own = ["label", "size", "vec_id"]
    return vectors.select(*own, "embedding").mapInArrow(encode, "label long, size int, vec_id long, code long")


def _passes(signs: Column, threshold: float) -> Column:
    """How many passes find a pair that meets if its first ``signs`` signs are equal.

    A sign parts two vectors as often as their angle's share of a half turn.
    """
    together = F.pow(F.lit(1 - math.acos(min(threshold, 1)) / math.pi), signs)
    return F.when(together >= 1, 1).otherwise(F.ceil(math.log(MISSED) / F.log1p(-together))).cast("int")


def _window_passes(codes: DataFrame, threshold: float) -> DataFrame:
    """``passes`` that each ``label`` and ``size`` needs, and whether its vectors all meet in the first (``whole``).

    Two vectors meet once the signs they share are shared by no more than a block of others. The share of
    pairs that agree in a sign tells how many signs that takes: half where vectors point everywhere, more
    where they have a direction in common.
    """
    ones = [F.avg(F.shiftright("code", _CODE_BITS - 1 - i).bitwiseAND(1)) for i in range(_LEADING)]
    agree = reduce(Column.__add__, [x * x + (1 - x) * (1 - x) for x in ones]) / _LEADING
    # In labels where more agree, every vector lives in a crowd.
    agree = F.least(agree, F.lit(1 - math.acos(_crowd_cosine(threshold)) / math.pi))
    found = codes.groupBy("label", "size").agg(F.count("*").alias("n"), agree.alias("agree"))
    whole = F.col("n") <= 2 * BLOCK_VECTORS
    signs = F.when(whole, 0).otherwise(F.log(F.col("n") / BLOCK_VECTORS) / -F.log("agree"))
    return found.select("label", "size", whole.alias("whole"), _passes(signs, threshold).alias("passes"))


def _crowd_cosine(threshold: float) -> float:
    """The least cosine of two vectors that are both linked with a third."""
    return max(2 * threshold**2 - 1, 0.5)


def _cells(members: DataFrame, group: list[str]) -> DataFrame:
    """Deals the vectors of each group to blocks, and brings every two blocks together in a cell.

    Of a cell ``(x, y)``, the rows of block y come first, to be held, and those of block x pass by.
    """
    sizes = members.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    placed = members.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    both = placed.select(*group, "vec_id", "embedding", "own", every)
    held = both.selectExpr(*group, "other as x", "own as y", "false as passing", "vec_id", "embedding")
    passing = both.selectExpr(*group, "own as x", "other as y", "true as passing", "vec_id", "embedding")
    return held.unionByName(passing)


def _sorted_cells(cells: DataFrame, group: list[str]) -> DataFrame:
    cell = [*group, "x", "y"]
    return cells.repartition(*cell).sortWithinPartitions(*cell, "passing")


def _meetings(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[tuple]:
    """For rows that pass by: whether they meet their own block, their ids and vectors, and the ids and
    vectors held, in parts."""
    cell, block = None, []
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in (*group, "x", "y", "passing")], 1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
        for start, end in zip(edges, edges[1:]):
            if end == start:
                continue
            rows, key = batch.slice(start, end - start), tuple(keys[start, :-1])
            ids, unit = rows.column("vec_id").to_numpy(), _unit(rows.column("embedding"))
            if key != cell:
                cell, block = key, []
            if keys[start, -1]:
                yield key[-2] == key[-1], ids, unit, block
            else:
                block.append((ids, unit))


def _spanning(near: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the rows ``a`` and columns ``b`` that ``near`` connects, about one for each."""
    left = near.any(1)
    while left.any():
        first = left.argmax()
        rows, columns = np.arange(len(a)) == first, near[first]
        while (more := near[:, columns].any(1)).sum() > rows.sum():
            rows, columns = more, near[more].any(0)
        yield np.repeat(a[first], columns.sum()), b[columns]
        yield a[rows], np.repeat(b[columns.argmax()], rows.sum())
        left &= ~rows


def _window_links(vectors: DataFrame, codes: DataFrame, threshold: float) -> DataFrame:
    """Links that connect all near vectors that meet in a window; ``a`` = ``b`` marks a vector in a crowd."""
    group = ["label", "size"]

    def compare(rows: pa.Table) -> pa.Table:
        ids, unit = rows["vec_id"].to_numpy(), _unit(rows["embedding"].combine_chunks())
        own, found = np.flatnonzero(rows["own"].to_numpy()), [(ids[:0], ids[:0])]
        for at in range(0, len(own), 256):
            part = own[at : at + 256]
            cosine = unit[part] @ unit.T
            near = cosine >= threshold
            near[np.arange(len(part)), part] = False
            found += _spanning(near, ids[part], ids)
            if not rows["whole"][0].as_py():
                crowded = ids[part][(cosine >= _crowd_cosine(threshold)).sum(1) > CROWD * BLOCK_VECTORS]
                found.append((crowded, crowded))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["a", "b"])

    placed = prefix_sum(codes, group, ["code", "vec_id"], F.lit(1), "place", stored=True)
    block = F.floor((F.col("place") - 1) / BLOCK_VECTORS).cast("int")
    # Each vector goes to its own block and, to be met there, to the next one.
    cells = F.explode(F.array(F.struct(block.alias("block"), F.lit(True).alias("own")), F.struct((block + 1).alias("block"), F.lit(False).alias("own"))))
    rows = placed.select(*group, "whole", "vec_id", cells.alias("cell")).select(*group, "whole", "vec_id", "cell.*")
    rows = rows.join(vectors.select("vec_id", "embedding"), "vec_id")
    return rows.groupBy(*group, "block").applyInArrow(compare, "a long, b long")


def _bucket_links(vectors: DataFrame, codes: DataFrame, threshold: float) -> DataFrame:
    """Links that connect all near vectors whose first ``signs`` signs are equal, however many there are."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for same, ids, unit, block in _meetings(batches, group):
            found = []
            for held, part in block:
                for at in range(0, len(unit), 256):
                    own = ids[at : at + 256]
                    near = unit[at : at + 256] @ part.T >= threshold
                    if same:
                        near &= own[:, None] != held
                    found += _spanning(near, own, held)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])

    group = ["label", "size", "bucket"]
    bucket = F.expr(f"shiftright(code, {_CODE_BITS} - signs)").alias("bucket")
    rows = codes.select("label", "size", bucket, "vec_id").join(vectors.select("vec_id", "embedding"), "vec_id")
    # Two blocks need to meet only once.
    return _sorted_cells(_cells(rows, group).where("x <= y"), group).mapInArrow(compare, "a long, b long")


def _crowd_links(crowd: DataFrame, threshold: float) -> list[DataFrame]:
    """Links between the vectors of crowds, by buckets of about a block that are compared whole."""
    signs = F.ceil(F.log2(F.count("*") / BLOCK_VECTORS))
    sizes = crowd.groupBy("label", "size").agg(F.when(signs <= 1, 0).otherwise(F.least(signs, F.lit(_CODE_BITS))).cast("int").alias("signs"))
    sizes = materialize(sizes.withColumn("passes", _passes(F.col("signs"), threshold)), "crowd-sizes")
    links = []
    for i in range(sizes.agg(F.max("passes")).first()[0] or 0):
        codes = _codes(crowd, i).join(sizes.where(F.col("passes") > i), ["label", "size"])
        links.append(materialize(_bucket_links(crowd, codes, threshold), "crowd-links"))
    return links


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``vec_id`` and ``n_links`` within its component, for ``members`` with a ``component``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for same, ids, unit, block in _meetings(batches, ["component"]):
            total = np.zeros(len(unit), np.int64)
            for _, part in block:
                for at in range(0, len(unit), 256):
                    total[at : at + 256] += (unit[at : at + 256] @ part.T >= threshold).sum(1)
            # In its own block a vector also meets itself.
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total - int(same))], ["vec_id", "n"])

    rows = _sorted_cells(_cells(members, ["component"]), ["component"])
    return rows.mapInArrow(count, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n_links"))


def near_vectors(vectors: DataFrame, threshold: float = COSINE) -> DataFrame:
    """Groups the vectors of one ``label`` that are linked by a cosine of ``threshold`` or more.

    One row per ``vec_id``: ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable by links, itself included) and ``kept`` (whether it is that one). Vectors that
    are null, empty or zero, or hold a null or a number that is not finite, and those without a label,
    link with nothing; nor do vectors of different lengths. Of rows that repeat a
    ``vec_id``, the one with the largest label, then vector, counts.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>"), F.col("label").cast("long"))
    vectors = vectors.groupBy("vec_id").agg(F.max(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where("vec_id is not null and label is not null and size(embedding) > 0").where(finite)
    usable = usable.where(F.exists("embedding", lambda x: x != 0)).withColumn("size", F.size("embedding"))
    usable = materialize(usable, "vectors")
    codes = materialize(_codes(usable, 0), "codes")
    sizes = materialize(_window_passes(codes, threshold), "label-sizes")
    passes, whole = sizes.agg(F.max("passes"), F.min("whole")).first()
    links = []
    for i in range(passes or 1):
        # Small labels are done after the first pass.
        left = sizes.where(F.col("passes") > i)
        if i:
            codes = materialize(_codes(usable.join(left, ["label", "size"], "left_semi"), i), "codes")
        links.append(materialize(_window_links(usable, codes.join(left, ["label", "size"]), threshold), "pass"))
    if whole is False:
        crowd = reduce(DataFrame.unionByName, links).where("a = b").select(F.col("a").alias("vec_id")).distinct()
        links += _crowd_links(materialize(usable.join(crowd, "vec_id"), "crowd"), threshold)
    links = reduce(DataFrame.unionByName, links)
    grouped = components(links)
    members = usable.join(grouped.withColumnRenamed("id", "vec_id"), "vec_id").select("vec_id", "embedding", "component")
    counts = _count_links(members, threshold)
    result = vectors.select("vec_id").join(grouped.withColumnRenamed("id", "vec_id"), "vec_id", "left").join(counts, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )
