"""Near-duplicate texts by weighted min-hashing of five-word shingles.

A shingle weighs as often as it occurs in its document, times an inverse document frequency over
the whole corpus. Improved consistent weighted sampling draws samples of each document's weighted
shingles such that two documents draw the same one with a probability equal to their weighted
Jaccard similarity. Samples are grouped into bands; documents that share a band are compared, and
linked if their exact weighted Jaccard similarity reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywalk.operators.components import components
from staywalk.llm.texts import SHINGLE_WORDS, mix, shingles, slices, text_bytes, texts_of, words
from staywalk.runtime import materialize

SIMILARITY = 0.8

# With 12 bands of 4 samples, a pair at similarity 0.8 shares a band with probability 0.998, one at
# 0.9 all but surely.
BANDS, BAND_SAMPLES = 12, 4

# Documents compared with one center by one task.
CENTER_DOCS = 1_000

# Shingles that a task holds at once when groups around a center are compared.
PART_SHINGLES = 500_000

_SLICE_BYTES = 1 << 19
_SKETCH_ROWS, _SKETCH_BITS = 3, 15
_U = np.uint64
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2, max(BANDS * BAND_SAMPLES, _SKETCH_ROWS)), dtype=np.uint64) | _U(1)


def _counted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's distinct shingles (48-bit hashes), how often it has them, and where each
    document's shingles start, with their total number last. Takes fewer than 65,536 documents."""
    data, offsets = text_bytes(texts)
    hashes, doc = shingles(words(data, offsets), SHINGLE_WORDS)
    keys = np.sort((doc.astype(np.uint64) << _U(48)) | (hashes >> _U(16)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    counts = np.diff(np.append(new, len(keys)))
    keys = keys[new]
    first = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << _U(48))
    return keys & _U((1 << 48) - 1), counts, first


def _cells(keys: np.ndarray) -> np.ndarray:
    """The cell of each shingle in each row of the frequency table."""
    hashes = mix(keys)[None, :] * _SEEDS[0, :_SKETCH_ROWS, None]
    return (hashes >> _U(64 - _SKETCH_BITS)).astype(np.int64)


@dataclass
class ShingleWeights:
    """Estimates in how many documents a shingle occurs, from a count-min table of fixed size.

    The weight is ``log(1 + N / (df + N/2)) / log(3)`` for N documents: 1 for rare shingles, 0.5 for one
    that nearly all documents have. Adding half the corpus keeps near copies alike even where a
    group of them makes up a third of all documents, whose shared shingles are then frequent. It
    also makes the table's error (a share of N that does not depend on N) immaterial.
    """

    n_docs: int
    table: np.ndarray

    def __call__(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        width = self.table.shape[1]
        held = np.stack([row[cell] for row, cell in zip(self.table, _cells(keys))])
        others = (self.table.sum(1, keepdims=True) - held) / (width - 1)
        frequency = np.maximum((held - others).min(0), 0)
        return counts * np.log1p(self.n_docs / (frequency + self.n_docs / 2)) / np.log(3)


def fit_weights(docs: DataFrame) -> ShingleWeights:
    """Counts the documents that have each shingle, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, n_docs = np.zeros((_SKETCH_ROWS, 1 << _SKETCH_BITS), np.int64), 0
        for batch in slices(batches, _SLICE_BYTES):
            keys, _, _ = _counted_shingles(batch.column("text"))
            n_docs += batch.num_rows
            for row, cell in zip(table, _cells(keys)):
                row += np.bincount(cell, minlength=len(row))
        cells = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(cells, -1)), pa.array(np.append(table.ravel()[cells], n_docs))], ["cell", "n"]
        )

    # At most one row for each cell of the table comes back, whatever the size of the corpus.
    counts = texts_of(docs).select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    cell, n = found["cell"].to_numpy(), found["n"].to_numpy()
    table = np.zeros(_SKETCH_ROWS << _SKETCH_BITS, np.int64)
    table[cell[cell >= 0]] = n[cell >= 0]
    return ShingleWeights(max(int(n[cell < 0].sum()), 1), table.reshape(_SKETCH_ROWS, -1))


# Logarithms of the centers of 4,096 equal parts of (0, 1).
_LOG = np.log((np.arange(4096) + 0.5) / 4096).astype(np.float32)


def weighted_samples(keys: np.ndarray, weights: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """``n`` consistent samples for each run of weighted keys that starts at ``first`` (none empty).

    For every key and sample number, a hash gives two gamma variates r and c and a uniform b. The
    key with the least c / exp(r (t - b + 1)), t = floor(log(weight) / r + b), is the sample,
    together with t.
    """
    samples = np.empty((len(first), n), np.uint32)
    log_weights = np.log(weights).astype(np.float32)
    field = _U(4095)
    for k in range(n):
        h = (keys ^ _SEEDS[1, k]) * _SEEDS[0, k]
        h = (h ^ (h >> _U(32))) * _U(0xD6E8FEB86659FD93)
        r = -(_LOG[h >> _U(52)] + _LOG[(h >> _U(40)) & field])
        c = -(_LOG[(h >> _U(28)) & field] + _LOG[(h >> _U(16)) & field])
        b = ((h >> _U(4)) & field).astype(np.float32) * np.float32(1 / 4096)
        t = np.floor(log_weights / r + b)
        rank = (np.log(c) - r * (t - b + 1)).view(np.int32)
        rank = (rank ^ ((rank >> 31) | np.int32(-(1 << 31)))).view(np.uint32)
        own = (h ^ (t.astype(np.int64).view(np.uint64) * _U(0x9E3779B97F4A7C15))) >> _U(32)
        samples[:, k] = np.minimum.reduceat((rank.astype(np.uint64) << _U(32)) | own, first).astype(np.uint32)
    return samples


def _sketches(docs: DataFrame, weights: ShingleWeights) -> DataFrame:
    """For every row with a word: its bands, its total weight, and a 128-bit hash of its shingles."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _SLICE_BYTES):
            keys, counts, first = _counted_shingles(batch.column("text"))
            rows = np.flatnonzero(np.diff(first))
            if not len(rows):
                continue
            weight, first = weights(keys, counts), first[:-1][rows]
            samples = weighted_samples(keys, weight, first, BANDS * BAND_SAMPLES).astype(np.uint64)
            bands = np.zeros((len(rows), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(BAND_SAMPLES):
                bands = mix(bands * _U(0x9E3779B97F4A7C15) + samples[:, i::BAND_SAMPLES])
            once = mix(keys * _U(0x9E3779B97F4A7C15) + counts.astype(np.uint64))
            content = [np.add.reduceat(x, first).view(np.int64) for x in (once, mix(once + _U(1)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), *map(pa.array, content), pa.array(np.add.reduceat(weight, first)),
                 pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64))],
                ["doc_id", "content", "content2", "weight", "bands"],
            )

    return texts_of(docs).mapInArrow(sketch, "doc_id long, content long, content2 long, weight double, bands array<long>")


def similarities(docs: DataFrame, pairs: DataFrame, weights: ShingleWeights) -> DataFrame:
    """Adds ``similarity``, the exact weighted Jaccard similarity, to the pairs ``(a, b)`` of ids.

    Texts move to the documents ``b`` they are compared with. Where there are many for one, they are
    dealt to several tasks, each of which gets that document first; a task holds one at a time.
    """
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / CENTER_DOCS).cast("int").alias("parts"))
    others = pairs.join(parts, "b").selectExpr("a as doc_id", "b", "cast(pmod(xxhash64(a), parts) as int) as part")
    centers = parts.selectExpr("b as doc_id", "b", "explode(sequence(0, parts - 1)) as part")
    rows = others.withColumn("other", F.lit(True)).unionByName(centers.withColumn("other", F.lit(False)))
    # Pairs grow with the corpus, so they are never broadcast.
    rows = rows.join(texts_of(docs).hint("merge"), "doc_id").repartition("b", "part").sortWithinPartitions("b", "part", "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        center = center_keys = center_weights = None
        for batch in slices(batches, _SLICE_BYTES):
            keys, counts, first = _counted_shingles(batch.column("text"))
            weight = weights(keys, counts)
            ids, b, other = (batch.column(name).to_pylist() for name in ("doc_id", "b", "other"))
            found = []
            for i in range(batch.num_rows):
                own, own_weights = keys[first[i] : first[i + 1]], weight[first[i] : first[i + 1]]
                # An id that repeats may have a row without words.
                if not len(own):
                    continue
                if not other[i]:
                    center, center_keys, center_weights = b[i], own.copy(), own_weights.copy()
                    continue
                at = np.minimum(np.searchsorted(center_keys, own), len(center_keys) - 1)
                both = center_keys[at] == own
                shared = np.minimum(own_weights[both], center_weights[at[both]]).sum()
                found.append((ids[i], center, shared / (own_weights.sum() + center_weights.sum() - shared)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["a", "b", "similarity"])

    return rows.select("doc_id", "b", "other", "text").mapInArrow(compare, "a long, b long, similarity double")


def _links_across(docs: DataFrame, placed: DataFrame, weights: ShingleWeights, threshold: float) -> DataFrame:
    """Links ``(a, b)`` between different components of the documents around each center.

    ``placed`` has the center ``b``, ``id``, ``weight`` and ``component`` of documents. Those outside the
    largest component around their center are compared with all others there. The others are held in
    parts of bounded size, indexed by shingle, and the documents pass by each part; a document
    yields one link to each component, so groups of any size yield few rows.
    """
    sizes = placed.groupBy("b", "component").agg(F.count("*").alias("n"), F.sum("weight").alias("w"))
    groups = sizes.groupBy("b").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("components"),
        F.ceil(F.sum("w") / PART_SHINGLES).cast("int").alias("parts"),
    )
    around = placed.join(groups.where("components > 1"), "b").withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    both = around.select("b", "id", "component", "largest", "own", every)
    held = both.selectExpr("b", "other as x", "own as y", "false as passing", "id as doc_id", "component")
    passing = both.where("component != largest").selectExpr("b", "own as x", "other as y", "true as passing", "id as doc_id", "component")
    cell = ["b", "x", "y"]
    rows = held.unionByName(passing).join(texts_of(docs).hint("merge"), "doc_id").repartition(*cell)
    rows = rows.sortWithinPartitions(*cell, "passing").select(*cell, "passing", "doc_id", "component", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, parts, index = None, [], None
        for batch in slices(batches, _SLICE_BYTES):
            keys, counts, first = _counted_shingles(batch.column("text"))
            weight = weights(keys, counts)
            cells = list(zip(*(batch.column(name).to_pylist() for name in ("b", "x", "y"))))
            ids, group, passes = (batch.column(name).to_pylist() for name in ("doc_id", "component", "passing"))
            found = []
            for i in range(batch.num_rows):
                own = slice(first[i], first[i + 1])
                if cells[i] != cell:
                    cell, parts, index = cells[i], [], None
                if own.start == own.stop:
                    continue
                if not passes[i]:
                    parts.append((ids[i], group[i], keys[own].copy(), weight[own].copy()))
                elif parts:
                    index = index or _Index(parts)
                    found += [(ids[i], b) for b in index.linked(group[i], keys[own], weight[own], threshold)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


class _Index:
    """Documents by shingle: ``(id, component, shingles, weights)`` of each."""

    def __init__(self, documents: list[tuple[int, int, np.ndarray, np.ndarray]]):
        self._ids, self._groups = (np.array([x[i] for x in documents]) for i in (0, 1))
        self._totals = np.array([x[3].sum() for x in documents])
        keys = np.concatenate([x[2] for x in documents])
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._weights = np.concatenate([x[3] for x in documents])[order]
        self._rows = np.repeat(np.arange(len(documents)), [len(x[2]) for x in documents])[order]

    def linked(self, group: int, keys: np.ndarray, weights: np.ndarray, threshold: float) -> list[int]:
        """One document of each other component that is similar enough."""
        start, end = np.searchsorted(self._keys, keys), np.searchsorted(self._keys, keys, "right")
        n = end - start
        at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(self._rows[at], np.minimum(self._weights[at], np.repeat(weights, n)), len(self._ids))
        near = (shared >= threshold * (self._totals + weights.sum() - shared)) & (self._groups != group)
        return self._ids[near][np.unique(self._groups[near], return_index=True)[1]].tolist()


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Groups documents linked by chains of near duplicates.

    One row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest ``doc_id`` of its group), ``class_size``
    and ``kept`` (whether it is that document). Case and what stands between words do not matter. A
    text of fewer than five words is one shingle; a null text or one without words is like no
    other, nor is a row without an id. Rows that repeat an id count as one document, which is like all
    that any of its texts is like.
    """
    weights = fit_weights(docs)
    sketches = materialize(_sketches(docs.where("doc_id is not null"), weights), "sketches")
    # Documents with the same shingles are alike, so one of them stands for all.
    content = ["content", "content2"]
    distinct = sketches.groupBy(*content).agg(
        F.min("doc_id").alias("id"), F.first("weight").alias("weight"), F.first("bands").alias("bands")
    )
    distinct = materialize(distinct, "distinct")
    bucketed = distinct.select("id", F.explode("bands").alias("band"))
    shared = bucketed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = materialize(bucketed.join(shared, "band"), "buckets")

    # First each document is compared with one center of its bucket: the document that shares its
    # bands with the most others. Of edited copies that is the one nearest to their origin, so most
    # groups are linked at once.
    popular = members.groupBy("id").agg(F.sum("n").alias("popular"))
    centers = members.join(popular, "id").groupBy("band").agg(F.min(F.struct(-F.col("popular"), F.col("id")))["id"].alias("b"))
    members = members.join(centers, "band")
    stars = materialize(members.where("id != b").selectExpr("id as a", "b").distinct(), "stars")
    close = similarities(docs, stars, weights).where(F.col("similarity") >= threshold).select("a", "b")
    close = materialize(close, "links")
    grouped = components(close)

    # Then the documents that share a center but are still in different groups are compared with
    # each other. Those of one bucket share its center, so this covers every pair of a bucket.
    placed = stars.withColumnRenamed("a", "id").join(distinct.select("id", "weight"), "id").join(grouped, "id", "left")
    placed = materialize(placed.withColumn("component", F.coalesce("component", "id")), "placed")
    more = materialize(_links_across(docs, placed, weights, threshold), "more-links")
    if not more.isEmpty():
        grouped = components(close.unionByName(more))

    grouped = distinct.select(*content, "id").join(grouped, "id", "left")
    grouped = grouped.select(*content, F.coalesce("component", "id").alias("class_id"))
    classes = sketches.select("doc_id", *content).join(grouped, content).groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("class_size"))
    classes = classes.join(sizes, "class_id")
    return docs.select("doc_id").join(classes, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce(F.col("class_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )
