"""Draws documents that resemble a target collection, by importance resampling.

Runs of one and two words are counted in hashed buckets, over the whole corpus and over the target. A
document weighs as much as its runs are more frequent in the target. Random noise from a hash of its
id is added to the weight, and the documents with the highest sums are drawn: this draws without
replacement, in proportion to the weights.

Words are found after everything between them is a single space. A regular expression whose matches
may overlap then finds the runs, so that no list of words is built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywalk.llm.counting import running_total
from staywalk.llm.texts import slices, texts_of
from staywalk.runtime import materialize

# At most 65,536, since buckets are stored in two bytes.
BUCKETS = 10_000
RUN_WORDS = 2
PERCENT = 25
LEAST_WORDS = 20
SEED = 7
# Weights and noise are whole numbers of thousandths.
SCALE = 1000

# Capitals become small letters. All ASCII characters but letters and digits separate words.
_PLAIN = bytes(
    x + 32 if 65 <= x <= 90 else x if x >= 128 or chr(x).isalnum() else 32 for x in range(256)
)


def _runs(longest: int) -> regex.Pattern:
    """At each word of text with single spaces, group n holds the run of n words that starts there.

    Matches may overlap. Near the end of the text, where fewer words follow, a group holds those left.
    """
    run = rb"([^ ]++)"
    for _ in range(longest - 1):
        run = rb"(" + run + rb"(?: [^ ]++)?)"
    return regex.compile(rb"(?<![^ ])" + run + rb"(?![^ ])")


def run_buckets(text: str, longest: int = RUN_WORDS, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``longest`` words, repeats included."""
    plain = b" ".join(text.encode().translate(_PLAIN).split())
    found = (match.groups() for match in _runs(longest).finditer(plain, overlapped=True))
    hashes = np.fromiter(map(crc32, chain.from_iterable(found)), np.uint32).reshape(-1, longest)
    # The outer group comes first and holds the longest run. Of n words, n - 1 start a run of two.
    whole = [hashes[: max(len(hashes) - n, 0), longest - 1 - n] for n in range(longest)]
    return len(hashes), (np.concatenate(whole) % buckets).astype("<u2")


def _hashed(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and the buckets of each document's runs, as 16-bit numbers."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [run_buckets(x, longest, buckets) for x in batch.column("text").to_pylist()]
            counts, held = pa.array([n for n, _ in found], pa.int64()), pa.array([x.tobytes() for _, x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts, held], ["doc_id", "n_words", "buckets"])

    return texts_of(docs).mapInArrow(find, "doc_id long, n_words long, buckets binary")


def _totals(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall in each bucket; each task adds up its own documents first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for held in batch.column("buckets"):
                total += np.bincount(np.frombuffer(held.as_buffer(), "<u2"), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    # One row for each bucket.
    rows = hashed.select("buckets").mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in rows.collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much more frequent each bucket is in the target than in the corpus, as a logarithm in thousandths.

    One is added to every count, so buckets that a side lacks have a value too.
    """
    all_corpus, all_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    pairs = zip(corpus.tolist(), target.tolist())
    ratios = [(t + 1) * all_corpus / ((s + 1) * all_target) for s, t in pairs]
    return np.array([math.floor(SCALE * math.log(x)) for x in ratios], np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    seed: int = SEED,
    longest: int = RUN_WORDS,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Draws ``percent`` of the documents of at least ``least_words`` words, those most like ``target``.

    One row per row of ``docs``: ``doc_id``, ``n_features`` (its runs of words), ``weight`` (the mean gain
    of its runs, 0 without one), ``score`` (weight and noise), and ``rank`` (1 for the highest score, ties
    by ``doc_id``; null if not drawn). ``target`` is any table with a ``text``.

    Null and empty texts have no words and are never drawn. Texts of any length are read whole. Rows
    that repeat an id are documents of their own with the same noise; a row without an id has the noise
    of an empty one. An empty target makes all documents about equally good. An empty table gives an
    empty one. Other columns are ignored.
    """
    hashed = materialize(_hashed(docs, longest, buckets), "word-runs")
    goal = _hashed(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(_totals(hashed, buckets), _totals(goal, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [np.frombuffer(held.as_buffer(), "<u2") for held in batch.column("buckets")]
            weights = pa.array([int(gains[x].sum()) // max(len(x), 1) for x in runs], pa.int64())
            sizes = pa.array(list(map(len, runs)), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), sizes, weights], ["doc_id", "n_words", "n_features", "weight"]
            )

    weighed = hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-SCALE * F.log(-F.log(chance))).cast("long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise), "scores")

    eligible = scored.where(F.col("n_words") >= least_words)
    drawn = eligible.count() * percent // 100
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranked = running_total(eligible, order, F.lit(1), "before").withColumn("rank", F.col("before") + 1)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    short = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(short.select(columns))
