"""Toxicity of texts whose words may be disguised.

Disguised words (letters replaced by digits or signs, spread out, or repeated) are restored first, see
:mod:`staywalk.llm.disguises`. A classifier then scores the words of the restored text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywalk.llm.disguises import Restorer, fit_letters
from staywalk.llm.texts import mix, slices, text_bytes, texts_of, words

# Labelled documents, at most about so many, from which word weights are taken.
SAMPLE_DOCS = 20_000
PREFIX_BYTES = 5

# Labelled documents that a word must occur in to be looked for behind disguises.
WORD_DOCS = 3


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of their first bytes, and where each text's features start."""
    data, offsets = text_bytes(texts)
    whole, start = words(data, offsets), words(data, offsets, PREFIX_BYTES)
    both = np.stack([whole.hashes, mix(start.hashes + np.uint64(1))], 1)
    return both.ravel().view(np.int64), whole.first * 2


def _restored(batch: pa.RecordBatch, restore: Restorer) -> pa.Array:
    return pa.array([restore(x) for x in batch.column("text").to_pylist()], pa.large_string())


@dataclass
class ToxicityModel:
    """``restorer`` knows the words behind disguises, ``weights`` belong to the sorted hashes ``features``, and the score
    of evidence x is ``1 / (1 + exp(-(slope * x + shift)))``."""

    restorer: Restorer
    features: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = -2.0

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The greatest weight of any word of each text; 0 without one."""
        found, first = _features(texts)
        result = np.zeros(len(texts))
        rows = np.flatnonzero(np.diff(first))
        if len(self.features) and len(rows):
            at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
            weight = np.where(self.features[at] == found, self.weights[at], 0.0)
            result[rows] = np.maximum.reduceat(weight, first[rows])
        return result

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.shift, -50, 50)))


def frequent_words(sample: DataFrame, least: int = WORD_DOCS) -> list[str]:
    """Words of three or more ASCII letters, in small ones, that at least ``least`` texts hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            held = [x for text in batch.column("text").to_pylist() for x in set(re.findall(r"(?<!\w)[a-z]{3,}(?!\w)", text.lower()))]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.string())], ["word"])

    found = sample.select("text").mapInArrow(count, "word string").groupBy("word").count().where(F.col("count") >= least)
    return sorted(r["word"] for r in found.select("word").collect())


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learns from the rows of ``labels(doc_id, toxic)`` and the letters of all ``docs``.

    A word weighs as much as it is more frequent in toxic documents than in others, in logarithms,
    less two standard errors, so chance finds weigh nothing. About ``sample_docs`` labelled documents
    are used, chosen by a hash of their id. Without toxic labels no word has a weight.
    """
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    share = min(1.0, sample_docs / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample's size is bounded by sample_docs.
    sample = texts_of(docs).join(F.broadcast(chosen), "doc_id")
    restore = Restorer(fit_letters(docs), frequent_words(sample))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            found, first = _features(_restored(batch, restore))
            toxic = np.repeat(batch.column("toxic").to_numpy(), np.diff(first))
            doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
            order = np.lexsort((doc, found))
            found, toxic, doc = found[order], toxic[order], doc[order]
            once = np.concatenate([[True], (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])]) if len(found) else np.empty(0, bool)
            values, at = np.unique(found[once], return_inverse=True)
            hits = np.bincount(at, toxic[once], len(values)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values), pa.array(hits), pa.array(np.bincount(at, minlength=len(values)) - hits)], ["feature", "t", "c"]
            )

    sizes = {int(r["toxic"]): r["count"] for r in chosen.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = sample.mapInArrow(count, "feature long, t long, c long").groupBy("feature").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    t, c = F.col("t") + 0.5, F.col("c") + 0.5
    weight = F.log(t / (toxic + 1)) - F.log(c / (clean + 1)) - 2 * F.sqrt(1 / t + 1 / c)
    found = counts.select("feature", weight.alias("weight")).where("weight > 0").orderBy("feature").toPandas()
    model = ToxicityModel(restore, found["feature"].to_numpy(np.int64), found["weight"].to_numpy(np.float64))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            evidence = model.evidence(_restored(batch, restore))
            yield pa.RecordBatch.from_arrays([pa.array(evidence), batch.column("toxic").cast(pa.int64())], ["x", "toxic"])

    if toxic and clean:
        seen = sample.mapInArrow(weigh, "x double, toxic long").toPandas()
        x, y = seen["x"].to_numpy(), seen["toxic"].to_numpy()
        # The cut that errs least on the sample, midway between neighbours, gets a score of 0.5.
        order = np.argsort(x, kind="stable")
        x, y = x[order], y[order]
        errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
        edges = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
        errors[1:-1][x[1:] == x[:-1]] = len(x) + 1
        model.slope, model.shift = 2.0, -2.0 * float(edges[errors.argmin()])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from 0.5) of every row.

    Null and empty texts score as texts without a telling word.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = model.restorer
        for batch in slices(batches, 1 << 20):
            scores = model.score(model.evidence(_restored(batch, restore)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    return texts_of(docs).mapInArrow(score, "doc_id long, score double, predicted int")
