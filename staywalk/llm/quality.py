"""Quality of texts, learned from labels of whole documents although only parts may be bad.

Each document is a bag of passages. A passage is encoded by the pairs of characters it is made of (kinds
of letters, and each sign by itself) and by how often its words repeat. Gated attention, learned from the
document labels alone, says how much each passage counts; the weighted mean of the encoded passages is
scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywalk.llm.texts import BLOCK, slices, text_bytes, texts_of, words

# At most so many labelled documents, about, and so many passages of each, evenly spread, are learned from.
SAMPLE_DOCS = 4_000
SAMPLE_PASSAGES = 32

PASSAGE_BYTES = 512
PAIRS = 512
FEATURES = PAIRS + 2
HIDDEN = 16
# Adam steps over the whole sample, their size, and the pull of all weights to zero.
STEPS, RATE, DECAY = 150, 0.01, 1e-3
PREDICTED_FROM = 0.3

# Kinds of bytes: small letters, capitals, digits and bytes beyond ASCII share one each.
_KIND = np.arange(256)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 97, 65, 48, 128
_HASH = 0x9E3779B1


def _encode(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The features of adjacent passages; each depends on its own bytes alone."""
    n = len(edges) - 1
    passage = np.repeat(np.arange(n), np.diff(edges))
    kinds = _KIND[data]
    pair = ((kinds[:-1] * 256 + kinds[1:]) * _HASH & 0xFFFFFFFF) >> 23
    inside = passage[:-1] == passage[1:]
    found = np.bincount((passage[:-1] * PAIRS + pair)[inside], minlength=n * PAIRS).reshape(n, PAIRS)
    result = np.empty((n, FEATURES), np.float32)
    result[:, :PAIRS] = np.sqrt(found / np.diff(edges)[:, None])

    # The share of words equal to the word before, and of words that the passage had before.
    word = words(data, edges)
    counts = np.diff(word.first)
    at = np.repeat(np.arange(n), counts)
    for column, order in ((PAIRS, np.arange(len(at))), (PAIRS + 1, np.lexsort((word.hashes, at)))):
        hashes = word.hashes[order]
        same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (at[1:] == at[:-1]))
        result[:, column] = np.bincount(at[same], minlength=n) / np.maximum(counts, 1)
    return result


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of every passage, and where the passages of each text start (with their number last).

    A passage is 512 bytes, or what is left at the end of a text. An empty text has none.
    """
    data, offsets = text_bytes(texts)
    counts = -(-np.diff(offsets) // PASSAGE_BYTES)
    first = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    edges = np.append(np.repeat(offsets[:-1], counts) + within * PASSAGE_BYTES, len(data))
    result = [np.empty((0, FEATURES), np.float32)]
    for start in range(0, int(first[-1]), BLOCK // PASSAGE_BYTES):
        own = edges[start : start + BLOCK // PASSAGE_BYTES + 1]
        result.append(_encode(data[own[0] : own[-1]], own - own[0]))
    return np.concatenate(result), first


@dataclass
class QualityModel:
    """``weights`` are, in order: the encoder and its shift, the two sides of the gate, the attention, and
    the scorer and its shift. Features are centred by ``mean`` and divided by ``scale``."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale).astype(np.float32)

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        encoder, shift, content, gate, attention, scorer, bias = self.weights
        held = np.flatnonzero(np.diff(first))
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        h = np.tanh(x @ encoder + shift)
        t, s = np.tanh(h @ content), 1 / (1 + np.exp(-h @ gate))
        # At most the number of hidden units in size, so the exponential can't overflow much.
        power = np.exp(np.clip((t * s) @ attention, -30, 30))
        total = np.ones(len(first) - 1, x.dtype)
        mean = np.zeros((len(first) - 1, h.shape[1]), x.dtype)
        if len(held):
            total[held] = np.add.reduceat(power, first[held])
            mean[held] = np.add.reduceat(power[:, None] * h, first[held]) / total[held, None]
        score = 1 / (1 + np.exp(-np.clip(mean @ scorer + bias[0], -50, 50)))
        return {"text": text, "h": h, "t": t, "s": s, "a": power / total[text], "mean": mean, "score": score}

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The score of each text. One without a passage has the scorer's shift alone."""
        return self._forward(self.scaled(features), first)["score"].astype(np.float64)

    def gradients(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross entropy between the scores of scaled features and the labels, for each of the weights."""
        _, _, content, gate, attention, scorer, _ = self.weights
        f = self._forward(x, first)
        text, h, t, s, a = f["text"], f["h"], f["t"], f["s"], f["a"]
        error = ((f["score"] - labels) / len(labels)).astype(x.dtype)
        to_mean = (error[:, None] * scorer)[text]
        to_logit = a * ((h - f["mean"][text]) * to_mean).sum(1)
        to_gated = to_logit[:, None] * attention
        to_content, to_gate = to_gated * s * (1 - t * t), to_gated * t * s * (1 - s)
        to_h = a[:, None] * to_mean + to_content @ content.T + to_gate @ gate.T
        to_x = to_h * (1 - h * h)
        return [
            x.T @ to_x, to_x.sum(0), h.T @ to_content, h.T @ to_gate, (t * s).T @ to_logit, f["mean"].T @ error, error.sum(keepdims=True)
        ]


def train(features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 0) -> QualityModel:
    """Fits all weights together; the same input gives the same model."""
    rng = np.random.default_rng(seed)

    def random(rows: int, *columns: int) -> np.ndarray:
        return (rng.standard_normal((rows, *columns)) / np.sqrt(rows)).astype(np.float32)

    weights = [
        random(FEATURES, HIDDEN), np.zeros(HIDDEN, np.float32), random(HIDDEN, HIDDEN), random(HIDDEN, HIDDEN), random(HIDDEN), random(HIDDEN), np.zeros(1, np.float32)
    ]
    mean = features.mean(0) if len(features) else np.zeros(FEATURES)
    # Rare pairs keep a small scale, so that chance finds don't count for much.
    scale = features.std(0) + 0.02 if len(features) else np.ones(FEATURES)
    model = QualityModel(mean, scale, weights)
    x = model.scaled(features)
    first_moment, second_moment = [0 * w for w in weights], [0 * w for w in weights]
    for step in range(1, steps + 1 if len(labels) else 1):
        for i, gradient in enumerate(model.gradients(x, first, labels)):
            gradient = gradient + DECAY * weights[i] if i < len(weights) - 1 else gradient
            first_moment[i] = 0.9 * first_moment[i] + 0.1 * gradient
            second_moment[i] = 0.999 * second_moment[i] + 0.001 * gradient**2
            size = np.sqrt(second_moment[i] / (1 - 0.999**step)) + 1e-8
            weights[i] -= RATE * first_moment[i] / (1 - 0.9**step) / size
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Learns from the rows of ``labels(doc_id, quality)``, 1 for good.

    About ``sample_docs`` labelled documents are used, chosen by a hash of their id, and of a long one
    ``SAMPLE_PASSAGES`` passages. Without labels the model knows nothing, and scores are near one half.
    """
    labels = labels.where("quality is not null").select("doc_id", "quality")
    share = min(1.0, sample_docs / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample's size is bounded by sample_docs.
    sample = texts_of(docs).join(F.broadcast(chosen), "doc_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features, first = passages(batch.column("text"))
            held = []
            for start, end in zip(first[:-1], first[1:]):
                taken = np.unique(np.linspace(start, end - 1, min(end - start, SAMPLE_PASSAGES)).astype(np.int64))
                held.append(features[taken].astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality").cast(pa.int64()), pa.array(held, pa.binary())], ["doc_id", "quality", "held"]
            )

    rows = sorted(sample.mapInArrow(encode, "doc_id long, quality long, held binary").collect())
    held = [np.frombuffer(r["held"], np.float16).reshape(-1, FEATURES) for r in rows]
    features = np.concatenate([np.empty((0, FEATURES), np.float32), *held]).astype(np.float32)
    return train(features, np.concatenate([[0], np.cumsum(list(map(len, held)))]).astype(np.int64), np.array([r["quality"] for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel, predicted_from: float = PREDICTED_FROM) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: likelier good) and ``predicted`` (1 from 0.3 on) of every row.

    All passages of a text count, whatever its length. Null and empty texts have no passage and share one
    score. Rows that repeat an id are scored one by one; an empty table gives an empty one. Other
    columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = model.score(*passages(batch.column("text")))
            predicted = pa.array((scores >= predicted_from).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), predicted], ["doc_id", "score", "predicted"])

    return texts_of(docs).mapInArrow(score, "doc_id long, score double, predicted int")
