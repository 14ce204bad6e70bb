"""Periodic runs, resampling towards a target and quality scores against plain versions and labels."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staywalk.llm import periodic, quality, queries, resampling

COLUMNS = "doc_id long, text string, rank int, score string, runs int, quality string"
# Made up for the tests: odd texts, repeats among them.
ODD = [
    None, "", " \n\t", "a", "a", "A  b  c\x0b　d \x85 e", "É é 日本語 ÉÉ x!y 'z' 12-34", "tick tock " * 40,
    "la " * 30, "x " * 20 + "y " * 20, "w" * 5000,
]


def documents(spark, texts):
    return spark.createDataFrame([(i, x, 1, "s", 1, "q") for i, x in enumerate(texts)], COLUMNS)


def long_text(words=300_000):
    """A text above 1 MB."""
    return " ".join(f"w{x}" for x in np.random.default_rng(9).integers(0, 2000, words))


def plain_runs(words, least_words=24, least_periods=3):
    """Every period in turn, with the stretches that equal themselves moved by it."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at > start and at - start + period >= max(least_words, least_periods * period):
                found.setdefault((start, at - start + period), period)
            at += at == start
    return sorted([(start, length, period) for (start, length), period in found.items()], key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least_words, least_periods", [(24, 3), (4, 2), (3, 3)])
def test_runs_of_random_words(least_words, least_periods):
    rng = np.random.default_rng(0)
    for _ in range(150):
        texts = []
        for _ in range(rng.integers(0, 6)):
            some = rng.integers(0, rng.integers(1, 4), rng.integers(0, 90))
            if len(some) and rng.random() < 0.5:
                some = np.concatenate([some, np.tile(rng.integers(0, 3, rng.integers(1, 9)), rng.integers(1, 12)), some])
            texts.append(some)
        found = periodic.find_runs(texts, least_words, least_periods)
        assert [list(map(tuple, x.tolist())) for x in found] == [plain_runs(x.tolist(), least_words, least_periods) for x in texts]


def test_common_lengths_of_all_pairs():
    rng = np.random.default_rng(1)
    for size, kinds in ((1, 1), (40, 1), (70, 2), (150, 3)):
        words = np.append(rng.integers(0, kinds, size), -1)
        one, two = np.where(~np.eye(len(words), dtype=bool))
        expected = []
        for i, j in zip(one, two):
            n = 0
            while max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            expected.append(n)
        assert periodic.CommonLengths(words)(one, two).tolist() == expected


def test_runs_of_documents(spark):
    text = long_text()
    every = [*ODD, text, f"{text} {'again and ' * 9}", *ODD]
    docs = documents(spark, every)
    rows = periodic.periodic_runs(docs.unionByName(docs.where("doc_id = 7"))).collect()
    assert len(rows) == len(every) + 1
    for r in rows:
        words = re.findall("[^\x20\x09-\x0d]+", every[r.doc_id] or "")
        runs = [tuple(x) for x in r.runs]
        if len(words) < 10_000:
            assert runs == plain_runs(words)
        elif len(words) > 300_000:
            assert runs == [(300_000, 18, 2)] or runs == []
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(x for i, x in enumerate(words) if i not in gone)
    assert periodic.periodic_runs(docs.where("false")).collect() == []


def plain_features(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, Counter(zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2) for i in range(len(words) - n + 1))


def test_resampling_equals_plain_version(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    own = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()]
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    every = [*own, *ODD, long_text()]
    found = {r.doc_id: r for r in resampling.resample(documents(spark, every).repartition(5), target).collect()}
    assert sorted(found) == list(range(len(every)))

    corpus = [plain_features(x) for x in every]
    s = sum((x for _, x in corpus), Counter())
    t = sum((plain_features(r.text)[1] for r in target.collect()), Counter())
    sum_s, sum_t = s.total() + 10_000, t.total() + 10_000
    rows = []
    for i, (words, buckets) in enumerate(corpus):
        gains = sum(n * math.floor(1000 * math.log((t[b] + 1) * sum_s / ((s[b] + 1) * sum_t))) for b, n in buckets.items())
        weight = gains // buckets.total() if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((i, buckets.total(), weight, score, len(words)))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[: len(able) * 25 // 100])}
    for i, n, weight, score, _ in rows:
        assert tuple(found[i]) == (i, n, weight, score, ranks.get(i))


def test_resampling_of_repeated_and_missing_rows(spark):
    docs = documents(spark, ["some words that repeat " * 9] * 8)
    docs = docs.unionByName(docs).unionByName(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    rows = resampling.resample(docs, docs.where("false")).collect()
    assert len(rows) == 18 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4]
    assert resampling.resample(docs.where("false"), docs).collect() == []


def test_gradients_of_the_quality_model():
    rng = np.random.default_rng(2)
    first = np.array([0, 3, 3, 4, 9])
    model = quality.train(rng.random((9, quality.FEATURES)).astype(np.float32), first, np.array([1, 0, 0, 1]), steps=3)
    model.weights = [w.astype(float) for w in model.weights]
    x, labels = rng.standard_normal((9, quality.FEATURES)), np.array([1, 0, 1, 0])

    def loss():
        score = model._forward(x, first)["score"]
        return -np.mean(np.log(np.where(labels == 1, score, 1 - score)))

    for weight, gradient in zip(model.weights, model.gradients(x, first, labels)):
        at = tuple(rng.integers(0, n) for n in weight.shape)
        old = weight[at]
        weight[at] = old + 1e-4
        up = loss()
        weight[at] = old - 1e-4
        assert gradient[at] == pytest.approx((up - loss()) / 2e-4, abs=2e-5)
        weight[at] = old


def test_passages_do_not_depend_on_their_neighbours():
    texts = ["a plain text " * 200, "", "é" * 700, "X!! " * 3, long_text(200_000)]
    together, first = quality.passages(pa.array(texts))
    for i, x in enumerate(texts):
        alone, _ = quality.passages(pa.array([x]))
        assert len(alone) == -(-len(x.encode()) // quality.PASSAGE_BYTES)
        assert np.array_equal(alone, together[first[i] : first[i + 1]])


def test_quality_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = queries.good_documents(spark, folder).join(labels, "doc_id").where("held_out").collect()
    good = [r.predicted for r in rows if r.quality]
    assert np.mean(good) > 0.97 and np.mean([r.predicted for r in rows if not r.quality]) < 0.05


def test_quality_of_odd_texts(spark):
    docs = documents(spark, [*ODD, long_text()])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    for given in (labels, labels.where("false"), labels.withColumn("quality", F.lit(None).cast("long"))):
        rows = quality.score_quality(docs.unionByName(docs), quality.fit_quality(docs, given)).collect()
        assert len(rows) == 2 * len(ODD) + 2 and all(0 <= r.score <= 1 for r in rows)
        assert len({(r.doc_id, r.score) for r in rows}) == len(ODD) + 1
    assert quality.score_quality(docs.where("false"), quality.fit_quality(docs.where("false"), labels)).collect() == []
