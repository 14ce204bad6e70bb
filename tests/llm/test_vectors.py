"""Near-duplicate vectors against all pairwise cosines, and components against a plain search."""

import numpy as np
import pytest

from staywalk.llm import near_vectors
from staywalk.operators.components import components


def test_links_equal_all_pairwise_cosines(spark):
    rng = np.random.default_rng(0)
    vectors, labels = [], []
    for size, spread in ((1, 1), (60, 0.01), (2, 0.1), (40, 0.14), (3, 0)):
        for _ in range(6):
            center = rng.standard_normal(32)
            vectors += [(center + spread * rng.standard_normal(32)).tolist() for _ in range(size)]
            labels += [int(rng.integers(2))] * size
    n = len(vectors)
    # Odd vectors link with nothing: null, empty, zero, with a null or a number that is not finite,
    # without a label, and of another length.
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] + [1.0] * 31, [float("inf")] * 32, vectors[1], [1.0] * 8]
    rows = list(zip(range(n + len(odd)), vectors + odd, labels + [0] * 6 + [None, 0]))
    df = spark.createDataFrame(rows + rows[:3], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in near_vectors.near_vectors(df).collect()}
    assert sorted(found) == list(range(len(rows)))

    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= near_vectors.COSINE) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    counts = np.array([found[i].n_links for i in range(n)])
    assert (counts <= linked.sum(1)).all() and counts.sum() >= 0.98 * linked.sum()
    for i in range(n):
        assert found[i].kept == (found[i].component_id == i)
    for i in range(n, len(rows)):
        assert (found[i].n_links, found[i].component_id) == (0, i)


def test_blocks_of_a_component_count_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(1)
    center = rng.standard_normal(16)
    rows = [(i, (center + 0.005 * rng.standard_normal(16)).tolist(), 1) for i in range(200)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(199, 0)}


@pytest.mark.parametrize("block", [4_096, 128])
def test_copies_near_one_original_but_not_each_other(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(3)
    # Made-up copies, each at a cosine of 0.982 to the first vector.
    center, noise = np.eye(64)[0], rng.standard_normal((1000, 64))
    noise[:, 0] = 0
    copies = 0.982 * center + np.sqrt(1 - 0.982**2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    unit = np.concatenate([[center], copies])
    df = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(df).collect()}
    linked = (unit @ unit.T >= near_vectors.COSINE).sum(1) - 1
    assert found == {i: (n, 0) for i, n in enumerate(linked)}


def test_pairs_among_vectors_with_a_shared_direction(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 256)
    rng = np.random.default_rng(4)

    def noise(n):
        x = rng.standard_normal((n, 64))
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    # Made-up vectors with a mean cosine of 0.7, half of them with a partner near the threshold.
    first = np.sqrt(0.7) * np.eye(64)[0] + np.sqrt(0.3) * noise(1_000)
    unit = np.concatenate([first, first[:500] + 0.19 * noise(500)])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_vectors.near_vectors(df).collect()}
    linked = (unit @ unit.T >= near_vectors.COSINE).sum(1) - 1
    assert linked.sum() > 500 and sum(found.values()) >= 0.99 * linked.sum()
    assert all(found[i] <= n for i, n in enumerate(linked))


def test_no_vectors(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int, component long")
    assert near_vectors.near_vectors(df).collect() == []


def test_components(spark):
    rng = np.random.default_rng(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, x) for x in range(501, 560)] + rng.integers(1000, 1400, (250, 2)).tolist() + [(7, 7)]
    nodes = {x for link in links for x in link if link[0] != link[1]}
    label = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    df = spark.createDataFrame([tuple(map(int, x)) for x in links], "a long, b long")
    assert {r.id: r.component for r in components(df).collect()} == label
