"""Similar products equal a plain count of two-step walks, also where one client saw nearly everything."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywalk.operators import similarity


@pytest.fixture(scope="module")
def edges():
    rng = np.random.default_rng(0)
    rows = {("NL", "0.1", f"p{i:03d}"): int(rng.integers(1, 2000)) for i in range(150)}
    for _ in range(600):
        rows[str(rng.choice(["NL", "BE"])), f"{rng.integers(90)}.2", f"p{rng.integers(200):03d}"] = int(rng.integers(1, 9))
    rows["DE", "7.7", "alone"] = 5
    return rows


@pytest.mark.parametrize("part_products", [1_000, 7, 1])
def test_equals_plain_sums(spark, edges, part_products):
    client, product, seen = defaultdict(int), defaultdict(int), defaultdict(list)
    for (country, c, p), weight in edges.items():
        client[country, c] += weight
        product[country, p] += weight
        seen[country, c].append((p, weight))
    expected = defaultdict(lambda: defaultdict(float))
    for (country, c), held in seen.items():
        for p, one in held:
            for q, two in held:
                expected[country, p][q] += one / product[country, p] * two / client[country, c]

    df = spark.createDataFrame([(*key, weight) for key, weight in edges.items()], "country string, client_id string, product_id string, weight long")
    sums = similarity.product_pairs(df, part_products).groupBy("country", "product_id").agg(F.sum("similarity").alias("s")).collect()
    assert [r.s for r in sums] == pytest.approx([1] * len(product))

    found = defaultdict(list)
    for r in similarity.similar_products(df, 5, part_products).orderBy("country", "product_id", "rank").collect():
        found[r.country, r.product_id].append((r["rank"], r.similar_id, round(r.similarity, 7)))
    for key, others in expected.items():
        best = sorted(((-round(s, 9), q) for q, s in others.items() if q != key[1]))[:5]
        assert found[key] == [(i + 1, q, round(-s, 7)) for i, (s, q) in enumerate(best)]
    assert ("DE", "alone") not in found or found["DE", "alone"] == []


def test_no_key_holds_all_pairs_of_a_client(spark):
    df = spark.createDataFrame([("NL", "0.1", f"p{i}", 1) for i in range(2_000)], "country string, client_id string, product_id string, weight long")
    first, second = (side.groupBy(similarity.MEETING).count() for side in similarity.dealt_sides(df, 100))
    pairs = [r.n for r in first.join(second, similarity.MEETING).select((first["count"] * second["count"]).alias("n")).collect()]
    assert sum(pairs) == 2_000**2 and max(pairs) < 3 * 100**2
