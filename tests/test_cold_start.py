"""Lists for searching clients without clicks equal a plain ranking of every product for every client."""

import numpy as np

from staywalk.config import PRODUCT_FEATURES, SEARCH_FEATURES
from staywalk.operators.cold_start import cold_start_recommendations


def _leaf(node, value):
    return (0, node, None, None, None, None, None, value)


def test_equals_plain_ranking(spark):
    rng = np.random.default_rng(0)
    # Two stars and a pool asked for lift the score; all other values leave it equal, so most products tie.
    model = spark.createDataFrame(
        [(0, 0, "product_stars", 2.0, 1, 2, 1, None), (0, 2, "pool", 1.0, 3, 4, 3, None), _leaf(1, -1.0), _leaf(3, 0.5), _leaf(4, 2.0)],
        "tree_id int, node_id int, feature string, split_value double, yes_id int, no_id int, missing_id int, leaf_value double",
    )
    products = [(f"p{i:02d}", int(rng.integers(1, 5)), *map(int, rng.integers(0, 4, 6))) for i in range(60)]
    clients = [(f"{i}.1", *map(int, rng.integers(0, 2, 4))) for i in range(20)]
    features = ", ".join(f"{x} int" for x in PRODUCT_FEATURES)
    found = cold_start_recommendations(
        spark.createDataFrame(clients, "client_id string, " + ", ".join(f"{x} int" for x in SEARCH_FEATURES)),
        spark.createDataFrame(products, f"product_id string, viewers int, {features}"), model, k=4,
    ).collect()

    stars, pool = PRODUCT_FEATURES.index("product_stars"), SEARCH_FEATURES.index("pool")
    expected = set()
    for client, *search in clients:
        scores = {p[0]: -1.0 if p[2 + stars] < 2 else 2.0 if search[pool] else 0.5 for p in products}
        order = sorted(products, key=lambda p: (-scores[p[0]], -p[1], p[0]))[:4]
        expected |= {(client, i + 1, p[0], round(1 / (1 + np.exp(-scores[p[0]])), 9)) for i, p in enumerate(order)}
    assert len(found) == len(expected)
    assert {(r["client_id"], r["rank"], r["product_id"], round(r["prediction"], 9)) for r in found} == expected


def test_no_clients_or_products(spark):
    clients = spark.createDataFrame([("1.1", 2, 0, 1, 0)], "client_id string, " + ", ".join(f"{x} int" for x in SEARCH_FEATURES))
    products = spark.createDataFrame([], "product_id string, viewers int, " + ", ".join(f"{x} int" for x in PRODUCT_FEATURES))
    model = spark.createDataFrame([_leaf(0, 1.0)], "tree_id int, node_id int, feature string, split_value double, yes_id int, no_id int, missing_id int, leaf_value double")
    assert cold_start_recommendations(clients, products, model).collect() == []
    assert cold_start_recommendations(clients.limit(0), products, model).collect() == []
