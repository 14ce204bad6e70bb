"""Hand-built cases for the operators, including odd and dirty rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staywalk.functions.columns import blend_edge_weight, int_or_zero, replace_sentinels, contains_flag
from staywalk.operators import affinity as aff
from staywalk.operators import delivery as dl
from staywalk.operators import graph as gr
from staywalk.operators import ranking as rk
from staywalk.operators import walks as wk
from staywalk.operators.ordering import global_row_number, prefix_sum
from staywalk.sources import csv_io

T = 1_000_000


def test_prefix_sum_split_ranges_match_window_with_one_hot_group(spark):
    # One group holds most rows, the shape a bot client gives.
    rows = [("hot", f"p{i:05d}", i % 7 + 1) for i in range(3000)] + [
        (f"c{j}", f"p{i}", 1 + (i + j) % 3) for j in range(50) for i in range(4)
    ]
    df = spark.createDataFrame(rows, "g string, k string, w long")
    split = prefix_sum(df, ["g"], ["k"], "w", "hi", n_ranges=7, single_task_rows=0)
    window = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumn("hi", F.sum("w").over(window))
    assert sorted(split.collect()) == sorted(plain.collect())


def test_global_row_number_is_dense_and_ordered(spark):
    ids = ["10", "9", "007.1", "7.1", "a", "B"]
    df = spark.createDataFrame([(i,) for i in ids], "client_id string")
    out = global_row_number(df, ["client_id"], "n", n_ranges=3)
    got = [r["client_id"] for r in out.orderBy("n").collect()]
    assert got == sorted(ids)
    forced = prefix_sum(df, [], ["client_id"], F.lit(1).cast("long"), "n", n_ranges=4, single_task_rows=0)
    assert [r["client_id"] for r in forced.orderBy("n").collect()] == sorted(ids)
    assert sorted(r["n"] for r in forced.collect()) == list(range(1, 7))


def _hand_clicks(spark):
    # Client c clicked an unlisted product; it is absent here because the catalog join drops it.
    rows = [
        ("a", T, "p1", "NL"),
        ("a", T - 86400, "p1", "NL"),
        ("a", T - 43200, "p2", "NL"),
        ("b", T, "p2", "NL"),
        ("b", T, "p3", "BE"),
    ]
    return spark.createDataFrame(rows, "client_id string, hit_sec long, product_id string, country string")


def test_hand_worked_weights_index_and_home_country(spark):
    clicks = _hand_clicks(spark)
    affinity = aff.decayed_affinity(aff.with_recency_decay(clicks))
    scores = spark.createDataFrame([("a", "p2", 0.5)], "client_id string, product_id string, prediction double")
    weighted = aff.with_edge_weight(aff.join_propensity(affinity, scores))
    weights = {(r["client_id"], r["product_id"]): r["weight"] for r in weighted.collect()}
    assert weights == {("a", "p1"): 1935, ("a", "p2"): 1417, ("b", "p2"): 997, ("b", "p3"): 997}
    index = {r["client_id"]: r["client_idx"] for r in gr.dense_client_index(affinity).collect()}
    assert index == {"a": 1, "b": 2}
    home = {r["client_id"]: r["country"] for r in aff.home_country(aff.country_affinity(affinity)).collect()}
    assert home == {"a": "NL", "b": "BE"}


def test_weight_truncates(spark):
    df = spark.createDataFrame([(1.9995, 0.0), (0.0, 0.0), (0.0001, 0.0)], "a double, p double")
    assert [r[0] for r in df.select(blend_edge_weight("a", "p")).collect()] == [1999, 0, 0]


def _graph(spark, rows):
    edges = spark.createDataFrame(rows, "country string, client_id string, product_id string, weight long")
    return gr.bipartite_graph(edges)


def test_neighbor_pick_boundaries(spark):
    graph = _graph(spark, [("NL", "a", "p1", 1935), ("NL", "a", "p2", 1417), ("NL", "b", "p2", 997)])
    draws = spark.createDataFrame(
        [("NL", "client", "a", d) for d in (0, 1934, 1935, 3351)], "country string, side string, src string, draw long"
    )
    picked = {r["draw"]: r["dst"] for r in gr.weighted_neighbor_pick(draws, graph).collect()}
    assert picked == {0: "p1", 1934: "p1", 1935: "p2", 3351: "p2"}


def test_top_k_ties_follow_first_visit(spark):
    counts = spark.createDataFrame(
        [("a", "x", 5, 7), ("a", "y", 5, 2), ("a", "z", 9, 30)],
        "client_id string, product_id string, visits long, first_seen long",
    )
    assert rk.top_k_recommendations(counts, 25).collect()[0]["reco"] == ["z", "y", "x"]


def test_list_size_bounds(spark):
    lists = spark.createDataFrame(
        [("a", [f"p{i}" for i in range(9)]), ("b", [f"p{i}" for i in range(10)])], "client_id string, reco array<string>"
    )
    assert [r["client_id"] for r in rk.filter_min_list_size(lists).collect()] == ["b"]
    counts = spark.createDataFrame(
        [("c", f"p{i:02d}", 100 - i, i) for i in range(26)], "client_id string, product_id string, visits long, first_seen long"
    )
    assert len(rk.top_k_recommendations(counts, 25).collect()[0]["reco"]) == 25


def test_text_cleaning_rules(spark):
    df = spark.createDataFrame(
        [("n",), ("",), ("abc",), (" 7 ",), ("4.5",), ("2-4",), ("NaN",), (None,), ("99999999999",), ("+3",)], "v string"
    )
    assert [r[0] for r in df.select(int_or_zero("v")).collect()] == [0, 0, 0, 7, 0, 0, 0, 0, 0, 3]
    words = spark.createDataFrame([("None",), ("None ",), ("none",), (None,), ("2-4",)], "v string")
    assert [r[0] for r in words.select(replace_sentinels("v")).collect()] == ["0", "None ", "none", "0", "2-4"]
    amen = spark.createDataFrame([("whirlpool",), ("WiFi",), (None,), ("sauna,wifi",)], "v string")
    flags = [(r[0], r[1]) for r in amen.select(contains_flag("v", "wifi"), contains_flag("v", "pool")).collect()]
    assert flags == [(0, 1), (0, 0), (0, 0), (1, 0)]


def test_batches_and_payloads(spark):
    recos = spark.createDataFrame([(f"c{i:05d}", ["p"]) for i in range(3001)], "client_id string, reco array<string>")
    priority = spark.createDataFrame(
        [(f"c{i:05d}", None, i) for i in range(3001)], "client_id string, last_date string, position long"
    )
    batched = dl.assign_batches(recos, priority, 3000)
    sizes = {r["batch"]: r["n"] for r in batched.groupBy("batch").agg(F.count("*").alias("n")).collect()}
    assert sizes == {0: 3000, 1: 1}
    payloads = dl.json_payloads(batched).orderBy("batch").collect()
    first = json.loads(payloads[0]["payload"])
    assert list(first) == sorted(first) and len(first) == 3000 and payloads[1]["n_clients"] == 1


def test_delivery_pauses_logs_failures_and_resumes(spark, scratch):
    payloads = spark.createDataFrame(
        [(0, 2, '{"a": ["x"], "b": ["y"]}'), (1, 1, '{"c": ["z"]}'), (2, 1, '{"d": ["w"]}')],
        "batch long, n_clients long, payload string",
    )
    sent, pauses = [], []

    def flaky(key, payload):
        if key.endswith("-1"):
            raise RuntimeError("refused")
        sent.append(key)
        return "ok"

    log = dl.deliver_batches(payloads, flaky, "2026-12-15", f"{scratch}/log", 3000, 80, pauses.append)
    assert [e["sent"] for e in log] == [True, False, True] and pauses == [80, 80]
    assert "refused" in log[1]["response"] and log[2]["offset"] == 6000
    again = dl.deliver_batches(payloads, lambda k, p: sent.append(k) or "ok", "2026-12-15", f"{scratch}/log", 3000, 80, pauses.append)
    assert sent == ["2026-12-15-0", "2026-12-15-2", "2026-12-15-1"] and [e["sent"] for e in again] == [True] * 3


def test_csv_round_trips_keep_ids_as_text(spark, scratch):
    scores = spark.createDataFrame(
        [("007.10", "NL-1", 0.25), ("1.5", " BE-2", None)], "client_id string, product_id string, prediction double"
    )
    csv_io.write_propensity_csv(scores, f"{scratch}/p")
    back = sorted(tuple(r) for r in csv_io.read_propensity_csv(spark, f"{scratch}/p").collect())
    assert back == [("007.10", "NL-1", 0.25), ("1.5", " BE-2", None)]
    recos = spark.createDataFrame([("0042", ["a", "b"])], "client_id string, reco array<string>")
    csv_io.write_recommendations_csv(recos, f"{scratch}/r", dt.date(2026, 12, 15))
    csv_io.write_recommendations_csv(recos.withColumn("reco", F.array(F.lit("c"))), f"{scratch}/r", dt.date(2026, 12, 16))
    csv_io.write_recommendations_csv(recos, f"{scratch}/r", dt.date(2026, 12, 16))
    rows = sorted(tuple(r) for r in csv_io.read_recommendations_csv(spark, f"{scratch}/r").collect())
    assert rows == [(dt.date(2026, 12, 15), "0042", '["a","b"]'), (dt.date(2026, 12, 16), "0042", '["a","b"]')]


@pytest.fixture(scope="module")
def small_graph(spark):
    rows = [("NL", f"c{i}", f"p{(i * 3 + j) % 11}", 1 + (i + j) % 5) for i in range(12) for j in range(3)]
    rows += [("BE", "c0", "q1", 4)]
    return _graph(spark, rows)


def test_walk_laws_and_expected_visits(spark, small_graph):
    walkers = spark.createDataFrame([(f"c{i}", "NL") for i in range(12)], "client_id string, country string")
    walk_graph = wk.WalkGraph(small_graph)
    paths = wk.walk_paths(walkers, walk_graph, walks=300, length=10, seed=7)
    counts = wk.visit_counts(paths, walk_graph).toPandas()
    assert (counts.groupby("client_id")["visits"].sum() == 3000).all()
    assert counts["product_id"].str.startswith("p").all()
    expected = wk.expected_walk_visits(walkers, small_graph).toPandas()
    assert abs(expected.groupby("client_id")["expected"].sum() - 3000).max() < 1e-6
    merged = expected.merge(counts, on=["client_id", "product_id"], how="left").fillna({"visits": 0})
    bound = 6 * (10 * merged["expected"]) ** 0.5 + 10
    assert ((merged["visits"] - merged["expected"]).abs() <= bound).all()
    assert set(counts.itertuples(index=False, name=None)) == set(
        wk.visit_counts(wk.walk_paths(walkers.repartition(3), walk_graph, seed=7), walk_graph)
        .toPandas()
        .itertuples(index=False, name=None)
    )


def test_expected_visits_of_whole_graphs_equal_joined_ones(spark, small_graph):
    walkers = spark.createDataFrame([(f"c{i}", "NL") for i in range(12)] + [("c0", "BE")], "client_id string, country string")

    def rows(found):
        return {tuple(r)[:3]: pytest.approx(r["expected"]) for r in found.collect()}

    whole = wk.expected_visits(walkers, small_graph, 300, 4)
    assert rows(whole) == {k: v.expected for k, v in rows(wk.expected_visits(walkers, small_graph, 300, 4, max_edges=0)).items()}
    best = wk.expected_walk_visits(walkers.where("country = 'NL'"), small_graph, 300, 4, most=3)
    assert 12 * 3 <= best.count() < whole.count()
    lists = [sorted(map(tuple, rk.expected_top_k(x, 3, 2).collect())) for x in (whole.where("country = 'NL'"), best)]
    assert lists[0] == lists[1]


def test_reachability_matches_expected_visits(spark, small_graph):
    walkers = spark.createDataFrame([(f"c{i}", "NL") for i in range(12)], "client_id string, country string")
    edges = small_graph.where("side = 'client'").select("country", F.col("src").alias("client_id"), F.col("dst").alias("product_id"))
    reach = {r["client_id"]: r["eligible"] for r in wk.enough_reachable_products(walkers, edges, 10, 10).collect()}
    expected = wk.expected_walk_visits(walkers, small_graph).groupBy("client_id").count()
    assert reach == {r["client_id"]: r["count"] >= 10 for r in expected.collect()}


@pytest.mark.parametrize("length, enough, max_edges", [(4, 4, 100), (6, 4, 0), (2, 4, 100)])
def test_reachability_in_small_and_large_parts(spark, monkeypatch, length, enough, max_edges):
    # Chains of 3, 4 and 9 products, each shared by two clients; the last also meets a client with many products.
    pairs = [(f"{n}-{i + d:02}", f"{n}-{i:02}") for n in (3, 4, 9) for i in range(n) for d in (0, 1)]
    pairs += [("busy", f"many-{i}") for i in range(5)] + [("busy", "9-00"), ("alone", "alone"), ("next", "many-0")]
    links = {}
    for client, product in pairs:
        links.setdefault(("c", client), set()).add(("p", product))
        links.setdefault(("p", product), set()).add(("c", client))

    def reached(client):
        seen = {("c", client)}
        for _ in range(2 * length - 1):
            seen |= {x for node in seen for x in links[node]}
        return sum(side == "p" for side, _ in seen)

    expected = {client: reached(client) >= enough for client, _ in pairs}
    edges = spark.createDataFrame([("NL", *pair) for pair in pairs], "country string, client_id string, product_id string")
    walkers = edges.select("client_id", "country").distinct()
    if length >= enough:
        monkeypatch.setattr(wk, "_spread", None)
    found = wk.enough_reachable_products(walkers, edges, length, enough, max_edges).collect()
    assert len(found) == len(expected) and {r.client_id: r.eligible for r in found} == expected
    assert set(expected.values()) == {True, False}
