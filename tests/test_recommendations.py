"""The lists, the walk behind them, and the daily job that delivers them."""

import json

import pytest
from pyspark.sql import functions as F

from staywalk.config import MODEL_FEATURES, RunConfig
from staywalk.operators import graph as gr
from staywalk.operators import ranking as rk
from staywalk.operators import reports
from staywalk.operators import scoring as sc
from staywalk.operators import walks as wk
from staywalk.plans import jobs
from staywalk.plans.recommend import RecommendationRun
from staywalk.sources.tables import Tables


@pytest.fixture(scope="module")
def monthly(spark, data_root):
    tables = Tables(spark, f"{data_root}/sf0.001")
    return tables, RunConfig(run_date=tables.latest_run_date(), click_window_days=30)


def _margin(expected: float) -> float:
    """Six standard deviations of a visit count, and a little more for small ones."""
    return 6 * (10 * expected) ** 0.5 + 10


def test_lists_follow_the_expected_visits(monthly):
    run = RecommendationRun(*monthly)
    lists = {r["client_id"]: r["reco"] for r in run.recommendations.collect()}
    visits: dict = {}
    for row in run.expected_visits.collect():
        visits.setdefault(row["client_id"], {})[row["product_id"]] = row["expected"]
    assert lists and set(lists) <= set(visits)
    for client, expected in visits.items():
        if client not in lists:
            assert sum(e >= 60 for e in expected.values()) < 10
            continue
        listed = lists[client]
        assert 10 <= len(listed) == len(set(listed)) <= 25
        last = sorted(expected.values(), reverse=True)[24] if len(expected) > 24 else 0
        assert all(p in listed for p, e in expected.items() if e > last + _margin(last))
        found = [expected[p] for p in listed]
        assert all(e + _margin(e) >= last for e in found)
        assert all(a + _margin(a) >= b - _margin(b) for i, a in enumerate(found) for b in found[i:])


def test_a_large_graph_gives_the_same_walks_without_moving_its_table(spark):
    edges = [("NL", f"c{i}", f"p{(i * 3 + j) % 11}", 1 + (i + j) % 5) for i in range(12) for j in range(3)]
    graph = gr.bipartite_graph(spark.createDataFrame(edges, "country string, client_id string, product_id string, weight long"))
    walkers = spark.createDataFrame([(f"c{i}", "NL") for i in range(12)], "client_id string, country string")
    visits = []
    for limit in (1_000, 0):
        walk_graph = wk.WalkGraph(graph, broadcast_max_rows=limit)
        paths = wk.walk_paths(walkers, walk_graph, walks=20, length=3)
        visits.append(sorted(map(tuple, wk.random_walk_visits(paths, walk_graph).collect())))
    assert len(visits[0]) == 12 * 20 * 3 and visits[0] == visits[1]
    plan = wk.walk_paths(walkers, walk_graph, walks=20, length=1)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "hashpartitioning(cur" in plan and "hashpartitioning(slot_nid" not in plan


def test_visits_are_counted_without_a_row_for_each_walk(spark):
    edges = [("NL", f"c{i}", f"p{(i * 3 + j) % 11}", 1 + (i + j) % 5) for i in range(12) for j in range(3)]
    graph = gr.bipartite_graph(spark.createDataFrame(edges, "country string, client_id string, product_id string, weight long"))
    walkers = spark.createDataFrame([(f"c{i}", "NL") for i in range(12)] + [("new", "NL"), ("c1", "BE")], "client_id string, country string")
    walk_graph = wk.WalkGraph(graph)
    counts = wk.count_visits(walkers, walk_graph, walks=20, length=3)
    paths = wk.walk_paths(walkers, walk_graph, walks=20, length=3)
    found = sorted(map(tuple, counts.collect()))
    assert found == sorted(map(tuple, wk.visit_counts(paths, walk_graph, length=3).collect()))
    assert found == sorted(map(tuple, wk.count_visits(walkers, wk.WalkGraph(graph, 0), walks=20, length=3).collect()))
    assert "Generate explode(sequence(0, 19" not in counts._jdf.queryExecution().optimizedPlan().toString()
    best = wk.count_visits(walkers, walk_graph, walks=20, length=3, most=4)
    assert best.count() == 12 * 4
    lists = [sorted(map(tuple, rk.top_k_recommendations(x, 4).collect())) for x in (counts, best)]
    assert lists[0] == lists[1]


def test_a_stopped_daily_run_sends_each_batch_once(monthly, scratch):
    tables, cfg = monthly
    cfg, sent = cfg.with_(batch_size=7), []

    def stopping(key, payload):
        if len(sent) == 1:
            raise KeyboardInterrupt
        sent.append((key, payload))
        return "ok"

    with pytest.raises(KeyboardInterrupt):
        jobs.daily_run(tables, cfg, scratch, stopping, pause_seconds=0)
    rows = jobs.daily_run(tables, cfg, scratch, lambda *batch: sent.append(batch) or "ok", pause_seconds=0).collect()
    assert len(sent) > 1 and len({key for key, _ in sent}) == len(sent)
    assert {r["client_id"]: r["reco"] for r in rows} == {c: reco for _, payload in sent for c, reco in json.loads(payload).items()}


def test_hit_rate_and_viewers(spark):
    lists = spark.createDataFrame([("a", ["x", "y"]), ("b", ["x"]), ("c", ["z"])], "client_id string, reco array<string>")
    bought = spark.createDataFrame([("a", "y"), ("a", "x"), ("b", "z"), ("d", "x")], "client_id string, product_id string")
    assert tuple(reports.hit_rate(lists, bought).first()) == (3, 2, 1)
    clicks = spark.range(300).selectExpr("cast(id % 100 as string) as client_id", "'x' as product_id", "'NL' as country")
    assert reports.approx_viewers(clicks).first()["viewers"] == pytest.approx(100, rel=0.05)


def test_a_fitted_model_ranks_bookers_first_and_is_repeatable(spark):
    features = F.array(*[(F.xxhash64("id", F.lit(i)) % 5).cast("int") for i in range(len(MODEL_FEATURES))])
    matrix = spark.range(400).select(F.lit("c").alias("client_id"), F.col("id").cast("string").alias("product_id"), features.alias("features"))
    matrix = matrix.withColumn("booking_flag", (F.col("features")[0] > F.col("features")[3]).cast("int")).coalesce(1).cache()
    runs = []
    for _ in range(2):
        model, _ = sc.fit_booking_model(matrix, max_iter=5, max_depth=3)
        runs.append(sc.predict_booking(model, matrix))
    assert sorted(map(tuple, runs[0].collect())) == sorted(map(tuple, runs[1].collect()))
    assert sc.auc(runs[0].join(matrix, ["client_id", "product_id"])).first()["auc"] > 0.95


def test_expected_lists_need_only_the_first_products(monthly, monkeypatch):
    run, kept = RecommendationRun(*monthly), []
    rank = rk.expected_top_k
    monkeypatch.setattr(rk, "expected_top_k", lambda expected, *more: kept.append(expected.count()) or rank(expected, *more))
    lists = sorted(map(tuple, run.expected_top_k.collect()))
    assert lists == sorted(map(tuple, rank(run.expected_visits, run.cfg.top_k, run.cfg.min_list_size).collect()))
    assert len(lists) * 25 <= kept[0] < run.expected_visits.count()
