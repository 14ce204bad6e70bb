"""Reruns replace what they should, and results do not depend on a model's size."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staywalk.config import MODEL_FEATURES, RunConfig
from staywalk.operators import delivery
from staywalk.operators.scoring import score_propensity
from staywalk.plans import jobs
from staywalk.plans.recommend import recommendation_run
from staywalk.runtime import input_tag
from staywalk.sources import csv_io
from staywalk.sources.catalog_history import merge_all
from staywalk.sources import session_load
from staywalk.sources.session_load import load_sessions, read_visits
from staywalk.sources.sessions import SESSION_SCHEMA, latest_shard
from staywalk.sources.tables import Tables

NODES = "tree_id int, node_id int, feature string, split_value double, yes_id int, no_id int, missing_id int, leaf_value double"


@pytest.mark.parametrize("nodes", [
    [],
    # The second tree lacks its "no" child, and its leaf for missing values has no value.
    [(0, 0, "pax", 3.0, 1, 2, 1, None), (0, 1, None, None, None, None, None, 0.5), (0, 2, None, None, None, None, None, -1.0),
     (1, 0, "wifi", 1.0, 1, 2, 3, None), (1, 1, None, None, None, None, None, 0.25), (1, 3, None, None, None, None, None, None)],
])
def test_compiled_and_joined_models_agree(spark, nodes):
    model = spark.createDataFrame(nodes, NODES)
    values = [(None, None), (1, 0), (5, 1), (3, None), (None, 0)]
    rows = spark.createDataFrame([("c" if i else None, str(i), *x) for i, x in enumerate(values)], "client_id string, product_id string, pax int, wifi int")
    rows = rows.select("*", *[F.lit(0).alias(c) for c in MODEL_FEATURES if c not in ("pax", "wifi")])
    compiled, joined = (
        {r["product_id"]: r["prediction"] for r in score_propensity(rows, model, max_nodes=n).collect()} for n in (100, -1 if not nodes else 1)
    )
    assert len(compiled) == len(values) and joined == pytest.approx(compiled)


def test_a_run_without_lists_empties_its_date_only(spark, scratch):
    path = f"{scratch}/archive"
    lists = spark.createDataFrame([("1.2", ["a", "b"])], "client_id string, reco array<string>")
    for day in ("2026-12-01", "2026-12-02"):
        csv_io.write_recommendations_csv(lists, path, day)
    csv_io.write_recommendations_csv(lists.where("false"), path, "2026-12-02")
    assert [r["run_date"] for r in csv_io.read_recommendations_csv(spark, path).collect()] == [dt.date(2026, 12, 1)]


def test_a_reloaded_shard_replaces_all_of_its_rows(spark, scratch):
    day, other = dt.date(2026, 12, 1), dt.date(2026, 12, 2)
    hit = [(0, 1, None, None, None, None)]

    def load(rows):
        path = f"{scratch}/{len(os.listdir(scratch))}"
        frame = spark.createDataFrame([(r[0], r[1], 1, 1_800_000_000, r[2]) for r in rows], SESSION_SCHEMA)
        frame.write.parquet(path)
        return {r["date"]: tuple(r)[1:] for r in load_sessions(spark, path, f"{scratch}/out").collect()}

    assert load([(day, "a", hit), (day, "a", hit), (day, None, hit), (other, "b", hit)]) == {day: (3, 1, 1, 1, 0), other: (1, 1, 0, 0, 0)}
    assert load([(day, " ", hit)]) == {day: (1, 0, 0, 1, 0)}
    assert [r["clientId"] for r in read_visits(spark, f"{scratch}/out").collect()] == ["b"]


def test_repeats_meet_when_a_date_is_dealt_to_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(session_load, "ROWS_PER_TASK", 4)
    day, hit = dt.date(2026, 12, 1), [(0, 1, None, None, None, None)]
    rows = [(day, f"c{i % 10}", i % 10, 1_800_000_000, hit) for i in range(30)]
    spark.createDataFrame(rows, SESSION_SCHEMA).repartition(5).write.parquet(f"{scratch}/log")
    assert [tuple(r) for r in load_sessions(spark, f"{scratch}/log", f"{scratch}/out").collect()] == [(day, 30, 10, 20, 0, 0)]
    files = [x for x in os.listdir(f"{scratch}/out/visits/date=2026-12-01") if x.endswith(".parquet")]
    assert 1 < len(files) <= 8


def test_a_restarted_backfill_computes_no_date_again(spark, data_root, scratch, monkeypatch):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    last = tables.latest_run_date()
    computed = []
    run = jobs.recommend_and_archive
    monkeypatch.setattr(jobs, "recommend_and_archive", lambda t, cfg, *more: (computed.append(cfg.run_date), run(t, cfg, *more)))
    for _ in range(2):
        jobs.backfill(tables, RunConfig(run_date=last), last - dt.timedelta(days=1), last, f"{scratch}/archive")
    assert computed == [last - dt.timedelta(days=1), last]


def test_a_backfill_reads_the_earlier_scores_once(spark, data_root, scratch, monkeypatch):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    last = tables.latest_run_date()
    cfg = RunConfig(run_date=last, click_window_days=30)
    days = [last - dt.timedelta(days=i) for i in range(2)]
    separate = {(day, r.client_id, *r.reco) for day in days for r in recommendation_run(tables, cfg.with_(run_date=day)).collect()}
    read, scores = [], Tables.prior_scores
    monkeypatch.setattr(Tables, "prior_scores", lambda self: (read.append(1), scores(self))[1])
    found = jobs.backfill(tables, cfg, days[-1], last, f"{scratch}/archive").collect()
    assert len(read) == 1
    assert separate and {(r.run_date, r.client_id, *r.reco) for r in found} == separate


def test_merging_snapshots_again_changes_nothing(spark, data_root, scratch):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))

    def merged():
        return sorted(map(tuple, merge_all(spark, tables.catalog_main(), tables.catalog_partner(), scratch).collect()))

    first = merged()
    assert first and merged() == first
    # A closed period is written once, whatever the number of later merges.
    closed = spark.read.parquet(scratch).where("not open")
    assert closed.count() == closed.select("product_id", "country", "valid_from").distinct().count() > 0


def test_an_outbox_gets_each_batch_under_its_key(spark, scratch):
    rows = [(i, 1, f'{{"c{i}": ["x", "y"]}}') for i in range(40)]
    payloads = spark.createDataFrame(rows, "batch long, n_clients long, payload string")

    def stored():
        return {r.key: r.value for r in spark.read.text(f"{scratch}/out").collect()}

    first = delivery.deliver(payloads.where("batch < 30"), delivery.Outbox(f"{scratch}/out"), "2026-12-15", f"{scratch}/log")
    assert first.count() == len(stored()) == 30
    # A later run stores only what is not logged, and leaves the other files alone.
    changed = payloads.withColumn("payload", F.concat("payload", F.lit(" ")))
    log = delivery.deliver(changed, delivery.Outbox(f"{scratch}/out"), "2026-12-15", f"{scratch}/log", batch_size=10)
    assert stored() == {f"2026-12-15-{i}": payload + " " * (i >= 30) for i, _, payload in rows}
    assert sorted((r.batch, r.offset) for r in log.collect() if r.batch >= 30) == [(i, 10 * i) for i in range(30, 40)]
    assert log.count() == 40 and {r.response for r in log.collect()} == {'{"status":"stored","clients":1}'}


def test_other_settings_compute_a_date_again(spark, data_root, scratch):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    last = tables.latest_run_date()
    cfg = RunConfig(run_date=last, click_window_days=30)
    lists = {n: {r.client_id: len(r.reco) for r in jobs.backfill(tables, cfg.with_(top_k=n), last, last, f"{scratch}/archive").collect()} for n in (25, 10)}
    assert max(lists[25].values()) > 10 == max(lists[10].values())


def test_the_tag_of_a_folder_changes_with_its_tables(spark, scratch):
    def write(rows):
        spark.range(rows).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/data/web_sessions.parquet")
        return input_tag(spark, f"{scratch}/data")

    first = write(10)
    assert first == input_tag(spark, f"{scratch}/data") and first != write(10_000)


def test_the_latest_shard_is_found_without_reading_rows(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001", "web_sessions.parquet")
    latest = spark.read.parquet(path).agg(F.max("date")).first()[0]
    assert latest_shard(spark, path) == latest
    spark.read.parquet(path).where(F.col("date") > latest - dt.timedelta(days=3)).write.partitionBy("date").parquet(f"{scratch}/log")
    assert latest_shard(spark, f"{scratch}/log") == latest
    spark.read.parquet(path).where("false").write.parquet(f"{scratch}/none")
    assert latest_shard(spark, f"{scratch}/none") is None


def test_the_written_audience_reads_back(spark, data_root, scratch):
    # Made-up ids with spaces and leading zeros.
    more = spark.createDataFrame([(" 007.1 ", "2026-12-01"), ("7.1", "2026-12-02")], "clientId string, last_date string")
    built = jobs.build_audience(spark, os.path.join(data_root, "sf0.001")).unionByName(more)
    csv_io.write_audience_csv(built, f"{scratch}/audience")
    csv_io.write_propensity_csv(spark.createDataFrame([], "client_id string, product_id string, prediction double"), f"{scratch}/scores")
    back = csv_io.scan_typed_csv(spark, f"{scratch}/scores", f"{scratch}/audience").where("source = 'audience'")
    assert sorted(map(tuple, back.select("client_id", "last_date").collect())) == sorted(map(tuple, built.collect()))
