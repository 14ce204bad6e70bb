"""The retrained booking model never sees purchases from the cut-off on, and beats the fixed one."""

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from staywalk.config import RunConfig
from staywalk.plans import retraining
from staywalk.plans.propensity import PropensityRun
from staywalk.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


@pytest.fixture(scope="module")
def cfg(tables):
    return RunConfig(run_date=tables.latest_run_date())


@pytest.fixture(scope="module")
def result(tables, cfg, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("retrained"))
    return out, {(r.client_id, r.product_id): r for r in retraining.retrain(tables, cfg, out).collect()}


def test_rows_labels_and_current_scores(spark, tables, cfg, result):
    cut_off = cfg.run_date - dt.timedelta(days=7)
    scores = PropensityRun(tables, cfg.with_(run_date=cut_off)).all_pair_scores.collect()
    later = spark.read.parquet(tables.path("web_sessions")).where(F.col("date") >= cut_off)
    bought = {
        (visit.clientId, product.productSKU)
        for visit in later.collect() for hit in visit.hits if hit.eCommerceAction and hit.eCommerceAction.action_type == "6"
        for product in hit.product or []
    }
    rows = result[1]
    assert len(rows) == len(scores)
    for r in scores:
        row = rows[r.client_id, r.product_id]
        assert row.current == pytest.approx(r.prediction) and row.booked == ((r.client_id, r.product_id) in bought)
        assert 0 <= row.prediction <= 1
    assert any(r.booked for r in rows.values())


def test_quality_is_kept_with_a_model_that_scores_again(spark, tables, cfg, result):
    out, rows = result
    quality = {r.model: r for r in spark.read.parquet(f"{out}/quality").collect()}
    assert quality["prediction"].auc > max(0.5, quality["current"].auc)
    assert quality["current"].positives == sum(r.booked for r in rows.values())
    views = retraining.labelled_views(tables, cfg.with_(run_date=cfg.run_date - dt.timedelta(days=7)), 7)
    again = retraining.score_views(PipelineModel.load(f"{out}/model"), views).collect()
    assert {(r.client_id, r.product_id): r.prediction for r in again} == pytest.approx({k: r.prediction for k, r in rows.items()})


def test_later_shards_do_not_reach_training(spark, tables, cfg, result, scratch):
    cut_off = cfg.run_date - dt.timedelta(days=7)
    for name in ("web_sessions", "booster_nodes"):
        table = spark.read.parquet(tables.path(name))
        (table.where(F.col("date") < cut_off) if name == "web_sessions" else table).write.parquet(f"{scratch}/{name}.parquet")
    rows = retraining.retrain(Tables(spark, scratch), cfg, f"{scratch}/out").collect()
    assert not any(r.booked for r in rows)
    assert {(r.client_id, r.product_id): r.prediction for r in rows} == pytest.approx({k: r.prediction for k, r in result[1].items()})


def test_without_earlier_purchases_nothing_is_predicted(spark, tables, cfg, scratch):
    early = cfg.with_(run_date=tables.sessions(()).agg(F.min("date")).first()[0] + dt.timedelta(days=9))
    rows = retraining.retrain(tables, early, scratch).collect()
    assert rows and all(r.prediction is None for r in rows)
    assert [r.model for r in spark.read.parquet(f"{scratch}/quality").collect()] == ["current"]
