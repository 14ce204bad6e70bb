"""Retrains the booking model on purchases that followed the views, and tests it on later ones.

The fixed model is labelled with purchases of the very days that its features come from. Here features end
at a cut-off day and labels begin there. The new model learns from an earlier cut-off, so the purchases
that test both models were out of its sight.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywalk.config import MODEL_FEATURES, RunConfig
from staywalk.functions.columns import SECONDS_PER_DAY
from staywalk.operators import clickstream as cs
from staywalk.operators import scoring as sc
from staywalk.plans.propensity import PropensityRun
from staywalk.runtime import materialize
from staywalk.sources.sessions import CLICK_HIT_FIELDS
from staywalk.sources.tables import Tables

HORIZON_DAYS = 7
# How often and how lately the client viewed the product, and anything; as logarithms.
BEHAVIOUR = ("views", "days_since_view", "client_views", "client_days_since_view")
# Purchases to learn from for each feature; with fewer, only behaviour is used.
PURCHASES_PER_FEATURE = 10
# The pull of the standardised weights to zero, as strong as so many rows.
PENALTY_ROWS = 1.0


def later_purchases(tables: Tables, cut_off: dt.date, days: int) -> DataFrame:
    """Distinct (client_id, product_id) purchased in the ``days`` shards from ``cut_off`` on."""
    sessions = tables.session_range(cut_off, cut_off + dt.timedelta(days=days - 1), CLICK_HIT_FIELDS)
    return cs.purchase_events(sessions).select("client_id", "product_id").distinct()


def viewing_behaviour(clicks: DataFrame, cut_off: dt.date, window_days: int) -> DataFrame:
    """The columns ``BEHAVIOUR`` of every (client_id, product_id) among distinct ``clicks``."""
    end = (cut_off - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY

    def age(last: Column) -> Column:
        return F.log1p(F.greatest(F.coalesce((F.lit(end) - last) / SECONDS_PER_DAY, F.lit(float(window_days))), F.lit(0.0)))

    pairs = clicks.groupBy("client_id", "product_id").agg(F.count("*").alias("n"), F.max("hit_sec").alias("last"))
    clients = pairs.groupBy("client_id").agg(F.sum("n").alias("all"), F.max("last").alias("latest"))
    return pairs.join(clients, "client_id").select(
        "client_id", "product_id", F.log1p("n").alias("views"), age(F.col("last")).alias("days_since_view"),
        F.log1p("all").alias("client_views"), age(F.col("latest")).alias("client_days_since_view"),
    )


def labelled_views(tables: Tables, cfg: RunConfig, horizon_days: int) -> DataFrame:
    """Every pair viewed in the feature window before ``cfg.run_date``, with its features, the fixed model's
    probability as ``current``, and ``booked`` (1 if bought within the horizon from that date on).

    A page without a click that names its product has no views of its own, last seen at the window's start.
    """
    run = PropensityRun(tables, cfg)
    clicks = cs.distinct_clicks(tables.session_range(*cfg.feature_window, CLICK_HIT_FIELDS))
    behaviour = viewing_behaviour(clicks, cfg.run_date, cfg.feature_window_days)
    bought = later_purchases(tables, cfg.run_date, horizon_days).withColumn("booked", F.lit(1))
    keys = ["client_id", "product_id"]
    unseen = {name: math.log1p(cfg.feature_window_days if "days" in name else 0) for name in BEHAVIOUR}
    return (
        run.filled.select(*keys, *MODEL_FEATURES)
        .join(run.all_pair_scores.withColumnRenamed("prediction", "current"), keys)
        .join(behaviour, keys, "left")
        .join(bought, keys, "left")
        .fillna({**unseen, "booked": 0})
    )


def fit_later_bookings(views: DataFrame) -> PipelineModel | None:
    """A model of ``booked`` from a stored table of :func:`labelled_views`; None if all labels are equal."""
    counts = views.agg(F.count("*").alias("rows"), F.count_if(F.col("booked") == 1).alias("booked")).first()
    if counts["booked"] in (0, counts["rows"]):
        return None
    features = [*BEHAVIOUR, *MODEL_FEATURES]
    if counts["booked"] < PURCHASES_PER_FEATURE * len(features):
        features = [*BEHAVIOUR]
    assembler = VectorAssembler(inputCols=features, outputCol="inputs")
    regression = LogisticRegression(
        featuresCol="inputs", labelCol="booked", regParam=PENALTY_ROWS / counts["rows"], standardization=True
    )
    return Pipeline(stages=[assembler, regression]).fit(views)


def retrain(tables: Tables, cfg: RunConfig, out_dir: str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Trains before the cut-off, ``horizon_days`` before ``cfg.run_date``, and scores the views up to there.

    Returns ``client_id``, ``product_id``, ``booked``, ``current`` and ``prediction``, which is null if there
    was nothing to learn from. The model is saved as ``out_dir/model`` for :func:`score_views`, and
    ``out_dir/quality`` records the areas under the ROC curve of both models on the same purchases.
    """
    cut_off = cfg.run_date - dt.timedelta(days=horizon_days)
    earlier = cut_off - dt.timedelta(days=horizon_days)
    model = fit_later_bookings(materialize(labelled_views(tables, cfg.with_(run_date=earlier), horizon_days), "training"))
    views = materialize(labelled_views(tables, cfg.with_(run_date=cut_off), horizon_days), "views")
    if model:
        model.write().overwrite().save(f"{out_dir}/model")
    scored = materialize(score_views(model, views), "scored")

    # One row for each model.
    tested = [sc.auc(scored, name, "booked").withColumn("model", F.lit(name)) for name in ("current", "prediction") if model or name == "current"]
    quality = reduce(DataFrame.unionByName, tested).withColumn("cut_off", F.lit(cut_off))
    quality.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/quality")
    return scored


def score_views(model: PipelineModel | None, views: DataFrame) -> DataFrame:
    """``views`` with the model's booking probability as ``prediction``; null without a model."""
    columns = ["client_id", "product_id", "booked", "current"]
    if model is None:
        return views.select(*columns, F.lit(None).cast("double").alias("prediction"))
    return model.transform(views).select(*columns, vector_to_array("probability")[1].alias("prediction"))
