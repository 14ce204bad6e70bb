"""Scheduled jobs with outputs: scoring exports, archives, delivery, backfills and evaluations.

Every job writes below a folder it is given (``out_dir``); the query wrappers at the end of this
module pick a folder under the session's checkpoint location, named for the job and its input.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywalk.config import ACTION_PRODUCT_VIEW, PAUSE_SECONDS, RunConfig, as_date
from staywalk.operators import affinity as aff
from staywalk.operators import clickstream as cs
from staywalk.operators import delivery as dl
from staywalk.operators import graph as gr
from staywalk.operators import scoring as sc
from staywalk.operators import walks as wk
from staywalk.operators.audience import audience_priority, recent_clients
from staywalk.operators.reports import hit_rate
from staywalk.plans.propensity import PropensityRun
from staywalk.plans.recommend import RecommendationRun
from staywalk.runtime import input_tag, materialize, session_for, temporary_tables, work_dir
from staywalk.sources import csv_io
from staywalk.sources.sessions import CLICK_HIT_FIELDS
from staywalk.sources.tables import Tables


# Jobs -------------------------------------------------------------------------------------------


def score_and_export(tables: Tables, cfg: RunConfig, csv_path: str) -> DataFrame:
    """Scores the booker cohort of the feature window and writes the propensity CSV."""
    scores = materialize(PropensityRun(tables, cfg).scores)
    csv_io.write_propensity_csv(scores, csv_path)
    return scores


def recommend_and_archive(
    tables: Tables, cfg: RunConfig, archive: str, scores: DataFrame | None = None
) -> DataFrame:
    """Runs the recommendation for ``cfg.run_date`` and archives it under that date."""
    recos = materialize(RecommendationRun(tables, cfg, scores).recommendations)
    csv_io.write_recommendations_csv(recos, archive, cfg.run_date)
    return recos


def batches_and_payloads(tables: Tables, cfg: RunConfig, recos: DataFrame):
    priority = audience_priority(tables.audience())
    batched = materialize(dl.assign_batches(recos, priority, cfg.batch_size))
    return batched, dl.json_payloads(batched)


def daily_run(
    tables: Tables,
    cfg: RunConfig,
    out_dir: str,
    sender: dl.Sender | dl.Outbox | None = None,
    pause_seconds: float = PAUSE_SECONDS,
) -> DataFrame:
    """Scores, recommends with those scores, archives, batches and delivers one run date.

    Returns the lists of the batches that were sent.

    Every output is keyed by the run date and rewritten whole, and delivery skips batches the
    log already records as sent, so rerunning or resuming a stopped run gives the same scores,
    archive and payloads and sends each batch once. Intermediate tables are deleted before delivery.
    """
    spark, day = tables.spark, cfg.run_date.isoformat()
    scores_path, lists_path, payloads_path = (f"{out_dir}/{name}/run_date={day}" for name in ("propensity", "lists", "payloads"))
    with temporary_tables(spark):
        score_and_export(tables, cfg, scores_path)
        scores = csv_io.read_propensity_csv(spark, scores_path)
        recos = recommend_and_archive(tables, cfg, f"{out_dir}/archive", scores)
        batched, payloads = batches_and_payloads(tables, cfg, recos)
        batched.write.mode("overwrite").parquet(lists_path)
        payloads.write.mode("overwrite").parquet(payloads_path)
    log = dl.deliver(
        spark.read.parquet(payloads_path),
        sender or dl.Outbox(f"{out_dir}/outbox"),
        run_key=day,
        log_dir=f"{out_dir}/delivery_log/run_date={day}",
        batch_size=cfg.batch_size,
        pause_seconds=pause_seconds,
    )
    return spark.read.parquet(lists_path).join(log.where("sent"), "batch", "left_semi").select("client_id", "reco", "batch")


def _finished_dates(spark: SparkSession, log: str, settings: str) -> set[dt.date]:
    from pyspark.errors import AnalysisException

    try:
        rows = spark.read.schema("settings string, run_date date").parquet(log).where(F.col("settings") == settings)
        return {r["run_date"] for r in rows.collect()}
    except AnalysisException:
        return set()


def viewed_scores(tables: Tables, cfg: RunConfig, days: list[dt.date]) -> DataFrame:
    """The booking propensity of the pairs viewed in the click windows of ``days``, stored once for all of them.

    The export holds far more pairs than the clicks of a few days.
    """
    start, end = cfg.with_(run_date=min(days)).click_window[0], cfg.with_(run_date=max(days)).click_window[1]
    views = cs.product_events(tables.session_range(start, end, CLICK_HIT_FIELDS), ACTION_PRODUCT_VIEW)
    viewed = views.select("client_id", "product_id").distinct()
    scores = tables.prior_scores().join(viewed, ["client_id", "product_id"], "left_semi")
    return materialize(aff.best_prediction(scores).select("client_id", "product_id", "prediction"), "scores")


def backfill(tables: Tables, cfg: RunConfig, first, last, archive: str) -> DataFrame:
    """Recommendations for every run date from ``first`` to ``last``, one archive partition each.

    Finished dates are logged beside the archive, those without lists too, and are not computed
    again, so a stopped backfill resumes where it stopped. A date that was computed with other settings is
    computed anew. Each date has its own click window and catalog snapshot; a date without a snapshot
    writes nothing.
    """
    spark = tables.spark
    log = f"{archive}-finished"
    settings = repr(cfg.with_(run_date=None))
    done = _finished_dates(spark, log, settings)
    snapshot_days = {
        r["day"]
        for r in (
            tables.catalog_main().select(F.col("snapshot_date").alias("day"))
            .unionByName(tables.catalog_partner().select(F.col("snapshot_date").alias("day")))
            .distinct()
            .collect()
        )
    }
    days = [as_date(first) + dt.timedelta(days=i) for i in range((as_date(last) - as_date(first)).days + 1)]
    days = [day for day in days if day not in done and day - dt.timedelta(days=1) in snapshot_days]
    with temporary_tables(spark):
        scores = viewed_scores(tables, cfg, days) if days else None
        for day in days:
            with temporary_tables(spark):
                recommend_and_archive(tables, cfg.with_(run_date=day), archive, scores)
            finished = spark.createDataFrame([(settings,)], "settings string").coalesce(1)
            finished.write.mode("overwrite").parquet(f"{log}/run_date={day.isoformat()}")
    lo, hi = F.lit(as_date(first)), F.lit(as_date(last))
    if not _finished_dates(spark, log, settings):
        return spark.createDataFrame([], "run_date date, client_id string, reco array<string>")
    out = csv_io.read_recommendations_csv(spark, archive)
    return out.where(F.col("run_date").between(lo, hi)).select(
        "run_date", "client_id", F.from_json("reco_json", "array<string>").alias("reco")
    )


def horizon_purchases(tables: Tables, run_date, horizon_days: int) -> DataFrame:
    start = as_date(run_date)
    end = start + dt.timedelta(days=horizon_days - 1)
    sessions = tables.session_range(start, end, CLICK_HIT_FIELDS)
    return cs.purchase_events(sessions).select("client_id", "product_id").distinct()


def window_eligibility(tables: Tables, cfg: RunConfig, windows=(1, 7, 30, 60)) -> DataFrame:
    """Edges, walkers and walkers able to reach enough products, for several click windows.

    All windows are searched at once; a graph is known by its window and country.
    """
    from staywalk.plans.run_settings import weighted_pairs

    settings = [(cfg.decay_base, cfg.propensity_weight, n) for n in windows]
    weighted = materialize(weighted_pairs(tables, cfg, settings), "weighted")
    edges = gr.positive_edges(weighted)
    graph = F.struct("setting", "country").alias("country")
    totals = weighted.groupBy("setting", "client_id", "country").agg(F.sum("affinity").alias("affinity"))
    home = aff.home_country(totals, "setting").select("setting", "client_id", graph)
    known = edges.select("setting", "client_id").distinct().join(
        tables.audience().select(F.col("clientId").alias("client_id")), "client_id", "left_semi"
    )
    walkers = materialize(known.join(home, ["setting", "client_id"]), "walkers")
    reach = wk.enough_reachable_products(
        walkers, edges.select(graph, "client_id", "product_id"), cfg.walk_length, cfg.min_list_size
    )
    reach = reach.groupBy("setting").agg(F.count("*").alias("walkers"), F.count_if("eligible").alias("eligible"))
    sizes = edges.groupBy("setting").agg(F.count("*").alias("edges"))
    rows = tables.spark.createDataFrame(list(enumerate(windows)), "setting int, window_days int")
    counts = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("edges", "walkers", "eligible")]
    return materialize(rows.join(sizes, "setting", "left").join(reach, "setting", "left").select("window_days", *counts))


def fit_and_score(tables: Tables, cfg: RunConfig, model_path: str, seed: int = 42) -> DataFrame:
    """Trains a booking classifier on the booker cohort, saves it and scores the same rows."""
    matrix = materialize(PropensityRun(tables, cfg).matrix)
    model, _ = sc.fit_booking_model(matrix, seed=seed)
    model.write().overwrite().save(model_path)
    return sc.predict_booking(model, matrix)


# Queries over one data folder -------------------------------------------------------------------


def _job(spark: SparkSession, data_dir: str, name: str, **overrides):
    tables = Tables(spark, data_dir)
    cfg = RunConfig(run_date=tables.latest_run_date())
    if overrides:
        cfg = cfg.with_(**overrides)
    return tables, cfg, work_dir(spark, name, input_tag(spark, data_dir))


def propensity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, cfg, out = _job(spark, data_dir, "propensity_scoring")
    return score_and_export(tables, cfg, f"{out}/propensity")


def sink_propensity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, cfg, out = _job(spark, data_dir, "sink_propensity_csv")
    score_and_export(tables, cfg, f"{out}/propensity")
    return csv_io.read_propensity_csv(spark, f"{out}/propensity")


def build_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clients of the last sixty days as the audience file that the runs read."""
    tables, cfg, out = _job(spark, data_dir, "build_audience")
    clients = materialize(recent_clients(tables.session_range(*cfg.feature_window, hit_fields=())), "audience")
    csv_io.write_audience_csv(clients, f"{out}/audience")
    return clients


def recommendation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, cfg, out = _job(spark, data_dir, "recommendation_run")
    return recommend_and_archive(tables, cfg, f"{out}/archive")


def recommendation_run_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily lists from 30 days of clicks, which most walked clients need to reach ten products."""
    tables, cfg, out = _job(spark, data_dir, "recommendation_run_30d", click_window_days=30)
    return recommend_and_archive(tables, cfg, f"{out}/archive")


def sink_recommendations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, cfg, out = _job(spark, data_dir, "sink_recommendations_csv")
    recommend_and_archive(tables, cfg, f"{out}/archive")
    back = csv_io.read_recommendations_csv(spark, f"{out}/archive")
    return back.where(F.col("run_date") == F.lit(cfg.run_date))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, cfg, _ = _job(spark, data_dir, "assign_batches")
    recos = RecommendationRun(tables, cfg).recommendations
    batched, _ = batches_and_payloads(tables, cfg, recos)
    return batched


def json_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, cfg, _ = _job(spark, data_dir, "json_payloads")
    recos = RecommendationRun(tables, cfg).recommendations
    _, payloads = batches_and_payloads(tables, cfg, recos)
    return payloads


def sink_batch_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, cfg, out = _job(spark, data_dir, "sink_batch_delivery")
    recos = RecommendationRun(tables, cfg).recommendations
    _, payloads = batches_and_payloads(tables, cfg, recos)
    day = cfg.run_date.isoformat()
    log = dl.deliver(
        materialize(payloads),
        dl.Outbox(f"{out}/outbox"),
        run_key=day,
        log_dir=f"{out}/delivery_log/run_date={day}",
        batch_size=cfg.batch_size,
    )
    return log.select("batch", "offset", "n_clients", "response")


def daily_recommendation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, cfg, out = _job(spark, data_dir, "daily_recommendation_run")
    return daily_run(tables, cfg, out)


def recommendation_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last seven run dates up to the latest one."""
    tables, cfg, out = _job(spark, data_dir, "recommendation_backfill")
    first = cfg.run_date - dt.timedelta(days=6)
    return backfill(tables, cfg, first, cfg.run_date, f"{out}/archive")


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists of the latest run date whose seven-day horizon lies inside the log."""
    tables, cfg, _ = _job(spark, data_dir, "recommendation_hit_rate")
    horizon = 7
    run_cfg = cfg.with_(run_date=cfg.run_date - dt.timedelta(days=horizon))
    lists = RecommendationRun(tables, run_cfg).recommendations
    return hit_rate(lists, horizon_purchases(tables, run_cfg.run_date, horizon))


def compare_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the latest run date whose seven-day horizon lies inside the log."""
    from staywalk.plans import run_settings

    tables, cfg, _ = _job(spark, data_dir, "compare_run_settings")
    horizon = 7
    cfg = cfg.with_(run_date=cfg.run_date - dt.timedelta(days=horizon))
    return run_settings.compare_run_settings(tables, cfg, horizon_purchases(tables, cfg.run_date, horizon))


def window_eligibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, cfg, _ = _job(spark, data_dir, "window_eligibility")
    return window_eligibility(tables, cfg)


def fit_booking_model(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, cfg, out = _job(spark, data_dir, "fit_booking_model")
    return fit_and_score(tables, cfg, f"{out}/model")


def retrain_booking_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model of the purchases that followed, tested beside the fixed one on the last seven days."""
    from staywalk.plans.retraining import retrain

    tables, cfg, out = _job(spark, data_dir, "retrain_booking_model")
    return retrain(tables, cfg, out)


def session_load(spark: SparkSession, data_dir: str) -> DataFrame:
    from staywalk.sources.session_load import load_sessions

    tables, _, out = _job(spark, data_dir, "session_load")
    return load_sessions(spark, tables.path("web_sessions"), out)


def catalog_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    from staywalk.sources.catalog_history import merge_all

    tables, _, out = _job(spark, data_dir, "catalog_history_merge")
    return merge_all(spark, tables.catalog_main(), tables.catalog_partner(), f"{out}/periods")


def _latest_catalog(tables: Tables) -> DataFrame:
    from staywalk.sources.catalogs import snapshot_days, union_catalogs

    main, partner = tables.catalog_main(), tables.catalog_partner()
    latest = snapshot_days(main, partner).agg(F.max("day")).first()[0]
    return union_catalogs(main, partner, latest)


def stream_click_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    from staywalk.streaming.sessions import run_click_extraction

    tables, _, out = _job(spark, data_dir, "stream_click_extraction")
    return run_click_extraction(spark, tables.path("web_sessions"), _latest_catalog(tables), out)


def stream_distinct_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    from staywalk.streaming.sessions import run_distinct_bookings

    tables, _, out = _job(spark, data_dir, "stream_distinct_bookings")
    return run_distinct_bookings(spark, tables.path("web_sessions"), out)


def stream_decayed_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    from staywalk.streaming.sessions import run_decayed_affinity

    tables, _, out = _job(spark, data_dir, "stream_decayed_affinity")
    return run_decayed_affinity(spark, tables.path("web_sessions"), _latest_catalog(tables), out)


def stream_restart_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the three streaming jobs hold after each shard of the log, though they are stopped twice."""
    from staywalk.streaming.shards import results_by_shard, run_with_stops

    # Each shard is a step of its own, so a short log needs few partitions of state.
    spark = session_for(spark, f"{data_dir}/web_sessions.parquet")
    tables = Tables(spark, data_dir)
    # A replay starts from nothing.
    out = work_dir(spark, "stream_restart_cuts", uuid.uuid4().hex)
    catalog = materialize(_latest_catalog(tables), "catalog")
    return results_by_shard(spark, run_with_stops(tables.sessions(CLICK_HIT_FIELDS), catalog, out), out)
