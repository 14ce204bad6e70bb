"""Every job and stage of the recommender as a query over one data folder, with default parameters.

Each function takes a Spark session and a folder holding ``<table>.parquet`` files and returns a
DataFrame. The run date defaults to the day after the newest session shard, the latest date the
log supports; the click window defaults to one day and the feature window to sixty. Shard-range
stages (flattening, filters, pivots) cover the feature window of that run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywalk.config import (
    ACTION_PRODUCT_VIEW,
    PRODUCT_DIMENSIONS,
    PRODUCT_PAGE,
    SEARCH_DIMENSIONS,
    SEARCH_PAGE,
    RunConfig,
)
from staywalk.operators import affinity as aff
from staywalk.operators import audience as au
from staywalk.operators import clickstream as cs
from staywalk.operators import cold_start as cold
from staywalk.operators import features as ft
from staywalk.operators import graph as gr
from staywalk.operators import reports
from staywalk.operators import scoring as sc
from staywalk.operators import similarity as sim
from staywalk.operators import visitors as vis
from staywalk.operators import walks as wk
from staywalk.plans.propensity import PropensityRun
from staywalk.plans.recommend import RecommendationRun, extract_clicks
from staywalk.sources import catalogs as cat
from staywalk.sources.sessions import FLAT_HIT_FIELDS, PAGE_HIT_FIELDS, CLICK_HIT_FIELDS
from staywalk.sources.tables import Tables


def _setup(spark: SparkSession, data_dir: str, **overrides) -> tuple[Tables, RunConfig]:
    tables = Tables(spark, data_dir)
    cfg = RunConfig(run_date=tables.latest_run_date())
    return tables, (cfg.with_(**overrides) if overrides else cfg)


def _recommend(spark, data_dir, **overrides) -> RecommendationRun:
    tables, cfg = _setup(spark, data_dir, **overrides)
    return RecommendationRun(tables, cfg)


def _propensity(spark, data_dir) -> PropensityRun:
    tables, cfg = _setup(spark, data_dir)
    return PropensityRun(tables, cfg)


def _feature_sessions(spark, data_dir, fields) -> DataFrame:
    tables, cfg = _setup(spark, data_dir)
    start, end = cfg.feature_window
    return tables.session_range(start, end, fields)


# Catalogs ---------------------------------------------------------------------------------------


def scan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, cfg = _setup(spark, data_dir)
    return cat.scan_snapshot(tables.catalog_main(), tables.catalog_partner(), cfg.snapshot_day)


def union_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, cfg = _setup(spark, data_dir)
    return cat.union_catalogs(tables.catalog_main(), tables.catalog_partner(), cfg.snapshot_day)


# Session flattening -----------------------------------------------------------------------------


def flatten_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.flatten_hits(_feature_sessions(spark, data_dir, FLAT_HIT_FIELDS))


def filter_action_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.action_hits(_feature_sessions(spark, data_dir, CLICK_HIT_FIELDS + ("hitNumber",)), ACTION_PRODUCT_VIEW)


def filter_page_event(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = _feature_sessions(spark, data_dir, ("time", "hitNumber", "eventInfo"))
    return cs.filter_page_event(sessions, *PRODUCT_PAGE)


def hit_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.product_view_seconds(_feature_sessions(spark, data_dir, CLICK_HIT_FIELDS))


def distinct_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.distinct_clicks(_feature_sessions(spark, data_dir, CLICK_HIT_FIELDS))


def distinct_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _propensity(spark, data_dir).bookings


def pivot_product_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = _feature_sessions(spark, data_dir, PAGE_HIT_FIELDS)
    return cs.pivot_dimensions(sessions, *PRODUCT_PAGE, PRODUCT_DIMENSIONS)


def pivot_search_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = _feature_sessions(spark, data_dir, PAGE_HIT_FIELDS)
    return cs.pivot_dimensions(sessions, *SEARCH_PAGE, SEARCH_DIMENSIONS)


def click_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    tables, cfg = _setup(spark, data_dir)
    return extract_clicks(tables, cfg.run_date, cfg.click_window_days)


# Affinity and edges -----------------------------------------------------------------------------


def decay_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    return aff.decay_anchor(_recommend(spark, data_dir).clicks)


def recency_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).decayed_clicks


def decayed_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).affinity


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return aff.best_prediction(Tables(spark, data_dir).prior_scores())


def join_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).with_propensity


def blend_edge_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).weighted


def dense_client_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).client_index


def client_product_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).indexed_edges


def country_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).country_affinity


def home_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).home


# Graph ------------------------------------------------------------------------------------------


def cumulative_client_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.cumulative_client_weights(_recommend(spark, data_dir).edges)


def cumulative_product_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.cumulative_product_weights(_recommend(spark, data_dir).edges)


def node_total_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.node_total_weight(_recommend(spark, data_dir).edges)


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.adjacency_lists(_recommend(spark, data_dir).graph)


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.distinct_countries(_recommend(spark, data_dir).edges)


def bipartite_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).graph.select("country", "side", "src", "dst", "lo", "hi", "total")


def weighted_neighbor_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picks at every interval boundary of every node, plus the first and last draw."""
    graph = _recommend(spark, data_dir).graph
    draws = graph.select(
        "country",
        "side",
        "src",
        F.explode(F.array("lo", F.col("hi") - 1, F.lit(0).cast("long"), F.col("total") - 1)).alias("draw"),
    ).distinct()
    return gr.weighted_neighbor_pick(draws, graph)


def country_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.graph_summary(_recommend(spark, data_dir).edges)


def top_degree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return gr.top_degree_nodes(gr.node_total_weight(_recommend(spark, data_dir).edges))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For product pages, and for visitors without a history: from 30 days of clicks."""
    return sim.similar_products(_recommend(spark, data_dir, click_window_days=30).edges)


# Audience ---------------------------------------------------------------------------------------


def filter_known_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).known_clients


def lookup_client_index(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _recommend(spark, data_dir)
    return au.lookup_client_index(run.tables.audience(), run.client_index)


def audience_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.audience_priority(Tables(spark, data_dir).audience())


def link_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over all shards."""
    sessions = Tables(spark, data_dir).sessions(("customDimensions",))
    clients = sessions.where("clientId is not null").select(F.col("clientId").alias("client_id")).distinct()
    return vis.link_visitors(clients, vis.client_users(sessions))


def audience_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _recommend(spark, data_dir)
    return au.audience_coverage(run.tables.audience(), run.known_clients)


# Walks and lists --------------------------------------------------------------------------------


def seeded_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _recommend(spark, data_dir)
    return wk.walk_draws(run.walkers, run.walk_graph, run.cfg.walks, run.cfg.walk_length, run.cfg.seed)


def random_walk_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).visits


def visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).visit_counts


def top_k_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).top_k


def filter_min_list_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).recommendations


def expected_walk_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).expected_visits


def expected_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recommend(spark, data_dir).expected_top_k


def approx_product_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    from staywalk.operators.reports import approx_viewers

    tables, cfg = _setup(spark, data_dir, click_window_days=30)
    return approx_viewers(extract_clicks(tables, cfg.run_date, cfg.click_window_days))


def unlisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over 30 days of clicks."""
    tables, cfg = _setup(spark, data_dir, click_window_days=30)
    clicks = cs.distinct_clicks(tables.session_range(*cfg.click_window, CLICK_HIT_FIELDS))
    return reports.unlisted_products(clicks, tables.catalog_main(), tables.catalog_partner(), cfg.snapshot_day)


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For audience clients who searched but have no clicks of the last 30 days: listed products that others viewed."""
    walks = _recommend(spark, data_dir, click_window_days=30)
    run = PropensityRun(walks.tables, walks.cfg)
    catalog = cat.union_catalogs(run.tables.catalog_main(), run.tables.catalog_partner(), run.cfg.snapshot_day)
    products = cold.product_profiles(run.product_pages).join(catalog, "product_id", "left_semi")
    clients = cold.cold_clients(run.tables.audience(), run.preferences, walks.edges)
    return cold.cold_start_recommendations(clients, products, run.model, run.cfg.top_k)


# Propensity -------------------------------------------------------------------------------------


def latest_product_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _propensity(spark, data_dir).latest_views


def filter_invalid_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _propensity(spark, data_dir).valid_views


def cast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _propensity(spark, data_dir).product_features


def latest_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return _propensity(spark, data_dir).latest_searches


def replace_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.replace_search_sentinels(_propensity(spark, data_dir).latest_searches)


def amenity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.amenity_flags(_propensity(spark, data_dir).latest_searches)


def join_search_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return _propensity(spark, data_dir).with_preferences


def join_booking_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _propensity(spark, data_dir).labelled


def booker_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return _propensity(spark, data_dir).cohort


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _propensity(spark, data_dir).filled


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return _propensity(spark, data_dir).matrix


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.null_profile(_propensity(spark, data_dir).unfilled)


def score_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _propensity(spark, data_dir).all_pair_scores


def propensity_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _propensity(spark, data_dir)
    labelled = run.all_pair_scores.join(
        run.filled.select("client_id", "product_id", "booking_flag"), ["client_id", "product_id"]
    )
    return sc.auc(labelled)


def booking_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """What buyers of the feature window viewed before each booking."""
    sessions = _feature_sessions(spark, data_dir, CLICK_HIT_FIELDS)
    return reports.booking_paths(cs.distinct_clicks(sessions), cs.purchase_events(sessions))
