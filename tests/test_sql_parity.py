"""Each deterministic query equals its DuckDB statement on the same tables."""

import pytest

from compare import assert_same
from staywalk.plans import jobs, standard
from staywalk.plans import standard_sql as sql

NAMES = [
    "scan_snapshot", "union_catalogs", "flatten_hits", "filter_action_type", "filter_page_event",
    "hit_epoch_seconds", "distinct_clicks", "distinct_bookings", "pivot_product_dimensions",
    "pivot_search_dimensions", "click_extraction", "decay_anchor", "recency_decay",
    "decayed_affinity", "first_per_key", "join_propensity", "blend_edge_weight",
    "dense_client_index", "client_product_edges", "country_affinity", "home_country",
    "cumulative_client_weights", "cumulative_product_weights", "node_total_weight",
    "adjacency_lists", "distinct_countries", "bipartite_graph", "weighted_neighbor_pick",
    "country_graph_summary", "top_degree_nodes", "filter_known_clients", "lookup_client_index",
    "audience_priority", "audience_coverage", "expected_walk_visits", "expected_top_k",
    "latest_product_view", "filter_invalid_product", "cast_features", "latest_search",
    "replace_sentinels", "amenity_flags", "join_search_preferences", "join_booking_label",
    "booker_cohort", "fill_missing", "feature_matrix", "null_profile", "score_propensity",
    "propensity_auc", "propensity_scoring", "session_load", "catalog_history_merge",
    "stream_click_extraction", "stream_distinct_bookings", "stream_decayed_affinity",
    "booking_paths", "similar_products", "build_audience", "unlisted_products", "stream_restart_cuts",
    "cold_start_recommendations",
]


def _query(name):
    return getattr(standard, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_dirty_tables(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    assert_same(_query(name)(spark, data_dir), getattr(sql, f"{name.upper()}_SQL"), data_dir)


@pytest.mark.parametrize("name", ["click_extraction", "client_product_edges", "booker_cohort", "expected_top_k"])
def test_matches_sql_on_smallest_scale(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    assert_same(_query(name)(spark, data_dir), getattr(sql, f"{name.upper()}_SQL"), data_dir)
