"""Clicks, propensity and audience to ranked product lists: the recommendation run.

The run for date R reads the click window ending at R-1 and both catalogs' snapshot of R-1,
decays each click by its age, blends the summed affinity with booking propensity into integer
edge weights, builds one weighted client-product graph per country, walks it from every walkable
audience client in the client's home country, and lists each client's most visited products.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from staywalk.config import RunConfig
from staywalk.operators import affinity as aff
from staywalk.operators import clickstream as cs
from staywalk.operators import graph as gr
from staywalk.operators import ranking as rk
from staywalk.operators import walks as wk
from staywalk.operators.audience import filter_known_clients
from staywalk.runtime import materialize
from staywalk.sources.catalogs import union_catalogs
from staywalk.sources.sessions import CLICK_HIT_FIELDS
from staywalk.sources.tables import Tables


def extract_clicks(tables: Tables, run_date, window_days: int) -> DataFrame:
    """Distinct catalog-matched product-view clicks of the window ending the day before."""
    cfg = RunConfig(run_date=run_date, click_window_days=window_days)
    start, end = cfg.click_window
    sessions = tables.session_range(start, end, CLICK_HIT_FIELDS)
    catalog = union_catalogs(tables.catalog_main(), tables.catalog_partner(), cfg.snapshot_day)
    return cs.join_click_country(cs.distinct_clicks(sessions), catalog)


class RecommendationRun:
    """The stages of one run, each built once and shared by the later ones.

    ``scores`` is a (client_id, product_id, prediction) frame of booking propensity; by default
    the earlier export ``prior_scores`` of the tables is used.
    """

    def __init__(self, tables: Tables, cfg: RunConfig, scores: DataFrame | None = None):
        self.tables = tables
        self.cfg = cfg
        self._scores = scores

    @cached_property
    def clicks(self) -> DataFrame:
        return materialize(
            extract_clicks(self.tables, self.cfg.run_date, self.cfg.click_window_days), "clicks"
        )

    @cached_property
    def decayed_clicks(self) -> DataFrame:
        return aff.with_recency_decay(self.clicks, self.cfg.decay_base)

    @cached_property
    def affinity(self) -> DataFrame:
        return aff.decayed_affinity(self.decayed_clicks)

    @cached_property
    def scores(self) -> DataFrame:
        return self._scores if self._scores is not None else self.tables.prior_scores()

    @cached_property
    def with_propensity(self) -> DataFrame:
        return aff.join_propensity(self.affinity, self.scores)

    @cached_property
    def weighted(self) -> DataFrame:
        return aff.with_edge_weight(self.with_propensity, self.cfg.propensity_weight, self.cfg.weight_scale)

    @cached_property
    def client_index(self) -> DataFrame:
        return gr.dense_client_index(self.affinity)

    @cached_property
    def edges(self) -> DataFrame:
        return materialize(gr.positive_edges(self.weighted), "edges")

    @cached_property
    def indexed_edges(self) -> DataFrame:
        return gr.client_product_edges(self.edges, self.client_index)

    @cached_property
    def graph(self) -> DataFrame:
        return materialize(gr.bipartite_graph(self.edges), "graph")

    @cached_property
    def country_affinity(self) -> DataFrame:
        return aff.country_affinity(self.affinity)

    @cached_property
    def home(self) -> DataFrame:
        return aff.home_country(self.country_affinity)

    @cached_property
    def known_clients(self) -> DataFrame:
        return filter_known_clients(self.tables.audience(), self.edges)

    @cached_property
    def walkers(self) -> DataFrame:
        return materialize(wk.walkers(self.tables.audience(), self.edges, self.home), "walkers")

    @cached_property
    def walk_graph(self) -> wk.WalkGraph:
        return wk.WalkGraph(self.graph)

    @cached_property
    def paths(self) -> DataFrame:
        return materialize(
            wk.walk_paths(
                self.walkers, self.walk_graph, self.cfg.walks, self.cfg.walk_length, self.cfg.seed
            )
        )

    @cached_property
    def visits(self) -> DataFrame:
        return wk.random_walk_visits(self.paths, self.walk_graph)

    @cached_property
    def visit_counts(self) -> DataFrame:
        return self._count_visits()

    def _count_visits(self, most: int | None = None) -> DataFrame:
        cfg = self.cfg
        return wk.count_visits(self.walkers, self.walk_graph, cfg.walks, cfg.walk_length, cfg.seed, most)

    @cached_property
    def top_k(self) -> DataFrame:
        return rk.top_k_recommendations(self._count_visits(self.cfg.top_k), self.cfg.top_k)

    @cached_property
    def recommendations(self) -> DataFrame:
        return rk.filter_min_list_size(self.top_k, self.cfg.min_list_size)

    @cached_property
    def expected_visits(self) -> DataFrame:
        return wk.expected_walk_visits(self.walkers, self.graph, self.cfg.walks, self.cfg.walk_length)

    @cached_property
    def expected_top_k(self) -> DataFrame:
        cfg = self.cfg
        most = max(cfg.top_k, cfg.min_list_size)
        expected = wk.expected_walk_visits(self.walkers, self.graph, cfg.walks, cfg.walk_length, most)
        return rk.expected_top_k(materialize(expected, "expected"), cfg.top_k, cfg.min_list_size)


def recommendation_run(tables: Tables, cfg: RunConfig, scores: DataFrame | None = None) -> DataFrame:
    """(client_id, reco) for every walkable audience client with a list of enough products."""
    return RecommendationRun(tables, cfg, scores).recommendations
