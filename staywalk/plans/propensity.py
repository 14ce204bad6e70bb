"""Sixty days of web hits to a booking propensity for every viewed (client, product) pair.

For run date R the job reads the shards R-60 to R-1. Product-page opens give each viewed pair
its latest product features, search-page opens give each client's latest search preferences, and
purchases give the booking label. Pairs of clients who booked something they viewed form the
cohort that is scored with the boosted-tree model.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from staywalk.config import (
    PRODUCT_DIMENSIONS,
    PRODUCT_FEATURES,
    PRODUCT_PAGE,
    SEARCH_DIMENSIONS,
    SEARCH_PAGE,
    RunConfig,
)
from staywalk.operators import clickstream as cs
from staywalk.operators import features as ft
from staywalk.operators import scoring as sc
from staywalk.runtime import materialize
from staywalk.sources.sessions import CLICK_HIT_FIELDS, PAGE_HIT_FIELDS
from staywalk.sources.tables import Tables

# The custom dimensions that the features are made of.
VIEWED = {i: name for i, name in PRODUCT_DIMENSIONS.items() if name in ("product_id", *PRODUCT_FEATURES)}
SEARCHED = {i: name for i, name in SEARCH_DIMENSIONS.items() if name in ("pax", "amenities", "pets")}


class PropensityRun:
    """The stages of one scoring run over the feature window of ``cfg``."""

    def __init__(self, tables: Tables, cfg: RunConfig, model: DataFrame | None = None):
        self.tables = tables
        self.cfg = cfg
        self._model = model

    def _sessions(self, fields) -> DataFrame:
        start, end = self.cfg.feature_window
        return self.tables.session_range(start, end, fields)

    @cached_property
    def pages(self) -> DataFrame:
        """Product-page and search-page opens of the window as wide rows, from one scan."""
        pages = {"product": (PRODUCT_PAGE, VIEWED), "search": (SEARCH_PAGE, SEARCHED)}
        return materialize(cs.page_rows(self._sessions(PAGE_HIT_FIELDS), pages), "page-rows")

    @cached_property
    def product_pages(self) -> DataFrame:
        return cs.pages_of(self.pages, "product", VIEWED)

    @cached_property
    def search_pages(self) -> DataFrame:
        return cs.pages_of(self.pages, "search", SEARCHED)

    @cached_property
    def latest_views(self) -> DataFrame:
        return ft.latest_product_view(self.product_pages)

    @cached_property
    def valid_views(self) -> DataFrame:
        return ft.filter_invalid_product(self.latest_views)

    @cached_property
    def product_features(self) -> DataFrame:
        return ft.cast_features(self.valid_views)

    @cached_property
    def latest_searches(self) -> DataFrame:
        return ft.latest_search(self.search_pages)

    @cached_property
    def preferences(self) -> DataFrame:
        return ft.search_preferences(self.latest_searches)

    @cached_property
    def bookings(self) -> DataFrame:
        return cs.distinct_bookings(self._sessions(CLICK_HIT_FIELDS))

    @cached_property
    def with_preferences(self) -> DataFrame:
        return ft.join_search_preferences(self.product_features, self.preferences)

    @cached_property
    def labelled(self) -> DataFrame:
        return materialize(ft.join_booking_label(self.with_preferences, self.bookings), "labelled")

    @cached_property
    def unfilled(self) -> DataFrame:
        """The joined pairs before any fill: missing searches and labels are null."""
        joined = ft.attach_search_preferences(self.product_features, self.preferences)
        return ft.attach_booking_label(joined, self.bookings)

    @cached_property
    def filled(self) -> DataFrame:
        return ft.fill_missing(self.labelled)

    @cached_property
    def cohort(self) -> DataFrame:
        return ft.booker_cohort(self.filled)

    @cached_property
    def matrix(self) -> DataFrame:
        return ft.feature_matrix(self.cohort)

    @cached_property
    def model(self) -> DataFrame:
        return self._model if self._model is not None else self.tables.booster_nodes()

    @cached_property
    def scores(self) -> DataFrame:
        """Booking probability of every booker-cohort pair."""
        return sc.score_propensity(self.cohort, self.model)

    @cached_property
    def all_pair_scores(self) -> DataFrame:
        """Booking probability of every viewed pair, bookers or not."""
        return sc.score_propensity(self.filled, self.model)


def propensity_scores(tables: Tables, cfg: RunConfig, model: DataFrame | None = None) -> DataFrame:
    """(client_id, product_id, prediction) for the booker cohort of the feature window."""
    return PropensityRun(tables, cfg, model).scores
