"""Flattening the nested session log into hits, clicks, bookings and wide page rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywalk.config import ACTION_PRODUCT_VIEW, ACTION_PURCHASE
from staywalk.functions.columns import hit_epoch_seconds

def _visit_columns() -> list:
    return [
        F.col("date"),
        F.col("clientId").alias("client_id"),
        F.col("visitId").alias("visit_id"),
        F.col("visitStartTime").alias("visit_start_time"),
    ]


def _hits(sessions: DataFrame, *visit_cols: str) -> DataFrame:
    """One row per hit, with the requested visit columns and the hit struct as ``hit``."""
    return sessions.select(*visit_cols, F.explode("hits").alias("hit"))


def flatten_hits(sessions: DataFrame) -> DataFrame:
    """One row per hit and product; a hit without products gives one row with a null product.

    Nothing is dropped: repeated visits give repeated rows and null clients stay.
    """
    hits = _hits(sessions, "date", "clientId", "visitId", "visitStartTime")
    return hits.select(
        *_visit_columns(),
        F.col("hit.hitNumber").alias("hit_number"),
        F.col("hit.time").alias("time_ms"),
        F.col("hit.eventInfo.eventCategory").alias("event_category"),
        F.col("hit.eventInfo.eventAction").alias("event_action"),
        F.col("hit.eCommerceAction.action_type").alias("action_type"),
        F.explode_outer("hit.product.productSKU").alias("product_sku"),
    )


def action_hits(sessions: DataFrame, code: str) -> DataFrame:
    """Hits whose e-commerce action equals ``code``, one row per product of the hit.

    The action filter runs on the hit before its products are expanded.
    """
    hits = _hits(sessions, "date", "clientId", "visitId", "visitStartTime").where(
        F.col("hit.eCommerceAction.action_type") == F.lit(code)
    )
    return hits.select(
        *_visit_columns(),
        F.col("hit.hitNumber").alias("hit_number"),
        F.col("hit.time").alias("time_ms"),
        F.explode("hit.product.productSKU").alias("product_sku"),
    ).where(F.col("product_sku").isNotNull())


def filter_action_type(flat_hits: DataFrame, code: str) -> DataFrame:
    """Flattened hits of one action code that carry a product."""
    return flat_hits.where(
        (F.col("action_type") == F.lit(code)) & F.col("product_sku").isNotNull()
    ).select(
        "date", "client_id", "visit_id", "visit_start_time", "hit_number", "time_ms", "product_sku"
    )


def page_hits(sessions: DataFrame, category: str, action: str) -> DataFrame:
    """Hits of one page event (exact category and action), with the hit struct kept as ``hit``."""
    return _hits(sessions, "date", "clientId", "visitId", "visitStartTime").where(
        (F.col("hit.eventInfo.eventCategory") == F.lit(category))
        & (F.col("hit.eventInfo.eventAction") == F.lit(action))
    )


def filter_page_event(sessions: DataFrame, category: str, action: str) -> DataFrame:
    """One row per hit of the page event."""
    return page_hits(sessions, category, action).select(
        *_visit_columns(),
        F.col("hit.hitNumber").alias("hit_number"),
        F.col("hit.time").alias("time_ms"),
    )


def product_view_seconds(sessions: DataFrame) -> DataFrame:
    """Distinct (client, visit start, hit offset) of product views with their epoch second."""
    return (
        _hits(sessions, "clientId", "visitStartTime")
        .where(
            (F.col("hit.eCommerceAction.action_type") == F.lit(ACTION_PRODUCT_VIEW))
            & F.col("clientId").isNotNull()
        )
        .select(
            F.col("clientId").alias("client_id"),
            F.col("visitStartTime").alias("visit_start_time"),
            F.col("hit.time").alias("time_ms"),
        )
        .distinct()
        .withColumn("hit_sec", hit_epoch_seconds("visit_start_time", "time_ms"))
    )


def product_events(sessions: DataFrame, code: str, *visit_cols: str) -> DataFrame:
    """(client_id, hit_sec, product_id) of every product of the hits with action ``code``.

    The further visit columns named follow.
    """
    return (
        _hits(sessions, "clientId", "visitStartTime", *visit_cols)
        .where(
            (F.col("hit.eCommerceAction.action_type") == F.lit(code))
            & F.col("clientId").isNotNull()
        )
        .select(
            F.col("clientId").alias("client_id"),
            hit_epoch_seconds("visitStartTime", "hit.time").alias("hit_sec"),
            F.explode("hit.product.productSKU").alias("product_id"),
            *visit_cols,
        )
        .where(F.col("product_id").isNotNull())
    )


def distinct_clicks(sessions: DataFrame) -> DataFrame:
    """One product-view click per (client_id, hit_sec, product_id); ids kept exactly as given."""
    return product_events(sessions, ACTION_PRODUCT_VIEW).distinct()


def purchase_events(sessions: DataFrame) -> DataFrame:
    """(client_id, hit_sec, product_id) of every purchased product, repeats kept."""
    return product_events(sessions, ACTION_PURCHASE)


def distinct_bookings(sessions: DataFrame) -> DataFrame:
    """One row per purchased (client_id, product_id), flagged ``booking_flag = 1``."""
    return (
        purchase_events(sessions)
        .select("client_id", "product_id")
        .distinct()
        .withColumn("booking_flag", F.lit(1))
    )


def join_click_country(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join of distinct clicks to the distinct (product_id, country) pairs of a catalog.

    Unlisted products vanish and a product listed under two countries yields a click in each.
    The catalog is one snapshot day and does not grow with the click window; the planner
    broadcasts it when its measured size allows and otherwise shuffles both sides.
    """
    return clicks.join(catalog, "product_id", "inner").select("client_id", "hit_sec", "product_id", "country")


HIT_KEYS = ["date", "client_id", "visit_id", "visit_start_time", "time_ms", "hit_number"]


def _dimension(index: int):
    """Largest value of a hit's custom dimension ``index``, comparing text by code point."""
    own = F.filter("hit.customDimensions", lambda d: d["index"] == F.lit(index))
    return F.array_max(F.transform(own, lambda d: d["value"]))


def _one_row_per_hit(hits: DataFrame, *more: str, **values) -> DataFrame:
    """Merges repeated hits; each column of ``values`` keeps its largest value."""
    rows = hits.select(
        *_visit_columns(),
        F.col("hit.time").alias("time_ms"),
        F.col("hit.hitNumber").alias("hit_number"),
        *more,
        *[value.alias(name) for name, value in values.items()],
    )
    return rows.groupBy(*HIT_KEYS, *more).agg(*[F.max(name).alias(name) for name in values])


def pivot_dimensions(sessions: DataFrame, category: str, action: str, mapping: dict) -> DataFrame:
    """Turns the custom dimensions of one page event into one wide row per hit.

    For every index of ``mapping`` the column holds the largest value with that index, or null. The
    values are taken inside the hit, so a hit is one row throughout; repeated visit rows merge.
    """
    hits = page_hits(sessions, category, action).where(F.col("clientId").isNotNull())
    return _one_row_per_hit(hits, **{name: _dimension(index) for index, name in mapping.items()})


def page_rows(sessions: DataFrame, pages: dict) -> DataFrame:
    """Wide rows of several page events from one pass: a ``page`` column names the event.

    ``pages`` maps a page name to ((category, action), {index: column}). Every mapped column appears,
    null on pages that do not map it.
    """
    hits = _hits(sessions, "date", "clientId", "visitId", "visitStartTime").where(
        F.col("clientId").isNotNull()
    )
    page = F.lit(None)
    values: dict = {}
    for name, ((category, action), mapping) in pages.items():
        match = (F.col("hit.eventInfo.eventCategory") == F.lit(category)) & (
            F.col("hit.eventInfo.eventAction") == F.lit(action)
        )
        page = F.when(match, F.lit(name)).otherwise(page)
        for index, column in mapping.items():
            others = values.get(column, F.lit(None))
            values[column] = F.when(F.col("page") == F.lit(name), _dimension(index)).otherwise(others)
    return _one_row_per_hit(hits.withColumn("page", page).where(F.col("page").isNotNull()), "page", **values)


def pages_of(rows: DataFrame, page: str, mapping: dict) -> DataFrame:
    """The wide rows of one page event out of :func:`page_rows`."""
    return rows.where(F.col("page") == F.lit(page)).select(*HIT_KEYS, *mapping.values())
