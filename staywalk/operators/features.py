"""Model features of viewed (client, product) pairs from product pages, searches and bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywalk.config import INVALID_PRODUCT_ID, MODEL_FEATURES, PRODUCT_FEATURES, SEARCH_FEATURES
from staywalk.functions.columns import contains_flag, int_or_zero, replace_sentinels

# "Latest" follows the visit start, then the hit number, with the rest of the hit key breaking
# the remaining ties, all descending.
LATEST_ORDER = ("visit_start_time", "hit_number", "visit_id", "date", "time_ms")


def latest_per_key(rows: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """The payload of each key's latest row in :data:`LATEST_ORDER`.

    Taken as the maximum of a (order..., payload...) struct, an aggregate that is combined inside
    each task before the shuffle, so a client with a large share of all rows sends only a few
    partial rows.
    """
    latest = F.max(F.struct(*LATEST_ORDER, *payload)).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in payload]
    )


def latest_product_view(product_pages: DataFrame) -> DataFrame:
    """Latest product-page open of each (client_id, product_id), raw product features as text."""
    rows = product_pages.where(F.col("product_id").isNotNull())
    return latest_per_key(rows, ["client_id", "product_id"], list(PRODUCT_FEATURES))


def filter_invalid_product(views: DataFrame) -> DataFrame:
    return views.where(F.col("product_id") != F.lit(INVALID_PRODUCT_ID))


def cast_features(views: DataFrame, columns=PRODUCT_FEATURES) -> DataFrame:
    """Integer features: whole numbers as written, placeholders, junk and nulls as 0."""
    return views.select(
        "client_id", "product_id", *[int_or_zero(c).alias(c) for c in columns]
    )


def latest_search(search_pages: DataFrame) -> DataFrame:
    """Latest search-page open of each client, with pax, amenities and pets as text."""
    return latest_per_key(search_pages, ["client_id"], ["pax", "amenities", "pets"])


def replace_search_sentinels(searches: DataFrame) -> DataFrame:
    return searches.select(
        "client_id",
        replace_sentinels("pax").alias("pax"),
        "amenities",
        replace_sentinels("pets").alias("pets"),
    )


def amenity_flags(searches: DataFrame) -> DataFrame:
    """wifi and pool flags: case-sensitive substrings of the amenities text."""
    return searches.select(
        "client_id",
        contains_flag("amenities", "wifi").alias("wifi"),
        contains_flag("amenities", "pool").alias("pool"),
    )


def search_preferences(searches: DataFrame) -> DataFrame:
    """One row per searching client: integer pax and pets, wifi and pool flags."""
    cleaned = replace_search_sentinels(searches)
    return cleaned.select(
        "client_id",
        int_or_zero("pax").alias("pax"),
        int_or_zero("pets").alias("pets"),
        contains_flag("amenities", "wifi").alias("wifi"),
        contains_flag("amenities", "pool").alias("pool"),
    )


def attach_search_preferences(products: DataFrame, prefs: DataFrame) -> DataFrame:
    """Left join of viewed pairs to their client's preferences, nulls kept."""
    return products.join(prefs, "client_id", "left").select(
        "client_id", "product_id", *PRODUCT_FEATURES, *SEARCH_FEATURES
    )


def join_search_preferences(products: DataFrame, prefs: DataFrame) -> DataFrame:
    """Viewed pairs with their client's search preferences; 0 for viewers without a search."""
    joined = attach_search_preferences(products, prefs)
    return joined.select(
        "client_id",
        "product_id",
        *PRODUCT_FEATURES,
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in SEARCH_FEATURES],
    )


def attach_booking_label(pairs: DataFrame, bookings: DataFrame) -> DataFrame:
    """Left join on both ids to the distinct bookings; unbooked pairs keep a null flag."""
    return pairs.join(bookings, ["client_id", "product_id"], "left")


def join_booking_label(pairs: DataFrame, bookings: DataFrame) -> DataFrame:
    """Each viewed pair flagged 1 when the client bought that product in the window, else 0."""
    joined = attach_booking_label(pairs, bookings)
    return joined.withColumn("booking_flag", F.coalesce("booking_flag", F.lit(0)))


def booker_cohort(labelled: DataFrame) -> DataFrame:
    """All rows of clients with at least one booked viewed product.

    A semi-join on the distinct booking clients instead of a window over each client, so no
    client's rows need to meet in one task.
    """
    bookers = labelled.where(F.col("booking_flag") == 1).select("client_id").distinct()
    return labelled.join(bookers, "client_id", "left_semi")


def fill_missing(labelled: DataFrame) -> DataFrame:
    """Every null feature or label replaced by 0."""
    return labelled.na.fill(0, subset=[*MODEL_FEATURES, "booking_flag"])


def feature_matrix(cohort: DataFrame) -> DataFrame:
    """The ten model features as one array in the model's fixed order, plus the label."""
    return cohort.select(
        "client_id",
        "product_id",
        F.array(*[F.col(c).cast("int") for c in MODEL_FEATURES]).alias("features"),
        F.col("booking_flag").cast("int").alias("booking_flag"),
    )


def null_profile(table: DataFrame) -> DataFrame:
    """Null count of every column, with the row count, as one row per column."""
    columns = table.columns
    counts = table.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_null"))
                for i, c in enumerate(columns)
            ]
        )
    )
    return counts.select(stacked.alias("p"), "_rows").select(
        "p.column_name", "p.n_null", F.col("_rows").alias("n_rows")
    )
