"""Constants of the recommender and the run parameters that every job shares.

The values are the ones the production recommender runs with: decay per day of click age, the
weight given to booking propensity when it is blended into an edge weight, the integer scale of
edge weights, the walk shape, the list sizes and the delivery batching.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

# Recency decay: a click loses 6% of its weight per day of age.
DECAY_BASE = 0.94
# Seconds added to the latest click to obtain the decay anchor.
ANCHOR_OFFSET_SECONDS = 3600
# Edge weight = trunc((affinity + PROPENSITY_WEIGHT * propensity) * WEIGHT_SCALE).
PROPENSITY_WEIGHT = 0.9
WEIGHT_SCALE = 1000
# Decimal places the scaled weight is rounded to before truncation, so that summation order
# cannot move a weight across an integer.
WEIGHT_ROUND_DIGITS = 6
# Random walks: walks per client and client -> product -> client steps per walk.
WALKS_PER_CLIENT = 300
WALK_LENGTH = 10
# Ranked lists keep the TOP_K most visited products; shorter lists than MIN_LIST_SIZE are dropped.
TOP_K = 25
MIN_LIST_SIZE = 10
# Delivery: clients per payload and pause between two sends.
BATCH_SIZE = 3000
PAUSE_SECONDS = 80.0
# Look-back windows in days.
CLICK_WINDOW_DAYS = 1
FEATURE_WINDOW_DAYS = 60
# Home-country affinities are compared after rounding to this many decimals.
HOME_COUNTRY_ROUND_DIGITS = 9
# Default seed of the walk generator.
DEFAULT_SEED = 42

# Placeholder texts that search pages send instead of a value; they count as 0.
SEARCH_SENTINELS = ("None", "Not Applicable", "", "5 normandie", "n")
# Placeholder product id on product pages without a product.
INVALID_PRODUCT_ID = "Not Applicable"

# E-commerce action codes.
ACTION_PRODUCT_VIEW = "2"
ACTION_PURCHASE = "6"

# Page events.
PRODUCT_PAGE = ("product detail", "page open")
SEARCH_PAGE = ("lister", "page open")

# Custom-dimension index -> column name on product-page opens.
PRODUCT_DIMENSIONS = {
    1: "user_id_session",
    2: "user_id_user",
    6: "variant",
    59: "product_id",
    60: "product_name",
    61: "product_country",
    62: "product_region",
    63: "product_ski_region",
    64: "product_city",
    65: "product_type",
    66: "product_pax",
    67: "product_bedrooms",
    68: "product_stars",
    69: "product_picture_count",
    70: "product_review_count",
    71: "product_average_rating",
    72: "product_discount_percentage",
    73: "product_discount_absolute",
    74: "product_contract_type",
    75: "product_wifi",
    76: "product_pool",
    77: "product_pets",
    78: "product_deposit",
    79: "product_additional_cost",
}

# Custom-dimension index -> column name on search-page opens.
SEARCH_DIMENSIONS = {
    1: "user_id_session",
    2: "user_id_user",
    6: "variant",
    13: "pax",
    27: "amenities",
    29: "pets",
}

# Product features kept from the latest product view, in this order.
PRODUCT_FEATURES = (
    "product_pax",
    "product_stars",
    "product_bedrooms",
    "product_wifi",
    "product_pool",
    "product_pets",
)
# Search features kept from the latest search.
SEARCH_FEATURES = ("pax", "pets", "wifi", "pool")
# The model's input features, in the model's fixed order.
MODEL_FEATURES = PRODUCT_FEATURES + SEARCH_FEATURES


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one recommendation run.

    ``run_date`` is the day the run happens; every window ends the day before it, so a run never
    reads the shard of its own day.
    """

    run_date: _dt.date
    click_window_days: int = CLICK_WINDOW_DAYS
    feature_window_days: int = FEATURE_WINDOW_DAYS
    decay_base: float = DECAY_BASE
    propensity_weight: float = PROPENSITY_WEIGHT
    weight_scale: int = WEIGHT_SCALE
    walks: int = WALKS_PER_CLIENT
    walk_length: int = WALK_LENGTH
    top_k: int = TOP_K
    min_list_size: int = MIN_LIST_SIZE
    batch_size: int = BATCH_SIZE
    seed: int = DEFAULT_SEED

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)

    @property
    def click_window(self) -> tuple[_dt.date, _dt.date]:
        return lookback_window(self.run_date, self.click_window_days)

    @property
    def feature_window(self) -> tuple[_dt.date, _dt.date]:
        return lookback_window(self.run_date, self.feature_window_days)

    @property
    def snapshot_day(self) -> _dt.date:
        return self.run_date - _dt.timedelta(days=1)


def as_date(value) -> _dt.date:
    """Accepts a ``date``, a ``datetime`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def lookback_window(run_date, days: int) -> tuple[_dt.date, _dt.date]:
    """The inclusive shard range ``[run_date - days, run_date - 1]``."""
    if days < 1:
        raise ValueError("a look-back window holds at least one day")
    day = as_date(run_date)
    return day - _dt.timedelta(days=days), day - _dt.timedelta(days=1)
