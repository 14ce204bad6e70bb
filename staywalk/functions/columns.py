"""Scalar column functions of the recommender, all built from JVM-side Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywalk.config import (
    DECAY_BASE,
    PROPENSITY_WEIGHT,
    SEARCH_SENTINELS,
    WEIGHT_ROUND_DIGITS,
    WEIGHT_SCALE,
)

SECONDS_PER_DAY = 86400
_INT_TEXT = r"^[+-]?[0-9]+$"
# 2^53: doubles represent every integer below it, so a 53-bit draw is exact.
_UNIT_BITS = 53


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, exact on longs."""
    v = _col(value)
    return ((v - F.pmod(v, F.lit(divisor))) / F.lit(divisor)).cast("long")


def hit_epoch_seconds(visit_start_time="visitStartTime", time_ms="time") -> Column:
    """Absolute hit time in whole seconds: visit start plus the hit's millisecond offset."""
    return _col(visit_start_time) + floor_div(time_ms, 1000)


def age_days(hit_sec, anchor) -> Column:
    return (_col(anchor) - _col(hit_sec)).cast("double") / F.lit(float(SECONDS_PER_DAY))


def recency_decay(hit_sec, anchor, base: float = DECAY_BASE) -> Column:
    """``base`` raised to the click's age in fractional days before ``anchor``."""
    return F.pow(F.lit(float(base)), age_days(hit_sec, anchor))


def blend_edge_weight(
    affinity,
    prediction,
    propensity_weight: float = PROPENSITY_WEIGHT,
    scale: int = WEIGHT_SCALE,
) -> Column:
    """Truncated integer weight of (affinity + w * propensity) * scale.

    The scaled value is rounded to a few decimals first, so that a sum that should be an integer
    but came out a hair below it is not truncated one lower.
    """
    scaled = (_col(affinity) + F.lit(float(propensity_weight)) * _col(prediction)) * F.lit(
        float(scale)
    )
    return F.floor(F.round(scaled, WEIGHT_ROUND_DIGITS)).cast("long")


def int_or_zero(value) -> Column:
    """The integer written in ``value`` (spaces trimmed, optional sign), else 0.

    Placeholders such as 'NaN', decimals such as '4.5', ranges such as '2-4', numbers outside the
    int range and nulls all give 0.
    """
    text = F.trim(_col(value))
    parsed = F.when(text.rlike(_INT_TEXT), text.try_cast("int"))
    return F.coalesce(parsed, F.lit(0))


def int_or_fail(value) -> Column:
    """As :func:`int_or_zero`, but raises on text that is not a whole number (null gives 0)."""
    text = F.trim(_col(value))
    return F.when(text.isNull(), F.lit(0)).otherwise(text.cast("int"))


def replace_sentinels(value, tokens=SEARCH_SENTINELS, replacement: str = "0") -> Column:
    """Whole-value replacement of placeholder texts (and null) by ``replacement``."""
    v = _col(value)
    return F.when(v.isNull() | v.isin(list(tokens)), F.lit(replacement)).otherwise(v)


def contains_flag(text, keyword: str) -> Column:
    """1 when ``text`` contains ``keyword`` (case-sensitive substring), else 0; null gives 0."""
    return F.coalesce(_col(text).contains(keyword).cast("int"), F.lit(0))


def unit_draw(seed: int, *keys) -> Column:
    """A reproducible uniform double in [0, 1) from a 64-bit hash of the seed and ``keys``.

    The value depends only on its inputs, not on partitioning, task order or retries.
    """
    h = F.xxhash64(F.lit(int(seed)), *[_col(k) for k in keys])
    mask = F.lit((1 << _UNIT_BITS) - 1).cast("long")
    return h.bitwiseAND(mask).cast("double") / F.lit(float(1 << _UNIT_BITS))


def seeded_draw(seed: int, total, *keys) -> Column:
    """A reproducible uniform integer in [0, total) for the given keys."""
    t = _col(total)
    r = F.floor(unit_draw(seed, *keys) * t.cast("double")).cast("long")
    return F.least(r, t - F.lit(1))


def sigmoid(score) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(score)))
