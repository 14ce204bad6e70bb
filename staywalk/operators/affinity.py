"""Recency-decayed affinity, propensity blending and each client's home country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywalk.config import (
    ANCHOR_OFFSET_SECONDS,
    DECAY_BASE,
    HOME_COUNTRY_ROUND_DIGITS,
    PROPENSITY_WEIGHT,
    WEIGHT_SCALE,
)
from staywalk.functions.columns import age_days, blend_edge_weight, recency_decay


def decay_anchor(clicks: DataFrame, offset_seconds: int = ANCHOR_OFFSET_SECONDS) -> DataFrame:
    """One row holding the latest click second plus ``offset_seconds``; no row without clicks."""
    return (
        clicks.agg(F.max("hit_sec").alias("latest"))
        .where(F.col("latest").isNotNull())
        .select((F.col("latest") + F.lit(offset_seconds)).alias("anchor"))
    )


def anchor(hit_sec: Column, offset_seconds: int = ANCHOR_OFFSET_SECONDS) -> Column:
    """The decay anchor as an aggregate of click seconds."""
    return F.max(hit_sec) + F.lit(offset_seconds)


def anchor_value(clicks: DataFrame, offset_seconds: int = ANCHOR_OFFSET_SECONDS):
    """The decay anchor as a scalar subquery column (null without clicks)."""
    return clicks.agg(anchor(F.col("hit_sec"), offset_seconds)).scalar()


def with_recency_decay(
    clicks: DataFrame, base: float = DECAY_BASE, offset_seconds: int = ANCHOR_OFFSET_SECONDS
) -> DataFrame:
    """Adds ``age_days`` and ``decay`` to every click, against the latest click plus an hour."""
    end = anchor_value(clicks, offset_seconds)
    return clicks.withColumn("age_days", age_days("hit_sec", end)).withColumn(
        "decay", recency_decay("hit_sec", end, base)
    )


def decayed_affinity(decayed_clicks: DataFrame) -> DataFrame:
    """Sum of click decay per (client_id, product_id, country)."""
    return decayed_clicks.groupBy("client_id", "product_id", "country").agg(
        F.sum("decay").alias("affinity")
    )


def best_prediction(scores: DataFrame) -> DataFrame:
    """One score per (client_id, product_id): the largest usable one of repeated rows.

    Null and NaN scores are ignored; a pair with no usable score has a null prediction. ``n_rows``
    counts the pair's rows.
    """
    usable = F.when(~F.isnan("prediction"), F.col("prediction"))
    return scores.groupBy("client_id", "product_id").agg(
        F.max(usable).alias("prediction"), F.count(F.lit(1)).alias("n_rows")
    )


def join_propensity(affinity: DataFrame, scores: DataFrame) -> DataFrame:
    """Attaches each affinity row to its propensity; 0 when the pair has no usable score.

    A score alone never creates a row. ``scores`` holds (client_id, product_id, prediction).
    """
    best = best_prediction(scores).select("client_id", "product_id", "prediction")
    return affinity.join(best, ["client_id", "product_id"], "left").select(
        "client_id",
        "product_id",
        "country",
        "affinity",
        F.coalesce(F.col("prediction"), F.lit(0.0)).alias("prediction"),
    )


def with_edge_weight(
    affinity_scores: DataFrame,
    propensity_weight: float = PROPENSITY_WEIGHT,
    scale: int = WEIGHT_SCALE,
) -> DataFrame:
    """Adds the truncated integer edge ``weight``."""
    return affinity_scores.withColumn(
        "weight", blend_edge_weight("affinity", "prediction", propensity_weight, scale)
    )


def country_affinity(affinity: DataFrame) -> DataFrame:
    """Total affinity of each client per country."""
    return affinity.groupBy("client_id", "country").agg(F.sum("affinity").alias("affinity"))


def home_country(per_country: DataFrame, *by: str) -> DataFrame:
    """The country of each client's largest affinity; ties go to the smallest country code.

    With further columns ``by``, a client has one for each of their values.

    Affinities are rounded before comparing so that summation order cannot decide a tie. The
    choice is one aggregation, combined before the shuffle: the smallest (-affinity, country)
    pair is the largest affinity with the smallest country among equals.
    """
    key = F.struct(
        (-F.round("affinity", HOME_COUNTRY_ROUND_DIGITS)).alias("neg_affinity"),
        F.col("country").alias("country"),
    )
    return per_country.groupBy("client_id", *by).agg(F.min(key).alias("best")).select(
        "client_id", *by, F.col("best.country").alias("country")
    )
