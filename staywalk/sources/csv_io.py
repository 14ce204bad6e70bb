"""CSV exchange files: propensity scores, archived recommendations and the audience export.

CSV is read without schema inference: every column arrives as text and is bound by its header
name, never by position, then cast. Ids therefore keep leading zeros, dots and spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywalk.config import as_date


def _read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def _text(df: DataFrame, name: str):
    """The text column of that header name; a column missing from the file reads as null."""
    return F.col(f"`{name}`") if name in df.columns else F.lit(None).cast("string")


def _double_or_null(text_col):
    t = F.trim(text_col)
    return F.when(t.isNull() | (t == "") | (F.lower(t) == "nan"), F.lit(None).cast("double")).otherwise(
        t.try_cast("double")
    )


def _keep_spaces(writer):
    """The CSV writer trims values by default; ids must be written character for character."""
    return writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)


def write_propensity_csv(scores: DataFrame, path: str) -> None:
    """Writes client_id, product_id, prediction with a header, replacing earlier output."""
    writer = scores.select("client_id", "product_id", "prediction").write.mode("overwrite")
    _keep_spaces(writer).option("header", True).csv(path)


def read_propensity_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = _read_text_csv(spark, path)
    return raw.select(
        _text(raw, "client_id").alias("client_id"),
        _text(raw, "product_id").alias("product_id"),
        _double_or_null(_text(raw, "prediction")).alias("prediction"),
    )


def write_audience_csv(audience: DataFrame, path: str) -> None:
    """Writes clientId, last_date with a header, replacing earlier output."""
    writer = _keep_spaces(audience.select("clientId", "last_date").write.mode("overwrite"))
    writer.option("header", True).csv(path)


def write_recommendations_csv(recos: DataFrame, path: str, run_date) -> None:
    """Archives (client_id, reco) under ``run_date=R``, replacing that date's folder and no other.

    A run without lists leaves the date empty.
    """
    out = recos.select("client_id", F.to_json("reco").alias("reco_json"))
    writer = _keep_spaces(out.write.mode("overwrite")).option("header", True)
    writer.csv(f"{path}/run_date={as_date(run_date).isoformat()}")


def read_recommendations_csv(spark: SparkSession, path: str) -> DataFrame:
    raw = (
        spark.read.option("header", True)
        .schema("client_id string, reco_json string, run_date date")
        .csv(path)
    )
    return raw.select("run_date", "client_id", "reco_json")


def scan_typed_csv(spark: SparkSession, scores_path: str, audience_path: str) -> DataFrame:
    """Both exports as typed rows tagged ``scores`` or ``audience``; columns bound by header.

    ``prediction`` parses as a double, with empty text and 'NaN' as null; ``last_date`` stays
    text, with empty text as null. Repeated rows stay.
    """
    scores = _read_text_csv(spark, scores_path)
    audience = _read_text_csv(spark, audience_path)
    client_of = lambda df: _text(df, "clientId") if "clientId" in df.columns else _text(df, "client_id")
    s = scores.select(
        F.lit("scores").alias("source"),
        client_of(scores).alias("client_id"),
        _text(scores, "product_id").alias("product_id"),
        _double_or_null(_text(scores, "prediction")).alias("prediction"),
        F.lit(None).cast("string").alias("last_date"),
    )
    last = _text(audience, "last_date")
    a = audience.select(
        F.lit("audience").alias("source"),
        client_of(audience).alias("client_id"),
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("double").alias("prediction"),
        F.when(last == "", F.lit(None).cast("string")).otherwise(last).alias("last_date"),
    )
    return s.unionByName(a)
