"""The two property catalogs: daily snapshots of (PropertyCode, Country, Region)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywalk.config import as_date

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("PropertyCode", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def scan_snapshot(main: DataFrame, partner: DataFrame, day) -> DataFrame:
    """All rows of both catalogs on snapshot ``day``, tagged ``main`` or ``partner``, unchanged."""
    d = F.lit(as_date(day))

    def tagged(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("snapshot_date") == d).select(
            F.lit(name).alias("catalog"), "PropertyCode", "Country", "Region"
        )

    return tagged(main, "main").unionByName(tagged(partner, "partner"))


def listed_pairs(main: DataFrame, partner: DataFrame) -> DataFrame:
    """(product_id, country, day) of both catalogs and all snapshots; null halves dropped, repeats kept."""
    rows = main.unionByName(partner).where(F.col("PropertyCode").isNotNull() & F.col("Country").isNotNull())
    return rows.select(
        F.col("PropertyCode").alias("product_id"), F.col("Country").alias("country"), F.col("snapshot_date").alias("day")
    )


def union_catalogs(main: DataFrame, partner: DataFrame, day) -> DataFrame:
    """Distinct (product_id, country) pairs of both catalogs on ``day``; null halves dropped.

    Values are compared exactly, so a property listed under two countries yields two pairs.
    """
    return (
        scan_snapshot(main, partner, day)
        .where(F.col("PropertyCode").isNotNull() & F.col("Country").isNotNull())
        .select(F.col("PropertyCode").alias("product_id"), F.col("Country").alias("country"))
        .distinct()
    )


def snapshot_days(main: DataFrame, partner: DataFrame) -> DataFrame:
    """The distinct snapshot days present in either catalog."""
    return (
        main.select("snapshot_date")
        .unionByName(partner.select("snapshot_date"))
        .distinct()
        .withColumnRenamed("snapshot_date", "day")
    )
