"""A listing history of both catalogs: when each product was listed under each country.

Snapshots are merged one day at a time in date order. A (product_id, country) pair listed on
consecutive snapshot days forms one period (valid_from, valid_to); a pair that is dropped and
listed again opens a new period. Each merge writes one folder, named for its day, with the periods
that are still open and those that the day closed. Closed periods are thus written once; a reader
takes them from all folders, and the open ones from the newest. Merging a day again changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywalk.config import as_date
from staywalk.sources.catalogs import snapshot_days, union_catalogs

HISTORY_SCHEMA = "product_id string, country string, valid_from date, valid_to date, merged_through date, open boolean"


def read_history(spark: SparkSession, history_dir: str) -> DataFrame | None:
    """All closed periods and those open after the newest merge, or None before the first merge."""
    try:
        versions = spark.read.schema(HISTORY_SCHEMA).parquet(history_dir)
    except AnalysisException:
        return None
    latest = versions.agg(F.max("merged_through")).scalar()
    return versions.where(~F.col("open") | (F.col("merged_through") == latest))


def merge_day(spark: SparkSession, main: DataFrame, partner: DataFrame, history_dir: str, day) -> None:
    """Merges the snapshot of ``day`` into the history; a day already merged is left alone."""
    day = as_date(day)
    current = read_history(spark, history_dir)
    through = current.agg(F.max("merged_through")).first()[0] if current is not None else None
    if through is not None and day <= through:
        return
    listed = union_catalogs(main, partner, day)
    key = ["product_id", "country"]
    if current is None:
        before = spark.createDataFrame([], HISTORY_SCHEMA)
    else:
        before = current.where("open")
    before = before.select(*key, "valid_from", "valid_to")
    extended = before.join(listed, key, "left_semi").withColumn("valid_to", F.lit(day))
    opened = listed.join(before, key, "left_anti").select(*key, F.lit(day).alias("valid_from"), F.lit(day).alias("valid_to"))
    closed = before.join(listed, key, "left_anti")
    merged = extended.unionByName(opened).withColumn("open", F.lit(True)).unionByName(closed.withColumn("open", F.lit(False)))
    merged.write.mode("overwrite").partitionBy("open").parquet(f"{history_dir}/merged_through={day.isoformat()}")


def merge_all(spark: SparkSession, main: DataFrame, partner: DataFrame, history_dir: str) -> DataFrame:
    """Merges every snapshot day of the catalogs in date order and returns the history."""
    days = sorted(r["day"] for r in snapshot_days(main, partner).collect())
    for day in days:
        merge_day(spark, main, partner, history_dir, day)
    current = read_history(spark, history_dir)
    if current is None:
        return spark.createDataFrame([], HISTORY_SCHEMA).drop("merged_through", "open")
    return current.drop("merged_through", "open")
