"""Consecutive numbers and running totals over a sorted table, without one task for all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywalk.runtime import materialize


def running_total(df: DataFrame, order: list[Column], value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all earlier rows, in ``order`` (which must be total).

    The rows are sorted over ranges of the keys and written; each range then adds the sum of the
    ranges before it, of which there is one row for each range. Rows come back in ``order`` within
    each ``_range``, and ranges ascend.
    """
    ranged = materialize(
        df.withColumn("_value", value.cast("long"))
        .repartitionByRange(*order)
        .withColumn("_range", F.spark_partition_id()),
        "ranged",
    )
    sums = ranged.groupBy("_range").agg(F.sum("_value").alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_before") + F.col("_within"))
        .drop("_value", "_within", "_before")
    )
