"""Loading raw session shards into a clean visit table, with quarantine and per-shard counts.

A visit is quarantined when its client id is missing or blank, its hits are missing or empty,
or its start time is missing. Exact repeats (equal in every column, hits included) are stored
once, with the number of copies. All rows of a shard, quarantined ones with their reason, are one
partition of one table, so reloading a shard replaces all that was stored of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staywalk.sources.sessions import SESSION_SCHEMA

# Visits of one date that a task compares and writes.
ROWS_PER_TASK = 50_000


def quarantine_reason():
    return (
        F.when(F.col("clientId").isNull() | (F.trim("clientId") == ""), F.lit("missing client"))
        .when(F.col("hits").isNull() | (F.size("hits") == 0), F.lit("no hits"))
        .when(F.col("visitStartTime").isNull(), F.lit("missing start time"))
    )


def load_sessions(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Loads every shard of ``raw_path`` into ``out_dir``; returns counts per shard date.

    Whole rows are shuffled once: a date is dealt to as many tasks as its rows ask for, by the contents of the
    rows, so that equal rows meet in the task that writes them, and a date gets few files.
    """
    raw = spark.read.schema(SESSION_SCHEMA).parquet(raw_path)
    sizes = raw.groupBy("date").agg(F.ceil(F.count("*") / ROWS_PER_TASK).alias("parts"))
    part = F.pmod(F.xxhash64(*raw.columns), F.col("parts")).alias("part")
    tasks = sizes.agg(F.sum("parts")).first()[0] or 1
    dealt = raw.join(F.broadcast(sizes), "date").select(*raw.columns, part).repartition(tasks, "date", "part")
    rows = dealt.groupBy("part", *raw.columns).agg(F.count(F.lit(1)).alias("copies")).drop("part")
    writer = rows.withColumn("reason", quarantine_reason()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("date").parquet(f"{out_dir}/visits")

    good = F.col("reason").isNull()
    # The start day in UTC, as whole days since the epoch, against the shard's day.
    late = F.floor(F.col("visitStartTime") / F.lit(86400)) < F.datediff("date", F.lit("1970-01-01"))

    def total(value) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    shards = raw.select("date").distinct()
    return _stored(spark, out_dir).join(shards, "date", "left_semi").groupBy("date").agg(
        total("copies").alias("rows_read"),
        F.count_if(good).alias("loaded"),
        total(F.when(good, F.col("copies") - 1)).alias("duplicates"),
        total(F.when(~good, F.col("copies"))).alias("quarantined"),
        F.count_if(good & late).alias("late"),
    )


def _stored(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = StructType([*SESSION_SCHEMA]).add("copies", "long").add("reason", "string")
    return spark.read.schema(schema).parquet(f"{out_dir}/visits")


def read_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean visits of all loaded shards."""
    return _stored(spark, out_dir).where("reason is null").drop("copies", "reason")
