"""Replays a log shard by shard through the streaming jobs, and tells what they held after each shard.

Used to check a change of the jobs against a known log: the last row must equal one run over the whole
log, and no row may depend on where the jobs were stopped.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywalk.config import ANCHOR_OFFSET_SECONDS, DECAY_BASE
from staywalk.streaming import sessions as st

# A file's rows are stored in groups of about this size, which tasks can read side by side.
GROUP_BYTES = 2 << 20


def write_shards(log: DataFrame, dates: list[dt.date], folder: str, first: int = 0) -> None:
    """Adds one file for each of ``dates`` to ``folder``, which a file stream then reads in that order.

    File streams go by the time of change, so each file gets a time of its own; ``first`` is the number of
    files that came before.
    """
    spark = log.sparkSession
    # With more partitions than dates, few tasks have to write several files.
    shards = log.where(F.col("date").isin(dates)).repartition(4 * len(dates), "date")
    shards.write.mode("append").option("parquet.block.size", GROUP_BYTES).partitionBy("date").parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path
    storage = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    start = int(time.time() // 86_400 * 86_400_000)
    for i, date in enumerate(dates):
        for file in storage.listStatus(path(f"{folder}/date={date.isoformat()}")):
            storage.setTimes(file.getPath(), start + (first + i) * 1000, -1)


def run_with_stops(log: DataFrame, catalog: DataFrame, out_dir: str, stops: int = 2) -> list[dt.date]:
    """Lets the shards of ``log`` arrive in ``stops`` + 1 portions, and runs the three jobs after each.

    The jobs take one file at a time, side by side, and go on from their checkpoints after a stop.
    Returns all shard dates.
    """
    spark = log.sparkSession
    # One row for each day of the log.
    dates = sorted(r["date"] for r in log.select("date").distinct().collect())
    cuts = sorted({len(dates) * i // (stops + 1) for i in range(stops + 2)})
    for first, end in zip(cuts, cuts[1:]):
        write_shards(log, dates[first:end], f"{out_dir}/log", first)
        sessions = st.session_stream(spark, f"{out_dir}/log", max_files_per_trigger=1)
        jobs = [
            st.start_click_extraction(sessions, catalog, out_dir),
            st.start_distinct_bookings(sessions, out_dir),
            st.start_decayed_affinity(sessions, catalog, out_dir),
        ]
        for job in jobs:
            job.awaitTermination()
    return dates


def results_by_shard(spark: SparkSession, dates: list[dt.date], out_dir: str, base: float = DECAY_BASE) -> DataFrame:
    """One row for each date: the number of rows of each job's table once that shard was read.

    ``purchases`` and ``affinity`` are sums over those rows, and ``anchor`` is that of the affinities then.
    """
    days = spark.createDataFrame([(day,) for day in dates], "date date")
    if not dates:
        columns = "clicks long, bookings long, purchases long, pairs long, affinity double, anchor long"
        return spark.createDataFrame([], f"date date, {columns}")
    clicks = st.click_table(spark, out_dir).groupBy("date").agg(F.count("*").alias("clicks"))

    # A batch holds the new totals of the pairs that it changed.
    of_pair = Window.partitionBy("client_id", "product_id").orderBy("batch_id")
    before = F.lag("n_purchases").over(of_pair)
    bookings = st.booking_table(spark, out_dir).all_batches().select(
        "date", F.when(before.isNull(), 1).alias("new"), (F.col("n_purchases") - F.coalesce(before, F.lit(0))).alias("more")
    )
    bookings = bookings.groupBy("date").agg(F.count("new").alias("bookings"), F.sum("more").alias("purchases"))

    parts = st.affinity_table(spark, out_dir, base).all_batches()
    pairs = parts.groupBy(*st.AFFINITY_KEYS).agg(F.min("date").alias("date")).groupBy("date").agg(F.count("*").alias("pairs"))
    last = parts.agg(F.max("last")).scalar()
    sums = parts.groupBy("date").agg(
        F.sum(F.col("part") * st.decayed(last, "ref", base)).alias("part"), F.max("last").alias("last"), F.first(last).alias("end")
    )

    table = days
    for more in (clicks, bookings, pairs, sums):
        table = table.join(more, "date", "left")
    # One row for each day, so a single task is enough.
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    anchor = F.max("last").over(upto) + F.lit(ANCHOR_OFFSET_SECONDS)
    # Sums are seen from the last click of all; a negative age takes them back to the anchor of the day.
    affinity = F.sum("part").over(upto) * st.decayed(anchor, F.max("end").over(upto), base)
    totals = [F.coalesce(F.sum(c).over(upto), F.lit(0)).cast("long").alias(c) for c in ("clicks", "bookings", "purchases", "pairs")]
    return table.select("date", *totals, F.coalesce(affinity, F.lit(0.0)).alias("affinity"), anchor.alias("anchor"))
