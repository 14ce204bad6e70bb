"""Incremental jobs over the session log as it arrives, shard file by shard file.

Each job reads the log as a file stream, keeps its deduplication state in the checkpoint folder
it is given, and writes its output so that a restart resumes from the last committed micro-batch
without duplicating anything: clicks go to a file sink (committed exactly once), and the
upserted tables are written as one idempotent folder per micro-batch holding that batch's
changed keys, merged when read.

A file is read once. A shard that is corrected later needs a fresh output folder.

Every output row has the ``date`` of the shard that brought it, as long as a micro-batch holds files of
one date. So the state after any shard can be told from the tables, see :mod:`staywalk.streaming.shards`.

Deduplication state grows with the number of distinct keys ever seen, because repeated and
late rows must be recognised whenever they arrive; on a cluster the state store should be the
RocksDB provider (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staywalk.config import ACTION_PRODUCT_VIEW, ACTION_PURCHASE, ANCHOR_OFFSET_SECONDS, DECAY_BASE
from staywalk.functions.columns import SECONDS_PER_DAY
from staywalk.operators.clickstream import product_events
from staywalk.runtime import is_file
from staywalk.sources.sessions import CLICK_HIT_FIELDS, session_schema
from staywalk.streaming.batches import BatchTable

CLICK_KEYS = ["client_id", "hit_sec", "product_id", "country"]
AFFINITY_KEYS = ["client_id", "product_id", "country"]
FILES_PER_BATCH = 1_000


def stream_source(spark: SparkSession, path: str) -> str:
    """The file source watches folders or patterns; a single file becomes a one-file pattern."""
    if any(c in path for c in "*?[") or not is_file(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def session_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    return (
        spark.readStream.schema(session_schema(CLICK_HIT_FIELDS))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(stream_source(spark, path))
    )


def _start(writer, checkpoint: str) -> StreamingQuery:
    """Starts a job that ends when it has read all files that are there now."""
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def stream_clicks(sessions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct catalog-matched clicks of a session stream (stream-static join, then dedupe)."""
    clicks = product_events(sessions, ACTION_PRODUCT_VIEW, "date").join(catalog, "product_id", "inner")
    return clicks.select(*CLICK_KEYS, "date").dropDuplicates(CLICK_KEYS)


def start_click_extraction(sessions: DataFrame, catalog: DataFrame, out_dir: str) -> StreamingQuery:
    writer = stream_clicks(sessions, catalog).writeStream.format("parquet").option("path", f"{out_dir}/clicks")
    return _start(writer, f"{out_dir}/checkpoint-clicks")


def click_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The distinct clicks so far, each with the date of its first shard."""
    return spark.read.parquet(f"{out_dir}/clicks")


def run_click_extraction(spark: SparkSession, sessions_path: str, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Maintains the distinct clicks under ``out_dir/clicks``; returns the table."""
    start_click_extraction(session_stream(spark, sessions_path), catalog, out_dir).awaitTermination()
    return click_table(spark, out_dir).select(*CLICK_KEYS)


def _newest(rows: DataFrame) -> DataFrame:
    """Each batch carries the full current values of the pairs it changed; the newest wins."""
    values = F.max(F.struct("batch_id", "first_sec", "n_purchases", "date")).alias("v")
    return rows.groupBy("client_id", "product_id").agg(values).select("client_id", "product_id", "v.*")


def booking_table(spark: SparkSession, out_dir: str) -> BatchTable:
    return BatchTable(spark, f"{out_dir}/bookings", _newest)


def start_distinct_bookings(sessions: DataFrame, out_dir: str) -> StreamingQuery:
    purchases = product_events(sessions, ACTION_PURCHASE, "date")
    per_pair = purchases.dropDuplicates(["client_id", "product_id", "hit_sec"]).groupBy("client_id", "product_id").agg(
        F.min("hit_sec").alias("first_sec"), F.count(F.lit(1)).alias("n_purchases"), F.max("date").alias("date")
    )
    writer = per_pair.writeStream.outputMode("update").foreachBatch(booking_table(sessions.sparkSession, out_dir).write)
    return _start(writer, f"{out_dir}/checkpoint-bookings")


def run_distinct_bookings(spark: SparkSession, sessions_path: str, out_dir: str) -> DataFrame:
    """Maintains (client_id, product_id, first_sec, n_purchases) of all purchases."""
    start_distinct_bookings(session_stream(spark, sessions_path), out_dir).awaitTermination()
    found = booking_table(spark, out_dir).read()
    if found is None:
        return spark.createDataFrame([], "client_id string, product_id string, first_sec long, n_purchases long")
    return found.select("client_id", "product_id", "first_sec", "n_purchases")


def decayed(later: Column | str, earlier: Column | str, base: float = DECAY_BASE) -> Column:
    """The decay between two seconds."""
    days = (F.col(later) if isinstance(later, str) else later) - (F.col(earlier) if isinstance(earlier, str) else earlier)
    return F.pow(F.lit(float(base)), days.cast("double") / SECONDS_PER_DAY)


def affinity_table(spark: SparkSession, out_dir: str, base: float = DECAY_BASE) -> BatchTable:
    """Parts of affinities: ``part`` is the decayed number of a key's clicks, seen from the second ``ref``.

    Because the decay is a power, the affinity at any anchor is the sum over a key's parts of ``part``
    decayed from ``ref`` to the anchor, so old parts never need rewriting when the anchor moves. ``last`` is
    the latest click among a part's, and among all in merged rows.
    """

    def merge(parts: DataFrame) -> DataFrame:
        latest = parts.agg(F.max("last")).scalar()
        total = F.sum(F.col("part") * decayed(latest, "ref", base)).alias("part")
        return parts.groupBy(*AFFINITY_KEYS).agg(
            F.first(latest).alias("ref"), F.first(latest).alias("last"), total,
            F.max("date").alias("date"), F.max("batch_id").alias("batch_id"),
        )

    return BatchTable(spark, f"{out_dir}/affinity", merge)


def start_decayed_affinity(
    sessions: DataFrame, catalog: DataFrame, out_dir: str, base: float = DECAY_BASE
) -> StreamingQuery:
    table = affinity_table(sessions.sparkSession, out_dir, base)

    # The clicks of a day are seen from its end.
    day_end = F.expr("(hit_sec div 86400 + 1) * 86400").alias("ref")

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = batch.groupBy(*AFFINITY_KEYS, day_end).agg(
            F.sum(decayed(day_end, "hit_sec", base)).alias("part"), F.max("hit_sec").alias("last"), F.max("date").alias("date")
        )
        table.write(parts, batch_id)

    return _start(stream_clicks(sessions, catalog).writeStream.foreachBatch(write), f"{out_dir}/checkpoint-affinity")


def run_decayed_affinity(
    spark: SparkSession,
    sessions_path: str,
    catalog: DataFrame,
    out_dir: str,
    base: float = DECAY_BASE,
) -> DataFrame:
    """Maintains each key's decayed affinity against the moving anchor, an hour after the latest click."""
    start_decayed_affinity(session_stream(spark, sessions_path), catalog, out_dir, base).awaitTermination()
    found = affinity_table(spark, out_dir, base).read()
    if found is None:
        return spark.createDataFrame(
            [], "client_id string, product_id string, country string, affinity double, anchor long"
        )
    anchor = F.col("ref") + F.lit(ANCHOR_OFFSET_SECONDS)
    return found.select(*AFFINITY_KEYS, (F.col("part") * decayed(anchor, "ref", base)).alias("affinity"), anchor.alias("anchor"))
