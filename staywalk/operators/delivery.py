"""Cutting ranked lists into payload batches and handing each batch to a sender.

Batches follow the audience's priority order: the newest-active clients go first. A batch is a
JSON object mapping each client id to its list. Sending is a side effect owned by the caller:
the job gives a ``sender`` each payload with a stable idempotency key ``(run_key, batch)``,
pauses between sends, records every outcome and never resends a batch that a previous attempt
already logged as sent. Payloads that only go to a folder are written by Spark's tasks instead.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywalk.config import BATCH_SIZE, PAUSE_SECONDS
from staywalk.operators.ordering import global_row_number

LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("offset", T.LongType()),
        T.StructField("n_clients", T.LongType()),
        T.StructField("response", T.StringType()),
        T.StructField("sent", T.BooleanType()),
    ]
)


def assign_batches(recos: DataFrame, priority: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Adds the audience ``position`` and ``batch = rank div size`` in position order."""
    placed = recos.join(priority.select("client_id", "position"), "client_id", "inner")
    ranked = global_row_number(placed, ["position"], "_rank", start=0)
    return ranked.select(
        "client_id", "reco", "position", F.floor(F.col("_rank") / F.lit(size)).cast("long").alias("batch")
    )


def json_payloads(batched: DataFrame) -> DataFrame:
    """One row per batch: ``payload`` is a JSON object of client id -> list, keys ascending.

    A batch holds at most the batch size of clients, so gathering one batch into a row is
    bounded.
    """
    entries = batched.select("batch", F.struct(F.col("client_id").alias("k"), F.col("reco").alias("v")).alias("e"))
    return entries.groupBy("batch").agg(
        F.array_sort(F.collect_list("e")).alias("entries")
    ).select(
        "batch",
        F.size("entries").cast("long").alias("n_clients"),
        F.to_json(F.map_from_entries("entries")).alias("payload"),
    )


Sender = Callable[[str, str], str]


@dataclass(frozen=True)
class Outbox:
    """A folder that takes the payloads as files, for a separate uploader.

    It may be on any storage that Spark can write to. Order and pauses mean nothing to it, so Spark's
    tasks write the files, each batch in a folder named by its idempotency key. Writing a key again
    replaces its file.
    """

    folder: str


def read_delivery_log(spark, log_dir: str) -> DataFrame | None:
    """The recorded outcomes under ``log_dir`` (one folder per batch), or None before any."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(log_dir)
    except AnalysisException:
        return None


def _sent_batches(spark, log_dir: str) -> dict[int, str]:
    logged = read_delivery_log(spark, log_dir)
    if logged is None:
        return {}
    return {int(r["batch"]): r["response"] for r in logged.where("sent").select("batch", "response").collect()}


def _record(spark, log_dir: str, entry: dict) -> None:
    frame = delivery_log_frame(spark, [entry]).coalesce(1)
    frame.write.mode("overwrite").parquet(f"{log_dir.rstrip('/')}/batch-{entry['batch']:09d}")


def deliver_batches(
    payloads: DataFrame,
    sender: Sender,
    run_key: str,
    log_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
    pause_seconds: float = PAUSE_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> list[dict]:
    """Sends every batch once, in batch order, and returns one log entry per batch.

    Payloads are fetched one batch at a time. With ``log_dir`` each outcome is recorded as soon
    as it is known, and batches already recorded as sent are skipped, so a stopped delivery can
    be restarted without sending anything twice. A failing send is logged with its error and not
    retried; later batches still go out. The pause applies between two sends, not after the last.
    """
    spark = payloads.sparkSession
    done = _sent_batches(spark, log_dir) if log_dir else {}
    log: list[dict] = []
    sent_any = False
    for row in payloads.orderBy("batch").toLocalIterator():
        batch = int(row["batch"])
        entry = {"batch": batch, "offset": batch * batch_size, "n_clients": int(row["n_clients"])}
        if batch in done:
            log.append({**entry, "response": done[batch], "sent": True})
            continue
        if sent_any and pause_seconds > 0:
            sleep(pause_seconds)
        try:
            response, ok = str(sender(f"{run_key}-{batch}", row["payload"])), True
        except Exception as err:  # the log keeps the error text; delivery goes on
            response, ok = f"error: {type(err).__name__}: {err}", False
        sent_any = True
        entry = {**entry, "response": response, "sent": ok}
        if log_dir:
            _record(spark, log_dir, entry)
        log.append(entry)
    return log


def store_batches(
    payloads: DataFrame, outbox: Outbox, run_key: str, log_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Writes every batch that the log does not record as sent, then its log row; returns the whole log.

    A run that stops before the log is written stores the same files again.
    """
    spark = payloads.sparkSession
    logged = read_delivery_log(spark, log_dir)
    if logged is not None:
        payloads = payloads.join(logged.where("sent").select("batch"), "batch", "left_anti")
    key = F.concat(F.lit(f"{run_key}-"), F.col("batch"))
    writer = payloads.select(key.alias("key"), "payload").write.mode("overwrite").partitionBy("key")
    writer.option("partitionOverwriteMode", "dynamic").text(outbox.folder)
    response = F.to_json(F.struct(F.lit("stored").alias("status"), F.col("n_clients").alias("clients")))
    rows = payloads.select(
        "batch", (F.col("batch") * batch_size).alias("offset"), "n_clients", response.alias("response"), F.lit(True).alias("sent")
    )
    rows.write.mode("append").parquet(log_dir)
    return read_delivery_log(spark, log_dir)


def deliver(
    payloads: DataFrame,
    receiver: Sender | Outbox,
    run_key: str,
    log_dir: str,
    batch_size: int = BATCH_SIZE,
    pause_seconds: float = PAUSE_SECONDS,
) -> DataFrame:
    """Hands every batch of a stored table to ``receiver`` once; returns the log, one row for each batch.

    A sender gets them in order with pauses, from the driver. An outbox is written by tasks.
    """
    if isinstance(receiver, Outbox):
        return store_batches(payloads, receiver, run_key, log_dir, batch_size)
    log = deliver_batches(payloads, receiver, run_key, log_dir, batch_size, pause_seconds)
    return delivery_log_frame(payloads.sparkSession, log)


def delivery_log_frame(spark, log: list[dict]) -> DataFrame:
    rows = [(e["batch"], e["offset"], e["n_clients"], e["response"], e["sent"]) for e in log]
    return spark.createDataFrame(rows, LOG_SCHEMA)
