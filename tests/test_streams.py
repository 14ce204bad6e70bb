"""Streams that stop between files end with the same tables as one run over the whole log."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staywalk.operators.clickstream import purchase_events
from staywalk.plans import jobs
from staywalk.runtime import folder_names, session_for
from staywalk.sources.sessions import CLICK_HIT_FIELDS
from staywalk.sources.tables import Tables
from staywalk.streaming import batches, shards
from staywalk.streaming import sessions as st


@pytest.mark.parametrize("job", ["clicks", "bookings", "affinity"])
def test_stops_between_files_change_nothing(spark, data_root, scratch, job):
    tables = Tables(spark, f"{data_root}/sf0.001")
    log = spark.read.parquet(tables.path("web_sessions"))
    catalog = tables.catalog_main().selectExpr("PropertyCode as product_id", "Country as country").distinct()

    def run(path, out):
        if job == "bookings":
            return st.run_distinct_bookings(spark, path, out)
        start = st.run_click_extraction if job == "clicks" else st.run_decayed_affinity
        return start(spark, path, catalog, out)

    def rows(table):
        values = [F.round(c, 9).alias(c) if kind == "double" else F.col(c) for c, kind in table.dtypes]
        return sorted(map(repr, table.select(*values).collect()))

    for part in range(3):
        own = log.where(F.pmod(F.xxhash64("visitId"), F.lit(3)) == part)
        # Rows that arrive twice count once.
        own.unionByName(log.limit(20)).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        stopped = run(f"{scratch}/log", f"{scratch}/stopped")
    found = rows(stopped)
    assert found and found == rows(run(f"{scratch}/log", f"{scratch}/whole"))


def test_results_after_each_shard_do_not_depend_on_stops(spark, data_root, scratch):
    tables = Tables(spark, f"{data_root}/sf0.001")
    log = tables.sessions(CLICK_HIT_FIELDS)
    days = sorted(r.date for r in log.select("date").distinct().collect())[-6:]
    log = log.where(F.col("date").isin(days))
    # Made up: the first day's visits arrive again in the last shard, and add nothing.
    log = log.unionByName(log.where(F.col("date") == days[0]).withColumn("date", F.lit(days[-1])))
    catalog = tables.catalog_main().selectExpr("PropertyCode as product_id", "Country as country").distinct()
    results = []
    for stops in (0, 3):
        out = f"{scratch}/{stops}"
        found = shards.run_with_stops(log, catalog, out, stops)
        results.append([(*r[:5], pytest.approx(r.affinity), r.anchor) for r in shards.results_by_shard(spark, found, out).orderBy("date").collect()])
    assert results[0] == results[1] and [r[0] for r in results[0]] == days and results[0][-1][1] > 0
    for one, two in zip(results[0], results[0][1:]):
        assert all(a <= b for a, b in zip(one[1:5], two[1:5]))
    whole = st.run_decayed_affinity(spark, f"{scratch}/0/log", catalog, f"{scratch}/whole")
    assert whole.agg(F.count("*"), F.sum("affinity"), F.max("anchor")).first() == tuple(results[0][-1][4:])


def test_tasks_share_the_file_of_a_large_shard(spark, scratch):
    # Made-up visits of two days.
    hits = "array(named_struct('time', id, 'product', array(named_struct('productSKU', sha2(string(id), 256))))) as hits"
    log = spark.range(120_000).selectExpr("date_add(date'2026-01-01', int(id % 2)) as date", "string(id) as clientId", hits)
    days = sorted(r.date for r in log.select("date").distinct().collect())
    shards.write_shards(log, days, f"{scratch}/log")
    for day in days:
        (file,) = glob.glob(f"{scratch}/log/date={day}/*.parquet")
        assert pq.ParquetFile(file).num_row_groups > 1


def test_state_is_kept_on_disk(spark, data_root, scratch):
    path = f"{data_root}/sf0.001/web_sessions.parquet"
    st.run_distinct_bookings(session_for(spark, path), path, scratch)
    assert glob.glob(f"{scratch}/checkpoint-bookings/state/**/*.changelog", recursive=True)


def test_a_replaced_log_gives_its_own_result(spark, data_root, scratch):
    log = spark.read.parquet(f"{data_root}/sf0.001/web_sessions.parquet")
    path = f"{scratch}/data/web_sessions.parquet"
    sizes = []
    for part in (log, log.limit(200)):
        part.coalesce(1).write.mode("overwrite").parquet(path)
        found = jobs.stream_distinct_bookings(spark, f"{scratch}/data")
        expected = purchase_events(spark.read.parquet(path)).select("client_id", "product_id").distinct()
        assert found.count() == expected.count()
        sizes.append(found.count())
    assert sizes[0] > sizes[1]


def test_merged_batches_hold_the_same_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "MERGED_AFTER", 3)

    def newest(rows):
        return rows.groupBy("k").agg(F.max(F.struct("batch_id", "v")).alias("x")).select("k", "x.*")

    table = batches.BatchTable(spark, f"{scratch}/table", newest)
    assert table.read() is None
    for i in range(8):
        table.write(spark.createDataFrame([("a", i), (f"b{i % 2}", i)], "k string, v long"), i)
        expected = {"a": i, f"b{i % 2}": i} | ({f"b{(i - 1) % 2}": i - 1} if i else {})
        assert {r.k: r.v for r in table.read().collect()} == expected
    assert folder_names(spark, f"{scratch}/table/merged") == ["000000000002", "000000000005"]
