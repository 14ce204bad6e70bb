"""The nested web-session log: declared schema and date-range scans.

Every visit is one row; a visit holds repeated hits, and a hit holds repeated products and
repeated (index, value) custom dimensions. The log is read with a declared schema, never an
inferred one, and each job declares only the hit fields it needs so that the Parquet reader skips
the other nested columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywalk.config import as_date

EVENT_INFO = T.StructType(
    [
        T.StructField("eventCategory", T.StringType()),
        T.StructField("eventAction", T.StringType()),
    ]
)
ECOMMERCE_ACTION = T.StructType([T.StructField("action_type", T.StringType())])
PRODUCT = T.StructType([T.StructField("productSKU", T.StringType())])
DIMENSION = T.StructType(
    [T.StructField("index", T.LongType()), T.StructField("value", T.StringType())]
)

HIT_FIELDS = {
    "time": T.LongType(),
    "hitNumber": T.LongType(),
    "eventInfo": EVENT_INFO,
    "eCommerceAction": ECOMMERCE_ACTION,
    "product": T.ArrayType(PRODUCT),
    "customDimensions": T.ArrayType(DIMENSION),
}

VISIT_FIELDS = {
    "date": T.DateType(),
    "clientId": T.StringType(),
    "visitId": T.LongType(),
    "visitStartTime": T.LongType(),
}


def session_schema(hit_fields=None, visit_fields=None) -> T.StructType:
    """The session schema, narrowed to the given visit and hit fields (all by default)."""
    hit_names = list(HIT_FIELDS) if hit_fields is None else list(hit_fields)
    visit_names = list(VISIT_FIELDS) if visit_fields is None else list(visit_fields)
    hit = T.StructType([T.StructField(n, HIT_FIELDS[n]) for n in HIT_FIELDS if n in hit_names])
    fields = [T.StructField(n, VISIT_FIELDS[n]) for n in VISIT_FIELDS if n in visit_names]
    fields.append(T.StructField("hits", T.ArrayType(hit)))
    return T.StructType(fields)


SESSION_SCHEMA = session_schema()

# Hit fields needed by each family of jobs.
CLICK_HIT_FIELDS = ("time", "eCommerceAction", "product")
PAGE_HIT_FIELDS = ("time", "hitNumber", "eventInfo", "customDimensions")
FLAT_HIT_FIELDS = ("time", "hitNumber", "eventInfo", "eCommerceAction", "product")


def read_sessions(spark: SparkSession, path: str, hit_fields=None) -> DataFrame:
    """Reads the session log at ``path`` (a file or a date-partitioned folder)."""
    return spark.read.schema(session_schema(hit_fields)).parquet(path)


def latest_shard(spark: SparkSession, path: str) -> dt.date | None:
    """The newest shard date of the log at ``path``, without reading its rows.

    It comes from the partition names of a folder partitioned by date, or else from the statistics in
    the footers of the Parquet files, which Spark's newer file source can use for a maximum. That source
    is switched on in a session of its own.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.sources.useV1SourceList", "")
    own.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return read_sessions(own, path, hit_fields=()).agg(F.max("date")).first()[0]


def scan_date_range(sessions: DataFrame, start, end) -> DataFrame:
    """Visits of the shards from ``start`` to ``end``, both inclusive.

    On a log partitioned by ``date`` this prunes whole shards; on Parquet files it becomes a pushed
    row-group filter.
    """
    return sessions.where(F.col("date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def read_session_range(spark: SparkSession, path: str, start, end, hit_fields=None) -> DataFrame:
    return scan_date_range(read_sessions(spark, path, hit_fields), start, end)
