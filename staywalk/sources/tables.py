"""Access to the input tables of one data folder, each read with its declared schema."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywalk.sources.catalogs import read_catalog
from staywalk.sources.sessions import latest_shard, read_session_range, read_sessions

AUDIENCE_SCHEMA = T.StructType(
    [T.StructField("clientId", T.StringType()), T.StructField("last_date", T.StringType())]
)
SCORES_SCHEMA = T.StructType(
    [
        T.StructField("clientId", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)
BOOSTER_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("split_value", T.DoubleType()),
        T.StructField("yes_id", T.IntegerType()),
        T.StructField("no_id", T.IntegerType()),
        T.StructField("missing_id", T.IntegerType()),
        T.StructField("leaf_value", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class Tables:
    """The tables of a folder holding ``<name>.parquet`` for each input."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def sessions(self, hit_fields=None) -> DataFrame:
        return read_sessions(self.spark, self.path("web_sessions"), hit_fields)

    def session_range(self, start, end, hit_fields=None) -> DataFrame:
        return read_session_range(self.spark, self.path("web_sessions"), start, end, hit_fields)

    def catalog_main(self) -> DataFrame:
        return read_catalog(self.spark, self.path("catalog_main"))

    def catalog_partner(self) -> DataFrame:
        return read_catalog(self.spark, self.path("catalog_partner"))

    def audience(self) -> DataFrame:
        return self.spark.read.schema(AUDIENCE_SCHEMA).parquet(self.path("audience"))

    def prior_scores(self) -> DataFrame:
        """Earlier propensity export as (client_id, product_id, prediction)."""
        return (
            self.spark.read.schema(SCORES_SCHEMA)
            .parquet(self.path("prior_scores"))
            .select(F.col("clientId").alias("client_id"), "product_id", "prediction")
        )

    def booster_nodes(self) -> DataFrame:
        return self.spark.read.schema(BOOSTER_SCHEMA).parquet(self.path("booster_nodes"))

    def latest_run_date(self):
        """The day after the newest session shard: the latest run date the log supports."""
        latest = latest_shard(self.spark, self.path("web_sessions"))
        if latest is None:
            raise ValueError(f"no session shards under {self.root}")
        return latest + dt.timedelta(days=1)
