"""Prepares a corpus for training: documents in, batches of their token ids out.

``STAGES`` lists the steps. Each is a function of the session, the documents left by the step before
and the data folder. All but the last return documents with the columns they were given. ``run``
applies them in order, writes each result to the shared checkpoint folder, and deletes what it no longer
needs.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywalk.llm import exact, language, near_text, packing, secrets
from staywalk.runtime import materialize, run_steps

# How many times the usual bits for each byte a document in a known language takes at most. In labelled
# documents the most is about twice, and in random letters or another language five times and more.
UNUSUAL = 3.0


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents in a language that the corpus labels.

    Those without any letter go, and those that take far more bits for each byte than labelled documents
    do, such as other languages and random letters.
    """
    whole = docs.withColumn("row", F.struct(*docs.columns))
    model = language.fit_languages(docs, sample_docs=None)
    found = language.identify_languages(whole, model, "row").where(F.col("lang_pred") != language.UNDETERMINED)
    return found.where(F.col("bits") <= UNUSUAL * language.usual_bits(docs, model)).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one of the documents that are equal but for white space.

    Of rows that repeat an id and a text, one stays; rows that repeat an id with other texts are
    documents of their own.
    """
    found = materialize(exact.exact_duplicates(docs).select("doc_id", "text_sha256", "kept"), "copies")
    digest = exact.text_digest(docs["text"])

    def rows_of(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(keys, docs["doc_id"].eqNullSafe(keys["doc_id"]) & (digest == keys["text_sha256"]), how)

    dropped = found.where(~F.col("kept")).select("doc_id", "text_sha256")
    repeated = found.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").drop("count")
    if repeated.isEmpty():
        return rows_of(dropped, "left_anti")
    longest = F.max_by(F.struct(*docs.columns), F.char_length(F.coalesce("text", F.lit(""))))
    one = rows_of(repeated, "left_semi").groupBy("doc_id", digest).agg(longest.alias("row")).select("row.*")
    return rows_of(dropped.unionByName(repeated), "left_anti").unionByName(one)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    dropped = near_text.near_duplicates(docs).where(~F.col("kept"))
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps all documents and masks the credentials in their texts."""
    found = secrets.find_secrets(docs.withColumn("row", F.struct(*docs.columns)), "row")
    masked = found.withColumn("text", secrets.masked(F.col("text"), F.col("spans")))
    new = {"text": F.when(F.col("row.text").isNotNull(), F.col("text")), "n_chars": F.char_length("text").cast("long")}
    return masked.select(*[new.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts the documents' token ids into sequences, and assigns these to batches with little padding."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_tokens=True)


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return run_steps(docs, {name.replace(" ", "-"): partial(stage, spark, data_dir=data_dir) for name, stage in STAGES})
