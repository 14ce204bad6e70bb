"""The operators applied to the tables of a data folder, with production parameters.

Every function takes the Spark session and the folder that holds ``<table>.parquet``, reads whole
tables and returns one row per document or vector, unless it says otherwise.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywalk.llm import (
    exact, language, near_text, near_vectors, packing, pieces, quality, repeats, resampling, secrets, tokens, toxicity
)
from staywalk.runtime import work_dir

# The byte-level vocabulary's ids end at 50256, its end-of-text token; this file format's documents
# end with id 2.
DOCUMENT_END = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fixed share of documents to hold out, by their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to files and reads them back: place, number and CRC-32."""
    path = work_dir(spark, "token-files", uuid.uuid4().hex)
    tokens.write_token_files(_table(spark, data_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"), DOCUMENT_END)
    return tokens.read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    return exact.exact_duplicates(_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents to SentencePiece ids and decodes them: numbers and checksums."""
    model = _tokenizer("piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", "n_pieces", F.crc32("pieces").alias("pieces_crc32"), F.sha2("text", 256).alias("text_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: their number by kind, and where they are."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    kinds = [kind for kind, *_ in secrets.KNOWN]

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *map(number, kinds), F.sha2(secrets.span_text(known), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"), number("entropy"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, from statistics of two thirds of the documents."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(_fold(3) != 1))
    return language.identify_languages(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "bits"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of nearly equal embeddings within each label."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token batches of all documents: one row for each sequence."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are nearly equal, and which of each group stays."""
    return near_text.near_duplicates(_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_fold(5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occur in earlier ones."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws a quarter of the documents, those most like the benchmark's texts."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_fold(5) != 0)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")
