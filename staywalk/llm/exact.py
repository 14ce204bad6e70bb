"""Exact duplicates by naming blocks of text, with DataFrame operations only.

Two documents are equal when their texts are, white space aside. Each text is cut into blocks of a
fixed size. The distinct blocks are sorted within each partition, and a block's name is an integer made of
its partition and its place there. Then adjacent names are paired, and the distinct pairs get names in the same way, until one name is left
of each document. Equal names mean equal texts: blocks are compared by content when they are named,
never by a hash alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywalk.llm.texts import texts_of
from staywalk.runtime import materialize

BLOCK_CHARS = 16_384

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without white space; a null text counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def _blocks(text: Column, size: int) -> Column:
    """Consecutive blocks of ``size`` characters; an empty text is one empty block."""
    return F.when(text == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    )


def _named(keys: DataFrame) -> DataFrame:
    """Adds ``name``, the place of each distinct row in sorted order within its partition."""
    columns = keys.columns
    return keys.distinct().sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id())


def _block_names(texts: DataFrame, size: int) -> DataFrame:
    """``digest`` and ``name`` of every distinct block.

    Rows find their block's name by its SHA-256, so that texts move once. Should two different
    blocks ever share a digest, the job fails instead of merging documents.
    """
    named = _named(texts.select(F.explode(_blocks(F.col("stripped"), size)).alias("block")))
    named = materialize(named.select(F.sha2("block", 256).alias("digest"), "name"), "block-names")
    clash = F.raise_error(F.concat(F.lit("different blocks share the digest "), F.col("digest")))
    return named.groupBy("digest").agg(F.min("name").alias("name"), F.count("*").alias("_n")).select(
        "digest", F.when(F.col("_n") > 1, clash.cast("long")).otherwise(F.col("name")).alias("name")
    )


def document_names(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_chars``, ``text_sha256`` (of the text without white
    space), and its identity, the pair ``level`` and ``name``."""
    texts = texts_of(docs).select(
        "doc_id", F.char_length("text").alias("n_chars"), F.regexp_replace("text", WHITE_SPACE, "").alias("stripped")
    )
    digests = F.transform(_blocks(F.col("stripped"), block_chars), lambda b: F.sha2(b, 256))
    # Ids may repeat or be missing, so rows are told apart by a number, fixed once it is written.
    own = ["row", "doc_id", "n_chars", "text_sha256"]
    number, digest = F.monotonically_increasing_id().alias("row"), F.sha2("stripped", 256).alias("text_sha256")
    rows = materialize(texts.select(number, "doc_id", "n_chars", digest, digests.alias("digests")), "digests")
    rows = rows.select(*own, F.size("digests").alias("left"), F.posexplode("digests").alias("at", "digest"))
    rows = materialize(
        rows.join(_block_names(texts, block_chars), "digest").select(*own, "left", "at", "name"), "names"
    )
    levels, level = [], 0
    while True:
        done = rows.where("left = 1").select(*own, F.lit(level).alias("level"), "name")
        levels.append(done)
        rows = rows.where("left > 1")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, levels).drop("row")
        side = F.when(F.col("at") % 2 == 0, F.col("name")), F.when(F.col("at") % 2 == 1, F.col("name"))
        pairs = rows.groupBy(*own, F.ceil(F.col("left") / 2).alias("left"), F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(side[0]).alias("first"), F.coalesce(F.max(side[1]), F.lit(-1)).alias("second")
        )
        pairs = materialize(pairs, "pairs")
        names = materialize(_named(pairs.select("first", "second")), "pair-names")
        rows = materialize(pairs.join(names, ["first", "second"]).select(*own, "left", "at", "name"), "names")
        level += 1


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Groups equal texts and keeps the longest original of each group.

    One row per row of ``docs``: ``doc_id``, ``keep_id`` (the document that stays: the most characters
    including white space, then the smallest ``doc_id``), ``group_size``, ``kept`` and ``text_sha256``.
    Null texts count as empty, and all empty texts are equal. A row without a ``doc_id`` stays only
    if no other row of its group is as long. Rows that repeat a ``doc_id`` with one text are all kept
    or all dropped; an empty table gives an empty one.
    """
    named = document_names(docs, block_chars)
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id")))
    groups = named.groupBy("level", "name").agg(best["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
