"""Batches of token sequences with as little padding as possible.

Sequences are padded to the bound of their length bucket. Dynamic programming over the histogram of
all lengths finds the bounds with the least total padding. Each bucket is then cut into batches that
hold at most a given number of tokens, padding included.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywalk.llm.counting import running_total
from staywalk.llm.tokens import count_tokens
from staywalk.runtime import materialize

MAX_LENGTH = 2_048
BUCKETS = 16
BATCH_TOKENS = 65_536


def bucket_bounds(counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` ascending bounds that minimise total padding.

    ``counts[i]`` sequences have length i. The last bound is the greatest length that occurs.
    """
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return []
    n = np.concatenate([[0], np.cumsum(counts[lengths])]).astype(np.float64)
    # least[j]: the padded tokens of the j shortest lengths in the buckets so far.
    least = np.full(len(lengths) + 1, np.inf)
    least[0] = 0
    choices = []
    for _ in range(min(buckets, len(lengths))):
        choice, longer = np.zeros(len(least), np.int64), np.full(len(least), np.inf)
        longer[0] = 0
        for j in range(1, len(least)):
            padded = least[:j] + lengths[j - 1] * (n[j] - n[:j])
            choice[j] = padded.argmin()
            longer[j] = padded[choice[j]]
        least = longer
        choices.append(choice)
    bounds, j = [], len(lengths)
    for choice in reversed(choices):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = choice[j]
    return bounds[::-1]


def pack_lengths(
    lengths: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """Assigns every document of ``lengths(doc_id, n_tokens)`` to batches.

    A document longer than ``max_length`` tokens becomes several sequences, of which only the last is
    shorter. One row per sequence: ``doc_id``, ``offset`` (of its first token in the document),
    ``length``, ``padded_length`` (the bound of its bucket) and ``batch``. If ``lengths`` has the documents'
    ``ids`` too (of any width), ``tokens`` holds those of the sequence. An empty document has one
    sequence of length 0. Sequences of a bucket are in order of ``doc_id``; rows that repeat one are
    separate documents.
    """
    if batch_tokens < max_length:
        raise ValueError("a batch must hold at least one sequence of the greatest length")
    offsets = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_tokens") - 1, F.lit(0)), F.lit(max_length).cast("long"))
    ids = [name for name in ("ids",) if name in lengths.columns]
    sequences = lengths.select("doc_id", "n_tokens", *ids, F.explode(offsets).alias("offset"))
    length = F.least(F.col("n_tokens") - F.col("offset"), F.lit(max_length))
    width = F.expr("length(ids) div greatest(n_tokens, 1)")
    tokens = [F.substring("ids", (F.col("offset") * width + 1).cast("int"), (length * width).cast("int")).alias("tokens") for _ in ids]
    sequences = sequences.select("doc_id", "offset", length.alias("length"), *tokens)
    # One row for each length up to max_length.
    counts = np.zeros(max_length + 1, np.int64)
    for row in sequences.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    bounds = bucket_bounds(counts, buckets)
    if not bounds:
        bounds = [0]
    # For each bucket: bound, sequences of a batch, sequences and batches of all buckets before.
    table, rows, batches = [], 0, 0
    for low, bound in zip([-1, *bounds], bounds):
        held, size = int(counts[low + 1 : bound + 1].sum()), batch_tokens // max(bound, 1)
        table.append((bound, size, rows, batches))
        rows, batches = rows + held, batches + -(-held // size)

    def of_bucket(column: int):
        chosen = F.lit(table[-1][column]).cast("long")
        for row in reversed(table[:-1]):
            chosen = F.when(F.col("length") <= row[0], F.lit(row[column]).cast("long")).otherwise(chosen)
        return chosen

    placed = sequences.withColumn("padded_length", of_bucket(0))
    numbered = running_total(placed, [F.col("padded_length"), F.col("doc_id"), F.col("offset")], F.lit(1), "_number")
    batch = of_bucket(3) + F.floor((F.col("_number") - of_bucket(2)) / of_bucket(1))
    return numbered.select("doc_id", "offset", "length", "padded_length", batch.alias("batch"), *["tokens" for _ in ids])


def pack_documents(docs: DataFrame, tokenizer_file: str, with_tokens: bool = False, **limits: int) -> DataFrame:
    """:func:`pack_lengths` for the whole texts of ``docs``, measured in tokens, which are returned if wished."""
    return pack_lengths(materialize(count_tokens(docs, tokenizer_file, with_tokens), "lengths"), **limits)
