"""Removes passages that occur before, found by hashing runs of consecutive sentences.

From every sentence starts a run of several sentences that reaches a least number of words. Runs
with equal words are repeats, across documents and within one. Every repeat but the first, in order
of ``doc_id`` and position, is removed, sentence by sentence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywalk.llm.texts import mix, run_hashes, slices, text_bytes, texts_of, words
from staywalk.runtime import materialize

# A run has at least two sentences and so many words. One sentence of twice as many is a run too.
RUN_WORDS = 20

_ENDS = np.zeros(256, bool)
_ENDS[[10, 33, 46, 63]] = True


def _sentences(texts: pa.Array):
    """Words of all texts; the index of each sentence's first word, with the number of words last;
    and the index of each text's first sentence, with their number last.

    A sentence ends at a full stop, exclamation mark, question mark or line end.
    """
    data, offsets = text_bytes(texts)
    found = words(data, offsets)
    marks = np.concatenate([[0], np.cumsum(_ENDS[data])])
    new = np.zeros(len(found.starts) + 1, bool)
    new[1:-1] = marks[found.starts[1:]] > marks[found.ends[:-1]]
    new[found.first] = True
    new[-1] = True
    first_word = np.flatnonzero(new)
    return data, offsets, found, first_word, np.searchsorted(first_word, found.first)


def _runs(docs: DataFrame, run_words: int) -> DataFrame:
    """Every run: a 96-bit hash of its words, its document, first sentence and end sentence."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            _, _, found, first_word, first = _sentences(batch.column("text"))
            n = len(first_word) - 1
            doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
            at, begin = np.arange(n), first_word[:-1]
            end = np.searchsorted(first_word, begin + run_words)
            alone = np.diff(first_word) >= 2 * run_words
            end = np.where(alone, at + 1, np.maximum(end, at + 2))
            whole = np.flatnonzero(end <= first[1:][doc]) if n else at
            doc, end = doc[whole], end[whole]
            run = run_hashes(found.hashes, begin[whole], first_word[end])
            other = mix(run_hashes(mix(found.hashes + np.uint64(1)), begin[whole], first_word[end])) >> np.uint64(32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(mix(run).view(np.int64)), pa.array(other.astype(np.uint32).view(np.int32)), batch.column("doc_id").take(pa.array(doc)),
                 pa.array((whole - first[doc]).astype(np.int32)), pa.array((end - first[doc]).astype(np.int32))],
                ["run", "run2", "doc_id", "first", "end"],
            )

    return texts_of(docs).mapInArrow(hashes, "run long, run2 int, doc_id long, first int, end int")


def remove_repeats(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Removes the sentences of every repeated run but the first.

    One row per row of ``docs``: ``doc_id``, ``text`` without those sentences, ``n_sentences`` before and
    ``n_removed``. A null or empty text stays empty, and a text shorter than a run stays as it is. A
    row without an id counts as the first and stays whole. Rows that repeat an id are treated as one
    document.
    """
    runs = _runs(docs, run_words)
    key = ["run", "run2"]
    repeated = runs.groupBy(*key).agg(F.min(F.struct("doc_id", "first")).alias("origin"), F.count("*").alias("n"))
    later = runs.join(repeated.where("n > 1").select(*key, "origin"), key).where(F.struct("doc_id", "first") != F.col("origin"))
    # A document has at most one run for each of its sentences.
    covered = materialize(later.groupBy("doc_id").agg(F.collect_set(F.struct("first", "end")).alias("covered")), "covered")
    rows = texts_of(docs).join(covered, "doc_id", "left")
    rows = rows.select("doc_id", "text", F.col("covered.first").alias("first"), F.col("covered.end").alias("end"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            data, offsets, found, first_word, first = _sentences(batch.column("text"))
            texts, removed = [], []
            for i in range(batch.num_rows):
                text = data[offsets[i] : offsets[i + 1]]
                n, starts = first[i + 1] - first[i], batch.column("first")[i].as_py()
                if not starts:
                    texts.append(text.tobytes())
                    removed.append(0)
                    continue
                depth = np.zeros(n + 1, np.int64)
                np.add.at(depth, np.minimum(starts, n), 1)
                np.add.at(depth, np.minimum(batch.column("end")[i].as_py(), n), -1)
                gone = np.cumsum(depth)[:-1] > 0
                # A sentence reaches to the first word of the next one.
                edges = found.starts[first_word[first[i] : first[i + 1]]] - offsets[i]
                edges = np.append(edges, len(text))
                edges[0] = 0
                texts.append(text[~np.repeat(gone, np.diff(edges))].tobytes())
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(first)), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_sentences", "n_removed"],
            )

    return rows.mapInArrow(cut, "doc_id long, text string, n_sentences long, n_removed long")
