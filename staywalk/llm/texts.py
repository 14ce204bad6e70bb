"""Texts of an Arrow batch as one array of UTF-8 bytes, and hashes of their words and shingles.

Working on the bytes of many documents at once keeps the cost per byte near that of a few numpy
operations, whatever the number of documents. Temporary arrays cover at most ``BLOCK`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 20
SHINGLE_WORDS = 5

_ODD = 0x9E3779B97F4A7C15
_U = np.uint64


def texts_of(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and ``text`` of every row (null text: empty), with the further columns named."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (with the total length last)."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 * BLOCK, max_rows: int = 4096):
    """Cuts batches into smaller ones of about ``max_bytes`` of text; a text is never cut."""
    for batch in batches:
        _, offsets = text_bytes(batch.column("text"))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), first + max_rows, batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    return h ^ (h >> _U(29))


def _powers(base: int) -> np.ndarray:
    powers = np.full(BLOCK + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


_POWERS, _INVERSES = _powers(_ODD), _powers(pow(_ODD, -1, 1 << 64))

# A random 64-bit value for each byte; capital and small ASCII letters share theirs.
_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]

# Letters, digits and every byte of a non-ASCII character belong to words.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def run_hashes(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[first:end]`` that depends on the values and their order."""
    powers = _POWERS if len(values) <= BLOCK else np.cumprod(np.full(len(values), _ODD, np.uint64))
    inverses = _INVERSES if len(values) <= BLOCK else np.cumprod(np.full(len(values) + 1, pow(_ODD, -1, 1 << 64), np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[: len(values)])])
    return (sums[end] - sums[first]) * inverses[first]


@dataclass
class Words:
    """Words of several documents in order: hash, first byte, end byte; ``first[d]`` is the index
    of document d's first word, with the number of all words last."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, prefix: int | None = None) -> Words:
    """Hashes of all words, without regard to ASCII case and to what stands between words.

    With ``prefix``, only the first so many bytes of each word count.
    """
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    inside = _IN_WORD[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | cuts[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | cuts[1:])) + 1
    if prefix:
        ends = np.minimum(ends, starts + prefix)
    hashes = np.zeros(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        # As many whole words as fit a block; a longer word is hashed in parts of a block each.
        begin = starts[done]
        upto = max(int(np.searchsorted(ends, begin + BLOCK, "right")), done + 1)
        part = slice(done, upto)
        if ends[upto - 1] - begin > BLOCK:
            for at in range(begin, ends[done], BLOCK):
                piece = _BYTE_VALUES[data[at : min(at + BLOCK, ends[done])]]
                hashes[done] = mix(hashes[done : done + 1] + (piece * _POWERS[: len(piece)]).sum())[0]
        else:
            values = _BYTE_VALUES[data[begin : ends[upto - 1]]]
            hashes[part] = run_hashes(values, starts[part] - begin, ends[part] - begin)
        done = upto
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets))


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the document of each.

    A document with fewer words has one shingle of all its words; one without words has none.
    """
    n = len(found.hashes)
    counts = np.diff(found.first)
    doc = np.repeat(np.arange(len(counts)), counts)
    end = np.repeat(found.first[1:], counts)
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        inside = at + i < end
        word = np.zeros(n, np.uint64)
        word[: max(n - i, 0)] = found.hashes[i:]
        total = (total * _U(_ODD) + np.where(inside, word, _U(0))) if i else word
    whole = (at + size <= end) | (at == np.repeat(found.first[:-1], counts))
    return mix(total[whole]), doc[whole]
