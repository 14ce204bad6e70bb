"""Encoding of texts whose pieces recur: each distinct piece is encoded once."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from staywalk.llm.texts import text_bytes

# Text that is encoded at once.
TEXT_BYTES = 1 << 22


class DistinctEncoder:
    """Encodes the texts of a batch from the ids of their pieces.

    A subclass says where texts can be cut without a change of ids, and encodes pieces.
    """

    # Distinct pieces whose ids an encoder remembers before it starts afresh.
    remembered = 1_000_000

    def __init__(self):
        self._forget()

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where pieces start in the bytes of all texts; every text starts a piece."""
        raise NotImplementedError

    def encode(self, pieces: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._ids, self._lengths = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """The place of each piece in the remembered table; encodes those not yet in it."""
        if len(self._number) > self.remembered:
            self._forget()
        known = self._number
        new = [x for x in pieces if x not in known]
        if new:
            found = self.encode(new)
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(lengths.sum()))
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self._ids = np.concatenate([self._ids, ids])
            self._lengths = np.concatenate([self._lengths, lengths])
        return np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        data, offsets = text_bytes(texts)
        starts = self.cut(data, offsets)
        ends = np.append(starts, len(data)).astype(np.int32)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data)).dictionary_encode()
        codes = self._numbers(pieces.dictionary.to_pylist())[pieces.indices.to_numpy(zero_copy_only=False)]
        sizes = self._lengths[codes]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        first = np.cumsum(self._lengths) - self._lengths
        at = np.repeat(first[codes] - upto[:-1], sizes) + np.arange(upto[-1])
        return self._ids[at], np.diff(upto[np.searchsorted(starts, offsets)])
