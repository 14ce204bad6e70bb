"""SentencePiece encoding and decoding of whole texts in a stream.

A text is read character by character. For each position, the pieces that can end there are tried
against the one piece that ended where they begin: merging pairs of pieces, best first, leaves exactly
one way to reach a position. Only positions within the length of the longest piece can be continued,
so a window of that length is kept. Once all its ways go back to one boundary, the ids before that
boundary are final and leave the window. A text of any length thus needs constant memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staywalk.llm.distinct import TEXT_BYTES, DistinctEncoder
from staywalk.llm.texts import slices, texts_of

SPACE = "▁"


class PieceModel(DistinctEncoder):
    """Encodes and decodes with the vocabulary of a SentencePiece model file of merged pairs.

    A space is written as U+2581 and one is put before each text. Characters outside the vocabulary
    become the pieces of their UTF-8 bytes.
    """

    # A model is kept between tasks, so what it remembers takes memory all the time.
    remembered = 250_000

    def __init__(self, model: bytes):
        import sentencepiece

        super().__init__()
        file = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(file.get_piece_size())
        plain = [i for i in every if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i) or file.is_unused(i))]
        self._id_of = {file.id_to_piece(i): i for i in plain}
        self._scores = {file.id_to_piece(i): file.get_score(i) for i in plain}
        self._bytes = [file.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._longest = max(map(len, self._id_of))
        # By their last three characters, the lengths of the pieces, the longest first.
        sizes: dict[str, set[int]] = {}
        for piece in self._id_of:
            if len(piece) > 2:
                sizes.setdefault(piece[-3:], {1, 2}).add(len(piece))
        self._sizes = {ending: tuple(sorted(found, reverse=True)) for ending, found in sizes.items()}
        self._spelled = [b""] * file.get_piece_size()
        for piece, i in self._id_of.items():
            self._spelled[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(self._bytes):
            self._spelled[i] = bytes([byte])
        # For each two bytes, whether the second starts a character and no piece has them in a row.
        self._apart = np.repeat([[b & 0xC0 != 0x80 for b in range(256)]], 256, 0).ravel()
        for i in self._id_of.values():
            spelled = np.frombuffer(self._spelled[i], np.uint8).astype(np.uint16)
            self._apart[(spelled[:-1] << 8) | spelled[1:]] = False
        self._follows = lru_cache(1 << 18)(lambda left, right: self._merged(left + right) == [left, right])
        # A piece that merging leaves whole, or None. It is always the same string, so what follows it is stored once.
        self._whole = lru_cache(1 << 17)(lambda piece: piece if self._merged(piece) == [piece] else None)

    def _merged(self, text: str) -> list[str]:
        """Joins the adjacent pair with the best score, the leftmost first, while there is one."""
        parts = list(text)
        while True:
            pairs = [(-self._scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self._scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def stream(self, text: str) -> Iterator[list[int]]:
        """Ids of a text in which spaces are already written as U+2581, some at a time."""
        # last[k] is the piece that ends k characters after base, where the window begins; last[0] is
        # the piece before the window, which decides what may follow it, and empty at a text's start.
        base, last = 0, [""]
        known, whole, follows, sizes_of = self._id_of, self._whole, self._follows, self._sizes.get
        for end in range(1, len(text) + 1):
            for size in sizes_of(text[end - 3 : end] if end > 2 else "", (2, 1)):
                start = end - size
                if start < base:
                    continue
                piece = text[start:end]
                if piece in known:
                    piece = whole(piece)
                elif size > 1:
                    continue
                if piece:
                    before = last[start - base]
                    if not before or follows(before, piece):
                        last.append(piece)
                        break
            if end - base >= 2 * self._longest and (final := self._agreed(last)):
                yield self._back(last, final)
                base, last = base + final, last[final:]
        yield self._back(last, len(text) - base)

    def _agreed(self, last: list[str]) -> int:
        """The boundary through which the ways to all positions that can be continued go."""
        ends = set(range(len(last) - self._longest, len(last)))
        while len(ends) > 1:
            end = max(ends)
            ends.remove(end)
            ends.add(end - len(last[end]))
        return ends.pop()

    def _back(self, last: list[str], end: int) -> list[int]:
        """Ids of the pieces on the way to ``end``."""
        pieces = []
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        ids = []
        for piece in reversed(pieces):
            ids.extend([self._id_of[piece]] if piece in self._id_of else [self._bytes[b] for b in piece.encode()])
        return ids

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return [list(chain.from_iterable(self.stream(piece.replace(" ", SPACE)))) for piece in pieces]

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        # Characters that no piece has side by side are never merged, so all ways meet between them.
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = self._apart[(data[:-1].astype(np.uint16) << 8) | data[1:]]
        cuts[offsets] = True
        return np.flatnonzero(cuts[:-1])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = pc.replace_substring(texts, SPACE, " ")
        prefix = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ")
        return super().__call__(pc.binary_join_element_wise(prefix.cast(texts.type), texts, pa.scalar("", texts.type)))

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 bytes that ``ids`` stand for, without the space put before the text."""
        return b"".join(map(self._spelled.__getitem__, ids.tolist()))[1:]


@lru_cache(1)
def _loaded(model: bytes) -> PieceModel:
    """One model for all tasks of a Python worker, so that what it has encoded stays known."""
    return PieceModel(model)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``pieces`` (ids as unsigned 32-bit little-endian) of every whole text."""
    with open(model_file, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _loaded(model)
        for batch in slices(batches, TEXT_BYTES):
            ids, counts = encoder(batch.column("text"))
            # Arrow keeps the memory of its tables of distinct pieces, in every worker, unless told to return it.
            pa.default_memory_pool().release_unused()
            own = [x.astype("<u4").tobytes() for x in np.split(ids, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), pa.array(own, pa.binary())], ["doc_id", "n_pieces", "pieces"])

    return texts_of(docs).mapInArrow(encode, "doc_id long, n_pieces long, pieces binary")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """The columns of ``encoded`` and ``text``, read back from ``pieces``.

    The text equals the one encoded, except that U+2581 comes back as a space.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _loaded(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [decoder.decode(np.frombuffer(x, "<u4")) for x in part.column("pieces").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*part.schema.names, "text"])

    return encoded.mapInArrow(decode, "doc_id long, n_pieces long, pieces binary, text string")
