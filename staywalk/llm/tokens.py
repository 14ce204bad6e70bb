"""Token ids of whole documents, and compact files that hold them in order.

A file row is a block of consecutive documents. Ids are replaced by their frequency rank within the
block (0: the most frequent), so most take one byte. The byte lengths stand apart from the bytes:
each control byte has the lengths of four ranks, two bits each. Reading looks up a control byte's
four lengths in a table and gathers all ranks of a block at once. A block carries its own table of
ids by rank, so it is written in one pass and read without anything else.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywalk.llm.distinct import TEXT_BYTES, DistinctEncoder
from staywalk.llm.texts import slices, texts_of

# A block is closed once it holds this many ids; a document is never split.
BLOCK_TOKENS = 1 << 21

def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    found = np.zeros(256, bool)
    for low, high in ranges:
        found[low : high + 1] = True
    return found


_SPACE = _bytes_in((9, 13), (32, 32))
_LETTER = _bytes_in((65, 90), (97, 122))
_MARK = _bytes_in((33, 47), (58, 64), (91, 96), (123, 126))
_MARK_OR_DIGIT = _MARK | _bytes_in((48, 57))
# Second bytes of the letters U+00C0 to U+00FF, whose first byte is C3; two of these are signs.
_LATIN = _bytes_in((0x80, 0xBF)) & ~_bytes_in((0x97, 0x97), (0xB7, 0xB7))


def _pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of pieces that a byte-level tokenizer encodes alike alone and in their text.

    Texts are cut only where byte-level pre-tokenization is sure to begin a new token: where white
    space follows a letter, digit or mark, where a mark or digit follows a letter, and where a letter
    follows a single line end or a mark other than an apostrophe. Letters beyond Latin are not
    told apart here; text in other scripts is cut at white space after three-byte letters.
    """
    cuts = np.zeros(len(data) + 1, bool)
    if len(data) > 3:
        now, one, two, three = data[3:], data[2:-1], data[1:-2], data[:-3]
        letter = _LETTER[one] | ((two == 0xC3) & _LATIN[one])
        solid = letter | _MARK_OR_DIGIT[one]
        solid |= (one >= 128) & (two >= 128) & (two < 0xC0) & (three >= 0xE4) & (three < 0xEE)
        after_line = (one == 10) & (_LETTER | _MARK_OR_DIGIT)[two]
        cuts[3:-1] = (_SPACE[now] & solid) | (_MARK_OR_DIGIT[now] & letter)
        cuts[3:-1] |= _LETTER[now] & ((_MARK[one] & (one != 39)) | after_line)
    cuts[offsets] = True
    return np.flatnonzero(cuts[:-1])


# Byte-level vocabularies write printable bytes as themselves and the others as U+0100 and up.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_WRITTEN = dict(zip([b for b in range(256) if b not in _PRINTABLE], map(chr, range(256, 512))))
_WRITTEN_WORD = {byte: written for byte, written in _WRITTEN.items() if byte != 10}
_LATIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


class Encoder(DistinctEncoder):
    """Encodes texts with a byte-level tokenizer.

    Where the name of a special token occurs in a document, it stands for that token, as it does for
    the tokenizers library.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        names = sorted((t.content for t in self._tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self._names = set(names)
        # Of names that start at one place, the longest counts.
        self._find_name = re.compile(b"|".join(re.escape(x.encode()) for x in names) or b"(?!)").search

    def encode(self, pieces: list[str]) -> list[list[int]]:
        # A word is one pre-token, so the vocabulary's merges apply to it at once.
        is_word = [_LATIN_WORD(x) is not None and x not in self._names for x in pieces]
        plain = "\n".join(itertools.compress(pieces, is_word))
        if plain.isascii():
            plain = plain.replace(" ", _WRITTEN[32])
        else:
            plain = plain.encode().decode("latin-1").translate(_WRITTEN_WORD)
        merge = self._tokenizer.model.tokenize
        words = iter([[t.id for t in merge(x)] for x in plain.split("\n")])
        others = [x for x, word in zip(pieces, is_word) if not word]
        rest = iter([e.ids for e in self._tokenizer.encode_batch_fast(others, add_special_tokens=False)])
        return [next(words if word else rest) for word in is_word]

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts = _pieces(data, offsets)
        names = np.array(list(self._named(data, offsets)), np.int64).reshape(-1, 2)
        if not len(names):
            return starts
        # A name is a piece of its own, not cut inside.
        before = np.searchsorted(names[:, 0], starts, "right") - 1
        outside = starts[(before < 0) | (starts >= names[before, 1])]
        starts = np.union1d(outside, names)
        return starts[starts < len(data)]

    def _named(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """Where names of special tokens start and end, from left to right."""
        raw, at = memoryview(data), 0
        while found := self._find_name(raw, at):
            end = int(offsets[np.searchsorted(offsets, found.start(), "right")])
            # A name does not go on in the next text.
            found = self._find_name(raw, found.start(), end)
            at = found.end() if found else end
            if found:
                yield found.span()


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer_file: str, with_ids: bool = False) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row, and if wished its ``ids``.

    An id takes two bytes, lowest first, or four if the vocabulary has more than 65,536.
    """
    from tokenizers import Tokenizer

    tokenizer = read_tokenizer(tokenizer_file)
    kind = "<u2" if max(Tokenizer.from_str(tokenizer).get_vocab().values()) < 1 << 16 else "<u4"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer)
        for batch in slices(batches, TEXT_BYTES):
            ids, counts = encode(batch.column("text"))
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(counts)}
            if with_ids:
                own = np.split(ids.astype(kind), np.cumsum(counts)[:-1])
                columns["ids"] = pa.array([x.tobytes() for x in own], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return texts_of(docs).mapInArrow(count, f"doc_id {id_type}, n_tokens long" + ", ids binary" * with_ids)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    sizes = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    padded[: len(ranks)] = sizes
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= sizes[:, None]]
    return control.tobytes(), data.tobytes()


# For each control byte, the byte lengths of its four numbers.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`pack_ranks` packed."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    ends = np.cumsum(lengths, dtype=np.int64)
    stored = np.frombuffer(data, np.uint8)
    ranks = stored[ends - 1].astype(np.uint32)
    for size in (2, 3, 4):
        # The last byte is the highest; shift it up and put the next lower one below.
        longer = np.flatnonzero(lengths >= size)
        ranks[longer] = (ranks[longer] << np.uint32(8)) | stored[ends[longer] - size]
    return ranks


_BLOCKS = (
    "part int, block int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "ids_by_rank binary, control binary, data binary"
)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None) -> None:
    """Writes the ids of every row's whole text to a new folder ``path``, in ascending ``doc_id``.

    ``end_id`` is appended to each document. Rows without a ``doc_id`` come first; of rows with the
    same one, each is written.
    """
    tokenizer = read_tokenizer(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder(tokenizer), TaskContext.get().partitionId()
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        block = before = size = 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate([x[1] for x in held])
            counts = np.bincount(ids)
            by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
            rank = np.zeros(len(counts), np.uint32)
            rank[by_rank] = np.arange(len(by_rank), dtype=np.uint32)
            control, data = pack_ranks(rank[ids])
            row = {
                "part": part, "block": block, "before": before, "n_tokens": len(ids),
                "doc_ids": list(itertools.chain.from_iterable(x[0].to_pylist() for x in held)),
                "lengths": np.concatenate([x[2] for x in held]),
                "ids_by_rank": by_rank.tobytes(), "control": control, "data": data,
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in slices(batches, TEXT_BYTES):
            ids, lengths = encoder(batch.column("text"))
            if end_id is not None:
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                lengths = lengths + 1
            held.append((batch.column("doc_id"), ids, lengths))
            size += len(ids)
            if size >= BLOCK_TOKENS:
                yield close()
                held, block, before, size = [], block + 1, before + size, 0
        if held:
            yield close()

    schema = pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64())]
        + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "lengths")]
        + [(name, pa.binary()) for name in ("ids_by_rank", "control", "data")]
    )
    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a folder of token files: ``doc_id``, ``start`` (the number of ids of
    all documents before it), ``n_tokens``, ``ids`` (unsigned 32-bit little-endian) and
    ``ids_crc32`` (their CRC-32)."""
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    # One row per range of documents, of which there are as many as tasks that wrote.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("_sum"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("before", F.col("before") + F.col("_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("before", "n_tokens", "ids_by_rank", "control", "data")}
                ranks = unpack_ranks(row["control"], row["data"], row["n_tokens"])
                ids = np.frombuffer(row["ids_by_rank"], "<u4")[ranks]
                lengths = batch.column("lengths")[i].values.to_numpy()
                ends = np.cumsum(lengths)
                texts = np.split(ids, ends[:-1])
                for k in range(0, len(lengths), 1024):
                    part, own = slice(k, k + 1024), [x.tobytes() for x in texts[k : k + 1024]]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_ids")[i].values[part], pa.array(row["before"] + (ends - lengths)[part]), pa.array(lengths[part]),
                            pa.array(own, pa.binary()), pa.array([zlib.crc32(x) for x in own], pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids", "ids_crc32"],
                    )

    columns = placed.select("before", "n_tokens", "doc_ids", "lengths", "ids_by_rank", "control", "data")
    return columns.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary, ids_crc32 long")
