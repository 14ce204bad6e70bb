"""Language identification by how well each language's statistics compress a text.

For every language, counts of the bytes seen after each context of up to three bytes form a context
tree. A byte is coded under its longest known context; where it was never seen there, an escape
code is added and the next shorter context is tried. The language with the shortest exact code for
the whole text wins. Counts are frozen after fitting, so each byte's code length is looked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staywalk.llm.texts import BLOCK, slices, text_bytes, texts_of

# Documents of each language, at most about so many, from which the counts are taken.
SAMPLE_DOCS = 1_000

# Bytes are coded as one of 64 symbols: white space and controls are 0, digits 1, the most frequent
# other bytes (capitals as small letters) 2 to 62, and the rest 63.
SYMBOLS = 64
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``symbol`` maps bytes to symbols; ``row`` maps a context of three symbols to a row of ``bits``,
    which has the code length of each next symbol under each of ``languages``."""

    languages: list[str]
    symbol: np.ndarray
    row: np.ndarray
    bits: np.ndarray


def _folded() -> np.ndarray:
    folded = np.arange(256)
    folded[:33] = 32
    folded[48:58] = 48
    folded[65:91] += 32
    return folded


def _contexts(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The three symbols before each position, as one number; before a text's start stand spaces."""
    context = np.zeros(len(symbols), np.int32)
    before = symbols
    for shift in (0, 6, 12):
        before = np.concatenate([before[:1], before[:-1]])
        before[starts] = 0
        context |= before.astype(np.int32) << shift
    return context


def _starts(offsets: np.ndarray) -> np.ndarray:
    return offsets[:-1][np.diff(offsets) > 0]


def _chances(at: np.ndarray, last: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The chance of each symbol after each context.

    ``last`` came ``n`` times after the context numbered ``at``. ``shorter`` has the chances after the next
    shorter contexts, which hold for symbols that were not seen.
    """
    table = np.bincount(at * SYMBOLS + last, n, shorter.size).reshape(shorter.shape)
    total, kinds = table.sum(1, keepdims=True), (table > 0).sum(1, keepdims=True)
    both = np.maximum(total + kinds, 1)
    return np.where(table > 0, table / both, np.where(total > 0, kinds / both, 1.0) * shorter)


def fit_languages(docs: DataFrame, sample_docs: int | None = SAMPLE_DOCS) -> LanguageModel:
    """Counts contexts in the rows of ``docs`` that have a ``text`` and a ``lang``.

    About ``sample_docs`` documents of each language are read, chosen by a hash of their id, or all with
    None. The model has at most ``SYMBOLS`` ** 3 contexts of each language, however large the table is.
    """
    known = texts_of(docs.where("text is not null and lang is not null"), "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(256, np.uint8), np.zeros(SYMBOLS**3, np.int32), np.zeros((1, SYMBOLS, 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, (sample_docs or sizes[lang]) / sizes[lang]))])
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = known.where(spread < share[F.col("lang")])
    folded = _folded()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Four bytes make a 32-bit number: the context and the byte that follows.
        for batch in slices(batches):
            for lang in batch.column("lang").unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch.column("lang"), lang))
                data, offsets = text_bytes(own.column("text"))
                data = folded[data].astype(np.uint32)
                grams, before = data.copy(), data
                for shift in (8, 16, 24):
                    before = np.concatenate([before[:1], before[:-1]])
                    before[_starts(offsets)] = 32
                    grams |= before << np.uint32(shift)
                values, counts = np.unique(grams, return_counts=True)
                columns = [pa.array([lang] * len(values)), pa.array(values.astype(np.int64)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # The language goes by its number, since rows of Python objects would take many times the room.
    number = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")).alias("number")
    found = counts.select(number, "gram", "n").toArrow()
    language, grams, n = (found[name].to_numpy() for name in found.column_names)
    language, n = language - 1, n.astype(np.float64)

    frequent = np.bincount(grams & 255, n, 256)
    frequent[[32, 48]] = 0
    symbol = np.full(256, SYMBOLS - 1, np.uint8)
    symbol[np.argsort(-frequent, kind="stable")[: SYMBOLS - 3]] = np.arange(2, SYMBOLS - 1)
    symbol[32], symbol[48] = 0, 1
    symbol = symbol[folded]
    coded = [symbol[(grams >> shift) & 255].astype(np.int64) for shift in (24, 16, 8, 0)]

    # Chances after contexts of 0, 1 and 2 symbols, each from the next shorter one.
    last, width = coded[3], len(languages)
    own = [language == k for k in range(width)]
    chance = np.full((1, SYMBOLS, width), 1 / SYMBOLS)
    for order in range(3):
        at = sum((coded[3 - k] << (6 * (k - 1)) for k in range(1, order + 1)), np.zeros(len(last), np.int64))
        shorter = chance[np.arange(SYMBOLS**order) % len(chance)]
        chance = np.stack([_chances(at[x], last[x], n[x], shorter[:, :, k]) for k, x in enumerate(own)], axis=2)

    # Those of 3 symbols are many, so they are turned into code lengths a block at a time.
    seen, at = np.unique((coded[0] << 12) | (coded[1] << 6) | coded[2], return_inverse=True)
    row = np.arange(SYMBOLS**3) % SYMBOLS**2
    row[seen] = SYMBOLS**2 + np.arange(len(seen))
    bits = np.empty((SYMBOLS**2 + len(seen), SYMBOLS, width), np.float32)
    bits[: SYMBOLS**2] = -np.log2(chance)
    for first in range(0, len(seen), SYMBOLS**2):
        block = seen[first : first + SYMBOLS**2] % SYMBOLS**2
        inside = (at >= first) & (at < first + len(block))
        for k in range(width):
            x = own[k] & inside
            longer = _chances(at[x] - first, last[x], n[x], chance[block, :, k])
            bits[SYMBOLS**2 + first :][: len(block), :, k] = -np.log2(longer)
    return LanguageModel(languages, symbol, row.astype(np.int32), bits)


def usual_bits(docs: DataFrame, model: LanguageModel) -> float:
    """The median code length for each byte of all labelled documents with a letter; 0 without one."""
    known = docs.where("text is not null and lang is not null").select("doc_id", "text")
    found = identify_languages(known, model).where(F.col("lang_pred") != UNDETERMINED)
    return found.agg(F.percentile_approx("bits", 0.5)).first()[0] or 0.0


def identify_languages(docs: DataFrame, model: LanguageModel, *keep: str) -> DataFrame:
    """The language of every row's whole text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the probability of that language if all are equally
    likely beforehand), ``bits`` (code length for each byte) and the columns named by ``keep``. A null
    text, one without a letter, or a model without languages gives ``und`` with score 0. Equal code
    lengths go to the language that is first by name.
    """
    texts = texts_of(docs, *keep).withColumn("_letters", F.col("text").rlike(r"\p{L}"))
    kept = [texts.schema[name] for name in ("doc_id", *keep)]

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(model.languages)
        bits = model.bits.reshape(-1, width) if width else model.bits
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            cost = np.zeros((batch.num_rows, width))
            if width and len(data):
                symbols = model.symbol[data]
                contexts = _contexts(symbols, _starts(offsets))
                for at in range(0, len(data), BLOCK // 4):
                    part = slice(at, at + BLOCK // 4)
                    lengths = bits[model.row[contexts[part]] * SYMBOLS + symbols[part]]
                    rows = np.arange(np.searchsorted(offsets, at, "right") - 1, np.searchsorted(offsets, at + len(lengths)))
                    rows = rows[np.diff(offsets)[rows] > 0]
                    cost[rows] += np.add.reduceat(lengths, np.maximum(offsets[rows] - at, 0), axis=0, dtype=np.float64)
            letters = batch.column("_letters").to_numpy(zero_copy_only=False)
            if width:
                best = cost.argmin(1)
                least = cost.min(1)
                chance = 1 / np.exp2(least[:, None] - cost).sum(1)
                names = np.where(letters, np.array(model.languages, object)[best], UNDETERMINED)
            else:
                names, least, chance = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(letters, chance, 0.0)),
                 pa.array(least / np.maximum(np.diff(offsets), 1)), *[batch.column(name) for name in keep]],
                ["doc_id", "lang_pred", "score", "bits", *keep],
            )

    schema = StructType([kept[0]]).add("lang_pred", "string").add("score", "double").add("bits", "double")
    return texts.mapInArrow(classify, StructType([*schema, *kept[1:]]))
