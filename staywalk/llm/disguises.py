"""Puts the likeliest letters in place of disguised words, such as 1d10t, s.t.u.p.i.d or iidiioott.

A disguised word passed a noisy channel: each of its characters may stand for several letters, for any
letter, or for none. These readings form a lattice. The Viterbi algorithm finds the best ones under a
character language model of the whole corpus, and the first of them that is a word is taken. Writing that
is a word as it stands is no disguise.

Most text is quickly told apart: a disguise has the same skeleton as its word, which is what is left when
letters and signs that can stand for each other are made equal and repeated ones are merged.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywalk.llm.texts import slices, text_bytes, texts_of

# Letters that a sign may stand for. A star between letters may be any letter.
DISGUISES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
ANY = "*"
SEPARATORS = ".*_- "

# Costs in bits: a sign read as a letter, a star read as one, a repeated letter or separator dropped.
AS_LETTER, AS_ANY, DROPPED = 1.0, 4.7, 0.5
# Readings kept for each pair of last letters.
READINGS = 16
# Longer writing is never a disguised word.
LONGEST = 40
# Pieces of text that are remembered, each of at most LONGEST characters.
REMEMBERED = 100_000

_SIGN = "A-Za-z0-9@$!|+"
# Letters and signs, with single separators between them.
_WRITING = re.compile(rf"(?<!\w)[{_SIGN}]++(?:[.*_-][{_SIGN}]++)*+(?!\w)")
# At least four single characters with one or two spaces between them.
_SPACED = re.compile(rf"(?<!\S)[{_SIGN}](?: {{1,2}}[{_SIGN}]){{3,}}+(?!\S)")
_SKELETON = str.maketrans({**{sign: letters[0] for sign, letters in DISGUISES.items()}, "l": "i", **dict.fromkeys(SEPARATORS, None)})

# Symbols of the language model: 0 is all that is no letter, 1 to 26 are a to z, 27 any other letter.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = 27


def fit_letters(docs: DataFrame) -> np.ndarray:
    """Bits of each letter after the two symbols before it, counted over all rows of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(28**3, np.int64)
        for batch in slices(batches, 1 << 20):
            symbols = _SYMBOL[text_bytes(batch.column("text"))[0]]
            if len(symbols) > 2:
                total += np.bincount((symbols[:-2] * 28 + symbols[1:-1]) * 28 + symbols[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = texts_of(docs).select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    found, table = counts.toPandas(), np.full(28**3, 0.1)
    table[found["gram"].to_numpy(np.int64)] += found["n"].to_numpy(np.float64)
    table = table.reshape(28, 28, 28)
    return -np.log2(table / table.sum(2, keepdims=True))


def skeleton(writing: str) -> str:
    return re.sub(r"(.)\1+", r"\1", writing.translate(_SKELETON))


class Restorer:
    """Restores disguised ``words`` (in small letters) under the language model ``bits``."""

    def __init__(self, bits: np.ndarray, words: Iterable[str]):
        self._bits = bits.tolist()
        self._words = frozenset(words)
        self._skeletons = frozenset(map(skeleton, self._words))
        self._longest = max(map(len, self._words), default=0)
        self._known: dict[str, str] = {}

    def __call__(self, text: str) -> str:
        known, pieces = self._known, _SPACED.sub(self._spaced, text).split(" ")
        return " ".join([known[x] if x in known else self._piece(x) for x in pieces])

    def _piece(self, piece: str) -> str:
        restored = _WRITING.sub(self._written, piece)
        if len(piece) <= LONGEST:
            if len(self._known) >= REMEMBERED:
                self._known.clear()
            self._known[piece] = restored
        return restored

    def _written(self, found: re.Match) -> str:
        """A writing as a whole, then without signs around it, then each part between separators."""
        whole = found[0]
        if len(whole) <= LONGEST:
            core = whole.strip("!|+$@*")
            for part in (whole, core):
                word = self.word(part.lower())
                if word:
                    return whole.replace(part, word) if part else whole
        parts = re.split("([.*_-])", whole)
        if len(parts) == 1:
            return whole
        return "".join(self.word(x.lower()) or x if 1 < len(x) <= LONGEST else x for x in parts)

    def _spaced(self, found: re.Match) -> str:
        """Spaced characters, with the longest words among them put together."""
        characters, done, at = found[0].split(), [], 0
        while at < len(characters):
            for end in range(min(len(characters), at + self._longest + 4), at + 2, -1):
                word = self.word(" ".join(characters[at:end]).lower())
                if word:
                    done.append(word)
                    at = end
                    break
            else:
                done.append(characters[at])
                at += 1
        return " ".join(done) if len(done) < len(characters) else found[0]

    def _possible(self, writing: str) -> bool:
        """Whether a word has the skeleton of ``writing``, with any letter for one star."""
        before, star, after = writing.partition(ANY)
        return skeleton(writing) in self._skeletons or bool(star and before and after) and any(
            skeleton(before + letter + after) in self._skeletons for letter in string.ascii_lowercase
        )

    def word(self, writing: str) -> str | None:
        """The likeliest word that ``writing`` may stand for; None if it is one itself or stands for none."""
        if not writing or writing in self._words or not self._possible(writing):
            return None
        return next((x for x in self.readings(writing) if x in self._words), None)

    def readings(self, writing: str) -> list[str]:
        """The likeliest readings of ``writing``, best first."""
        # The best ways to each pair of last symbols, with their costs.
        ways: dict[tuple[int, int], list[tuple[float, str]]] = {(0, 0): [(0.0, "")]}
        for at, character in enumerate(writing):
            read = [(x, AS_LETTER) for x in DISGUISES.get(character, "")]
            if character == ANY and 0 < at < len(writing) - 1:
                read = [(x, AS_ANY) for x in string.ascii_lowercase]
            elif character.isalpha():
                read = [(character, 0.0)]
            after: dict[tuple[int, int], dict[str, float]] = {}
            for (one, two), held in ways.items():
                row = self._bits[one][two]
                for cost, letters in held:
                    options = [((two, ord(x) - 96), cost + more + row[ord(x) - 96], letters + x) for x, more in read]
                    if character in SEPARATORS or any(ord(x) - 96 == two for x, _ in read):
                        options.append(((one, two), cost + DROPPED, letters))
                    for state, total, reading in options:
                        best = after.setdefault(state, {})
                        best[reading] = min(total, best.get(reading, total))
            ways = {state: nsmallest(READINGS, ((cost, x) for x, cost in held.items())) for state, held in after.items()}
        ends = [(cost + self._bits[one][two][0], x) for (one, two), held in ways.items() for cost, x in held]
        return [x for _, x in sorted(ends)]
