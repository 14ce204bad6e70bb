"""Finds stretches of text that repeat with a period of some words, and reduces each to one period.

A stretch with period p equals itself moved by p words. So for each p, words on a grid are compared with
the word p places on; the grid is as narrow as the shortest stretch asks, and the grids of all periods
together have about n log n places. How far the text stays equal on both sides of a match gives the
stretch.

That length comes from an index of sampled places. Every pair of places is a few words before a pair of
samples, so a few words are compared one by one, and the rest is looked up: the samples are sorted by the
text that follows them, and what two of them share is the least that neighbours between them share.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from staywalk.llm.texts import slices, texts_of

# A run has at least so many words, and at least so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3

# Places are samples if their remainder modulo 13 is one of these: any distance modulo 13 is a
# difference of two of them.
STEP = 13
COVER = (0, 1, 3, 9)

# For two places modulo 13, the number of words after which both are samples.
_AHEAD = np.array(
    [[min(k for k in range(STEP) if (i + k) % STEP in COVER and (j + k) % STEP in COVER) for j in range(STEP)] for i in range(STEP)]
)
_NUMBER = np.full(STEP, -1)
_NUMBER[list(COVER)] = range(len(COVER))

# Matches that are measured together.
MATCHES = 1 << 18


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


class CommonLengths:
    """How many words from two different places on are equal, in an array of word numbers.

    The last number must occur nowhere else.
    """

    def __init__(self, words: np.ndarray):
        self._words = words
        places = (np.arange(0, len(words), STEP)[:, None] + np.array(COVER)).ravel()
        self._sort(places[places < len(words)])

    def _sort(self, places: np.ndarray) -> None:
        """Ranks the samples by the text after them, and keeps what neighbours in that order share."""
        padded = np.concatenate([self._words, np.zeros(STEP, self._words.dtype)])
        columns = [padded[places + k] for k in reversed(range(STEP))]
        order = np.lexsort(columns)
        new = np.zeros(len(places), bool)
        for column in columns:
            new[1:] |= column[order[1:]] != column[order[:-1]]
        rank = np.empty(len(places), np.int64)
        rank[order] = np.cumsum(new)
        # A sample's text goes on at the sample 13 words later, so ranks of texts twice as long follow
        # from pairs of ranks, until no two are equal.
        levels, span = [rank], len(COVER)
        while rank.max(initial=0) < len(places) - 1:
            later = np.zeros(len(places), np.int64)
            later[:-span] = rank[span:] + 1
            rank = _ranks(rank * (len(places) + 1) + later)
            levels.append(rank)
            span *= 2
        self._rank = rank
        order = np.argsort(rank)
        one, two = order[:-1], order[1:]
        shared = np.zeros(len(one), np.int64)
        for level in reversed(levels[:-1]):
            span //= 2
            equal = level[np.minimum(one, len(places) - 1)] == level[np.minimum(two, len(places) - 1)]
            one, two, shared = one + span * equal, two + span * equal, shared + span // len(COVER) * STEP * equal
        shared += self._compare(places[one], places[two], np.full(len(one), STEP))
        self._least = [shared]
        while 2 ** len(self._least) <= len(shared):
            last, width = self._least[-1], 2 ** (len(self._least) - 1)
            self._least.append(np.minimum(last[:-width], last[width:]))

    def _compare(self, one: np.ndarray, two: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words are equal, one by one, up to ``most``."""
        equal, going, words = np.zeros(len(one), np.int64), np.arange(len(one)), self._words
        for k in range(STEP):
            going = going[most[going] > k]
            going = going[words[one[going] + k] == words[two[going] + k]]
            equal[going] += 1
        return equal

    def __call__(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        ahead = _AHEAD[one % STEP, two % STEP]
        equal = self._compare(one, two, ahead)
        met = np.flatnonzero(equal == ahead)
        ranks = [self._rank[at // STEP * len(COVER) + _NUMBER[at % STEP]] for at in (one[met] + ahead[met], two[met] + ahead[met])]
        first, end = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(end - first)[1] - 1
        for k in np.unique(level):
            own = level == k
            least = self._least[k]
            equal[met[own]] += np.minimum(least[first[own]], least[end[own] - 2**k])
        return equal


def _matches(words: np.ndarray, ends: np.ndarray, lengths: np.ndarray, least_words: int, least_periods: int):
    """Places whose word recurs one period later, with the period, in portions.

    ``lengths`` of the texts descend, so those long enough for a period come first.
    """
    places, periods, held = [], [], 0
    for period in range(1, int(lengths[0]) // least_periods + 1):
        least = max(least_words, least_periods * period)
        upto = ends[np.searchsorted(-lengths, -least, "right") - 1] if lengths[0] >= least else 0
        # A run of the least length holds so many words that recur.
        grid = least - period
        if upto > period:
            at = np.flatnonzero(words[: upto - period : grid] == words[period:upto:grid]) * grid
            places.append(at)
            periods.append(np.full(len(at), period))
            held += len(at)
        if held > MATCHES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[np.ndarray], least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[np.ndarray]:
    """The runs of each text, given as word numbers from 0 on: rows of start, length and period, sorted.

    A run is a stretch with this smallest period that can't be longer on either side. It has at least
    ``least_words`` words and ``least_periods`` periods.
    """
    none = np.empty((0, 3), np.int64)
    order = [i for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])) if len(texts[i]) >= least_words]
    result = [none] * len(texts)
    if not order:
        return result
    # Each text is between two numbers that occur nowhere else, so no run crosses from text to text.
    lengths = np.array([len(texts[i]) for i in order])
    parts = itertools.chain.from_iterable((np.array([-1 - k]), texts[i]) for k, i in enumerate(order))
    words = np.concatenate([*parts, [-1 - len(order)]])
    starts = np.cumsum(lengths + 1) - lengths
    after = before = None
    found = [none]
    for places, periods in _matches(words, starts + lengths, lengths, least_words, least_periods):
        after = after or CommonLengths(words)
        before = before or CommonLengths(words[::-1])
        first = places - before(len(words) - places, len(words) - places - periods)
        size = places + after(places, places + periods) + periods - first
        whole = size >= np.maximum(least_words, least_periods * periods)
        found.append(np.unique(np.stack([first, size, periods], 1)[whole], axis=0))
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    # A run has its multiples of the smallest period as periods too.
    rows = rows[np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(1)])[: len(rows)]]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0]))]
    text = np.searchsorted(starts, rows[:, 0], "right") - 1
    rows[:, 0] -= starts[text]
    cuts = np.searchsorted(text, np.arange(len(order) + 1))
    for k, i in enumerate(order):
        result[i] = rows[cuts[k] : cuts[k + 1]]
    return result


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """A text of words with single spaces, without those that a run holds after its first period."""
    if not len(runs):
        return text
    words = text.split(b" ")
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(itertools.compress(words, np.cumsum(change[:-1]) == 0))


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """``doc_id``, its ``runs`` (start, length and period in words, sorted by start and period), and the
    text ``collapsed``: words joined by one space, where each run keeps its first period only.

    Words are what stands between ASCII white space, told apart by case and signs. One row per row of
    ``docs``: null and empty texts have no run and collapse to an empty text, rows that repeat an id are
    looked at one by one, texts of any length are read whole, and an empty table gives an empty one.
    Other columns are ignored.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [b" ".join(x.as_buffer().to_pybytes().split()) for x in batch.column("text").cast(pa.large_binary())]
            listed = pc.split_pattern(pa.array(texts, pa.large_binary()).cast(pa.large_string()), " ")
            words = pc.list_flatten(listed)
            # An empty text is split into one empty word.
            words = words.filter(pc.not_equal(words, "")).dictionary_encode()
            sizes = pc.list_value_length(listed).to_numpy() * np.fromiter(map(bool, texts), bool, len(texts))
            numbers = np.split(words.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.cumsum(sizes)[:-1])
            runs = find_runs(numbers, least_words, least_periods)
            ends = np.concatenate([[0], np.cumsum(list(map(len, runs)))]).astype(np.int32)
            columns = [pa.array(np.ascontiguousarray(column)) for column in np.concatenate(runs).T]
            rows = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, fields=list(run)))
            collapsed = pa.array(map(_collapsed, texts, runs), pa.large_binary()).cast(pa.large_string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows, collapsed], ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return texts_of(docs).mapInArrow(find, schema)
