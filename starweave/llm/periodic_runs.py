"""Runs of periodically repeated words, as loops of a crawler or a language model leave them.

A run is a longest stretch of words in which all words a period apart are equal and
which holds at least two periods. Every run with period p has a place j divisible by
p whose word equals the one at j + p, so it suffices to compare the harmonic grid
(every place divisible by each period) and to extend the matches to both sides.

Extensions are answered without walking along them: only suffixes at the places of
a difference cover are sorted. Two places compare a few words until both meet such
a place; from there the least common prefix between their ranks is the answer,
which a sparse table holds ready.
"""

from __future__ import annotations

from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.arrays import EncodedWords, by_size, offsets, spans

#: Every difference of two numbers modulo MODULUS is a difference of two numbers of COVER.
MODULUS, COVER = 21, (0, 1, 4, 14, 16)

RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _shifts() -> np.ndarray:
    """By the remainders of two places: the least shift after which both lie in the cover."""
    shift = np.full((MODULUS, MODULUS), MODULUS)
    for step in range(MODULUS - 1, -1, -1):
        at = (np.array(COVER) - step) % MODULUS
        shift[np.ix_(at, at)] = step
    return shift


def _equal(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Number of equal words from each pair of places on, at most ``most``."""
    equal, live = np.zeros(len(a), np.int64), np.arange(len(a))
    for step in range(int(most.max(initial=0))):
        live = live[most[live] > step]
        live = live[words[a[live] + step] == words[b[live] + step]]
        if not len(live):
            break
        equal[live] = step + 1
    return equal


class CommonExtensions:
    """How many words from two places of a sequence on are equal.

    The last word must occur nowhere else. Suffixes are only sorted once two places
    agree for longer than the way to the cover.
    """

    SHIFT = _shifts()

    def __init__(self, words: np.ndarray):
        self.words = words

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The rank of the suffix at each place of the cover, and the sparse table over the common prefixes."""
        size = len(self.words)
        sample = np.flatnonzero(np.isin(np.arange(MODULUS), COVER)[np.arange(size) % MODULUS])
        number = np.zeros(size, np.int64)
        number[sample] = np.arange(len(sample))
        # The first words of each suffix, several in one number.
        low, bits = self.words.min(), int(np.ptp(self.words)).bit_length()
        start, each = [], 63 // max(bits, 1)
        for first in range(0, MODULUS, each):
            start.append(np.zeros(len(sample), np.int64))
            for step in range(first, min(first + each, MODULUS)):
                start[-1] = (start[-1] << bits) | (self.words[np.minimum(sample + step, size - 1)] - low)
        order = np.lexsort(start[::-1])
        new = np.zeros(len(sample), np.int64)
        for column in start:
            new[1:] |= column[order[1:]] != column[order[:-1]]
        width, levels = MODULUS, []
        while True:  # each level names the suffixes by twice as many words as the one before
            rank = np.empty(len(sample), np.int64)
            rank[order] = np.cumsum(new)
            levels.append((width, rank))
            if rank[order[-1]] == len(sample) - 1:
                break
            after = sample + width
            rest = np.where(after < size, rank[number[np.minimum(after, size - 1)]] + 1, 0)
            key = rank * (len(sample) + 1) + rest
            order = np.argsort(key, kind="stable")
            new = np.append(0, key[order[1:]] != key[order[:-1]])
            width *= 2
        a, b = sample[order[:-1]], sample[order[1:]]
        common = np.zeros(len(a), np.int64)
        for width, level in reversed(levels):
            same = level[number[np.minimum(a + common, size - 1)]] == level[number[np.minimum(b + common, size - 1)]]
            common += width * same
        common += _equal(self.words, a + common, b + common, np.full(len(a), MODULUS))
        table, step = [common], 1
        while 2 * step <= len(common):
            table.append(np.minimum(table[-1][:-step], table[-1][step:]))
            step *= 2
        number[sample] = rank
        return number, table

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, the number of equal words from there on."""
        shift = self.SHIFT[a % MODULUS, b % MODULUS]
        equal = _equal(self.words, a, b, shift)
        far = np.flatnonzero(equal == shift)
        if len(far):
            far = far[self.words[a[far] + shift[far]] == self.words[b[far] + shift[far]]]
        if len(far):
            rank, table = self._sorted
            ends = rank[np.stack([a[far], b[far]]) + shift[far]]
            low, high = ends.min(0), ends.max(0)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                at = np.flatnonzero(level == k)
                equal[far[at]] += np.minimum(table[k][low[at]], table[k][high[at] - (1 << k)])
        return equal


def _grid(apart: np.ndarray, text: np.ndarray, longest: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the harmonic grid, with their periods, that a few words to both sides do not rule out."""
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(1, longest // 2 + 1):
        at = np.flatnonzero(apart[:-period:period] == apart[period::period]) * period
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), period))
    place, period = np.concatenate(places), np.concatenate(periods)
    inside = text[place] == text[place + period]
    place, period = place[inside], period[inside]
    some, last = np.full(len(place), MODULUS), len(apart) - 1
    after = _equal(apart, place, place + period, some)
    before = _equal(apart[::-1], last - place, last - place - period, some) - 1
    open_ = (after == MODULUS) | (before == MODULUS - 1) | (after + before >= np.maximum(period, shortest - period))
    return place[open_], period[open_]


def _apart(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with a different negative number before, between and after the texts, and the text of each.

    These numbers stop every extension at the ends of its text.
    """
    edge = offsets(lengths)
    return (np.insert(words.astype(np.int64), edge, -1 - np.arange(len(edge))),
            np.repeat(np.arange(len(edge)), np.append(lengths + 1, 1)))


def find_runs(words: np.ndarray, lengths: np.ndarray, shortest: int = 12) -> tuple[np.ndarray, ...]:
    """All runs of at least ``shortest`` words and two periods in consecutive texts of these lengths.

    ``words`` are numbers from 0, equal for equal words. Gives the text, start,
    length and smallest period of each run, by text, start and period.
    """
    apart, text = _apart(words, lengths)
    place, period = _grid(apart, text, int(lengths.max(initial=0)), shortest)
    # Only texts that may hold a run are sorted.
    some, owner = np.unique(text[place], return_inverse=True)
    edge, held = offsets(lengths), offsets(lengths[some])
    place += (held[:-1] + np.arange(len(some)) - edge[some] - some)[owner]
    apart, _ = _apart(words[spans(edge[some], lengths[some])], lengths[some])
    last = len(apart) - 1
    after = CommonExtensions(apart)(place, place + period)
    before = CommonExtensions(apart[::-1])(last - place, last - place - period) - 1
    long = after + before >= np.maximum(period, shortest - period)
    owner, start, period = owner[long], (place - before)[long], period[long]
    length = (after + before)[long] + period
    order = np.lexsort((period, length, start))
    new = np.append(True, (np.diff(start[order]) != 0) | (np.diff(length[order]) != 0))[:len(order)]
    order = order[new]  # the smallest period of each stretch
    order = order[np.lexsort((period[order], start[order]))]
    owner = owner[order]
    return some[owner], start[order] - held[owner] - owner - 1, length[order], period[order]


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """The runs of each document's words, and its text with each run collapsed to one period.

    ``docs`` has doc_id and text; other columns are ignored. Words end at ASCII
    white space. Returns doc_id, runs (start, length, smallest period, numbered by
    words from 0, sorted by start and period) and collapsed: the words that no run
    holds after its first period, joined by single spaces. A null text counts as
    empty and has neither runs nor words. Repeated rows are answered each.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [(t or b"").split() for t in batch.column("text").cast(pa.binary()).to_pylist()]
        number = count()
        numbers = EncodedWords(lambda new: [next(number).to_bytes(4, "little") for _ in new])
        words = np.frombuffer(b"".join(numbers.join(texts)), "<u4")
        lengths = np.array([len(t) for t in texts], np.int64)
        text, start, length, period = find_runs(words, lengths, shortest)
        cover = np.zeros(len(words) + 1, np.int64)
        begin = offsets(lengths)[text] + start
        np.add.at(cover, begin + period, 1)
        np.add.at(cover, begin + length, -1)
        kept = np.cumsum(cover)[:-1] == 0
        edge = offsets(lengths)
        collapsed = [b" ".join(t) for t in texts]
        for i in np.unique(text):
            collapsed[i] = b" ".join([texts[i][k] for k in np.flatnonzero(kept[edge[i]:edge[i + 1]])])
        runs = pa.ListArray.from_arrays(
            offsets(np.bincount(text, minlength=len(texts))).astype(np.int32),
            pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)],
                                       ["start", "length", "period"]))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), runs, pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(by_size("text", work), RUNS)


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def summarize_runs(found: DataFrame) -> DataFrame:
    """For each document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first counts. ``exponent_milli`` is how
    often the period fits into the run, in thousandths. Without a run, the four
    columns on the longest are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("*", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        "longest.length", (-F.col("longest.shorter")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.shorter")).alias("exponent_milli"),
        _sha256(F.array_join(lines, "")).alias("runs_sha256"), _sha256(F.col("collapsed")).alias("collapsed_sha256"))
