"""Stretches of words that repeat with a period, found through a run-length grammar.

The words of many texts form one array of numbers, texts set apart by numbers of
their own. Recompression shortens it in levels: blocks of equal neighbours
become one symbol each, then neighbouring symbols of two classes become pairs.
Equal stretches are cut alike at every level but for their ends, so how far two
places agree is read off by climbing the levels while they agree and stepping
down where they part.

A run with period p agrees with itself p words on. Two places p apart on the grid
of multiples of p lie in every run of that period, and how far they agree to
both sides gives the run's exact ends. All places of the grids of all texts are
compared at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.tables import text_rows

MIN_WORDS = 12
#: Grid places compared at a time, which bounds the memory of long texts.
GRID_STEP = 2_000_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


@dataclass
class Level:
    """Symbols of one level of the grammar.

    ``starts`` gives each symbol's first symbol one level below, and that
    level's length at the end; ``parent`` the symbol that holds it one level
    above. ``blocks`` tells that the level above holds blocks, not pairs.
    """

    symbols: np.ndarray
    starts: np.ndarray
    parent: np.ndarray
    blocks: bool

    def mirrored(self, above: int) -> Level:
        """The level read from right to left; ``above`` is the length of the next one."""
        return Level(self.symbols[::-1], len_below(self.starts) - self.starts[::-1], above - 1 - self.parent[::-1], self.blocks)


def len_below(starts: np.ndarray) -> int:
    return int(starts[-1]) if len(starts) else 0


def _numbered(keys: np.ndarray, first: int) -> tuple[np.ndarray, int]:
    """A new symbol for every distinct key, and the next free symbol."""
    found, number = np.unique(keys, return_inverse=True)
    return first + number, first + len(found)


def _second_class(symbols: np.ndarray, level: int) -> np.ndarray:
    """Which symbols come second in a pair: a coin thrown per symbol and level."""
    mixed = (symbols.astype(np.uint64) + np.uint64(level * 2 + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63) == 1


def grammar(symbols: np.ndarray, n_levels: int) -> list[Level]:
    """Levels from ``symbols`` upwards, blocks and pairs in turn, ``n_levels`` at most."""
    levels: list[Level] = []
    free = int(symbols.max()) + 1
    starts = np.arange(len(symbols) + 1)
    for number in range(n_levels):
        blocks = number % 2 == 0
        first = np.ones(len(symbols), bool)
        if blocks:
            first[1:] = symbols[1:] != symbols[:-1]
        else:
            second = _second_class(symbols, number)
            first[1:] = second[:-1] | ~second[1:]
        above = np.flatnonzero(first)
        sizes = np.diff(np.append(above, len(symbols)))
        merged = np.flatnonzero(sizes > 1)
        after = symbols[above]
        if len(merged):
            at = above[merged]
            other = sizes[merged] if blocks else symbols[at + 1]
            after[merged], free = _numbered(symbols[at] * (int(other.max()) + 1) + other, free)
        levels.append(Level(symbols, starts, np.cumsum(first) - 1, blocks))
        symbols, starts = after, np.append(above, len(symbols))
    levels.append(Level(symbols, starts, np.zeros(len(symbols), np.int64), True))
    return levels


def mirror(levels: list[Level]) -> list[Level]:
    above = [len(level.symbols) for level in levels[1:]] + [1]
    return [level.mirrored(n) for level, n in zip(levels, above)]


def agreement(levels: list[Level], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many symbols of the lowest level agree from ``left`` and ``right`` on.

    The places of a pair differ, and symbols that occur once end every agreement.
    """
    a, b = left.copy(), right.copy()
    parted = np.full(len(a), len(levels) - 1)  # the level where the two places differ
    going = np.arange(len(a))
    for number, level in enumerate(levels):
        x, y = a[going], b[going]
        top = number == len(levels) - 1
        same = level.symbols[x] == level.symbols[y]
        parted[going[~same]] = number
        going, x, y = going[same], x[same], y[same]
        while top and len(going):
            x, y = x + 1, y + 1
            a[going], b[going] = x, y
            same = level.symbols[x] == level.symbols[y]
            going, x, y = going[same], x[same], y[same]
        if not len(going):
            break
        above = levels[number + 1].starts
        up_x, up_y = level.parent[x], level.parent[y]
        inside = (above[up_x] != x) | (above[up_y] != y)
        if level.blocks:
            rest_x, rest_y = above[up_x + 1] - x, above[up_y + 1] - y
            step = np.where(inside | (rest_x != rest_y), np.minimum(rest_x, rest_y), 0)
            ends = rest_x != rest_y  # one block goes on where the other has ended
        else:
            step, ends = inside.astype(np.int64), np.zeros(len(x), bool)
        x, y = x + step, y + step
        parted[going[ends]] = number
        a[going[ends]], b[going[ends]] = x[ends], y[ends]
        going, x, y = going[~ends], x[~ends], y[~ends]
        a[going], b[going] = level.parent[x], level.parent[y]
    for number in range(len(levels) - 1, 0, -1):
        down = np.flatnonzero(parted >= number)
        if not len(down):
            continue
        level, below = levels[number], levels[number - 1]
        x, y = level.starts[a[down]], level.starts[b[down]]
        same = below.symbols[x] == below.symbols[y]
        if below.blocks:
            step = np.minimum(level.starts[a[down] + 1] - x, level.starts[b[down] + 1] - y) * same
        else:
            step = same.astype(np.int64)
        a[down], b[down] = x + step, y + step
    return a - left


def _grids(first: np.ndarray, sizes: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, place, period) for all multiples of all periods up to half of every text, a bounded number at a time."""
    halves = np.where(sizes >= least, sizes // 2, 0)
    text = np.repeat(np.arange(len(sizes)), halves)
    period = np.arange(len(text)) - np.repeat(np.cumsum(halves) - halves, halves) + 1
    places = (sizes[text] - 1) // period  # the last multiple has no partner
    ends = np.cumsum(places)
    at = 0
    while at < len(text):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + GRID_STEP)))
        n = places[at:to]
        multiple = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        of, p = np.repeat(text[at:to], n), np.repeat(period[at:to], n)
        yield of, first[of] + multiple * p, p
        at = to


def find_runs(texts: list[np.ndarray], least: int = MIN_WORDS) -> list[np.ndarray]:
    """Runs (start, length, period) of each text, given as word numbers; by start, then period.

    A run has at least ``least`` words and two periods, is no part of a longer
    one with its period, and its period is the smallest it has.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    none = np.zeros((0, 3), np.int64)
    if not len(texts) or sizes.max() < least:
        return [none] * len(texts)
    words = int(max(int(t.max()) for t in texts if len(t))) + 1
    # One number of its own before every text and after the last.
    first = np.cumsum(sizes + 1) - sizes
    flat = np.empty(int(sizes.sum()) + len(texts) + 1, np.int64)
    flat[np.append(first - 1, len(flat) - 1)] = words + np.arange(len(texts) + 1)
    inner = np.ones(len(flat), bool)
    inner[np.append(first - 1, len(flat) - 1)] = False
    flat[inner] = np.concatenate(texts)
    # Pairing shortens a text to three quarters at a time, on average.
    levels = grammar(flat, 2 * int(np.ceil(np.log(sizes.max() + 1) / np.log(4 / 3))))
    backwards = mirror(levels)
    last = len(flat) - 1
    found = [np.zeros((0, 4), np.int64)]
    for of, i, p in _grids(first, sizes, least):
        near = (flat[i] == flat[i + p]) | (flat[i - 1] == flat[i + p - 1])
        of, i, p = of[near], i[near], p[near]
        after = agreement(levels, i, i + p)
        before = agreement(backwards, last - (i + p - 1), last - (i - 1))
        # Each run counts once for a period, at the first place of the grid inside it.
        run = (before < p) & (after + before >= p) & (after + before + p >= least)
        start = (i - before)[run]
        found.append(np.unique(np.stack([of[run], start, (after + before + p)[run], p[run]], 1), axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # Sorted by text, start, length and period: of equal stretches the smallest period comes first.
    runs = runs[np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    runs[:, 1] -= first[runs[:, 0]]
    return np.split(runs[:, 1:], np.searchsorted(runs[:, 0], np.arange(1, len(texts))))


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words left when every run keeps only its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [w for w, dropped in zip(words, np.cumsum(change).tolist()) if not dropped]


def periodic_runs(docs: DataFrame, least: int = MIN_WORDS) -> DataFrame:
    """Runs of every document, and its words with each run cut to its first period.

    Returns (doc_id, n_words, runs, collapsed) with one row per input row; runs
    are (start, length, period) in words, by start and then period, and
    ``collapsed`` holds the words that stay, joined by spaces. Words are runs of
    anything but ASCII white space. A null text counts as empty and has no
    words. Repeated rows stay; columns other than doc_id and text are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_rows(batches):
            words = [t.encode().split() for t in texts]
            number = {w: i for i, w in enumerate(set(chain.from_iterable(words)))}
            found = find_runs([np.fromiter(map(number.__getitem__, ws), np.int64, len(ws)) for ws in words], least)
            flat = np.concatenate(found)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(map(pa.array, flat.T)), fields=list(RUN)))
            left = [b" ".join(without_repeats(ws, r)).decode() for ws, r in zip(words, found)]
            columns = [part.column(0), pa.array(map(len, words), pa.int64()), runs, pa.array(left, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)


def run_summary(found: DataFrame) -> DataFrame:
    """One line per document of ``periodic_runs``: number of runs, the longest one, and digests.

    Of equally long runs the one that starts first counts, then the one with
    the smaller period; without runs its four columns are null. ``runs_sha256``
    covers a line ``start,length,period`` for every run.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in RUN.names)), F.lit("\n")))
    length = -F.col("longest.less")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
