"""Periodic passages of texts, found by recompression.

A run is a stretch of words that repeats with its smallest period at least three
times, is at least 24 words long, and cannot be extended on either side.

1. The words of many texts, separated by marks that occur once, form one
   sequence. Two steps alternate until one symbol is left: blocks of equal
   neighbours become one symbol, then pairs of neighbours whose first symbol is
   on the left side of a random split and whose second is on the right. Equal
   passages are compressed alike except at their ends, so the levels form a
   grammar in which the longest common extension of two places takes one step
   per level, up and down again.
2. A run of period q holds three neighbouring multiples of q, so the places 0, q,
   2q, ... of a text are compared with the places q words later. Over all
   periods these are about n log n places for n words. Hashes of eight words
   rule out most of them; extensions to both sides give the exact runs.

Whole texts are read, whatever their length. Defined results: a missing text or
one without words has no runs and an empty collapsed text; equal rows give equal
results. Words are separated by ASCII white space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words compared by hash before an exact comparison. A run reaches at least this far beyond two multiples of its period.
PROBE = 8
#: Texts are compressed together up to about this many words, and places are listed in pieces of this size.
WORDS_AT_ONCE = 1 << 18

RUNS = "array<struct<start:long,length:long,period:long>>"


class Level(NamedTuple):
    """One level of the grammar, and how its symbols are grouped into those of the next."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray  # the first symbol of each group, and the end
    blocks: bool


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def grammar(symbols: np.ndarray) -> list[Level]:
    """Compress a sequence of small whole numbers until one symbol is left."""
    levels, fresh = [], int(symbols.max(initial=0)) + 1
    while len(symbols) > 1:
        blocks = len(levels) % 2 == 0
        if blocks:
            joined = symbols[1:] == symbols[:-1]
        else:
            left = _mix(symbols.astype(np.uint64) + np.uint64(len(levels) << 40)) >> np.uint64(63) == 0
            joined = left[:-1] & ~left[1:]
        starts = np.concatenate([[True], ~joined])
        first = np.append(np.flatnonzero(starts), len(symbols))
        sizes = np.diff(first)
        grouped = np.flatnonzero(sizes > 1)
        merged = symbols[first[:-1]]
        names = merged[grouped] * (len(symbols) + fresh) + (sizes[grouped] if blocks else symbols[first[grouped] + 1])
        kinds, names = np.unique(names, return_inverse=True)
        merged[grouped] = names + fresh
        fresh += len(kinds)
        levels.append(Level(symbols, np.cumsum(starts) - 1, first, blocks))
        symbols = merged
    return levels + [Level(symbols, np.zeros(len(symbols), np.int64), np.array([0, len(symbols)]), True)]


def extend(levels: list[Level], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from the places ``a`` and ``b`` on, forwards (``step`` 1) or backwards (-1).

    Every pair must meet a mark, which occurs once, before the sequence ends.
    """
    def left_in_group(level: Level, at: np.ndarray) -> np.ndarray:
        group = level.parent[at]
        return level.first[group + 1] - at if step > 0 else at - level.first[group] + 1

    def advance(level: Level, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Past the symbols both have in common before one of their groups ends: one of a pair, or the shorter block."""
        equal = level.symbols[a] == level.symbols[b]
        by = step * equal * (np.minimum(left_in_group(level, a), left_in_group(level, b)) if level.blocks else 1)
        return a + by, b + by

    begin, a, b = a, a.copy(), b.copy()
    reached = np.zeros(len(a), np.int64)
    active = np.arange(len(a))
    for number, level in enumerate(levels[:-1]):
        x, y = a[active], b[active]

        def at_edge(at: np.ndarray) -> np.ndarray:
            group = level.parent[at]
            return at == (level.first[group] if step > 0 else level.first[group + 1] - 1)

        inside = ~(at_edge(x) & at_edge(y))
        x[inside], y[inside] = advance(level, x[inside], y[inside])
        differ = level.symbols[x] != level.symbols[y]
        up = ~differ & at_edge(x) & at_edge(y)
        a[active], b[active], reached[active] = x, y, number
        active = active[up]
        if not len(active):
            break
        a[active], b[active], reached[active] = level.parent[x[up]], level.parent[y[up]], number + 1
    for number in range(int(reached.max(initial=0)), 0, -1):
        lower = levels[number - 1]
        down = np.flatnonzero(reached >= number)
        ends = lambda at: lower.first[at] if step > 0 else lower.first[at + 1] - 1
        a[down], b[down] = advance(lower, ends(a[down]), ends(b[down]))
    return np.abs(a - begin)


def _places(sizes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Multiples of every period in every text, as (place, period), in pieces of bounded size."""
    periods = sizes // LEAST_PERIODS
    total = int(periods.sum())
    ends = np.cumsum(periods)
    first = 0
    while first < total:
        # About ln(n) places belong to each period on average, but the smallest periods have n of them.
        number = np.arange(first, min(first + WORDS_AT_ONCE, total))
        text = np.searchsorted(ends, number, "right")
        period = number - (ends - periods)[text] + 1
        times = np.maximum((sizes[text] - PROBE) // period, 0)
        until = max(1, int(np.searchsorted(np.cumsum(times), 8 * WORDS_AT_ONCE)))
        text, period, times = text[:until], period[:until], times[:until]
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        period = np.repeat(period, times)
        yield np.repeat(offsets[text], times) + step * period, period
        first += until


def runs_of(sequence: np.ndarray, sizes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of a sequence of texts as arrays of places, lengths and periods, by place and period."""
    levels = None
    probe = _mix(sequence.astype(np.uint64) + np.uint64(1))
    for width in (1, 2, 4):
        probe = _mix(probe[:-width] * np.uint64(0xD6E8FEB86659FD93) + probe[width:])
    found = [np.empty((3, 0), np.int64)]
    for place, period in _places(sizes, offsets):
        alike = probe[place] == probe[np.minimum(place + period, len(probe) - 1)]
        place, period = place[alike], period[alike]
        rounds = 0
        while len(place):
            levels = levels or grammar(sequence)
            # Neighbouring places of one period mostly lie in one run: extend the first of each row of them, then go on behind it.
            follows = np.concatenate([[False], (period[1:] == period[:-1]) & (place[1:] == place[:-1] + period[1:])])
            heads = np.flatnonzero(~follows) if rounds < 4 else np.arange(len(place))
            rounds += 1
            x, q = place[heads], period[heads]
            ahead, behind = extend(levels, x, x + q, 1), extend(levels, x - 1, x + q - 1, -1)
            found.append(np.stack([x - behind, ahead + behind + q, q]))
            if len(heads) == len(place):
                break
            row = np.cumsum(~follows) - 1
            open_ = place >= (x + np.maximum(ahead, 1))[row]
            place, period = place[open_], period[open_]
    start, length, period = np.concatenate(found, axis=1)
    long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))  # of one stretch, the smallest period comes first and counts
    start, length, period = start[order], length[order], period[order]
    new = np.concatenate([[True], (start[1:] != start[:-1]) | (length[1:] != length[:-1])])[:len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _together(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], bytes]]:
    """The runs and the collapsed text of each text, all compressed as one sequence."""
    names = defaultdict(count(len(texts) + 1).__next__)
    sizes = np.array([len(words) for words in texts])
    offsets = np.cumsum(sizes + 1) - sizes
    sequence = np.empty(int(sizes.sum()) + len(texts) + 1, np.int64)
    sequence[np.append(0, offsets + sizes)] = np.arange(len(texts) + 1)
    for words, offset in zip(texts, offsets):
        sequence[offset:offset + len(words)] = np.fromiter(map(names.__getitem__, words), np.int64, len(words))
    start, length, period = runs_of(sequence, sizes, offsets)
    repeated = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    kept = np.cumsum(repeated) == 0
    first = np.searchsorted(start, np.append(offsets, len(sequence)))
    for k, (words, offset) in enumerate(zip(texts, offsets)):
        part = slice(first[k], first[k + 1])
        found = [{"start": s, "length": n, "period": p} for s, n, p in
                 zip((start[part] - offset).tolist(), length[part].tolist(), period[part].tolist())]
        yield found, b" ".join([w for w, keep in zip(words, kept[offset:offset + len(words)]) if keep] if found else words)


def _find(texts: pd.Series) -> pd.DataFrame:
    runs, collapsed, waiting, words = [], [], [], 0

    def finish() -> None:
        for found, text in _together(waiting):
            runs.append(found)
            collapsed.append(text)

    for text in texts:
        waiting.append((text or b"").split())
        words += len(waiting[-1])
        if words >= WORDS_AT_ONCE:
            finish()
            waiting, words = [], 0
    if waiting:
        finish()
    return pd.DataFrame({"runs": runs, "collapsed": collapsed})


def periodic_runs(text: Column) -> Column:
    """A struct of ``runs`` (``start`` as a word number from 0, ``length``, ``period``) and the ``collapsed`` text.

    The collapsed text leaves out every word that a run holds after its first
    period, and joins the others by one space.
    """
    found = F.pandas_udf(_find, f"runs {RUNS}, collapsed binary")(text.cast("binary"))
    return F.struct(found["runs"].alias("runs"), found["collapsed"].cast("string").alias("collapsed"))
