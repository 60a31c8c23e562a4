"""Runs of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch of words in which words ``period`` apart are equal, at least ``MIN_REPEATS`` periods
and ``MIN_WORDS`` words long, and not to be extended on either side. Its period is its smallest one.

Runs are looked for at one scale after another, for periods from some power of two up to the next. Such
a run holds a whole block of that many words, and the same words again one period further on. The squared
differences between a block and all places of the window behind it add up to a convolution, which a
number-theoretic transform gives without rounding. Where the sum is zero the block occurs again, and
the distance is a possible period. Each is extended to both sides as far as words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.common import slices
from tradeflow.llm.words import byte_hashes, expand, find_words, mixed, powers, text_bytes

MIN_WORDS = 6
MIN_REPEATS = 4
# The transform works modulo this prime, 2^16 + 1. Sums that are zero only modulo the prime do no harm, as
# words are compared afterwards. Blocks are cut to BLOCK words, so transforms stay small for any text.
PRIME, GENERATOR = 65537, 3
BLOCK = 1 << 11
_CHUNK = 1 << 16
_HASH_BASE = 0xD1342543DE82EF95


def _folded(values: np.ndarray) -> np.ndarray:
    """Smaller numbers that are equal modulo the prime, as 2^16 is -1 there."""
    return (values & 0xFFFF) - (values >> 16)


@cache
def _factors(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of the root of unity of order ``2 * half``, or of its inverse."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    found = np.ones(1, np.int64)
    while len(found) < half:
        found = np.concatenate([found, found * pow(root, len(found), PRIME) % PRIME])
    return found[:, None]


@cache
def _opposite(size: int) -> np.ndarray:
    """Where the transform holds the frequency opposite to the one at each place."""
    order = np.zeros(1, np.int64)
    while len(order) < size:
        order = np.concatenate([2 * order, 2 * order + 1])
    return order[-order % size]


def transformed(columns: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each column, frequencies in bit-reversed order.

    Numbers are only folded after products; the sums of up to 16 steps still fit into 64 bits.
    """
    size, half = len(columns), len(columns) // 2
    while half:
        pairs = columns.reshape(-1, 2, half, columns.shape[1])
        out = np.empty_like(pairs)
        np.add(pairs[:, 0], pairs[:, 1], out=out[:, 0])
        out[:, 1] = _folded((pairs[:, 0] - pairs[:, 1]) * _factors(half, False))
        columns, half = out.reshape(size, -1), half // 2
    return _folded(columns)


def restored(columns: np.ndarray) -> np.ndarray:
    """The columns whose transforms these are, times their size."""
    size, half = len(columns), 1
    while half < size:
        pairs = columns.reshape(-1, 2, half, columns.shape[1])
        second = _folded(pairs[:, 1] * _factors(half, True))
        out = np.empty_like(pairs)
        np.add(pairs[:, 0], second, out=out[:, 0])
        np.subtract(pairs[:, 0], second, out=out[:, 1])
        columns, half = out.reshape(size, -1), half * 2
    return columns


def block_repeats(values: np.ndarray, squares: np.ndarray, begins: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks that occur again ``size`` to ``2 * size - 1`` words on: text, start and distance.

    The texts are ``values[begin:end]``; ``squares`` are the running sums of the squared values modulo
    the prime. Each text has a block every ``size`` words. The places of its possible repeats are
    looked at in windows twice as long as the block. A window's transform follows from those of its halves.
    """
    width = min(size, BLOCK)
    number = (ends - begins - size) // width
    text = np.repeat(np.arange(len(begins)), number)
    offset = size + width * expand(number, np.zeros(len(begins), np.int64))
    windows, blocks = begins[text] + offset, begins[text] + (offset // size - 1) * size
    step = max(_CHUNK // (2 * width), 1)
    inner, last = np.arange(width)[:, None], len(values)
    scale = pow(2 * width, -1, PRIME)
    found = []
    for at in range(0, len(windows), step):
        window, block = windows[at : at + step], blocks[at : at + step]
        starts, place = np.unique(np.concatenate([block, window, window + width]), return_inverse=True)
        columns = np.zeros((2 * width, len(starts)), np.int64)
        columns[:width] = values[np.minimum(starts + inner, last - 1)]
        block_at, left, right = place.reshape(3, -1)
        spectra = transformed(columns)
        near, far = spectra[:, left], spectra[:, right]
        both = np.concatenate([near[:width] + far[:width], near[width:] - far[width:]])
        products = restored(_folded(spectra[_opposite(2 * width)][:, block_at] * both))[:width]
        products = _folded(_folded(_folded(_folded(products)) * scale)).astype(np.int32)
        begin = np.minimum(window + inner, last)
        apart = squares[np.minimum(block + width, last)] - squares[block] + squares[np.minimum(begin + width, last)] - squares[begin] - 2 * products
        shift, row = np.nonzero(apart % np.int32(PRIME) == 0)
        inside = window[row] + shift + width <= ends[text[at + row]]
        shift, row = shift[inside], row[inside]
        found.append((text[at + row], block[row], window[row] + shift - block[row]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _agreeing(sums: np.ndarray, a: np.ndarray, b: np.ndarray, room: np.ndarray, way: int) -> np.ndarray:
    """How many words from ``a`` and ``b`` > ``a`` on are equal, at most ``room``; backwards if ``way`` is -1."""
    shift = powers(_HASH_BASE, len(sums))[b - a]
    low, high = np.zeros(len(a), np.int64), room.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        if way > 0:
            equal = (sums[a + middle] - sums[a]) * shift == sums[b + middle] - sums[b]
        else:
            equal = (sums[a] - sums[a - middle]) * shift == sums[b] - sums[b - middle]
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, by start and then period.

    ``words`` are the word hashes of all texts in a row; text ``i`` has those from ``first[i]`` on.
    """
    counts = np.diff(first)
    values = (words % np.uint64(PRIME)).astype(np.int64)
    squares = np.concatenate([[0], np.cumsum(values * values) % PRIME]).astype(np.int32)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers(_HASH_BASE, len(words)), dtype=np.uint64)])
    # For each word the end and period of the known run that reaches furthest from it.
    reach, rhythm = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    found = []
    size = 1
    while len(texts := np.flatnonzero(counts >= max(MIN_WORDS, MIN_REPEATS * size))):
        begin, end = first[texts], first[texts + 1]
        text, place, period = block_repeats(values, squares, begin, end, size)
        # Inside a run, its period's multiples are no news.
        new = (reach[place] < place + min(size, BLOCK) + period) | (period % rhythm[place] != 0)
        text, place, period = text[new], place[new], period[new]
        before = _agreeing(sums, place, place + period, place - begin[text], -1)
        after = _agreeing(sums, place, place + period, end[text] - place - period, 1)
        length = before + after + period
        long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        runs = np.unique(np.column_stack([place - before, length, period])[long], axis=0)
        found.append(runs)
        runs = runs[np.argsort(runs[:, 0] + runs[:, 1], kind="stable")]
        covered = expand(runs[:, 1], runs[:, 0])
        stop, beat = reach.copy(), rhythm.copy()
        stop[covered], beat[covered] = np.repeat(runs[:, 0] + runs[:, 1], runs[:, 1]), np.repeat(runs[:, 2], runs[:, 1])
        further = stop > reach
        reach, rhythm = np.where(further, stop, reach), np.where(further, beat, rhythm)
        size *= 2
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[smallest]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[:, 0], runs[:, 1], runs[:, 2]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The texts made of their ``kept`` words, with one space between two."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[kept]
    starts, ends = starts[kept], ends[kept]
    later = np.diff(text, prepend=-1) == 0
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    chosen = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    spaces = starts[later] - 1
    data = data.copy()
    data[spaces], chosen[spaces] = 32, True
    sizes = np.concatenate([[0], np.cumsum(ends - starts + later)])
    offsets = sizes[np.searchsorted(text, np.arange(len(first)))].astype(np.int32)
    return pa.StringArray.from_buffers(len(first) - 1, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[chosen].tobytes()))


def collapse_runs(df: DataFrame, key: str, text: str) -> DataFrame:
    """Per row of ``df``: ``key``, its ``runs`` and the text ``collapsed`` to one period of each run.

    ``runs`` lists start (a word's number, from 0), length and period, by start and then period. In
    ``collapsed`` one space stands between words, and a word is left out if some run holds it behind its
    first period. Words are cut at ASCII white space. Null, empty and blank texts have no runs and an
    empty ``collapsed``. Repeated rows give repeated rows, an empty table an empty one; columns other than
    ``key`` and ``text`` are left out, so they can't clash.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1):
            data, offsets = text_bytes(part.column(1))
            starts, ends, first = find_words(data, offsets)
            start, length, period = find_runs(mixed(byte_hashes(data, starts, ends)), first)
            repeated = np.zeros(len(starts) + 1, np.int64)
            np.add.at(repeated, start + period, 1)
            np.add.at(repeated, start + length, -1)
            text_of = np.searchsorted(first, start, side="right") - 1
            runs = pa.StructArray.from_arrays([pa.array(start - first[text_of]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
            limits = pa.array(np.searchsorted(text_of, np.arange(len(first))).astype(np.int32))
            collapsed = _joined(data, starts, ends, first, np.cumsum(repeated[:-1]) == 0)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(limits, runs), collapsed], names=[key, "runs", "collapsed"])

    rows = df.select(F.col(key), F.col(text).cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(collapse, f"`{key}` {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def strongest_run(runs: Column) -> Column:
    """Of a list of runs the one with most repeats, the first of equal ones; null for an empty list."""
    more = lambda best, run: best["length"].isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    return F.aggregate(runs, none, lambda best, run: F.when(more(best, run), run).otherwise(best))
