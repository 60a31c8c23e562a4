"""Words of many texts at once, found and hashed on their UTF-8 bytes with whole-array arithmetic.

A word is a run of bytes other than the ASCII white space characters 0x20 and 0x09 to 0x0D. Its hash
is a polynomial over its bytes modulo 2^64, taken from running sums, so no word becomes a Python
object unless a caller asks for its text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 .. size - 1, modulo 2^64; kept for the next call."""
    if base not in _powers or len(_powers[base]) < size:
        room = 1 << max(16, int(size - 1).bit_length())
        steps = np.full(room, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:size]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range ``values[start:end]``, the same wherever the range stands."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers(_BASE, len(values)), dtype=np.uint64)])
    shift = powers(_INVERSE, len(values) + 1)[starts]
    return mixed((sums[ends] - sums[starts]) * shift + (ends - starts).astype(np.uint64))


def deletion_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each range the hashes it has without each one of its values, and that value's place in it.

    A hash equals that of ``range_hashes`` for a range that holds just the remaining values.
    """
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers(_BASE, len(values)), dtype=np.uint64)])
    sizes = ends - starts
    at = expand(sizes, starts)
    begin, end = np.repeat(starts, sizes), np.repeat(ends, sizes)
    shift = powers(_INVERSE, len(values) + 1)[begin]
    rest = (sums[at] - sums[begin]) * shift + (sums[end] - sums[at + 1]) * shift * np.uint64(_INVERSE)
    return mixed(rest + (end - begin - 1).astype(np.uint64)), at - begin


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and the last ends; null is empty."""
    texts = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges."""
    return range_hashes(_BYTE_VALUES[data], starts, ends)


def find_ranges(chosen: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all unbroken ranges of ``chosen`` bytes inside a text, and for each text the
    place of its first range (and the total)."""
    inside = np.concatenate([chosen, [False]])
    before = np.concatenate([[False], inside[:-1]])
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])
    after[offsets[offsets > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the place of its first word (and the total)."""
    return find_ranges(~_SPACE[data], offsets)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all hashes, the distinct hashes, and the place of each one's first appearance."""
    codes, values = pd.factorize(hashes)
    first = np.empty(len(values), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, values, first


def cut_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The texts of byte ranges."""
    whole = data.tobytes()
    return [whole[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def expand(sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places ``start, start + 1, ...`` of ranges with these starts and sizes, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(total)


class Vocabulary:
    """The distinct words of some texts, and which of them each text holds in order.

    ``codes`` gives the distinct word of every word; the words of text ``i`` are those from
    ``first[i]`` to ``first[i + 1]``. ``letters`` holds the distinct words' bytes in a row, ASCII in
    lower case, each with a space before and after it; word ``j`` stands at ``begins[j]:ends[j]``.
    """

    def __init__(self, texts: pa.Array):
        data, self.offsets = text_bytes(texts)
        self.starts, self.stops, self.first = find_words(data, self.offsets)
        self.codes, self.hashes, place = distinct(byte_hashes(data, self.starts, self.stops))
        sizes = self.stops[place] - self.starts[place]
        self.ends = np.cumsum(sizes + 1)
        self.begins = self.ends - sizes
        self.letters = np.full(int(self.ends[-1]) + 1 if len(sizes) else 1, 32, np.uint8)
        self.letters[expand(sizes, self.begins)] = LOWER[data[expand(sizes, self.starts[place])]]

    def __len__(self) -> int:
        return len(self.begins)


# Each byte with A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
