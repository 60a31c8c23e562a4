"""Near copies of long lines always have a class of words in common; lines with a common passage do not."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tradeflow.llm.line_dedup import WORDS_PER_CHANGE, _sketches, class_hashes, may_be_near


def _listed(lines: list[list[int]]) -> list[set[int]]:
    ends = np.cumsum([len(x) for x in lines])
    line, hashes = class_hashes(np.array([w for x in lines for w in x], np.uint64), np.append(0, ends[:-1]), ends)
    found = [set() for _ in lines]
    for i, value in zip(line.tolist(), hashes.tolist(), strict=True):
        found[i].add(value)
    return found


def test_near_copies_of_any_length_share_a_class():
    rng = random.Random(3)
    lines = []
    for _ in range(1500):
        words = rng.choice((2, 30, 5000))
        later = [rng.randrange(words) for _ in range(rng.randint(2 * WORDS_PER_CHANGE, 400))]
        earlier = list(later)
        grow = rng.choice((-1, 0, 1, None))
        for _ in range(len(later) // WORDS_PER_CHANGE):
            at, change = rng.randrange(len(earlier)), rng.choice((-1, 0, 1)) if grow is None else grow
            earlier[at : at + (change < 1)] = [rng.randrange(words)] * (change > -1)
        lines += [later, earlier]
    found = _listed(lines)
    assert all(a & b for a, b in zip(found[::2], found[1::2], strict=True))


def test_a_common_passage_brings_few_lines_together():
    rng = random.Random(4)
    passage = [rng.randrange(5000) for _ in range(60)]
    lines = []
    for _ in range(400):
        own = [rng.randrange(5000) for _ in range(rng.randint(60, 140))]
        at = rng.randrange(len(own))
        lines.append(own[:at] + passage + own[at:])
    found = _listed(lines)
    lines_with = {}
    for listed in found:
        for value in listed:
            lines_with[value] = lines_with.get(value, 0) + 1
    assert sum(n * (n - 1) // 2 for n in lines_with.values()) < len(lines)


def test_different_lines_of_few_words_do_not_meet():
    lines = [[word for word in range(5 * i, 5 * i + 5) for _ in range(20)] for i in range(50)]
    found = _listed(lines)
    assert len(set().union(*found)) == sum(map(len, found))


def test_short_lines_and_no_lines_have_no_classes():
    assert _listed([[1, 2, 3]]) == [set()]
    assert class_hashes(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))[0].size == 0


def _pairs_left(spark, lines: list[list[str]]) -> set[tuple[int, int]]:
    rows = spark.createDataFrame([(i, len(x), " ".join(x)) for i, x in enumerate(lines)], "id int, size int, words string")
    rows = rows.select("id", F.struct("size", _sketches("words").alias("sketch")).alias("line")).localCheckpoint()
    pairs = rows.toDF("a", "later").crossJoin(rows.toDF("b", "earlier")).where("a > b")
    return {(r.a, r.b) for r in pairs.where(may_be_near("later", "earlier")).select("a", "b").collect()}


def test_long_lines_with_other_first_words_are_not_compared(spark):
    rng = random.Random(5)
    lines = [[f"w{rng.randrange(5000)}" for _ in range(rng.randint(45, 60))] + ["and", "so", "on"] * 200 for _ in range(60)]
    assert not _pairs_left(spark, lines)


def test_near_copies_are_always_compared(spark):
    rng = random.Random(6)
    lines = []
    for _ in range(150):
        words = rng.choice((2, 30, 5000))
        later = [f"w{rng.randrange(words)}" for _ in range(rng.randint(2 * WORDS_PER_CHANGE, 900))]
        earlier = list(later)
        grow = rng.choice((-1, 0, 1, None))
        for _ in range(len(later) // WORDS_PER_CHANGE):
            at, change = rng.randrange(len(earlier)), rng.choice((-1, 0, 1)) if grow is None else grow
            earlier[at : at + (change < 1)] = [f"w{rng.randrange(words)}"] * (change > -1)
        lines += [earlier, later]
    assert {(i + 1, i) for i in range(0, len(lines), 2)} <= _pairs_left(spark, lines)
