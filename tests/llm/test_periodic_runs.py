"""Periodic runs against a plain search over all periods, on small texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tradeflow.llm import periodic_runs
from tradeflow.llm.periodic_runs import collapse_runs, find_runs, restored, strongest_run, transformed
from tradeflow.llm.words import mixed


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start : start + length]
            if end > start and length >= max(6, 4 * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in gone]


def random_words(rng: random.Random) -> list[int]:
    """Words of a small or larger vocabulary with some passages repeated on the spot."""
    kinds = rng.choice([1, 2, 2, 3, 5, 50])
    words = [rng.randrange(kinds) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3)):
        passage = [rng.randrange(kinds) for _ in range(rng.randint(1, 12))]
        at = rng.randint(0, len(words))
        words[at:at] = (passage * 9)[: rng.randint(1, 9 * len(passage))]
    return words


@pytest.mark.parametrize("block", [2, 8, periodic_runs.BLOCK])
def test_runs_equal_a_plain_search(monkeypatch, block):
    monkeypatch.setattr(periodic_runs, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(60):
        texts = [random_words(rng) for _ in range(rng.randint(1, 6))]
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        words = mixed(np.array([w + 1 for t in texts for w in t], np.uint64))
        expected = [(start + int(first[i]), length, period) for i, t in enumerate(texts) for start, length, period in plain_runs(t)]
        assert list(zip(*(x.tolist() for x in find_runs(words, first)), strict=True)) == expected


def test_transform_gives_exact_cyclic_correlations():
    rng = np.random.default_rng(1)
    for size in (2, 8, 64):
        a, b = rng.integers(0, periodic_runs.PRIME, (2, size, 3))
        product = transformed(a)[periodic_runs._opposite(size)] * (transformed(b) % periodic_runs.PRIME)
        found = restored(product % periodic_runs.PRIME) % periodic_runs.PRIME
        expected = [sum(a[i].astype(object) * b[(i + shift) % size] for i in range(size)) * size % periodic_runs.PRIME for shift in range(size)]
        assert found.tolist() == [list(row) for row in expected]


def test_collapsed_texts_and_odd_rows(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", " ", "a a a a a", "a  a a\na a a b", "é 🤖 " * 5, "same same", "same same", "x y z " * 30_000]
    texts += [rng.choice(["", " "]) + rng.choice([" ", "\n"]).join("ab"[w % 2] * (w + 1) for w in random_words(rng)) for _ in range(60)]
    rows = [(i if i % 7 else None, t, "made up", "made up") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, text string, runs string, collapsed string").repartition(3)
    found = collapse_runs(df, "id", "text").withColumn("best", strongest_run("runs")).collect()
    assert len(found) == len(texts)
    by_id = {r.id: r for r in found if r.id is not None}
    for i, text in enumerate(texts):
        if i % 7 == 0:
            continue
        words = [w for w in (text or "").translate(dict.fromkeys([9, 10, 11, 12, 13], " ")).split(" ") if w]
        runs = [(0, 90_000, 3)] if len(words) == 90_000 else plain_runs(words)
        assert [tuple(r) for r in by_id[i].runs] == runs
        assert by_id[i].collapsed == " ".join(plain_collapse(words, runs))
        best = max(runs, key=lambda r: r[1] / r[2], default=None)
        assert (tuple(by_id[i].best) if by_id[i].best else None) == best
    assert collapse_runs(df.limit(0), "id", "text").count() == 0
