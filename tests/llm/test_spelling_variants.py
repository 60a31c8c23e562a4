"""Spelling variants against a plain comparison of all words, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tradeflow.llm import spelling_variants
from tradeflow.llm.spelling_variants import group_spellings, letter_signatures


def one_letter_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def plain_groups(texts: list[str | None]) -> set[tuple]:
    lower = lambda word: "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
    counts = Counter(lower(w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if one_letter_apart(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    stems = ["".join(rng.choice("abcdeéÉ") for _ in range(rng.randint(4, 9))) for _ in range(25)] + ["aaaaa", "abcde", "Garten", "straße"]
    texts: list[str | None] = [None, "", " .,- ", "word " * 20_000, "same same", "same same"]
    for _ in range(900):
        word = list(rng.choice(stems))
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            at = rng.randrange(len(word))
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "é", "B"])
        rng.choice([word, word, sorted(word)]).append("")
        texts.append(rng.choice([" ", "\n", "7", "ł"]).join(["".join(word)] * rng.randint(1, 4)))
    return texts


@pytest.mark.parametrize("crowd", [spelling_variants.CROWD, 1])
def test_groups_equal_a_plain_comparison(spark, monkeypatch, crowd):
    monkeypatch.setattr(spelling_variants, "CROWD", crowd)
    texts = made_up_texts()
    df = spark.createDataFrame([(t, "made up", i) for i, t in enumerate(texts)], "text string, word string, n long").repartition(4)
    found = [tuple(r) for r in group_spellings(df, "text").collect()]
    assert len(found) == len(set(found)) and set(found) == plain_groups(texts)
    assert any(r[1] for r in found)


def test_words_one_letter_apart_share_a_signature():
    rng = random.Random(4)
    for _ in range(300):
        word = [rng.choice("abcé") for _ in range(rng.randint(5, 12))]
        other = list(word)
        at = rng.randrange(len(other))
        other[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "z"])
        a, b = letter_signatures(["".join(word), "".join(other)])
        assert (a == b).any()


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "text string"), "text").count() == 0
    assert group_spellings(spark.createDataFrame([(None,), ("a b",)], "text string"), "text").count() == 0
