"""Fingerprints and their components against a plain comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tradeflow.llm import fingerprints
from tradeflow.llm.fingerprints import link_documents, tile_links


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(ids: list[int], values: list[int], radius: int) -> list[int]:
    found = list(ids)
    changed = True
    while changed:
        changed = False
        for i, x in enumerate(values):
            for j, y in enumerate(values):
                if found[j] < found[i] and (x ^ y).bit_count() <= radius:
                    found[i], changed = found[j], True
    return found


@pytest.mark.parametrize("tile", [fingerprints.TILE, 5])
def test_components_equal_a_plain_comparison(spark, monkeypatch, tile):
    monkeypatch.setattr(fingerprints, "TILE", tile)
    rng = random.Random(tile)
    texts = [None, "", " \n ", "One", "one", "a b c", "A B c d e", "é 🤖 x y z " * 4000]
    while len(texts) < 160:
        words = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(30, 200))]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    ids = rng.sample(range(10_000), len(texts))
    rows = [(i, t, "made up", 1) for i, t in zip(ids, texts, strict=True)]
    df = spark.createDataFrame([*rows, rows[-1], (None, texts[-1], "made up", 1)], "doc_id long, text string, fingerprint string, n int")
    found = link_documents(df, "doc_id", "text").collect()
    values = [plain_fingerprint(t) for t in texts]
    expected = dict(zip(ids, zip(values, plain_components(ids, values, fingerprints.RADIUS), strict=True), strict=True))
    assert len(found) == len(texts) + 2
    assert len(set(expected.values())) < len(expected)
    for row in found:
        doc_id = ids[-1] if row.doc_id is None else row.doc_id
        assert (row.fingerprint % 2**64, row.component_id) == expected[doc_id]
    assert link_documents(df.limit(0), "doc_id", "text").count() == 0


def test_tiles_pass_on_few_links():
    """A group of near copies gives one link a member, not one a pair."""
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, dtype=np.uint64)
    group = np.unique(base ^ (np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64)))
    nodes, roots = tile_links(group, None, 4)
    assert len(nodes) == len(group) - 1 and not roots.any()
    nodes, roots = tile_links(group[:100], group[100:], 4)
    assert len(nodes) == len(group) - 1 and not roots.any()
