"""Near duplicates against a brute-force comparison of one large group of edited copies."""

from __future__ import annotations

import random

import numpy as np
import pytest

from martkit.llm import near_duplicates as nd


def _groups(texts: dict[int, str]) -> dict[int, int]:
    sets = {i: {tuple(t.split()[n:n + 2]) for n in range(len(t.split()) - 1)} for i, t in texts.items()}
    label = {i: i for i in texts}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {i: root(i) for i in texts}


@pytest.mark.parametrize("pairs", [0, 2])
def test_no_link_of_a_large_group_of_edited_copies_is_lost(spark, monkeypatch, pairs):
    monkeypatch.setattr(nd, "PAIRS_A_MEMBER", pairs)
    monkeypatch.setattr(nd, "PIVOTS", 2)
    rng = random.Random(4)
    base = [f"w{rng.randrange(4000)}" for _ in range(150)]
    texts = {}
    for i in range(160):
        # Made-up edits: copies of the base differ by 8 to 20 words, so many are alike only through others.
        words = list(base)
        for at in rng.sample(range(150), rng.randrange(8, 20) // 2):
            words[at] = f"x{rng.randrange(10 ** 6)}"
        texts[i] = " ".join(words)
    got = nd.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), width=2).collect()
    assert {r.doc_id: r.component_id for r in got} == _groups(texts)


def test_bitmaps_rule_out_unlike_pairs_and_no_near_copy(spark):
    rng = np.random.default_rng(3)
    base, sets, alike = rng.integers(0, 2 ** 63, 300).astype(np.uint64), {}, set()
    for i, own in enumerate([0, *range(5, 200, 5)], 1):
        # Made-up sets: each shares all but ``own`` shingles with the first.
        sets[i] = np.concatenate((base[own:], rng.integers(0, 2 ** 63, own).astype(np.uint64)))
        if 100 * (300 - own) >= 80 * (300 + own):
            alike.add(i)
    rows = [(i, s.view(np.int64).tolist(), nd.bitmap(s).tolist()) for i, s in sets.items()]
    frame = spark.createDataFrame(rows, "id long, shingles array<long>, bits array<long>")
    pairs = spark.createDataFrame([(1, i) for i in sets], "a long, b long")
    left = {r.b for r in nd._possible(pairs, frame, 80).collect()}
    assert alike <= left and len(left - alike) < 10
