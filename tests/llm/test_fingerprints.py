"""Fingerprints against full shingle sets, on texts made up for these tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from martkit.llm import fingerprints as fp

DOCS = "doc_id long, text string, block string"


def shingles(text: str) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def likeness(a: str, b: str) -> float:
    x, y = shingles(a), shingles(b)
    return len(x & y) / len(x | y) if x | y else 1.0


def texts(n: int, words: int) -> list[str]:
    rng = random.Random(3)
    return [" ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(words))) for _ in range(n)]


def test_estimates_are_close_and_merge():
    rng = random.Random(5)
    words = [f"w{rng.randrange(9999)}" for _ in range(9000)]
    a, b = " ".join(words[:6000]), " ".join(words[2000:])
    x, y = fp.fingerprint(a), fp.fingerprint(b)
    assert np.array_equal(fp.decode(fp.encode(x)), x)
    assert abs(fp.resemblance(x, y) - likeness(a, b)) < 0.1
    assert abs(fp.containment(x, y) - 4000 / 6000) < 0.15
    assert abs(fp.distinct_shingles(x) / len(shingles(a)) - 1) < 0.2
    assert np.array_equal(fp.merge(x, y), np.unique(np.concatenate([x, y]))[:fp.SIZE])
    assert fp.resemblance(fp.fingerprint(""), fp.fingerprint(None)) == 1.0
    assert np.array_equal(fp.fingerprint("same words again and " * 4000), np.unique(fp.fingerprint("same words again and " * 3)))


@pytest.mark.parametrize("n", [0, 1, 2, 90])
def test_edited_copies_take_from_the_next_document(spark, n):
    rows = [(i * 3, t, "own") for i, t in enumerate(texts(n, 120))]
    if n > 2:
        rows += [(1000, None, None), (1001, "", None), (1002, "é" * 50_000 + " end", None), (1003, "  \n", None)]
    got = {r.doc_id: r for r in fp.compare_with_edits(spark.createDataFrame(rows, DOCS).repartition(5)).collect()}
    assert len(got) == len(rows)
    order = sorted(rows, reverse=True, key=lambda r: r[0])
    for row, nxt in zip(order, order[1:] + order[:1]):
        text, other, r = row[1] or "", nxt[1] or "", got[row[0]]
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == fp.encode(fp.fingerprint(text)) and r.edited_fingerprint == fp.encode(fp.fingerprint(edited))
        assert r.near_edited == pytest.approx(likeness(text, edited)) and r.near_next == pytest.approx(likeness(text, other))


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    rows = [(None, "a b c d e f", None)] * 3 + [(5, "x y", None), (5, "x y", None), (4, "z", None)]
    got = fp.compare_with_edits(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((str(r.doc_id), r.near_next) for r in got) == [("4", 0.0), ("5", 0.0), ("5", 1.0)] + [("None", None)] * 3


def test_a_source_gets_the_fingerprint_of_all_its_documents(spark):
    rows = [(i, t, "hot" if i % 3 else None) for i, t in enumerate(texts(60, 80))] + [(99, None, "empty")]
    prints = fp.fingerprints(spark.createDataFrame(rows, DOCS).repartition(4))
    got = {r.block: r.fingerprint for r in fp.merge_fingerprints(prints, ["block"]).collect()}
    for key in ("hot", None, "empty"):
        whole = np.unique(np.concatenate([fp.fingerprint(r[1]) for r in rows if r[2] == key]))[:fp.SIZE]
        assert got[key] == fp.encode(whole)
