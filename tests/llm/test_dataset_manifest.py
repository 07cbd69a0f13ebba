"""The Merkle manifest against trees built by hand from small rows."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from martkit.llm import dataset_manifest as dm

DOCS = "doc_id long, source string, lang string, n_chars long, text string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, extra: int = 0) -> str:
    row = list(row)
    row[3] = None if row[3] is None else row[3] + extra
    row = [row[0], row[1], row[2], row[3], row[4]]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes: list[str], fanout: int):
    """Root and, for each leaf, its list of (before, after)."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place - place % fanout:place - place % fanout + fanout]
            ways[i].append((run[:place % fanout], run[place % fanout + 1:]))
        nodes = [sha(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
        at = [place // fanout for place in at]
    return nodes[0], ways


def expected(rows, fanout: int = 2):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(r[2], []).append(r)
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([leaf(r) for r in groups[g]], fanout) for g in langs]
    root, upper = climb([t[0] for t in trees], fanout)
    out = []
    for g, (subroot, ways), top in zip(langs, trees, upper):
        for r, way in zip(groups[g], ways):
            folded = leaf(r, int(r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0))
            for before, after in way + top:
                folded = sha(*before, folded, *after)
            proof = sha(*[d for before, after in way + top for d in before + after])
            out.append((r[0], leaf(r), subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


ROWS = ([(i, f"s{i % 3}", "en", 5, f"text {i}") for i in range(37)]
        + [(100 + i, None, "ß", None if i % 2 else i, "é" * i) for i in range(6)]
        + [(200, "s", None, 1, None), (None, "s", "de", 2, ""), (7, "s1", "en", 5, "text 7"), (7, "s1", "en", 5, "text 7")])


@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], ROWS[:2]], ids=["groups", "one row", "two rows"])
def test_every_row_is_proven_and_tampering_shows(spark, scratch_dir, rows):
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(scratch_dir + "/documents.parquet")
    got = dm.document_manifest(spark, scratch_dir)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_wider_runs_and_further_columns(spark):
    docs = spark.createDataFrame(ROWS, DOCS).withColumns({"digest": F.lit("own"), "tree": F.lit(1), "place": F.lit(2), "size": F.lit(3)})
    leaves = docs.withColumn("leaf", dm.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]))
    got = dm.manifest(leaves, "lang", "doc_id", "leaf", fanout=5)
    assert {(r.digest, r.tree, r.place, r.size) for r in got.collect()} == {("own", 1, 2, 3)}
    shown = got.select("doc_id", dm._text(F.col("root")), dm._text(dm.proof_digest(F.col("way"))), (dm.fold(F.col("leaf"), F.col("way")) == F.col("root")))
    assert sorted(map(tuple, shown.collect()), key=str) == sorted([(r[0], r[3], r[4], True) for r in expected(ROWS, 5)], key=str)


def test_no_rows(spark, scratch_dir):
    spark.createDataFrame([], DOCS).write.parquet(scratch_dir + "/documents.parquet")
    assert dm.document_manifest(spark, scratch_dir).count() == 0
