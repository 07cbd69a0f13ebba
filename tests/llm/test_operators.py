"""Corpus operators on small rows made up for these tests."""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import tiktoken

import corpus_pipeline
from martkit.llm import byte_pairs, decontamination, licences, near_duplicates, quotations, repeated_lines, repeated_passages, vector_search, web_archive

DOCS = "doc_id long, text string, keep string"
WORDS = " ".join(f"w{i}" for i in range(60))


def test_tokens_equal_the_reference_library():
    with open(byte_pairs.default_ranks(), "rb") as f:
        data = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    known = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder = byte_pairs.BytePairs(data)
    texts = ["", None, "Hello  world's été 東京 123", "ab" * 3000, " \n\t x\x00", "unbelievablyextraordinary" * 2]
    for text, ids in zip(texts, coder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == known.encode_ordinary(text or "")
        assert coder.decode(ids) == (text or "").encode()


def test_near_duplicates_link_copies_only(spark):
    rows = [(3, WORDS, None), (1, WORDS + " end", None), (2, "something else entirely", None), (4, None, None), (5, "", None)]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {3: 1, 1: 1, 2: 2, 4: 4, 5: 5}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert repeated_lines.repeated_lines(docs).count() == 0


def test_repeated_lines_stay_in_the_newest_document(spark):
    line = "This line is long enough."
    rows = [(i, f"own {i}\n{line.upper() if i == 1 else line} ", None) for i in (1, 2, 3)] + [(4, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    marked = repeated_lines.with_bitmaps(docs, repeated_lines.repeated_lines(docs)).collect()
    kept = {r.doc_id: repeated_lines.kept_lines(r.text, r.keep) for r in marked}
    assert kept == {1: ["own 1"], 2: ["own 2"], 3: ["own 3", line + " "], 4: [""]}


def test_edited_benchmark_passage_is_found(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch"
    docs = spark.createDataFrame([(1, "x " + item.replace("lazy", "lazi") + " y", None), (2, "clean text", None), (3, None, None)], DOCS)
    found = decontamination.contaminated(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, 9, 1)]


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.integers(-9, 9, 6) * (i % 7)).tolist()) for i in range(300)] + [(300, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<long>")
    got = vector_search.top_products(vectors, vectors.where("vec_id < 20"), 5).collect()
    for q in range(20):
        want = sorted((-int(np.dot(rows[q][1], v)), i) for i, v in rows[:300] if i != q)[:5]
        assert sorted((-r.score, r.vec_id) for r in got if r.query_id == q) == want


def test_archives_return_their_pages(spark, scratch_dir):
    page = "<p>é</p>" * 200
    pages = spark.createDataFrame([(1, "http://a/", page), (2, None, page), (3, "http://b/", None)], "page_id long, url string, html string")
    got = {r.page_id: r for r in web_archive.read_archives(web_archive.write_archives(pages, os.path.join(scratch_dir, "w"))).collect()}
    assert (got[1].record_type, got[1].refers_to, got[1].payload_bytes) == ("revisit", 2, len(page.encode()))
    assert (got[2].html, got[3].html, got[3].record_type) == (page, "", "response")


def test_quotes_name_the_message_they_repeat(spark):
    rows = [(1, 0, "a", "First words"), (1, 1, "b", "> First  words\nA reply"), (1, 2, "a", "> > First words\n> A reply\nThanks"), (1, 3, "b", None)]
    got = quotations.reply_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.turn, r.reply_to, r.root_turn, r.depth, r.text) for r in got} == {
        (0, None, 0, 0, "First words"), (1, 0, 0, 1, "A reply"), (2, 1, 0, 2, "Thanks"), (3, None, 3, 0, "")}


def test_odd_messages_keep_their_rows(spark):
    # Made-up turns: repeated, without ids or text, and quotes of quotes only.
    rows = [(1, 0, "a", "Hello"), (1, 0, "a", "Hello"), (None, 2, "a", "> Hello"), (1, None, "b", "> Hello\nYes"),
            (1, 3, "b", "> > > HELLO \n"), (2, 0, None, "Hello")]
    got = quotations.reply_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.turn, r.reply_to, r.root_turn, r.depth, r.text) for r in got} == {
        (1, 0, None, 0, 0, "Hello"), (None, 2, None, 2, 0, ""), (1, None, None, None, 0, "Yes"), (1, 3, 0, 0, 1, ""),
        (2, 0, None, 0, 0, "Hello")}
    assert len(got) == 5


def test_near_copies_are_linked_behind_common_wording(spark):
    common = " ".join(f"c{i}" for i in range(20))
    rows = [(2 * n + k, f"{common} " + " ".join(f"p{n}w{i}" for i in range(19)) + f" end{k}", None) for n in range(60) for k in (0, 1)]
    got = repeated_passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    whole = {r.doc_id: {p.cluster for p in r.passages if p.words == 40} for r in got}
    assert all(whole.get(2 * n) and whole[2 * n] == whole.get(2 * n + 1) for n in range(60))
    assert len(set().union(*whole.values())) == 60
    assert all(r.repeated_words == 40 for r in got)


def test_keys_of_a_repeated_paragraph_are_sent_once():
    text = "The made up sentence of this test has more than eight words in all. "
    batch = pa.RecordBatch.from_pydict({"text": [text * 2, text.lower() + "short", ""]})
    rows = [r for b in repeated_passages._single_keys(8)([batch]) for r in b.to_pylist()]
    assert len(rows) == len({(r["id"], r["key"]) for r in rows}) == repeated_passages.SINGLES * len({r["id"] for r in rows})


def test_passages_in_capitals_are_found(spark):
    passage = " ".join(f"WORD{i * i}" for i in range(50))
    rows = [(n, " ".join(f"Own{n}x{i}" for i in range(9 + n)) + f" {passage} " + " ".join(f"Last{n}x{i}" for i in range(9)), None) for n in (1, 2)]
    got = {r.doc_id: r for r in repeated_passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert set(got) == {1, 2}
    assert 20 <= got[2].repeated_words == got[2].removable_words <= 50 and got[1].removable_words == 0


def test_full_notices_name_their_family(spark):
    # Made-up copyright lines before the usual notices, each in one paragraph.
    notices = [
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
                "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
                "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."),
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
                       "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
        ("GPL", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.")]
    notices += [
        ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License."),
        ("AGPL", "This program is free software: you can redistribute it under the terms of the GNU Affero General Public License, version 3."),
        ("CC-BY-SA", "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("CC-BY-ND", "This work is licensed under the Creative Commons Attribution-NoDerivatives 4.0 International License."),
        ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted.")]
    rows = [(i, f"Copyright 2020 Example Authors. {text}", None) for i, (_, text) in enumerate(notices)]
    rows += [(i, " ".join(f"plain{i * j % 97}" for j in range(1, 30)), None) for i in range(10, 210)]
    got = licences.licence_scan(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: r.family for r in got} == {i: family for i, (family, _) in enumerate(notices)}


def test_licence_scan_learns_from_every_ordinary_paragraph(spark):
    notice = ["mit", "license", "mit license", "version", "2.0", "version 2.0"]
    lines = [f"plain text {n} in some version of its own" for n in range(9000)] + ["Under the MIT license, version 2.0."]
    docs = spark.createDataFrame([(n, "\n".join(lines[n::7]), None) for n in range(7)], DOCS)
    got = licences.ordinary_paragraphs(licences.with_terms(licences.paragraphs(docs), notice), [notice]).collect()
    assert [(r["held"], r["count"]) for r in got] == [(["version"], 9000)]


def test_partial_quotes_name_their_message(spark):
    # Made-up turns that quote one paragraph, or trim the quote.
    rows = [(1, 0, "a", "Hello\n\nShall we meet on Monday?\n\nBring the plans."), (1, 1, "b", "Hello\nI am away.\nAsk Kim."),
            (1, 2, "a", "> Shall we meet\n> on Monday?\nYes"), (1, 3, "b", "> Hello\n> I am away.\nA pity")]
    got = quotations.reply_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.turn: r.reply_to for r in got} == {0: None, 1: None, 2: 0, 3: 1}


def test_documents_without_own_id_are_removed_too(spark, scratch_dir):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch"
    spark.createDataFrame([(9, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    rows = [(None, WORDS, None), (None, WORDS + " end", None), (7, "one text", None), (7, "one text", None), (7, "another", None),
            (None, f"x {item} y", None)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), scratch_dir)
    assert sorted(r.text[:8] for r in left.collect()) == ["another", "one text", "w0 w1 w2", "x the qu"]
    clean = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, DOCS), scratch_dir)
    assert sorted(r.text[:8] for r in clean.collect()) == ["another", "one text", "one text", "w0 w1 w2", "w0 w1 w2"]
