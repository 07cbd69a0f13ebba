"""Archives of other tools, odd columns and short benchmark items, on rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import struct

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from martkit.llm import decontamination, quotations, repeated_lines, toxicity, web_archive

MESSAGES = "conv_id long, turn long, role string, text string"
CLASHES = ("version", "keep", "score", "row_key", "_doc", "_version", "Score_")


def warc(kind: str, block: bytes, *more: str) -> bytes:
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", *more, f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def foreign_records() -> list[bytes]:
    body = b"<p>caf\xe9</p>"
    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    http = "Content-Type: application/http; msgtype=response"
    return [warc("warcinfo", b"software: example\r\n", "Content-Type: application/warc-fields"),
            warc("response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body, http, f"WARC-Payload-Digest: sha1:{digest}"),
            warc("metadata", b"fetchTimeMs: 1\r\n" * 40)]


@pytest.mark.parametrize("dictionary", ["none", "plain", "compressed"])
def test_foreign_archives_are_read(spark, scratch_dir, dictionary):
    words = zstandard.train_dictionary(4096, [f"WARC record {i} of {i * i}".encode() * 9 for i in range(900)])
    coder = zstandard.ZstdCompressor(dict_data=None if dictionary == "none" else words)
    raw = {"none": b"", "plain": words.as_bytes(), "compressed": zstandard.compress(words.as_bytes())}[dictionary]
    head = struct.pack("<II", web_archive.DICTIONARY_FRAME, len(raw)) + raw if raw else b""
    with open(os.path.join(scratch_dir, "a.warc.zst"), "wb") as f:
        f.write(head + b"".join(map(coder.compress, foreign_records())))
    paths = spark.createDataFrame([("file://" + os.path.join(scratch_dir, "a.warc.zst"),)], "path string")
    got = {r.record_type: r for r in web_archive.read_archives(paths).collect()}
    assert set(got) == {"warcinfo", "response", "metadata"} and all(r.fault is None and r.page_id is None for r in got.values())
    assert got["response"].payload_digest == hashlib.sha1(b"<p>caf\xe9</p>").hexdigest()
    assert (got["response"].html, got["response"].payload_bytes) == ("<p>caf�</p>", 11)


def test_one_damaged_record_costs_only_itself():
    # Made-up damage: the middle frame loses its last bytes, or has other ones in its place.
    first, middle, last = map(zstandard.compress, foreign_records())
    for broken in (middle[:-9], middle[:12] + b"\xff" * 9 + middle[21:]):
        got = [(text, fault) for text, fault in web_archive.frames(io.BytesIO(first + broken + last))]
        sound = [text for text, fault in got if text in foreign_records()]
        assert sound == [foreign_records()[0], foreign_records()[2]] or sound == [foreign_records()[0]] and "cut" in got[-1][1]
    with pytest.raises(ValueError):
        web_archive.parse_record(foreign_records()[1].replace(b"caf", b"tea"))


def test_written_archives_are_plain_zstandard_files_read_side_by_side(spark, scratch_dir):
    rows = [(i, None, "x" * (i % 3) * 600) for i in range(60)] + [(None, "http://a/", None)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    archives = web_archive.write_archives(pages, "file://" + scratch_dir + "/w")
    for r in archives.collect():
        with open(r.path.removeprefix("file://"), "rb") as f:
            assert struct.unpack("<I", f.read(4))[0] == web_archive.DICTIONARY_FRAME
    back = web_archive.read_archives(archives)
    assert back.rdd.getNumPartitions() == archives.count()
    got = {r.page_id: r for r in back.collect()}
    assert back.count() == 62 and not any(r.fault for r in got.values())
    for i, _, html in rows[:60]:
        revisit = i % 3 == 2 and i < 59
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 59) if revisit else ("response", None))
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(html), hashlib.sha1(html.encode()).hexdigest())


def test_repeated_wording_names_the_nearest_message(spark):
    # Made-up turns that share their wording; the last long conversation spans several blocks of turns.
    rows = [(1, 0, "a", "Thanks"), (1, 1, "b", "Any time"), (1, 2, "a", "Thanks"), (1, 3, "b", "> Thanks\nBye"), (1, 4, "a", "Thanks")]
    rows += [(2, t, "a", "Thanks" if t % 1500 == 7 else f"> Thanks\nreply {t}") for t in range(0, 4000, 7)]
    got = {(r.conv_id, r.turn): r.reply_to for r in quotations.reply_threads(spark.createDataFrame(rows, MESSAGES)).collect()}
    thanks = {c: [t for k, t, _, text in rows if k == c and text == "Thanks"] for c in (1, 2)}
    for conv, turn, _, text in rows:
        before = [t for t in thanks[conv] if t < turn]
        assert got[conv, turn] == (max(before) if before and text.startswith(">") else None), (conv, turn)


def test_short_benchmark_items_count_as_whole_words_only(spark):
    docs = spark.createDataFrame([(1, "The  Answer is 42."), (2, "the answer is 420"), (3, "theanswer is 42"), (4, ""), (5, None), (6, "私は東京に住む")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "answer is 42"), (2, ""), (3, None), (4, "東京")], "item_id long, text string")
    assert {tuple(r) for r in decontamination.contaminated(docs, items).collect()} == {(1, 1, 0), (6, 4, 0)}


def test_benchmark_search_equals_brute_force():
    rng = np.random.default_rng(4)
    letters = list("abc ")
    for _ in range(60):
        text = decontamination.normalised("".join(rng.choice(letters, 400)))
        at = int(rng.integers(0, 300))
        item = list(text[at:at + 80])
        for place in rng.integers(0, 80, rng.integers(0, 8)):
            item[min(place, len(item) - 1)] = "d"
        item = "".join(item)
        row = list(range(len(item) + 1))
        best, budget = row[-1], int(len(item) * 0.05)
        for c in text:
            new = [0]
            for i, x in enumerate(item, 1):
                new.append(min(row[i] + 1, new[-1] + 1, row[i - 1] + (x != c)))
            row, best = new, min(best, new[-1])
        assert decontamination.matches(text, ((1, item),), 0.05) == ({1: best} if best <= budget else {})


def test_repeated_lines_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    pool = [f"Shared line number {i} of all" for i in range(9)] + ["short", "", "  padded line of many words\t"]
    rows = [(int(i), "\n".join(str(x) for x in rng.choice(pool, rng.integers(0, 6)))) for i in range(60)] + [(70, None), (3, pool[0])]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    holders: dict[str, set[int]] = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    keeps = lambda doc, line: len(key(line)) < 20 or len(holders[key(line)]) < 3 or doc == max(holders[key(line)])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_lines.with_bitmaps(docs, repeated_lines.repeated_lines(docs)).collect()
    assert sorted((r.doc_id, repeated_lines.kept_lines(r.text, r.keep)) for r in got) == sorted(
        (doc, [line for line in (text or "").split("\n") if keeps(doc, line)]) for doc, text in rows)


def test_pairs_of_terms_decide_held_out_toxicity(spark):
    # Made-up words: either word alone is harmless, both together are marked toxic.
    rng = np.random.default_rng(2)
    rows = []
    for i in range(1500):
        kind = i % 4
        words = [f"{chr(97 + n % 26)}{chr(97 + n // 26)}filler" for n in rng.integers(0, 600, 12)]
        rows.append((i, " ".join(words + ["grumbo"] * (kind & 1) + ["zelphan"] * (kind >> 1)), int(kind == 3)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    got = toxicity.score_toxicity(docs, model).where(toxicity.held_out()).collect()
    assert len(got) > 300 and np.mean([(r.score >= 0.7) == bool(r.toxic) for r in got]) > 0.97


def test_stages_keep_columns_of_any_name(spark, scratch_dir):
    line = "a line that three documents hold"
    rows = [(i, "s", "en", 1, f"{line}\nown text {i} " + " ".join(f"w{i}x{j}" for j in range(20))) for i in range(4)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumns({c: F.lit("own") for c in CLASHES})
    spark.createDataFrame([(0, 0), (2, 1)], "doc_id long, toxic int").write.parquet(scratch_dir + "/labels.parquet")
    spark.createDataFrame([(1, "x" * 50)], "item_id long, text string").write.parquet(scratch_dir + "/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.limit(0)):
            out = stage(spark, given, scratch_dir)
            assert out.columns == docs.columns
            left = out.collect()
            assert all(r[c] == "own" for r in left for c in CLASHES)
            assert len(left) == (0 if given is not docs else 5), name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir).count() == 5
