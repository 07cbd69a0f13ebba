"""Passages repeated across documents: near copies of paragraphs, and equal pieces of any text.

A paragraph here is a run of words from one sentence start to the next, so that a passage pasted
into the middle of another text is still cut at the same places. Besides, each text is cut whole
into short pieces at places chosen by the hashes of its words, so that text without sentences, in
capitals or full of names is searched too; pieces count only when they are equal.

Four single MinHash values tell which paragraphs may have a near copy; at a similarity of 0.8 they
miss one in 600. These paragraphs are then put in buckets by bands of four values, which keep apart
what merely shares common wording. In each bucket, all are compared with the least, then those that
are still in different components with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.components import connect
from martkit.llm.shingles import mix, shingle_hashes, word_hashes
from martkit.session import checkpoint_dir, join_path, new_run_dir

SINGLES, WIDTH = 4, 5
# At a similarity of 0.8, 16 bands of four values miss one pair in 5,000.
BANDS, ROWS = 16, 4
BLOCK_CHARS = 500_000
_NONE = np.uint64(2**64 - 1)


def paragraph_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which words begin a paragraph: after a line break or . ! ?, or with a capital letter."""
    first, follow = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    capital = (first >= 65) & (first <= 90) | (first == 0xC3) & (follow >= 0x80) & (follow <= 0x9E)
    marks = np.concatenate(([0], np.cumsum(np.isin(data, np.frombuffer(b"\n.!?", np.uint8)))))
    stop = np.diff(marks[starts], prepend=-1) > 0
    return np.flatnonzero(capital | stop)


def _least_around(values: np.ndarray, reach: int) -> np.ndarray:
    """Least value within ``reach`` places of each place."""
    edge = np.full(reach, _NONE)
    out, span = np.concatenate((edge, values, edge)), 1
    while 2 * span <= 2 * reach + 1:
        out, span = np.minimum(out[:-span], out[span:]), 2 * span
    rest = 2 * reach + 1 - span
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def piece_starts(words: np.ndarray, paragraphs: np.ndarray, texts: np.ndarray, least: int) -> np.ndarray:
    """Cuts at least ``least`` and under twice as many words apart, the same wherever a passage stands.

    The start of each text is a cut. Of the other words, the one with the least hash goes first and
    rules out its neighbours; starts of paragraphs go before all others.
    """
    rank = mix(words * np.uint64(3) + np.append(words[1:], np.uint64(0))) >> np.uint64(17) << np.uint64(16)
    rank |= mix(np.arange(len(words), dtype=np.uint64)) >> np.uint64(48)  # for equal word pairs
    rank |= np.uint64(1 << 63)
    rank[paragraphs] &= np.uint64((1 << 63) - 1)
    around, chosen, picked = np.arange(1 - least, least), np.zeros(len(words), bool), texts
    rank[-least + 1:] = _NONE
    while len(picked):
        chosen[picked] = True
        rank[np.clip(picked[:, None] + around, 0, len(words) - 1)] = _NONE
        picked = np.flatnonzero((rank == _least_around(rank, least - 1)) & (rank != _NONE))
    return np.flatnonzero(chosen)


def _blocks(batches, *names: str):
    """Columns of a few rows at a time, by length of text (the first column)."""
    for batch in batches:
        rows, size = [], 0
        for row in zip(*(batch[c].to_pylist() for c in names)):
            rows.append(row)
            size += len(row[0])
            if size >= BLOCK_CHARS:
                yield list(zip(*rows))
                rows, size = [], 0
        if rows:
            yield list(zip(*rows))


class _Cut:
    """Words, shingles and paragraphs of several texts, joined by line breaks."""

    def __init__(self, texts, min_words: int):
        joined = "\n".join(texts)
        self.min_words = min_words
        self.words, self.at = word_hashes(joined)
        self.bytes = np.cumsum([0, *(len(t.encode()) + 1 for t in texts[:-1])])
        self.first = np.searchsorted(self.at, self.bytes)
        self.enough = len(self.words) >= max(min_words, WIDTH)
        if self.enough:
            self.shingles = shingle_hashes(self.words, WIDTH)
            self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(self.shingles + np.uint64(9)))))
            self.starts = paragraph_starts(np.frombuffer(joined.encode(), np.uint8), self.at)

    def spans(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last word (exclusive) from each start to the next, where long enough."""
        ends = np.append(starts[1:], len(self.words))
        long = ends - starts >= self.min_words
        return starts[long], ends[long]

    def ids(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (self.sums[b - WIDTH + 1] - self.sums[a]).view(np.int64)


def _passages(min_words: int):
    def run(batches):
        for texts, docs in _blocks(batches, "text", "doc_id"):
            cut = _Cut(texts, min_words)
            if not cut.enough:
                continue
            a, b = cut.spans(cut.starts)
            begins = np.unique(cut.first[cut.first < len(cut.words)])
            c, d = cut.spans(piece_starts(cut.words, cut.starts, begins, min_words))
            new = ~np.isin(c * len(cut.words) + d, a * len(cut.words) + b)
            paragraph = np.arange(len(a) + new.sum()) < len(a)
            a, b = np.concatenate((a, c[new])), np.concatenate((b, d[new]))
            text = np.searchsorted(cut.bytes, cut.at[a], "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (np.array(docs)[text], a - cut.first[text], cut.at[a] - cut.bytes[text], b - a, cut.ids(a, b), paragraph))],
                ["doc_id", "first", "start", "words", "id", "paragraph"])
    return run


def _single_keys(min_words: int):
    """The single MinHash values of each paragraph, a row each."""
    def run(batches):
        for (texts,) in _blocks(batches, "text"):
            cut = _Cut(texts, min_words)
            a, b = cut.spans(cut.starts) if cut.enough else ((), ())
            if not len(a):
                continue
            ids, at = np.unique(cut.ids(a, b), return_index=True)
            bounds = np.column_stack([a, b - WIDTH + 1]).ravel()
            keys = np.column_stack([np.minimum.reduceat(np.append(mix(cut.shingles + np.uint64(k)), _NONE), bounds)[::2]
                                    for k in range(1, SINGLES + 1)])[at].ravel()
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.repeat(ids, SINGLES))], ["key", "id"])
    return run


def _sets(min_words: int):
    """Shingle sets of the paragraphs whose ids are wanted, with their band keys."""
    def run(batches):
        for texts, wanted in _blocks(batches, "text", "wanted"):
            cut = _Cut(texts, min_words)
            if not cut.enough:
                continue
            a, b = cut.spans(cut.starts)
            ids, at = np.unique(cut.ids(a, b), return_index=True)
            here = np.isin(ids, np.concatenate([np.array(w, np.int64) for w in wanted]))
            ids, at = ids[here], at[here]
            if not len(ids):
                continue
            sets = [np.unique(cut.shingles[x:y - WIDTH + 1]) for x, y in zip(a[at], b[at])]
            sizes = np.array([len(s) for s in sets])
            every, begin = np.concatenate(sets), np.cumsum(sizes) - sizes
            bands = []
            for band in range(BANDS):
                key = np.full(len(sets), band, np.uint64)
                for row in range(ROWS):
                    salt = np.uint64(100 + band * ROWS + row)
                    key = mix(key * np.uint64(31) + np.minimum.reduceat(mix(every + salt), begin))
                bands.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array(list(np.column_stack(bands)), pa.list_(pa.int64()))], ["id", "shingles", "bands"])
    return run


def _near_links(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that join all paragraphs which are near copies, directly or through others."""
    bucket = Window.partitionBy("key")
    members = (sets.select("id", F.size("shingles").alias("n"), F.explode("bands").alias("key"))
               .withColumns({"least": F.min(F.struct("id", "n")).over(bucket), "size": F.count("*").over(bucket)})
               .where("size > 1").select("key", "id", "n", F.col("least.id").alias("a"), F.col("least.n").alias("m")).checkpoint())
    alike = f"100 * least(m, n) >= {percent} * greatest(m, n)"

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
        common = F.size(F.array_intersect("x", "y"))
        return both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b").checkpoint()

    stars = members.where("id != a").where(alike).select("a", F.col("id").alias("b")).distinct().checkpoint()
    links = confirmed(stars)
    placed = (members.select("key", "id", "n").join(connect(links), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    mixed = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    rest = placed.join(mixed.select("key"), "key", "left_semi").checkpoint()
    other = rest.select("key", F.col("id").alias("b"), F.col("n").alias("m"), F.col("component").alias("other"))
    apart = (rest.withColumnRenamed("id", "a").join(other, "key").where("a < b and component != other").where(alike)
             .select("a", "b").distinct().join(stars, ["a", "b"], "left_anti"))
    return links.union(confirmed(apart))


def _covered(passages: Column) -> Column:
    """Number of words in passages sorted by place, which may overlap."""
    zero = F.lit(0).cast("long")
    end = lambda x: x["first"] + x["words"]
    return F.aggregate(passages, F.struct(zero.alias("reach"), zero.alias("total")), lambda s, x: F.struct(
        F.greatest(s["reach"], end(x)).alias("reach"),
        (s["total"] + F.greatest(zero, end(x) - F.greatest(s["reach"], x["first"]))).alias("total")), lambda s: s["total"])


def repeated_passages(docs: DataFrame, min_words: int = 8, percent: int = 80, min_total: int = 20) -> DataFrame:
    """(doc_id, repeated_words, removable_words, passages) for documents that share passages.

    Paragraphs of ``min_words`` or more whose five-word shingles have a Jaccard similarity of
    ``percent`` or more are linked, and so are equal pieces of any text, of ``min_words`` to twice
    as many words; a cluster over several documents stays in its least doc_id. Documents with fewer
    than ``min_total`` repeated words are left out, as are rows without id. ``passages`` lists byte
    offset, word count, cluster and whether the copy is to be removed; pieces may overlap paragraphs,
    and their words count once.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    # Parquet takes a third of the space of a checkpoint here.
    store, schema = new_run_dir(spark, "repeated_passages"), "doc_id long, first long, start long, words long, id long, paragraph boolean"
    texts.mapInArrow(_passages(min_words), schema).write.parquet(join_path(store, "passages"))
    found = spark.read.schema(schema).parquet(join_path(store, "passages"))
    # Keys are many and read once, so they are not stored; a window finds the shared ones in a single move.
    bucket = Window.partitionBy("key")
    (texts.select("text").mapInArrow(_single_keys(min_words), "key long, id long")
     .withColumns({"a": F.min("id").over(bucket), "z": F.max("id").over(bucket)})
     .where("a < z").select("id").distinct().write.parquet(join_path(store, "candidates")))
    ids = spark.read.schema("id long").parquet(join_path(store, "candidates"))
    # Stored, their size is known: while it is small, Spark sends the ids to the texts, not texts to ids.
    (found.where("paragraph").join(ids, "id", "left_semi").groupBy("id").agg(F.min("doc_id").alias("doc_id"))
     .groupBy("doc_id").agg(F.collect_list("id").alias("wanted")).write.parquet(join_path(store, "wanted")))
    wanted = spark.read.schema("doc_id long, wanted array<long>").parquet(join_path(store, "wanted"))
    sets = (texts.join(wanted, "doc_id").select("text", "wanted")
            .mapInArrow(_sets(min_words), "id long, shingles array<long>, bands array<long>").dropDuplicates(["id"]).checkpoint())
    # Passages move once, to the others with their id; only those that are repeated go on.
    same = Window.partitionBy("id")
    (found.drop("paragraph").join(connect(_near_links(sets, percent)), "id", "left")
     .withColumns({"lo": F.min("doc_id").over(same), "hi": F.max("doc_id").over(same)})
     .where("lo < hi or component is not null").withColumn("cluster", F.coalesce("component", "id")).drop("id", "component", "lo", "hi")
     .write.parquet(join_path(store, "repeated")))
    repeated = spark.read.schema("doc_id long, first long, start long, words long, cluster long").parquet(join_path(store, "repeated"))
    clusters = (repeated.groupBy("cluster").agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
                .where("keeper < last").drop("last"))
    hits = repeated.join(clusters, "cluster").withColumn("removable", F.col("doc_id") != F.col("keeper"))
    places = F.sort_array(F.collect_list(F.struct("start", "words", "cluster", "removable", "first")))
    shown = F.transform("places", lambda x: F.struct(*(x[c].alias(c) for c in ("start", "words", "cluster", "removable"))))
    return (hits.groupBy("doc_id").agg(places.alias("places"))
            .select("doc_id", _covered(F.col("places")).alias("repeated_words"),
                    _covered(F.filter("places", lambda x: x["removable"])).alias("removable_words"), shown.alias("passages"))
            .where(F.col("repeated_words") >= min_total))


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share passages with others."""
    return repeated_passages(spark.read.parquet(join_path(data_dir, "documents.parquet")))
