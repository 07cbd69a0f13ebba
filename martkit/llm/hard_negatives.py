"""Hard negatives for contrastive training, by exact integer inner products.

Anchors and candidates meet in tiles: a block of anchors stays in memory while a part of the
candidates streams past it. Strassen's recursion multiplies each pair of integer tiles; odd edges
are padded with zeros. Per anchor, a heap keeps the best rows of its own label; in a second pass,
one heap for each of these keeps the best rows of other labels whose score lies in its window.
Heaps of different parts merge by taking the best of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.session import checkpoint_dir, join_path

LEAF = 32
# Anchors of a block stay in memory; more blocks mean more copies of the candidates.
ANCHOR_BLOCK = 32768
# Labels are dealt into this many groups, so that looking for positives skips most other rows.
LABEL_GROUPS = 16
ROWS, COLUMNS = 1024, 2048
POSITIVES, NEGATIVES = 5, 10
WINDOW = (30, 90)
_NONE = np.iinfo(np.int64).min


def _leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product; doubles hold every sum while it stays below 2**53."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two int64 matrices with seven half-size products a step."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        return _leaf(a, b)
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    h, i, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:h, :i], a[:h, i:], a[h:, :i], a[h:, i:]
    b11, b12, b21, b22 = b[:i, :j], b[:i, j:], b[i:, :j], b[i:, j:]
    p1, p2 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11)
    p3, p4 = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    p5, p6, p7 = strassen(a11 + a12, b22), strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


class Heaps:
    """The k best (score, id) of each of ``n`` owners; ties go to smaller ids.

    Rows must be offered in ascending order of id."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.owner, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))
        self.floor = np.full(n, _NONE)

    def offer(self, first: int, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Scores (owners from ``first`` on, ids) where ``allowed``."""
        allowed = allowed & (scores > self.floor[first:first + len(scores), None])
        some = np.flatnonzero(allowed.any(1))
        if not len(some):
            return
        scores = np.where(allowed[some], scores[some], _NONE)
        if scores.shape[1] > self.k:
            least = np.maximum(np.partition(scores, -self.k, axis=1)[:, -self.k, None], _NONE + 1)
            ties = scores == least
            owner, at = np.nonzero((scores > least) | (ties & (np.cumsum(ties, axis=1) <= self.k)))
        else:
            owner, at = np.nonzero(scores > _NONE)
        self.merge(first + some[owner], scores[owner, at], ids[at])

    def merge(self, owner: np.ndarray, score: np.ndarray, id_: np.ndarray) -> None:
        owner, score, id_ = (np.concatenate(x) for x in ((self.owner, owner), (self.score, score), (self.id, id_)))
        order = np.lexsort((id_, -score, owner))
        owner, score, id_ = owner[order], score[order], id_[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        kept = place < self.k
        full = place == self.k - 1
        self.floor[owner[full]] = score[full]
        self.owner, self.score, self.id = owner[kept], score[kept], id_[kept]


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _tiles(anchors: DataFrame, vectors: DataFrame, scan, schema: str) -> DataFrame:
    """Let every row of ``vectors`` pass all anchors of its dimension and ``kind``, tile by tile."""
    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    parts = max(1, -(-n // blocks))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    place = lambda salt, count: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int")
    keys = ["dim", "kind", "block", "part"]
    asked = (anchors.withColumns({"block": place(0, blocks), "offered": F.lit(False)}).withColumn("part", every(parts)))
    offered = (vectors.withColumns({"part": place(1, parts), "offered": F.lit(True), "scores": F.lit(None).cast("array<long>")})
               .withColumn("block", every(blocks)))
    rows = asked.unionByName(offered).select(*keys, "offered", "vec_id", "label", "v", "scores")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, state = [], None
        for batch in batches:
            split = batch.num_rows - int(batch["offered"].to_numpy(False).sum())
            if split:
                held.append(batch.slice(0, split))
            if held and split < batch.num_rows:
                state = state or scan(pa.Table.from_batches(held))
                for at in range(split, batch.num_rows, COLUMNS):
                    state.see(batch.slice(at, min(COLUMNS, batch.num_rows - at)))
        if state:
            yield from state.found()

    return (rows.repartition(n, *keys).sortWithinPartitions(*keys, "offered", "vec_id", "label", "v").groupBy(*keys).applyInArrow(run, schema))


class _Scan:
    """Heaps of one block of anchors; ``slots`` heaps for each."""

    def __init__(self, anchors: pa.Table, slots: int, k: int):
        anchors = anchors.combine_chunks()
        self.ids, self.labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        self.vectors = _matrix(anchors["v"].combine_chunks())
        self.heaps = [Heaps(len(self.ids), k) for _ in range(slots)]
        self.last = None

    def see(self, batch: pa.RecordBatch) -> None:
        ids, labels, vectors = batch["vec_id"].to_numpy(), batch["label"].to_numpy(), _matrix(batch["v"])
        fresh = np.concatenate([[(ids[0], labels[0]) != self.last], (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1])])
        self.last = (ids[-1], labels[-1])
        ids, labels, vectors = ids[fresh], labels[fresh], vectors[fresh].T
        for at in range(0, len(self.ids), ROWS):
            part = slice(at, at + ROWS)
            self.weigh(part, strassen(self.vectors[part], vectors), ids, labels)


class _Positives(_Scan):
    def __init__(self, anchors: pa.Table, k: int):
        super().__init__(anchors, 1, k)

    def weigh(self, part, scores, ids, labels):
        self.heaps[0].offer(part.start, scores, (self.labels[part, None] == labels) & (self.ids[part, None] != ids), ids)

    def found(self):
        heap = self.heaps[0]
        yield pa.RecordBatch.from_arrays([pa.array(self.ids[heap.owner]), pa.array(heap.id), pa.array(heap.score)],
                                         ["anchor_id", "positive_id", "positive_score"])


class _Negatives(_Scan):
    def __init__(self, anchors: pa.Table, slots: int, k: int, window: tuple[int, int]):
        super().__init__(anchors, slots, k)
        scores = anchors["scores"].to_pylist()
        # An anchor with fewer positives has slots that nothing fits.
        self.low = np.array([[-(-s * window[0] // 100) for s in found] + [1] * (slots - len(found)) for found in scores], np.int64)
        self.high = np.array([[s * window[1] // 100 for s in found] + [0] * (slots - len(found)) for found in scores], np.int64)

    def weigh(self, part, scores, ids, labels):
        other = self.labels[part, None] != labels
        for slot, heap in enumerate(self.heaps):
            fits = (scores >= self.low[part, slot, None]) & (scores <= self.high[part, slot, None])
            heap.offer(part.start, scores, other & fits, ids)

    def found(self):
        for slot, heap in enumerate(self.heaps):
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.ids[heap.owner]), pa.array(np.full(len(heap.id), slot + 1, np.int32)), pa.array(heap.id), pa.array(heap.score)],
                ["anchor_id", "place", "negative_id", "negative_score"])


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both inputs hold (vec_id, label, v), v an array of integers. An anchor's positives are its
    ``positives`` best other rows of the same label. For each, its ``negatives`` best rows of other
    labels are returned whose score is between ``window`` percent of the positive's. Higher scores
    come first, ties by smaller vec_id. Rows with a null in any of the three columns take no part;
    only vectors of equal length are compared, and empty ones with none. Rows that share a vec_id
    and a label count once, by their least vector; an anchor with several labels takes the least.
    Scores must stay below 2**56. Without anchors or candidates there are no rows.
    """
    sound = lambda d: (d.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("v").cast("array<long>"))
                       .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("v", lambda x: x.isNotNull()))
                       .withColumn("dim", F.size("v")).where("dim > 0"))
    kind = F.pmod(F.xxhash64("label"), F.lit(LABEL_GROUPS)).cast("int")
    checkpoint_dir(vectors.sparkSession)
    vectors = sound(vectors)
    anchors = (sound(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "v", "dim")).alias("row")).select("vec_id", "row.*"))
    bare = anchors.withColumns({"kind": kind, "scores": F.lit(None).cast("array<long>")})
    best = _tiles(bare, vectors.withColumn("kind", kind), lambda a: _Positives(a, positives),
                  "anchor_id long, positive_id long, positive_score long")
    first = lambda keys, score, id_: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), id_))
    best = (best.withColumn("place", first(["anchor_id"], "positive_score", "positive_id"))
            .where(F.col("place") <= positives).checkpoint())
    in_order = F.array_sort(F.collect_list(F.struct("place", "positive_score")))
    asked = (best.groupBy(F.col("anchor_id").alias("vec_id")).agg(in_order["positive_score"].alias("scores"))
             .join(anchors, "vec_id").withColumn("kind", F.lit(0)))
    found = _tiles(asked, vectors.withColumn("kind", F.lit(0)), lambda a: _Negatives(a, positives, negatives, window),
                   "anchor_id long, place int, negative_id long, negative_score long")
    return (found.withColumn("rank", first(["anchor_id", "place"], "negative_score", "negative_id")).where(F.col("rank") <= negatives)
            .join(best, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of each embedding whose id is divisible by 100, in 1/256 steps.

    One label in seven is moved on by one, so that rows of a class also turn up as its negatives."""
    rows = spark.read.parquet(join_path(data_dir, "embeddings.parquet"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.where(sound).select("vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("v"))
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
