"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates.

Texts with equal shingle sets are one class. In each band bucket, classes are first compared
with the least class only. Where a bucket still spans several components, members of different
components are compared too, so no link found by the bands is lost. As long as these would be many
pairs, each class is compared with a few more classes of its buckets, drawn by hash: the
components of a large group of near copies soon grow together, and few pairs remain. Every link is
confirmed on the full shingle sets; pairs that small bitmaps of the sets already rule out are
dropped before, so that only likely pairs move whole sets.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.components import connect
from martkit.llm.shingles import mix, shingle_hashes, word_hashes
from martkit.session import checkpoint_dir, join_path

# Eight rows a band keep unlike texts apart; 64 bands miss a similarity of 0.8 once in 100,000 times.
BINS, BANDS = 512, 64
FIRST_BANDS = 4
# Pivots are drawn while the pairs left outnumber the bucket members by this factor, up to so many times,
# a few at once: each turn searches for components anew.
PAIRS_A_MEMBER, TURNS, PIVOTS = 16, 3, 4
_ORDER = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1).astype(np.int16)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """Band hashes of a sorted, non-empty shingle set; an empty bin borrows from a random full one."""
    bins = (shingles >> np.uint64(55)).astype(np.int64)
    full, first = np.unique(bins, return_index=True)
    donor = np.full(BINS, -1)
    donor[full] = np.arange(len(full))
    empty = np.flatnonzero(donor < 0)
    donor[empty] = np.argmin(_ORDER[empty[:, None], full], axis=1)
    rows = shingles[first][donor].reshape(BANDS, -1)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(rows.shape[1]):
        key = mix(key * np.uint64(31) + rows[:, i])
    return key.view(np.int64)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """1024 bits, of which each shingle sets one."""
    bits = np.zeros(1024, bool)
    bits[shingles >> np.uint64(54)] = True
    return np.packbits(bits).view(np.int64)


def _sets(width: int, sketch: bool):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = [np.unique(shingle_hashes(word_hashes(t)[0], width)) for t in part["text"].to_pylist()]
                if not sketch:
                    yield pa.RecordBatch.from_arrays(
                        [part["id"], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                         pa.array([bitmap(s) for s in sets], pa.list_(pa.int64()))], ["id", "shingles", "bits"])
                    continue
                sums = [[int(np.add.reduce(f).view(np.int64)) if len(s) else 0 for s in sets for f in [mix(s + np.uint64(k))]]
                        for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[0], pa.int64()),
                     pa.array(sums[1], pa.int64()),
                     pa.array([band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                    ["id", "n_shingles", "f1", "f2", "bands"])
    return run


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` without those whose bitmaps show too many shingles that only one of the two has."""
    side = lambda name, n, bits: sets.select(F.col("id").alias(name), F.size("shingles").alias(n), F.col("bits").alias(bits))
    alone = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: F.bit_count(p.bitwiseAND(F.bitwise_not(q)))), F.lit(0), lambda t, n: t + n)
    shared = F.least(F.col("m") - alone("x", "y"), F.col("n") - alone("y", "x"))
    return (pairs.join(side("a", "m", "x"), "a").join(side("b", "n", "y"), "b")
            .where((100 + percent) * shared >= percent * (F.col("m") + F.col("n"))).select("a", "b"))


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int, likely: bool = True) -> DataFrame:
    """The ``pairs`` that are near copies; if they are not ``likely`` to be, bitmaps are compared first."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # Stored, their size is known: while it is small, Spark sends the ids to the texts, not texts to ids.
    folder = join_path(checkpoint_dir(pairs.sparkSession), f"compared-{uuid.uuid4().hex}")
    ids.write.parquet(folder)
    ids = pairs.sparkSession.read.parquet(folder)
    sets = (texts.join(ids, "id", "left_semi").dropDuplicates(["id"])
            .mapInArrow(_sets(width, False), "id long, shingles array<long>, bits array<long>"))
    if not likely:
        sets = sets.checkpoint()
        pairs = _possible(pairs, sets, percent)
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _undecided(members: DataFrame, found: DataFrame):
    """Members of buckets that span several components, and how many there are and could pair up."""
    placed = (members.join(found.withColumnRenamed("id", "rep"), "rep", "left")
              .select("key", "rep", "n_shingles", F.coalesce("component", "rep").alias("component")))
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.sum("n").alias("members"), F.sum(F.col("n") * F.col("n")).alias("alone"))
    mixed = sizes.withColumn("pairs", (F.col("members") * F.col("members") - F.col("alone")) / 2).where("pairs > 0")
    left = mixed.agg(F.coalesce(F.sum("members"), F.lit(0)).alias("members"), F.coalesce(F.sum("pairs"), F.lit(0)).alias("pairs")).first()
    return placed.join(mixed.select("key"), "key", "left_semi"), left


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Documents whose shingle sets have a Jaccard similarity of ``percent`` or more are linked.
    Null and empty texts have no shingles and stay alone. Rows that repeat a doc_id are one
    document only if their texts agree; rows without a doc_id stay alone and are kept.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    sketches = texts.mapInArrow(
        _sets(width, True), "id long, n_shingles long, f1 long, f2 long, bands array<long>").checkpoint()
    classes = (sketches.where("n_shingles > 0 and id is not null").groupBy("n_shingles", "f1", "f2")
               .agg(F.min("id").alias("rep"), F.min_by("bands", "id").alias("bands")).checkpoint())
    # A window finds the shared keys, so that members move once; the least class of each comes along.
    bucket = Window.partitionBy("key")
    members = (classes.select("rep", "n_shingles", F.posexplode("bands").alias("band", "key"))
               .withColumns({"least": F.min(F.struct("rep", "n_shingles")).over(bucket), "size": F.count("*").over(bucket)})
               .where("size > 1").select("key", "rep", "n_shingles", "band", F.col("least.rep").alias("a"), F.col("least.n_shingles").alias("n"))
               .checkpoint())
    alike = f"100 * least(n, n_shingles) >= {percent} * greatest(n, n_shingles)"
    # A few bands link most near copies; the other bands then only compare what is still apart.
    stars = members.where(F.col("band") < FIRST_BANDS).where("rep != a").where(alike)
    stars = stars.select("a", F.col("rep").alias("b")).distinct().checkpoint()
    links = _confirmed(stars, texts, width, percent).checkpoint()
    found = connect(links).checkpoint()
    part = lambda name: found.select(F.col("id").alias(name), F.col("component").alias("c" + name))
    later = (members.where(F.col("band") >= FIRST_BANDS).where("rep != a").where(alike)
             .select("a", F.col("rep").alias("b")).distinct().join(part("a"), "a", "left").join(part("b"), "b", "left")
             .where(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b").checkpoint())
    links = links.union(_confirmed(later, texts, width, percent).checkpoint())
    stars, found = stars.union(later), connect(links).checkpoint()
    for turn in range(TURNS + 1):
        rest, left = _undecided(members, found)
        if not left.pairs:
            break
        if left.pairs > PAIRS_A_MEMBER * left.members and turn < TURNS:
            # Settled buckets stay settled, so only the others are kept from turn to turn.
            rest = rest.checkpoint()
            members = rest.drop("component")
            draw = lambda what, by: F.array(*[F.min_by(F.struct(what, "n_shingles", "component"), F.xxhash64(by, F.lit(turn * PIVOTS + i)))
                                              for i in range(PIVOTS)])
            drawn = rest.groupBy("key").agg(draw("rep", "rep").alias("p"))
            asked = rest.groupBy("rep").agg(draw("key", "key").alias("m")).select("rep", F.posexplode("m").alias("i", "m"))
            met = (asked.select("rep", "i", "m.*").join(drawn, "key").withColumn("p", F.col("p")[F.col("i")])
                   .select("rep", "n_shingles", "component", F.col("p.rep").alias("b"), F.col("p.n_shingles").alias("n"), F.col("p.component").alias("other")))
        else:
            met = rest.join(rest.select("key", F.col("rep").alias("b"), F.col("n_shingles").alias("n"), F.col("component").alias("other")), "key").where("rep < b")
        pairs = (met.where("component != other").where(alike).select(F.least("rep", "b").alias("a"), F.greatest("rep", "b").alias("b"))
                 .distinct().join(stars, ["a", "b"], "left_anti").checkpoint())
        links = links.union(_confirmed(pairs, texts, width, percent, likely=False).checkpoint())
        if left.pairs <= PAIRS_A_MEMBER * left.members:
            break
        stars, found = stars.union(pairs), connect(links).checkpoint()
    same = sketches.join(classes.drop("bands"), ["n_shingles", "f1", "f2"]).where("id != rep")
    found = connect(links.union(same.select(F.col("rep").alias("a"), F.col("id").alias("b"))))
    return (sketches.join(found, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on two-word shingles."""
    return near_duplicates(spark.read.parquet(join_path(data_dir, "documents.parquet")), width=2)
