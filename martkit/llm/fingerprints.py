"""Document fingerprints: the k least hashes of a text's word shingles.

A fingerprint is those hashes in ascending order, 6 bytes each, as base64 text. Fingerprints of
parts merge into that of the whole, and two of them estimate how alike their shingle sets are,
how much of one the other contains, and how many distinct shingles there are. Up to k distinct
shingles all of this is exact.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.shingles import shingle_hashes, word_hashes
from martkit.session import join_path

SIZE, WIDTH = 256, 5
_RANGE = 1 << 48


def encode(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    rows = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.pad(rows, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def fingerprint(text: str | None, size: int = SIZE, width: int = WIDTH) -> np.ndarray:
    """The ``size`` least hashes of the text's shingles; none for null, empty or blank text."""
    hashes = shingle_hashes(word_hashes(text)[0], width) >> np.uint64(16)
    if len(hashes) > 8 * size:
        # Repeats are rare in long texts, so a part of the hashes usually holds enough distinct ones.
        least = np.unique(np.partition(hashes, 4 * size)[:4 * size])
        if len(least) >= size:
            return least[:size]
    return np.unique(hashes)[:size]


def merge(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> np.ndarray:
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated Jaccard similarity; two empty sets are alike."""
    both = merge(a, b, size)
    return float(np.isin(np.intersect1d(a, b, True), both, True).sum()) / len(both) if len(both) else 1.0


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < size else (size - 1) * _RANGE / (float(a[-1]) + 1)


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of a's shingles that b has too; an empty set is contained in any."""
    if not len(a):
        return 1.0
    return min(1.0, resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size) / distinct_shingles(a, size))


def fingerprints(docs: DataFrame, size: int = SIZE, width: int = WIDTH) -> DataFrame:
    """``docs`` with the ``fingerprint`` of each ``text``. Equal texts have equal fingerprints."""
    @F.pandas_udf("string")
    def run(texts):
        return texts.map(lambda t: encode(fingerprint(t, size, width)))

    return docs.withColumn("fingerprint", run("text"))


def merge_fingerprints(parts: DataFrame, keys: list[str], size: int = SIZE) -> DataFrame:
    """(keys, fingerprint) of everything that shares ``keys``, such as a source or a split document.

    Each task reduces a key to ``size`` hashes before they are shuffled, so a key may hold any
    number of rows. A key with only empty fingerprints gets an empty one; NULL is a key.
    """
    @F.pandas_udf("array<long>")
    def hashes(prints):
        return prints.map(lambda p: decode(p or "").astype(np.int64))

    @F.pandas_udf("string")
    def joined(found):
        return found.map(lambda h: encode(np.sort(np.asarray(h, np.uint64))))

    least = Window.partitionBy(*keys).orderBy("_hash")
    rows = (parts.select(*keys, F.explode_outer(hashes("fingerprint")).alias("_hash")).distinct()
            .withColumn("_rank", F.rank().over(least.orderBy(F.col("_hash").asc_nulls_last()))).where(F.col("_rank") <= size))
    return rows.groupBy(*keys).agg(F.collect_list("_hash").alias("_all")).select(*keys, joined("_all").alias("fingerprint"))


def _blocks(ids: DataFrame, blocks: int):
    """Places of ids in blocks of similar size: (block of an id, greatest id of each block)."""
    bounds = ids.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0] or []
    bounds = F.array(*[F.lit(b).cast("long") for b in sorted(set(bounds))])
    block = F.size(F.filter(bounds, lambda b: b < F.col("doc_id")))
    first = ids.where("doc_id is not null").groupBy(block.alias("block")).agg(F.max("doc_id").alias("id")).collect()
    return block, {r.block: r.id for r in first}


def with_next(docs: DataFrame) -> DataFrame:
    """Rows (block, lent, doc_id, text) in which each document stands right before the next lower id.

    The ids are cut into blocks; the first document of a block is also lent to the block before it,
    and the very first one to the last block, where it follows the lowest id. Rows that share an id
    follow each other by text. Rows without an id have no order: they are spread over blocks below 0.
    """
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block, first = _blocks(docs.select(F.col("doc_id").cast("long")), n)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spread = -1 - F.pmod(F.xxhash64("text"), F.lit(n)).cast("int")
    rows = docs.select(F.when(F.col("doc_id").isNull(), spread).otherwise(block).alias("block"), F.lit(False).alias("lent"), "doc_id", "text")
    if first:
        order = sorted(first, reverse=True)
        before = dict(zip(order[1:] + order[:1], order))
        lender = F.create_map(*[F.lit(x) for b in order for x in (first[b], before[b])])
        heads = docs.where(F.col("doc_id").isin(*first.values())).groupBy("doc_id").agg(F.min("text").alias("text"))
        rows = rows.union(heads.select(F.element_at(lender, F.col("doc_id")), F.lit(True), "doc_id", "text"))
    return rows.repartition("block").sortWithinPartitions("block", "lent", F.desc("doc_id"), "text")


def compare_with_edits(docs: DataFrame, size: int = SIZE, width: int = WIDTH) -> DataFrame:
    """Fingerprint of each document and of an edited copy, and how alike they are.

    The edit replaces the second half of the text (rounded down, in characters) by as much of the
    start of the next document, in descending doc_id; after the last comes the first. Null text is
    empty. Two documents without words are fully alike. A document without an id has no next one:
    its edited copy ends in the middle, and ``near_next`` is NULL.
    """
    def run(batches):
        def result(row, nxt):
            doc_id, text, own = row[1], row[2], row[3]
            half = len(text) // 2
            edited = text[:len(text) - half] + (nxt[2][:half] if nxt else "")
            changed = fingerprint(edited, size, width)
            return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), encode(own), encode(changed),
                    resemblance(own, changed, size), resemblance(own, nxt[3], size) if nxt else None)

        def rows():
            held = None
            for batch in batches:
                for block, lent, doc_id, text in zip(*[batch.column(i) for i in range(4)]):
                    row = (block.as_py(), doc_id.as_py(), text.as_py())
                    row += (fingerprint(row[2], size, width),)
                    if held:
                        yield result(held, row if row[0] == held[0] and row[0] >= 0 else None)
                    held = None if lent.as_py() else row
            if held:
                yield result(held, None)

        done = []
        for row in rows():
            done.append(row)
            if len(done) == 1024:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], schema)
                done = []
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in done], schema)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()])))
    return with_next(docs).mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                           "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited copies and with the next document."""
    return compare_with_edits(spark.read.parquet(join_path(data_dir, "documents.parquet")))
