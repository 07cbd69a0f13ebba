"""Lines repeated across documents.

Line hashes are range-partitioned by (hash, document) and streamed with the newest document
first: a line met in one document only is passed over there. A very common line may span
partitions, so the first and last line of each stay open and are settled by a count over the
streamed rows. The result is a compressed bitmap of kept lines for each document.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from martkit.llm.columns import spare_name
from martkit.session import checkpoint_dir, join_path

NO_ID = -(1 << 63)
_SPACES = " \t\n\x0b\x0c\r"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _line_rows(min_chars: int):
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = []
                for doc, version, text in zip(*(part[c].to_pylist() for c in ("doc_id", "version", "text"))):
                    for i, line in enumerate((text or "").split("\n")):
                        key = line.strip(_SPACES)
                        if len(key) >= min_chars:
                            digest = hashlib.blake2b(key.translate(_LOWER).encode(), digest_size=16).digest()
                            rows.append((digest, NO_ID if doc is None else doc, version, i))
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("key", "doc_id", "version", "line"), r)) for r in rows],
                    pa.schema([("key", pa.binary()), ("doc_id", pa.int64()), ("version", pa.int64()), ("line", pa.int32())]))
    return run


def _repeats(batches):
    """Rows of lines that several documents hold, and of a partition's first and last line."""
    held, opening = None, True
    for batch in batches:
        frame = batch.to_pandas()
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        if not len(frame):
            continue
        last = frame["key"].eq(frame["key"].iloc[-1])
        held, closed = frame[last], frame[~last]
        if len(closed):
            docs = closed.groupby("key", sort=False)["doc_id"]
            keep = docs.transform("first") != docs.transform("last")
            if opening:
                keep |= closed["key"].eq(closed["key"].iloc[0])
                opening = False
            yield pa.RecordBatch.from_pandas(closed[keep], preserve_index=False)
    if held is not None:
        yield pa.RecordBatch.from_pandas(held, preserve_index=False)


@F.pandas_udf(BinaryType())
def _bitmap(lines: pd.Series) -> pd.Series:
    def pack(dropped):
        bits = np.ones((max(dropped) // 8 + 1) * 8, bool)
        bits[np.asarray(dropped)] = False
        return zlib.compress(np.packbits(bits).tobytes())
    return lines.map(pack)


def kept_lines(text: str | None, keep: bytes | None) -> list[str]:
    """The lines of ``text`` that the bitmap keeps; lines past its end are kept."""
    lines = (text or "").split("\n")
    if keep is None:
        return lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
    return [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]]


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """(doc_id, version, keep) for each document that loses lines; ``version`` is the hash of its text.

    A line of ``min_chars`` or more code points, compared without outer white space and ASCII
    case, that ``min_docs`` documents hold stays only in the largest doc_id. Rows without a
    doc_id count as one document below all others. ``keep`` is a compressed bitmap, one bit a line.
    Null and empty texts lose nothing, rows with equal id and text share a bitmap, and no rows give none.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        _line_rows(min_chars), "key binary, doc_id long, version long, line int")
    newest = F.col("doc_id").desc()
    repeats = (rows.repartitionByRange("key", newest).sortWithinPartitions("key", newest, "version", "line")
               .mapInArrow(_repeats, rows.schema).checkpoint())
    settled = (repeats.select("key", "doc_id").distinct().groupBy("key")
               .agg(F.count("*").alias("docs"), F.max("doc_id").alias("newest")).where(F.col("docs") >= min_docs))
    dropped = repeats.join(settled, "key").where("doc_id < newest")
    return (dropped.groupBy("doc_id", "version").agg(F.collect_set("line").alias("lines"))
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "version", _bitmap("lines").alias("keep")))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame, name: str = "keep") -> DataFrame:
    """``docs`` with the bitmap of each row as column ``name``, null where every line stays.

    A column of that name is replaced; all others stay as they are.
    """
    docs = docs.drop(name)
    doc, version = spare_name(docs, "_doc"), spare_name(docs, "_version")
    b = bitmaps.select(F.col("doc_id").alias(doc), F.col("version").alias(version), F.col("keep").alias(name))
    same = F.col("doc_id").eqNullSafe(F.col(doc)) & (F.xxhash64("text") == F.col(version))
    return docs.join(b, same, "left").select(*docs.columns, name)


@F.pandas_udf(StringType())
def kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    return pd.Series(["\n".join(kept_lines(t, k)) for t, k in zip(text, keep)], dtype=object)


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256) for every document."""
    docs = spark.read.parquet(join_path(data_dir, "documents.parquet")).select("doc_id", "text")
    marked = with_bitmaps(docs, repeated_lines(docs))

    def digest(batches):
        for batch in batches:
            out = []
            for doc, text, keep in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "keep"))):
                n, kept = (text or "").count("\n") + 1, kept_lines(text, keep)
                out.append((doc, n, n - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
                if out else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    return marked.mapInArrow(digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
