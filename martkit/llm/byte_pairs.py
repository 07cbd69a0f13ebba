"""Byte-level BPE encoding and decoding.

Each match of the split pattern is encoded on its own. A segment tree over its byte positions
holds the leftmost least pair rank; a merge updates the two pairs beside it in logarithmic time.
Short pieces, which are nearly all, run through many trees side by side.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import join_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = 1 << 40
CACHED_PIECES = 400_000


class BytePairs:
    """An encoder and decoder over the lines of a rank file."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self.split = regex.compile(PATTERN)
        self.first = np.array([self.ranks[bytes([b])] for b in range(256)])
        pairs = {(self.ranks[t[:i]] << 20 | self.ranks[t[i:]]): r for t, r in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks}
        self.pairs = pairs
        self.index, self.merged = pd.Index(np.fromiter(pairs, np.int64)), np.append(np.fromiter(pairs.values(), np.int64), NONE)
        self.cache: dict[str, bytes] = {}

    def _merge_long(self, piece: bytes) -> bytes:
        ids, n = [int(self.first[b]) for b in piece], len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        width = 1 << (n - 1).bit_length()
        tree = [(NONE, 0)] * (2 * width)
        rank = lambda i: (self.pairs.get(ids[i] << 20 | ids[after[i]], NONE), i) if after[i] < n else (NONE, i)
        for i in range(n):
            tree[width + i] = rank(i)
        for i in range(width - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])

        def put(i, value):
            i += width
            tree[i] = value
            while i > 1:
                i >>= 1
                tree[i] = min(tree[2 * i], tree[2 * i + 1])

        while tree[1][0] < NONE:
            r, i = tree[1]
            gone = after[i]
            ids[i], ids[gone], after[i] = r, -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            put(gone, (NONE, gone))
            put(i, rank(i))
            if before[i] >= 0:
                put(before[i], rank(before[i]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _merge_short(self, pieces: list[bytes], width: int) -> list[bytes]:
        """As _merge_long, for many pieces of at most ``width`` bytes, a power of two, at once."""
        count = len(pieces)
        length = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
        ids = np.concatenate([np.where(np.arange(width) < length[:, None], self.first[raw], -1), np.full((count, 1), -1)], 1)
        after = np.tile(np.arange(1, width + 2), (count, 1))
        before = np.tile(np.arange(-1, width), (count, 1))
        tree = np.full((count, 2 * width), NONE << 8)

        def rank(row, at):
            nxt = np.minimum(after[row, at], width)
            a, b = ids[row, at], ids[row, nxt]
            found = self.merged[self.index.get_indexer(np.where((a < 0) | (b < 0), -1, a << 20 | b))]
            return found << 8 | at

        def put(row, at, value):
            at = at + width
            tree[row, at] = value
            while at[0] > 1:
                at = at >> 1
                tree[row, at] = np.minimum(tree[row, 2 * at], tree[row, 2 * at + 1])

        row, at = np.divmod(np.arange(count * width), width)
        tree[:, width:] = rank(row, at).reshape(count, width)
        for level in range(width.bit_length() - 2, -1, -1):
            lo = 1 << level
            tree[:, lo:2 * lo] = np.minimum(tree[:, 2 * lo:4 * lo:2], tree[:, 2 * lo + 1:4 * lo:2])
        row = np.flatnonzero(tree[:, 1] >> 8 < NONE)
        while len(row):
            best = tree[row, 1]
            at = best & 255
            gone = after[row, at]
            nxt = after[row, gone]
            ids[row, at], ids[row, gone], after[row, at] = best >> 8, -1, nxt
            before[row, np.minimum(nxt, width)] = at
            put(row, gone, np.full(len(row), NONE << 8))
            put(row, at, rank(row, at))
            left = before[row, at]
            has = left >= 0
            if has.any():
                put(row[has], left[has], rank(row[has], left[has]))
            row = row[tree[row, 1] >> 8 < NONE]
        flat, live = ids[ids >= 0].astype("<u4").tobytes(), (ids >= 0).sum(1)
        ends = np.cumsum(live) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _learn(self, pieces: set[str]) -> None:
        groups: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                self.cache[piece] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > 64:
                self.cache[piece] = self._merge_long(data)
            else:
                groups.setdefault(max(4, 1 << (len(data) - 1).bit_length()), []).append((piece, data))
        for width, group in groups.items():
            for i in range(0, len(group), 4096):
                part = group[i:i + 4096]
                self.cache.update(zip((p for p, _ in part), self._merge_short([d for _, d in part], width)))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        split = [self.split.findall(t or "") for t in texts]
        self._learn(set().union(*split) - self.cache.keys())
        return [b"".join(map(self.cache.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _coder(rank_file: bytes) -> BytePairs:
    return BytePairs(rank_file)


def _add_column(docs: DataFrame, source: str, name: str, rank_path: str, work) -> DataFrame:
    with open(rank_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop(name)

    def run(batches):
        coder = _coder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(work(coder, part[source].to_pylist()), pa.binary())],
                                                 [*part.schema.names, name])

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(b"")).schema)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """``docs`` with ``ids``: the tokens of ``text`` as packed little-endian unsigned 32-bit integers.
    Null texts have none. ``rank_path`` is a local rank file, by default that in TOKENIZER_DIR."""
    return _add_column(docs, "text", "ids", rank_path or default_ranks(), BytePairs.encode)


def decode(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """``docs`` with ``decoded``: the bytes that ``ids`` stand for."""
    return _add_column(docs, "ids", "decoded", rank_path or default_ranks(), lambda coder, rows: [coder.decode(r or b"") for r in rows])


def token_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) after encoding and decoding every text."""
    return decode(encode(docs.select("doc_id", "text")).drop("text")).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(spark.read.parquet(join_path(data_dir, "documents.parquet")))
