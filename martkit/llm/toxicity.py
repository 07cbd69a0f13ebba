"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and their four- to six-letter beginnings. The model is fitted on a bounded
sample of labelled documents; pair weights come from products of term vectors.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.session import join_path

BUCKETS = 1 << 20
CLEAR_GAIN = 12  # a chi-square term that chance seldom reaches over all terms of a sample
_WORD = re.compile(r"[^\W\d_]{3,}")


def hashed_terms(text: str | None) -> set[int]:
    """Buckets of the distinct terms of a text."""
    words = set(_WORD.findall((text or "").lower()))
    terms = words | {w[:n] + "*" for w in words for n in (4, 5, 6) if len(w) >= n}
    return {crc32(t.encode()) % BUCKETS for t in terms}


class FactorizationMachine:
    """Binary classifier: bias, a weight for each term, and a vector for each term whose products weigh pairs."""

    def __init__(self, columns: dict[int, int], bias: float, weights: np.ndarray, vectors: np.ndarray):
        self.columns, self.bias, self.weights, self.vectors = columns, bias, weights, vectors

    def score(self, terms: set[int]) -> float:
        at = [self.columns[t] for t in terms if t in self.columns]
        v = self.vectors[at]
        z = self.bias + self.weights[at].sum() + 0.5 * ((v.sum(0) ** 2).sum() - (v ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(flat: np.ndarray, counts: np.ndarray, labels: list[int], features: int = 1500, factors: int = 6,
        steps: int = 250) -> FactorizationMachine:
    """Fit on the term buckets of all documents end to end, ``counts`` of them each, over the ``features`` buckets that tell the labels apart best."""
    y = np.asarray(labels, np.float32)
    if not len(y) or y.min() == y.max():
        prior = float(y.mean()) if len(y) else 0.0
        return FactorizationMachine({}, 8 * prior - 4, np.zeros(0), np.zeros((0, factors)))
    owner = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    all_, toxic = np.bincount(flat, minlength=BUCKETS), np.bincount(flat, y[owner], BUCKETS)
    expected = all_ * y.mean()
    gain = np.where(all_ >= 3, (toxic - expected) ** 2 / (expected + 1), 0)
    chosen = np.argsort(-gain, kind="stable")[:features]
    chosen = chosen[gain[chosen] >= min(CLEAR_GAIN, gain[chosen[0]])]
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(counts), len(chosen)), np.float32)
    used = column[flat] >= 0
    x[owner[used], column[flat[used]]] = 1
    rng = np.random.default_rng(5)
    params = [np.array([np.log(y.mean() / (1 - y.mean()))], np.float32), np.zeros(len(chosen), np.float32),
              rng.normal(0, 0.01, (len(chosen), factors)).astype(np.float32)]
    m, s = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        b, w, v = params
        xv = x @ v
        z = b + x @ w + 0.5 * ((xv ** 2).sum(1) - x @ (v ** 2).sum(1))
        g = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
        xg = x.T @ g
        grads = [np.array([g.sum()]), xg + 1e-5 * w, x.T @ (g[:, None] * xv) - xg[:, None] * v + 1e-4 * v]
        for i, grad in enumerate(grads):
            m[i] = 0.9 * m[i] + 0.1 * grad
            s[i] = 0.99 * s[i] + 0.01 * grad ** 2
            params[i] = params[i] - 0.05 * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(s[i] / (1 - 0.99 ** step)) + 1e-8)
    return FactorizationMachine({int(c): i for i, c in enumerate(chosen)}, float(params[0][0]), params[1], params[2])


def held_out():
    """Whether a document is kept from training: a third of the ids, by hash."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = 6000, max_chars: int = 20000) -> FactorizationMachine:
    """Fit on at most ``sample`` labelled documents of at most ``max_chars``, chosen by hashed id and never held out."""
    chosen = (labels.where(~held_out()).where("toxic is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(sample))
    rows = (docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id"]))

    def buckets(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"].cast(pa.int32()), pa.array([sorted(hashed_terms(t)) for t in batch["text"].to_pylist()],
                                                           pa.list_(pa.int32()))], ["toxic", "terms"])

    got = (rows.mapInArrow(buckets, "toxic int, terms array<int>")
           .toArrow())
    terms = got["terms"].combine_chunks()
    return fit(terms.flatten().to_numpy(), np.diff(terms.offsets.to_numpy()), got["toxic"].to_pylist())


def score_toxicity(docs: DataFrame, model: FactorizationMachine, name: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 as column ``name``, in place of one of that name.

    Null and empty texts get the score of no terms, repeated rows the same score; no rows give none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(name)

    def run(batches):
        for batch in batches:
            scores = [shared.value.score(hashed_terms(t)) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, name])

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document."""
    docs = spark.read.parquet(join_path(data_dir, "documents.parquet")).select("doc_id", "text")
    model = train(docs, spark.read.parquet(join_path(data_dir, "labels.parquet")))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
