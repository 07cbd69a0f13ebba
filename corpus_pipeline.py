"""Corpus preparation: five stages from raw documents to tokens.

Each stage takes (spark, docs, data_dir) and works on all documents that the stage before kept.
All but the last return the columns of ``docs``, which may have further columns of any name. Null and
empty texts pass through every stage, near copies with equal scores or ids are settled the same way in
every run, and no documents give no documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import byte_pairs, decontamination, near_duplicates, repeated_lines, toxicity
from martkit.llm.columns import spare_name
from martkit.session import join_path, new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scored under 0.7 by a model fitted on the labelled ones."""
    model = toxicity.train(docs, spark.read.parquet(join_path(data_dir, "labels.parquet")))
    score = spare_name(docs, "score")
    return toxicity.score_toxicity(docs, model, score).where(F.col(score) < 0.7).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that a newer document repeats."""
    keep = spare_name(docs, "keep")
    marked = repeated_lines.with_bitmaps(docs, repeated_lines.repeated_lines(docs), keep)
    text = F.when(F.col(keep).isNull(), F.col("text")).otherwise(repeated_lines.kept_text("text", keep))
    return marked.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def _without(docs: DataFrame, extra) -> tuple[DataFrame, str]:
    """``docs`` less the keys that ``extra`` finds, and the name of the key column.

    The key hashes id and text, as ids may be missing or repeated; ``extra`` sees it as doc_id.
    """
    key = spare_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))
    found = extra(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(found, key, "left_anti"), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, and one of rows with equal id and text."""
    left, key = _without(docs, lambda rows: near_duplicates.near_duplicates(rows).where("not kept"))
    return left.dropDuplicates([key]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    benchmark = spark.read.parquet(join_path(data_dir, "benchmark.parquet"))
    return _without(docs, lambda rows: decontamination.contaminated(rows, benchmark))[0].select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of what is left."""
    return byte_pairs.token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the documents, storing each result before the next stage reads it."""
    docs, folder = spark.read.parquet(join_path(data_dir, "documents.parquet")), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(join_path(folder, name))
        docs = spark.read.parquet(join_path(folder, name))
    return docs
