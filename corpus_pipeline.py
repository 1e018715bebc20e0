"""A training corpus from raw documents: stages that each read what the one before wrote.

The last stage returns encoded texts; the others return the columns of ``documents``.
The first two decide by id and text together, so rows that share an id, or have none, are judged each by its own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrsync.llm.leak_search import without_leaks
from addrsync.llm.parity_join import near_duplicates
from addrsync.llm.piece_codec import encode_pieces
from addrsync.llm.private_terms import sanitise
from addrsync.llm.quality_votes import judge_quality
from addrsync.llm.queries import tokenizer_file
from addrsync.session import read_table, scratch_dir


ROW = "_row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key that only rows of the same id and text share."""
    return docs.withColumn(ROW, F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    docs = keyed(docs)
    good = judge_quality(docs.select(F.col(ROW).alias("doc_id"), "text")).filter("kept").select(F.col("doc_id").alias(ROW))
    return docs.join(good, ROW, "left_semi").select(docs.columns[:-1])


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates; rows without an id come last. Repeated rows are copies too."""
    docs = keyed(docs)
    groups = near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = groups.join(docs.select(ROW, "doc_id").distinct(), ROW).groupBy("component_id").agg(F.min_by(ROW, order).alias(ROW)).select(ROW)
    return docs.join(first, ROW, "left_semi").dropDuplicates([ROW]).select(docs.columns[:-1])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data and terms that disclose it replaced by their kind."""
    return sanitise(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids, source spans and decoded text of every document."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
