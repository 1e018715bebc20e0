"""The corpus operators applied to whole tables: each function takes a session and a folder of Parquet tables.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from addrsync.llm.byte_codec import encode_bytes
from addrsync.llm.grade_model import grade_texts
from addrsync.llm.leak_search import find_leaks
from addrsync.llm.parity_join import near_duplicates
from addrsync.llm.piece_codec import encode_pieces
from addrsync.llm.private_terms import KINDS, PATTERNS, private_spans, span_list
from addrsync.llm.quality_votes import judge_quality
from addrsync.llm.restaurant_lm import score_texts
from addrsync.llm.token_counts import token_counts
from addrsync.llm.token_links import link_tokens
from addrsync.session import read_table

TOKEN_BUDGET = 2048


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and where the budget cuts it."""
    counts = token_counts(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"), TOKEN_BUDGET)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_BUDGET).alias("over_limit"), "n_kept_chars")


def piece_digests(coded: DataFrame) -> DataFrame:
    """Encoded texts as token counts and digests of their ids and of the text they decode to."""
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha(F.array_join("ids", " ")).alias("ids_sha256"), _sha(F.col("decoded")).alias("decoded_sha256"))


def _sha(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded into SentencePiece ids and decoded again."""
    return piece_digests(encode_pieces(read_table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model")))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of every document under the language model, beside that from word frequencies."""
    return score_texts(read_table(spark, sf_dir, "documents"))


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 clean but poor, 2 good."""
    labels = read_table(spark, sf_dir, "labels")
    ratings = labels.select("doc_id", F.expr("if(toxic = 1, 0, 1 + quality)").alias("grade"))
    return grade_texts(read_table(spark, sf_dir, "documents"), ratings)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's traits, votes and verdict."""
    judged = judge_quality(read_table(spark, sf_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "p_good")


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def document_private_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind and listed by place."""
    spans = private_spans(read_table(spark, sf_dir, "documents"))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in (*PATTERNS, "term")]
    return spans.select("doc_id", *counts, _sha(span_list(PATTERNS)).alias("base_sha256"), span_list(KINDS).alias("spans"))


def document_byte_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded by a byte-level vocabulary and decoded again."""
    coded = encode_bytes(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return piece_digests(coded)


def document_token_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How every document's tokens of two vocabularies stand for each other."""
    docs = read_table(spark, sf_dir, "documents")
    links = link_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    counts = [F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"), "n_groups", "n_links", "n_best", "count_sum"]
    digest = F.when(F.col("groups") == "", "").otherwise(_sha(F.col("groups")))
    return links.select("doc_id", *counts, digest.alias("groups_sha256"))
