"""The training-data operators over the tables of a data folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm import byte_bpe, exact_dedup, lm_scoring, mixing, neighbours, ngram_join, packing, quality, sharding, suffix_dedup, vector_codes
from urbanpulse.llm.common import saved
from urbanpulse.sources.tables import read_table


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of identical texts stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal size, equal texts together."""
    return sharding.assign_shards(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, folder, "documents"), Path(path).read_text(encoding="utf-8"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labels."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.with_quality(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", quality.held_out("doc.doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.nearest_vectors(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier text already held, and a digest of the rest."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return suffix_dedup.without_repeats(docs).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies, by five-word shingles at a similarity of 0.8."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a bidirectional word model, trained on all documents, finds each of them."""
    words = lm_scoring.word_slots(read_table(spark, folder, "documents"))
    return lm_scoring.score_documents(words, lm_scoring.fit_scorer(words))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mix of one and a half times all texts, by source weights 5, 2, 1."""
    mix = mixing.mixed(read_table(spark, folder, "documents"), weights=(5, 2, 1))
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's 16-byte code, its error, and the error of all embeddings with its label."""
    coded, codebooks = vector_codes.encoded_vectors(read_table(spark, folder, "embeddings"))
    coded = saved(coded.select("row_data.vec_id", "row_data.label", "codes", "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    two_digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.array_join(two_digits, "").alias("code"), "error", "label_error",
                    F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256")))


#: How the byte-level vocabulary splits text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-level token ids, and what they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode_documents(read_table(spark, folder, "documents"), ranks, WORD_PATTERN)
