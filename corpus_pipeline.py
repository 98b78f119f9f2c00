"""From raw documents to packed training sequences, in five stages.

Documents of poor quality go, then exact copies, near copies and passages that
earlier text already holds; what is left is packed.  ``run`` writes each stage's
result to the cluster's shared folder and the next stage reads it from there.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.llm import exact_dedup, ngram_join, packing, quality, suffix_dedup
from urbanpulse.llm.common import saved
from urbanpulse.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.with_quality(docs, model).where("score >= 0.5").select("doc.*")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class stays."""
    copies = ngram_join.near_duplicates(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without what earlier ones hold; ``n_chars`` follows, and emptied documents go."""
    cut = suffix_dedup.without_repeats(docs).where("n_bytes = 0 or n_removed < n_bytes").select("doc.*", "text")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(docs, Path(path).read_text(encoding="utf-8"))


STAGES = [
    ("quality", good_quality),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns each piece's place in the sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
