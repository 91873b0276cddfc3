"""Prepares the documents of a corpus for training, stage by stage.

Every stage takes the documents that the one before kept, and its result is
written as a table before the next begins:

1. toxicity: toxic documents go.
2. exact_copies: of documents with the same text, one stays.
3. near_copies: of documents that are nearly the same, one stays.
4. packing: the tokens of what is left are laid out in sequences of 2048.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabulon.llm import byte_pairs, exact_dedup, near_texts, packing, toxicity
from tabulon.llm.workspace import Workspace


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learns from the labels in ``sf_dir`` what is toxic, and drops it."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text, white space aside."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its runs of five words."""
    return near_texts.drop_near_copies(docs, size=5, percent=80)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of each document, and where they lie in the training sequences."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack_documents(docs, ranks)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_copies", without_copies),
    ("near_copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.stage(stage(spark, docs, sf_dir))
    return docs
