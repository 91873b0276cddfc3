"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder that holds one Parquet table per
name, and returns a result for every row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.llm import byte_pairs, exact_dedup, licences, mixing, near_texts, packing, sharding, toxicity, url_rules, web_archive
from tabulon.llm import near_vectors as vectors

SHARDS = 24
ARCHIVE_DATE = "2026-01-01T00:00:00Z"

#: Which parts of the web a crawl keeps.
CRAWL_RULES = (
    url_rules.Rule("allow", "com/"),
    url_rules.Rule("block", "example.com/en/"),
    url_rules.Rule("allow", "www.example.com/en/"),
    url_rules.Rule("block", "net/es/"),
    url_rules.Rule("block", "net/fr/"),
)


#: Weights of the sources in a mix, over and over in the order of their names.
SOURCE_WEIGHTS = (5, 2, 1)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _ranks(name: str) -> bytes:
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document, and the one it has after adding a shard."""
    placed = sharding.shard_documents(_table(spark, tables, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, which one of those with the same text stays."""
    found = exact_dedup.find_copies(_table(spark, tables, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to a web archive and read back through its index."""
    pages = _table(spark, tables, "pages")
    index, folder = web_archive.archive_pages(pages, ARCHIVE_DATE)
    kind = pages.schema["page_id"].dataType
    return web_archive.read_records(index, folder, payloads=False).select(
        F.col("page").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every text's token ids and of the text decoded from them."""
    ranks = _ranks("byte_bpe_multi_50k.tiktoken")
    tokens = byte_pairs.encode_texts(_table(spark, tables, "documents"), ranks)
    return byte_pairs.decode_ids(tokens, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2048."""
    return packing.pack_documents(_table(spark, tables, "documents"), _ranks("byte_bpe_50k.tiktoken")).drop("ids")


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether a crawl keeps each page, and by which rule."""
    return url_rules.judge_urls(_table(spark, tables, "pages"), CRAWL_RULES)


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document states, and the clearest notice."""
    found = licences.find_licences(_table(spark, tables, "documents"))
    best = F.array_max("notices")
    return found.select(
        "doc_id",
        best["licence"].alias("licence"),
        best["score"].alias("score"),
        F.size("notices").alias("notices"),
        F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["licence"]))).alias("licences"),
    )


def near_documents(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the group of texts that it is nearly the same as."""
    return near_texts.find_near_copies(_table(spark, tables, "documents"), size=3, percent=85)


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """For every embedding, how many are nearly the same and their group."""
    return vectors.find_near_vectors(_table(spark, tables, "embeddings"), least=0.95)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic every document is, and which documents tested the scores."""
    return toxicity.score_documents(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix takes, half as many again in all."""
    docs = _table(spark, tables, "documents")
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS))
    weights = docs.select("source").distinct().withColumn("weight", weight)
    return mixing.mix_sources(docs, weights, share=1.5, repeats=2).documents
