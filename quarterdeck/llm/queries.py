"""Corpus jobs over the documents table under a root folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterdeck.llm import (
    decontaminate,
    exact_dedup,
    language_model,
    mixing,
    near_dedup,
    personal_data,
    phrases,
    quality,
    secrets,
    sharding,
    token_counts,
    token_files,
)
from quarterdeck.llm.common import read_documents, text_or_empty
from quarterdeck.sources.workspace import new_work_dir

CONTEXT_TOKENS = 2048
#: One document in seven is kept from the language model, to judge it on.
HELD_OUT, OF = 2, 7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token ids and report each as read back from the files."""
    path = new_work_dir(spark, "token-files")
    documents = read_documents(spark, root, "doc_id", "text")
    token_files.write_token_files(documents, tokenizer_file("byte_bpe_50k.json"), path)
    return token_files.read_token_documents(spark, path)


def exact_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the one kept of all documents with the same text."""
    return exact_dedup.exact_duplicates(read_documents(spark, root, "doc_id", "text"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of the patterns' spans, and all
    spans, those of random-looking strings included."""
    documents = read_documents(spark, root, "doc_id", "text")
    found = secrets.find_secrets(documents, secrets.log_ratios(secrets.labelled_samples(documents)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in secrets.PATTERNS],
        F.sha2(secrets.spans_text(F.col("base")), 256).alias("base_sha256"),
        secrets.spans_text(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    return mixing.taken_words(read_documents(spark, root, "doc_id", "text", "source"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document on a bounded-load ring of eight shards."""
    documents = read_documents(spark, root, "doc_id", "text").select(
        "doc_id",
        text_or_empty().alias("text"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    digest = documents.select("doc_id", "size", "text_crc32", F.xxhash64("text").alias("text"))
    return sharding.shard_documents(digest, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(read_documents(spark, root, "doc_id", "text"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its class of near copies, named by the smallest id in it."""
    return near_dedup.near_duplicates(read_documents(spark, root, "doc_id", "text"))


def leaked_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark text, with the item and the place."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return decontaminate.find_leaks(read_documents(spark, root, "doc_id", "text"), benchmark)


def accepted_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that the quality classifier accepts, with their scores (0 or less). Toxic and
    junk documents are missing."""
    documents = read_documents(spark, root, "doc_id", "text")
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return quality.scored(documents, quality.train(documents, labels)).where("score <= 0")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by pattern, a digest of the patterns' spans, and all
    spans, those of the trained tagger included."""
    documents = read_documents(spark, root, "doc_id", "text")
    tagger = personal_data.train_tagger(personal_data.snippets(documents))
    found = personal_data.find_personal_data(documents, tagger)
    filled = [F.when(F.col(c) != "", F.col(c)) for c in ("base", "added")]
    return found.select(
        "doc_id",
        *[f"n_{kind}" for kind in personal_data.KINDS],
        F.sha2("base", 256).alias("base_sha256"),
        F.concat_ws(",", *filled).alias("spans"),
    )


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a language model that learns from six sevenths of
    them, beside that of a plain word count."""
    documents = read_documents(spark, root, "doc_id", "text")
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return language_model.text_scores(documents, F.crc32(name) % OF == HELD_OUT)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of two to four words that stick together most, for every language."""
    return phrases.collocations(read_documents(spark, root, "text", "lang"))
