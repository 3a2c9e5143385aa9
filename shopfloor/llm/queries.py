"""The operators with production settings, applied to the tables of a folder.

Every function takes ``(spark, folder)`` and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import bpe, chat, embeddings, language_model, licenses, near_duplicates, nearest, packing, repetition, secrets, sharding
from shopfloor.sources.workspace import shared_root

SHARDS = 24
SEQUENCE_TOKENS = 2048


def word_vocabulary() -> str:
    """Path of the word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    shared_root(spark)  # operators cut lineage with checkpoints in the shared folder
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats itself, and whether it passes the quality rules."""
    docs = repetition.measure_repetition(_read(spark, folder, "documents").select("doc_id", "text"))
    verdict = repetition.judge()
    return docs.select(
        "doc_id", *(f"repetition.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")),
        F.col("repetition.repeat_words_5").alias("n_repeat_words"),
        (verdict.too_short | verdict.repetitive).alias("base_failed"), verdict.kept.alias("kept"),
        "repetition.dup_line_chars", *(f"repetition.repeat_chars_{n}" for n in repetition.NGRAM_SHARES),
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys, tokens and other secrets in each document, by place."""
    found = secrets.scan(spark, _read(spark, folder, "documents").select("doc_id", "text"))
    base = ("assign", "access", "hex")
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in base),
        F.sha2(joined(F.filter("secrets", lambda x: x["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document among 24, its place there, and its shard among 25."""
    text = F.coalesce("text", F.lit(""))
    docs = _read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard"
    )


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered chat conversations, without logs that a longer conversation contains."""
    return chat.format_chats(_read(spark, folder, "conversations"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    tokens = bpe.encode(_read(spark, folder, "documents"), word_vocabulary(), decoded=True)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 2048 tokens."""
    return pack_texts(_read(spark, folder, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    pieces = packing.cut_documents(docs, word_vocabulary(), SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint()
    return packing.pack(pieces, SEQUENCE_TOKENS)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names, by phrase or by a notice close to a template."""
    found = licenses.scan(_read(spark, folder, "documents"))
    every = F.array_sort(F.array_union("phrase_labels", "template_labels"))
    return found.select(
        "doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(every, ",").alias("labels"), "score",
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with equal labels and a cosine of 0.98 or more: links and connected groups."""
    found = embeddings.find_links(_read(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of each document; its smallest id is kept."""
    found = near_duplicates.find_classes(_read(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document by a hidden Markov model learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score(_read(spark, folder, "documents"), held_out)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _read(spark, folder, "embeddings")
    return nearest.search(vectors, vectors.where("vec_id % 100 = 0"))
