"""The text operators over whole tables, with the settings they run with in production.

Each function takes a session and the folder that holds the tables as Parquet.
Tokenizer files are read from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrent.llm import (
    class_model,
    fill_middle,
    licenses,
    line_dedup,
    near_vectors,
    packing,
    quality,
    simhash,
    suffix_dedup,
    token_alignment,
    token_store,
    word_transducer,
)
from posrent.session import run_folder

END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence mentions and statements per document."""
    return licenses.scan_licenses(_documents(spark, data_dir), ["doc_id"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has, and how many lines that took."""
    docs = _documents(spark, data_dir)
    return line_dedup.without_lines(docs, line_dedup.repeated_lines(docs), count_as="lines_removed")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as directly addressable codes, and list the documents as read back."""
    path = run_folder(spark, "tokens")
    token_store.write_tokens(_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), END_ID, path)
    return token_store.read_documents(spark, path)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = simhash.simhash_groups(_documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the quality verdict per document, with a classifier fitted on the labelled ones."""
    docs = _documents(spark, data_dir)
    model = quality.fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.score_quality(docs, model, ["doc_id"])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens."""
    return packing.pack_documents(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), END_ID)


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language-model score, learnt from nine tenths of the documents."""
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10
    return class_model.score_texts(_documents(spark, data_dir), part == 0, ["doc_id"])


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as hashes."""
    return word_transducer.encode_round_trip(_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"),
                                             ["doc_id"])


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's near-duplicate links and group."""
    return near_vectors.near_vector_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document's tokens from two tokenizers cover one another, and how usual their links are."""
    aligned = token_alignment.align_tokens(_documents(spark, data_dir), ["doc_id"], tokenizer_file("byte_bpe_50k.json"),
                                           tokenizer_file("piece_bpe_32k.model"))
    hashed = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.score_links(aligned.withColumn("groups_sha256", hashed).drop("groups"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes of 400-byte strings that stand anywhere else too."""
    kept = suffix_dedup.without_repeats(_documents(spark, data_dir), ["doc_id"])
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def filled_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document arranged for filling in its middle, and restored from that, as hashes."""
    arranged = fill_middle.fill_in_middle(_documents(spark, data_dir), ["doc_id"])
    restored = fill_middle.restore_texts(arranged, arranged.columns)
    return restored.drop("arranged", "restored")
