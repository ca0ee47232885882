"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. All but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posrent.llm.jobs import END_ID, tokenizer_file
from posrent.llm.line_dedup import repeated_lines, without_lines
from posrent.llm.packing import pack_documents
from posrent.llm.quality import fit_quality, score_quality
from posrent.llm.simhash import simhash_groups
from posrent.llm.tables import written


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules and the classifier."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")
    return score_quality(rows, model, ["document"]).where("kept").select("document.*")


def own_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has; a copy keeps its row and loses its text."""
    return without_lines(docs, repeated_lines(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; all rows with a null id that stand alone."""
    groups = simhash_groups(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    # The ids grow with the corpus, so they are never broadcast, few as they may be.
    return docs.join(kept.hint("merge"), docs.doc_id.eqNullSafe(kept.kept_id), "left_semi")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", own_passages),
    ("simhash near-dedup", one_of_each),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
