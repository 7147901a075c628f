"""The corpus pipeline: raw documents to packed token sequences in five stages.

Each stage takes the documents that the one before it kept. All but the last return
them with their columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import mixing, near_copies, packing, quality_rules, secrets
from daybook.llm.encode import tokenizer_file
from daybook.llm.texts import numbered, read_table, stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.passing(docs, read_table(spark, sf_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near copies: the one with the smallest id, if any has one."""
    rows = numbered(docs)
    classes = near_copies.near_copies(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    ids = rows.select("row", F.col("doc.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")
    kept = classes.select(F.col("doc_id").alias("row"), "class_id").join(ids, "row").groupBy("class_id").agg(first)
    return rows.join(kept.select("first.row"), "row", "left_semi").select("doc.*")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and bring ``n_chars`` up to date."""
    return secrets.redacted(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the target weights of the domains ask for."""
    return mixing.mixed(docs, read_table(spark, sf_dir, "labels"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.packed_pieces(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("near copies", one_of_each),
    ("secret scan", without_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
