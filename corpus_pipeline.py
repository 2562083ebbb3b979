"""Turn raw documents into packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import language_id, mixing, near_duplicates, packing
from encore.llm.tables import read, save


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with a ``key`` that only rows with the same ``doc_id`` and text share; it is never null."""
    return docs.withColumn("key", F.xxhash64("doc_id", "text"))


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised, also those without an id."""
    rows = keyed(docs)
    judged = language_id.identify(rows.withColumn("doc_id", F.col("key"))).where("NOT rejected")
    return rows.join(judged.select(F.col("doc_id").alias("key")).distinct(), "key", "left_semi").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near-copies: that with the smallest id, or one without if none has any.

    Rows that share an id are told apart by their texts.
    """
    rows = keyed(docs)
    found = near_duplicates.near_duplicates(rows.withColumn("doc_id", F.col("key")))
    classes = found.select(F.col("doc_id").alias("key"), "class_id").distinct()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    first = classes.join(rows.select("key", "doc_id").distinct(), "key").groupBy("class_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.key"), "key", "left_semi").dropDuplicates(["key"]).select(docs.columns)


def in_even_shares(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources so that the largest source outweighs them less."""
    return mixing.repeated(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences of equal length."""
    return packing.pack(packing.token_pieces(docs, packing.default_tokenizer()))


STAGES = [
    ("language ID", in_known_languages),
    ("n-gram Jaccard join", one_of_each_group),
    ("mixing sources to target weights", in_even_shares),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each works on what the one before it wrote."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, sf_dir), "stage")
    return STAGES[-1][1](spark, docs, sf_dir)
