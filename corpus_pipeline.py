"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm import jobs, line_join, packing, secret_ledger, shingle_join, toxicity
from brasa.session import fresh_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model trained on the labelled ones predicts to be toxic."""
    scored = toxicity.score(docs, jobs.toxicity_model(spark, sf_dir), keep_text=True)
    return scored.where("predicted = 0").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all lines that are equal or nearly so.

    Repeats under 32 characters stay: headings, list items, brackets and short
    answers recur in unrelated texts, which would have gaps without them. A
    document with four fifths of its text in earlier lines is a near copy and
    goes whole, rather than leave a fragment that resembles nothing.
    """
    return line_join.without_duplicates(docs, shortest=32, copied=0.8)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    groups = shingle_join.near_duplicates(docs.select(F.col("doc_id").alias("id"), "text").dropna(subset=["id"]))
    others = groups.where("id != component_id").select(F.col("id").alias("doc_id")).distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mark."""
    found = secret_ledger.scan_history(docs, fresh_work_dir(spark, "secrets"))
    return found.withColumn("text", secret_ledger.redacted(F.col("text"), F.col("findings"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the token ids of all documents into sequences of equal length."""
    return packing.pack(docs, jobs.packing_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
