"""Corpus jobs over a folder of source tables (one Parquet dataset per table, named as the table)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm import (byte_bpe, curriculum, importance, language, line_join, packing, repetition, secret_ledger,
                       shingle_join, token_orc, tokens, toxicity, vector_join)
from brasa.session import fresh_work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers and texts of all documents."""
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the quality rules."""
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
               "longest_repeat")
    return repetition.repetition_rules(documents(spark, folder)).select(*columns)


def held_out() -> Column:
    """A fixed fifth of all documents, on which nothing is trained."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models trained on the documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = language.train(docs.where(~held_out()).select("text", "lang"))
    columns = ("doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected")
    return language.identify(documents(spark, folder).withColumn("held_out", held_out()), model).select(*columns)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Weights:
    """Weights trained on the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return toxicity.train(documents(spark, folder), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = documents(spark, folder).withColumn("held_out", held_out())
    return toxicity.score(docs, toxicity_model(spark, folder)).select("doc_id", "held_out", "score", "predicted")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document: runs of three words shared to nine tenths or more."""
    docs = documents(spark, folder).withColumnRenamed("doc_id", "id")
    return shingle_join.near_duplicates(docs, shingle_join.Rule(3, 90)).withColumnRenamed("id", "doc_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding among those with its label."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_join.near_vectors(vectors.toDF("id", "vec", "label")).withColumnRenamed("id", "vec_id")


def secret_scan(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document. Give the same ``ledger`` again to scan only what is new since."""
    found = secret_ledger.scan_history(documents(spark, folder), ledger or fresh_work_dir(spark, "secrets"))
    base = F.filter("findings", lambda f: f["kind"] != "pem")
    counts = [F.expr(f"size(filter(findings, f -> f.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts,
                        F.sha2(secret_ledger.span_list(base), 256).alias("base_sha256"),
                        secret_ledger.span_list(F.col("findings")).alias("spans"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_digests(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token counts and digests of the ids and decoded bytes of every document."""
    return byte_bpe.encoding_digests(documents(spark, folder), ranks or _tokenizer("byte_bpe_multi_50k.tiktoken"))


def token_files(spark: SparkSession, folder: str, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Write the token ids of all documents to ORC files and list what the files hold."""
    path = path or fresh_work_dir(spark, "token-files")
    vocabulary = tokens.Vocabulary.load(tokenizer or _tokenizer("word_bpe_49k.json"), spaced=False, end=1)
    token_orc.write_tokens(documents(spark, folder), path, vocabulary)
    return token_orc.token_index(token_orc.read_tokens(spark, path))


def packing_vocabulary(tokenizer: str | None = None) -> tokens.Vocabulary:
    """The vocabulary of packed sequences; documents end with id 0."""
    return tokens.Vocabulary.load(tokenizer or _tokenizer("byte_bpe_50k.json"), spaced=True, end=0)


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of 1024 ids."""
    return packing.pack(documents(spark, folder), packing_vocabulary(tokenizer)).drop("ids")


def near_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The class of equal or nearly equal lines that each line of all documents belongs to."""
    return line_join.line_classes(documents(spark, folder))


def importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of all documents drawn to resemble the benchmark's texts, by rank."""
    return importance.resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a training mix of half as many words again takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return (curriculum.mix(docs).groupBy("doc_id", "size", "source_size", "target")
            .agg(F.sum("words").alias("taken"), F.min("place").alias("first_place")))
