"""Runnable training-data jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlens.llm import (
    decontamination, embedding_dedup, html_text, line_dedup, minhash, packing, personal_data, quality, secrets, substring_dedup,
    vector_codes, whitening,
)
from docketlens.llm.tables import stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without word passages of earlier ones."""
    return substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents")).drop("kept_text")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"))


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also with other values in them."""
    return decontamination.find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def link_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return embedding_dedup.link_vectors(_table(spark, tables_dir, "embeddings"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return personal_data.find_personal_data(_table(spark, tables_dir, "documents"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents")).drop("ids")


def remove_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines of earlier ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    bitmaps = stored(line_dedup.line_keep_bitmaps(docs), "line-bitmaps")
    kept = line_dedup.keep_lines(docs, bitmaps).select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
    return bitmaps.select("doc_id", "n_lines", "n_dropped").join(kept, "doc_id")


def encode_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short code for every embedding, and how much it loses."""
    return vector_codes.encode_vectors(_table(spark, tables_dir, "embeddings"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document."""
    return secrets.find_secrets(_table(spark, tables_dir, "documents"))


def whiten_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the leading directions of all, at unit variance."""
    return whitening.whiten_vectors(_table(spark, tables_dir, "embeddings"))
