"""One job per corpus table: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duelstat.llm import bit_slices, main_text, mixture, near_duplicates, packing, quality, secrets, sharding, toxicity, url_filter


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets.secrets_report(table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of one and a half corpus sizes takes."""
    return mixture.mixture_report(table(spark, data_dir, "documents"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages their URLs and hosts allow."""
    return url_filter.judge_urls(table(spark, data_dir, "pages"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard among 24 equal ones, and after one more joins."""
    return sharding.assign_shards(table(spark, data_dir, "documents"))


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measurements, failed rules and verdict for every document."""
    return quality.quality_report(table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word sequences."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), shingle_words=4)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of up to 2048 tokens with every document's pieces."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    return toxicity.score_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return bit_slices.nearest(table(spark, data_dir, "embeddings"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text.extract_main_text(table(spark, data_dir, "pages"))
