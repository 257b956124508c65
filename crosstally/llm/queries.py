"""Each operator applied to the tables of a folder, with its usual parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.llm import (
    language_model, languages, leaks, neighbours, packing, quality, repeats, search, secret_scan, simhash, warc,
)
from crosstally.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), capacity=2048)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; every fifth by hash is never learned from."""
    return quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), folds=5, held_out=0)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of earlier documents."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; every tenth by hash is never learned from."""
    return language_model.score_texts(_table(spark, data_dir, "documents"), folds=10, held_out=0)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; every fourth by hash is never learned from."""
    return languages.identify_languages(_table(spark, data_dir, "documents"), folds=4, held_out=2)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from archives that were written as one stream each and then split into members."""
    folder = run_folder(spark, "warc")
    written = warc.write_archives(_table(spark, data_dir, "pages"), f"{folder}/streams", least_revisit=0)
    index = warc.normalise_archives(written, f"{folder}/streams", f"{folder}/members")
    return warc.read_records(index, f"{folder}/members").drop("payload")


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return neighbours.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), least=0.9)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), most=10)


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document, with a digest of the kinds that have no checksum."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(secret_scan.list_spans(plain), 256).alias("base_sha256"), secret_scan.list_spans(F.col("spans")).alias("spans"))
