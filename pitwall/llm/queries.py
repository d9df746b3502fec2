"""The corpus jobs over a folder of tables, each returning one compact row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (bpe, decontamination, licenses, passages, quality, simhash, suffix_levels, token_files, url_rules,
                         vectors, warc)
from pitwall.llm.tables import shared_folder

URL_RULES = """
    SELECT * FROM VALUES
      ('com', '/', 'allow'),
      ('example.com', '/en/', 'block'),
      ('www.example.com', '/en/', 'allow'),
      ('net', '/es/', 'block'),
      ('net', '/fr/', 'block') AS rules(host, path, verdict)"""


def tokenizer_path() -> str:
    """The vocabulary that all jobs use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and return where each one stands in them."""
    folder = shared_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), folder, tokenizer_path())
    return token_files.read_token_files(spark, folder)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict for the URL of every page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.match_url_rules(pages, spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encode_and_decode(_table(spark, tables_dir, "documents"), tokenizer_path()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and describe the records read back."""
    folder = shared_folder(spark, "web-archive")
    warc.write_archive(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.simhash_groups(_table(spark, tables_dir, "documents"))


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that the classifier keeps, with their chance to be good."""
    docs = _table(spark, tables_dir, "documents")
    weights = quality.train_quality_model(docs, _table(spark, tables_dir, "labels"))
    return quality.score_quality(docs.select("doc_id", "text"), weights).where(
        F.col("quality_score") >= quality.MIN_QUALITY).select("doc_id", "quality_score")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in every document: places of the known phrases, all labels, and how clear the best one is."""
    found = licenses.scan_licenses(_table(spark, tables_dir, "documents"))
    labels = "array_join(array_sort(array_distinct(transform({}, d -> d.label))), ',')"
    return found.withColumn("base", F.expr("filter(detections, d -> d.notice)")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.expr("array_min(transform(base, d -> d.first_word))").alias("first_word"),
        F.expr("array_max(transform(base, d -> d.first_word))").alias("last_word"),
        F.expr(labels.format("base")).alias("base_labels"), F.expr(labels.format("detections")).alias("labels"),
        F.expr("coalesce(array_max(transform(detections, d -> d.weight)), 0D)").alias("score"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near copies of every embedding; the first of each group is kept."""
    return vectors.near_vectors(_table(spark, tables_dir, "embeddings")).withColumn("kept", F.expr("vec_id = component_id"))


def benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that repeats an item of the benchmark, with the item and the place."""
    return decontamination.find_benchmark_copies(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document occurred earlier, and the digest of what stays."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of every document occur elsewhere too, in how many runs, and the digest of what stays."""
    return suffix_levels.remove_repeated_strings(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
