"""Cleaning a training corpus: from raw documents to token ids.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.

Every row is a document of its own, also if its doc_id is null or repeated.  Where
the order of documents counts, rows with the same id stand in an order given by
their texts, and rows without id come last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import bpe, decontamination, passages, quality, simhash
from pitwall.llm.queries import tokenizer_path
from pitwall.llm.tables import stored, with_row_keys

KEY = "_row_key"
#: Shorter passages are stock phrases too often to drop a document for them.
MIN_COPY_WORDS = 5


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop badly written and abusive documents.  A review counts for all rows with its doc_id."""
    keyed = with_row_keys(docs, KEY)
    reviews = spark.read.parquet(f"{tables_dir}/labels.parquet").join(keyed.select("doc_id", KEY), "doc_id").select(
        F.col(KEY).alias("doc_id"), "quality", "toxic")
    weights = quality.train_quality_model(keyed, reviews, id_col=KEY)
    return quality.score_quality(docs, weights).where(F.col("quality_score") >= quality.MIN_QUALITY).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near copies, keep the document with the smallest id."""
    keyed = with_row_keys(docs, KEY)
    firsts = simhash.simhash_groups(keyed, id_col=KEY).where("doc_id = component_id").select(F.col("doc_id").alias(KEY))
    return keyed.join(firsts, KEY, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occurred earlier; drop documents of which nothing stays."""
    changed = F.col("n_removed") > 0
    return (passages.remove_repeated_passages(with_row_keys(docs, KEY), id_col=KEY).where("n_removed = 0 or n_removed < n_words")
            .withColumns({"text": F.when(changed, F.col("kept_text")).otherwise(F.col("text")),
                          "n_chars": F.when(changed, F.length("kept_text").cast("long")).otherwise(F.col("n_chars"))})
            .select(*docs.columns))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a passage of five words or more that repeats an item of the benchmark."""
    keyed = with_row_keys(docs, KEY)
    copies = decontamination.find_benchmark_copies(keyed, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_col=KEY)
    copies = copies.where(F.col("last_word") - F.col("first_word") >= MIN_COPY_WORDS - 1)
    return keyed.join(copies.select(F.col("doc_id").alias(KEY)).distinct(), KEY, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of what is left (little-endian, 4 bytes each), with digests of the ids and of the text decoded from them."""
    return bpe.encode_and_decode(docs, tokenizer_path()).select(
        "doc_id", "n_tokens", "ids", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
