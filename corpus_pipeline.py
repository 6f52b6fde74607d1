"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept (doc_id, text, lang, source,
n_chars). Its result is written as Parquet and read again as the next stage's input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.llm import contamination, packing, quality, secret_scan, simhash
from tradewire.llm.queries import tokenizer_path
from tradewire.sources.tables import read_table
from tradewire.storage import new_run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
REJECT_BELOW = 0.5
MASK = "<secret>"


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier bad than good, as learned from `labels.quality`."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_good(docs, labels, REJECT_BELOW).select(*COLUMNS)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    return simhash.keep_first(docs, shingle=3, distance=2).select(*COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of benchmark items."""
    return contamination.keep_clean(docs, read_table(spark, sf_dir, "benchmark")).select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask, and correct n_chars where a text changed."""
    found = secret_scan.find_secrets(docs)
    changed = F.size("spans") > 0
    return found.withColumn("text", secret_scan.masked(F.col("text"), F.col("spans"), MASK)).withColumn(
        "n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the remaining documents into token sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_run_dir(spark, "corpus_pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
