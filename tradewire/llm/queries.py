"""Named jobs over the tables `documents`, `embeddings`, `benchmark` and `labels` of a folder."""

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.llm import (
    alignment, contamination, packing, quality, repeats, secret_scan, sharding, simhash, text_rules, token_files, toxicity,
    vector_search,
)
from tradewire.sources.tables import read_table
from tradewire.storage import new_run_dir


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and digest each document as read back from them."""
    path = new_run_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier document holds; digest what is left."""
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), window=13, render=lambda words: hashlib.sha256(b" ".join(words)).hexdigest()
    ).withColumnRenamed("kept", "kept_sha256")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal the corpus into 40 shards of nearly equal bytes, equal texts together."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def held_out(folds: int, fold: int) -> Column:
    """Whether a row's doc_id belongs to the fold that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def scored(scores: DataFrame, folds: int, fold: int) -> DataFrame:
    return scores.select(
        "doc_id", held_out(folds, fold).alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, learned from two of three folds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(3, 1)).select("doc_id", F.col("toxic").alias("label"))
    return scored(toxicity.score(docs, toxicity.train(docs, labels)), 3, 1)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints of three-word shingles differ in at most two bits."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs, shingle=3, distance=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into sequences of at most 2048 tokens and digest each piece."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, learned from three of four folds of the labels."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(4, 2)).select("doc_id", F.col("quality").alias("label"))
    return scored(quality.score_documents(read_table(spark, data_dir, "documents"), labels), 4, 2)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding among all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return vector_search.nearest_vectors(vectors, vectors.where("id % 50 = 0"), k=5)


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document: counts, and spans as kind:start:end."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    listed = secret_scan.span_text(of("assign", "access", "hex"))
    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(listed, 256).alias("base_sha256"), secret_scan.span_text(F.col("spans")).alias("spans"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that hold passages of benchmark items in a twentieth of their words or more."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hits = contamination.benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contamination.is_contaminated().alias("contaminated"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers over the corpus; count each document's links and digest its groups."""
    aligned = alignment.align_tokenizers(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_path("byte_bpe_50k.json"),
        tokenizer_path("piece_bpe_32k.model"), render=lambda groups: hashlib.sha256(groups).hexdigest(),
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its counts and by its distance from what is usual in its language."""
    return text_rules.judge(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")).drop("text", "lang")
