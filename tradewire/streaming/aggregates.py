"""Live aggregates over trade and topic streams.

Windowed bars with a watermark are emitted once, in append mode, when the watermark passes
their end. Results that keep changing (summary tile, sliding VWAP, lag and reject counts)
run in update mode: each micro-batch writes only the keys it changed, tagged with its batch
id, and the current result is the latest row per key. Nothing is rewritten or deleted, and
a replayed batch writes rows identical to its first attempt.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tradewire import storage
from tradewire.functions.time import MICROS_PER_MINUTE, bucket_start, duration_micros, millis_between
from tradewire.operators.bars import price_bars
from tradewire.operators.records import accepted_with_time, topic_rejects
from tradewire.operators.summary import live_symbol_summary as symbol_summary_stream
from tradewire.operators.typed import notional, priced_with_volume
from tradewire.schemas import SUM_TYPE
from tradewire.sources.topic import distinct_records
from tradewire.streaming.writer import Trigger, claim_checkpoint

BATCH_COLUMN = "_batch_id"
SNAPSHOTS = "_snapshots"


def streaming_price_bars(typed_stream: DataFrame, width="1 hour", lateness="10 minutes") -> DataFrame:
    """Bars emitted once the watermark (latest event time minus `lateness`) passes their end;
    trades arriving after that for a closed bar are dropped."""
    return price_bars(typed_stream.withWatermark("event_time", lateness), width)


def slide_buckets(typed_stream: DataFrame, slide="1 minute", lateness: str | None = None) -> DataFrame:
    """Per symbol and slide-wide bucket: traded value, volume and trade count.

    Sliding windows are unions of consecutive buckets, so a stream keeps one state row per
    symbol and bucket instead of one per window the trade belongs to. Without `lateness`
    no trade is ever dropped and the state keeps every bucket; with it, buckets older than
    the watermark leave the state and later trades for them are dropped.
    """
    t = priced_with_volume(typed_stream)
    if lateness:
        t = t.withWatermark("event_time", lateness)
    w = duration_micros(slide)
    return (
        t.groupBy("symbol", F.window("event_time", f"{w} microseconds").alias("b"))
        .agg(F.sum(notional()).alias("pv"), F.sum("volume").alias("v"), F.count(F.lit(1)).alias("n"))
        .select("symbol", F.col("b.start").alias("bucket_start"), "pv", "v", "n")
    )


def sliding_from_buckets(buckets: DataFrame, length="10 minutes", slide="1 minute") -> DataFrame:
    """VWAP per symbol over windows of `length` starting every `slide`, from slide buckets.

    Each bucket feeds the length/slide windows that contain it.
    """
    step, span = duration_micros(slide), duration_micros(length)
    if span % step:
        raise ValueError("window length must be a multiple of the slide")
    us = F.unix_micros("bucket_start")
    starts = F.sequence(us - F.lit(span - step), us, F.lit(step))
    return (
        buckets.select("symbol", F.explode(starts).alias("_ws"), "pv", "v", "n")
        .groupBy("symbol", "_ws")
        .agg(F.sum("pv").alias("_pv"), F.sum("v").alias("_v"), F.sum("n").alias("trades"))
        .select(
            "symbol",
            F.timestamp_micros("_ws").alias("window_start"),
            F.when(F.col("_v") != 0, F.col("_pv") / F.col("_v").cast("double")).alias("vwap"),
            F.col("_v").cast(SUM_TYPE).alias("volume"),
            F.col("trades").cast("long"),
        )
    )


def ingest_lag_by_minute(topic_stream: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per minute of append time: accepted records, worst trade-to-append delay, late count.

    Copies of one (partition, offset) count once (the stream keeps seen offsets in state).
    """
    acc = accepted_with_time(topic_stream).withColumn("_lag", millis_between(F.col("timestamp"), F.col("trade_time")))
    return acc.groupBy(bucket_start(F.col("timestamp"), MICROS_PER_MINUTE).alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.max("_lag").alias("max_lag_ms"),
        F.count(F.when(F.col("_lag") > late_ms, 1)).alias("late_records"),
    )


def reject_counts(topic_stream: DataFrame) -> DataFrame:
    return topic_rejects(topic_stream).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def live_symbol_summary(typed_stream: DataFrame) -> DataFrame:
    return symbol_summary_stream(typed_stream)


def dedup_stream(topic_stream: DataFrame) -> DataFrame:
    return distinct_records(topic_stream)


def start_updates(df: DataFrame, path: str, checkpoint: str, trigger: Trigger = Trigger(), keys=(), fold_every: int = 100):
    """Run an aggregate in update mode, appending each batch's changed rows under its
    batch id (`<path>/_batch_id=<n>`). With `keys`, every `fold_every` batches the latest rows
    are also written as one snapshot, so that reading the result never scans older batches."""
    spark = df.sparkSession
    claim_checkpoint(spark, checkpoint, path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("append").partitionBy(BATCH_COLUMN).parquet(path)
        if keys and (batch_id + 1) % fold_every == 0:
            _write_snapshot(spark, path, keys, batch_id)

    w = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return trigger.apply(w).start()


def _write_snapshot(spark: SparkSession, path: str, keys, batch_id: int) -> None:
    target = f"{path}/{SNAPSHOTS}/{batch_id}"
    if storage.exists(spark, target):  # a replayed batch
        return
    staged = f"{path}/{SNAPSHOTS}/_{uuid.uuid4().hex}"
    _latest_rows(spark, path, keys).write.parquet(staged)
    storage.publish(spark, staged, target)


def _latest_rows(spark: SparkSession, path: str, keys, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(StructType([*schema, StructField(BATCH_COLUMN, LongType())]))
    rows = reader.parquet(path)
    folded = [int(n) for n in storage.list_names(spark, f"{path}/{SNAPSHOTS}") if n.isdigit()]
    if folded:
        newer = rows.where(F.col(BATCH_COLUMN) > max(folded))
        rows = newer.unionByName(spark.read.parquet(f"{path}/{SNAPSHOTS}/{max(folded)}"))
    latest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COLUMN).desc())
    return rows.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1).drop("_rn")


def current_result(spark: SparkSession, path: str, keys, schema: StructType | None = None) -> DataFrame:
    """The latest row per key: from the last snapshot, if any, and the update batches written
    under `path` since. With the result's `schema`, one that has no rows yet is read too."""
    return _latest_rows(spark, path, keys, schema).drop(BATCH_COLUMN)
