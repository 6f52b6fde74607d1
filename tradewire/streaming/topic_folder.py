"""The folder-backed topic: keyed records appended batch by batch, with gapless offsets.

Each micro-batch is written beside the topic and then published by one rename, under the
batch's number. A batch that was published before a crash is not written again, and one that
was not leaves nothing that readers see.
"""

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewire import storage
from tradewire.functions.time import MICROS_PER_MINUTE
from tradewire.schemas import PRICE_TOPIC

ENDS_SCHEMA = "partition int, n long"


def batch_folder(topic_path: str, batch_id: int) -> str:
    return f"{topic_path.rstrip('/')}/{storage.BATCH_PREFIX}{batch_id:012d}"


def append_records(records: DataFrame, batch_id: int, topic_path: str, partitions: int = 12, topic: str = PRICE_TOPIC) -> None:
    """Publish one batch of records (frame_id, trade_index, received_at, key, value).

    Records of one key share a partition. Offsets go on where the batch before ended and
    follow received_at, then the order of frames and of trades in a frame. A partition is
    numbered minute by minute, so a busy one isn't sorted in a single task.
    """
    spark = records.sparkSession
    target = batch_folder(topic_path, batch_id)
    if storage.exists(spark, target):
        return
    minute = F.floor(F.unix_micros("received_at") / F.lit(MICROS_PER_MINUTE))
    rows = records.select(
        "*",
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        F.coalesce(minute, F.lit(-(1 << 61))).alias("_minute"),
    ).persist()
    try:
        before = spark.createDataFrame([], ENDS_SCHEMA)
        if batch_id:
            before = spark.read.schema(ENDS_SCHEMA).parquet(f"{batch_folder(topic_path, batch_id - 1)}/_ends/rows")
        counts = rows.groupBy("partition", "_minute").agg(F.count(F.lit(1)).alias("n"))
        # The end of the last batch sorts before every minute, as its first entry.
        steps = before.select("partition", F.lit(-(1 << 62)).alias("_minute"), "n").unionByName(counts)
        earlier = Window.partitionBy("partition").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
        bases = steps.select("partition", "_minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_base"))
        within = Window.partitionBy("partition", "_minute").orderBy("received_at", "frame_id", "trade_index")
        staged = f"{topic_path.rstrip('/')}/_staged/{uuid.uuid4().hex}"
        rows.withColumn("_row", F.row_number().over(within)).join(bases, ["partition", "_minute"]).select(
            "key", "value", F.lit(topic).alias("topic"), "partition",
            (F.col("_base") + F.col("_row") - 1).alias("offset"),
            F.col("received_at").alias("timestamp"), F.lit(0).alias("timestampType"),
        ).write.parquet(staged)
        ends = steps.groupBy("partition").agg(F.sum("n").alias("n"))  # one row per partition
        ends.coalesce(1).write.parquet(f"{staged}/_ends/rows")
        storage.publish(spark, staged, target)
    finally:
        rows.unpersist()
