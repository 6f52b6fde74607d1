"""The message topic as a source: a Kafka topic where the connector is installed, or a
folder of envelope-shaped Parquet files holding captured records.

Both yield the Kafka source's columns (key, value, topic, partition, offset, timestamp,
timestampType), so every transform downstream is the same for either.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.schemas import ENVELOPE_SCHEMA, PRICE_TOPIC
from tradewire.sources.tables import stream_table

TOPIC_TABLE = "price_topic"


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = PRICE_TOPIC,
    starting_offsets: str = "earliest",
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic. `bootstrap_servers` is the whole comma-separated list."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def folder_topic_stream(
    spark: SparkSession,
    path: str,
    topic: str | None = PRICE_TOPIC,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream captured records from a folder; new files are picked up as they land.

    `topic` keeps one topic (None keeps all).
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(path)
    return df if topic is None else df.where(F.col("topic") == topic)


def stream_topic_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the stored table of captured records, all topics."""
    return stream_table(spark, base_dir, TOPIC_TABLE, schema=ENVELOPE_SCHEMA)


def read_topic_folder(spark: SparkSession, path: str) -> DataFrame:
    """All records a topic folder holds now, as a batch."""
    return spark.read.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def distinct_records(records: DataFrame, horizon: str | None = None) -> DataFrame:
    """Keep one copy of each (topic, partition, offset).

    A redelivered record is an identical row, so a batch groups whole rows: a hash
    aggregate without buffers that combines map-side (grouping by the three columns and
    keeping the other values would sort every record, as binary values cannot sit in a
    hash buffer). A stream keeps the seen (topic, partition, offset) keys in state, so a
    copy arriving in a later micro-batch is still dropped.

    With a `horizon` (such as "2 hours"), a stream keeps a key only until the append-time
    watermark passes it by that much, bounding the state; records whose append time is
    already older than the watermark are then dropped as late.
    """
    keys = ["topic", "partition", "offset"]
    if records.isStreaming:
        if horizon:
            return records.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(keys)
        return records.dropDuplicates(keys)
    return records.distinct()


def tail_after_marks(records: DataFrame, marks: DataFrame) -> DataFrame:
    """Records at or above a per-partition mark (columns partition, mark).

    The marks side has one row per partition, so the join broadcasts it when the
    optimizer's size estimate allows and shuffles otherwise.
    """
    return records.join(marks, "partition").where(F.col("offset") >= F.col("mark")).drop("mark")
