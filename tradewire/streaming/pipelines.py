"""The ingestion pipelines as streaming queries.

publish_frames: captured frames -> keyed records in the topic folder (+ rejected frames).
ingest_topic:   topic records   -> the five-column trade table   (+ rejected records).
backfill_frames: frames straight to the table, for rebuilding it from captures.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewire.functions.records import encode_key, encode_value
from tradewire.functions.time import utc_day
from tradewire.operators.feed import frame_records, frame_rejects
from tradewire.operators.records import topic_rejects, topic_trade_rows
from tradewire.schemas import INGEST_DAY, PRICE_TOPIC, RECORD_FIELDS
from tradewire.sources.topic import folder_topic_stream
from tradewire.storage import make_folder
from tradewire.streaming.topic_folder import append_records
from tradewire.streaming.writer import Trigger, claim_checkpoint, start_append, table_checkpoint


def ingest_topic(
    records: DataFrame,
    table_path: str,
    checkpoint: str | None = None,
    trigger: Trigger = Trigger(),
    on_bad: str = "fail",
    quarantine_path: str | None = None,
    extra_fields: tuple[str, ...] = (),
    fmt: str = "parquet",
    dedupe: bool = True,
    dedupe_horizon: str | None = None,
    files_per_batch: int | None = None,
    by_day: bool = False,
    ingest_day: Column | None = None,
):
    """Start the table writer (and, if `quarantine_path` is set, the reject writer).

    on_bad='fail' stops the writer at the first rejected record; 'quarantine' skips it,
    and the reject writer records it with its reason, so it needs a path. `dedupe_horizon`
    bounds the state both writers keep to drop redelivered records (see `distinct_records`);
    `files_per_batch` caps the files each micro-batch adds to the table; `by_day` stores the
    rows in folders by UTC day of ingestion, which lets compaction rewrite closed days;
    `ingest_day` stands in for the current day.
    """
    if on_bad == "quarantine" and not quarantine_path:
        raise ValueError("quarantined records need a quarantine_path to be recorded in")
    rows = topic_trade_rows(records, on_bad=on_bad, dedupe=dedupe, extra_fields=extra_fields, dedupe_horizon=dedupe_horizon)
    if files_per_batch:
        rows = rows.coalesce(files_per_batch)
    if by_day:
        rows = rows.withColumn(INGEST_DAY, utc_day(F.current_timestamp()) if ingest_day is None else ingest_day)
    days = (INGEST_DAY,) if by_day else ()
    queries = [start_append(rows, table_path, checkpoint or table_checkpoint(table_path), trigger, fmt, partition_by=days)]
    if quarantine_path:
        rejects = topic_rejects(records, dedupe=dedupe, dedupe_horizon=dedupe_horizon)
        queries.append(start_append(rejects, quarantine_path, table_checkpoint(quarantine_path), trigger))
    return queries


def publish_frames(
    frames: DataFrame,
    subscribed,
    topic_path: str | None = None,
    trigger: Trigger = Trigger(),
    partitions: int = 12,
    on_bad: str = "fail",
    quarantine_path: str | None = None,
    kafka_servers: str | None = None,
    kafka_topic: str = PRICE_TOPIC,
    kafka_checkpoint: str | None = None,
):
    """Start the producer: frames -> one record per subscribed trade in the topic folder, or
    on a Kafka topic when `kafka_servers` is given (the broker then assigns partitions and
    offsets from the key).

    on_bad='fail' stops the producer at the first rejected frame or trade; 'quarantine' skips
    it, and a second stream records it with its reason, so it needs a path.
    """
    if on_bad == "quarantine" and not quarantine_path:
        raise ValueError("quarantined frames need a quarantine_path to be recorded in")
    if kafka_servers:
        if not kafka_checkpoint:
            raise ValueError("publishing to Kafka needs a kafka_checkpoint to resume from")
        w = (
            _keyed_records(frames, subscribed, on_bad).select("key", "value")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", kafka_topic)
            .option("checkpointLocation", kafka_checkpoint)
        )
    else:
        checkpoint = table_checkpoint(topic_path, "publisher")
        claim_checkpoint(frames.sparkSession, checkpoint, topic_path)

        def publish(batch: DataFrame, batch_id: int) -> None:
            # Frames are numbered as they were read, which orders those captured at one time.
            numbered = batch.withColumn("frame_id", F.monotonically_increasing_id())
            append_records(_keyed_records(numbered, subscribed, on_bad), batch_id, topic_path, partitions)

        w = frames.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    queries = [trigger.apply(w).start()]
    if quarantine_path:
        queries.append(start_append(frame_rejects(frames), quarantine_path, table_checkpoint(quarantine_path), trigger))
    return queries


def _keyed_records(frames: DataFrame, subscribed, on_bad: str) -> DataFrame:
    """Keyed records that still carry their frame's id, trade index and capture time."""
    rec = frame_records(frames, subscribed, on_bad)
    return rec.select(
        "frame_id",
        "trade_index",
        "received_at",
        encode_key(F.col("symbol")).alias("key"),
        encode_value(*[F.col(c) for c in RECORD_FIELDS]).alias("value"),
    )


def frames_to_table(frames: DataFrame, subscribed, run_path: str, trigger: Trigger = Trigger()):
    """Start producer and table writer together, under one folder: frames -> `topic` -> `table`,
    with what either rejects in `frame_rejects` and `record_rejects`. Returns the producer's
    queries and the writer's."""
    spark, topic = frames.sparkSession, f"{run_path}/topic"
    make_folder(spark, topic)
    producer = publish_frames(frames, subscribed, topic, trigger, on_bad="quarantine", quarantine_path=f"{run_path}/frame_rejects")
    # The topic folder holds every offset once, so the writer keeps no deduplication state.
    writer = ingest_topic(
        folder_topic_stream(spark, topic), f"{run_path}/table", trigger=trigger, on_bad="quarantine",
        quarantine_path=f"{run_path}/record_rejects", dedupe=False,
    )
    return producer, writer


def backfill_frames(
    frames: DataFrame,
    subscribed,
    table_path: str,
    trigger: Trigger = Trigger(once=True),
    on_bad: str = "quarantine",
    quarantine_path: str | None = None,
):
    """Frames -> table rows directly: the five strings each record value would carry."""
    rows = frame_records(frames, subscribed, on_bad).select(*RECORD_FIELDS)
    queries = [start_append(rows, table_path, table_checkpoint(table_path, "backfill"), trigger)]
    if quarantine_path:
        queries.append(start_append(frame_rejects(frames), quarantine_path, table_checkpoint(quarantine_path), trigger))
    return queries


def console_tail(records: DataFrame, commits: DataFrame, trigger: Trigger = Trigger(), checkpoint: str | None = None):
    """Print each topic record at or after the console group's committed position as it
    arrives: 'price:PARTITION:OFFSET: key=KEY value=VALUE'."""
    from tradewire.operators.topic_ops import console_tail_lines

    w = console_tail_lines(records, commits).select("line").writeStream.format("console").option("truncate", "false")
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return trigger.apply(w).start()
