"""Append-only table writers with checkpointed restarts.

A writer is one streaming query: source -> transform -> file sink. The sink's commit log
and the query's checkpoint together make each micro-batch land exactly once, so a stop
and restart neither loses nor repeats records. The table format is Parquet (Spark's own
streaming sink) or Delta where its package is installed; any Hadoop URI works as the
location, including object stores configured through `spark.hadoop.fs.s3a.*`.
"""

import datetime
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tradewire import storage

DEFAULT_INTERVAL = "10 seconds"
OWNER_FILE = "_owner_table"
CHECKPOINTS = "_checkpoints"


class CheckpointMismatch(RuntimeError):
    """A checkpoint was paired with a table it was not created for."""


@dataclass
class Trigger:
    """Micro-batches every `interval`, or one pass over everything available (`once`)."""

    interval: str = DEFAULT_INTERVAL
    once: bool = False

    def apply(self, writer):
        if self.once:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


AVAILABLE_NOW = Trigger(once=True)


def claim_checkpoint(spark: SparkSession, checkpoint: str, table_path: str) -> None:
    """Bind a checkpoint to one table, refusing a pair that does not belong together.

    Refused: a checkpoint bound to another table; a checkpoint with progress but no binding;
    a fresh checkpoint over a table that already has committed batches (the sink would
    take the new batch ids as already written and silently skip them).
    """
    owner = storage.read_text(spark, f"{checkpoint}/{OWNER_FILE}")
    if owner is not None:
        if owner != table_path:
            raise CheckpointMismatch(f"checkpoint {checkpoint} belongs to {owner}, not {table_path}")
        return
    if storage.list_names(spark, f"{checkpoint}/commits"):
        raise CheckpointMismatch(f"checkpoint {checkpoint} has progress but no table binding")
    if storage.list_names(spark, f"{table_path}/_spark_metadata") or any(
        n.startswith(storage.BATCH_PREFIX) for n in storage.list_names(spark, table_path)
    ):
        raise CheckpointMismatch(f"table {table_path} already has batches written under another checkpoint")
    storage.write_text(spark, f"{checkpoint}/{OWNER_FILE}", table_path)


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = Trigger(),
    fmt: str = "parquet",
    query_name: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append each micro-batch of `df` to the table at `path`."""
    spark = df.sparkSession
    claim_checkpoint(spark, checkpoint, path)
    w = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if fmt == "delta":
        w = w.option("mergeSchema", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if query_name:
        w = w.queryName(query_name)
    return trigger.apply(w).start(path)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait until all queries have ended. When one fails or the wait is interrupted, stop all."""
    waiting = list(queries)
    try:
        while waiting:
            # awaitTermination raises the error of a failed query.
            waiting = [q for q in waiting if not q.awaitTermination(1)]
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def read_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read a writer's table through its commit log. With an explicit schema, files written
    before a column was added read it as NULL."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def table_checkpoint(path: str, query: str = "writer") -> str:
    """Default checkpoint of a query writing a table: inside the table folder, so table and
    checkpoint move together (readers skip folders starting with '_')."""
    return f"{path.rstrip('/')}/{CHECKPOINTS}/{query}"


def first_open_day(spark: SparkSession, path: str) -> datetime.date | None:
    """The UTC day of a batch that a writer of this table has planned but not committed, if any.

    A batch that is cut off runs again with the time it was planned at, so its rows may still be
    added to that day, however late the writer starts again.
    """
    days = []
    for query in storage.list_names(spark, f"{path}/{CHECKPOINTS}"):
        planned, committed = (
            {int(n) for n in storage.list_names(spark, f"{path}/{CHECKPOINTS}/{query}/{log}") if n.isdigit()} for log in ("offsets", "commits")
        )
        for batch in planned - committed:
            if batch > max(committed, default=-1):
                facts = json.loads(storage.read_lines(spark, f"{path}/{CHECKPOINTS}/{query}/offsets/{batch}")[1])
                days.append(datetime.datetime.fromtimestamp(facts["batchTimestampMs"] / 1000, datetime.timezone.utc).date())
    return min(days, default=None)
