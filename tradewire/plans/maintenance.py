"""Table maintenance: compaction, the archive of old trades, recovery after a lost checkpoint,
and the partitioned typed export.

Each writes its files into fresh folders and then replaces a catalog entry, so readers see
either the old or the new content, never a mix. Old versions stay in place until an operator
removes them. The writer's own folder and checkpoint are never touched.
"""

import datetime
import math
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire.functions.time import utc_day
from tradewire.functions.typed import parse_epoch_millis
from tradewire.plans.catalog import (
    TRADE_TABLE_DDL, DailyTable, publish_daily_table, quoted, read_daily_table, select_trades,
)
from tradewire.schemas import INGEST_DAY, RECORD_FIELDS, TRADE_TABLE_SCHEMA
from tradewire.streaming.pipelines import ingest_topic
from tradewire.streaming.writer import AVAILABLE_NOW, first_open_day, read_table, run_to_end

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Rows that a recovery reads again from the topic are stored under this day.
REREAD_DAY = datetime.date(1970, 1, 1)
COPIES_PER_ROW = 10_000


def _version_dir(base: str) -> str:
    return f"{base.rstrip('/')}/v-{uuid.uuid4().hex}"


def _input_bytes(df: DataFrame) -> int:
    """Total size of the files behind a table scan, from the optimizer's statistics (the file
    listing Spark already holds), without a call per file."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _closed_before(spark: SparkSession, table: DailyTable, before: datetime.date) -> datetime.date:
    """The last day up to which the table can be rewritten: `before`, or an earlier one to which an
    unfinished batch of the writer may still add rows. Never before what was rewritten already."""
    if before > datetime.datetime.now(datetime.timezone.utc).date():
        raise ValueError("only closed days can be rewritten; a writer may still append to today's")
    return max(table.since, min(before, first_open_day(spark, table.folder) or before))


def _closed_rows(spark: SparkSession, table: DailyTable, before: datetime.date) -> DataFrame:
    """The table's rows ingested before the UTC day `before`, from wherever they lie now."""
    day = F.col(INGEST_DAY)
    live = spark.read.parquet(table.folder).where((day >= F.lit(table.since)) & (day < F.lit(before))).select(*RECORD_FIELDS)
    return spark.sql(table.closed).unionAll(live) if table.closed else live


def compact_closed_days(
    spark: SparkSession,
    view: str,
    table_path: str,
    base_location: str,
    before: datetime.date,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> str:
    """Rewrite the rows ingested before the UTC day `before` into files near
    `target_file_bytes`, and publish them with all later rows as one view.

    The writer's table (stored by ingestion day) and its checkpoint stay as they are, so it may
    run on meanwhile: what it appends belongs to today or later and shows through the view at
    once. A day to which an unfinished batch may still add rows, and later ones, wait for a later run. Scans skip the folders of the rewritten days. The file count comes from the current
    files' size; rows are put into that many files without a key, so a hot symbol cannot
    make one file large. Archived rows stay archived. Returns the new location.
    """
    table = read_daily_table(spark, view, table_path)
    before = _closed_before(spark, table, before)
    closed = _closed_rows(spark, table, before)
    files = max(1, math.ceil(_input_bytes(closed) / target_file_bytes))
    target = _version_dir(base_location)
    # Neighbouring files are read by one task and written as one, without moving rows.
    parts = closed.rdd.getNumPartitions()
    (closed.coalesce(files) if parts >= files else closed.repartition(files)).write.parquet(target)
    publish_daily_table(spark, view, replace(table, closed=select_trades(target), since=before))
    return target


def archive_old_trades(
    spark: SparkSession,
    view: str,
    table_path: str,
    archive: str,
    base_location: str,
    before: datetime.date,
    first_day: datetime.date,
) -> None:
    """Move trades with a trade time before the UTC day `first_day` from the table that `view`
    shows into the catalog table `archive`. Trades without a readable time stay.

    Only rows ingested before the closed day `before` are looked at; later ones wait for a later
    run. Replacing the view is the one step that moves rows. A run that stops earlier has
    moved nothing; one that stops right after it is completed by the next run, which first
    adds the folder named in the view to the archive, unless it is there.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {archive} ({TRADE_TABLE_DDL}, batch STRING) USING parquet "
        f"PARTITIONED BY (batch) LOCATION {quoted(f'{base_location}/archive')}"
    )
    table = read_daily_table(spark, view, table_path)
    _attach(spark, archive, table.last_archived)
    before = _closed_before(spark, table, before)
    closed = _closed_rows(spark, table, before)
    is_old = F.coalesce(parse_epoch_millis(F.col("timestamp")) < F.lit(f"{first_day} 00:00:00Z").cast("timestamp"), F.lit(False))
    if closed.where(is_old).isEmpty():
        return
    old, kept = f"{base_location}/archive/batch={uuid.uuid4().hex}", _version_dir(base_location)
    closed.where(is_old).hint("rebalance").write.parquet(old)
    closed.where(~is_old).hint("rebalance").write.parquet(kept)
    publish_daily_table(spark, view, replace(table, closed=select_trades(kept), since=before, last_archived=old))
    _attach(spark, archive, old)


def _attach(spark: SparkSession, archive: str, folder: str | None) -> None:
    if folder:
        batch = folder.rsplit("=", 1)[1]
        spark.sql(f"ALTER TABLE {archive} ADD IF NOT EXISTS PARTITION (batch = '{batch}') LOCATION {quoted(folder)}")


def recover_trade_table(
    spark: SparkSession,
    records: DataFrame,
    view: str,
    table_path: str,
    new_table_path: str,
    base_location: str,
    archive: str | None = None,
) -> None:
    """Bring the table that `view` shows up to date from the topic stream `records` after the
    checkpoint of its writer was lost, adding only the trades it lacks.

    A new writer reads the topic so far into `new_table_path`, with its checkpoint inside and
    rejected records in `<base_location>/rejects`. Where the topic gives a row more often than
    the table (and the `archive`, if given) holds it, the missing copies are added. The view
    then shows the old rows, the missing ones, and all that the new writer appends later: go on
    with `ingest_topic(..., new_table_path, by_day=True)`. Running it again with the same new
    table adds what the topic got since, and nothing twice.
    """
    run_to_end(*ingest_topic(
        records, new_table_path, trigger=AVAILABLE_NOW, on_bad="quarantine",
        quarantine_path=f"{base_location}/rejects", by_day=True, ingest_day=F.lit(REREAD_DAY),
    ))
    new = read_daily_table(spark, view, new_table_path)
    old = new if new.closed else read_daily_table(spark, view, table_path)
    held = spark.sql(old.query())
    if archive:
        held = held.unionAll(spark.table(archive).select(*RECORD_FIELDS))
    missing = f"{base_location}/missing-{uuid.uuid4().hex}"
    read = read_table(spark, new_table_path, TRADE_TABLE_SCHEMA).select(*RECORD_FIELDS)
    missing_copies(read, held).write.parquet(missing)
    if new.closed and spark.read.parquet(missing).isEmpty():
        return
    closed = f"{new.closed or old.query()} UNION ALL {select_trades(missing)}"
    since = max(new.since, REREAD_DAY + datetime.timedelta(days=1))
    publish_daily_table(spark, view, replace(old, folder=new.folder, closed=closed, since=since))


def missing_copies(wanted: DataFrame, held: DataFrame) -> DataFrame:
    """Each row of `wanted` as often as it occurs there more than in `held` (same columns).

    Copies are counted before the shuffle, and a row missing very often is repeated in
    portions by several tasks.
    """
    columns = wanted.columns
    counted = wanted.withColumn("n", F.lit(1)).unionAll(held.select(*columns).withColumn("n", F.lit(-1)))
    lacking = counted.groupBy(*columns).agg(F.sum("n").alias("n")).where("n > 0")
    portions = lacking.withColumn("first", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(COPIES_PER_ROW)))).hint("rebalance")
    size = F.least(F.col("n") - F.col("first"), F.lit(COPIES_PER_ROW)).cast("int")
    return portions.select(*columns, F.explode(F.array_repeat(F.lit(0), size)).alias("copy")).drop("copy")


def export_typed_trades(spark: SparkSession, typed: DataFrame, name: str, base_location: str) -> DataFrame:
    """Write typed trades partitioned by UTC trade date and register them as the table `name`.

    Each run writes a complete new version and registers it in place of the last one, so a
    rerun replaces the content instead of adding to it. Rows are brought together by day, and
    days above the session's advisory partition size are divided, so files are neither many
    nor huge. Scans filtering on `day` read only the matching date folders. The name is missing for the moment between the last two statements.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is not a table that an export registered")
    target, new = _version_dir(base_location), f"{name}_{uuid.uuid4().hex}"
    out = typed.withColumn("day", utc_day(F.col("event_time")))
    out.hint("rebalance", "day").write.partitionBy("day").parquet(target)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema)
    spark.sql(f"CREATE TABLE {new} ({columns}) USING parquet PARTITIONED BY (day) LOCATION {quoted(target)}")
    spark.sql(f"MSCK REPAIR TABLE {new}")
    # Dropping an external table leaves its files.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    return spark.table(name)
