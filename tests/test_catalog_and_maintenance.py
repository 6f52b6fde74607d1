"""Catalog setup, preview, listings, compaction and the partitioned export."""

import datetime
import json
import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tradewire.operators.typed import typed_trades
from tradewire.plans import catalog, maintenance
from tradewire.plans.maintenance import archive_old_trades, compact_closed_days, export_typed_trades, missing_copies, recover_trade_table
from tradewire.plans.registry import JOBS
from tradewire.schemas import ENVELOPE_SCHEMA, INGEST_DAY, TRADE_TABLE_SCHEMA
from tradewire.sources.tables import read_table, stream_folder
from tradewire.sources.topic import folder_topic_stream
from tradewire.streaming.pipelines import ingest_topic
from tradewire.streaming.writer import AVAILABLE_NOW, run_to_end, start_append, table_checkpoint


def test_setup_is_idempotent_and_preview_is_a_sub_bag(spark, sf_small):
    first = JOBS["trade_table_setup"](spark, sf_small).collect()
    second = JOBS["trade_table_setup"](spark, sf_small).collect()
    table = Counter(tuple(r) for r in read_table(spark, sf_small, "trade_records").collect())
    for rows in (first, second):
        assert len(rows) == 10
        assert not (Counter(tuple(r) for r in rows) - table)
    listing = {tuple(r) for r in JOBS["list_catalog"](spark, sf_small).collect()}
    assert {("default", None), ("market", None), ("market", "trades")} <= listing


def test_temporary_views_are_not_listed(spark, sf_small):
    JOBS["trade_table_setup"](spark, sf_small)
    spark.range(1).createOrReplaceTempView("scratch_view")
    assert "scratch_view" not in {r.table_name for r in catalog.list_tables(spark, "market").collect()}


def test_rows_streamed_after_a_compaction_appear_once(spark, workdir):
    landing, table = f"{workdir}/landing", f"{workdir}/table"
    rows = [("A", "1", "1000", "1", "[]"), ("A", "1", "1000", "1", "[]"), ("B", None, "None", "None", "None")]

    def stream(day):
        spark.createDataFrame(rows, TRADE_TABLE_SCHEMA).repartition(3).write.mode("append").parquet(landing)
        new = stream_folder(spark, landing, TRADE_TABLE_SCHEMA).withColumn(INGEST_DAY, F.lit(day))
        run_to_end(start_append(new, table, table_checkpoint(table), AVAILABLE_NOW, partition_by=(INGEST_DAY,)))

    today = datetime.datetime.now(datetime.timezone.utc).date()
    stream(today - datetime.timedelta(days=1))
    target = compact_closed_days(spark, "compaction_case", table, f"{workdir}/compacted", today)
    assert Counter(tuple(r) for r in spark.table("compaction_case").collect()) == Counter(rows)
    assert len(spark.read.parquet(target).inputFiles()) == 1
    stream(today)
    assert Counter(tuple(r) for r in spark.table("compaction_case").collect()) == Counter(rows * 2)
    with pytest.raises(ValueError):
        compact_closed_days(spark, "compaction_case", table, f"{workdir}/compacted", today + datetime.timedelta(days=1))


@pytest.mark.parametrize("archive", [False, True])
def test_a_batch_replayed_after_maintenance_stays_visible(spark, workdir, archive):
    """A batch planned yesterday was cut off before it was written: staged by moving the time in its
    plan back a day, and taking its commits out."""
    topic, table, day = f"{workdir}/topic", f"{workdir}/table", 86_400_000
    offsets = iter(range(9))

    def ingest(*symbols):
        values = [json.dumps(dict(zip(TRADE_TABLE_SCHEMA.names, (s, "1", "1000", "1", "[]")))).encode() for s in symbols]
        records = [(b"k", v, "price", 0, next(offsets), datetime.datetime(2024, 5, 1), 0) for v in values]
        if records:
            spark.createDataFrame(records, ENVELOPE_SCHEMA).write.mode("append").parquet(topic)
        run_to_end(*ingest_topic(folder_topic_stream(spark, topic), table, trigger=AVAILABLE_NOW, by_day=True))

    ingest("A", "A")
    ingest("B")
    checkpoint = table_checkpoint(table)
    last = max(int(n) for n in os.listdir(f"{checkpoint}/offsets") if n.isdigit())
    plan = f"{checkpoint}/offsets/{last}"
    version, facts, *rest = open(plan).read().split("\n")
    facts = json.loads(facts)
    facts["batchTimestampMs"] -= day
    with open(plan, "w") as f:
        f.write("\n".join([version, json.dumps(facts), *rest]))
    for log in (f"{checkpoint}/commits", f"{table}/_spark_metadata"):
        os.remove(f"{log}/{last}")
        os.remove(f"{log}/.{last}.crc")
    os.remove(f"{checkpoint}/offsets/.{last}.crc")
    view, today = f"replayed_case_{archive}", datetime.datetime.now(datetime.timezone.utc).date()
    catalog.register_daily_table(spark, view, table)
    if archive:
        archive_old_trades(spark, view, table, f"{view}_archive", f"{workdir}/base", today, datetime.date(1970, 1, 1))
    else:
        compact_closed_days(spark, view, table, f"{workdir}/compacted", today)
    ingest()
    assert (spark.read.parquet(table).where(F.col(INGEST_DAY) < today).count()) == 1
    assert Counter(r.symbol for r in spark.table(view).collect()) == Counter("AAB")


def test_setup_leaves_a_moved_table_alone(spark, workdir):
    rows = [("A", "1", "1000", "1", "[]")]
    for name in ("old", "rewritten"):
        spark.createDataFrame(rows, TRADE_TABLE_SCHEMA).write.parquet(f"{workdir}/{name}")
    catalog.register_trade_table(spark, "moved_case", f"{workdir}/old")
    spark.sql(f"ALTER TABLE moved_case SET LOCATION '{workdir}/rewritten'")
    catalog.register_trade_table(spark, "moved_case", f"{workdir}/old")
    assert catalog.table_location(spark, "moved_case").endswith("/rewritten")


def test_export_rerun_replaces_content(spark, sf_small, workdir):
    typed = typed_trades(read_table(spark, sf_small, "trade_records"))
    n = typed.count()
    export_typed_trades(spark, typed, "export_case", f"{workdir}/export")
    again = export_typed_trades(spark, typed, "export_case", f"{workdir}/export")
    assert again.count() == n
    assert again.columns == ["symbol", "price", "event_time", "volume", "conditions", "day"]
    pruned = again.where("day = DATE'2024-05-20'")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2024-05-20" in plan


def test_setup_follows_a_new_stored_location(spark, sf_small, odd_dir):
    JOBS["trade_table_setup"](spark, sf_small)
    rows = JOBS["trade_table_setup"](spark, odd_dir).collect()
    odd = Counter(tuple(r) for r in read_table(spark, odd_dir, "trade_records").collect())
    assert len(rows) == 10 and not (Counter(tuple(r) for r in rows) - odd)
    assert spark.table("market.trades").count() == sum(odd.values())
    JOBS["trade_table_setup"](spark, sf_small)


def bag_of(df):
    return Counter(tuple(r) for r in df.select(*TRADE_TABLE_SCHEMA.names).collect())


def test_archive_moves_old_trades_once_and_survives_a_stop(spark, workdir, monkeypatch):
    day = 86_400_000
    old, mid, new = [(s, "1", str(t * day), "1", "[]") for s, t in (("A", 1), ("B", 5), ("C", 9))]
    untimed = ("D", None, "None", "None", "None")
    table, before = f"{workdir}/table", datetime.date(2024, 6, 1)
    rows = spark.createDataFrame([old, old, mid, new, untimed], TRADE_TABLE_SCHEMA)
    rows.withColumn(INGEST_DAY, F.lit(datetime.date(2024, 5, 1))).write.partitionBy(INGEST_DAY).parquet(table)
    catalog.register_daily_table(spark, "kept_case", table)

    def archive(first_day):
        archive_old_trades(spark, "kept_case", table, "archive_case", f"{workdir}/base", before, first_day)

    def content():
        return bag_of(spark.table("kept_case")), bag_of(spark.table("archive_case"))

    for _ in range(2):
        archive(datetime.date(1970, 1, 3))
        assert content() == (Counter([mid, new, untimed]), Counter([old, old]))

    attach = maintenance._attach

    def stop(spark, archive, folder):
        if "kept_case" in stopped:
            raise KeyboardInterrupt
        stopped.add("kept_case")
        attach(spark, archive, folder)

    stopped = set()
    monkeypatch.setattr(maintenance, "_attach", stop)
    with pytest.raises(KeyboardInterrupt):
        archive(datetime.date(1970, 1, 7))
    monkeypatch.undo()
    archive(datetime.date(1970, 1, 7))
    assert content() == (Counter([new, untimed]), Counter([old, old, mid]))
    compact_closed_days(spark, "kept_case", table, f"{workdir}/compacted", before)
    assert content() == (Counter([new, untimed]), Counter([old, old, mid]))


def test_recovery_adds_only_missing_copies_and_the_writer_goes_on(spark, workdir):
    topic, table, new_table = f"{workdir}/topic", f"{workdir}/table", f"{workdir}/new_table"
    a, b, c = [(s, "1", "1000", "1", "[]") for s in "abc"]
    offsets = iter(range(100))

    def append(*rows):
        values = [json.dumps(dict(zip(TRADE_TABLE_SCHEMA.names, r))).encode() if r else b"x" for r in rows]
        now = datetime.datetime(2024, 5, 1)
        records = [(b"k", v, "price", 0, next(offsets), now, 0) for v in values]
        spark.createDataFrame(records, ENVELOPE_SCHEMA).write.mode("append").parquet(topic)

    def recover():
        stream = folder_topic_stream(spark, topic)
        recover_trade_table(spark, stream, "recovered_case", table, new_table, f"{workdir}/recovery")

    held = spark.createDataFrame([a, a, b], TRADE_TABLE_SCHEMA).withColumn(INGEST_DAY, F.lit(datetime.date(2024, 5, 1)))
    held.write.partitionBy(INGEST_DAY).parquet(table)
    catalog.register_daily_table(spark, "recovered_case", table)
    append(a, b, b, c, None)
    for _ in range(2):
        recover()
        assert bag_of(spark.table("recovered_case")) == Counter([a, a, b, b, c])
    append(c)
    run_to_end(*ingest_topic(folder_topic_stream(spark, topic), new_table, trigger=AVAILABLE_NOW, by_day=True))
    assert bag_of(spark.table("recovered_case")) == Counter([a, a, b, b, c, c])
    append(b)
    recover()
    assert bag_of(spark.table("recovered_case")) == Counter([a, a, b, b, b, c, c])
    assert [r.reason for r in spark.read.parquet(f"{workdir}/recovery/rejects").collect()] == ["invalid_json"]


def test_many_missing_copies_are_all_added(spark):
    row = ("a", None, "1", "1", "[]")
    wanted = spark.range(25_003).select(*[F.lit(v).cast("string").alias(n) for v, n in zip(row, TRADE_TABLE_SCHEMA.names)])
    assert missing_copies(wanted, spark.createDataFrame([row] * 2, TRADE_TABLE_SCHEMA)).count() == 25_001


def test_compaction_joins_files_without_spreading_their_rows(spark, workdir):
    table = f"{workdir}/table"
    rows = spark.range(80).selectExpr("concat('S', id % 8) AS symbol", "string(id) AS last_price", "'1000' AS timestamp", "'1' AS volume", "'[]' AS trade_conditions")
    for k in range(8):
        rows.where(f"symbol = 'S{k}'").coalesce(1).withColumn(INGEST_DAY, F.lit(datetime.date(2024, 5, 20))).write.mode("append").partitionBy(INGEST_DAY).parquet(table)
    size = sum(f.stat().st_size for f in Path(table).rglob("*.parquet"))
    target = compact_closed_days(spark, "joined_case", table, f"{workdir}/compacted", datetime.date(2024, 5, 21), target_file_bytes=size // 2 + 1)
    stored = Counter(tuple(r) for r in spark.read.parquet(target).select("symbol", F.input_file_name()).collect())
    assert sorted((symbol, n) for (symbol, _), n in stored.items()) == [(f"S{k}", 10) for k in range(8)]
    assert len({file for _, file in stored}) == 2
