"""Streaming behaviour: restarts, refresh, added columns, late rows, checkpoint pairing."""

import datetime as dt
import json

import pytest

from tradewire.operators.typed import typed_trades
from tradewire.plans import catalog
from tradewire.schemas import ENVELOPE_SCHEMA, TRADE_TABLE_SCHEMA
from tradewire.sources.tables import stream_folder
from tradewire.sources.topic import folder_topic_stream
from tradewire.storage import list_names
from tradewire.streaming.aggregates import SNAPSHOTS, current_result, start_updates, streaming_price_bars
from tradewire.streaming.pipelines import ingest_topic
from tradewire.streaming.writer import (
    AVAILABLE_NOW,
    CheckpointMismatch,
    Trigger,
    read_table,
    run_to_end,
    start_append,
    table_checkpoint,
)


def _record(symbol, price, ts_ms, offset, extra=None):
    body = {"symbol": symbol, "last_price": price, "timestamp": str(ts_ms), "volume": "1", "trade_conditions": "[]"}
    body.update(extra or {})
    return (b'"' + symbol.encode() + b'"', json.dumps(body).encode(), "price", 0, offset,
            dt.datetime(2024, 5, 13, tzinfo=dt.timezone.utc), 0)


def _append_records(spark, folder, recs):
    spark.createDataFrame(recs, ENVELOPE_SCHEMA).write.mode("append").parquet(folder)


def _ingest(spark, topic, table, **kw):
    run_to_end(*ingest_topic(folder_topic_stream(spark, topic), table, trigger=AVAILABLE_NOW, **kw))
    return read_table(spark, table, TRADE_TABLE_SCHEMA).count()


def test_resume_neither_loses_nor_repeats(spark, workdir):
    topic, table = f"{workdir}/topic", f"{workdir}/table"
    _append_records(spark, topic, [_record("AAPL", "1", 1000, 0), _record("AAPL", "2", 2000, 1)])
    assert _ingest(spark, topic, table) == 2
    assert _ingest(spark, topic, table) == 2
    _append_records(spark, topic, [_record("AAPL", "3", 3000, 2), _record("AAPL", "2", 2000, 1)])
    assert _ingest(spark, topic, table) == 3


def test_redelivered_copy_in_later_batch_is_dropped(spark, workdir):
    topic, table = f"{workdir}/topic", f"{workdir}/table"
    _append_records(spark, topic, [_record("MSFT", "1", 1000, 7)])
    _ingest(spark, topic, table)
    _append_records(spark, topic, [_record("MSFT", "1", 1000, 7), _record("MSFT", "1", 1000, 8)])
    assert _ingest(spark, topic, table) == 2


def test_fail_mode_stops_on_bad_record(spark, workdir):
    topic, table = f"{workdir}/topic", f"{workdir}/table"
    bad = list(_record("AAPL", "1", 1000, 0))
    bad[1] = b'{"symbol": "AAPL", "last_price": "1"'  # made up for the test: a truncated record
    _append_records(spark, topic, [tuple(bad)])
    with pytest.raises(Exception):
        _ingest(spark, topic, table, on_bad="fail")


def test_new_column_reads_null_in_old_rows(spark, workdir):
    topic, table = f"{workdir}/topic", f"{workdir}/table"
    _append_records(spark, topic, [_record("AAPL", "1", 1000, 0, {"exchange": "XNAS"})])
    _ingest(spark, topic, table)
    _append_records(spark, topic, [_record("AAPL", "2", 2000, 1, {"exchange": "XNAS"})])
    _ingest(spark, topic, table, extra_fields=("exchange",))
    rows = sorted(read_table(spark, table).select("last_price", "exchange").collect())
    assert [tuple(r) for r in rows] == [("1", None), ("2", "XNAS")]
    assert read_table(spark, table, TRADE_TABLE_SCHEMA).count() == 2


def test_refresh_shows_appended_rows(spark, workdir):
    landing, table = f"{workdir}/landing", f"{workdir}/table"
    row = [("AAPL", "1", "1000", "1", "[]")]

    def write():
        rows = stream_folder(spark, landing, TRADE_TABLE_SCHEMA)
        run_to_end(start_append(rows, table, table_checkpoint(table), AVAILABLE_NOW))

    spark.createDataFrame(row, TRADE_TABLE_SCHEMA).write.parquet(landing)
    write()
    catalog.register_trade_table(spark, "refresh_case", table)
    assert spark.table("refresh_case").count() == 1
    spark.createDataFrame(row, TRADE_TABLE_SCHEMA).write.mode("append").parquet(landing)
    write()
    assert catalog.refreshed_scan(spark, "refresh_case").count() == 2


def test_checkpoint_of_another_table_is_refused(spark, workdir):
    topic = f"{workdir}/topic"
    _append_records(spark, topic, [_record("AAPL", "1", 1000, 0)])
    ckpt = f"{workdir}/ckpt"
    _ingest(spark, topic, f"{workdir}/t1", checkpoint=ckpt)
    with pytest.raises(CheckpointMismatch):
        _ingest(spark, topic, f"{workdir}/t2", checkpoint=ckpt)
    with pytest.raises(CheckpointMismatch):
        _ingest(spark, topic, f"{workdir}/t1", checkpoint=f"{workdir}/fresh")


def test_processing_time_trigger(spark, workdir):
    topic, table = f"{workdir}/topic", f"{workdir}/table"
    _append_records(spark, topic, [_record("AAPL", "1", 1000, 0)])
    (q,) = ingest_topic(folder_topic_stream(spark, topic), table, trigger=Trigger("10 seconds"))
    try:
        q.processAllAvailable()
        assert q.lastProgress is not None
    finally:
        q.stop()
    assert read_table(spark, table, TRADE_TABLE_SCHEMA).count() == 1


def test_time_tie_and_late_row_in_streamed_bars(spark, workdir):
    landing, out = f"{workdir}/landing", f"{workdir}/bars"

    def batch(rows):
        spark.createDataFrame(rows, TRADE_TABLE_SCHEMA).write.mode("append").parquet(landing)
        bars = streaming_price_bars(typed_trades(stream_folder(spark, landing, TRADE_TABLE_SCHEMA)), "1 minute", "1 minute")
        run_to_end(start_append(bars, out, table_checkpoint(out), AVAILABLE_NOW))

    def t(sec):
        return str(sec * 1000)

    batch([("A", "10", t(0), "1", "[]"), ("A", "11", t(0), "1", "[]"), ("A", "12", t(30), "1", "[]"), ("A", "13", t(200), "1", "[]")])
    batch([("A", "9", t(10), "1", "[]"), ("A", "14", t(210), "1", "[]")])
    batch([("A", "15", t(1000), "1", "[]")])
    bars = {int(r.bar_start.timestamp()): r for r in read_table(spark, out).collect()}
    assert bars[0].trades == 3 and bars[0].open == 10 and bars[0].close == 12
    assert bars[180].trades == 2
    assert 960 not in bars


def test_bounded_dedup_and_few_files_per_batch(spark, workdir):
    topic, table = f"{workdir}/topic", f"{workdir}/table"
    _append_records(spark, topic, [_record("AAPL", str(i), 1000 + i, i) for i in range(20)] + [_record("AAPL", "0", 1000, 0)])
    (q,) = ingest_topic(folder_topic_stream(spark, topic), table, trigger=AVAILABLE_NOW,
                        dedupe_horizon="1 hour", files_per_batch=1)
    run_to_end(q)
    assert read_table(spark, table, TRADE_TABLE_SCHEMA).count() == 20
    # At most one file per micro-batch (a watermark adds a batch that only advances it).
    assert len(read_table(spark, table, TRADE_TABLE_SCHEMA).inputFiles()) <= len(q.recentProgress)


def test_live_result_is_folded_into_snapshots(spark, workdir):
    landing, path = f"{workdir}/landing", f"{workdir}/live"
    for batch in (["a", "b"], ["a"], ["c"], ["a", "c"], ["b"]):
        spark.createDataFrame([(k,) for k in batch], "k string").coalesce(1).write.mode("append").parquet(landing)
        counts = stream_folder(spark, landing, "k string").groupBy("k").count()
        run_to_end(start_updates(counts, path, table_checkpoint(path), AVAILABLE_NOW, keys=["k"], fold_every=2))
    folded = [n for n in list_names(spark, f"{path}/{SNAPSHOTS}") if n.isdigit()]
    assert len(folded) >= 2
    assert {tuple(r) for r in current_result(spark, path, ["k"]).collect()} == {("a", 3), ("b", 2), ("c", 2)}
