"""Jobs that stream a stored table read it whole, whether it is one file or a folder of files."""

import datetime as dt
import json

from tests.compare import assert_same_bag, spark_rows
from tradewire.plans import stream_jobs
from tradewire.schemas import ENVELOPE_SCHEMA, TRADE_TABLE_SCHEMA

START = dt.datetime(2024, 5, 13, tzinfo=dt.timezone.utc)


def _topic_in_parts(spark, folder, rejected=True):
    """Twelve price records, one every 30 minutes and every third of them MSFT's, in four files."""
    rows = []
    for i in range(12):
        at = START + dt.timedelta(minutes=30 * i)
        body = {"symbol": "AAPL" if i % 3 else "MSFT", "last_price": str(i), "timestamp": str(int(at.timestamp() * 1000) - 1000),
                "volume": "1", "trade_conditions": "[]", "exchange": "XNAS"}
        value = b"{" if rejected and i == 5 else json.dumps(body).encode()  # made up for the test: a cut record
        rows.append((b"k", value, "price", 0, i, at, 0))
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).repartition(4).write.parquet(f"{folder}/price_topic.parquet")


def test_silent_symbols_of_a_topic_in_parts(spark, workdir):
    _topic_in_parts(spark, workdir)
    got = {(r.symbol, int(r.last_seen.timestamp() - START.timestamp()) // 60) for r in stream_jobs.silent_symbol_alerts(spark, workdir).collect()}
    assert got == {("MSFT", 0), ("MSFT", 90), ("MSFT", 180), ("AAPL", 120)}


def test_append_delays_of_a_topic_in_parts(spark, workdir):
    _topic_in_parts(spark, workdir)
    rows = stream_jobs.streaming_ingest_lag_monitor(spark, workdir).collect()
    assert len(rows) == 11 and {(r.records, r.max_lag_ms, r.late_records) for r in rows} == {(1, 1000, 0)}


def _trades_in_parts(spark, folder):
    """Twelve trades of one symbol, one every 30 minutes, in four files."""
    rows = [("AAPL", str(i + 1), str(int(START.timestamp() + 1800 * i) * 1000), "2", "[]") for i in range(12)]
    spark.createDataFrame(rows, TRADE_TABLE_SCHEMA).repartition(4).write.parquet(f"{folder}/trade_records.parquet")


def test_streamed_bars_of_trades_in_parts(spark, workdir):
    _trades_in_parts(spark, workdir)
    bars = stream_jobs.streaming_price_bars(spark, workdir).orderBy("bar_start").collect()
    # The watermark is ten minutes behind the last trade, so the last hour is still open.
    assert [(r.open, r.close, r.trades) for r in bars] == [(2 * h + 1, 2 * h + 2, 2) for h in range(5)]


def test_rejects_of_a_topic_in_parts(spark, workdir):
    _topic_in_parts(spark, f"{workdir}/some")
    assert [tuple(r) for r in stream_jobs.streaming_quarantine_counts(spark, f"{workdir}/some").collect()] == [("invalid_json", 1)]
    _topic_in_parts(spark, f"{workdir}/none", rejected=False)
    assert stream_jobs.streaming_quarantine_counts(spark, f"{workdir}/none").collect() == []


def test_sliding_average_of_trades_in_parts(spark, workdir):
    _trades_in_parts(spark, workdir)
    rows = stream_jobs.streaming_sliding_vwap(spark, workdir).collect()
    assert sorted(r.vwap for r in rows) == [float(i + 1) for i in range(12) for _ in range(10)]


def test_live_summary_of_trades_in_parts(spark, workdir):
    _trades_in_parts(spark, workdir)
    (row,) = stream_jobs.streaming_symbol_summary(spark, workdir).collect()
    assert (row.symbol, row.trades, row.volume, row.low, row.high, row.latest_price) == ("AAPL", 12, 24, 1, 12, 12)


def test_added_column_of_a_topic_in_parts(spark, workdir):
    _topic_in_parts(spark, workdir)
    rows = stream_jobs.trade_table_schema_evolution(spark, workdir).collect()
    assert sorted(int(r.last_price) for r in rows) == [0, 1, 2, 3, 4, *range(6, 12)] and {r.exchange for r in rows} == {"XNAS"}
