"""Jobs that write: streaming ingestion into the trade table, live aggregates, catalog
setup and table maintenance. Each takes (spark, data_dir), runs its streaming queries to
the end of the available input under a fresh folder of the shared work location, and
returns the resulting table as a DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from tradewire import storage
from tradewire.operators import approx
from tradewire.operators.feed import subscribed_symbols
from tradewire.operators.typed import typed_trades
from tradewire.plans import catalog, maintenance
from tradewire.schemas import ENVELOPE_SCHEMA, TRADE_TABLE_SCHEMA
from tradewire.sources.frames import stream_frames
from tradewire.sources.tables import read_table, stream_table, table_path
from tradewire.sources.topic import stream_topic_table
from tradewire.streaming import aggregates, watches
from tradewire.streaming.pipelines import backfill_frames, frames_to_table, ingest_topic
from tradewire.streaming.writer import (
    AVAILABLE_NOW,
    Trigger,
    run_to_end,
    start_append,
    table_checkpoint,
)
from tradewire.streaming.writer import read_table as read_written

TRADE_SCHEMA_NAME = "market"
TRADE_TABLE_NAME = "trades"


def topic_to_trade_table(spark: SparkSession, d: str, trigger: Trigger = AVAILABLE_NOW) -> DataFrame:
    """Stream the price topic into a new trade table (bad records quarantined)."""
    run = storage.new_run_dir(spark, "topic_to_trade_table")
    run_to_end(*ingest_topic(stream_topic_table(spark, d), f"{run}/table", trigger=trigger,
                             on_bad="quarantine", quarantine_path=f"{run}/rejects"))
    return read_written(spark, f"{run}/table", TRADE_TABLE_SCHEMA)


def micro_batch_trigger(spark: SparkSession, d: str) -> DataFrame:
    """The table writer over all available input in one run of micro-batches; the same
    writer with Trigger() runs every 10 seconds until stopped."""
    return topic_to_trade_table(spark, d, AVAILABLE_NOW)


def trade_table_schema_evolution(spark: SparkSession, d: str) -> DataFrame:
    """The table writer with an added nullable `exchange` column taken from each record."""
    run = storage.new_run_dir(spark, "trade_table_schema_evolution")
    run_to_end(*ingest_topic(stream_topic_table(spark, d), f"{run}/table", trigger=AVAILABLE_NOW,
                             on_bad="quarantine", quarantine_path=f"{run}/rejects", extra_fields=("exchange",)))
    return read_written(spark, f"{run}/table")


def frames_to_trade_table(spark: SparkSession, d: str) -> DataFrame:
    """Backfill a trade table straight from the captured frames."""
    run = storage.new_run_dir(spark, "frames_to_trade_table")
    subs = subscribed_symbols(read_table(spark, d, "instruments"))
    run_to_end(*backfill_frames(stream_frames(spark, d), subs, f"{run}/table",
                                quarantine_path=f"{run}/rejects"))
    return read_written(spark, f"{run}/table", TRADE_TABLE_SCHEMA)


def streaming_frames_to_table(spark: SparkSession, d: str) -> DataFrame:
    """Producer and table writer running together: frames -> topic folder -> trade table. Both
    are stopped once all frames have reached the table."""
    run = storage.new_run_dir(spark, "streaming_frames_to_table")
    subs = subscribed_symbols(read_table(spark, d, "instruments"))
    producer, writer = frames_to_table(stream_frames(spark, d), subs, run, Trigger("0 seconds"))
    try:
        for query in [*producer, *writer]:
            query.processAllAvailable()
    finally:
        for query in [*producer, *writer]:
            query.stop()
    return read_written(spark, f"{run}/table", TRADE_TABLE_SCHEMA)


def _typed_stream(spark: SparkSession, d: str) -> DataFrame:
    return typed_trades(stream_table(spark, d, "trade_records"))


def streaming_price_bars(spark: SparkSession, d: str, width="1 hour", lateness="10 minutes") -> DataFrame:
    """Hourly bars emitted as the watermark closes them; returns the bars written so far."""
    run = storage.new_run_dir(spark, "streaming_price_bars")
    bars = aggregates.streaming_price_bars(_typed_stream(spark, d), width, lateness)
    run_to_end(start_append(bars, f"{run}/bars", table_checkpoint(f"{run}/bars"), AVAILABLE_NOW))
    return read_written(spark, f"{run}/bars", bars.schema)


def _updates(spark: SparkSession, job: str, df: DataFrame, keys) -> DataFrame:
    run = storage.new_run_dir(spark, job)
    run_to_end(aggregates.start_updates(df, f"{run}/result", table_checkpoint(f"{run}/result"), AVAILABLE_NOW, keys))
    return aggregates.current_result(spark, f"{run}/result", keys, df.schema)


def streaming_symbol_summary(spark: SparkSession, d: str) -> DataFrame:
    return _updates(spark, "streaming_symbol_summary", aggregates.live_symbol_summary(_typed_stream(spark, d)), ["symbol"])


def streaming_sliding_vwap(spark: SparkSession, d: str, length="10 minutes", slide="1 minute") -> DataFrame:
    """Ten-minute VWAP sliding every minute: the stream keeps one-minute sums per symbol,
    and each window is the sum of its ten minutes."""
    buckets = _updates(spark, "streaming_sliding_vwap", aggregates.slide_buckets(_typed_stream(spark, d), slide), ["symbol", "bucket_start"])
    return aggregates.sliding_from_buckets(buckets, length, slide)


def streaming_ingest_lag_monitor(spark: SparkSession, d: str) -> DataFrame:
    return _updates(spark, "streaming_ingest_lag_monitor", aggregates.ingest_lag_by_minute(stream_topic_table(spark, d)), ["minute"])


def streaming_quarantine_counts(spark: SparkSession, d: str) -> DataFrame:
    return _updates(spark, "streaming_quarantine_counts", aggregates.reject_counts(stream_topic_table(spark, d)), ["reason"])


def streaming_topic_dedup(spark: SparkSession, d: str) -> DataFrame:
    run = storage.new_run_dir(spark, "streaming_topic_dedup")
    out = f"{run}/topic"
    run_to_end(start_append(aggregates.dedup_stream(stream_topic_table(spark, d)), out, table_checkpoint(out), AVAILABLE_NOW))
    return read_written(spark, out, ENVELOPE_SCHEMA)


def silent_symbol_alerts(spark: SparkSession, d: str, limit="1 hour") -> DataFrame:
    """Alerts for symbols not seen in the topic for longer than `limit`, raised as the topic goes on."""
    out = f"{storage.new_run_dir(spark, 'silent_symbol_alerts')}/alerts"
    alerts = watches.silent_symbols(stream_topic_table(spark, d), limit)
    run_to_end(start_append(alerts, out, table_checkpoint(out), AVAILABLE_NOW))
    return read_written(spark, out, alerts.schema)


def distinct_symbols_any_range(spark: SparkSession, d: str) -> DataFrame:
    """Store one sketch of the traded symbols per hour, then estimate from these alone how many
    distinct symbols traded over the day and the week up to each hour."""
    path = f"{storage.new_run_dir(spark, 'distinct_symbols_any_range')}/sketches"
    approx.hourly_symbol_sketches(typed_trades(read_table(spark, d, "trade_records"))).write.parquet(path)
    return approx.distinct_symbols_to_hour(spark.read.parquet(path))


def trade_table_setup(spark: SparkSession, d: str) -> DataFrame:
    """Create the trade schema and register the stored trade files as its table; preview."""
    root = storage.work_root(spark)
    return catalog.setup_trade_table(
        spark, TRADE_SCHEMA_NAME, f"{root}/{TRADE_SCHEMA_NAME}.db", TRADE_TABLE_NAME, table_path(d, "trade_records")
    )


def list_catalog(spark: SparkSession, d: str) -> DataFrame:
    trade_table_setup(spark, d)
    return catalog.list_catalog(spark, TRADE_SCHEMA_NAME)


def typed_trade_export(spark: SparkSession, d: str) -> DataFrame:
    """Typed trades written partitioned by UTC date and registered as `typed_trades_by_day`."""
    run = storage.new_run_dir(spark, "typed_trade_export")
    typed = typed_trades(read_table(spark, d, "trade_records"))
    return maintenance.export_typed_trades(spark, typed, "typed_trades_by_day", run)
