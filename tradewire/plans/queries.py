"""Batch jobs over a data folder holding the stored tables as `<name>.parquet`.

Each function takes (spark, data_dir) and returns a lazy DataFrame; nothing is collected.
Tables: trade_records (the stored trade table), instruments (reference data),
feed_frames (captured frames), price_topic (captured topic records), consumer_commits.
"""

from pyspark.sql import DataFrame, SparkSession

from tradewire.operators import approx, bars, quality, reference, series, summary, topic_history, topic_ops, trends
from tradewire.operators.feed import (
    flatten_frames,
    frame_rejects,
    frames_to_topic,
    parse_frames,
    subscribed_symbols,
    typed_frame_trades,
)
from tradewire.operators.records import appended_trades, topic_rejects
from tradewire.operators.typed import typed_trades
from tradewire.sources.tables import read_table
from tradewire.sources.topic import distinct_records


def _raw(spark, d):
    return read_table(spark, d, "trade_records")


def _typed(spark, d):
    return typed_trades(read_table(spark, d, "trade_records"))


def _instruments(spark, d):
    return read_table(spark, d, "instruments")


def _topic(spark, d):
    return read_table(spark, d, "price_topic")


def _frames(spark, d):
    return read_table(spark, d, "feed_frames")


def _commits(spark, d):
    return read_table(spark, d, "consumer_commits")


# Stored-table views -------------------------------------------------------------------

def typed_trades_job(spark: SparkSession, d: str) -> DataFrame:
    return _typed(spark, d)


def symbol_summary_job(spark, d):
    """Per symbol: latest price and time, low, high, volume and trade count."""
    return summary.symbol_summary(_typed(spark, d))


def price_bars_job(spark, d):
    """Hourly OHLC bars with volume and trade count per symbol."""
    return bars.price_bars(_typed(spark, d), "1 hour")


def vwap_bars_job(spark, d):
    """Five-minute volume-weighted average price per symbol."""
    return bars.vwap_bars(_typed(spark, d), "5 minutes")


def daily_symbol_stats_job(spark, d):
    """Per symbol and UTC day: open, high, low, close, volume, turnover, VWAP, trades, first and last time."""
    return bars.daily_symbol_stats(_typed(spark, d))


def basket_index_job(spark, d):
    """Hourly index of all subscribed symbols together, each weighing the same."""
    return bars.basket_index(bars.price_bars(_typed(spark, d), "1 hour"), subscribed_symbols(_instruments(spark, d)))


def late_bar_corrections_job(spark, d):
    """Hourly bars that late trades changed after publication: values as published and as corrected."""
    return bars.late_bar_corrections(typed_trades(appended_trades(_topic(spark, d))), "1 hour", "1 minute")


def symbol_liquidity_profile_job(spark, d):
    """Per symbol, UTC day and exact price: trades and volume."""
    return summary.symbol_liquidity_profile(_typed(spark, d))


def bar_returns_job(spark, d):
    """Simple and log return from each hourly close to the previous non-empty bar's close."""
    return bars.bar_returns(bars.price_bars(_typed(spark, d), "1 hour"))


def daily_realized_volatility_job(spark, d):
    """Per symbol and day, the root of summed squared log returns of five-minute closes."""
    return bars.daily_realized_volatility(bars.price_bars(_typed(spark, d), "5 minutes"))


def filled_hourly_close_job(spark, d):
    """An hourly close for every hour of a symbol's active span, carried forward over empty hours."""
    return bars.filled_hourly_close(bars.price_bars(_typed(spark, d), "1 hour"))


def daily_close_change_job(spark, d):
    """Each day's close and its change from the symbol's previous trading day."""
    return bars.daily_close_change(bars.daily_symbol_stats(_typed(spark, d)))


def top_movers_daily_job(spark, d):
    """Per day, the ten symbols with the largest absolute open-to-close move."""
    return bars.top_movers_daily(bars.daily_symbol_stats(_typed(spark, d)), 10)


def top_symbols_by_turnover_job(spark, d):
    """The twenty symbols with the largest traded value."""
    return summary.top_symbols_by_turnover(_typed(spark, d), 20)


def symbol_daily_rank_job(spark, d):
    """Per day, each symbol's dense rank by trade count."""
    return summary.symbol_daily_rank(_typed(spark, d))


def condition_code_stats_job(spark, d):
    """Trades and volume per symbol and trade condition code."""
    return summary.condition_code_stats(_typed(spark, d))


def trade_size_histogram_job(spark, d):
    """Trades and volume per symbol and order of magnitude of volume."""
    return summary.trade_size_histogram(_typed(spark, d))


def intraday_volume_profile_job(spark, d):
    """Share of each symbol's volume traded in each half hour of the UTC day."""
    return summary.intraday_volume_profile(_typed(spark, d))


def recent_trades_per_symbol_job(spark, d):
    """The five latest trades of every symbol."""
    return summary.recent_trades_per_symbol(_typed(spark, d), 5)


def heavy_hitter_symbols_job(spark, d):
    """Symbols holding at least one percent of all stored rows, with their counts."""
    return summary.heavy_hitter_symbols(_raw(spark, d), 0.01)


def rolling_vwap_job(spark, d):
    """Trailing thirty-minute VWAP at each distinct trade time of a symbol."""
    return series.rolling_vwap(_typed(spark, d), "30 minutes")


def cumulative_daily_volume_job(spark, d):
    """Running volume and trade count through each UTC day, per symbol."""
    return series.cumulative_daily_volume(_typed(spark, d))


def trading_sessions_job(spark, d):
    """Activity sessions of each symbol separated by five quiet minutes."""
    return series.trading_sessions(_typed(spark, d), "5 minutes")


def feed_gap_report_job(spark, d):
    """Silences longer than an hour in a symbol's trade times."""
    return series.feed_gap_report(_typed(spark, d), "1 hour")


def duplicate_trade_report_job(spark, d):
    """Stored rows occurring more than once, with their copy count."""
    return quality.duplicate_trade_rows(_raw(spark, d))


def daily_price_percentiles_job(spark, d):
    """Exact nearest-rank 5th, 50th and 95th price percentiles per symbol and day."""
    return quality.daily_price_percentiles(_typed(spark, d))


def bad_tick_report_job(spark, d):
    """Trades priced zero or more than five times away from the day's median price."""
    return quality.bad_tick_report(_typed(spark, d), 5)


def unknown_symbol_report_job(spark, d):
    """Traded symbols missing from the instrument list, with activity."""
    return quality.unknown_symbol_report(_typed(spark, d), _instruments(spark, d))


def silent_subscriptions_job(spark, d):
    """Subscribed instruments that never traded."""
    return quality.silent_subscriptions(_instruments(spark, d), _raw(spark, d))


def symbol_filter_job(spark, d):
    """Stored rows of subscribed symbols only."""
    return reference.symbol_filter(_raw(spark, d), subscribed_symbols(_instruments(spark, d)))


def hourly_activity_profile_job(spark, d):
    """Trades, volume and symbols per asset class and UTC hour of day."""
    return reference.hourly_activity_profile(_typed(spark, d), _instruments(spark, d))


def exchange_daily_turnover_job(spark, d):
    """Traded value per exchange, currency and day."""
    return reference.exchange_daily_turnover(_typed(spark, d), _instruments(spark, d))


def asset_class_rollup_job(spark, d):
    """Trades and volume per asset class and symbol with subtotals and a total."""
    return reference.asset_class_rollup(_typed(spark, d), _instruments(spark, d))


def unsubscribed_trade_share_job(spark, d):
    """Per day, the share of stored trades whose symbol is not subscribed."""
    return reference.unsubscribed_trade_share(_typed(spark, d), _instruments(spark, d))


def return_correlation_job(spark, d):
    """Pairwise correlation of hourly log returns between subscribed symbols."""
    return reference.return_correlation(_typed(spark, d), _instruments(spark, d))


def symbol_comovement_tree_job(spark, d):
    """The pairs of subscribed symbols that link those moving together into a tree."""
    return reference.symbol_comovement_tree(return_correlation_job(spark, d))


def decayed_average_price_job(spark, d):
    """Average price at each distinct trade time of a symbol, older trades fading by half every ten minutes."""
    return trends.decayed_average_price(_typed(spark, d), "10 minutes")


def reverting_price_spikes_job(spark, d):
    """Price jumps of ten percent or more that are undone within three trades."""
    return trends.reverting_price_spikes(_typed(spark, d))


def price_line_points_job(spark, d):
    """Each symbol's price line reduced to at most 500 points that keep its shape."""
    return trends.price_line_points(_typed(spark, d), 500)


def approx_distinct_symbols_hourly_job(spark, d):
    """Estimated distinct symbols traded per UTC hour."""
    return approx.approx_distinct_symbols_hourly(_typed(spark, d))


def approx_volume_quantiles_job(spark, d):
    """Estimated median, 90th and 99th volume percentiles per symbol."""
    return approx.approx_volume_quantiles(_typed(spark, d))


def approx_median_price_bars_job(spark, d):
    """Estimated median price per symbol and hour."""
    return approx.approx_median_price_bars(_typed(spark, d))


# Feed and topic ---------------------------------------------------------------------

def frames_to_topic_job(spark, d):
    """Keyed topic records for the subscribed trades of captured frames."""
    return frames_to_topic(_frames(spark, d), subscribed_symbols(_instruments(spark, d)), on_bad="quarantine")


def frame_trades_job(spark, d):
    """One typed row per accepted trade of the captured frames."""
    return typed_frame_trades(flatten_frames(parse_frames(_frames(spark, d))))


def frame_quarantine_report_job(spark, d):
    """Rejected frames and trades, with the reason."""
    return frame_rejects(_frames(spark, d))


def topic_quarantine_report_job(spark, d):
    """Price records the table writer rejects, with the reason."""
    return topic_rejects(_topic(spark, d))


def topic_redelivery_dedup_job(spark, d):
    """One copy of each captured topic record."""
    return distinct_records(_topic(spark, d))


def topic_console_tail_job(spark, d):
    """Formatted lines of records at or after the console group's committed position."""
    return topic_ops.topic_console_tail(_topic(spark, d), _commits(spark, d))


def key_partition_conflicts_job(spark, d):
    """Record keys found on more than one topic partition."""
    return topic_ops.key_partition_conflicts(_topic(spark, d))


def consumer_lag_job(spark, d):
    """Per consumer group and partition, the distance from the committed position to the topic end."""
    return topic_ops.consumer_lag(_commits(spark, d), _topic(spark, d))


def commit_rewind_report_job(spark, d):
    """Commits that moved a group's position backwards."""
    return topic_ops.commit_rewind_report(_commits(spark, d))


def offset_gap_report_job(spark, d):
    """Missing offset ranges per topic partition."""
    return topic_ops.offset_gap_report(_topic(spark, d))


def topic_late_records_job(spark, d):
    """Records whose trade time lies over a minute behind earlier records of their partition."""
    return topic_ops.topic_late_records(_topic(spark, d), "1 minute")


def ingestion_lag_stats_job(spark, d):
    """Trade-to-append delay per partition and hour of append time."""
    return topic_ops.ingestion_lag_stats(_topic(spark, d))


def partition_skew_report_job(spark, d):
    """Records and bytes per topic partition and key."""
    return topic_ops.partition_skew_report(_topic(spark, d))


def producer_status_latest_job(spark, d):
    """Latest reported state of each producer."""
    return topic_ops.producer_status_latest(_topic(spark, d))


def producer_state_at_trade_job(spark, d):
    """For each topic record, the producers last reported as not alive when it was appended."""
    return topic_history.producer_state_at_trade(_topic(spark, d))


def records_read_again_job(spark, d):
    """Topic records that a consumer group read again after moving back, and how often."""
    return topic_history.records_read_again(_commits(spark, d), _topic(spark, d))


def topic_table_reconciliation_job(spark, d):
    """Per symbol, records the topic carries against rows the table holds."""
    return topic_ops.topic_table_reconciliation(_topic(spark, d), _raw(spark, d))


def symbol_set_differences_job(spark, d):
    """Which symbols appear in frames, topic and table."""
    return topic_ops.symbol_set_differences(_frames(spark, d), _topic(spark, d), _raw(spark, d))


def symbol_trade_counts_by_source_job(spark, d):
    """Per symbol and day, trade counts in frames, topic and table."""
    return topic_ops.symbol_trade_counts_by_source(_frames(spark, d), _topic(spark, d), _typed(spark, d))


def frame_capture_stats_job(spark, d):
    """Per capture hour: frames by kind, trades, largest frame and capture delay."""
    return topic_ops.frame_capture_stats(_frames(spark, d))


def resent_frame_report_job(spark, d):
    """Frame texts captured more than once."""
    return topic_ops.resent_frame_report(_frames(spark, d))
