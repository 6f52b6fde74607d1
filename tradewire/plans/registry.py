"""Job names for the command line: name -> function of (spark, data_dir)."""

from tradewire.plans import queries as q
from tradewire.plans import stream_jobs as s

JOBS = {
    name[: -len("_job")]: fn for name, fn in vars(q).items() if name.endswith("_job") and callable(fn)
}
JOBS.update(
    {
        "topic_to_trade_table": s.topic_to_trade_table,
        "micro_batch_trigger": s.micro_batch_trigger,
        "trade_table_schema_evolution": s.trade_table_schema_evolution,
        "frames_to_trade_table": s.frames_to_trade_table,
        "streaming_frames_to_table": s.streaming_frames_to_table,
        "streaming_price_bars": s.streaming_price_bars,
        "streaming_symbol_summary": s.streaming_symbol_summary,
        "streaming_sliding_vwap": s.streaming_sliding_vwap,
        "streaming_ingest_lag_monitor": s.streaming_ingest_lag_monitor,
        "streaming_quarantine_counts": s.streaming_quarantine_counts,
        "streaming_topic_dedup": s.streaming_topic_dedup,
        "silent_symbol_alerts": s.silent_symbol_alerts,
        "distinct_symbols_any_range": s.distinct_symbols_any_range,
        "trade_table_setup": s.trade_table_setup,
        "list_catalog": s.list_catalog,
        "typed_trade_export": s.typed_trade_export,
    }
)
