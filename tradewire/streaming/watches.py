"""Watches over live streams: trades that never reach the topic, and symbols that fall silent.

Both report from state that the watermark closes, so a report comes when its time is over, not with
the next record of its kind, and only once, also across restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.functions.records import encode_value
from tradewire.functions.time import duration_micros
from tradewire.operators.feed import frame_records
from tradewire.operators.records import checked_records
from tradewire.schemas import PRICE_TOPIC, RECORD_FIELDS


def undelivered_trades(
    frames: DataFrame, subscribed, records: DataFrame, limit="10 minutes", lateness="1 hour", topic: str = PRICE_TOPIC
) -> DataFrame:
    """Trades of the frame stream without an equal record in the topic stream from their capture
    through `limit` after it: frame_id, trade_index, symbol and received_at.

    An outer join of the two streams. A trade is kept until the watermark of both has passed its
    limit, then reported if nothing matched; a record is kept while trades it could answer may
    still come. Time moves on with subscribed trades on one side and records on the other, and
    either stream may be up to `lateness` out of order.
    """
    trades = frame_records(frames.withWatermark("received_at", lateness), subscribed, on_bad="quarantine").select(
        "frame_id", "trade_index", "symbol", "received_at", encode_value(*[F.col(c) for c in RECORD_FIELDS]).alias("value")
    )
    arrived = records.withWatermark("timestamp", lateness).where(F.col("topic") == topic).select(
        F.col("value").alias("delivered"), F.col("timestamp").alias("arrived_at")
    )
    in_time = F.expr(f"arrived_at >= received_at AND arrived_at <= received_at + INTERVAL '{duration_micros(limit) / 1e6:.6f}' SECOND")
    both = trades.join(arrived, (F.col("value") == F.col("delivered")) & in_time, "left_outer")
    return both.where("arrived_at IS NULL").select("frame_id", "trade_index", "symbol", "received_at")


def silent_symbols(records: DataFrame, limit="1 hour", lateness="0 seconds", topic: str = PRICE_TOPIC) -> DataFrame:
    """Symbols that weren't seen in the topic stream for longer than `limit`: symbol, last_seen and
    alert_at (`limit` later). Append time is the only clock.

    A symbol's records form a session that stays open while the next one comes within the limit.
    The session closes, and the alert is raised, as soon as any record of the topic, accepted or
    not, is appended after that.
    """
    wait = duration_micros(limit)
    checked = checked_records(records.where(F.col("topic") == topic).withWatermark("timestamp", lateness))
    # A session ends before its end time, and a record just at the limit still belongs to it.
    session = F.session_window("timestamp", f"{wait + 1} microseconds")
    sessions = checked.groupBy(session.alias("s"), F.when(F.col("reason").isNull(), F.col("_rec.symbol")).alias("symbol")).agg(F.count(F.lit(1)).alias("n"))
    end = F.unix_micros(F.col("s.end")) - 1
    # Rejected records drive the clock too. This filter names the session, since Spark would move
    # one on the symbol alone below the watermark, which then would not see them.
    named = F.when(F.col("s.end").isNotNull(), F.col("symbol")).isNotNull()
    return sessions.where(named).select("symbol", F.timestamp_micros(end - F.lit(wait)).alias("last_seen"), F.timestamp_micros(end).alias("alert_at"))
