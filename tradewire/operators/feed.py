"""From captured feed frames to topic records: parse, flatten, rename, stringify, filter.

A frame is `{"data": [TRADE, ...], "type": "trade"}` with TRADE `{"s","p","t","v","c"}`.
Frames that are not JSON objects are rejected as a whole; inside a valid frame each trade
is checked on its own, so one bad trade never discards the others. Objects without a
`data` array (pings, errors) carry no trades and are not rejections.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewire.functions import with_computed_once
from tradewire.functions.pytext import python_conditions_text, python_number_text, python_str_text
from tradewire.functions.records import (
    INVALID_JSON,
    MISSING_KEY,
    NOT_OBJECT,
    STRICT_JSON,
    encode_key,
    encode_value,
    has_keys,
    is_json_value,
)
from tradewire.functions.typed import parse_decimal, parse_epoch_millis
from tradewire.schemas import FEED_KEYS, FEED_TRADE_SCHEMA, FRAME_SCHEMA, RECORD_FIELDS

# Frame kinds.
TRADE_FRAME = "trade"
CONTROL_FRAME = "control"
INVALID_FRAME = "invalid"


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add `_frame` (the parsed top level) and `frame_reason` (NULL for a JSON object).

    The parse reads the first JSON value of the text; a frame is valid only if nothing but
    white space follows it, which a count of the values in `[frame]` confirms without
    materialising them.
    """
    text = F.col("frame")
    parsed = F.from_json(text, FRAME_SCHEMA, STRICT_JSON)
    unread = F.col("_frame").isNull() | F.col("_frame._corrupt_record").isNotNull()
    # An object whose data is not an array does not fit the schema, but carries no trades.
    corrupt = unread & F.json_object_keys(text).isNull()
    single = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    return with_computed_once(frames, "_frame", parsed).withColumn(
        "frame_reason",
        F.when(~corrupt & single, F.lit(None).cast("string"))
        .when(~corrupt, F.lit(INVALID_JSON))
        .when(is_json_value(text), F.lit(NOT_OBJECT))
        .otherwise(F.lit(INVALID_JSON)),
    )


def frame_kind(parsed_frames: DataFrame) -> Column:
    return (
        F.when(F.col("frame_reason").isNotNull(), F.lit(INVALID_FRAME))
        .when(F.col("_frame.data").isNotNull(), F.lit(TRADE_FRAME))
        .otherwise(F.lit(CONTROL_FRAME))
    )


def flatten_frames(parsed_frames: DataFrame) -> DataFrame:
    """One row per element of a valid frame's data array, in array order (trade_index from 0).

    Adds `trade_reason` (missing_key for an element that is not an object or lacks a feed
    key) and `_trade`, the element's fields as text.
    """
    elems = parsed_frames.where(F.col("frame_reason").isNull()).select(
        "frame_id",
        "received_at",
        F.posexplode(F.col("_frame.data")).alias("trade_index", "trade_json"),
    )
    return (
        elems.withColumn("trade_index", F.col("trade_index").cast("int"))
        .withColumn("trade_reason", F.when(~has_keys(F.col("trade_json"), FEED_KEYS), F.lit(MISSING_KEY)))
        .withColumn("_trade", F.from_json(F.col("trade_json"), FEED_TRADE_SCHEMA, STRICT_JSON))
    )


def _conditions(trade: Column) -> Column:
    return F.from_json(trade["c"], "array<string>")


def rename_trades(flat: DataFrame) -> DataFrame:
    """Accepted trades as the five record strings, the way the producer writes them.

    Every value reads as Python's str() writes it: a JSON null as `None`, the condition
    array as a list literal.
    """
    t = F.col("_trade")
    return flat.where(F.col("trade_reason").isNull()).select(
        "frame_id",
        "trade_index",
        "received_at",
        python_str_text(t["s"]).alias("symbol"),
        python_number_text(t["p"]).alias("last_price"),
        python_number_text(t["t"]).alias("timestamp"),
        python_number_text(t["v"]).alias("volume"),
        python_conditions_text(F.col("trade_json"), t["c"]).alias("trade_conditions"),
    )


def typed_frame_trades(flat: DataFrame) -> DataFrame:
    """Accepted trades with typed values and the long column names."""
    t = F.col("_trade")
    return flat.where(F.col("trade_reason").isNull()).select(
        "frame_id",
        "trade_index",
        t["s"].alias("symbol"),
        parse_decimal(t["p"]).alias("price"),
        parse_epoch_millis(t["t"]).alias("event_time"),
        parse_decimal(t["v"]).alias("volume"),
        _conditions(t).alias("conditions"),
    )


# Largest reference side broadcast to every task; anything larger is joined by shuffle.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark a reference DataFrame for broadcast after checking its size.

    The size is the optimizer's estimate for the plan, which for a file scan is the size of
    the files read (an upper bound once filters apply), so the check runs no job. Beyond
    the limit the DataFrame is returned unmarked and joins by shuffle, with adaptive skew
    splitting.
    """
    try:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    except Exception:
        return df
    return F.broadcast(df) if size <= max_bytes else df


def keep_subscribed(df: DataFrame, subscribed, column: str = "symbol") -> DataFrame:
    """Keep rows whose symbol equals a subscribed symbol exactly.

    `subscribed` is a list of symbols or a one-column DataFrame of them; a DataFrame is
    applied as a semi join, broadcast once its size is checked.
    """
    if isinstance(subscribed, DataFrame):
        keys = broadcast_if_small(subscribed.select(F.col(subscribed.columns[0]).alias("_sub_symbol")).distinct())
        return df.join(keys, df[column] == keys["_sub_symbol"], "left_semi")
    return df.where(F.col(column).isin(list(subscribed)))


def subscribed_symbols(instruments: DataFrame) -> DataFrame:
    """The subscription list: instruments with subscribed true."""
    return instruments.where(F.col("subscribed")).select("symbol")


def fail_on_reject(df: DataFrame, reason: str, what: str) -> DataFrame:
    """Make the query fail at the first row with a non-NULL reject reason."""
    check = F.when(
        F.col(reason).isNotNull(),
        F.raise_error(F.concat(F.lit(f"rejected {what}: "), F.col(reason))),
    )
    return df.where(check.isNull())


def frame_records(frames: DataFrame, subscribed, on_bad: str = "quarantine") -> DataFrame:
    """Frames -> (frame_id, trade_index, received_at, five record strings) of subscribed trades.

    on_bad='fail' stops the query at the first rejected frame or trade; 'quarantine' skips
    them (see `frame_rejects` for the report of what was skipped).
    """
    parsed = parse_frames(frames)
    if on_bad == "fail":
        parsed = fail_on_reject(parsed, "frame_reason", "frame")
    flat = flatten_frames(parsed)
    if on_bad == "fail":
        flat = fail_on_reject(flat, "trade_reason", "trade")
    return keep_subscribed(rename_trades(flat), subscribed)


def frames_to_topic(frames: DataFrame, subscribed, on_bad: str = "quarantine") -> DataFrame:
    """One keyed record per subscribed trade: key is the JSON symbol, value the JSON object."""
    rec = frame_records(frames, subscribed, on_bad)
    cols = [F.col(c) for c in RECORD_FIELDS]
    return rec.select(
        "frame_id",
        "trade_index",
        encode_key(F.col("symbol")).alias("key"),
        encode_value(*cols).alias("value"),
    )


def frame_rejects(frames: DataFrame) -> DataFrame:
    """Rejected frames (trade_index NULL) and rejected trades inside valid frames, with reason."""
    parsed = parse_frames(frames)
    bad_frames = parsed.where(F.col("frame_reason").isNotNull()).select(
        "frame_id", F.lit(None).cast("int").alias("trade_index"), F.col("frame_reason").alias("reason")
    )
    bad_trades = (
        flatten_frames(parsed)
        .where(F.col("trade_reason").isNotNull())
        .select("frame_id", "trade_index", F.col("trade_reason").alias("reason"))
    )
    return bad_frames.unionByName(bad_trades)
