"""Ordered per-symbol series over trade time: running totals, trailing windows, sessions
and silences.

A window partitioned by symbol alone would send all trades of a hot symbol to one task.
These operators cut each symbol's time line into fixed chunks instead:

* rows first collapse to one row per (symbol, distinct time), combining map-side;
* per-chunk summaries (a handful of numbers per chunk) carry what crosses a chunk border,
  and windows over those summaries run on at most (time span / chunk width) rows per symbol;
* row-level windows are partitioned by (symbol, chunk), so one chunk of one symbol is the
  largest unit of work, whatever the symbol's share of the data.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewire.functions.time import MICROS_PER_DAY, MICROS_PER_MILLI, duration_micros
from tradewire.operators.typed import notional, present, priced_with_volume, timed
from tradewire.schemas import SUM_TYPE


def cumulative_daily_volume(typed: DataFrame, chunk="1 hour") -> DataFrame:
    """Per symbol and distinct trade time: the running volume and trade count of its UTC day.

    Trades are combined by time before any shuffle, then partitioned by (symbol, day, chunk); the
    per-chunk totals, the row window and the join back all reuse that partitioning, and only
    the small table of chunk offsets is shuffled again. `chunk` must divide a day so that no
    chunk crosses midnight.
    """
    c = duration_micros(chunk)
    if MICROS_PER_DAY % c:
        raise ValueError("chunk must divide a day")
    keys = ["symbol", "_day", "_chunk"]
    us = F.unix_micros("event_time")
    pre = (
        present(typed, "event_time", "volume")
        .withColumn("_day", F.floor(us / F.lit(MICROS_PER_DAY)))
        .withColumn("_chunk", F.floor(us / F.lit(c)))
        .groupBy(*keys, "event_time")
        .agg(F.sum("volume").alias("v"), F.count(F.lit(1)).alias("n"))
        .repartition(*keys)
    )
    before = Window.partitionBy("symbol", "_day").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        pre.groupBy(*keys)
        .agg(F.sum("v").alias("cv"), F.sum("n").alias("cn"))
        .select(
            *keys,
            F.coalesce(F.sum("cv").over(before), F.lit(0)).alias("off_v"),
            F.coalesce(F.sum("cn").over(before), F.lit(0)).alias("off_n"),
        )
    )
    upto = Window.partitionBy(*keys).orderBy("event_time").rowsBetween(Window.unboundedPreceding, 0)
    return pre.join(offsets, keys).select(
        "symbol",
        "event_time",
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
        (F.col("off_v") + F.sum("v").over(upto)).cast(SUM_TYPE).alias("cum_volume"),
        (F.col("off_n") + F.sum("n").over(upto)).cast("long").alias("cum_trades"),
    )


def rolling_vwap(typed: DataFrame, span="30 minutes") -> DataFrame:
    """Per symbol and distinct trade time t: VWAP, volume and trades over (t - span, t].

    Chunks are one span wide, so the window of a time in chunk k lies in chunks k-1 and k. It
    starts with all of chunk k-1; each time of chunk k is added when it comes, and each time of
    chunk k-1 is taken away one span later. Running sums of these steps take one pass however
    many times a window holds. Decimals make the subtraction exact: a traded value enters in two
    parts, whole and fraction, since together its digits would leave no room for a sum.
    """
    s = duration_micros(span)
    # The double of a traded value is below 10^24; its whole part and the rest are exact.
    units = F.floor(notional().cast("decimal(38,12)"), F.lit(0)).cast("decimal(25,0)")
    rest = (notional() - units.cast("double")).cast("decimal(18,16)")
    pre = (
        priced_with_volume(typed)
        .groupBy("symbol", "event_time")
        .agg(F.sum(units).alias("pv"), F.sum(rest).alias("pf"), F.sum("volume").alias("v"), F.count(F.lit(1)).alias("n"))
        .withColumn("_us", F.unix_micros("event_time"))
        .withColumn("_chunk", F.floor(F.col("_us") / F.lit(s)))
    )
    placed = pre.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "*", (F.col("_chunk") + F.col("_later")).alias("_target"), (F.col("_us") + F.col("_later") * F.lit(s)).alias("_at")
    )
    whole = Window.partitionBy("symbol", "_target")
    upto = whole.orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    earlier = F.col("_later") == 1

    def within(value: str):
        before = F.sum(F.when(earlier, F.col(value)).otherwise(0)).over(whole)
        return before + F.sum(F.when(earlier, -F.col(value)).otherwise(F.col(value))).over(upto)

    out = placed.select(
        "symbol", "event_time", "_later", within("pv").alias("_pv"), within("pf").alias("_pf"), within("v").alias("_v"), within("n").alias("trades")
    ).where(~earlier)
    return out.select(
        "symbol",
        "event_time",
        F.when(F.col("_v") != 0, (F.col("_pv").cast("double") + F.col("_pf").cast("double")) / F.col("_v").cast("double")).alias("vwap"),
        F.col("_v").cast(SUM_TYPE).alias("volume"),
        F.col("trades").cast("long"),
    )


def _chunk_spans(df: DataFrame, width_us: int, extra_aggs=()) -> DataFrame:
    """Per symbol and chunk of `width_us`: first and last trade time in microseconds."""
    us = F.unix_micros("event_time")
    return (
        df.withColumn("_chunk", F.floor(us / F.lit(width_us)))
        .groupBy("symbol", "_chunk")
        .agg(F.min(us).alias("lo"), F.max(us).alias("hi"), *extra_aggs)
    )


def trading_sessions(typed: DataFrame, gap="5 minutes") -> DataFrame:
    """Sessions of each symbol's trades separated by quiet spells of at least `gap`.

    With chunks one gap wide, consecutive trades inside a chunk are always less than a gap
    apart, so sessions split only between a chunk's first trade and the previous non-empty
    chunk's last trade. Everything runs on per-chunk summaries.
    """
    g = duration_micros(gap)
    spans = _chunk_spans(
        timed(typed), g, (F.count(F.lit(1)).alias("n"), F.sum("volume").alias("vol"))
    )
    w = Window.partitionBy("symbol").orderBy("_chunk")
    flagged = spans.withColumn("_prev_hi", F.lag("hi").over(w)).withColumn(
        "_new", F.when(F.col("_prev_hi").isNull() | (F.col("lo") - F.col("_prev_hi") >= g), 1).otherwise(0)
    )
    sid = flagged.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sid.groupBy("symbol", "_sid").agg(
        F.timestamp_micros(F.min("lo")).alias("session_start"),
        F.timestamp_micros(F.max("hi") + F.lit(g)).alias("session_end"),
        F.sum("n").alias("trades"),
        F.sum("vol").cast(SUM_TYPE).alias("volume"),
    ).drop("_sid")


def feed_gap_report(typed: DataFrame, threshold="1 hour") -> DataFrame:
    """Consecutive distinct trade times of a symbol more than `threshold` apart.

    With chunks one threshold wide, only the step from one non-empty chunk to the next can
    exceed it.
    """
    th = duration_micros(threshold)
    spans = _chunk_spans(timed(typed), th)
    w = Window.partitionBy("symbol").orderBy("_chunk")
    steps = spans.withColumn("_prev_hi", F.lag("hi").over(w)).where(F.col("lo") - F.col("_prev_hi") > th)
    return steps.select(
        "symbol",
        F.timestamp_micros("_prev_hi").alias("gap_start"),
        F.timestamp_micros("lo").alias("gap_end"),
        ((F.col("lo") - F.col("_prev_hi")) / F.lit(MICROS_PER_MILLI)).cast("long").alias("gap_ms"),
    )
