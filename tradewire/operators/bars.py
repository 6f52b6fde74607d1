"""Time-bucketed views of the typed trades: OHLC bars, VWAP bars, daily statistics, and
the bar-to-bar measures built on them (returns, volatility, gap filling, daily change).

Buckets are [start, start + width) aligned to the Unix epoch in UTC; empty buckets give no
row. Trades are ordered by (event_time, price), so in a same-millisecond tie the open is
the lower price and the close the higher. Every aggregate here combines map-side before
the shuffle, so a hot symbol costs one partial row per task, not one task of all its rows.
Windows in this module run over bars, whose number per symbol is bounded by the time span
divided by the width, never by the number of trades.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewire.functions.time import MICROS_PER_DAY, bucket_start, duration_micros, utc_day
from tradewire.operators.typed import notional, priced, priced_with_volume
from tradewire.schemas import PRICE_TYPE, SUM_TYPE



# Trades are ordered by (event_time, price). Both parts are packed into one DECIMAL(38,0):
# microseconds since the start of the trade's bucket, then the price in units of 1e-8
# shifted to be non-negative (21 digits). min_by / max_by over that key keep the whole
# aggregation in a hash aggregate (a struct ordering key would force a sort of every row),
# and a key relative to the bucket start cannot overflow for any bucket up to 300 years.
_PRICE_DIGITS = Decimal(10) ** 21
_PRICE_SHIFT = Decimal(10) ** 20
_PRICE_UNIT = Decimal(10) ** 8


def time_price_key(offset_us, price):
    """Sort key of (offset_us, price) as DECIMAL(38,0); offset_us must be below 1e16."""
    scaled = (price * F.lit(_PRICE_UNIT)).cast("decimal(38,0)") + F.lit(_PRICE_SHIFT)
    return (offset_us.cast("decimal(38,0)") * F.lit(_PRICE_DIGITS) + scaled).cast("decimal(38,0)")


def _first_last(width_us: int):
    key = time_price_key(F.pmod(F.unix_micros("event_time"), F.lit(width_us)), F.col("price"))
    return F.min_by("price", key), F.max_by("price", key)


def _volume_sum():
    """Sum of non-NULL volumes, NULL when there are none."""
    return F.sum("volume").cast(SUM_TYPE)


def ohlc_aggregates(width_us: int):
    open_, close = _first_last(width_us)
    return [
        open_.alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        close.alias("close"),
        _volume_sum().alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    ]


def price_bars(typed: DataFrame, width="1 hour") -> DataFrame:
    """symbol, bar_start, bar_end, open, high, low, close, volume, trades.

    Buckets come from Spark's tumbling `window`, which is epoch-aligned in UTC and lets a
    stream with a watermark on event_time close and emit each bar once.
    """
    w = duration_micros(width)
    bars = (
        priced(typed)
        .groupBy("symbol", F.window("event_time", f"{w} microseconds").alias("_w"))
        .agg(*ohlc_aggregates(w))
    )
    return bars.select(
        "symbol",
        F.col("_w.start").alias("bar_start"),
        F.col("_w.end").alias("bar_end"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "trades",
    )


def vwap_bars(typed: DataFrame, width="5 minutes") -> DataFrame:
    """symbol, bar_start, vwap, volume, turnover, trades for buckets with volume above zero."""
    w = duration_micros(width)
    return (
        priced_with_volume(typed)
        .withColumn("bar_start", bucket_start(F.col("event_time"), w))
        .groupBy("symbol", "bar_start")
        .agg(
            F.sum("volume").cast(SUM_TYPE).alias("volume"),
            F.sum(notional()).alias("turnover"),
            F.count(F.lit(1)).alias("trades"),
        )
        .where(F.col("volume") > 0)
        .select(
            "symbol",
            "bar_start",
            (F.col("turnover") / F.col("volume").cast("double")).alias("vwap"),
            "volume",
            "turnover",
            "trades",
        )
    )


def daily_symbol_stats(typed: DataFrame) -> DataFrame:
    """Per symbol and UTC day: open, high, low, close, volume, turnover, vwap, trades,
    first_time, last_time."""
    open_, close = _first_last(MICROS_PER_DAY)
    t = priced(typed)
    daily = (
        t.withColumn("day", utc_day(F.col("event_time")))
        .groupBy("symbol", "day")
        .agg(
            open_.alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            close.alias("close"),
            _volume_sum().alias("volume"),
            F.sum(F.when(F.col("volume").isNotNull(), notional())).alias("turnover"),
            F.count(F.lit(1)).alias("trades"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    vwap = F.when(F.col("volume") != 0, F.col("turnover") / F.col("volume").cast("double"))
    return daily.select(
        "symbol", "day", "open", "high", "low", "close", "volume", "turnover",
        vwap.alias("vwap"), "trades", "first_time", "last_time",
    )


def _ratio_returns(close, prev_close):
    ok = (close != 0) & (prev_close != 0)
    ratio = close.cast("double") / prev_close.cast("double")
    return F.when(ok, ratio - F.lit(1.0)), F.when(ok, F.ln(ratio))


def bar_returns(bars: DataFrame) -> DataFrame:
    """Return from each bar's close to the previous non-empty bar's close, per symbol."""
    w = Window.partitionBy("symbol").orderBy("bar_start")
    prev = bars.select(
        "symbol",
        "bar_start",
        "close",
        F.lag("bar_start").over(w).alias("prev_bar_start"),
        F.lag("close").over(w).alias("prev_close"),
    ).where(F.col("prev_bar_start").isNotNull())
    simple, log = _ratio_returns(F.col("close"), F.col("prev_close"))
    return prev.select(
        "symbol", "bar_start", "prev_bar_start", "close", "prev_close",
        simple.alias("simple_return"), log.alias("log_return"),
    )


def daily_realized_volatility(bars: DataFrame) -> DataFrame:
    """sqrt of the sum of squared log returns between consecutive non-empty bars of a UTC day."""
    b = bars.withColumn("day", utc_day(F.col("bar_start")))
    w = Window.partitionBy("symbol", "day").orderBy("bar_start")
    r = b.select("symbol", "day", "close", F.lag("close").over(w).alias("prev_close"))
    r = r.where(F.col("prev_close").isNotNull() & (F.col("close") != 0) & (F.col("prev_close") != 0))
    r = r.withColumn("lr", F.ln(F.col("close").cast("double") / F.col("prev_close").cast("double")))
    return r.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("returns"),
        F.sqrt(F.sum(F.col("lr") * F.col("lr"))).alias("realized_vol"),
    )


def filled_hourly_close(bars: DataFrame, width="1 hour") -> DataFrame:
    """Every bucket from a symbol's first bar to its last, carrying the last close forward.

    Each bar produces its own bucket and the empty ones up to the next bar, in blocks, so a
    long silence never becomes one long array.
    """
    w, block = duration_micros(width), 1024
    start = F.unix_micros("bar_start")
    following = F.lead(start).over(Window.partitionBy("symbol").orderBy("bar_start"))
    runs = bars.select("symbol", "close", start.alias("_start"), F.coalesce((following - start) / w, F.lit(1)).cast("long").alias("_n"))
    blocks = runs.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(block).cast("long"))))
    steps = blocks.withColumn("_i", F.explode(F.sequence("_from", F.least(F.col("_from") + block, F.col("_n")) - 1)))
    return steps.select(
        "symbol", F.timestamp_micros(F.col("_start") + F.col("_i") * w).alias("bar_start"), "close", (F.col("_i") > 0).alias("filled")
    )


def basket_index(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Index of all `members` (symbol) together, per hour with a bar of at least one of them.

    A member joins with its first bar whose close is above zero; its level is its latest close
    divided by that first one. index_value is 100 times the plain mean of the levels, members
    how many have joined, traded how many have a bar in the hour.

    A bar changes the sum of levels by the difference from the symbol's bar before, so the
    index is a running sum over hours and no symbol is filled forward.
    """
    own = Window.partitionBy("symbol").orderBy("bar_start")
    b = bars.where(F.col("close") > 0).join(members.select("symbol").distinct(), "symbol", "left_semi")
    level = F.col("close").cast("double") / F.first("close").over(own).cast("double")
    levels = b.select("symbol", "bar_start", level.alias("level"), F.row_number().over(own).alias("_row"))
    changes = levels.select("bar_start", "_row", (F.col("level") - F.coalesce(F.lag("level").over(own), F.lit(0.0))).alias("change"))
    hours = changes.groupBy("bar_start").agg(
        F.sum("change").alias("change"), F.count(F.when(F.col("_row") == 1, 1)).alias("joined"), F.count(F.lit(1)).alias("traded")
    )
    # One row per hour, whatever the number of symbols and trades.
    upto = Window.orderBy("bar_start").rowsBetween(Window.unboundedPreceding, 0)
    members_now = F.sum("joined").over(upto)
    return hours.select(
        "bar_start", (F.sum("change").over(upto) / members_now * 100).alias("index_value"), members_now.alias("members"), "traded"
    )


def late_bar_corrections(typed: DataFrame, width="1 hour", lateness="1 minute") -> DataFrame:
    """Bars that were published before all their trades had arrived, as published and as corrected.

    `typed` are typed trades with `appended_at`, when the topic got each. A bar is published
    `lateness` after its end; trades appended later than that are late.
    """
    w = duration_micros(width)
    t = priced(typed).where(F.col("symbol").isNotNull()).withColumn("bar_start", bucket_start(F.col("event_time"), w))
    published_at = F.unix_micros("bar_start") + w + duration_micros(lateness)
    late = F.coalesce(F.unix_micros("appended_at") > published_at, F.lit(False))
    key = time_price_key(F.pmod(F.unix_micros("event_time"), F.lit(w)), F.col("price"))
    return (
        t.withColumn("_late", late).groupBy("symbol", "bar_start").agg(
            F.count(F.when(F.col("_late"), 1)).alias("late_trades"),
            F.max_by("price", F.when(~F.col("_late"), key)).alias("published_close"),
            F.max_by("price", key).alias("close"),
            F.sum(F.when(~F.col("_late"), F.col("volume"))).cast(SUM_TYPE).alias("published_volume"),
            _volume_sum().alias("volume"),
        )
        .where(F.col("late_trades") > 0)
    )


def daily_close_change(daily: DataFrame) -> DataFrame:
    """Close and its change from the previous trading day's close, per symbol."""
    w = Window.partitionBy("symbol").orderBy("day")
    d = daily.select(
        "symbol", "day", "close",
        F.lag("day").over(w).alias("prev_day"),
        F.lag("close").over(w).alias("prev_close"),
    )
    change = (F.col("close") - F.col("prev_close")).cast("decimal(21,8)")
    pct = F.when(F.col("prev_close") != 0, change.cast("double") / F.col("prev_close").cast("double") * 100.0)
    return d.select("symbol", "day", "close", "prev_day", "prev_close", change.alias("change"), pct.alias("change_pct"))


def top_movers_daily(daily: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k symbols with the largest absolute open-to-close move."""
    d = daily.where(F.col("open") != 0).select(
        "day", "symbol", "open", "close",
        ((F.col("close") - F.col("open")).cast("double") / F.col("open").cast("double") * 100.0).alias("change_pct"),
    )
    w = Window.partitionBy("day").orderBy(F.abs(F.col("change_pct")).desc(), F.col("symbol").asc())
    return (
        d.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int"), "symbol", "open", "close", "change_pct")
    )
