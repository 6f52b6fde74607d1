"""Per-symbol tiles and rankings over the typed trades.

All of these aggregate with map-side combine first; rankings run over the aggregated rows
(symbols x days), and the per-symbol top-k uses a group limit that Spark applies before the
shuffle as well as after it, so a hot symbol ships at most k rows per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewire.functions.time import MICROS_PER_HOUR, utc_day, utc_minute_of_day
from tradewire.operators.typed import notional, present, priced, priced_with_volume
from tradewire.schemas import SUM_TYPE


def symbol_summary(typed: DataFrame) -> DataFrame:
    """symbol, trades, volume, low, high, latest_price, latest_time (ties: higher price).

    Rolled up from per-day statistics: the day aggregate combines map-side, and the latest
    trade of a symbol is the close of its latest day.
    """
    from tradewire.operators.bars import daily_symbol_stats

    daily = daily_symbol_stats(typed)
    return daily.groupBy("symbol").agg(
        F.sum("trades").alias("trades"),
        F.sum("volume").cast(SUM_TYPE).alias("volume"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.max_by("close", "day").alias("latest_price"),
        F.max("last_time").alias("latest_time"),
    )


def live_symbol_summary(typed: DataFrame) -> DataFrame:
    """The summary as a single aggregation, as a streaming query needs (a stream cannot
    chain two aggregations in update mode)."""
    latest = F.max(F.struct("event_time", "price"))
    return (
        priced(typed)
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("volume").cast(SUM_TYPE).alias("volume"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            latest.alias("_latest"),
        )
        .select(
            "symbol", "trades", "volume", "low", "high",
            F.col("_latest.price").alias("latest_price"),
            F.col("_latest.event_time").alias("latest_time"),
        )
    )


def top_symbols_by_turnover(typed: DataFrame, k: int = 20) -> DataFrame:
    agg = priced_with_volume(typed).groupBy("symbol").agg(
        F.sum(notional()).alias("turnover"), F.count(F.lit(1)).alias("trades")
    )
    return _rank_top(agg, k, [F.col("turnover").desc(), F.col("symbol").asc()]).select(
        "rank", "symbol", "turnover", "trades"
    )


def _rank_top(df: DataFrame, k: int, order) -> DataFrame:
    """Global top k with ranks 1..k: each task keeps its own k best before one merge of
    k rows per task, then the k survivors are numbered."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def symbol_daily_rank(typed: DataFrame) -> DataFrame:
    counts = (
        priced(typed)
        .withColumn("day", utc_day(F.col("event_time")))
        .groupBy("day", "symbol")
        .agg(F.count(F.lit(1)).alias("trades"))
    )
    w = Window.partitionBy("day").orderBy(F.col("trades").desc())
    return counts.select("day", "symbol", "trades", F.dense_rank().over(w).cast("int").alias("rank"))


def condition_code_stats(typed: DataFrame) -> DataFrame:
    """Trades and volume per symbol and condition code; a trade counts once per distinct
    code, and trades without codes count under code NULL."""
    t = priced(typed).select(
        "symbol",
        "volume",
        F.when(F.size("conditions") > 0, F.array_distinct("conditions")).alias("codes"),
    )
    exploded = t.select("symbol", "volume", F.explode_outer("codes").alias("code"))
    return exploded.groupBy("symbol", "code").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("volume").cast(SUM_TYPE).alias("volume")
    )


def trade_size_histogram(typed: DataFrame) -> DataFrame:
    """Counts per symbol and order of magnitude of volume: floor(log10(volume))."""
    t = present(typed, "event_time", positive=("volume",))
    # log10 in double can land just below a power of ten; correct with an exact comparison.
    est = F.floor(F.log10(F.col("volume").cast("double"))).cast("int")
    power = F.pow(F.lit(10.0), est.cast("double"))
    bucket = (
        F.when(F.col("volume").cast("double") < power, est - 1)
        .when(F.col("volume").cast("double") >= power * 10.0, est + 1)
        .otherwise(est)
    )
    return t.withColumn("bucket", bucket).groupBy("symbol", "bucket").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("volume").cast(SUM_TYPE).alias("volume")
    )


def intraday_volume_profile(typed: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Share of each symbol's volume traded in each slot of the UTC day."""
    t = present(typed, "event_time", "volume")
    slots = (
        t.withColumn("slot", (utc_minute_of_day(F.col("event_time")) / slot_minutes).cast("int"))
        .groupBy("symbol", "slot")
        .agg(F.sum("volume").cast(SUM_TYPE).alias("volume"))
    )
    # The window runs over at most (minutes per day / slot) rows per symbol.
    total = F.sum("volume").over(Window.partitionBy("symbol"))
    return (
        slots.withColumn("_total", total)
        .where(F.col("_total") != 0)
        .select("symbol", "slot", "volume", (F.col("volume").cast("double") / F.col("_total").cast("double")).alias("share"))
    )


def recent_trades_per_symbol(typed: DataFrame, k: int = 5) -> DataFrame:
    """The k latest trades of each symbol by (event_time, price, volume) descending.

    The limit on the rank is applied within each task first, so at most k trades per symbol
    and task are shuffled, whatever the symbol's share of the data.
    """
    w = Window.partitionBy("symbol").orderBy(
        F.col("event_time").desc(), F.col("price").desc(), F.col("volume").desc_nulls_last()
    )
    return (
        priced(typed).withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("symbol", F.col("position").cast("int"), "event_time", "price", "volume")
    )


def heavy_hitter_symbols(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols holding at least `share` of all rows, with their row counts, in one scan.

    Counts combine map-side, so the shuffle carries one row per symbol per task; the
    total is the sum of the per-symbol counts, so the table is read once.
    """
    counts = raw.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(share) * total).select("symbol", "est_rows")


def symbol_liquidity_profile(typed: DataFrame) -> DataFrame:
    """Trades and volume at each price of a symbol and UTC day; thin markets show few trades
    per level. Volumes that are NULL are left out of the sum, which is NULL without any."""
    return (
        priced(typed).groupBy("symbol", utc_day(F.col("event_time")).alias("day"), "price")
        .agg(F.count(F.lit(1)).alias("trades"), F.sum("volume").cast(SUM_TYPE).alias("volume"))
    )
