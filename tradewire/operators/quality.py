"""Data-quality reports on stored trades: repeats, bad ticks, exact percentiles, symbols
missing from the reference data and subscriptions that never traded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewire.functions.time import utc_day
from tradewire.operators.feed import broadcast_if_small
from tradewire.operators.typed import priced
from tradewire.schemas import RECORD_FIELDS
from tradewire.storage import new_run_dir


def duplicate_trade_rows(raw: DataFrame) -> DataFrame:
    """Stored rows occurring at least twice (all five columns as text; NULL equals NULL)."""
    return (
        raw.groupBy(*RECORD_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def ranked_values(df: DataFrame, keys, value: str) -> DataFrame:
    """Each distinct value of a group with `_cum`, the rows up to it, and `n`, the group's rows.

    Rows collapse to (keys, value, count) with map-side combine, so work per group grows with
    its distinct values, not its rows.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("_cum", F.sum("_cnt").over(upto)).withColumn("n", F.sum("_cnt").over(Window.partitionBy(*keys)))


def rank_values(df: DataFrame, keys, value: str, positions: dict) -> DataFrame:
    """Exact order statistics per group by counting, not by sorting every row. `positions`
    maps an output name to a function of the group size n (a Column) giving the 1-based position."""
    aggs = [F.first("n").alias("n")]
    for name, pos in positions.items():
        aggs.append(F.min(F.when(F.col("_cum") >= pos(F.col("n")), F.col(value))).alias(name))
    return ranked_values(df, keys, value).groupBy(*keys).agg(*aggs)


def nearest_rank(p: int):
    """Position ceil(p * n / 100), at least 1, in integer arithmetic."""
    return lambda n: F.greatest(F.lit(1), F.floor((n * p + 99) / 100))


def daily_price_percentiles(typed: DataFrame) -> DataFrame:
    t = priced(typed).withColumn("day", utc_day(F.col("event_time")))
    r = rank_values(t, ["symbol", "day"], "price", {"p05": nearest_rank(5), "p50": nearest_rank(50), "p95": nearest_rank(95)})
    return r.select("symbol", "day", F.col("n").cast("long"), "p05", "p50", "p95")


def bad_tick_report(typed: DataFrame, factor: int = 5) -> DataFrame:
    """Trades priced zero, or more than `factor` times above or below the symbol's lower
    median price of the UTC day; one row per distinct (symbol, event_time, price).

    Whether a tick is bad depends only on its symbol, day and price. The bad prices are found
    from the price counts and written first, so their true size decides how trades meet them.
    """
    spark, keys = typed.sparkSession, ["symbol", "day"]
    t = priced(typed).withColumn("day", utc_day(F.col("event_time")))
    middle = F.when(F.col("_cum") >= F.floor((F.col("n") + 1) / 2), F.col("price"))
    prices = ranked_values(t, keys, "price").withColumn("median", F.min(middle).over(Window.partitionBy(*keys)))
    reason = (
        F.when(F.col("price") == 0, F.lit("zero"))
        .when(F.col("price") > F.col("median") * factor, F.lit("high"))
        .when(F.col("price") * factor < F.col("median"), F.lit("low"))
    )
    path = new_run_dir(spark, "bad_prices")
    prices.select(*keys, "price", "median", reason.alias("reason")).where(F.col("reason").isNotNull()).write.parquet(path)
    return (
        t.join(broadcast_if_small(spark.read.parquet(path)), [*keys, "price"])
        .groupBy("symbol", "event_time", "price", "median", "reason")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def unknown_symbol_report(typed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Stored symbols with no instrument row; counts and time range come first (one row per
    symbol), so only the aggregated rows meet the reference data."""
    agg = typed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    return agg.join(instruments.select("symbol"), "symbol", "left_anti")


def silent_subscriptions(instruments: DataFrame, raw: DataFrame) -> DataFrame:
    traded = raw.select("symbol").distinct()
    return (
        instruments.where(F.col("subscribed"))
        .join(traded, "symbol", "left_anti")
        .select("symbol", "exchange", "added_at")
    )
