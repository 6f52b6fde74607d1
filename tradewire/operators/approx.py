"""Sketch-based aggregates: bounded memory per group, combined map-side, one scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.functions.time import MICROS_PER_HOUR, bucket_start
from tradewire.operators.typed import present, priced, timed

# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_symbols_hourly(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols per UTC hour."""
    return (
        timed(typed)
        .withColumn("hour", bucket_start(F.col("event_time"), MICROS_PER_HOUR))
        .groupBy("hour")
        .agg(F.approx_count_distinct("symbol", rsd).alias("symbols"))
    )


def approx_volume_quantiles(typed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    return (
        present(typed, "event_time", "volume")
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("symbol", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"))
    )


def approx_median_price_bars(typed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    return (
        priced(typed)
        .withColumn("bar_start", bucket_start(F.col("event_time"), MICROS_PER_HOUR))
        .groupBy("symbol", "bar_start")
        .agg(F.count(F.lit(1)).alias("trades"), F.percentile_approx("price", 0.5, accuracy).alias("median"))
    )


# Sketch size: 2^12 registers, a standard error of about 1.6 %.
SKETCH_BITS = 12
HOURS_PER_DAY = 24


def hourly_symbol_sketches(typed: DataFrame) -> DataFrame:
    """Per UTC hour with a trade, a sketch of the symbols traded: hour (whole hours since 1970) and
    sketch, a few kilobytes however many trades the hour had."""
    hour = F.floor(F.unix_micros("event_time") / F.lit(MICROS_PER_HOUR))
    return timed(typed).groupBy(hour.alias("hour")).agg(F.hll_sketch_agg("symbol", SKETCH_BITS).alias("sketch"))


def distinct_symbols_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add `symbols` to ranges (first_hour, end_hour, ...): about how many distinct symbols traded
    from the first hour up to the end, read from stored hourly sketches alone.

    A range takes whole UTC days from merged sketches, and single hours only at its two ends. Other
    columns tell ranges apart; a range without trades has no row.
    """
    span = lambda a, b: F.when(a < b, F.sequence(a, b - 1)).otherwise(F.array().cast("array<bigint>"))
    first, end = F.col("first_hour"), F.col("end_hour")
    first_day, end_day = F.ceil(first / HOURS_PER_DAY), F.floor(end / HOURS_PER_DAY)
    has_days = first_day < end_day
    hours = F.when(has_days, F.concat(span(first, first_day * HOURS_PER_DAY), span(end_day * HOURS_PER_DAY, end))).otherwise(span(first, end))
    part = lambda days: lambda at: F.struct(F.lit(days).alias("days"), at.alias("at"))
    parts = F.concat(F.transform(hours, part(False)), F.transform(span(first_day, end_day), part(True)))
    day = F.floor(F.col("hour") / HOURS_PER_DAY)
    stored = sketches.select(F.lit(False).alias("days"), F.col("hour").alias("at"), "sketch").unionByName(
        sketches.groupBy(F.lit(True).alias("days"), day.alias("at")).agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    wanted = ranges.select("*", F.explode(parts).alias("part")).select(*ranges.columns, "part.days", "part.at")
    merged = wanted.join(stored, ["days", "at"]).groupBy(*ranges.columns).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(*ranges.columns, F.hll_sketch_estimate("sketch").alias("symbols"))


def distinct_symbols_to_hour(sketches: DataFrame) -> DataFrame:
    """Per hour with a trade: distinct symbols over the day and over the week that end with it."""
    hours = sketches.select((F.col("hour") + 1).alias("end_hour"), F.explode(F.array(F.lit(24), F.lit(168))).alias("length"))
    counts = distinct_symbols_in_ranges(sketches, hours.withColumn("first_hour", F.col("end_hour") - F.col("length")))
    of = lambda length: F.max(F.when(F.col("length") == length, F.col("symbols")))
    return counts.groupBy("end_hour").agg(of(24).alias("symbols_day"), of(168).alias("symbols_week")).select(
        F.timestamp_micros((F.col("end_hour") - 1) * F.lit(MICROS_PER_HOUR)).alias("hour"), "symbols_day", "symbols_week"
    )
