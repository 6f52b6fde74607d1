"""Price lines for charts: a smooth average, a line with few points, and short-lived spikes.

Like the other ordered series, these cut each symbol's time line into chunks, so that no task holds
a whole symbol.
"""

from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewire.functions.time import MICROS_PER_HOUR, duration_micros
from tradewire.operators.typed import priced

# Half-lives in a chunk, and chunks that still matter. Beyond them a trade weighs less than 2^-200,
# too little to show in a double beside the trade at the time itself, whatever their prices.
HALF_LIVES = 10
CHUNKS_BACK = 20


def decayed_average_price(typed: DataFrame, half_life="10 minutes") -> DataFrame:
    """Per symbol and distinct trade time: the average price of all trades so far, each weighing
    half as much for every `half_life` that passed since.

    Weights are taken relative to the chunk's start, so that one running sum serves all times of a
    chunk. What came before enters as a single sum per chunk, faded by its distance.
    """
    half = duration_micros(half_life)
    keys, us = ["symbol", "_chunk"], F.unix_micros("event_time")
    width = HALF_LIVES * half
    times = (
        priced(typed)
        .groupBy("symbol", "event_time", F.floor(us / F.lit(width)).alias("_chunk"))
        .agg(
            F.sum("price").cast("double").alias("p"), F.count(F.lit(1)).cast("double").alias("n"),
            F.min("price").cast("double").alias("low"), F.max("price").cast("double").alias("high"),
        )
        .repartition(*keys)
    )
    weight = F.pow(F.lit(2.0), (us - F.col("_chunk") * F.lit(width)) / F.lit(half))
    weighed = times.withColumns({"p": F.col("p") * weight, "n": F.col("n") * weight})
    sums = weighed.groupBy(*keys).agg(F.sum("p").alias("p"), F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    chunks = Window.partitionBy("symbol").orderBy("_chunk")
    earlier = sums.withColumn("_earlier", F.collect_list(F.struct("_chunk", "p", "n")).over(chunks.rangeBetween(-CHUNKS_BACK, -1)))
    before = chunks.rowsBetween(Window.unboundedPreceding, -1)

    def faded(name: str) -> Column:
        terms = F.transform("_earlier", lambda e: e[name] * F.pow(F.lit(2.0), F.lit(HALF_LIVES) * (e["_chunk"] - F.col("_chunk"))))
        return F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)

    entry = earlier.select(
        *keys, faded("p").alias("_p"), faded("n").alias("_n"), F.min("low").over(before).alias("_low"), F.max("high").over(before).alias("_high")
    )
    upto = Window.partitionBy(*keys).orderBy("event_time").rowsBetween(Window.unboundedPreceding, 0)
    average = (F.col("_p") + F.sum("p").over(upto)) / (F.col("_n") + F.sum("n").over(upto))
    # Rounding may not carry the average past the prices it is made of.
    low, high = F.least("_low", F.min("low").over(upto)), F.greatest("_high", F.max("high").over(upto))
    return weighed.join(entry, keys).select("symbol", "event_time", F.least(F.greatest(average, low), high).alias("average"))


LONGEST_SPIKE = 3


def reverting_price_spikes(typed: DataFrame, jump_percent: int = 10, back_percent: int = 2) -> DataFrame:
    """Runs of one to three trades priced at least `jump_percent` above (or all below) the trade
    before them, after which the price is back within `back_percent` of that trade.

    Each trade looks at the four that follow. The last trades of an hour find theirs among the
    first trades of the hours after it, in a small table of the trades at either end of each hour.
    """
    trades = priced(typed).select("symbol", "event_time", "price").withColumn(
        "_chunk", F.floor(F.unix_micros("event_time") / F.lit(MICROS_PER_HOUR))
    )
    order, ahead = ["event_time", "price"], LONGEST_SPIKE + 1

    def following(window) -> Column:
        return F.array(*[F.lead(F.struct(*order), k).over(window) for k in range(1, ahead + 1)])

    hour = Window.partitionBy("symbol", "_chunk").orderBy(*order)
    rows = trades.withColumns({"_next": following(hour), "_row": F.row_number().over(hour)})
    last = F.col("_next")[ahead - 1].isNull()
    ends = rows.where(last | (F.col("_row") <= ahead)).withColumn("_last", last)
    across = ends.withColumn("_next", following(Window.partitionBy("symbol").orderBy(*order))).where("_last")
    every = rows.where(~last).drop("_row").unionByName(across.drop("_row", "_last"))

    before = F.col("price")
    spikes = []
    for n in range(1, LONGEST_SPIKE + 1):
        run = [F.col("_next")[k]["price"] for k in range(n)]
        after = F.col("_next")[n]
        back = F.abs(after["price"] - before) * 100 <= before * back_percent
        for direction, far, peak in (
            ("up", [p * 100 >= before * (100 + jump_percent) for p in run], F.greatest(*run) if n > 1 else run[0]),
            ("down", [p * 100 <= before * (100 - jump_percent) for p in run], F.least(*run) if n > 1 else run[0]),
        ):
            found = back
            for condition in far:
                found = found & condition
            spikes.append(F.when(found, F.struct(
                F.col("_next")[0]["event_time"].alias("start_time"), F.lit(direction).alias("direction"), before.alias("price_before"),
                peak.alias("peak_price"), F.lit(n).alias("trades"), after["event_time"].alias("end_time"),
            )))
    found = every.where(before > 0).select("symbol", F.explode(F.array_compact(F.array(*spikes))).alias("s"))
    return found.select("symbol", "s.*")


POINTS_PER_RUN = 50_000
UNITS = 100_000_000  # smallest units of a price in one
_HULL = "symbol string, g long, t long, p decimal(38,0)"


def hull(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The corners of the convex hull of points given in order of their (distinct) times."""
    corners = set()
    for sign in (1, -1):
        side: list[tuple[int, int]] = []
        for t, p in points:
            while len(side) > 1 and sign * (
                (side[-1][0] - side[-2][0]) * (p - side[-2][1]) - (side[-1][1] - side[-2][1]) * (t - side[-2][0])
            ) <= 0:
                side.pop()
            side.append((t, p))
        corners.update(side)
    return sorted(corners)


def _hulls(points: pd.DataFrame) -> pd.DataFrame:
    """The hull corners of each group (g) among a run of a symbol's points."""
    points = points.sort_values("t")
    rows = zip(points["g"].tolist(), points["t"].tolist(), map(int, points["p"]))
    found = [(g, t, p) for g, own in groupby(rows, itemgetter(0)) for t, p in hull([(t, p) for _, t, p in own])]
    g, t, p = zip(*found)
    return pd.DataFrame({"symbol": points["symbol"].iat[0], "g": g, "t": t, "p": list(map(Decimal, p))})


def _largest_triangles(groups: pd.DataFrame) -> pd.DataFrame:
    """One point from each group of a symbol, in the order of the groups: the one that makes the
    largest triangle with the point chosen before it and the next group's mean."""
    groups = groups.sort_values("g")
    kept: list[tuple[int, int]] = []
    listed = [
        (sorted((c["t"], int(c["p"])) for c in corners), int(t), int(p), int(n))
        for corners, t, p, n in zip(groups["corners"], groups["sum_t"], groups["sum_p"], groups["n"])
    ]
    for (corners, *_), (_, next_t, next_p, n) in zip(listed, [*listed[1:], listed[-1]]):
        if len(corners) == 1:
            kept.append(corners[0])
            continue
        t0, p0 = kept[-1]
        # Twice the area, times the size of the next group: whole numbers, so ties are exact.
        dt, dp = next_t - n * t0, next_p - n * p0
        kept.append(max(corners, key=lambda c: (abs(dt * (c[1] - p0) - dp * (c[0] - t0)), -c[0])))
    return pd.DataFrame({"symbol": groups["symbol"].iat[0], "t": [t for t, _ in kept], "p": [Decimal(p) for _, p in kept]})


def price_line_points(typed: DataFrame, k: int = 500) -> DataFrame:
    """At most `k` points of each symbol's price line (the highest price at each trade time) that
    keep its shape: the largest-triangle rule over k - 2 groups of nearly equal size between the
    first and the last point.

    The largest triangle over two given points always has its third corner on the convex hull of
    the group. Hulls are taken in parallel, over runs of points of bounded length, so the one step that must
    go through a symbol's groups in order sees only their few corners. Prices are whole numbers of
    the smallest unit, and all comparisons are exact.
    """
    if k < 3:
        raise ValueError("a line needs at least three points")
    us = F.unix_micros("event_time")
    keys = ["symbol", "_chunk"]
    line = (
        priced(typed).where("symbol IS NOT NULL")
        .groupBy("symbol", us.alias("t"), F.floor(us / F.lit(MICROS_PER_HOUR)).alias("_chunk"))
        .agg((F.max("price") * UNITS).cast("decimal(38,0)").alias("p"))
        .repartition(*keys)
    )
    whole = Window.partitionBy("symbol")
    before = whole.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = line.groupBy(*keys).agg(F.count(F.lit(1)).alias("m")).select(
        *keys, F.coalesce(F.sum("m").over(before), F.lit(0)).alias("_before"), F.sum("m").over(whole).alias("n")
    )
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("t")) - 1
    numbered = line.join(sizes, keys).withColumn("i", F.col("_before") + place)
    inner = F.expr(f"(i * {k - 2} + n - 3) div (n - 2)")  # i * (k - 2) / (n - 2), rounded up
    group = F.when(F.col("n") <= k, F.col("i")).when(F.col("i") == 0, 0).when(F.col("i") == F.col("n") - 1, k - 1).otherwise(inner)
    dealt = numbered.select("symbol", "t", "p", F.col("n").alias("line"), "i", group.alias("g"))
    few = dealt.where(F.col("line") <= k).select("symbol", "t", "p")
    many = dealt.where(F.col("line") > k)
    part = F.floor(F.col("i") / F.lit(POINTS_PER_RUN)).alias("part")
    parts = many.select("symbol", "g", "t", "p", part).groupBy("symbol", "part").applyInPandas(_hulls, _HULL)
    corners = parts.groupBy("symbol", "g").agg(F.collect_list(F.struct("t", "p")).alias("corners"))
    means = many.groupBy("symbol", "g").agg(
        F.sum(F.col("t").cast("decimal(38,0)")).alias("sum_t"), F.sum("p").alias("sum_p"), F.count(F.lit(1)).alias("n")
    )
    chosen = corners.join(means, ["symbol", "g"]).groupBy("symbol").applyInPandas(_largest_triangles, "symbol string, t long, p decimal(38,0)")
    return few.unionByName(chosen).select(
        "symbol", F.timestamp_micros("t").alias("event_time"), (F.col("p").cast("decimal(28,0)") * F.lit(Decimal("0.00000001"))).cast("decimal(20,8)").alias("price")
    )
