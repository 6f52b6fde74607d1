"""Views that join trades to the instrument reference data.

Trades are aggregated to one row per symbol (and hour or day) before the join, so the join
sees a few rows per symbol, whatever the trade volume; the optimizer broadcasts the
reference side from its size estimate and shuffles instead if it grows past the limit.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.functions.time import MICROS_PER_DAY, utc_day, utc_hour_of_day
from tradewire.operators.bars import bar_returns, price_bars
from tradewire.operators.feed import broadcast_if_small, keep_subscribed, subscribed_symbols
from tradewire.operators.typed import notional, priced, priced_with_volume, timed
from tradewire.schemas import SUM_TYPE

UNKNOWN = "unknown"


def symbol_filter(raw: DataFrame, subscribed) -> DataFrame:
    """Stored rows whose symbol is on the subscription list (a list or a symbol DataFrame)."""
    return keep_subscribed(raw, subscribed)


def hourly_activity_profile(typed: DataFrame, instruments: DataFrame) -> DataFrame:
    per_symbol = (
        priced(typed)
        .withColumn("hour", utc_hour_of_day(F.col("event_time")))
        .groupBy("symbol", "hour")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("volume").alias("v"))
    )
    classes = broadcast_if_small(instruments.select("symbol", "asset_class"))
    return (
        per_symbol.join(classes, "symbol", "left")
        .withColumn("asset_class", F.coalesce(F.col("asset_class"), F.lit(UNKNOWN)))
        .groupBy("asset_class", "hour")
        .agg(
            F.sum("n").alias("trades"),
            F.sum("v").cast(SUM_TYPE).alias("volume"),
            F.count("symbol").alias("symbols"),
        )
    )


def exchange_daily_turnover(typed: DataFrame, instruments: DataFrame) -> DataFrame:
    per_symbol = (
        priced_with_volume(typed)
        .withColumn("day", utc_day(F.col("event_time")))
        .groupBy("symbol", "day")
        .agg(F.sum(notional()).alias("t"), F.count(F.lit(1)).alias("n"))
    )
    ref = broadcast_if_small(instruments.select("symbol", "exchange", "currency"))
    return (
        per_symbol.join(ref, "symbol", "left")
        .select(
            F.coalesce("exchange", F.lit(UNKNOWN)).alias("exchange"),
            F.coalesce("currency", F.lit(UNKNOWN)).alias("currency"),
            "day", "symbol", "t", "n",
        )
        .groupBy("exchange", "currency", "day")
        .agg(F.sum("t").alias("turnover"), F.sum("n").alias("trades"), F.count("symbol").alias("symbols"))
    )


def asset_class_rollup(typed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Detail per (asset_class, symbol), subtotal per asset_class (level 1), total (level 2)."""
    per_symbol = priced(typed).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.sum("volume").alias("v")
    )
    joined = per_symbol.join(broadcast_if_small(instruments.select("symbol", "asset_class")), "symbol", "left").withColumn(
        "asset_class", F.coalesce(F.col("asset_class"), F.lit(UNKNOWN))
    )
    rolled = joined.rollup("asset_class", "symbol").agg(
        F.grouping_id().alias("_gid"),
        F.sum("n").alias("trades"),
        F.sum("v").cast(SUM_TYPE).alias("volume"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select("asset_class", "symbol", level.cast("int").alias("level"), "trades", "volume")


def unsubscribed_trade_share(typed: DataFrame, instruments: DataFrame) -> DataFrame:
    per_symbol = (
        timed(typed)
        .withColumn("day", utc_day(F.col("event_time")))
        .groupBy("symbol", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    subs = broadcast_if_small(subscribed_symbols(instruments).withColumn("_sub", F.lit(True)))
    return (
        per_symbol.join(subs, "symbol", "left")
        .groupBy("day")
        .agg(
            F.sum("n").alias("total"),
            F.sum(F.when(F.col("_sub").isNull(), F.col("n")).otherwise(0)).alias("unsubscribed"),
        )
        .select("day", "total", "unsubscribed", (F.col("unsubscribed") / F.col("total")).alias("share"))
    )


_GRAM_SCHEMA = "symbol_a string, symbol_b string, n long, sa double, sb double, saa double, sbb double, sab double"


def _pair_sums(returns: pd.DataFrame) -> pd.DataFrame:
    """Co-moment sums of the symbol pairs between two blocks of symbols, or within one, over the
    hours of one period.

    The sums are matrix products of the hour x symbol return matrix and its presence mask, so
    each pair's statistics use only the hours where both symbols have a return.
    """
    table = returns.pivot(index="bar_start", columns="symbol", values="log_return")
    names, x = table.columns.to_numpy(), table.to_numpy(np.float64)
    block = returns.drop_duplicates("symbol").set_index("symbol")["block"].loc[names].to_numpy()
    m = (~np.isnan(x)).astype(np.float64)
    z = np.nan_to_num(x)
    n = m.T @ m
    sa = z.T @ m
    saa = (z * z).T @ m
    sab = z.T @ z
    a, b = np.triu_indices(len(names), k=1)
    within = returns["low"].iat[0] == returns["high"].iat[0]
    keep = (n[a, b] > 0) & (within | (block[a] != block[b]))
    a, b = a[keep], b[keep]
    return pd.DataFrame(
        {
            "symbol_a": names[a],
            "symbol_b": names[b],
            "n": n[a, b].astype(np.int64),
            "sa": sa[a, b],
            "sb": sa[b, a],
            "saa": saa[a, b],
            "sbb": saa[b, a],
            "sab": sab[a, b],
        }
    )


def return_correlation(typed: DataFrame, instruments: DataFrame, min_hours: int = 30, block_symbols: int = 128) -> DataFrame:
    """Pearson correlation of hourly log returns for every pair of subscribed symbols, over
    the hours where both have a return.

    Symbols are dealt into blocks of about `block_symbols`, and each task takes the hourly returns
    of two blocks over one period of 90 days. Its matrices keep their size however many symbols
    there are, and a pair is summed once per period. No pair of trade rows is ever formed.
    """
    subscribed = subscribed_symbols(instruments)
    blocks = subscribed.count() // block_symbols + 1
    bars = price_bars(typed, "1 hour")
    rets = keep_subscribed(bar_returns(bars), subscribed).where(
        F.col("log_return").isNotNull()
    )
    period = F.floor(F.unix_micros("bar_start") / F.lit(90 * MICROS_PER_DAY))
    dealt = rets.select(
        "bar_start", "symbol", "log_return", period.alias("period"), F.pmod(F.hash("symbol"), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"),
    ).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    sums = (
        dealt.groupBy("low", "high", "period").applyInPandas(_pair_sums, _GRAM_SCHEMA)
        .groupBy("symbol_a", "symbol_b")
        .agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
        .where(F.col("n") >= min_hours)
    )
    n = F.col("n").cast("double")
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    va = F.col("saa") - F.col("sa") * F.col("sa") / n
    vb = F.col("sbb") - F.col("sb") * F.col("sb") / n
    degenerate = (va <= F.col("saa") * 1e-12) | (vb <= F.col("sbb") * 1e-12)
    corr = F.when(~degenerate, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb))))
    return sums.select("symbol_a", "symbol_b", F.col("n").alias("common_hours"), corr.alias("correlation"))


_PAIR = "symbol_a string, symbol_b string, correlation double"


def _forest(pairs: pd.DataFrame) -> pd.DataFrame:
    """The pairs, closest first, that link symbols not linked by the pairs before them."""
    near = (-pairs["correlation"].round(9)).rename("near")
    # Code points order like UTF-8 bytes.
    order = sorted(range(len(pairs)), key=list(zip(near, pairs["symbol_a"], pairs["symbol_b"])).__getitem__)
    group: dict[str, str] = {}

    def root(symbol: str) -> str:
        while (above := group.setdefault(symbol, symbol)) != symbol:
            group[symbol] = symbol = group[above]
        return symbol

    kept = []
    for i, a, b in zip(order, pairs["symbol_a"].iloc[order], pairs["symbol_b"].iloc[order]):
        a, b = root(a), root(b)
        if a != b:
            group[a] = b
            kept.append(i)
    return pairs.iloc[kept][["symbol_a", "symbol_b", "correlation"]]


def symbol_comovement_tree(correlations: DataFrame, parts: int = 64, merged: int = 8) -> DataFrame:
    """Of all pairs (symbol_a, symbol_b, correlation), those that link the symbols most closely: a
    tree, or one for each set of symbols that no pair links to another. Leaving out its pairs below
    any correlation gives the groups of that closeness.

    A pair that is not needed within some of the pairs isn't needed among all of them. So each task
    keeps the tree of its part of the pairs, and `merged` trees at a time are joined and thinned
    again. A tree has fewer pairs than there are symbols, which bounds every later step.
    """
    pairs = correlations.where("correlation IS NOT NULL").select("symbol_a", "symbol_b", "correlation")
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("symbol_a", "symbol_b"), F.lit(parts)))
    while True:
        # `part` stays with each tree, so that the next step can join neighbours.
        trees = dealt.groupBy("part").applyInPandas(
            lambda key, own: _forest(own).assign(part=key[0] // merged), f"{_PAIR}, part long"
        )
        if parts == 1:
            return trees.drop("part")
        parts, dealt = -(-parts // merged), trees
