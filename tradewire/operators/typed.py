"""The typed trade view: the stored text columns read as numbers, time and a list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.functions import with_computed_once
from tradewire.functions.typed import parse_decimal, parse_epoch_millis, parse_list_literal


def typed_trades(raw: DataFrame) -> DataFrame:
    """symbol, price DECIMAL(20,8), event_time TIMESTAMP, volume DECIMAL(20,8), conditions.

    One row per stored row (repeats stay repeated); unreadable text, including `None`,
    becomes NULL; an `appended_at` column is kept. A projection only: no shuffle, it streams, and a query reads and parses
    only the columns it uses.
    """
    return raw.select(
        F.col("symbol"),
        parse_decimal(F.col("last_price")).alias("price"),
        parse_epoch_millis(F.col("timestamp")).alias("event_time"),
        parse_decimal(F.col("volume")).alias("volume"),
        parse_list_literal(F.col("trade_conditions")).alias("conditions"),
        *[c for c in raw.columns if c == "appended_at"],
    )


def present(typed: DataFrame, *cols: str, positive: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose `cols` are all non-NULL (and whose `positive` columns are above zero).

    The test reads the parsed values through a one-element generator: a plain filter on a
    parsed column would be pushed below the projection with the parse copied into it, so
    every row would be parsed twice.
    """
    names = list(dict.fromkeys([*cols, *positive]))
    marked = with_computed_once(typed, "_present", F.struct(*[F.col(c) for c in names]))
    cond = F.lit(True)
    for c in names:
        cond = cond & F.col(f"_present.{c}").isNotNull()
    for c in positive:
        cond = cond & (F.col(f"_present.{c}") > 0)
    return marked.where(cond).drop("_present")


def priced(typed: DataFrame) -> DataFrame:
    """Trades with a readable time and price, the base of every price chart."""
    return present(typed, "event_time", "price")


def timed(typed: DataFrame) -> DataFrame:
    return present(typed, "event_time")


def priced_with_volume(typed: DataFrame) -> DataFrame:
    return present(typed, "event_time", "price", "volume")


def notional(price: str = "price", volume: str = "volume"):
    """price * volume as DOUBLE (the traded value of one trade)."""
    return F.col(price).cast("double") * F.col(volume).cast("double")
