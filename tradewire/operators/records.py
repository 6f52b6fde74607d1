"""From topic records to stored trade rows: decode, check, extract the five fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewire.functions import with_computed_once
from tradewire.functions.records import (
    extract_conditions,
    extract_last_price,
    extract_symbol,
    extract_timestamp,
    extract_volume,
    parse_record,
    record_reject_reason,
    value_text,
)
from tradewire.operators.feed import fail_on_reject
from tradewire.schemas import PRICE_TOPIC, RECORD_FIELDS
from tradewire.sources.topic import distinct_records


def checked_records(records: DataFrame, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """Add `value_text`, the single parse `_rec` and `reason` (NULL when accepted)."""
    with_text = records.withColumn("value_text", value_text(F.col("value")))
    parsed = with_computed_once(with_text, "_rec", parse_record(F.col("value_text"), extra_fields))
    return parsed.withColumn("reason", record_reject_reason(F.col("value"), F.col("value_text"), F.col("_rec")))


def project_trades(checked: DataFrame, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """The five stored columns of accepted records, as sent (no trimming or case change).

    `extra_fields` adds further nullable text columns read from the same record, which is
    how the table gains a column without rewriting older files.
    """
    r = F.col("_rec")
    cols = [
        extract_symbol(r).alias("symbol"),
        extract_last_price(r).alias("last_price"),
        extract_timestamp(r).alias("timestamp"),
        extract_volume(r).alias("volume"),
        extract_conditions(r).alias("trade_conditions"),
    ]
    for name in extra_fields:
        cols.append(r[name].alias(name))
    return checked.where(F.col("reason").isNull()).select(*cols)


def topic_trade_rows(
    records: DataFrame,
    on_bad: str = "fail",
    dedupe: bool = True,
    extra_fields: tuple[str, ...] = (),
    topic: str = PRICE_TOPIC,
    dedupe_horizon: str | None = None,
) -> DataFrame:
    """Records of the price topic -> stored rows (symbol, last_price, timestamp, volume,
    trade_conditions). Works on a batch or a streaming DataFrame.

    Copies of one (topic, partition, offset) are written once; distinct records with equal
    values are all kept. on_bad='fail' stops at the first rejected record; 'quarantine'
    skips it (see `topic_rejects`).
    """
    recs = records.where(F.col("topic") == topic)
    if dedupe:
        recs = distinct_records(recs, dedupe_horizon)
    checked = checked_records(recs, extra_fields)
    if on_bad == "fail":
        checked = fail_on_reject(checked, "reason", "record")
    return project_trades(checked, extra_fields)


def appended_trades(records: DataFrame, topic: str = PRICE_TOPIC) -> DataFrame:
    """The rows `topic_trade_rows` gives for a batch, each with `appended_at`, the record's
    append time. Rejected records are skipped."""
    recs = distinct_records(records.where(F.col("topic") == topic))
    accepted = checked_records(recs).where(F.col("reason").isNull())
    return accepted.select(*[F.col(f"_rec.{name}").alias(name) for name in RECORD_FIELDS], F.col("timestamp").alias("appended_at"))


def appended_records(records: DataFrame, topic: str = PRICE_TOPIC) -> DataFrame:
    """Accepted records of a batch, once each: partition, offset, symbol and appended_at."""
    recs = distinct_records(records.where(F.col("topic") == topic))
    accepted = checked_records(recs).where(F.col("reason").isNull())
    return accepted.select("partition", "offset", F.col("_rec.symbol").alias("symbol"), F.col("timestamp").alias("appended_at"))


def topic_rejects(
    records: DataFrame, dedupe: bool = True, topic: str = PRICE_TOPIC, dedupe_horizon: str | None = None
) -> DataFrame:
    """Rejected records of the price topic: partition, offset, reason, value_text."""
    recs = records.where(F.col("topic") == topic)
    if dedupe:
        recs = distinct_records(recs, dedupe_horizon)
    return checked_records(recs).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", "value_text"
    )


def accepted_with_time(records: DataFrame, topic: str = PRICE_TOPIC) -> DataFrame:
    """Distinct accepted price records whose trade time text is whole epoch milliseconds.

    Columns: partition, offset, timestamp (append time), symbol, trade_time.
    """
    from tradewire.functions.typed import parse_epoch_millis

    recs = distinct_records(records.where(F.col("topic") == topic))
    checked = checked_records(recs).where(F.col("reason").isNull())
    return checked.select(
        "partition",
        "offset",
        "timestamp",
        F.col("_rec.symbol").alias("symbol"),
        parse_epoch_millis(F.col("_rec.timestamp")).alias("trade_time"),
    ).where(F.col("trade_time").isNotNull())
