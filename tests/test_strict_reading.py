"""Edge cases of the strict readers, frame and record classification, and trailing windows.
All frames and records here are made up for the tests."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradewire.functions.records import is_json_value
from tradewire.functions.typed import parse_decimal, parse_epoch_millis, parse_list_literal
from tradewire.operators.feed import frame_kind, parse_frames
from tradewire.operators.series import rolling_vwap


def test_trailing_newlines_are_unreadable(spark):
    row = spark.sql("SELECT '1.5\\n' AS d, '1000\\n' AS t, '[]\\n' AS l").select(
        parse_decimal(F.col("d")), parse_epoch_millis(F.col("t")), parse_list_literal(F.col("l"))
    ).first()
    assert tuple(row) == (None, None, None)


def test_epoch_millis_are_judged_by_value(spark):
    texts = ["0000000000000000001000", "9000000000000000", "9223372036854776", "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_millis(parse_epoch_millis(F.col("t"))))
    assert [r[0] for r in df.collect()] == [1000, 9000000000000000, None, None]


def test_very_long_lists_and_strings(spark):
    items = ["12"] * 100_000
    text = "[" + ", ".join(f"'{i}'" for i in items) + "]"
    df = spark.createDataFrame([(text,), ("['" + "x" * 100_000 + "']",)], "t string")
    sizes = [r[0] for r in df.select(F.size(parse_list_literal(F.col("t")))).collect()]
    assert sizes == [100_000, 1]


@pytest.mark.parametrize("text, kind, reason", [
    ('{"data":"x"}', "control", None), ('{"data":{"x":1}}', "control", None), ("1,2", "invalid", "invalid_json"),
    ("[1]", "invalid", "not_object"), ('{"data":[', "invalid", "invalid_json"), ('{"data":[]}', "trade", None),
])
def test_frame_classification(spark, text, kind, reason):
    df = parse_frames(spark.createDataFrame([(1, text)], "frame_id long, frame string"))
    assert tuple(df.select(frame_kind(df), "frame_reason").first()) == (kind, reason)


def test_only_one_whole_value_is_json(spark):
    texts = ["1,2", "\n", "]", "[1]", "3", '{"a":1}']
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(is_json_value(F.col("t")))
    assert [r[0] for r in df.collect()] == [False, False, False, True, True, True]


def test_trailing_windows_of_a_busy_half_hour(spark):
    start = datetime.datetime(2024, 5, 20, 14, 0)
    typed = spark.range(100_000).select(
        F.lit("A").alias("symbol"), (F.lit(start) + F.make_dt_interval(secs=F.col("id") / 50)).alias("event_time"),
        (F.col("id") % 7 + 1).cast("decimal(20,8)").alias("price"), F.lit(1).cast("decimal(20,8)").alias("volume"),
    )
    got = {r["event_time"]: r for r in rolling_vwap(typed).where("second(event_time) = 0").collect()}
    for minute in (0, 10, 30, 33):
        last = minute * 60 * 50
        ids = range(max(0, last - 30 * 60 * 50 + 1), last + 1)
        row = got[start + datetime.timedelta(minutes=minute)]
        assert row["trades"] == len(ids)
        assert row["vwap"] == pytest.approx(sum(i % 7 + 1 for i in ids) / len(ids))


def test_rolling_vwap_takes_the_largest_trades(spark):
    big = Decimal("999999999999.99999999")
    rows = [("A", big, big, datetime.datetime(2024, 5, 13, 0, 0, i)) for i in range(50)] + [("B", Decimal("0.00000001"), big, datetime.datetime(2024, 5, 13))]
    got = rolling_vwap(spark.createDataFrame(rows, "symbol string, price decimal(20,8), volume decimal(20,8), event_time timestamp")).collect()
    assert len(got) == 51
    assert all(r.vwap == pytest.approx(1e12 if r.symbol == "A" else 1e-8, rel=1e-9) for r in got)
