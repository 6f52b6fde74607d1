"""Frames built from random trades come out of frames_to_topic as the records a Python
producer would send, and the stored rows read back through the typed view."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradewire.operators.feed import frames_to_topic
from tradewire.operators.records import topic_trade_rows
from tradewire.operators.typed import typed_trades

CODES = st.lists(st.sampled_from(["1", "8", "12", "24", "37"]), max_size=4)
NUMBER = st.one_of(
    st.integers(min_value=0, max_value=10**12),
    st.floats(min_value=1e-6, max_value=1e9, allow_nan=False, allow_infinity=False),
)
TRADE = st.fixed_dictionaries(
    {
        "s": st.sampled_from(["AAPL", "MSFT", "XCH:ABCDUSDT"]),
        "p": st.one_of(st.none(), NUMBER),
        "t": st.integers(min_value=1_600_000_000_000, max_value=1_800_000_000_000),
        "v": NUMBER,
        "c": st.one_of(st.none(), CODES),
    }
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(TRADE, min_size=0, max_size=6), min_size=1, max_size=8))
def test_frames_round_trip(spark, frames):
    rows = [(i, dt.datetime(2024, 5, 13), json.dumps({"data": f, "type": "trade"})) for i, f in enumerate(frames)]
    df = spark.createDataFrame(rows, "frame_id long, received_at timestamp, frame string")
    out = {(r.frame_id, r.trade_index): r for r in frames_to_topic(df, ["AAPL", "XCH:ABCDUSDT"]).collect()}
    want = {(i, j): t for i, f in enumerate(frames) for j, t in enumerate(f) if t["s"] != "MSFT"}
    assert set(out) == set(want)
    for k, t in want.items():
        value = json.loads(bytes(out[k].value))
        assert json.loads(bytes(out[k].key)) == t["s"]
        expected = {"symbol": t["s"], "last_price": str(t["p"]), "timestamp": str(t["t"]), "volume": str(t["v"]), "trade_conditions": str(t["c"])}
        for field in ("symbol", "timestamp", "trade_conditions"):
            assert value[field] == expected[field]
        for field in ("last_price", "volume"):
            if expected[field] == "None":
                assert value[field] == "None"
            else:
                assert float(value[field]) == float(expected[field])

    envelope = frames_to_topic(df, ["AAPL", "XCH:ABCDUSDT"]).select(
        "key", "value", F.lit("price").alias("topic"), F.lit(0).alias("partition"),
        (F.col("frame_id") * 1000 + F.col("trade_index")).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    typed = typed_trades(topic_trade_rows(envelope, on_bad="fail")).collect()
    assert len(typed) == len(want)
    assert {r.event_time.replace(tzinfo=None) for r in typed} <= {dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t["t"]) for t in want.values()}
