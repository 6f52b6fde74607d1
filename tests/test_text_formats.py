"""Text rendering and typed parsing on hand-made values, including odd ones."""

import decimal
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradewire.functions.pytext import python_conditions_text, python_number_text
from tradewire.functions.typed import parse_decimal, parse_epoch_millis, parse_list_literal


def _feed_value(spark, texts):
    # Parse each number the way a frame's trade values are parsed, then render it.
    df = spark.createDataFrame([(f'{{"p": {t}}}',) for t in texts], "j string")
    parsed = F.from_json("j", "p string")["p"]
    return [r[0] for r in df.select(python_number_text(parsed)).collect()]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=40))
def test_float_text_matches_python(spark, values):
    got = _feed_value(spark, [repr(v) for v in values])
    for v, g in zip(values, got):
        assert float(g) == v
        assert g == str(v) or ("E" not in g and float(g) == v)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-(10**17), max_value=10**17), min_size=1, max_size=40))
def test_int_text_matches_python(spark, values):
    assert _feed_value(spark, [str(v) for v in values]) == [str(v) for v in values]


def test_number_text_edges(spark):
    texts = ["100", "100.0", "1.50", "1e-05", "0.0001", "0.001", "12345678.0", "1e16", "1.5e+16", "-0.0", "0", "null"]
    assert _feed_value(spark, texts) == ["100", "100.0", "1.5", "1e-05", "0.0001", "0.001", "12345678.0", "1e+16", "1.5e+16", "-0.0", "0", "None"]


def test_conditions_text_matches_python(spark):
    # Made-up conditions, most of them unlike what a feed sends.
    values = [
        ["1", "12"], [], None, ["it's"], ['say "x"'], ["both ' and \""], ["1", None], [1, 12, 1.5, 1e-05], [True, False],
        ["a\nb\tc\r", "back\\slash", "\x07\u200b\xa0é日😀"], "12", "it's", 'a "b"', '["1"]', 12, True, ["", " ", "a,b"], [","], "",
    ]
    rows = [(json.dumps({"s": "A", "c": v}, ensure_ascii=i % 2 == 0),) for i, v in enumerate(values * 2 + values[:1])]
    df = spark.createDataFrame(rows, "trade string").select("trade", F.from_json("trade", "c string")["c"].alias("c"))
    got = [r[0] for r in df.select(python_conditions_text(F.col("trade"), F.col("c"))).collect()]
    assert got == [str(v) for v in values * 2 + values[:1]]


def test_typed_readers(spark):
    rows = [
        ("189.5", "1715567161369", "['1', '12']"),
        ("1e-05", "-5", "[]"),
        ("None", "None", "None"),
        (" 1.5", "1715567161369.0", "[1, 2]"),
        ("1.123456785", "", '["a", \'b\']'),
        ("123456789012.5", "12345678901234567", "['1',"),
        ("1234567890123", None, None),
        ("NaN", "0", "[ '8' , '24' ]"),
    ]
    df = spark.createDataFrame(rows, "p string, t string, c string")
    got = df.select(
        parse_decimal(F.col("p")), parse_epoch_millis(F.col("t")).cast("long"), parse_list_literal(F.col("c"))
    ).collect()
    D = decimal.Decimal
    assert [r[0] for r in got] == [D("189.5"), D("0.00001"), None, None, D("1.12345679"), D("123456789012.5"), None, None]
    assert [r[1] for r in got] == [1715567161, -1, None, None, None, None, None, 0]
    assert [r[2] for r in got] == [["1", "12"], [], None, None, ["a", "b"], None, None, ["8", "24"]]
