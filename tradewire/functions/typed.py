"""Strict readers from stored text to typed values; unreadable text gives NULL, never an error.

Spark's casts trim white space and accept forms the stored format never uses, so each
reader checks the exact text shape with a regular expression before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewire.schemas import PRICE_TYPE

# Decimal text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
MILLIS_TEXT = r"^-?[0-9]+\z"
# The largest magnitude that fits a timestamp, which counts microseconds in 64 bits.
MOST_MILLIS = ((1 << 63) - 1) // 1000
# A list literal of single- or double-quoted strings. Possessive repeats are matched in a loop,
# so a long list or string needs no deep stack.
_QUOTED = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
LIST_TEXT = r"^\[\s*+(?:" + _QUOTED + r"(?:\s*+,\s*+" + _QUOTED + r")*+)?+\s*+\]\z"


def parse_decimal(text: Column) -> Column:
    """Decimal text (plain or exponent) -> DECIMAL(20,8), rounded to 8 places; NULL otherwise."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(PRICE_TYPE))


def parse_epoch_millis(text: Column) -> Column:
    """Whole epoch milliseconds -> TIMESTAMP (a UTC instant); NULL otherwise."""
    value = text.try_cast("long")
    return F.when(text.rlike(MILLIS_TEXT) & value.between(-MOST_MILLIS, MOST_MILLIS), F.timestamp_millis(value))


def parse_list_literal(text: Column) -> Column:
    """Python/JSON list literal of quoted strings -> ARRAY<STRING>, order and repeats kept."""
    return F.when(
        text.rlike(LIST_TEXT),
        F.from_json(text, "array<string>", {"allowSingleQuotes": "true", "allowBackslashEscapingAnyCharacter": "true"}),
    )
