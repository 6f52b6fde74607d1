"""Topic record helpers: decode and check the value once, extract fields, encode, format.

A record value is UTF-8 JSON text of an object with five string fields. It is parsed once
with `from_json`; the five extractors read fields of that one parse, so a record is never
parsed once per column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradewire.functions.pytext import json_string
from tradewire.schemas import RECORD_FIELDS, RECORD_SCHEMA

STRICT_JSON = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}

# Reject reasons, in the order they are tested.
NULL_VALUE = "null_value"
EMPTY_VALUE = "empty_value"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
MISSING_KEY = "missing_key"
REJECT_REASONS = (NULL_VALUE, EMPTY_VALUE, INVALID_JSON, NOT_OBJECT, MISSING_KEY)


def value_text(value: Column) -> Column:
    return value.cast("string")


def parse_record(text: Column, extra_fields: tuple[str, ...] = ()) -> Column:
    """One parse of the record text into a struct of the five fields plus `_corrupt_record`.

    `extra_fields` adds further string fields to the same parse.
    """
    schema = RECORD_SCHEMA
    if extra_fields:
        schema = StructType(
            [f for f in RECORD_SCHEMA.fields if f.name != "_corrupt_record"]
            + [StructField(n, StringType()) for n in extra_fields]
            + [StructField("_corrupt_record", StringType())]
        )
    return F.from_json(text, schema, STRICT_JSON)


def is_json_value(text: Column) -> Column:
    """True when the text is one valid JSON value of any kind (object, array, scalar)."""
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    return F.coalesce(F.size(F.from_json(wrapped, "array<string>", STRICT_JSON)) == 1, F.lit(False))


def has_keys(text: Column, keys) -> Column:
    """True when the JSON object text has every key (present, whatever its value).

    The key list is read once and intersected with the required names."""
    required = F.array(*[F.lit(k) for k in keys])
    found = F.size(F.array_intersect(required, F.json_object_keys(text))) == len(set(keys))
    return F.coalesce(found, F.lit(False))


def record_reject_reason(value: Column, text: Column, parsed: Column) -> Column:
    """Why the table writer rejects a record, or NULL when it is accepted.

    Accepted: JSON null fields (read as SQL NULL), a repeated key (the last wins), extra
    keys, and text after a valid object.
    """
    corrupt = parsed.isNull() | parsed["_corrupt_record"].isNotNull()
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(F.length(value) == 0, F.lit(EMPTY_VALUE))
        .when(corrupt & ~is_json_value(text), F.lit(INVALID_JSON))
        .when(corrupt, F.lit(NOT_OBJECT))
        .when(~has_keys(text, RECORD_FIELDS), F.lit(MISSING_KEY))
    )


def extract_symbol(parsed: Column) -> Column:
    return parsed["symbol"]


def extract_last_price(parsed: Column) -> Column:
    return parsed["last_price"]


def extract_timestamp(parsed: Column) -> Column:
    return parsed["timestamp"]


def extract_volume(parsed: Column) -> Column:
    return parsed["volume"]


def extract_conditions(parsed: Column) -> Column:
    return parsed["trade_conditions"]


def encode_key(symbol: Column) -> Column:
    """Record key: UTF-8 JSON of the symbol, quotes included."""
    return F.encode(json_string(symbol), "UTF-8")


def encode_value(symbol, last_price, timestamp, volume, conditions) -> Column:
    """Record value: UTF-8 JSON object of the five strings, in json.dumps layout."""
    parts = []
    for name, col in zip(RECORD_FIELDS, (symbol, last_price, timestamp, volume, conditions)):
        parts.append(F.concat(F.lit(f'"{name}": '), json_string(col)))
    body = F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))
    return F.encode(body, "UTF-8")


def format_record_line(topic: Column, partition: Column, offset: Column, key: Column, value: Column) -> Column:
    """'topic:partition:offset: key=KEY value=VALUE', bytes decoded as UTF-8, null as None."""
    return F.format_string(
        "%s:%d:%d: key=%s value=%s",
        topic,
        partition,
        offset,
        F.coalesce(key.cast("string"), F.lit("None")),
        F.coalesce(value.cast("string"), F.lit("None")),
    )
