"""Schemas of the four shapes a trade takes: frame, topic record, stored row, typed row."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Keys a feed trade must carry.
FEED_KEYS = ("s", "p", "t", "v", "c")
RECORD_FIELDS = ("symbol", "last_price", "timestamp", "volume", "trade_conditions")

# Partition column of tables that are written by UTC day of ingestion.
INGEST_DAY = "ingest_day"
PRICE_TOPIC = "price"

# A frame's top level: the trade array is kept as raw JSON elements so that each
# trade can be checked on its own.
FRAME_SCHEMA = StructType(
    [
        StructField("data", ArrayType(StringType())),
        StructField("type", StringType()),
        StructField("_corrupt_record", StringType()),
    ]
)

# One trade inside a frame; numbers and the condition array are read as text so that
# `100` stays `100` and a null stays distinguishable from a missing key.
FEED_TRADE_SCHEMA = StructType([StructField(k, StringType()) for k in FEED_KEYS])

# The envelope a topic source yields (the Kafka source's columns).
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# The record value: five strings; the corrupt-record column flags text that is not an object.
RECORD_SCHEMA = StructType(
    [StructField(f, StringType()) for f in RECORD_FIELDS]
    + [StructField("_corrupt_record", StringType())]
)

# The stored trade table: five nullable strings.
TRADE_TABLE_SCHEMA = StructType([StructField(f, StringType()) for f in RECORD_FIELDS])

PRICE_TYPE = DecimalType(20, 8)
SUM_TYPE = DecimalType(30, 8)
