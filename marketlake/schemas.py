"""Declared schemas of the stored tables, the landed inputs and the payload bodies.

Every table is read with its schema, never inferred, so an empty or partitioned
folder reads the same way as a populated single file.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# --- stored tables -----------------------------------------------------------

EXCHANGES = _struct(("ID", LongType()), ("name", StringType()))

MARKETS = _struct(
    ("ID", LongType()),
    ("exchangeID", LongType()),
    ("name", StringType()),
    ("base", StringType()),
    ("quote", StringType()),
)

MARKET_CONFIG = _struct(
    ("marketID", LongType()),
    ("epochlen", LongType()),
    ("lotsize", LongType()),
    ("parcelSize", LongType()),
    ("ratestep", LongType()),
    ("baseConversionFactor", LongType()),
    ("quoteConversionFactor", LongType()),
    ("LastUpdated", TimestampType()),
)

BOOKS = _struct(
    ("marketID", LongType()),
    ("TimeStamp", TimestampType()),
    ("side", StringType()),
    ("rate", LongType()),
    ("qty", LongType()),
)

CANDLES = _struct(
    ("marketID", LongType()),
    ("timeOpen", TimestampType()),
    ("timeClose", TimestampType()),
    ("baseVolume", LongType()),
    ("quoteVolume", LongType()),
    ("high", LongType()),
    ("low", LongType()),
    ("open", LongType()),
    ("close", LongType()),
)

STORED = {
    "exchanges": EXCHANGES,
    "markets": MARKETS,
    "market_config": MARKET_CONFIG,
    "books": BOOKS,
    "candles": CANDLES,
}

# Unique keys of the stored tables; books has none.
KEYS = {
    "exchanges": ["name"],
    "markets": ["exchangeID", "name", "base", "quote"],
    "market_config": ["marketID"],
    "books": [],
    "candles": ["marketID", "timeOpen"],
}

# Columns that must not be NULL in each stored table (all but none).
REQUIRED = {name: list(schema.names) for name, schema in STORED.items()}

# Extra columns the store keeps on disk. Books are partitioned by snapshot day,
# candles by the month of the bar; candles also remember which response wrote
# each bar so that a newer response always wins, whatever the arrival order.
BOOKS_PARTITION = "snapshot_day"
CANDLES_PARTITION = "open_month"
CANDLES_ON_DISK = StructType(
    list(CANDLES.fields)
    + [
        StructField("fetched_at", TimestampType(), True),
        StructField("payload_id", LongType(), True),
    ]
)

REJECTS = _struct(
    ("payload_id", LongType()),
    ("pos", IntegerType()),
    ("exchange", StringType()),
    ("endpoint", StringType()),
    ("fetched_at", TimestampType()),
    ("reason", StringType()),
)

# One row each time a micro-batch of the stream wrote a landed response.
WRITE_LOG = _struct(("batch_id", LongType()), ("payload_id", LongType()), ("written_at", TimestampType()))

# Rows of a merged store whose market that store itself doesn't know.
MERGE_REJECTS = _struct(("table", StringType()), ("marketID", LongType()), ("time", TimestampType()))

# --- landed inputs -------------------------------------------------------------

PAYLOADS = _struct(
    ("payload_id", LongType()),
    ("run_id", LongType()),
    ("exchange", StringType()),
    ("endpoint", StringType()),
    ("base", StringType()),
    ("quote", StringType()),
    ("period", StringType()),
    ("fetched_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

COLLECTION_RUNS = _struct(
    ("run_id", LongType()),
    ("started_at", TimestampType()),
    ("exchanges", StringType()),
    ("candle_period", StringType()),
    ("sleep_seconds", DoubleType()),
)

ASSET_METRICS = _struct(
    ("asset", StringType()),
    ("time", TimestampType()),
    ("PriceUSD", DoubleType()),
    ("ReferenceRateUSD", DoubleType()),
)

INPUTS = {
    "payloads": PAYLOADS,
    "collection_runs": COLLECTION_RUNS,
    "asset_metrics": ASSET_METRICS,
}

ALL_TABLES = {**STORED, **INPUTS, "rejects": REJECTS, "write_log": WRITE_LOG, "merge_rejects": MERGE_REJECTS}

# --- payload bodies, as typed extraction targets ---------------------------------

ASSET_ELEMENT = "struct<id:bigint,symbol:string,unitinfo:struct<conventional:struct<conversionFactor:bigint>>>"
MARKET_ELEMENT = (
    "struct<name:string,base:bigint,quote:bigint,epochlen:bigint,lotsize:bigint,"
    "parcelSize:bigint,ratestep:bigint>"
)
ORDER_ELEMENT = "struct<rate:bigint,qty:bigint,side:int>"

# The eight parallel candle arrays, in the order of the stored candle columns.
CANDLE_ARRAYS = [
    "startStamps",
    "endStamps",
    "matchVolumes",
    "quoteVolumes",
    "highRates",
    "lowRates",
    "startRates",
    "endRates",
]

# Candle array name -> stored candle column.
CANDLE_COLUMNS = {
    "startStamps": "timeOpen",
    "endStamps": "timeClose",
    "matchVolumes": "baseVolume",
    "quoteVolumes": "quoteVolume",
    "highRates": "high",
    "lowRates": "low",
    "startRates": "open",
    "endRates": "close",
}
