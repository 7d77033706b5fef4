"""Jobs over landed responses: validation, flattening and collection health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import functions as fn
from marketlake.operators import parsing
from marketlake.sources import payloads as pl
from marketlake.sources.tables import Tables


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).read_payloads()


def read_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with its read error; NULL means accepted."""
    return pl.read_payloads(_payloads(spark, tables_dir))


def validate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First validation error per distinct payload_id, NULL when valid."""
    return pl.validate_keys(_payloads(spark, tables_dir))


def parse_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asset rows of every valid config response."""
    return parsing.parse_assets(pl.config_responses(_payloads(spark, tables_dir)))


def parse_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market rows of every valid config response, asset ids still raw."""
    return parsing.parse_markets(pl.config_responses(_payloads(spark, tables_dir)))


def resolve_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed markets with symbols and conversion factors from their own response."""
    return parsing.resolve_assets(pl.config_responses(_payloads(spark, tables_dir))).select(
        "payload_id", "exchange", "fetched_at", "pos", "name", "base", "quote",
        "baseConversionFactor", "quoteConversionFactor", "resolved",
    )


def parse_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows of every valid order-book response."""
    return parsing.parse_orders(pl.orderbook_responses(_payloads(spark, tables_dir)))


def decode_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and text side of every parsed order."""
    return parsing.decode_sides(parse_orders(spark, tables_dir))


def book_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price levels of every valid order-book response."""
    return parsing.book_levels(pl.orderbook_responses(_payloads(spark, tables_dir)))


def parse_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar rows of every valid candle response, of any period."""
    return parsing.parse_candles(pl.candle_responses(_payloads(spark, tables_dir)))


def map_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed candle arrays renamed to the stored candle columns, values unchanged."""
    return parsing.map_columns(parse_candles(spark, tables_dir), parsing.CANDLE_MAPPING)


def from_epoch_ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle start and end stamps as UTC timestamps."""
    return parse_candles(spark, tables_dir).select(
        "payload_id",
        "pos",
        fn.from_epoch_ms("startStamps").alias("timeOpen"),
        fn.from_epoch_ms("endStamps").alias("timeClose"),
    )


def to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture times written as naive and as +05:30 text, parsed back to UTC."""
    p = _payloads(spark, tables_dir)
    naive = F.date_format("fetched_at", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    shifted = F.col("fetched_at") + F.expr("INTERVAL 5 HOURS 30 MINUTES")
    zoned = F.concat(F.date_format(shifted, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+05:30"))
    return p.select(
        "payload_id",
        "fetched_at",
        fn.to_utc(naive).alias("parsed_naive"),
        fn.to_utc(zoned).alias("parsed_zoned"),
    )


def dedupe_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct response, the landing with the smallest payload_id."""
    return pl.dedupe_payloads(_payloads(spark, tables_dir))


def payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of each exchange's accepted responses, with its JSON types and first and last appearance.

    A field is named by its path: ``$.markets[].name`` is the name of any listed
    market. A new path, a new type or a path no longer seen tells that an API
    changed. Each body is reduced to its distinct fields before any shuffle.
    """
    fields = pl.decode(
        _payloads(spark, tables_dir).select("payload_id", "exchange", "endpoint", "fetched_at", "status", "body"),
        {"fields": lambda v: F.when(v.isNotNull(), pl.field_types(v, F.col("body")))},
    ).where("read_error IS NULL").select("payload_id", "exchange", "endpoint", "fetched_at", "fields").dropDuplicates(["payload_id"])
    found = fields.select("exchange", "endpoint", "fetched_at", F.explode("fields").alias("field"))
    counted = found.groupBy("exchange", "endpoint", "field").agg(
        F.count(F.lit(1)).alias("responses"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")
    )
    return counted.select(
        "exchange", "endpoint", F.expr("substring(field, instr(field, ' ') + 1)").alias("path"), F.substring_index("field", " ", 1).alias("type"),
        "responses", "first_seen", "last_seen",
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses landed, accepted and unreachable per collection run and endpoint.

    Flags are computed before any shuffle, so only small rows move: first one
    row per payload_id, then the per-run counts.
    """
    t = Tables(spark, tables_dir)
    flags = pl.accepted_flag(t.read_payloads()).select(
        "payload_id", "run_id", "endpoint", "accepted", F.col("status").isNull().alias("unreachable")
    )
    once = flags.dropDuplicates(["payload_id"])
    counts = once.groupBy("run_id", "endpoint").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted"),
        F.count(F.when(F.col("unreachable"), F.lit(1))).alias("unreachable"),
    )
    runs = t.read("collection_runs").select(F.col("run_id").alias("_rid"), "started_at")
    out = counts.join(runs, counts["run_id"] == runs["_rid"], "left")
    return out.select("run_id", "started_at", "endpoint", "responses", "accepted", "unreachable")
