"""Flatten accepted responses into rows.

Inputs are the typed, de-duplicated responses of
``marketlake.sources.payloads``. Every flattening keeps the 0-based list
position ``pos``: "first" and "last" in this package are always ordered by
``(fetched_at, payload_id, pos)``, never by arrival in a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import decode_side


def parse_assets(config: DataFrame) -> DataFrame:
    """One row per asset of each config response: id, symbol, conversionFactor."""
    return config.select(
        "payload_id", "exchange", "fetched_at", F.posexplode("assets").alias("pos", "a")
    ).select(
        "payload_id",
        "exchange",
        "fetched_at",
        "pos",
        F.col("a.id").alias("id"),
        F.col("a.symbol").alias("symbol"),
        F.col("a.conversionFactor").alias("conversionFactor"),
    )


def parse_markets(config: DataFrame) -> DataFrame:
    """One row per listed market with its raw asset ids and trading parameters."""
    return config.select(
        "payload_id", "exchange", "fetched_at", F.posexplode("markets").alias("pos", "m")
    ).select(
        "payload_id",
        "exchange",
        "fetched_at",
        "pos",
        F.col("m.name").alias("name"),
        F.col("m.base").alias("base_id"),
        F.col("m.quote").alias("quote_id"),
        *[F.col(f"m.{c}").alias(c) for c in ("epochlen", "lotsize", "parcelSize", "ratestep")],
    )


def _asset_of(assets: Column, asset_id: Column) -> Column:
    """The first asset of the same response whose id equals ``asset_id``."""
    return F.try_element_at(F.filter(assets, lambda a: a["id"] == asset_id), F.lit(1))


def resolve_assets(config: DataFrame) -> DataFrame:
    """Listed markets with base and quote ids replaced by the response's symbols.

    The lookup runs inside each response row, against that response's own
    asset list, so it needs no join or shuffle. An id absent from the list
    gives NULL symbol and factor and ``resolved = false``.
    """
    resolved = F.transform(
        "markets",
        lambda m: F.struct(
            m["name"].alias("name"),
            _asset_of(F.col("assets"), m["base"]).alias("b"),
            _asset_of(F.col("assets"), m["quote"]).alias("q"),
            m["epochlen"].alias("epochlen"),
            m["lotsize"].alias("lotsize"),
            m["parcelSize"].alias("parcelSize"),
            m["ratestep"].alias("ratestep"),
        ),
    )
    return config.select(
        "payload_id", "exchange", "fetched_at", F.posexplode(resolved).alias("pos", "m")
    ).select(
        "payload_id",
        "exchange",
        "fetched_at",
        "pos",
        F.col("m.name").alias("name"),
        F.col("m.b.symbol").alias("base"),
        F.col("m.q.symbol").alias("quote"),
        F.col("m.b.conversionFactor").alias("baseConversionFactor"),
        F.col("m.q.conversionFactor").alias("quoteConversionFactor"),
        (F.col("m.b").isNotNull() & F.col("m.q").isNotNull()).alias("resolved"),
        F.col("m.epochlen").alias("epochlen"),
        F.col("m.lotsize").alias("lotsize"),
        F.col("m.parcelSize").alias("parcelSize"),
        F.col("m.ratestep").alias("ratestep"),
    )


def parse_orders(books: DataFrame) -> DataFrame:
    """One row per order: rate, qty and the raw integer side, with its position."""
    return books.select(
        "payload_id", "exchange", "base", "quote", "fetched_at", F.posexplode("orders").alias("pos", "o")
    ).select(
        "payload_id",
        "exchange",
        "base",
        "quote",
        "fetched_at",
        "pos",
        F.col("o.rate").alias("rate"),
        F.col("o.qty").alias("qty"),
        F.col("o.side").alias("side"),
    )


def decode_sides(orders: DataFrame) -> DataFrame:
    """Orders with the side as text next to the raw value."""
    return orders.select("payload_id", "pos", "side", decode_side("side").alias("side_text"))


def book_levels(books: DataFrame) -> DataFrame:
    """Collapse each response's orders into price levels.

    Per ``(payload_id, rate)``: the summed quantity, and the side of the order
    listed first at that rate, so a buy and a sell at one rate merge into one
    level; a sum beyond 64 bits is NULL. ``books`` is already clustered by payload_id (its de-duplication
    shuffled on it), so this aggregation adds no second shuffle.
    """
    orders = parse_orders(books)
    return orders.groupBy("payload_id", "rate").agg(
        F.first("exchange").alias("exchange"),
        F.first("base").alias("base"),
        F.first("quote").alias("quote"),
        F.first("fetched_at").alias("fetched_at"),
        F.try_sum("qty").alias("qty"),
        F.min_by(decode_side("side"), F.col("pos")).alias("side"),
    ).select("payload_id", "exchange", "base", "quote", "fetched_at", "rate", "qty", "side")


def parse_candles(candles: DataFrame) -> DataFrame:
    """One row per bar index of each candle response, arrays under their own names."""
    return candles.select(
        "payload_id",
        "exchange",
        "base",
        "quote",
        "period",
        "fetched_at",
        F.posexplode("bars").alias("pos", "b"),
    ).select(
        "payload_id",
        "exchange",
        "base",
        "quote",
        "period",
        "fetched_at",
        "pos",
        *[F.col(f"b.{name}").alias(name) for name in schemas.CANDLE_ARRAYS],
    )


def map_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep and rename columns by ``{input: output}``, in mapping order.

    A mapped input column that ``df`` lacks raises before any output.
    """
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise KeyError(f"{missing[0]} key not found")
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


# parse_candles output -> stored candle names, stamps still in epoch ms.
CANDLE_MAPPING = {"payload_id": "payload_id", "pos": "pos", **schemas.CANDLE_COLUMNS}
