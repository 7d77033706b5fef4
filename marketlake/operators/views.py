"""Joined views of the store and the USD valuation built on them.

Dimensions (``exchanges``, ``markets``, ``market_config``) are joined to the
facts with plain equi-joins; Spark broadcasts them when their size statistics
are under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
sort-merge join otherwise. No lookup ever multiplies a fact row: every
dimension is unique on its join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import asset_root, to_units, utc_day, value_times_price
from marketlake.operators.asof import (
    day_span,
    price_per_asset,
    price_snapshot,
    roots_of,
    scope_prices,
)

CANDLE_VIEW_COLUMNS = [
    "exchange", "market", "timeOpen", "timeClose", "baseVol", "quoteVol",
    "high", "low", "open", "close", "baseAsset",
]
BOOK_VIEW_COLUMNS = [
    "exchange", "market", "TimeStamp", "side", "rate", "qty", "baseAsset", "quoteAsset",
]


def _markets(markets: DataFrame) -> DataFrame:
    return markets.select(
        F.col("ID").alias("_mid"),
        F.col("exchangeID").alias("_xid"),
        F.col("name").alias("market"),
        F.col("base").alias("baseAsset"),
        F.col("quote").alias("quoteAsset"),
    )


def _exchanges(exchanges: DataFrame) -> DataFrame:
    return exchanges.select(F.col("ID").alias("_eid"), F.col("name").alias("exchange"))


def _config(config: DataFrame) -> DataFrame:
    return config.select(
        F.col("marketID").alias("_cid"),
        F.col("baseConversionFactor").alias("_bcf"),
        F.col("quoteConversionFactor").alias("_qcf"),
    )


def candle_facts(candles, markets, config, exchanges=None) -> DataFrame:
    """Candles with market, exchange and asset names and volumes in units.

    All lookups are left joins: a candle whose market is unknown keeps its
    row with NULL names. Config is matched on the candle's own marketID, and
    every bar is scaled by the current factor whatever its date.
    """
    m = _markets(markets)
    c = _config(config)
    out = candles.join(m, candles["marketID"] == m["_mid"], "left").join(
        c, candles["marketID"] == c["_cid"], "left"
    )
    if exchanges is not None:
        e = _exchanges(exchanges)
        out = out.join(e, out["_xid"] == e["_eid"], "left")
    else:
        out = out.withColumn("exchange", F.lit(None).cast("string"))
    return out.select(
        *candles.columns,
        "exchange",
        "market",
        "baseAsset",
        "quoteAsset",
        F.col("_mid").isNotNull().alias("known_market"),
        to_units("baseVolume", "_bcf").alias("baseVol"),
        to_units("quoteVolume", "_qcf").alias("quoteVol"),
    )


def candle_view(candles, markets, config, exchanges) -> DataFrame:
    """Candles with exchange, market and base asset names; rates stay in atoms."""
    return candle_facts(candles, markets, config, exchanges).select(*CANDLE_VIEW_COLUMNS)


def book_view(books, markets, exchanges) -> DataFrame:
    """Order-book levels with exchange, market, base and quote names, in atoms.

    The exchange is matched on the market's own exchangeID, so the number of
    stored exchanges never changes the row count.
    """
    m = _markets(markets)
    e = _exchanges(exchanges)
    out = books.join(m, books["marketID"] == m["_mid"], "left").join(
        e, F.col("_xid") == e["_eid"], "left"
    )
    return out.select(*BOOK_VIEW_COLUMNS)


def convert_value_usd(
    data: DataFrame,
    metrics: DataFrame,
    time_col: str = "timeOpen",
    asset_col: str = "baseAsset",
    value_col: str = "baseVol",
    mode: str = "snapshot",
    span_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``<value_col>USD``: the value times its asset root's USD price.

    Prices are scoped to the roots present and to the UTC days from the
    earliest to the latest ``time_col`` (of ``span_from`` when given, else of
    ``data``). ``mode='snapshot'`` takes the latest price date at or before
    the row's time and the root's price on that date, NULL when the root has
    none then; ``mode='per_asset'`` takes the root's own latest usable price.
    Exactly one output row per input row.
    """
    rooted = data.withColumn("_root", asset_root(asset_col))
    span_src = span_from if span_from is not None else data
    first_day, last_day = day_span(span_src, time_col)
    roots = roots_of(data.where(F.col(asset_col).isNotNull()), asset_col)
    scoped = scope_prices(metrics, roots, first_day, last_day)
    if mode == "snapshot":
        priced = price_snapshot(rooted, time_col, "_root", scoped, last_day)
    elif mode == "per_asset":
        priced = price_per_asset(rooted, time_col, "_root", scoped)
    else:
        raise ValueError(f"unknown pricing mode {mode!r}")
    return priced.select(
        *data.columns, value_times_price(value_col, "price").alias(f"{value_col}USD")
    )


def daily_sum(df: DataFrame, keys: list[str], value_col: str, time_col: str = "timeOpen") -> DataFrame:
    """Sum a value per UTC day and keys; rows with a NULL key are dropped.

    A group whose values are all NULL sums to 0.0; only observed groups
    appear. Spark aggregates partially before the shuffle.
    """
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    return kept.groupBy(utc_day(time_col).alias("day"), *keys).agg(
        F.coalesce(F.sum(value_col), F.lit(0.0)).alias(value_col)
    )


def attach_value(candles, markets, config, metrics) -> DataFrame:
    """Original candle rows plus ``baseVolUSD`` (snapshot pricing), one per row.

    Orphan candles keep their row with NULL; the price span comes from the
    candles whose market is known.
    """
    facts = candle_facts(candles, markets, config)
    known = facts.where(F.col("known_market"))
    valued = convert_value_usd(facts, metrics, span_from=known)
    return valued.select(*candles.columns, "baseVolUSD")


def asof_prices(candles, markets, metrics, mode: str = "snapshot") -> DataFrame:
    """Each known-market candle with its root, matched price date and price."""
    m = markets.select(F.col("ID").alias("_mid"), asset_root("base").alias("root"))
    rows = candles.join(m, candles["marketID"] == m["_mid"], "inner").select(
        "marketID", "timeOpen", "root"
    )
    first_day, last_day = day_span(rows, "timeOpen")
    scoped = scope_prices(metrics, rows.select("root"), first_day, last_day)
    if mode == "snapshot":
        out = price_snapshot(rows, "timeOpen", "root", scoped, last_day)
    else:
        out = price_per_asset(rows, "timeOpen", "root", scoped)
    return out.select("marketID", "timeOpen", "root", "price_date", "price")
