"""Reports over a folder of tables: views, USD valuation and daily volume.

Every function takes the session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected except the two-value day span that
scopes the price scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import asset_root, nan_to_null, to_units, utc_day, utc_midnight
from marketlake.operators import views
from marketlake.operators.asof import day_span, price_per_asset, price_snapshot, scope_prices, usable
from marketlake.sources.tables import Tables


def candle_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles with exchange, market and base names; volumes in units, rates raw."""
    t = Tables(spark, tables_dir)
    return views.candle_view(t.read("candles"), t.read("markets"), t.read("market_config"), t.read("exchanges"))


def book_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-book levels with exchange, market and asset names, in atoms."""
    t = Tables(spark, tables_dir)
    return views.book_view(t.read("books"), t.read("markets"), t.read("exchanges"))


def convert_value_usd(spark: SparkSession, tables_dir: str, mode: str = "snapshot") -> DataFrame:
    """candle_view rows plus ``baseVolUSD`` priced at the latest price date."""
    t = Tables(spark, tables_dir)
    view = candle_view(spark, tables_dir)
    return views.convert_value_usd(view, t.read("asset_metrics"), mode=mode)


def daily_usd_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USD value of base volume per UTC day and market name, across exchanges."""
    return views.daily_sum(convert_value_usd(spark, tables_dir), ["market"], "baseVolUSD")


def daily_usd_volume_per_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report with each bar priced at its own root's latest price."""
    valued = convert_value_usd(spark, tables_dir, mode="per_asset")
    return views.daily_sum(valued, ["market"], "baseVolUSD")


def daily_usd_volume_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report split by exchange as well as market name."""
    return views.daily_sum(convert_value_usd(spark, tables_dir), ["exchange", "market"], "baseVolUSD")


def daily_quote_volume_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """USD value of quote volume per UTC day and market, priced at the quote root."""
    t = Tables(spark, tables_dir)
    facts = views.candle_facts(t.read("candles"), t.read("markets"), t.read("market_config"))
    known = facts.where(F.col("known_market"))
    valued = views.convert_value_usd(
        known, t.read("asset_metrics"), asset_col="quoteAsset", value_col="quoteVol"
    )
    return views.daily_sum(valued, ["market"], "quoteVolUSD")


def attach_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candle row, unchanged, plus its ``baseVolUSD``."""
    t = Tables(spark, tables_dir)
    return views.attach_value(t.read("candles"), t.read("markets"), t.read("market_config"), t.read("asset_metrics"))


def asof_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known-market candle with the latest scoped price date and its root's price."""
    t = Tables(spark, tables_dir)
    return views.asof_prices(t.read("candles"), t.read("markets"), t.read("asset_metrics"))


def asof_join_per_asset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known-market candle with its own root's latest usable price."""
    t = Tables(spark, tables_dir)
    return views.asof_prices(t.read("candles"), t.read("markets"), t.read("asset_metrics"), "per_asset")


def _known_candles(t: Tables) -> DataFrame:
    m = t.read("markets").select(F.col("ID").alias("_mid"), asset_root("base").alias("root"))
    c = t.read("candles")
    return c.join(m, c["marketID"] == m["_mid"], "inner").drop("_mid")


def scope_prices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily prices of the candle roots within the candles' UTC day span."""
    t = Tables(spark, tables_dir)
    known = _known_candles(t)
    first_day, last_day = day_span(known, "timeOpen")
    return scope_prices(t.read("asset_metrics"), known.select("root"), first_day, last_day)


def distinct_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct base roots of the stored candles of known markets."""
    return _known_candles(Tables(spark, tables_dir)).select("root").distinct()


def time_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest candle open time, orphans included."""
    c = Tables(spark, tables_dir).read("candles")
    return c.agg(F.min("timeOpen").alias("start"), F.max("timeOpen").alias("end"))


def value_times_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base volume in units times the same-day USD price of the base root."""
    t = Tables(spark, tables_dir)
    known = _known_candles(t)
    cfg = t.read("market_config").select(F.col("marketID").alias("_cid"), F.col("baseConversionFactor").alias("_f"))
    px = t.read("asset_metrics").select(
        F.col("asset").alias("_pa"), F.col("time").alias("_pt"), nan_to_null("PriceUSD").alias("price")
    ).dropDuplicates(["_pa", "_pt"])
    rows = known.join(cfg, known["marketID"] == cfg["_cid"], "left").withColumn(
        "baseVol", to_units("baseVolume", "_f")
    )
    out = rows.join(
        px, (rows["root"] == px["_pa"]) & (utc_midnight(rows["timeOpen"]) == px["_pt"]), "left"
    )
    return out.select("marketID", "timeOpen", "baseVol", "price", (F.col("baseVol") * F.col("price")).alias("baseVolUSD"))


def price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root and UTC day pairs that trade but have no usable price that day."""
    t = Tables(spark, tables_dir)
    known = _known_candles(t)
    traded = known.groupBy("root", utc_day("timeOpen").alias("day")).agg(F.count(F.lit(1)).alias("candles"))
    priced = usable(t.read("asset_metrics")).select(F.col("asset").alias("_a"), utc_day("time").alias("_d"))
    return traded.join(
        priced, (traded["root"] == priced["_a"]) & (traded["day"] == priced["_d"]), "left_anti"
    )


def book_depth_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored snapshot: buy and sell depth in base units and total depth in USD.

    Exactly repeated levels count once. Books are the largest table: they are
    de-duplicated and summed per snapshot first, and only the per-snapshot
    rows meet the dimensions and prices. Books are clustered once by
    (marketID, TimeStamp); a repeated level shares its snapshot, so that one
    shuffle serves both the de-duplication and the per-snapshot sum, and a
    hot market still spreads over its snapshots.
    """
    t = Tables(spark, tables_dir)
    mk = t.read("markets").select(F.col("ID").alias("_mid"), asset_root("base").alias("root"))
    books = t.read("books")
    known = books.join(mk, books["marketID"] == mk["_mid"], "left_semi")
    levels = known.repartition("marketID", "TimeStamp").distinct()
    snaps = levels.groupBy("marketID", "TimeStamp").agg(
        F.coalesce(F.sum(F.when(F.col("side") == "buy", F.col("qty"))), F.lit(0)).alias("_buy"),
        F.coalesce(F.sum(F.when(F.col("side") == "sell", F.col("qty"))), F.lit(0)).alias("_sell"),
    )
    cfg = t.read("market_config").select(F.col("marketID").alias("_cid"), F.col("baseConversionFactor").alias("_f"))
    rows = (
        snaps.join(mk, snaps["marketID"] == mk["_mid"], "inner")
        .join(cfg, F.col("marketID") == cfg["_cid"], "left")
        .select(
            "marketID", "TimeStamp", "root",
            to_units("_buy", "_f").alias("buy_units"),
            to_units("_sell", "_f").alias("sell_units"),
        )
    )
    priced = price_per_asset(rows, "TimeStamp", "root", t.read("asset_metrics"))
    return priced.select(
        "marketID", "TimeStamp", "buy_units", "sell_units",
        ((F.col("buy_units") + F.col("sell_units")) * F.col("price")).alias("depth_usd"),
    )


def daily_book_depth_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average USD depth of each market's order-book snapshots per UTC day.

    Compares liquidity with traded volume on the daily report's grain. Built on
    ``book_depth_usd``, so books are reduced to one row per snapshot before
    anything else; the day grouping then runs on those rows with partial
    aggregation, and the names come from the two small dimension tables.
    ``snapshots`` counts the day's snapshots, ``priced_snapshots`` those with
    a USD depth; ``avg_depth_usd`` averages the priced ones (NULL if none).
    """
    t = Tables(spark, tables_dir)
    per_day = book_depth_usd(spark, tables_dir).groupBy(utc_day("TimeStamp").alias("day"), "marketID").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count("depth_usd").alias("priced_snapshots"),
        F.avg("depth_usd").alias("avg_depth_usd"),
    )
    return _with_market_names(t, per_day).select(
        "day", "marketID", "exchange", "market", "snapshots", "priced_snapshots", "avg_depth_usd"
    )


def book_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best bid, best ask and their spread in basis points per stored snapshot.

    Rates stay in atoms; the spread is relative to the mid rate, so it needs
    no conversion. A snapshot with one side empty, or a zero mid rate, has
    NULL spread; a crossed book (bid at or above ask) keeps its negative or
    zero spread.
    The max/min aggregation is keyed by snapshot and runs partially before
    the shuffle, so only one row per snapshot and task crosses the network.
    """
    books = Tables(spark, tables_dir).read("books")
    snaps = books.groupBy("marketID", "TimeStamp").agg(
        F.max(F.when(F.col("side") == "buy", F.col("rate"))).alias("best_bid"),
        F.min(F.when(F.col("side") == "sell", F.col("rate"))).alias("best_ask"),
    )
    mid = (F.col("best_bid") + F.col("best_ask")) / F.lit(2.0)
    return snaps.withColumn(
        "spread_bps", F.try_divide((F.col("best_ask") - F.col("best_bid")) * F.lit(10000.0), mid)
    )


def market_overview(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Every stored market with its last rate, daily change, recent USD volume and best bid and ask.

    ``change`` compares the last close with that of the bar opened exactly one
    day earlier. ``volume_usd`` covers the bars opened less than ``days`` before
    the newest bar of all markets. Markets without bars or books have NULLs there.
    Facts are reduced to one row per market before they meet the markets.
    """
    t = Tables(spark, tables_dir)
    facts = views.candle_facts(t.read("candles"), t.read("markets"), t.read("market_config"))
    newest = t.read("candles").agg(F.max("timeOpen").alias("_newest"))
    valued = views.convert_value_usd(facts, t.read("asset_metrics")).join(newest, F.lit(True))
    recent = F.col("timeOpen") > F.col("_newest") - F.make_dt_interval(F.lit(days))
    bars = valued.groupBy("marketID").agg(
        F.max(F.struct("timeOpen", "close")).alias("last"), F.coalesce(F.sum(F.when(recent, F.col("baseVolUSD"))), F.lit(0.0)).alias("volume_usd")
    ).select("marketID", F.col("last.timeOpen").alias("last_open"), F.col("last.close").alias("last_rate"), "volume_usd")
    day_before = t.read("candles").select("marketID", (F.col("timeOpen") + F.make_dt_interval(F.lit(1))).alias("last_open"), F.col("close").alias("_before"))
    books = book_spread(spark, tables_dir).groupBy("marketID").agg(F.max(F.struct("TimeStamp", "best_bid", "best_ask")).alias("book"))
    found = bars.join(day_before, ["marketID", "last_open"], "left").join(books, "marketID", "full")
    named = _with_market_names(t, t.read("markets").select(F.col("ID").alias("marketID")))
    return named.select("marketID", "exchange", "market").join(found, "marketID", "left").select(
        F.col("marketID").alias("ID"), "exchange", "market", "last_open", "last_rate",
        (F.try_divide(F.col("last_rate").cast("double"), F.col("_before").cast("double")) - 1).alias("change"), "volume_usd",
        F.col("book.TimeStamp").alias("book_time"), "book.best_bid", "book.best_ask",
    )


def candle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC days without a stored bar inside each market's span of bars.

    The store keeps one bar period (24h), so every day between a market's
    first and last stored bar should hold one; the missing days are
    collection holes to refetch. Markets absent from ``markets`` are reported
    too, with NULL names. The expected days are generated from each market's
    two-value span (one row per market after partial aggregation) and
    anti-joined with the bars on (market, day), so a market with a long
    history spreads over many shuffle keys.
    """
    t = Tables(spark, tables_dir)
    bars = t.read("candles").select("marketID", utc_day("timeOpen").alias("day"))
    spans = bars.groupBy("marketID").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    expected = spans.select(
        "marketID", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    gaps = expected.join(bars, ["marketID", "day"], "left_anti")
    return _with_market_names(t, gaps).select("marketID", "exchange", "market", "day")


def _with_market_names(t: Tables, df: DataFrame) -> DataFrame:
    """Add ``exchange`` and ``market`` names by ``marketID``; unknown IDs get NULL."""
    m = t.read("markets").select(F.col("ID").alias("_mid"), F.col("name").alias("market"), "exchangeID")
    e = t.read("exchanges").select(F.col("ID").alias("_eid"), F.col("name").alias("exchange"))
    named = df.join(m, df["marketID"] == m["_mid"], "left")
    return named.join(e, named["exchangeID"] == e["_eid"], "left")


# Oracle for the flagship report, in DuckDB SQL over the tables registered as
# views under their names. Days are UTC dates; NaN prices count as missing.
DAILY_USD_VOLUME_SQL = """
WITH cv AS (
  SELECT m.name AS market, c.timeOpen AS t, m.base AS baseAsset,
         CASE WHEN mc.baseConversionFactor IS NULL OR mc.baseConversionFactor = 0 THEN NULL
              ELSE c.baseVolume::DOUBLE / mc.baseConversionFactor END AS baseVol
  FROM candles c
  LEFT JOIN markets m ON m.ID = c.marketID
  LEFT JOIN market_config mc ON mc.marketID = c.marketID
),
span AS (SELECT min(timezone('UTC', t))::DATE AS d0, max(timezone('UTC', t))::DATE AS d1 FROM cv),
roots AS (SELECT DISTINCT split_part(baseAsset, '.', 1) AS root FROM cv WHERE baseAsset IS NOT NULL),
scoped AS (
  SELECT a.asset, a.time, CASE WHEN isnan(a.PriceUSD) THEN NULL ELSE a.PriceUSD END AS price
  FROM asset_metrics a, span
  WHERE a.asset IN (SELECT root FROM roots)
    AND timezone('UTC', a.time)::DATE BETWEEN span.d0 AND span.d1
),
dates AS (SELECT DISTINCT time AS pd FROM scoped),
matched AS (
  SELECT cv.*, (SELECT max(pd) FROM dates WHERE pd <= cv.t) AS price_date FROM cv
),
valued AS (
  SELECT m.market, timezone('UTC', m.t)::DATE AS day, m.baseVol * s.price AS v
  FROM matched m
  LEFT JOIN scoped s ON s.asset = split_part(m.baseAsset, '.', 1) AND s.time = m.price_date
)
SELECT day, market, coalesce(sum(v), 0.0) AS baseVolUSD
FROM valued WHERE market IS NOT NULL
GROUP BY day, market
"""

_VALUED = DAILY_USD_VOLUME_SQL[: DAILY_USD_VOLUME_SQL.index("SELECT day, market")]

# The same overview; bars are valued by the statements of the daily report.
MARKET_OVERVIEW_SQL = _VALUED.replace("SELECT m.name AS market,", "SELECT m.name AS market, c.marketID,").replace("SELECT m.market,", "SELECT m.market, m.marketID, m.t,") + """,
volume AS (
  SELECT marketID, coalesce(sum(v) FILTER (t > (SELECT max(timeOpen) FROM candles) - INTERVAL 7 DAY), 0.0) AS volume_usd
  FROM valued GROUP BY marketID
),
last AS (SELECT * FROM candles QUALIFY row_number() OVER (PARTITION BY marketID ORDER BY timeOpen DESC) = 1),
book AS (
  SELECT marketID, TimeStamp, max(rate) FILTER (side = 'buy') AS best_bid, min(rate) FILTER (side = 'sell') AS best_ask
  FROM (SELECT * FROM books QUALIFY TimeStamp = max(TimeStamp) OVER (PARTITION BY marketID)) GROUP BY ALL
)
SELECT m.ID, e.name AS exchange, m.name AS market, l.timeOpen AS last_open, l.close AS last_rate,
       l.close::DOUBLE / nullif(p.close, 0) - 1 AS change, v.volume_usd, b.TimeStamp AS book_time, b.best_bid, b.best_ask
FROM markets m LEFT JOIN exchanges e ON e.ID = m.exchangeID LEFT JOIN last l ON l.marketID = m.ID
LEFT JOIN candles p ON p.marketID = m.ID AND p.timeOpen = l.timeOpen - INTERVAL 1 DAY
LEFT JOIN volume v ON v.marketID = m.ID LEFT JOIN book b ON b.marketID = m.ID
"""
