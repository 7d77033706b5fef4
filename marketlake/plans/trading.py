"""Prices and trading costs derived from stored bars and order books.

Bars and book levels are facts; the dimensions and the daily vendor prices are
small tables that meet them in equi-joins, which Spark broadcasts while their
size allows it. Every aggregation starts on the map side, so a market or a pair
with a large share of all rows doesn't gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions import asset_root, to_units, utc_day
from marketlake.operators.asof import price_per_asset, usable
from marketlake.sources.tables import Tables


def execution_cost(spark: SparkSession, tables_dir: str, order_usd: float = 100.0) -> DataFrame:
    """Average rate at which an order of ``order_usd`` would fill, per stored snapshot.

    A buy takes the 'sell' levels from the lowest rate up and a sell the 'buy'
    levels from the highest down, the last one in part, until the order's
    quantity is reached or the side is used up. Returns the best rates, the mean
    rates weighted by quantity, and the share of the order that was filled.
    Levels without a quantity above 0 and exact repeats don't count. A market
    without a positive price or conversion factor has its best rates only.

    Books are dealt out once, by market and snapshot time; repeats, running sums
    and totals all use that one shuffle.
    """
    t = Tables(spark, tables_dir)
    roots = t.read("markets").select(F.col("ID").alias("_mid"), asset_root("base").alias("_root"))
    factors = t.read("market_config").select(F.col("marketID").alias("_cid"), F.col("baseConversionFactor").alias("_factor"))
    books = t.read("books").repartition("marketID", "TimeStamp").distinct()
    known = books.join(roots, books["marketID"] == roots["_mid"], "inner")
    sized = known.join(factors, known["marketID"] == factors["_cid"], "left")
    priced = price_per_asset(sized, "TimeStamp", "_root", t.read("asset_metrics"))

    sell = F.col("side") == "sell"
    depth = Window.partitionBy("marketID", "TimeStamp", "side").orderBy(F.when(sell, F.col("rate")).asc(), F.col("rate").desc())
    before = F.coalesce(F.sum("_offered").over(depth.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    levels = priced.select(
        "marketID", "TimeStamp", "side", "rate",
        F.when(F.col("qty") > 0, F.col("qty").cast("double")).otherwise(0.0).alias("_offered"),
        F.when((F.col("price") > 0) & (F.col("_factor") > 0), F.lit(order_usd) / F.col("price") * F.col("_factor")).alias("_wanted"),
    ).withColumn("_taken", F.greatest(F.lit(0.0), F.least(F.col("_offered"), F.col("_wanted") - before)))
    # greatest and least pass over NULLs, so the sums below ask for an order size first.

    def taken(side: str, value=F.lit(1.0)):
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("_taken") * value)), F.lit(0.0))

    def best(pick, side: str):
        return pick(F.when((F.col("side") == side) & (F.col("_offered") > 0), F.col("rate")))

    totals = levels.groupBy("marketID", "TimeStamp").agg(
        F.max("_wanted").alias("_wanted"),
        best(F.min, "sell").alias("best_ask"), taken("sell").alias("_bought"), taken("sell", F.col("rate")).alias("_paid"),
        best(F.max, "buy").alias("best_bid"), taken("buy").alias("_sold"), taken("buy", F.col("rate")).alias("_got"),
    )

    def given(value):
        return F.when(F.col("_wanted").isNotNull(), value)

    return totals.select(
        "marketID", "TimeStamp",
        "best_ask", given(F.try_divide("_paid", "_bought")).alias("buy_rate"), given(F.col("_bought") / F.col("_wanted")).alias("buy_filled"),
        "best_bid", given(F.try_divide("_got", "_sold")).alias("sell_rate"), given(F.col("_sold") / F.col("_wanted")).alias("sell_filled"),
    )


def _traded_pairs(t: Tables) -> DataFrame:
    """Bars with both volumes in units, by day, market and the roots of their pair.

    Bars without a positive volume or conversion factor give no price and are
    left out, as are pairs of an asset with itself.
    """
    markets = t.read("markets").select(
        F.col("ID").alias("_mid"), "exchangeID", asset_root("base").alias("base_root"), asset_root("quote").alias("quote_root")
    )
    config = t.read("market_config").select(F.col("marketID").alias("_cid"), "baseConversionFactor", "quoteConversionFactor")
    bars = t.read("candles").where("baseVolume > 0 AND quoteVolume > 0")
    known = bars.join(markets.where("base_root <> quote_root"), bars["marketID"] == markets["_mid"], "inner")
    scaled = known.join(
        config.where("baseConversionFactor > 0 AND quoteConversionFactor > 0"), known["marketID"] == config["_cid"], "inner"
    )
    return scaled.select(
        utc_day("timeOpen").alias("day"), "exchangeID", "base_root", "quote_root",
        to_units("baseVolume", "baseConversionFactor").alias("base_units"),
        to_units("quoteVolume", "quoteConversionFactor").alias("quote_units"),
    )


def implied_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily USD price of each asset root as its trades imply it.

    A bar whose quote asset has a vendor price that day values its base asset,
    and the other way round; one bar can do both. The price is all worth divided
    by all units of the day. ``vendor_price`` stands beside it for comparison.
    """
    t = Tables(spark, tables_dir)
    vendor = usable(t.read("asset_metrics")).groupBy(F.col("asset").alias("root"), utc_day("time").alias("day")).agg(F.max_by("PriceUSD", "time").alias("vendor_price"))
    bars = _traded_pairs(t)
    for side in ("base", "quote"):
        price = vendor.select(F.col("root").alias(f"{side}_root"), "day", F.col("vendor_price").alias(f"{side}_price"))
        bars = bars.join(price, [f"{side}_root", "day"], "left")
    valued = bars.select("day", F.inline(F.array(
        F.struct(F.col("base_root").alias("root"), F.col("base_units").alias("units"), (F.col("quote_units") * F.col("quote_price")).alias("worth")),
        F.struct(F.col("quote_root").alias("root"), F.col("quote_units").alias("units"), (F.col("base_units") * F.col("base_price")).alias("worth")),
    ))).where(F.col("worth").isNotNull())
    implied = valued.groupBy("root", "day").agg(
        (F.sum("worth") / F.sum("units")).alias("implied_price"), F.count(F.lit(1)).alias("valuations")
    )
    return implied.join(vendor, ["root", "day"], "left").select("root", "day", "implied_price", "vendor_price", "valuations")


def consolidated_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily price per pair of roots over all exchanges, with the extremes.

    Volumes are summed per exchange first and then over exchanges, so the price
    is weighted by volume and the cheapest and dearest exchange come from the
    same pass. Among equal prices the exchange that is first by name counts.
    """
    t = Tables(spark, tables_dir)
    names = t.read("exchanges").select(F.col("ID").alias("exchangeID"), F.col("name").alias("exchange"))
    pair = ["day", "base_root", "quote_root"]
    per_exchange = _traded_pairs(t).join(names, "exchangeID", "inner").groupBy(*pair, "exchange").agg(
        F.sum("base_units").alias("base_units"), F.sum("quote_units").alias("quote_units")
    ).withColumn("own", F.col("quote_units") / F.col("base_units"))
    found = per_exchange.groupBy(*pair).agg(
        (F.sum("quote_units") / F.sum("base_units")).alias("price"),
        F.count(F.lit(1)).alias("exchanges"),
        F.min(F.struct("own", "exchange")).alias("low"),
        F.min(F.struct((-F.col("own")).alias("order"), "exchange", "own")).alias("high"),
    )
    return found.select(
        *pair, "price", "exchanges",
        F.col("low.exchange").alias("low_exchange"), F.col("low.own").alias("low_price"),
        F.col("high.exchange").alias("high_exchange"), F.col("high.own").alias("high_price"),
    )


def resample_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly (from Monday) and monthly bars of every market, from one scan.

    Each daily bar counts in its week and its month. Volumes are exact sums in
    atoms, which can exceed 64 bits.
    """
    bars = Tables(spark, tables_dir).read("candles")
    day = utc_day("timeOpen")
    spans = F.array(*[
        F.struct(F.lit(period).alias("period"), F.trunc(day, period).alias("start")) for period in ("week", "month")
    ])
    return bars.select("*", F.inline(spans)).groupBy("period", "marketID", "start").agg(
        F.min_by("open", "timeOpen").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "timeOpen").alias("close"),
        *[F.sum(F.col(c).cast("decimal(19,0)")).cast("decimal(38,0)").alias(c) for c in ("baseVolume", "quoteVolume")],
        F.count(F.lit(1)).alias("bars"),
    )


def arbitrage_windows(spark: SparkSession, tables_dir: str, minutes: int = 10) -> DataFrame:
    """When a pair could be bought on one market and sold on another at a profit.

    Every market offers its latest snapshot of each window. Markets with equal
    symbols are traded together, without fees: from the lowest 'sell' levels to
    the highest 'buy' levels while the latter pay more. That is the largest
    quantity that some rate can match: offered at or below it, and wanted above
    it. A market whose own best rates cross is faulty and left out.
    """
    t = Tables(spark, tables_dir)
    pairs = t.read("markets").select(F.col("ID").alias("marketID"), "base", "quote")
    span = minutes * 60_000_000
    books = t.read("books").where("qty > 0").repartition("marketID", "TimeStamp").distinct().join(pairs, "marketID")
    start = F.timestamp_micros(F.floor(F.unix_micros("TimeStamp") / span) * span)
    sell, buy = F.col("side") == "sell", F.col("side") == "buy"
    best = {"lowest": F.min(F.when(sell, F.col("rate"))), "highest": F.max(F.when(buy, F.col("rate")))}
    snapshots = books.groupBy(start.alias("start"), "marketID", "TimeStamp").agg(*[x.alias(name) for name, x in best.items()])
    latest = snapshots.groupBy("start", "marketID").agg(F.max(F.struct("TimeStamp", "lowest", "highest")).alias("last")).select("start", "marketID", "last.*")
    offers = books.join(latest.where("lowest IS NULL OR highest IS NULL OR highest < lowest").select("start", "marketID", "TimeStamp"), ["marketID", "TimeStamp"])

    traded = ["start", "base", "quote"]
    crossed = offers.groupBy(*traded).agg(*[x.alias(name) for name, x in best.items()]).where("highest > lowest")
    amount = F.col("qty").cast("decimal(38,0)")
    levels = offers.join(crossed.select(*traded), traded).select(*traded, "marketID", "side", "rate", amount.alias("qty"))
    up_to = Window.partitionBy(*traded).orderBy("rate")  # rows of equal rate count together
    offered = F.coalesce(F.sum(F.when(sell, F.col("qty"))).over(up_to), F.lit(0))
    wanted = F.coalesce(F.sum(F.when(buy, F.col("qty"))).over(Window.partitionBy(*traded)), F.lit(0)) - F.coalesce(F.sum(F.when(buy, F.col("qty"))).over(up_to), F.lit(0))
    matched = levels.withColumn("matched", F.least(offered, wanted)).withColumn("total", F.max("matched").over(Window.partitionBy(*traded)))
    turn = Window.partitionBy(*traded, "side").orderBy(F.when(sell, F.col("rate")).asc(), F.col("rate").desc(), "marketID", "qty")
    before = F.coalesce(F.sum("qty").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    taken = matched.withColumn("taken", F.greatest(F.lit(0), F.least(F.col("qty"), F.col("total") - before)))

    def mean(side: Column) -> Column:
        return F.sum(F.when(side, F.col("taken").cast("double") * F.col("rate"))) / F.first("total").cast("double")

    return taken.groupBy(*traded).agg(
        F.first("total").cast("bigint").alias("qty"), mean(sell).alias("buy_rate"), mean(buy).alias("sell_rate"),
        F.min(F.when(sell, F.struct("rate", "marketID")))["marketID"].alias("buy_market"),
        F.min(F.when(buy, F.struct((-F.col("rate")).alias("order"), "marketID")))["marketID"].alias("sell_market"),
    )


# --- the same results in DuckDB SQL over the tables ------------------------------

EXECUTION_COST_SQL = """
WITH levels AS (
  SELECT DISTINCT b.*, split_part(m.base, '.', 1) AS root
  FROM books b JOIN markets m ON m.ID = b.marketID
),
prices AS (SELECT asset, time, PriceUSD AS price FROM asset_metrics WHERE PriceUSD IS NOT NULL AND NOT isnan(PriceUSD)),
snapshots AS (
  SELECT s.marketID, s.TimeStamp,
         CASE WHEN p.price > 0 AND c.baseConversionFactor > 0 THEN 100 / p.price * c.baseConversionFactor END AS wanted
  FROM (SELECT DISTINCT marketID, TimeStamp, root FROM levels) s
  ASOF LEFT JOIN prices p ON p.asset = s.root AND p.time <= s.TimeStamp
  LEFT JOIN market_config c ON c.marketID = s.marketID
),
offers AS (
  SELECT marketID, TimeStamp, side, rate, sum(qty::DOUBLE) AS qty FROM levels WHERE qty > 0 GROUP BY ALL
),
taken AS (
  SELECT o.*, s.wanted, greatest(0, least(o.qty, s.wanted - (
      SELECT coalesce(sum(b.qty), 0) FROM offers b
      WHERE b.marketID = o.marketID AND b.TimeStamp = o.TimeStamp AND b.side = o.side
        AND CASE WHEN o.side = 'sell' THEN b.rate < o.rate ELSE b.rate > o.rate END))) AS got
  FROM offers o JOIN snapshots s USING (marketID, TimeStamp)
),
sums AS (
  SELECT marketID, TimeStamp,
         min(rate) FILTER (side = 'sell') AS best_ask, max(rate) FILTER (side = 'buy') AS best_bid,
         sum(got) FILTER (side = 'sell') AS bought, sum(got * rate) FILTER (side = 'sell') AS paid,
         sum(got) FILTER (side = 'buy') AS sold, sum(got * rate) FILTER (side = 'buy') AS earned
  FROM taken GROUP BY ALL
)
SELECT s.marketID, s.TimeStamp, best_ask,
       CASE WHEN wanted IS NOT NULL THEN paid / bought END AS buy_rate,
       CASE WHEN wanted IS NOT NULL THEN coalesce(bought, 0) / wanted END AS buy_filled,
       best_bid,
       CASE WHEN wanted IS NOT NULL THEN earned / sold END AS sell_rate,
       CASE WHEN wanted IS NOT NULL THEN coalesce(sold, 0) / wanted END AS sell_filled
FROM snapshots s LEFT JOIN sums USING (marketID, TimeStamp)
"""

_TRADED_PAIRS = """
WITH bars AS (
  SELECT timezone('UTC', c.timeOpen)::DATE AS day, m.exchangeID,
         split_part(m.base, '.', 1) AS b, split_part(m.quote, '.', 1) AS q,
         c.baseVolume::DOUBLE / mc.baseConversionFactor AS bv, c.quoteVolume::DOUBLE / mc.quoteConversionFactor AS qv
  FROM candles c JOIN markets m ON m.ID = c.marketID JOIN market_config mc ON mc.marketID = c.marketID
  WHERE c.baseVolume > 0 AND c.quoteVolume > 0 AND mc.baseConversionFactor > 0 AND mc.quoteConversionFactor > 0
    AND split_part(m.base, '.', 1) <> split_part(m.quote, '.', 1)
)"""

IMPLIED_PRICES_SQL = _TRADED_PAIRS + """,
vendor AS (
  SELECT asset, timezone('UTC', time)::DATE AS day, PriceUSD AS price
  FROM asset_metrics WHERE PriceUSD IS NOT NULL AND NOT isnan(PriceUSD)
),
valued AS (
  SELECT b AS root, bars.day, bv AS units, qv * v.price AS worth FROM bars JOIN vendor v ON v.asset = q AND v.day = bars.day
  UNION ALL
  SELECT q, bars.day, qv, bv * v.price FROM bars JOIN vendor v ON v.asset = b AND v.day = bars.day
)
SELECT x.root, x.day, sum(worth) / sum(units) AS implied_price, any_value(v.price) AS vendor_price, count(*) AS valuations
FROM valued x LEFT JOIN vendor v ON v.asset = x.root AND v.day = x.day
GROUP BY x.root, x.day
"""

CONSOLIDATED_PRICES_SQL = _TRADED_PAIRS + """,
own AS (
  SELECT day, b, q, e.name, sum(bv) AS bv, sum(qv) AS qv, sum(qv) / sum(bv) AS price
  FROM bars JOIN exchanges e ON e.ID = bars.exchangeID GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day, b, q ORDER BY price, name) AS low,
         row_number() OVER (PARTITION BY day, b, q ORDER BY price DESC, name) AS high
  FROM own
)
SELECT day, b AS base_root, q AS quote_root, sum(qv) / sum(bv) AS price, count(*) AS exchanges,
       max(name) FILTER (low = 1) AS low_exchange, max(price) FILTER (low = 1) AS low_price,
       max(name) FILTER (high = 1) AS high_exchange, max(price) FILTER (high = 1) AS high_price
FROM ranked GROUP BY day, b, q
"""

RESAMPLE_CANDLES_SQL = """
WITH spans AS (
  SELECT period, marketID, date_trunc(period, timezone('UTC', timeOpen))::DATE AS start, c.* EXCLUDE (marketID)
  FROM candles c, (VALUES ('week'), ('month')) p(period)
)
SELECT period, marketID, start, arg_min(open, timeOpen) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, timeOpen) AS close, sum(baseVolume)::DECIMAL(38,0) AS baseVolume,
       sum(quoteVolume)::DECIMAL(38,0) AS quoteVolume, count(*) AS bars
FROM spans GROUP BY period, marketID, start
"""

ARBITRAGE_WINDOWS_SQL = """
WITH levels AS (
  SELECT DISTINCT b.*, m.base, m.quote, time_bucket(INTERVAL 10 MINUTE, timezone('UTC', b.TimeStamp)) AS start
  FROM books b JOIN markets m ON m.ID = b.marketID WHERE b.qty > 0
),
latest AS (SELECT * FROM levels QUALIFY TimeStamp = max(TimeStamp) OVER (PARTITION BY start, marketID)),
sound AS (
  SELECT * FROM latest WINDOW w AS (PARTITION BY start, marketID)
  QUALIFY coalesce(max(rate) FILTER (side = 'buy') OVER w < min(rate) FILTER (side = 'sell') OVER w, true)
),
placed AS (
  SELECT *, sum(qty) OVER (PARTITION BY start, base, quote, side
    ORDER BY CASE WHEN side = 'sell' THEN rate ELSE -rate END, marketID, qty ROWS UNBOUNDED PRECEDING) AS upto
  FROM sound
),
trades AS (
  SELECT s.start, s.base, s.quote, least(s.upto, b.upto) - greatest(s.upto - s.qty, b.upto - b.qty) AS q, s.rate AS paid, b.rate AS got
  FROM placed s JOIN placed b ON s.start = b.start AND s.base = b.base AND s.quote = b.quote
   AND s.side = 'sell' AND b.side = 'buy' AND b.rate > s.rate
   AND least(s.upto, b.upto) > greatest(s.upto - s.qty, b.upto - b.qty)
),
best AS (
  SELECT start, base, quote, arg_min(marketID, (rate, marketID)) FILTER (side = 'sell') AS buy_market,
         arg_min(marketID, (-rate, marketID)) FILTER (side = 'buy') AS sell_market
  FROM sound GROUP BY ALL
)
SELECT timezone('UTC', start) AS start, base, quote, sum(q)::BIGINT AS qty, sum(q::DOUBLE * paid) / sum(q) AS buy_rate,
       sum(q::DOUBLE * got) / sum(q) AS sell_rate, any_value(buy_market) AS buy_market, any_value(sell_market) AS sell_market
FROM trades JOIN best USING (start, base, quote) GROUP BY start, base, quote
"""
