"""Read-only jobs over the store and landed responses: lookups, audits, repairs.

None of these writes; the keyed writers live in ``marketlake.plans.ingest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.functions import asset_root, endpoint_url, to_day, to_units
from marketlake.operators import collect, keyed, parsing
from marketlake.sources import payloads as pl
from marketlake.sources.tables import Tables, read_table, run_sql

# Predicate and columns of the sample scan: bars whose high is more than twice
# their low, with some volume.
WIDE_BAR_PREDICATE = "high > 2 * low AND baseVolume > 0"
WIDE_BAR_COLUMNS = ["marketID", "timeOpen", "baseVolume"]

# Markets and configured markets per exchange, in Spark SQL over the store.
MARKETS_PER_EXCHANGE_SQL = (
    "SELECT e.name AS exchange, COUNT(*) AS markets, COUNT(mc.marketID) AS configured "
    "FROM markets m JOIN exchanges e ON e.ID = m.exchangeID "
    "LEFT JOIN market_config mc ON mc.marketID = m.ID GROUP BY e.name"
)


def wide_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candles with a wide high-low range and non-zero volume, three columns."""
    return read_table(spark, tables_dir, "candles", WIDE_BAR_COLUMNS, WIDE_BAR_PREDICATE)


def markets_per_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets and configured markets per exchange, through caller-supplied SQL."""
    return run_sql(spark, tables_dir, MARKETS_PER_EXCHANGE_SQL)


def sort_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored book levels ordered by market, snapshot time and ascending rate."""
    return Tables(spark, tables_dir).read("books").orderBy("marketID", "TimeStamp", "rate")


def latest_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each market's latest stored snapshot, replayed copies removed.

    The latest time per market is a partial aggregate (a hot market folds
    map-side); books then meet that one-row-per-market table in a join and
    only the matched levels are de-duplicated.
    """
    books = Tables(spark, tables_dir).read("books")
    latest = books.groupBy("marketID").agg(F.max("TimeStamp").alias("TimeStamp"))
    return books.join(latest, ["marketID", "TimeStamp"], "left_semi").distinct()


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (table, marketID) of facts whose market id has no markets row."""
    t = Tables(spark, tables_dir)
    ids = t.read("markets").select(F.col("ID").alias("marketID"))
    parts = []
    for name in ("books", "candles", "market_config"):
        rows = t.read(name).select("marketID").join(ids, "marketID", "left_anti")
        parts.append(
            rows.groupBy("marketID").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), "marketID", "rows"
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def endpoint_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Config, order-book and 24h candle URLs of every stored market."""
    t = Tables(spark, tables_dir)
    e = t.read("exchanges").select(F.col("ID").alias("_eid"), F.col("name").alias("exchange"))
    m = t.read("markets")
    rows = m.join(e, m["exchangeID"] == e["_eid"], "inner")
    return rows.select(
        F.col("ID").alias("marketID"),
        "exchange",
        endpoint_url("exchange", "config").alias("config_url"),
        endpoint_url("exchange", "orderbook", "base", "quote").alias("orderbook_url"),
        endpoint_url("exchange", "candles", "base", "quote", F.lit("24h")).alias("candles_url"),
    )


def markets_of_exchange(spark: SparkSession, tables_dir: str, exchange: str = "hub.meshdex.example") -> DataFrame:
    """Stored markets of one exchange, matched by exact name."""
    t = Tables(spark, tables_dir)
    e = t.read("exchanges").where(F.col("name") == exchange).select(F.col("ID").alias("exchangeID"))
    return t.read("markets").join(e, "exchangeID", "left_semi").select("ID", "exchangeID", "name", "base", "quote")


def asset_root_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base and quote roots of every stored market."""
    m = Tables(spark, tables_dir).read("markets")
    return m.select("ID", asset_root("base").alias("base_root"), asset_root("quote").alias("quote_root"))


def to_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candle's UTC open day as YYYY-MM-DD text."""
    c = Tables(spark, tables_dir).read("candles")
    return c.select("marketID", "timeOpen", to_day("timeOpen").alias("day"))


def to_units_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle volumes in conventional units by the market's conversion factors."""
    t = Tables(spark, tables_dir)
    c = t.read("candles")
    cfg = t.read("market_config").select(
        F.col("marketID").alias("_cid"), F.col("baseConversionFactor").alias("_b"),
        F.col("quoteConversionFactor").alias("_q"),
    )
    rows = c.join(cfg, c["marketID"] == cfg["_cid"], "left")
    return rows.select(
        "marketID", "timeOpen", to_units("baseVolume", "_b").alias("baseVol"), to_units("quoteVolume", "_q").alias("quoteVol")
    )


def resolve_market_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored marketID of every resolved listing, matched on the whole unique key."""
    t = Tables(spark, tables_dir)
    listed = parsing.resolve_assets(pl.config_responses(t.read_payloads())).where(F.col("resolved"))
    ex = t.read("exchanges").select(F.col("name").alias("_ename"), F.col("ID").alias("exchangeID"))
    withx = listed.join(ex, listed["exchange"] == ex["_ename"], "left")
    out = collect.match_markets(withx, t.read("markets"))
    return out.select("payload_id", "pos", "exchange", "name", "base", "quote", "exchangeID", "marketID")


def enforce_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed markets that pass the markets table's NOT NULL rule (ignore mode)."""
    t = Tables(spark, tables_dir)
    listed = parsing.resolve_assets(pl.config_responses(t.read_payloads()))
    ex = t.read("exchanges").select(F.col("name").alias("_ename"), F.col("ID").alias("exchangeID"))
    batch = listed.join(ex, listed["exchange"] == ex["_ename"], "left")
    return keyed.enforce_not_null(batch, collect.MARKET_KEY, "ignore").select(*collect.MARKET_KEY)


def stamp_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book levels of known markets with their marketID and capture time."""
    t = Tables(spark, tables_dir)
    levels = parsing.book_levels(pl.orderbook_responses(t.read_payloads()))
    return collect.stamp_rows(levels, t.read("exchanges"), t.read("markets"))


def candle_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars that later 24h responses revise: stored and final values.

    One aggregation per key yields both the final bar (newest response, last
    element) and how many responses carried the key.
    """
    t = Tables(spark, tables_dir)
    bars = collect.candle_bars(pl.candle_responses(t.read_payloads()), t.read("exchanges"), t.read("markets"))
    value_cols = ["timeClose", "baseVolume", "quoteVolume", "high", "low", "open", "close"]
    final = bars.groupBy("marketID", "timeOpen").agg(
        F.max(F.struct("fetched_at", "payload_id", "pos", F.struct(*value_cols).alias("v"))).alias("_f"),
        F.countDistinct("payload_id").alias("responses"),
    )
    stored = t.read("candles").alias("s")
    joined = stored.join(final.alias("f"), ["marketID", "timeOpen"], "inner")
    differs = F.lit(False)
    for c in value_cols:
        differs = differs | ~F.col(f"s.{c}").eqNullSafe(F.col(f"_f.v.{c}"))
    return joined.where(differs).select(
        "marketID",
        "timeOpen",
        F.col("s.baseVolume").alias("stored_baseVolume"),
        F.col("_f.v.baseVolume").alias("final_baseVolume"),
        F.col("s.close").alias("stored_close"),
        F.col("_f.v.close").alias("final_close"),
        "responses",
    )


def delisted_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored markets that their exchange's latest accepted config no longer lists."""
    t = Tables(spark, tables_dir)
    configs = pl.config_responses(t.read_payloads())
    ex = t.read("exchanges").select(F.col("name").alias("exchange"), F.col("ID").alias("exchangeID"))
    responses = configs.join(ex, "exchange", "inner")
    latest = responses.groupBy("exchangeID", "exchange").agg(
        F.max(F.struct("fetched_at", "payload_id")).alias("_l")
    ).select("exchangeID", "exchange", F.col("_l.payload_id").alias("latest_id"))
    listings = collect.config_listings(configs, t.read("exchanges")).where(F.col("resolved"))
    in_latest = listings.join(
        latest.select(F.col("latest_id").alias("payload_id")), "payload_id", "left_semi"
    ).select(*collect.MARKET_KEY).distinct()
    last_listed = listings.groupBy(*collect.MARKET_KEY).agg(F.max("fetched_at").alias("last_listed"))
    cand = t.read("markets").join(latest.select("exchangeID", "exchange"), "exchangeID", "inner")
    gone = cand.join(in_latest, collect.MARKET_KEY, "left_anti")
    out = gone.join(last_listed, collect.MARKET_KEY, "left")
    return out.select("ID", "exchange", "name", "last_listed")


def config_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change log of lot size and rate step per stored market, across config responses.

    The value before a market's first listing is its market_config row; a
    market without one logs nothing for its first listing. The window runs
    per market over config listings, a small dimension-sized set.
    """
    t = Tables(spark, tables_dir)
    listings = collect.config_listings(pl.config_responses(t.read_payloads()), t.read("exchanges")).where(F.col("resolved"))
    matched = collect.match_markets(listings, t.read("markets")).where(F.col("marketID").isNotNull())
    rows = matched.select(
        "marketID", "fetched_at", "payload_id", "pos", "lotsize", "ratestep", F.lit(1).alias("_src")
    )
    base = t.read("market_config").select(
        "marketID", F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("bigint").alias("payload_id"),
        F.lit(None).cast("int").alias("pos"), "lotsize", "ratestep", F.lit(0).alias("_src"),
    ).join(rows.select("marketID").distinct(), "marketID", "left_semi")
    seq = rows.unionByName(base)
    w = Window.partitionBy("marketID").orderBy(
        F.col("_src"), F.col("fetched_at"), F.col("payload_id"), F.col("pos")
    )
    logged = seq.select(
        "*",
        F.lag("lotsize").over(w).alias("old_lotsize"),
        F.lag("ratestep").over(w).alias("old_ratestep"),
        F.lag("_src").over(w).alias("_prev"),
    ).where((F.col("_src") == 1) & F.col("_prev").isNotNull())
    changed = ~F.col("lotsize").eqNullSafe(F.col("old_lotsize")) | ~F.col("ratestep").eqNullSafe(F.col("old_ratestep"))
    return logged.where(changed).select(
        "marketID", "fetched_at", "payload_id", "old_lotsize",
        F.col("lotsize").alias("new_lotsize"), "old_ratestep", F.col("ratestep").alias("new_ratestep"),
    )
