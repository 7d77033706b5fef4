"""The collection pass as DataFrame operations: what each write adds or replaces.

Each function takes the current tables as DataFrames and returns the rows to
write; ``marketlake.plans.ingest`` performs the writes in order. Dimensions
(exchanges, markets) resolve before facts so that facts of markets first
listed in the same data find their IDs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import from_epoch_ms
from marketlake.operators import keyed, parsing

UNKNOWN_EXCHANGE = "unknown exchange"
UNKNOWN_MARKET = "unknown market"
UNKNOWN_ASSET = "unknown asset"

MARKET_KEY = ["exchangeID", "name", "base", "quote"]
CONFIG_VALUES = ["epochlen", "lotsize", "parcelSize", "ratestep", "baseConversionFactor", "quoteConversionFactor"]


# --- exchanges ------------------------------------------------------------------


def listed_exchanges(runs: DataFrame) -> DataFrame:
    """Exchange names of the runs' comma-separated lists, first appearance each.

    Pieces are exact (no trimming or case folding); empty pieces are skipped.
    ``first`` orders names by run start, run id and list position.
    """
    pieces = runs.select(
        "started_at", "run_id", F.posexplode(F.split("exchanges", ",", -1)).alias("pos", "name")
    ).where(F.col("name") != "")
    return pieces.groupBy("name").agg(F.min(F.struct("started_at", "run_id", "pos")).alias("first"))


def new_exchanges(runs: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Exchanges to register, numbered after the largest stored ID."""
    fresh = listed_exchanges(runs).join(exchanges.select("name"), "name", "left_anti")
    numbered = keyed.assign_ids(fresh, ["first"], keyed.max_id(exchanges))
    return numbered.select("ID", "name")


# --- markets and config ------------------------------------------------------------


def config_listings(responses: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Markets listed by accepted config responses of registered exchanges.

    Asset ids are resolved within each response; ``exchangeID`` comes from
    an exact name match. Rows keep ``resolved`` so callers can reject
    markets naming an absent asset id.
    """
    listed = parsing.resolve_assets(responses)
    ex = exchanges.select(F.col("name").alias("_ename"), F.col("ID").alias("exchangeID"))
    return listed.join(ex, listed["exchange"] == ex["_ename"], "inner").drop("_ename")


def _valid_listings(listings: DataFrame) -> DataFrame:
    # Markets naming an absent asset id are rejected elsewhere; a NULL key
    # column is skipped as the table's NOT NULL rule requires in ignore mode.
    return keyed.enforce_not_null(listings.where(F.col("resolved")), MARKET_KEY, "ignore")


def new_markets(listings: DataFrame, markets: DataFrame) -> DataFrame:
    """Markets first listed in the data, numbered after the largest stored ID.

    Order: the first listing response by fetched_at, then payload_id, then
    the position in that response's list.
    """
    first = _valid_listings(listings).groupBy(*MARKET_KEY).agg(
        F.min(F.struct("fetched_at", "payload_id", "pos")).alias("first")
    )
    fresh = first.join(markets.select(*MARKET_KEY), MARKET_KEY, "left_anti")
    return keyed.assign_ids(fresh, ["first"], keyed.max_id(markets)).select(*schemas.MARKETS.names)


def match_markets(listings: DataFrame, markets: DataFrame) -> DataFrame:
    """Listings with the stored marketID of their whole unique key (NULL if none)."""
    m = markets.select(
        F.col("ID").alias("marketID"),
        *[F.col(c).alias(f"_m_{c}") for c in MARKET_KEY],
    )
    cond = None
    for c in MARKET_KEY:
        part = listings[c] == m[f"_m_{c}"]
        cond = part if cond is None else cond & part
    return listings.join(m, cond, "left").drop(*[f"_m_{c}" for c in MARKET_KEY])


def latest_configs(listings: DataFrame, markets: DataFrame) -> DataFrame:
    """Per matched market, the config of its latest listing response.

    Latest by fetched_at, then payload_id (then list position).
    ``LastUpdated`` is the response's capture time.
    """
    matched = match_markets(_valid_listings(listings), markets).where(F.col("marketID").isNotNull())
    rows = matched.select(
        "marketID", *CONFIG_VALUES, F.col("fetched_at").alias("LastUpdated"), "payload_id", "pos"
    )
    last = keyed.first_per_key(rows, ["marketID"], ["LastUpdated", "payload_id", "pos"], last=True)
    return last.select(*schemas.MARKET_CONFIG.names)


def merge_configs(stored: DataFrame, latest: DataFrame, keep_newer: bool = False) -> DataFrame:
    """market_config after the upsert: a config replaces the stored row of its market.

    With ``keep_newer`` a stored row that is strictly newer stays, so that
    replays and late arrivals in a stream never roll a market back.
    """
    s = stored.alias("s")
    n = latest.alias("n")
    both = s.join(n, F.col("s.marketID") == F.col("n.marketID"), "full_outer")
    take_new = F.col("n.marketID").isNotNull()
    if keep_newer:
        take_new = take_new & ~F.coalesce(F.col("s.LastUpdated") > F.col("n.LastUpdated"), F.lit(False))
    return both.select(
        *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in schemas.MARKET_CONFIG.names]
    )


# --- facts ------------------------------------------------------------------------------


def _market_of_pair(df: DataFrame, exchanges: DataFrame, markets: DataFrame, how: str) -> DataFrame:
    """Attach marketID by exact exchange name, base and quote."""
    ex = exchanges.select(F.col("name").alias("_ename"), F.col("ID").alias("_eid"))
    mk = markets.select(
        F.col("ID").alias("marketID"), F.col("exchangeID").alias("_mx"),
        F.col("base").alias("_mb"), F.col("quote").alias("_mq"),
    )
    withx = df.join(ex, df["exchange"] == ex["_ename"], "left")
    out = withx.join(
        mk,
        (withx["_eid"] == mk["_mx"]) & (withx["base"] == mk["_mb"]) & (withx["quote"] == mk["_mq"]),
        how,
    )
    return out.drop("_ename", "_eid", "_mx", "_mb", "_mq")


def stamp_rows(levels: DataFrame, exchanges: DataFrame, markets: DataFrame) -> DataFrame:
    """Book levels tagged with their stored market and the response's capture time."""
    return _market_of_pair(levels, exchanges, markets, "inner").select(
        "payload_id", "marketID", F.col("fetched_at").alias("TimeStamp"), "side", "rate", "qty"
    )


def snapshot_levels(responses: DataFrame, exchanges: DataFrame, markets: DataFrame) -> DataFrame:
    """Levels of every accepted book response of a known market, one snapshot each.

    Of several responses with the same (marketID, TimeStamp) only the one
    with the smallest payload_id counts, also when its book is empty. Levels
    with a NULL are skipped.
    """
    heads = responses.select("payload_id", "exchange", "base", "quote", "fetched_at")
    first = _market_of_pair(heads, exchanges, markets, "inner").groupBy(
        "marketID", F.col("fetched_at").alias("TimeStamp")
    ).agg(F.min("payload_id").alias("payload_id"))
    stamped = stamp_rows(parsing.book_levels(responses), exchanges, markets)
    chosen = stamped.join(first, ["marketID", "TimeStamp", "payload_id"], "left_semi")
    return keyed.enforce_not_null(chosen, schemas.REQUIRED["books"], "ignore")


def new_snapshots(levels: DataFrame, stored_books: DataFrame) -> DataFrame:
    """Levels of snapshots whose (marketID, TimeStamp) is not stored yet."""
    keys = stored_books.select("marketID", "TimeStamp").distinct()
    return levels.join(keys, ["marketID", "TimeStamp"], "left_anti").select(*schemas.BOOKS.names)


def candle_bars(responses: DataFrame, exchanges: DataFrame, markets: DataFrame, period: str = "24h") -> DataFrame:
    """Bars of accepted candle responses of one period, with their market.

    Carries ``fetched_at``, ``payload_id`` and ``pos`` for ordering. Bars with
    a NULL are skipped.
    """
    bars = parsing.parse_candles(responses.where(F.col("period") == period))
    matched = _market_of_pair(bars, exchanges, markets, "inner")
    timed = matched.select(
        "marketID",
        from_epoch_ms("startStamps").alias("timeOpen"),
        from_epoch_ms("endStamps").alias("timeClose"),
        *[F.col(src).alias(dst) for src, dst in list(schemas.CANDLE_COLUMNS.items())[2:]],
        "fetched_at",
        "payload_id",
        "pos",
    )
    return keyed.enforce_not_null(timed, schemas.REQUIRED["candles"], "ignore")


def newest_bars(bars: DataFrame) -> DataFrame:
    """Per (marketID, timeOpen) the bar of the newest response.

    Newest by fetched_at, then payload_id, then the last element.
    """
    return keyed.first_per_key(bars, ["marketID", "timeOpen"], ["fetched_at", "payload_id", "pos"], last=True)


def merge_bars(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """Candles after the upsert, both sides carrying fetched_at and payload_id.

    A bar replaces the stored one unless the stored bar came from a strictly
    newer response, so arrival order never matters.
    """
    s = stored.alias("s")
    n = newest.alias("n")
    key = (F.col("s.marketID") == F.col("n.marketID")) & (F.col("s.timeOpen") == F.col("n.timeOpen"))
    both = s.join(n, key, "full_outer")
    stored_newer = F.col("s.fetched_at").isNotNull() & (
        (F.col("s.fetched_at") > F.col("n.fetched_at"))
        | ((F.col("s.fetched_at") == F.col("n.fetched_at")) & (F.col("s.payload_id") > F.col("n.payload_id")))
    )
    take_new = F.col("n.marketID").isNotNull() & (F.col("s.marketID").isNull() | ~stored_newer)
    cols = schemas.CANDLES_ON_DISK.names
    return both.select(*[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in cols])


# --- rejects ----------------------------------------------------------------------------


def payload_rejects(checked: DataFrame, exchanges: DataFrame, markets: DataFrame) -> DataFrame:
    """Every refused response once, with the first reason that applies.

    Validation errors first; then a config of an unregistered exchange; then
    a book or 24h candle response whose exchange or market is unknown.
    Candles of other periods are never rejected for their market, and an
    empty order list is not a reject.
    """
    checked = checked.select(
        "payload_id", "exchange", "endpoint", "base", "quote", "period", "fetched_at", "error"
    ).dropDuplicates(["payload_id"])
    ex = exchanges.select(F.col("name").alias("_ename"), F.col("ID").alias("_eid"))
    mk = markets.select(
        F.col("exchangeID").alias("_mx"), F.col("base").alias("_mb"), F.col("quote").alias("_mq")
    ).distinct()
    withx = checked.join(ex, checked["exchange"] == ex["_ename"], "left")
    withm = withx.join(
        mk,
        (withx["_eid"] == mk["_mx"]) & (withx["base"] == mk["_mb"]) & (withx["quote"] == mk["_mq"]),
        "left",
    )
    fact = (F.col("endpoint") == "orderbook") | (
        (F.col("endpoint") == "candles") & (F.col("period") == "24h")
    )
    reason = F.coalesce(
        F.col("error"),
        F.when((F.col("endpoint") == "config") & F.col("_eid").isNull(), F.lit(UNKNOWN_EXCHANGE)),
        F.when(fact & F.col("_mx").isNull(), F.lit(UNKNOWN_MARKET)),
    )
    return (
        withm.select("payload_id", "exchange", "endpoint", "fetched_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def asset_rejects(listings: DataFrame) -> DataFrame:
    """Listed markets naming an asset id absent from their response, one row each."""
    return listings.where(~F.col("resolved")).select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        "exchange",
        F.lit("config").alias("endpoint"),
        "fetched_at",
        F.lit(UNKNOWN_ASSET).alias("reason"),
    )


def rejects_rows(payload_level: DataFrame, asset_level: DataFrame) -> DataFrame:
    """Both kinds of rejects in the rejects table layout."""
    whole = payload_level.select(
        "payload_id", F.lit(None).cast("int").alias("pos"), "exchange", "endpoint", "fetched_at", "reason"
    )
    return whole.unionByName(asset_level.select(*schemas.REJECTS.names))
