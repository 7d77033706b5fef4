"""Reference SQL (DuckDB dialect) stating what the read-only jobs return.

Each constant is an independent statement of one job's result over the tables
registered as views under their own names; the tests compare the Spark jobs
with them. Days are UTC dates and NaN prices count as missing.
"""

from __future__ import annotations

from marketlake.plans.reports import DAILY_USD_VOLUME_SQL

_UTC_DAY = "timezone('UTC', {t})::DATE"


def _day(col: str) -> str:
    return _UTC_DAY.format(t=col)


CANDLE_VIEW_SQL = """
SELECT e.name AS exchange, m.name AS market, c.timeOpen, c.timeClose,
       CASE WHEN mc.baseConversionFactor = 0 THEN NULL ELSE c.baseVolume::DOUBLE / mc.baseConversionFactor END AS baseVol,
       CASE WHEN mc.quoteConversionFactor = 0 THEN NULL ELSE c.quoteVolume::DOUBLE / mc.quoteConversionFactor END AS quoteVol,
       c.high, c.low, c.open, c.close, m.base AS baseAsset
FROM candles c
LEFT JOIN markets m ON m.ID = c.marketID
LEFT JOIN market_config mc ON mc.marketID = c.marketID
LEFT JOIN exchanges e ON e.ID = m.exchangeID
"""

BOOK_VIEW_SQL = """
SELECT e.name AS exchange, m.name AS market, b.TimeStamp, b.side, b.rate, b.qty,
       m.base AS baseAsset, m.quote AS quoteAsset
FROM books b
LEFT JOIN markets m ON m.ID = b.marketID
LEFT JOIN exchanges e ON e.ID = m.exchangeID
"""

TIME_BOUNDS_SQL = "SELECT min(timeOpen) AS start, max(timeOpen) AS \"end\" FROM candles"

DISTINCT_ASSETS_SQL = """
SELECT DISTINCT split_part(m.base, '.', 1) AS root
FROM candles c JOIN markets m ON m.ID = c.marketID
"""

TO_UNITS_SQL = """
SELECT c.marketID, c.timeOpen,
       CASE WHEN mc.baseConversionFactor = 0 THEN NULL ELSE c.baseVolume::DOUBLE / mc.baseConversionFactor END AS baseVol,
       CASE WHEN mc.quoteConversionFactor = 0 THEN NULL ELSE c.quoteVolume::DOUBLE / mc.quoteConversionFactor END AS quoteVol
FROM candles c LEFT JOIN market_config mc ON mc.marketID = c.marketID
"""

TO_DAY_SQL = f"SELECT marketID, timeOpen, strftime({_day('timeOpen')}, '%Y-%m-%d') AS day FROM candles"

ASSET_ROOT_SQL = "SELECT ID, split_part(base, '.', 1) AS base_root, split_part(quote, '.', 1) AS quote_root FROM markets"

ORPHAN_FACTS_SQL = """
SELECT 'books' AS "table", marketID, count(*) AS rows FROM books WHERE marketID NOT IN (SELECT ID FROM markets) GROUP BY marketID
UNION ALL
SELECT 'candles', marketID, count(*) FROM candles WHERE marketID NOT IN (SELECT ID FROM markets) GROUP BY marketID
UNION ALL
SELECT 'market_config', marketID, count(*) FROM market_config WHERE marketID NOT IN (SELECT ID FROM markets) GROUP BY marketID
"""

LATEST_BOOKS_SQL = """
SELECT DISTINCT b.* FROM books b
JOIN (SELECT marketID, max(TimeStamp) AS ts FROM books GROUP BY marketID) l
  ON l.marketID = b.marketID AND l.ts = b.TimeStamp
"""

DEDUPE_BOOKS_SQL = "SELECT DISTINCT * FROM books"

SORT_BOOK_SQL = "SELECT * FROM books ORDER BY marketID, TimeStamp, rate"

SORT_BY_TIME_SQL = "SELECT * FROM asset_metrics ORDER BY time ASC NULLS LAST, asset"

ENDPOINT_URLS_SQL = """
SELECT m.ID AS marketID, e.name AS exchange,
       'https://' || e.name || '/api/config' AS config_url,
       'https://' || e.name || '/api/orderbook/' || m.base || '/' || m.quote AS orderbook_url,
       'https://' || e.name || '/api/candles/' || m.base || '/' || m.quote || '/24h' AS candles_url
FROM markets m JOIN exchanges e ON e.ID = m.exchangeID
"""

MARKETS_OF_EXCHANGE_SQL = """
SELECT m.* FROM markets m JOIN exchanges e ON e.ID = m.exchangeID WHERE e.name = 'hub.meshdex.example'
"""

READ_TABLE_SQL = "SELECT marketID, timeOpen, baseVolume FROM candles WHERE high > 2 * low AND baseVolume > 0"

RUN_SQL_SQL = """
SELECT e.name AS exchange, COUNT(*) AS markets, COUNT(mc.marketID) AS configured
FROM markets m JOIN exchanges e ON e.ID = m.exchangeID
LEFT JOIN market_config mc ON mc.marketID = m.ID GROUP BY e.name
"""

_KNOWN = """
known AS (
  SELECT c.*, split_part(m.base, '.', 1) AS root, m.name AS market, m.exchangeID
  FROM candles c JOIN markets m ON m.ID = c.marketID
)"""

_PRICES = """
px AS (SELECT asset, time, CASE WHEN isnan(PriceUSD) THEN NULL ELSE PriceUSD END AS price FROM asset_metrics)"""

SCOPE_PRICES_SQL = f"""
WITH {_KNOWN}, {_PRICES},
span AS (SELECT min({_day('timeOpen')}) AS d0, max({_day('timeOpen')}) AS d1 FROM known)
SELECT px.asset, px.time, px.price AS PriceUSD FROM px, span
WHERE px.asset IN (SELECT root FROM known) AND {_day('px.time')} BETWEEN span.d0 AND span.d1
"""

ASOF_JOIN_SQL = f"""
WITH {_KNOWN}, {_PRICES},
span AS (SELECT min({_day('timeOpen')}) AS d0, max({_day('timeOpen')}) AS d1 FROM known),
scoped AS (SELECT px.* FROM px, span WHERE px.asset IN (SELECT root FROM known)
           AND {_day('px.time')} BETWEEN span.d0 AND span.d1),
matched AS (SELECT k.marketID, k.timeOpen, k.root,
                   (SELECT max(time) FROM scoped WHERE scoped.time <= k.timeOpen) AS price_date FROM known k)
SELECT m.marketID, m.timeOpen, m.root, m.price_date, s.price
FROM matched m LEFT JOIN scoped s ON s.asset = m.root AND s.time = m.price_date
"""

ASOF_JOIN_PER_ASSET_SQL = f"""
WITH {_KNOWN}, {_PRICES},
span AS (SELECT min({_day('timeOpen')}) AS d0, max({_day('timeOpen')}) AS d1 FROM known),
scoped AS (SELECT px.* FROM px, span WHERE px.asset IN (SELECT root FROM known)
           AND {_day('px.time')} BETWEEN span.d0 AND span.d1 AND px.price IS NOT NULL)
SELECT k.marketID, k.timeOpen, k.root, s.time AS price_date, s.price
FROM known k ASOF LEFT JOIN scoped s ON s.asset = k.root AND k.timeOpen >= s.time
"""

VALUE_TIMES_PRICE_SQL = f"""
WITH {_KNOWN}, {_PRICES}
SELECT k.marketID, k.timeOpen,
       CASE WHEN mc.baseConversionFactor = 0 THEN NULL ELSE k.baseVolume::DOUBLE / mc.baseConversionFactor END AS baseVol,
       px.price,
       (CASE WHEN mc.baseConversionFactor = 0 THEN NULL ELSE k.baseVolume::DOUBLE / mc.baseConversionFactor END) * px.price AS baseVolUSD
FROM known k
LEFT JOIN market_config mc ON mc.marketID = k.marketID
LEFT JOIN px ON px.asset = k.root AND px.time = timezone('UTC', {_day('k.timeOpen')}::TIMESTAMP)
"""

PRICE_GAPS_SQL = f"""
WITH {_KNOWN}, {_PRICES}
SELECT root, {_day('timeOpen')} AS day, count(*) AS candles FROM known k
WHERE NOT EXISTS (SELECT 1 FROM px WHERE px.asset = k.root AND {_day('px.time')} = {_day('k.timeOpen')}
                  AND px.price IS NOT NULL)
GROUP BY root, day
"""

READ_METRIC_SQL = """
SELECT asset, time, CASE WHEN isnan(PriceUSD) THEN NULL ELSE PriceUSD END AS PriceUSD
FROM asset_metrics
WHERE asset IN (SELECT DISTINCT split_part(base, '.', 1) FROM markets)
  AND time >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND time < TIMESTAMPTZ '2025-12-01 00:00:00+00'
"""

GET_METRIC_WIDE_SQL = """
SELECT time AS date,
       max(CASE WHEN asset = 'grd' THEN CASE WHEN isnan(PriceUSD) THEN NULL ELSE PriceUSD END END) AS grd,
       max(CASE WHEN asset = 'usd' THEN CASE WHEN isnan(PriceUSD) THEN NULL ELSE PriceUSD END END) AS usd
FROM asset_metrics
WHERE asset IN ('usd', 'grd')
  AND time >= TIMESTAMPTZ '2025-11-01 00:00:00+00' AND time < TIMESTAMPTZ '2025-11-16 00:00:00+00'
GROUP BY time ORDER BY time
"""

PIVOT_METRIC_SQL = """
SELECT time AS date,
       max(CASE WHEN asset = 'grd' THEN CASE WHEN isnan(ReferenceRateUSD) THEN NULL ELSE ReferenceRateUSD END END) AS grd,
       max(CASE WHEN asset = 'usd' THEN CASE WHEN isnan(ReferenceRateUSD) THEN NULL ELSE ReferenceRateUSD END END) AS usd
FROM asset_metrics WHERE asset IN ('usd', 'grd') GROUP BY time
"""

FILL_DAILY_PRICES_SQL = f"""
WITH ok AS (
  SELECT asset, {_day('time')} AS source_day, arg_max(PriceUSD, time) AS price
  FROM asset_metrics WHERE PriceUSD IS NOT NULL AND NOT isnan(PriceUSD) GROUP BY asset, source_day
),
days AS (
  SELECT a.asset, d::DATE AS day
  FROM (SELECT asset, min(source_day) AS d0 FROM ok GROUP BY asset) a,
       generate_series(a.d0::TIMESTAMP, DATE '2025-11-30'::TIMESTAMP, INTERVAL 1 DAY) g(d)
)
SELECT d.asset, d.day, o.price, o.source_day
FROM days d ASOF JOIN ok o ON o.asset = d.asset AND d.day >= o.source_day
"""

_VALUED = """
cv AS (
  SELECT e.name AS exchange, m.name AS market, c.timeOpen AS t, m.base AS baseAsset, m.quote AS quoteAsset,
         CASE WHEN mc.baseConversionFactor = 0 THEN NULL ELSE c.baseVolume::DOUBLE / mc.baseConversionFactor END AS baseVol,
         CASE WHEN mc.quoteConversionFactor = 0 THEN NULL ELSE c.quoteVolume::DOUBLE / mc.quoteConversionFactor END AS quoteVol
  FROM candles c
  LEFT JOIN markets m ON m.ID = c.marketID
  LEFT JOIN market_config mc ON mc.marketID = c.marketID
  LEFT JOIN exchanges e ON e.ID = m.exchangeID
)"""

CONVERT_VALUE_USD_SQL = f"""
WITH cv AS (SELECT * FROM ({CANDLE_VIEW_SQL})), {_PRICES},
span AS (SELECT min({_day('timeOpen')}) AS d0, max({_day('timeOpen')}) AS d1 FROM cv),
scoped AS (SELECT px.* FROM px, span
           WHERE px.asset IN (SELECT split_part(baseAsset, '.', 1) FROM cv WHERE baseAsset IS NOT NULL)
             AND {_day('px.time')} BETWEEN span.d0 AND span.d1),
matched AS (SELECT cv.*, (SELECT max(time) FROM scoped WHERE scoped.time <= cv.timeOpen) AS pd FROM cv)
SELECT m.* EXCLUDE (pd), m.baseVol * s.price AS baseVolUSD
FROM matched m LEFT JOIN scoped s ON s.asset = split_part(m.baseAsset, '.', 1) AND s.time = m.pd
"""

DAILY_USD_VOLUME_BY_EXCHANGE_SQL = f"""
WITH {_VALUED}, {_PRICES},
span AS (SELECT min({_day('t')}) AS d0, max({_day('t')}) AS d1 FROM cv),
scoped AS (SELECT px.* FROM px, span
           WHERE px.asset IN (SELECT split_part(baseAsset, '.', 1) FROM cv WHERE baseAsset IS NOT NULL)
             AND {_day('px.time')} BETWEEN span.d0 AND span.d1),
matched AS (SELECT cv.*, (SELECT max(time) FROM scoped WHERE scoped.time <= cv.t) AS pd FROM cv)
SELECT {_day('m.t')} AS day, m.exchange, m.market, coalesce(sum(m.baseVol * s.price), 0.0) AS baseVolUSD
FROM matched m LEFT JOIN scoped s ON s.asset = split_part(m.baseAsset, '.', 1) AND s.time = m.pd
WHERE m.market IS NOT NULL AND m.exchange IS NOT NULL
GROUP BY ALL
"""

DAILY_USD_VOLUME_PER_ASSET_SQL = f"""
WITH {_VALUED}, {_PRICES},
span AS (SELECT min({_day('t')}) AS d0, max({_day('t')}) AS d1 FROM cv),
scoped AS (SELECT px.* FROM px, span
           WHERE px.asset IN (SELECT split_part(baseAsset, '.', 1) FROM cv WHERE baseAsset IS NOT NULL)
             AND {_day('px.time')} BETWEEN span.d0 AND span.d1 AND px.price IS NOT NULL),
rooted AS (SELECT cv.*, split_part(baseAsset, '.', 1) AS root FROM cv),
matched AS (SELECT r.*, s.price FROM rooted r ASOF LEFT JOIN scoped s ON s.asset = r.root AND r.t >= s.time)
SELECT {_day('t')} AS day, market, coalesce(sum(baseVol * price), 0.0) AS baseVolUSD
FROM matched WHERE market IS NOT NULL GROUP BY ALL
"""

DAILY_QUOTE_VOLUME_USD_SQL = f"""
WITH {_VALUED}, {_PRICES},
known AS (SELECT * FROM cv WHERE market IS NOT NULL),
span AS (SELECT min({_day('t')}) AS d0, max({_day('t')}) AS d1 FROM known),
scoped AS (SELECT px.* FROM px, span
           WHERE px.asset IN (SELECT split_part(quoteAsset, '.', 1) FROM known)
             AND {_day('px.time')} BETWEEN span.d0 AND span.d1),
matched AS (SELECT k.*, (SELECT max(time) FROM scoped WHERE scoped.time <= k.t) AS pd FROM known k)
SELECT {_day('m.t')} AS day, m.market, coalesce(sum(m.quoteVol * s.price), 0.0) AS quoteVolUSD
FROM matched m LEFT JOIN scoped s ON s.asset = split_part(m.quoteAsset, '.', 1) AND s.time = m.pd
GROUP BY ALL
"""

BOOK_DEPTH_USD_SQL = f"""
WITH lv AS (SELECT DISTINCT * FROM books WHERE marketID IN (SELECT ID FROM markets)),
snaps AS (
  SELECT marketID, TimeStamp,
         coalesce(sum(qty) FILTER (WHERE side = 'buy'), 0) AS buy,
         coalesce(sum(qty) FILTER (WHERE side = 'sell'), 0) AS sell
  FROM lv GROUP BY marketID, TimeStamp
),
rows AS (
  SELECT s.marketID, s.TimeStamp, split_part(m.base, '.', 1) AS root,
         CASE WHEN mc.baseConversionFactor = 0 THEN NULL ELSE s.buy::DOUBLE / mc.baseConversionFactor END AS buy_units,
         CASE WHEN mc.baseConversionFactor = 0 THEN NULL ELSE s.sell::DOUBLE / mc.baseConversionFactor END AS sell_units
  FROM snaps s JOIN markets m ON m.ID = s.marketID LEFT JOIN market_config mc ON mc.marketID = s.marketID
),
{_PRICES.strip()},
ok AS (SELECT * FROM px WHERE price IS NOT NULL)
SELECT r.marketID, r.TimeStamp, r.buy_units, r.sell_units, (r.buy_units + r.sell_units) * ok.price AS depth_usd
FROM rows r ASOF LEFT JOIN ok ON ok.asset = r.root AND r.TimeStamp >= ok.time
"""

DAILY_BOOK_DEPTH_USD_SQL = f"""
WITH d AS ({BOOK_DEPTH_USD_SQL})
SELECT {_day('d.TimeStamp')} AS day, d.marketID, e.name AS exchange, m.name AS market,
       count(*) AS snapshots, count(d.depth_usd) AS priced_snapshots, avg(d.depth_usd) AS avg_depth_usd
FROM d LEFT JOIN markets m ON m.ID = d.marketID LEFT JOIN exchanges e ON e.ID = m.exchangeID
GROUP BY ALL
"""

BOOK_SPREAD_SQL = """
WITH s AS (
  SELECT marketID, TimeStamp,
         max(rate) FILTER (WHERE side = 'buy') AS best_bid,
         min(rate) FILTER (WHERE side = 'sell') AS best_ask
  FROM books GROUP BY marketID, TimeStamp
)
SELECT *, CASE WHEN best_bid + best_ask = 0 THEN NULL
               ELSE (best_ask - best_bid) * 10000.0 / ((best_bid + best_ask) / 2.0) END AS spread_bps
FROM s
"""

CANDLE_GAPS_SQL = f"""
WITH bars AS (SELECT marketID, {_day('timeOpen')} AS day FROM candles),
spans AS (SELECT marketID, min(day) AS d0, max(day) AS d1 FROM bars GROUP BY marketID),
expected AS (
  SELECT marketID, unnest(generate_series(d0::TIMESTAMP, d1::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM spans
)
SELECT x.marketID, e.name AS exchange, m.name AS market, x.day
FROM expected x
LEFT JOIN markets m ON m.ID = x.marketID
LEFT JOIN exchanges e ON e.ID = m.exchangeID
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.marketID = x.marketID AND b.day = x.day)
"""

ATTACH_VALUE_SQL = f"""
WITH {_PRICES},
cf AS (
  SELECT c.*, m.ID AS mid, split_part(m.base, '.', 1) AS root,
         CASE WHEN mc.baseConversionFactor = 0 THEN NULL ELSE c.baseVolume::DOUBLE / mc.baseConversionFactor END AS baseVol
  FROM candles c LEFT JOIN markets m ON m.ID = c.marketID LEFT JOIN market_config mc ON mc.marketID = c.marketID
),
span AS (SELECT min({_day('timeOpen')}) AS d0, max({_day('timeOpen')}) AS d1 FROM cf WHERE mid IS NOT NULL),
scoped AS (SELECT px.* FROM px, span WHERE px.asset IN (SELECT root FROM cf WHERE mid IS NOT NULL)
           AND {_day('px.time')} BETWEEN span.d0 AND span.d1),
matched AS (SELECT cf.*, (SELECT max(time) FROM scoped WHERE scoped.time <= cf.timeOpen) AS pd FROM cf)
SELECT m.marketID, m.timeOpen, m.timeClose, m.baseVolume, m.quoteVolume, m.high, m.low, m.open, m.close,
       m.baseVol * s.price AS baseVolUSD
FROM matched m LEFT JOIN scoped s ON s.asset = m.root AND s.time = m.pd
"""

# Price levels of every valid order-book response, parsed with DuckDB's JSON reader.
BOOK_LEVELS_SQL = """WITH p AS (SELECT DISTINCT ON (payload_id) * FROM payloads WHERE endpoint = 'orderbook'),
ok AS (
  SELECT payload_id, exchange, base, quote, fetched_at, body::JSON AS j FROM p
  WHERE status IS NOT NULL AND status < 400 AND json_valid(body) AND trim(body) <> 'null'
),
o AS (SELECT ok.*, from_json(j->'orders', '["json"]') AS orders FROM ok WHERE json_exists(j, '$.orders')),
good AS (
  SELECT * FROM o WHERE json_type(j->'orders') <> 'ARRAY' AND json_exists(j, '$.orders.rate') AND json_exists(j, '$.orders.qty') AND json_exists(j, '$.orders.side')
     OR json_type(j->'orders') = 'ARRAY' AND coalesce(list_bool_and(list_transform(orders, lambda e:
          json_type(e) = 'OBJECT' AND json_exists(e, '$.rate') AND json_exists(e, '$.qty') AND json_exists(e, '$.side'))), true)
),
lv AS (
  SELECT payload_id, exchange, base, quote, fetched_at, u.i - 1 AS pos,
         (u.e->>'rate')::BIGINT AS rate, (u.e->>'qty')::BIGINT AS qty, (u.e->>'side')::INT AS side
  FROM good, unnest(orders) WITH ORDINALITY AS u(e, i)
  WHERE json_type(j->'orders') = 'ARRAY'
)
SELECT payload_id, exchange, base, quote, fetched_at, rate, sum(qty)::BIGINT AS qty,
       CASE WHEN arg_min(side, pos) = 1 THEN 'buy' ELSE 'sell' END AS side
FROM lv GROUP BY payload_id, exchange, base, quote, fetched_at, rate
"""

# The candles table after the 24h upsert of the landed candle responses.
SYNC_CANDLES_SQL = """
WITH p AS (SELECT DISTINCT ON (payload_id) * FROM payloads WHERE endpoint = 'candles' AND period = '24h'),
ok AS (
  SELECT payload_id, exchange, base, quote, fetched_at, body::JSON AS j FROM p
  WHERE status IS NOT NULL AND status < 400 AND json_valid(body) AND trim(body) <> 'null'
),
arr AS (
  SELECT ok.*,
         from_json(j->'startStamps', '["BIGINT"]') AS s, from_json(j->'endStamps', '["BIGINT"]') AS e,
         from_json(j->'matchVolumes', '["BIGINT"]') AS bv, from_json(j->'quoteVolumes', '["BIGINT"]') AS qv,
         from_json(j->'highRates', '["BIGINT"]') AS hi, from_json(j->'lowRates', '["BIGINT"]') AS lo,
         from_json(j->'startRates', '["BIGINT"]') AS op, from_json(j->'endRates', '["BIGINT"]') AS cl
  FROM ok
  WHERE json_type(j->'startStamps') = 'ARRAY' AND json_type(j->'endStamps') = 'ARRAY'
    AND json_type(j->'matchVolumes') = 'ARRAY' AND json_type(j->'quoteVolumes') = 'ARRAY'
    AND json_type(j->'highRates') = 'ARRAY' AND json_type(j->'lowRates') = 'ARRAY'
    AND json_type(j->'startRates') = 'ARRAY' AND json_type(j->'endRates') = 'ARRAY'
),
same AS (
  SELECT * FROM arr WHERE len(s) = len(e) AND len(s) = len(bv) AND len(s) = len(qv) AND len(s) = len(hi)
    AND len(s) = len(lo) AND len(s) = len(op) AND len(s) = len(cl)
),
mk AS (
  SELECT m.ID AS marketID, x.name AS exchange, m.base, m.quote
  FROM markets m JOIN exchanges x ON x.ID = m.exchangeID
),
bars AS (
  SELECT mk.marketID, make_timestamptz(s[i] * 1000) AS timeOpen, make_timestamptz(e[i] * 1000) AS timeClose,
         bv[i] AS baseVolume, qv[i] AS quoteVolume, hi[i] AS high, lo[i] AS low, op[i] AS open, cl[i] AS close,
         same.fetched_at, same.payload_id, i
  FROM same JOIN mk ON mk.exchange = same.exchange AND mk.base = same.base AND mk.quote = same.quote,
       range(1, len(s) + 1) r(i)
),
win AS (
  SELECT * EXCLUDE (fetched_at, payload_id, i, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY marketID, timeOpen ORDER BY fetched_at DESC, payload_id DESC, i DESC) AS rn
    FROM bars) WHERE rn = 1
)
SELECT * FROM win
UNION ALL
SELECT c.* FROM candles c WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.marketID = c.marketID AND w.timeOpen = c.timeOpen)
"""

ALL = {
    "convert_value_usd": CONVERT_VALUE_USD_SQL,
    "book_levels": BOOK_LEVELS_SQL,
    "daily_usd_volume": DAILY_USD_VOLUME_SQL,
    "candle_view": CANDLE_VIEW_SQL,
    "book_view": BOOK_VIEW_SQL,
    "time_bounds": TIME_BOUNDS_SQL,
    "distinct_assets": DISTINCT_ASSETS_SQL,
    "to_units": TO_UNITS_SQL,
    "to_day": TO_DAY_SQL,
    "asset_root": ASSET_ROOT_SQL,
    "orphan_facts": ORPHAN_FACTS_SQL,
    "latest_books": LATEST_BOOKS_SQL,
    "sort_book": SORT_BOOK_SQL,
    "sort_by_time": SORT_BY_TIME_SQL,
    "endpoint_urls": ENDPOINT_URLS_SQL,
    "markets_of_exchange": MARKETS_OF_EXCHANGE_SQL,
    "read_table": READ_TABLE_SQL,
    "run_sql": RUN_SQL_SQL,
    "scope_prices": SCOPE_PRICES_SQL,
    "asof_join": ASOF_JOIN_SQL,
    "asof_join_per_asset": ASOF_JOIN_PER_ASSET_SQL,
    "value_times_price": VALUE_TIMES_PRICE_SQL,
    "price_gaps": PRICE_GAPS_SQL,
    "read_metric": READ_METRIC_SQL,
    "get_metric_wide": GET_METRIC_WIDE_SQL,
    "pivot_metric": PIVOT_METRIC_SQL,
    "fill_daily_prices": FILL_DAILY_PRICES_SQL,
    "daily_usd_volume_by_exchange": DAILY_USD_VOLUME_BY_EXCHANGE_SQL,
    "daily_usd_volume_per_asset": DAILY_USD_VOLUME_PER_ASSET_SQL,
    "daily_quote_volume_usd": DAILY_QUOTE_VOLUME_USD_SQL,
    "book_depth_usd": BOOK_DEPTH_USD_SQL,
    "daily_book_depth_usd": DAILY_BOOK_DEPTH_USD_SQL,
    "candle_gaps": CANDLE_GAPS_SQL,
    "book_spread": BOOK_SPREAD_SQL,
    "attach_value": ATTACH_VALUE_SQL,
}

# Statements of what store-writing jobs leave in their table.
WRITES = {
    "sync_candles": SYNC_CANDLES_SQL,
}
