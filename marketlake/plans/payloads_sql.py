"""Reference SQL (DuckDB dialect) for the jobs over landed responses.

DuckDB parses the bodies with its own JSON reader, so these statements are an
independent check of the validation, flattening and keyed-write rules. All
of them start from ``checked``: one row per distinct payload_id with its
``read_error``, its first validation ``error`` and the parsed body ``j``.
"""

from __future__ import annotations

from marketlake import schemas


def _every(container: str, path: str) -> str:
    """Key check on a list (every element) or any other value (itself)."""
    return (
        f"(CASE WHEN json_type(j, '{container}') = 'ARRAY' THEN coalesce(list_bool_and(list_transform("
        f"from_json(json_extract(j, '{container}'), '[\"json\"]'), lambda e: coalesce(json_type(e) = 'OBJECT' "
        f"AND json_exists(e, '{path}'), false))), true) "
        f"ELSE coalesce(json_type(j, '{container}') = 'OBJECT' AND json_exists(json_extract(j, '{container}'), '{path}'), false) END)"
    )


def _top(path: str) -> str:
    return f"coalesce(json_exists(j, '{path}'), false)"


def _first_missing(checks: list[tuple[str | None, str, str]]) -> str:
    parts = []
    for container, path, key in checks:
        ok = _top(path) if container is None else _every(container, path)
        parts.append(f"WHEN NOT {ok} THEN '{key} key not found'")
    return "CASE " + " ".join(parts) + " END"


_CONFIG = _first_missing([
    (None, "$.assets", "assets"),
    (None, "$.markets", "markets"),
    ("$.markets", "$.quote", "quote"),
    ("$.markets", "$.base", "base"),
    ("$.assets", "$.unitinfo.conventional.conversionFactor", "conversionFactor"),
])
_ORDERBOOK = _first_missing([
    (None, "$.orders", "orders"),
    ("$.orders", "$.rate", "rate"),
    ("$.orders", "$.qty", "qty"),
    ("$.orders", "$.side", "side"),
])
_CANDLES = _first_missing([(None, f"$.{a}", a) for a in schemas.CANDLE_ARRAYS])
_ALL_ARRAYS = " AND ".join(f"json_type(j, '$.{a}') = 'ARRAY'" for a in schemas.CANDLE_ARRAYS)
_SAME_LENGTH = " AND ".join(
    f"json_array_length(j, '$.{a}') = json_array_length(j, '$.startStamps')" for a in schemas.CANDLE_ARRAYS[1:]
)

_READ_ERROR = (
    "CASE WHEN status IS NULL OR status >= 400 OR body IS NULL OR NOT json_valid(body) THEN 'response error' "
    "WHEN trim(body, ' \t\n\r') = 'null' THEN 'no data returned' END"
)

# One row per distinct payload_id: read error, first validation error, parsed body.
CHECKED = f"""
landed AS (SELECT DISTINCT ON (payload_id) * FROM payloads),
parsed AS (
  SELECT *, {_READ_ERROR} AS read_error,
         CASE WHEN json_valid(body) THEN body::JSON END AS j
  FROM landed
),
checked AS (
  SELECT * EXCLUDE (j), j,
         coalesce(read_error, CASE endpoint
           WHEN 'config' THEN {_CONFIG}
           WHEN 'orderbook' THEN {_ORDERBOOK}
           WHEN 'candles' THEN coalesce({_CANDLES},
               CASE WHEN NOT ({_ALL_ARRAYS} AND {_SAME_LENGTH}) THEN '{"All arrays must be of the same length"}' END)
         END) AS error
  FROM parsed
)"""

READ_PAYLOADS_SQL = f"""
SELECT payload_id, run_id, exchange, endpoint, base, quote, period, fetched_at, status, body,
       {_READ_ERROR} AS error
FROM payloads
"""

VALIDATE_KEYS_SQL = f"""
WITH {CHECKED}
SELECT payload_id, endpoint, error FROM checked
"""

_ASSET_CTES = """
assets AS (
  SELECT payload_id, exchange, fetched_at, u.i - 1 AS pos,
         TRY_CAST(u.e->>'id' AS BIGINT) AS id, u.e->>'symbol' AS symbol,
         TRY_CAST(u.e->'unitinfo'->'conventional'->>'conversionFactor' AS BIGINT) AS conversionFactor
  FROM checked, unnest(from_json(j->'assets', '["json"]')) WITH ORDINALITY AS u(e, i)
  WHERE endpoint = 'config' AND error IS NULL AND json_type(j, '$.assets') = 'ARRAY'
),
listed AS (
  SELECT payload_id, exchange, fetched_at, u.i - 1 AS pos, u.e->>'name' AS name,
         TRY_CAST(u.e->>'base' AS BIGINT) AS base_id, TRY_CAST(u.e->>'quote' AS BIGINT) AS quote_id,
         TRY_CAST(u.e->>'epochlen' AS BIGINT) AS epochlen, TRY_CAST(u.e->>'lotsize' AS BIGINT) AS lotsize,
         TRY_CAST(u.e->>'parcelSize' AS BIGINT) AS parcelSize, TRY_CAST(u.e->>'ratestep' AS BIGINT) AS ratestep
  FROM checked, unnest(from_json(j->'markets', '["json"]')) WITH ORDINALITY AS u(e, i)
  WHERE endpoint = 'config' AND error IS NULL AND json_type(j, '$.markets') = 'ARRAY'
),
resolved AS (
  SELECT l.*,
         (SELECT symbol FROM assets a WHERE a.payload_id = l.payload_id AND a.id = l.base_id ORDER BY a.pos LIMIT 1) AS base,
         (SELECT symbol FROM assets a WHERE a.payload_id = l.payload_id AND a.id = l.quote_id ORDER BY a.pos LIMIT 1) AS quote,
         (SELECT conversionFactor FROM assets a WHERE a.payload_id = l.payload_id AND a.id = l.base_id ORDER BY a.pos LIMIT 1) AS baseConversionFactor,
         (SELECT conversionFactor FROM assets a WHERE a.payload_id = l.payload_id AND a.id = l.quote_id ORDER BY a.pos LIMIT 1) AS quoteConversionFactor,
         EXISTS (SELECT 1 FROM assets a WHERE a.payload_id = l.payload_id AND a.id = l.base_id)
           AND EXISTS (SELECT 1 FROM assets a WHERE a.payload_id = l.payload_id AND a.id = l.quote_id) AS resolved
  FROM listed l
)"""

_ASSETS = f"{CHECKED},{_ASSET_CTES}"

PARSE_ASSETS_SQL = f"WITH {_ASSETS} SELECT * FROM assets"

PARSE_MARKETS_SQL = f"WITH {_ASSETS} SELECT * FROM listed"

RESOLVE_ASSETS_SQL = f"""
WITH {_ASSETS}
SELECT payload_id, exchange, fetched_at, pos, name, base, quote,
       baseConversionFactor, quoteConversionFactor, resolved
FROM resolved
"""

RESOLVE_MARKET_IDS_SQL = f"""
WITH {_ASSETS}
SELECT r.payload_id, r.pos, r.exchange, r.name, r.base, r.quote, x.ID AS exchangeID, m.ID AS marketID
FROM resolved r
LEFT JOIN exchanges x ON x.name = r.exchange
LEFT JOIN markets m ON m.exchangeID = x.ID AND m.name = r.name AND m.base = r.base AND m.quote = r.quote
WHERE r.resolved
"""

ENFORCE_NOT_NULL_SQL = f"""
WITH {_ASSETS}
SELECT x.ID AS exchangeID, r.name, r.base, r.quote
FROM resolved r LEFT JOIN exchanges x ON x.name = r.exchange
WHERE x.ID IS NOT NULL AND r.name IS NOT NULL AND r.base IS NOT NULL AND r.quote IS NOT NULL
"""


def _new_markets(ex: str, mk: str) -> str:
    """CTEs cand, fresh, numbered: markets first listed, numbered after ``mk``'s largest ID."""
    return f"""
cand AS (
  SELECT x.ID AS exchangeID, r.name, r.base, r.quote,
         min((r.fetched_at, r.payload_id, r.pos)) AS first_listing
  FROM resolved r JOIN {ex} x ON x.name = r.exchange
  WHERE r.resolved AND r.name IS NOT NULL AND r.base IS NOT NULL AND r.quote IS NOT NULL
  GROUP BY ALL
),
fresh AS (
  SELECT c.* FROM cand c
  WHERE NOT EXISTS (SELECT 1 FROM {mk} m WHERE m.exchangeID = c.exchangeID AND m.name = c.name
                    AND m.base = c.base AND m.quote = c.quote)
),
numbered AS (
  SELECT exchangeID, name, base, quote,
         (SELECT coalesce(max(ID), 0) FROM {mk}) + row_number() OVER (ORDER BY first_listing) AS ID
  FROM fresh
)"""


def _new_exchanges(ex: str) -> str:
    """CTEs pieces, first_seen, new_names, new_exchanges: names of the runs' lists
    not in ``ex``, numbered after its largest ID by first appearance."""
    return f"""
pieces AS (
  SELECT r.started_at, r.run_id, u.i AS pos, u.name
  FROM collection_runs r, unnest(string_split(r.exchanges, ',')) WITH ORDINALITY AS u(name, i)
  WHERE u.name <> ''
),
first_seen AS (SELECT name, min((started_at, run_id, pos)) AS f FROM pieces GROUP BY name),
new_names AS (SELECT * FROM first_seen WHERE name NOT IN (SELECT name FROM {ex})),
new_exchanges AS (
  SELECT (SELECT coalesce(max(ID), 0) FROM {ex}) + row_number() OVER (ORDER BY f) AS ID, name FROM new_names
)"""


_NEW_MARKETS = f"{_ASSETS},{_new_markets('exchanges', 'markets')}"

ASSIGN_IDS_SQL = f"WITH {_NEW_MARKETS} SELECT exchangeID, name, base, quote, ID FROM numbered"

SYNC_MARKETS_SQL = f"""
WITH {_NEW_MARKETS}
SELECT ID, exchangeID, name, base, quote FROM markets
UNION ALL
SELECT ID, exchangeID, name, base, quote FROM numbered
"""

UPSERT_SQL = f"""
WITH {_ASSETS},
matched AS (
  SELECT m.ID AS marketID, r.epochlen, r.lotsize, r.parcelSize, r.ratestep,
         r.baseConversionFactor, r.quoteConversionFactor, r.fetched_at AS LastUpdated, r.payload_id, r.pos
  FROM resolved r
  JOIN exchanges x ON x.name = r.exchange
  JOIN markets m ON m.exchangeID = x.ID AND m.name = r.name AND m.base = r.base AND m.quote = r.quote
  WHERE r.resolved
),
win AS (
  SELECT * EXCLUDE (payload_id, pos, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY marketID ORDER BY LastUpdated DESC, payload_id DESC, pos DESC) AS rn
    FROM matched) WHERE rn = 1
)
SELECT * FROM win
UNION ALL
SELECT * FROM market_config mc WHERE mc.marketID NOT IN (SELECT marketID FROM win)
"""

DELISTED_MARKETS_SQL = f"""
WITH {_ASSETS},
responses AS (
  SELECT c.payload_id, c.fetched_at, x.ID AS exchangeID, x.name AS exchange
  FROM checked c JOIN exchanges x ON x.name = c.exchange
  WHERE c.endpoint = 'config' AND c.error IS NULL
),
latest AS (
  SELECT exchangeID, exchange, arg_max(payload_id, (fetched_at, payload_id)) AS latest_id
  FROM responses GROUP BY ALL
),
listings AS (
  SELECT x.ID AS exchangeID, r.payload_id, r.fetched_at, r.name, r.base, r.quote
  FROM resolved r JOIN exchanges x ON x.name = r.exchange WHERE r.resolved
)
SELECT m.ID, l.exchange, m.name,
       (SELECT max(fetched_at) FROM listings s WHERE s.exchangeID = m.exchangeID AND s.name = m.name
          AND s.base = m.base AND s.quote = m.quote) AS last_listed
FROM markets m JOIN latest l ON l.exchangeID = m.exchangeID
WHERE NOT EXISTS (SELECT 1 FROM listings s WHERE s.payload_id = l.latest_id AND s.exchangeID = m.exchangeID
                  AND s.name = m.name AND s.base = m.base AND s.quote = m.quote)
"""

CONFIG_CHANGES_SQL = f"""
WITH {_ASSETS},
matched AS (
  SELECT m.ID AS marketID, r.fetched_at, r.payload_id, r.pos, r.lotsize, r.ratestep, 1 AS src
  FROM resolved r
  JOIN exchanges x ON x.name = r.exchange
  JOIN markets m ON m.exchangeID = x.ID AND m.name = r.name AND m.base = r.base AND m.quote = r.quote
  WHERE r.resolved
),
seq AS (
  SELECT * FROM matched
  UNION ALL
  SELECT marketID, NULL, NULL, NULL, lotsize, ratestep, 0 FROM market_config
  WHERE marketID IN (SELECT marketID FROM matched)
),
logged AS (
  SELECT *, lag(lotsize) OVER w AS old_lotsize, lag(ratestep) OVER w AS old_ratestep, lag(src) OVER w AS prev
  FROM seq WINDOW w AS (PARTITION BY marketID ORDER BY src, fetched_at, payload_id, pos)
)
SELECT marketID, fetched_at, payload_id, old_lotsize, lotsize AS new_lotsize, old_ratestep, ratestep AS new_ratestep
FROM logged
WHERE src = 1 AND prev IS NOT NULL
  AND (lotsize IS DISTINCT FROM old_lotsize OR ratestep IS DISTINCT FROM old_ratestep)
"""

_ORDERS = f"""
{CHECKED},
orders AS (
  SELECT payload_id, exchange, base, quote, fetched_at, u.i - 1 AS pos,
         TRY_CAST(u.e->>'rate' AS BIGINT) AS rate, TRY_CAST(u.e->>'qty' AS BIGINT) AS qty,
         TRY_CAST(u.e->>'side' AS INT) AS side
  FROM checked, unnest(from_json(j->'orders', '["json"]')) WITH ORDINALITY AS u(e, i)
  WHERE endpoint = 'orderbook' AND error IS NULL AND json_type(j, '$.orders') = 'ARRAY'
),
levels AS (
  SELECT payload_id, exchange, base, quote, fetched_at, rate, sum(qty)::BIGINT AS qty,
         CASE WHEN arg_min(side, pos) = 1 THEN 'buy' ELSE 'sell' END AS side
  FROM orders GROUP BY payload_id, exchange, base, quote, fetched_at, rate
),
stamped AS (
  SELECT l.payload_id, m.ID AS marketID, l.fetched_at AS TimeStamp, l.side, l.rate, l.qty
  FROM levels l
  JOIN exchanges x ON x.name = l.exchange
  JOIN markets m ON m.exchangeID = x.ID AND m.base = l.base AND m.quote = l.quote
),
chosen AS (
  SELECT * FROM stamped s
  WHERE s.payload_id = (SELECT min(payload_id) FROM stamped t WHERE t.marketID = s.marketID AND t.TimeStamp = s.TimeStamp)
    AND NOT EXISTS (SELECT 1 FROM books b WHERE b.marketID = s.marketID AND b.TimeStamp = s.TimeStamp)
)"""

PARSE_ORDERS_SQL = f"WITH {_ORDERS} SELECT * FROM orders"

DECODE_SIDE_SQL = f"""
WITH {_ORDERS}
SELECT payload_id, pos, side, CASE WHEN side = 1 THEN 'buy' ELSE 'sell' END AS side_text FROM orders
"""

STAMP_ROWS_SQL = f"WITH {_ORDERS} SELECT * FROM stamped"

APPEND_SNAPSHOT_SQL = f"WITH {_ORDERS} SELECT marketID, TimeStamp, side, rate, qty FROM chosen"

SNAPSHOT_BOOKS_SQL = f"""
WITH {_ORDERS}
SELECT * FROM books
UNION ALL
SELECT marketID, TimeStamp, side, rate, qty FROM chosen
"""

_ARRAY_COLS = ", ".join(
    f"from_json(j->'{a}', '[\"BIGINT\"]') AS {a}" for a in schemas.CANDLE_ARRAYS
)
_BAR_COLS = ", ".join(f"{a}[i] AS {a}" for a in schemas.CANDLE_ARRAYS)

def _bar_ctes(ex: str, mk: str) -> str:
    """CTEs arrays, bars, daily: bars of accepted candle responses; daily adds the
    market of 24h bars found through ``ex`` and ``mk``."""
    return f"""
arrays AS (
  SELECT payload_id, exchange, base, quote, period, fetched_at, {_ARRAY_COLS}
  FROM checked WHERE endpoint = 'candles' AND error IS NULL
),
bars AS (
  SELECT payload_id, exchange, base, quote, period, fetched_at, (i - 1)::INT AS pos, {_BAR_COLS}
  FROM arrays, range(1, len(startStamps) + 1) r(i)
),
daily AS (
  SELECT m.ID AS marketID, make_timestamptz(b.startStamps * 1000) AS timeOpen,
         make_timestamptz(b.endStamps * 1000) AS timeClose, b.matchVolumes AS baseVolume,
         b.quoteVolumes AS quoteVolume, b.highRates AS high, b.lowRates AS low,
         b.startRates AS open, b.endRates AS close, b.fetched_at, b.payload_id, b.pos
  FROM bars b
  JOIN {ex} x ON x.name = b.exchange
  JOIN {mk} m ON m.exchangeID = x.ID AND m.base = b.base AND m.quote = b.quote
  WHERE b.period = '24h'
)"""


_BARS = f"{CHECKED},{_bar_ctes('exchanges', 'markets')}"

PARSE_CANDLES_SQL = f"WITH {_BARS} SELECT * FROM bars"

MAP_COLUMNS_SQL = f"""
WITH {_BARS}
SELECT payload_id, pos, startStamps AS timeOpen, endStamps AS timeClose, matchVolumes AS baseVolume,
       quoteVolumes AS quoteVolume, highRates AS high, lowRates AS low, startRates AS open, endRates AS close
FROM bars
"""

FROM_EPOCH_MS_SQL = f"""
WITH {_BARS}
SELECT payload_id, pos, make_timestamptz(startStamps * 1000) AS timeOpen,
       make_timestamptz(endStamps * 1000) AS timeClose
FROM bars
"""

INSERT_IGNORE_SQL = f"""
WITH {_BARS},
fresh AS (
  SELECT * EXCLUDE (fetched_at, payload_id, pos, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY marketID, timeOpen ORDER BY fetched_at, payload_id, pos) AS rn
    FROM daily d
    WHERE NOT EXISTS (SELECT 1 FROM candles c WHERE c.marketID = d.marketID AND c.timeOpen = d.timeOpen))
  WHERE rn = 1
)
SELECT * FROM candles
UNION ALL
SELECT * FROM fresh
"""

CANDLE_REVISIONS_SQL = f"""
WITH {_BARS},
final AS (
  SELECT marketID, timeOpen,
         arg_max((timeClose, baseVolume, quoteVolume, high, low, open, close), (fetched_at, payload_id, pos)) AS f,
         count(DISTINCT payload_id) AS responses
  FROM daily GROUP BY marketID, timeOpen
)
SELECT c.marketID, c.timeOpen, c.baseVolume AS stored_baseVolume, f.f[2] AS final_baseVolume,
       c.close AS stored_close, f.f[7] AS final_close, f.responses
FROM candles c JOIN final f USING (marketID, timeOpen)
WHERE (c.timeClose, c.baseVolume, c.quoteVolume, c.high, c.low, c.open, c.close) IS DISTINCT FROM f.f
"""

PAYLOAD_REJECTS_SQL = f"""
WITH {CHECKED},
withx AS (SELECT c.*, x.ID AS eid FROM checked c LEFT JOIN exchanges x ON x.name = c.exchange)
SELECT payload_id, exchange, endpoint, fetched_at,
       coalesce(error,
                CASE WHEN endpoint = 'config' AND eid IS NULL THEN 'unknown exchange' END,
                CASE WHEN (endpoint = 'orderbook' OR (endpoint = 'candles' AND period = '24h'))
                      AND NOT EXISTS (SELECT 1 FROM markets m WHERE m.exchangeID = w.eid
                                      AND m.base = w.base AND m.quote = w.quote)
                     THEN 'unknown market' END) AS reason
FROM withx w
WHERE reason IS NOT NULL
"""

DEDUPE_PAYLOADS_SQL = """
SELECT min(payload_id) AS payload_id, arg_min(run_id, payload_id) AS run_id,
       exchange, endpoint, base, quote, period, fetched_at, status, body
FROM payloads
GROUP BY exchange, endpoint, base, quote, period, fetched_at, status, body
"""

# Keys are looked up by JSON pointers, in which ~ and / are written ~0 and ~1.
PAYLOAD_FIELDS_SQL = f"""
WITH RECURSIVE landed AS (SELECT DISTINCT ON (payload_id) * FROM payloads),
walk AS (
  SELECT payload_id, '$' AS path, body::JSON AS v FROM landed WHERE {_READ_ERROR} IS NULL
  UNION ALL
  SELECT payload_id, path || c.step, c.v FROM (
    SELECT payload_id, path, unnest(CASE json_type(v)
      WHEN 'OBJECT' THEN list_transform(json_keys(v), lambda k: {{'step': '.' || k, 'v': json_extract(v, '/' || replace(replace(k, '~', '~0'), '/', '~1'))}})
      WHEN 'ARRAY' THEN list_transform(json_extract(v, '$[*]'), lambda e: {{'step': '[]', 'v': e}}) END) AS c
    FROM walk WHERE json_type(v) IN ('OBJECT', 'ARRAY')
  )
),
fields AS (
  SELECT DISTINCT payload_id, path, CASE json_type(v)
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
  FROM walk
)
SELECT exchange, endpoint, path, type, count(*) AS responses, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields JOIN landed USING (payload_id) GROUP BY ALL
"""

RUN_SUMMARY_SQL = f"""
WITH {CHECKED}
SELECT c.run_id, r.started_at, c.endpoint, count(*) AS responses,
       count(*) FILTER (WHERE read_error IS NULL) AS accepted,
       count(*) FILTER (WHERE status IS NULL) AS unreachable
FROM checked c LEFT JOIN collection_runs r ON r.run_id = c.run_id
GROUP BY c.run_id, r.started_at, c.endpoint
"""

TO_UTC_SQL = """
SELECT payload_id, fetched_at, fetched_at AS parsed_naive, fetched_at AS parsed_zoned FROM payloads
"""

SYNC_EXCHANGES_SQL = f"""
WITH {_new_exchanges('exchanges')}
SELECT ID, name FROM exchanges
UNION ALL
SELECT ID, name FROM new_exchanges
"""

_NEWEST_BARS = """
newest AS (
  SELECT * EXCLUDE (fetched_at, payload_id, pos, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY marketID, timeOpen ORDER BY fetched_at DESC, payload_id DESC, pos DESC) AS rn
    FROM daily) WHERE rn = 1
)"""

# The candles table after one full pass: exchanges, then markets, then bars.
INGEST_BATCH_SQL = f"""
WITH {CHECKED},{_ASSET_CTES},{_new_exchanges('exchanges')},
ex_all AS (SELECT ID, name FROM exchanges UNION ALL SELECT ID, name FROM new_exchanges),
{_new_markets('ex_all', 'markets').strip()},
mk_all AS (SELECT ID, exchangeID, name, base, quote FROM markets UNION ALL SELECT ID, exchangeID, name, base, quote FROM numbered),
{_bar_ctes('ex_all', 'mk_all').strip()},
{_NEWEST_BARS.strip()}
SELECT * FROM newest
UNION ALL
SELECT c.* FROM candles c
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.marketID = c.marketID AND n.timeOpen = c.timeOpen)
"""

# The markets a full pass writes into an empty store.
REBUILD_TABLES_SQL = f"""
WITH {CHECKED},{_ASSET_CTES},
no_exchanges AS (SELECT ID, name FROM exchanges WHERE false),
no_markets AS (SELECT ID, exchangeID, name, base, quote FROM markets WHERE false),
{_new_exchanges('no_exchanges').strip()},
{_new_markets('new_exchanges', 'no_markets').strip()}
SELECT ID, exchangeID, name, base, quote FROM numbered
"""

CREATE_TABLES_SQL = """
SELECT 'exchanges' AS "table", count(*) AS rows FROM exchanges
UNION ALL SELECT 'markets', count(*) FROM markets
UNION ALL SELECT 'market_config', count(*) FROM market_config
UNION ALL SELECT 'books', count(*) FROM books
UNION ALL SELECT 'candles', count(*) FROM candles
"""

COLLECTION_OUTAGES_SQL = f"""
WITH {CHECKED},
polls AS (
  SELECT exchange, endpoint, base, quote, period, fetched_at,
         bool_or(error IS NULL) AS ok, arg_min(error, payload_id) AS error
  FROM checked GROUP BY ALL
),
marked AS (
  SELECT *,
         max(CASE WHEN ok THEN fetched_at END) OVER (request ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_ok,
         min(CASE WHEN ok THEN fetched_at END) OVER (request ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_ok
  FROM polls WINDOW request AS (PARTITION BY exchange, endpoint, base, quote, period ORDER BY fetched_at)
)
SELECT exchange, endpoint, base, quote, period, min(fetched_at) AS failed_from, max(fetched_at) AS failed_to,
       count(*) AS polls, arg_min(error, fetched_at) AS error, any_value(next_ok) AS recovered_at
FROM marked WHERE NOT ok GROUP BY exchange, endpoint, base, quote, period, last_ok
"""

# Read-only jobs.
READS = {
    "collection_outages": COLLECTION_OUTAGES_SQL,
    "read_payloads": READ_PAYLOADS_SQL,
    "validate_keys": VALIDATE_KEYS_SQL,
    "parse_assets": PARSE_ASSETS_SQL,
    "parse_markets": PARSE_MARKETS_SQL,
    "resolve_assets": RESOLVE_ASSETS_SQL,
    "resolve_market_ids": RESOLVE_MARKET_IDS_SQL,
    "enforce_not_null": ENFORCE_NOT_NULL_SQL,
    "assign_ids": ASSIGN_IDS_SQL,
    "delisted_markets": DELISTED_MARKETS_SQL,
    "config_changes": CONFIG_CHANGES_SQL,
    "parse_orders": PARSE_ORDERS_SQL,
    "decode_side": DECODE_SIDE_SQL,
    "stamp_rows": STAMP_ROWS_SQL,
    "parse_candles": PARSE_CANDLES_SQL,
    "map_columns": MAP_COLUMNS_SQL,
    "from_epoch_ms": FROM_EPOCH_MS_SQL,
    "candle_revisions": CANDLE_REVISIONS_SQL,
    "dedupe_payloads": DEDUPE_PAYLOADS_SQL,
    "run_summary": RUN_SUMMARY_SQL,
    "payload_fields": PAYLOAD_FIELDS_SQL,
    "to_utc": TO_UTC_SQL,
    "create_tables": CREATE_TABLES_SQL,
}

# Store-writing jobs: the table they leave behind.
WRITES = {
    "payload_rejects": PAYLOAD_REJECTS_SQL,
    "sync_exchanges": SYNC_EXCHANGES_SQL,
    "sync_markets": SYNC_MARKETS_SQL,
    "upsert": UPSERT_SQL,
    "append_snapshot": APPEND_SNAPSHOT_SQL,
    "snapshot_books": SNAPSHOT_BOOKS_SQL,
    "insert_ignore": INSERT_IGNORE_SQL,
    "ingest_batch": INGEST_BATCH_SQL,
    "rebuild_tables": REBUILD_TABLES_SQL,
}
