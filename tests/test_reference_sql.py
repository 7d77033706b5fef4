"""Every read-only job equals its reference SQL, evaluated by DuckDB."""

from __future__ import annotations

import pytest

from marketlake.plans import health, payloads, prices, reports, store, trading
from marketlake.plans import ingest, payloads_sql
from marketlake.plans.reference_sql import ALL, DEDUPE_BOOKS_SQL, WRITES
from marketlake.sources.tables import create_tables, import_tables
from tests.compare import duck, mismatches

JOBS = {
    "convert_value_usd": reports.convert_value_usd,
    "book_levels": payloads.book_levels,
    "daily_usd_volume": reports.daily_usd_volume,
    "candle_view": reports.candle_view,
    "book_view": reports.book_view,
    "time_bounds": reports.time_bounds,
    "distinct_assets": reports.distinct_assets,
    "to_units": store.to_units_query,
    "to_day": store.to_day_query,
    "asset_root": store.asset_root_query,
    "orphan_facts": store.orphan_facts,
    "latest_books": store.latest_books,
    "sort_book": store.sort_book,
    "sort_by_time": prices.sort_by_time,
    "endpoint_urls": store.endpoint_urls,
    "markets_of_exchange": store.markets_of_exchange,
    "read_table": store.wide_bars,
    "run_sql": store.markets_per_exchange,
    "scope_prices": reports.scope_prices_query,
    "asof_join": reports.asof_join,
    "asof_join_per_asset": reports.asof_join_per_asset,
    "value_times_price": reports.value_times_price,
    "price_gaps": reports.price_gaps,
    "read_metric": prices.read_metric,
    "get_metric_wide": prices.get_metric_wide,
    "pivot_metric": prices.pivot_metric_query,
    "fill_daily_prices": prices.fill_daily_prices,
    "daily_usd_volume_by_exchange": reports.daily_usd_volume_by_exchange,
    "daily_usd_volume_per_asset": reports.daily_usd_volume_per_asset,
    "daily_quote_volume_usd": reports.daily_quote_volume_usd,
    "book_depth_usd": reports.book_depth_usd,
    "daily_book_depth_usd": reports.daily_book_depth_usd,
    "candle_gaps": reports.candle_gaps,
    "book_spread": reports.book_spread,
    "attach_value": reports.attach_value,
}


def test_every_reference_has_a_job():
    assert set(JOBS) == set(ALL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (trading.execution_cost, trading.EXECUTION_COST_SQL),
    (trading.implied_prices, trading.IMPLIED_PRICES_SQL),
    (trading.consolidated_prices, trading.CONSOLIDATED_PRICES_SQL),
    (trading.resample_candles, trading.RESAMPLE_CANDLES_SQL),
    (trading.arbitrage_windows, trading.ARBITRAGE_WINDOWS_SQL),
    (reports.market_overview, reports.MARKET_OVERVIEW_SQL),
    (health.stream_lag, health.STREAM_LAG_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_report_equals_the_sql_beside_it(spark, data_root, folder, job, sql):
    tables_dir = f"{data_root}/{folder}"
    assert not mismatches(job(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    con = duck(tables_dir)
    problems = mismatches(JOBS[name](spark, tables_dir), con, ALL[name])
    assert not problems, problems


def test_sorted_outputs_are_ordered(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = [(r.marketID, r.TimeStamp, r.rate) for r in store.sort_book(spark, d).collect()]
    assert rows == sorted(rows)
    times = [(r.time is None, r.time, r.asset) for r in prices.sort_by_time(spark, d).collect()]
    assert times == sorted(times, key=lambda t: (t[0], t[1] or 0, t[2]))


def test_run_summary_counts(spark, data_root):
    d = f"{data_root}/odd"
    con = duck(d)
    sql = """
    WITH p AS (SELECT DISTINCT ON (payload_id) * FROM payloads)
    SELECT p.run_id, r.started_at, p.endpoint, count(*) AS responses,
           count(*) FILTER (WHERE status IS NOT NULL AND status < 400 AND json_valid(body) AND trim(body) <> 'null') AS accepted,
           count(*) FILTER (WHERE status IS NULL) AS unreachable
    FROM p LEFT JOIN collection_runs r USING (run_id) GROUP BY ALL
    """
    assert not mismatches(payloads.run_summary(spark, d), con, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sync_candles_equals_reference_sql(spark, data_root, scratch, folder):
    tables_dir = f"{data_root}/{folder}"
    import_tables(spark, tables_dir, scratch)
    written = ingest.sync_candles(spark, tables_dir, scratch)
    assert not mismatches(written, duck(tables_dir), WRITES["sync_candles"])


# --- jobs over landed responses, checked against DuckDB's own JSON parsing -----

PAYLOAD_JOBS = {
    "collection_outages": health.collection_outages,
    "read_payloads": payloads.read_payloads,
    "validate_keys": payloads.validate_keys,
    "parse_assets": payloads.parse_assets,
    "parse_markets": payloads.parse_markets,
    "resolve_assets": payloads.resolve_assets,
    "resolve_market_ids": store.resolve_market_ids,
    "enforce_not_null": store.enforce_not_null,
    "assign_ids": ingest.assign_market_ids,
    "delisted_markets": store.delisted_markets,
    "config_changes": store.config_changes,
    "parse_orders": payloads.parse_orders,
    "decode_side": payloads.decode_side,
    "stamp_rows": store.stamp_rows,
    "parse_candles": payloads.parse_candles,
    "map_columns": payloads.map_columns,
    "from_epoch_ms": payloads.from_epoch_ms,
    "candle_revisions": store.candle_revisions,
    "dedupe_payloads": payloads.dedupe_payloads,
    "run_summary": payloads.run_summary,
    "payload_fields": payloads.payload_fields,
    "to_utc": payloads.to_utc,
    "create_tables": create_tables,
}

STORE_JOBS = {
    "payload_rejects": ingest.record_rejects,
    "dedupe_books": lambda spark, _, store_dir: ingest.dedupe_books(spark, store_dir),
    "sync_exchanges": ingest.sync_exchanges,
    "sync_markets": ingest.sync_markets,
    "upsert": ingest.upsert_config,
    "append_snapshot": ingest.append_snapshot,
    "snapshot_books": ingest.snapshot_books,
    "insert_ignore": ingest.insert_ignore_candles,
    "ingest_batch": ingest.ingest_batch,
    "rebuild_tables": ingest.rebuild_tables,
}


def test_every_payload_reference_has_a_job():
    assert set(PAYLOAD_JOBS) == set(payloads_sql.READS)
    assert set(STORE_JOBS) == {*payloads_sql.WRITES, "dedupe_books"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(payloads_sql.READS))
def test_payload_job_equals_reference_sql(spark, data_root, folder, name):
    tables_dir = f"{data_root}/{folder}"
    problems = mismatches(PAYLOAD_JOBS[name](spark, tables_dir), duck(tables_dir), payloads_sql.READS[name])
    assert not problems, problems


@pytest.mark.parametrize("name", ["delisted_markets", "config_changes"])
def test_sparse_reports_at_larger_scale(spark, data_root, name):
    # These only have rows once several config responses disagree (sf0.1).
    tables_dir = f"{data_root}/sf0.1"
    got = PAYLOAD_JOBS[name](spark, tables_dir)
    assert got.count() > 0
    assert not mismatches(got, duck(tables_dir), payloads_sql.READS[name])


@pytest.mark.parametrize("name", sorted(STORE_JOBS))
def test_store_job_equals_reference_sql(spark, data_root, scratch, name):
    tables_dir = f"{data_root}/odd"
    if name != "rebuild_tables":
        import_tables(spark, tables_dir, scratch)
    written = STORE_JOBS[name](spark, tables_dir, scratch)
    sql = {**payloads_sql.WRITES, "dedupe_books": DEDUPE_BOOKS_SQL}[name]
    assert not mismatches(written, duck(tables_dir), sql)
