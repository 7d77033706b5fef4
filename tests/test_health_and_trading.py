"""Outages, stream lag and trading costs on small tables that the tests make up."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake import schemas
from marketlake.plans import health, trading

DAY = dt.datetime(2024, 1, 1)


def hour(n: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=n)


@pytest.fixture()
def put(spark, scratch):
    def write(name, rows):
        spark.createDataFrame(rows, schemas.ALL_TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def test_outages_span_days_and_end_with_a_valid_response(spark, put):
    polls = [  # (hour, status); the market has no period, so NULLs must match
        (1, 200), (2, 500), (2, 200), (3, 404), (30, None), (60, 500), (60, 404), (61, 200), (62, 500),
    ]
    rows = [(i, 1, "x.example", "orderbook", "a", "b", None, hour(h), status, '{"orders": []}') for i, (h, status) in enumerate(polls)]
    rows += rows[:4] + [(99, 1, "x.example", "orderbook", "a", None, None, hour(1), 500, "")]
    found = health.collection_outages(spark, put("payloads", rows)).collect()
    assert sorted((r.quote or "", r.failed_from, r.failed_to, r.polls, r.recovered_at) for r in found) == [
        ("", hour(1), hour(1), 1, None), ("b", hour(3), hour(60), 3, hour(61)), ("b", hour(62), hour(62), 1, None),
    ]


def test_lag_counts_first_writes_and_ranks_exactly(spark, put):
    lags = [0.25 * i for i in range(40)]
    put("payloads", [(i, 1, "x", "config", None, None, None, DAY, 200, "") for i in range(41)])
    log = [(7, i, DAY + dt.timedelta(seconds=lag)) for i, lag in enumerate(lags)]
    replays = [(7, i, hour(1)) for i in range(40)] + [(8, 3, hour(2)), (9, 40, DAY - dt.timedelta(seconds=2)), (9, 1000, DAY)]
    found = {r.batch_id: r for r in health.stream_lag(spark, put("write_log", log + replays)).collect()}
    assert set(found) == {7, 9}
    assert (found[7].responses, found[7].min_lag, found[7].p95_lag, found[7].max_lag) == (40, 0.0, lags[37], lags[39])
    assert found[7].avg_lag == pytest.approx(sum(lags) / 40)
    assert (found[9].responses, found[9].p95_lag) == (1, -2.0)


def test_an_order_takes_the_last_level_in_part(spark, put):
    put("markets", [(1, 1, "a_b", "a.chain", "b"), (2, 1, "z_b", "z", "b")])
    put("market_config", [(1, 1, 1, 1, 1, 10, 10, DAY), (2, 1, 1, 1, 1, 10, 10, DAY)])
    put("asset_metrics", [("a", DAY, 2.0, None), ("a", hour(24), float("nan"), None)])
    # 100 USD at 2 USD a unit of 10 atoms: 500 atoms.
    levels = [("sell", 30, 400), ("sell", 20, 300), ("sell", 20, 300), ("sell", 10, 0), ("buy", 8, 100), ("buy", 9, 100)]
    books = [(m, hour(25), *level) for m in (1, 2) for level in levels] + [(3, DAY, "buy", 1, 1), (1, hour(26), "buy", 1, 0)]
    found = {(r.marketID, r.TimeStamp): tuple(r)[2:] for r in trading.execution_cost(spark, put("books", books)).collect()}
    assert found == {
        (1, hour(25)): (20, (20 * 300 + 30 * 200) / 500, 1.0, 9, 8.5, 0.4),
        (1, hour(26)): (None, None, 0.0, None, None, 0.0),
        (2, hour(25)): (20, None, None, 9, None, None),
    }


def test_volumes_beyond_64_bits(spark, put):
    large = 2**63 - 1
    bars = [(1, DAY + dt.timedelta(days=i), DAY, large, 1, i, i, i, i) for i in range(8)]
    found = {(r.period, str(r.start)): (r.open, r.close, int(r.baseVolume), r.bars) for r in trading.resample_candles(spark, put("candles", bars)).collect()}
    assert found == {
        ("week", "2024-01-01"): (0, 6, 7 * large, 7), ("week", "2024-01-08"): (7, 7, large, 1), ("month", "2024-01-01"): (0, 7, 8 * large, 8),
    }
