"""Daily book depth, candle gaps and book spread against brute force on small built stores."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.plans import reports
from marketlake.sources.tables import Tables

UTC = dt.timezone.utc


def _ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def _write(spark, root: str, name: str, rows: list[dict]) -> None:
    schema = schemas.ALL_TABLES[name]
    full = [tuple(r.get(f) for f in schema.names) for r in rows]
    Tables(spark, root).append(name, spark.createDataFrame(full, schema))


def _dims(spark, root: str) -> None:
    _write(spark, root, "exchanges", [{"ID": 1, "name": "ex.one"}, {"ID": 2, "name": "ex.two"}])
    _write(spark, root, "markets", [
        {"ID": 10, "exchangeID": 1, "name": "dcr_btc", "base": "dcr", "quote": "btc"},
        {"ID": 11, "exchangeID": 2, "name": "dcr_btc", "base": "dcr", "quote": "btc"},
        {"ID": 12, "exchangeID": 1, "name": "eth_btc", "base": "eth.x", "quote": "btc"},
    ])


def _bar(market: int, opened: dt.datetime) -> dict:
    return {"marketID": market, "timeOpen": opened, "timeClose": opened + dt.timedelta(days=1),
            "baseVolume": 1, "quoteVolume": 1, "high": 1, "low": 1, "open": 1, "close": 1}


def test_candle_gaps_equal_brute_force(spark, scratch):
    _dims(spark, scratch)
    day = dt.date(2025, 1, 1)
    opened = {
        10: [0, 1, 4, 5, 9],        # holes at 2, 3, 6, 7, 8
        11: [3],                    # a single bar: no span, no hole
        12: [0, 2, 2.5, 3],         # a bar opening at noon lands on day 2
        99: [1, 4],                 # a market missing from markets
    }
    rows = []
    for market, days in opened.items():
        for d in days:
            rows.append(_bar(market, _ts(2025, 1, 1) + dt.timedelta(days=d)))
    _write(spark, scratch, "candles", rows)

    expect = set()
    for market, days in opened.items():
        have = {int(d) for d in days}
        for d in range(min(have), max(have) + 1):
            if d not in have:
                expect.add((market, day + dt.timedelta(days=d)))
    got = reports.candle_gaps(spark, scratch).collect()
    assert {(r.marketID, r.day) for r in got} == expect
    assert len(got) == len(expect)
    names = {(r.marketID, r.exchange, r.market) for r in got}
    assert (10, "ex.one", "dcr_btc") in names and (99, None, None) in names


def test_daily_book_depth_equals_brute_force(spark, scratch):
    _dims(spark, scratch)
    cfg = {"epochlen": 1, "lotsize": 1, "parcelSize": 1, "ratestep": 1, "quoteConversionFactor": 100,
           "LastUpdated": _ts(2025, 1, 1)}
    _write(spark, scratch, "market_config", [
        {"marketID": 10, "baseConversionFactor": 100, **cfg},
        {"marketID": 11, "baseConversionFactor": 0, **cfg},     # a zero factor leaves depth unknown
        {"marketID": 12, "baseConversionFactor": 10, **cfg},
    ])
    _write(spark, scratch, "asset_metrics", [
        {"asset": "dcr", "time": _ts(2025, 1, 1), "PriceUSD": 20.0},
        {"asset": "dcr", "time": _ts(2025, 1, 2), "PriceUSD": float("nan")},   # unusable: the day before holds
        {"asset": "eth", "time": _ts(2025, 1, 2), "PriceUSD": 3.0},
    ])
    snaps = [
        (10, _ts(2025, 1, 1, 6), [("buy", 100), ("sell", 300), ("sell", 300)]),   # repeated level counts once
        (10, _ts(2025, 1, 1, 18), [("buy", 500)]),
        (10, _ts(2025, 1, 2, 0), [("sell", 200)]),
        (11, _ts(2025, 1, 1, 6), [("buy", 100)]),
        (12, _ts(2025, 1, 1, 6), [("buy", 10)]),     # before eth's first price
        (12, _ts(2025, 1, 2, 6), [("buy", 10), ("sell", 20)]),
        (77, _ts(2025, 1, 1, 6), [("buy", 1)]),      # a market missing from markets
    ]
    rows = []
    for market, ts, levels in snaps:
        for rate, (side, qty) in enumerate(levels):
            rate = 5 if (side, qty) == ("sell", 300) else rate
            rows.append({"marketID": market, "TimeStamp": ts, "side": side, "rate": rate, "qty": qty})
    _write(spark, scratch, "books", rows)

    factor = {10: 100, 11: 0, 12: 10}
    root = {10: "dcr", 11: "dcr", 12: "eth"}
    prices = {"dcr": [(_ts(2025, 1, 1), 20.0)], "eth": [(_ts(2025, 1, 2), 3.0)]}
    per_day = defaultdict(list)
    for market, ts, levels in snaps:
        if market not in factor:
            continue
        qty = sum(q for _, q in set(levels))
        known = [p for t, p in prices[root[market]] if t <= ts]
        depth = qty / factor[market] * known[-1] if factor[market] and known else None
        per_day[(ts.date(), market)].append(depth)
    got = {(r.day, r.marketID): r for r in reports.daily_book_depth_usd(spark, scratch).collect()}
    assert set(got) == set(per_day)
    for key, depths in per_day.items():
        priced = [d for d in depths if d is not None]
        r = got[key]
        assert (r.snapshots, r.priced_snapshots) == (len(depths), len(priced))
        if priced:
            assert abs(r.avg_depth_usd - sum(priced) / len(priced)) < 1e-9
        else:
            assert r.avg_depth_usd is None
    assert got[(dt.date(2025, 1, 1), 11)].exchange == "ex.two"


def test_book_spread_equals_brute_force(spark, scratch):
    snaps = {
        (1, _ts(2025, 1, 1, 6)): [("buy", 98, 5), ("buy", 99, 1), ("sell", 101, 2), ("sell", 101, 2)],
        (1, _ts(2025, 1, 1, 7)): [("buy", 99, 1)],                       # no asks
        (2, _ts(2025, 1, 1, 6)): [("sell", 50, 1)],                      # no bids
        (2, _ts(2025, 1, 1, 7)): [("buy", 60, 1), ("sell", 55, 1)],      # crossed
        (3, _ts(2025, 1, 1, 6)): [("buy", 0, 1), ("sell", 0, 1)],        # zero mid
    }
    rows = [{"marketID": m, "TimeStamp": ts, "side": side, "rate": rate, "qty": qty}
            for (m, ts), levels in snaps.items() for side, rate, qty in levels]
    _write(spark, scratch, "books", rows)

    spread = reports.book_spread(spark, scratch).withColumn("t", F.unix_seconds("TimeStamp"))
    got = {(r.marketID, r.t): r for r in spread.collect()}
    assert len(got) == len(snaps)
    for (market, ts), levels in snaps.items():
        key = (market, int(ts.timestamp()))
        bids = [rate for side, rate, _ in levels if side == "buy"]
        asks = [rate for side, rate, _ in levels if side == "sell"]
        bid, ask = (max(bids) if bids else None), (min(asks) if asks else None)
        r = got[key]
        assert (r.best_bid, r.best_ask) == (bid, ask)
        if bid is None or ask is None or bid + ask == 0:
            assert r.spread_bps is None
        else:
            assert abs(r.spread_bps - (ask - bid) * 10000.0 / ((bid + ask) / 2)) < 1e-9
