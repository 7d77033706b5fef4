"""Merged stores and thinned books, with rows that the tests make up."""

from __future__ import annotations

import datetime as dt

from marketlake import schemas
from marketlake.plans import ingest, trading
from marketlake.plans.merge import merge_stores
from marketlake.sources.tables import Tables

DAY = dt.datetime(2024, 1, 1)


def fill(spark, root: str, **tables: list) -> Tables:
    store = Tables(spark, root)
    for name, rows in tables.items():
        store.append(name, spark.createDataFrame(rows, schemas.STORED[name]))
    return store


def test_merged_ids_follow_names(spark, scratch):
    def bar(market: int, close: int) -> tuple:
        return (market, DAY, DAY, 1, 1, 1, 1, 1, close)

    def config(market: int, lot: int) -> tuple:
        return (market, 1, lot, 1, 1, 1, 1, DAY)

    store = fill(
        spark, f"{scratch}/own", exchanges=[(1, "x")], markets=[(5, 1, "a_b", "a", "b")], market_config=[config(5, 1)],
        books=[(5, DAY, "buy", 1, 1)], candles=[bar(5, 10), bar(77, 1)],
    )
    fill(
        spark, f"{scratch}/other", exchanges=[(9, "x"), (8, "y")], markets=[(5, 8, "a_b", "a", "b"), (6, 9, "a_b", "a", "b")], market_config=[config(6, 2)],
        books=[(6, DAY, "buy", 2, 2), (5, DAY, "buy", 3, 3), (4, DAY, "buy", 4, 4)], candles=[bar(6, 20), bar(5, 30), bar(77, 40)],
    )
    for _ in range(2):
        merged = merge_stores(spark, f"{scratch}/other", store.root)
        assert sorted((r.marketID, r.close) for r in merged.collect()) == [(5, 20), (6, 30), (77, 1)]
        assert sorted(map(tuple, store.read("exchanges").collect())) == [(1, "x"), (2, "y")]
        assert sorted(map(tuple, store.read("markets").collect())) == [(5, 1, "a_b", "a", "b"), (6, 2, "a_b", "a", "b")]
        assert [(r.marketID, r.lotsize) for r in store.read("market_config").collect()] == [(5, 2)]
        assert sorted((r.marketID, r.qty) for r in store.read("books").collect()) == [(5, 1), (6, 3)]
        assert sorted((r.table, r.marketID) for r in store.read("merge_rejects").collect()) == [("books", 4), ("candles", 77)]


def test_old_days_keep_their_last_book(spark, scratch):
    def at(day: int, hour: int) -> dt.datetime:
        return DAY + dt.timedelta(days=day, hours=hour)

    books = [(1, at(0, 1), "buy", 1, 1), (1, at(0, 2), "buy", 2, 1), (1, at(0, 2), "buy", 2, 1), (2, at(0, 1), "buy", 3, 1)]
    books += [(1, at(3, h), "buy", 4, h) for h in (1, 2)] + [(1, at(5, 1), "buy", 5, 1)]
    store = fill(spark, scratch, books=books)
    for _ in range(2):
        left = ingest.thin_books(spark, scratch, keep_days=2)
        assert sorted(r.rate for r in left.collect()) == [2, 2, 3, 4, 4, 5]
    assert ingest.thin_books(spark, scratch, keep_days=1).count() == 5
    assert store.read("books").count() == 5


def test_arbitrage_stops_where_it_no_longer_pays(spark, scratch):
    markets = [(i, i, "a_b", "a", "b") for i in (1, 2, 3)]
    books = [
        (1, DAY, "sell", 10, 5), (1, DAY, "sell", 12, 5), (2, DAY, "buy", 13, 3), (2, DAY, "buy", 11, 4), (2, DAY, "buy", 10, 9),
        (3, DAY, "sell", 1, 99), (3, DAY, "buy", 2, 99),  # its own rates cross
        (1, DAY + dt.timedelta(minutes=10), "sell", 1, 1),  # a window of its own
    ]
    fill(spark, scratch, markets=markets, books=books)
    # 3 at 10 for 13 and 2 at 10 for 11; the next would cost 12 and bring 11.
    assert [tuple(r) for r in trading.arbitrage_windows(spark, scratch).collect()] == [(DAY, "a", "b", 5, 10.0, (3 * 13 + 2 * 11) / 5, 1, 2)]
