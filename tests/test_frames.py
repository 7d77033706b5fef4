"""Writes of any frame to a stored table, with rows that the tests make up."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake import schemas
from marketlake.plans.frames import write_frame
from marketlake.sources.tables import Tables

CANDLES = {c: c for c in schemas.CANDLES.names} | {"m": "marketID", "note": "close"}
CANDLES = {k: v for k, v in CANDLES.items() if k not in ("marketID", "close")}
COLUMNS = "m int, timeOpen timestamp, timeClose timestamp, baseVolume long, quoteVolume long, high long, low long, open long, note string, at long"


def bars(spark, *rows):
    """Bars of (market, month, close, order); the close is text, as an export may have it."""
    return spark.createDataFrame(
        [(m, dt.datetime(2024, month, 1), dt.datetime(2024, month, 2), 1, 1, 1, 1, 1, close, at) for m, month, close, at in rows], COLUMNS
    )


def closes(table) -> dict:
    rows = table.collect()
    assert len(rows) == len({(r.marketID, r.timeOpen) for r in rows})
    return {(r.marketID, r.timeOpen.month): r.close for r in rows}


def test_ignore_and_replace(spark, scratch):
    first = bars(spark, (1, 1, "10", 0), (1, 2, "20", 0))
    assert closes(write_frame(first, scratch, "candles", CANDLES)) == {(1, 1): 10, (1, 2): 20}
    more = bars(spark, (1, 1, "11", 2), (2, 1, "32", 3), (2, 1, "31", 2), (2, 1, None, 1))
    ignored = {(1, 1): 10, (1, 2): 20, (2, 1): 31}
    for _ in range(2):
        assert closes(write_frame(more, scratch, "candles", CANDLES, order=["at"])) == ignored
    with pytest.raises(ValueError, match="NULL"):
        write_frame(more, scratch, "candles", CANDLES, "replace", ["at"])
    assert closes(Tables(spark, scratch).read("candles")) == ignored
    for _ in range(2):
        replaced = write_frame(more.dropna(), scratch, "candles", CANDLES, "replace", ["at"])
        assert closes(replaced) == {(1, 1): 11, (1, 2): 20, (2, 1): 32}


def test_untouched_months_keep_their_files(spark, scratch):
    write_frame(bars(spark, (1, 1, "10", 0), (1, 2, "20", 0)), scratch, "candles", CANDLES)
    def files():
        return set(Tables(spark, scratch).read("candles").inputFiles())

    before = files()
    write_frame(bars(spark, (1, 1, "10", 0), (1, 2, "21", 0)), scratch, "candles", CANDLES, "replace")
    assert [f for f in before & files()] == [f for f in before if "open_month=2024-01" in f]


def test_columns_must_fit(spark, scratch):
    frame = bars(spark, (1, 1, "10", 0))
    with pytest.raises(ValueError, match="missing from the frame"):
        write_frame(frame.drop("high"), scratch, "candles", CANDLES)
    with pytest.raises(ValueError, match="exactly one source"):
        write_frame(frame, scratch, "candles", {k: v for k, v in CANDLES.items() if v != "high"})
    with pytest.raises(ValueError, match="mode"):
        write_frame(frame, scratch, "candles", CANDLES, "merge")


@pytest.mark.parametrize("mode", ["ignore", "replace"])
def test_the_other_tables(spark, scratch, mode):
    hosts = spark.createDataFrame([("b.example", 2), ("a.example", 1), ("b.example", 3)], "host string, at long")
    for _ in range(2):
        found = write_frame(hosts, scratch, "exchanges", {"host": "name"}, mode, ["at"])
        assert sorted(map(tuple, found.collect())) == [(1, "a.example"), (2, "b.example")]
    pairs = spark.createDataFrame([(1, "x_y", "x", "y"), (2, "x_y", "x", "y")], "exchangeID long, name string, base string, quote string")
    assert sorted(r.ID for r in write_frame(pairs, scratch, "markets", {c: c for c in pairs.columns}, mode).collect()) == [1, 2]
    names = schemas.MARKET_CONFIG.names
    config = spark.createDataFrame([(1, 1, lot, 1, 1, 1, 1, dt.datetime(2024, 1, 1)) for lot in (5, 6)], schemas.MARKET_CONFIG)
    for _ in range(2):
        found = write_frame(config, scratch, "market_config", {c: c for c in names}, mode, ["lotsize"])
        assert [r.lotsize for r in found.collect()] == [5 if mode == "ignore" else 6]


def test_a_stored_snapshot_stays(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    book = spark.createDataFrame([(1, at, "buy", 5, 1), (1, at, "buy", 5, 1)], schemas.BOOKS)
    mapping = {c: c for c in schemas.BOOKS.names}
    assert write_frame(book, scratch, "books", mapping).count() == 2
    later = spark.createDataFrame([(1, at, "sell", 9, 1), (2, at, "sell", 9, 1), (2, at, None, 9, 1)], schemas.BOOKS)
    assert write_frame(later, scratch, "books", mapping).count() == 3
