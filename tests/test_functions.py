"""Column expressions: sides, units, times, symbols."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake import functions as fn
from marketlake.session import use_utc


def test_decode_side(spark):
    df = spark.createDataFrame([(1,), (2,), (0,), (None,)], "side int")
    assert [r[0] for r in df.select(fn.decode_side("side")).collect()] == ["buy", "sell", "sell", "sell"]


def test_to_units_zero_and_missing_factor(spark):
    df = spark.createDataFrame([(5, 0), (5, None), (5, 2)], "v long, f long")
    assert [r[0] for r in df.select(fn.to_units("v", "f")).collect()] == [None, None, 2.5]


def test_asset_root(spark):
    df = spark.createDataFrame([("usdc.eth",), ("usdc.polygon",), ("dcr",), (".x",), ("a.b.c",)], "s string")
    assert [r[0] for r in df.select(fn.asset_root("s")).collect()] == ["usdc", "usdc", "dcr", "", "a"]


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 11, 10, 23, 30),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        # the same instant, read in another zone, keeps its UTC day
        day = df.select(fn.to_day("t")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert day == "2025-11-10"


def test_from_epoch_ms_keeps_millis(spark):
    df = spark.createDataFrame([(1762732800123,)], "ms long")
    assert df.select(fn.from_epoch_ms("ms")).collect()[0][0] == dt.datetime(2025, 11, 10, 0, 0, 0, 123000)


def test_to_utc_naive_and_zoned(spark):
    df = spark.createDataFrame(
        [("2025-11-10 00:00:00.097401",), ("2025-11-10T05:30:00.097401+05:30",), ("not a time",)], "s string"
    )
    got = [r[0] for r in df.select(fn.to_utc(F.col("s"))).collect()]
    assert got[0] == got[1] == dt.datetime(2025, 11, 10, 0, 0, 0, 97401) and got[2] is None


def test_body_is_one_complete_json_value(spark):
    use_utc(spark)
    good = ['{"a":1}', ' [1, 2]\n', "null", '"x"', "3", '{"a":1,"b":2,"b":3}', "{}"]
    # Deliberately broken texts.
    bad = ['{"a":1}{"a":1}', '{"a":1}}', "[1]]", "1,2", '{"a":1} x', '{"a":', "", " ", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    valid = {r.i for r in df.where(fn.parse_body(F.col("t")).isNotNull()).collect()}
    assert valid == set(range(len(good)))
