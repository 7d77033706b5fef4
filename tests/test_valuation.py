"""USD valuation and the as-of join on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlake.operators import asof, views

D = dt.datetime


def _metrics(spark, rows):
    return spark.createDataFrame(rows, "asset string, time timestamp, PriceUSD double, ReferenceRateUSD double")


def test_shared_timestamp_gives_one_row_per_input(spark):
    # 2 dcr and 0.5 btc opening at the same instant, priced with the golden values
    data = spark.createDataFrame(
        [(D(2018, 1, 1), "dcr", 2.0, "dcr_btc"), (D(2018, 1, 1), "btc", 0.5, "btc_usd")],
        "timeOpen timestamp, baseAsset string, baseVol double, market string",
    )
    m = _metrics(spark, [("btc", D(2018, 1, 1), 13464.653612, None), ("dcr", D(2018, 1, 1), 106.121930, None)])
    out = {r.baseAsset: r.baseVolUSD for r in views.convert_value_usd(data, m).collect()}
    assert len(out) == 2
    assert abs(out["dcr"] - 212.24386) < 1e-6 and abs(out["btc"] - 6732.326806) < 1e-6


def test_price_gap_snapshot_and_per_asset(spark):
    # day 2: btc=10, dcr=1; day 3: btc=11 only. One dcr per day 1..4, one btc on day 4.
    m = _metrics(spark, [("btc", D(2018, 1, 2), 10.0, None), ("dcr", D(2018, 1, 2), 1.0, None),
                         ("btc", D(2018, 1, 3), 11.0, None)])
    rows = [(D(2018, 1, d, 12), "dcr", 1.0, "x") for d in (1, 2, 3, 4)] + [(D(2018, 1, 4, 12), "btc", 1.0, "y")]
    data = spark.createDataFrame(rows, "timeOpen timestamp, baseAsset string, baseVol double, market string")
    snap = views.convert_value_usd(data, m, mode="snapshot").orderBy("baseAsset", "timeOpen").collect()
    per = views.convert_value_usd(data, m, mode="per_asset").orderBy("baseAsset", "timeOpen").collect()
    assert [r.baseVolUSD for r in snap] == [11.0, None, 1.0, None, None]
    assert [r.baseVolUSD for r in per] == [11.0, None, 1.0, 1.0, 1.0]


def test_token_symbols_priced_as_root(spark):
    m = _metrics(spark, [("usdc", D(2024, 1, 1), 1.0, None)])
    data = spark.createDataFrame(
        [(D(2024, 1, 1), "usdc.eth", 3.0, "a"), (D(2024, 1, 1), "usdc.polygon", 4.0, "b")],
        "timeOpen timestamp, baseAsset string, baseVol double, market string",
    )
    assert sorted(r.baseVolUSD for r in views.convert_value_usd(data, m).collect()) == [3.0, 4.0]


def test_unpriced_group_sums_to_zero(spark):
    df = spark.createDataFrame([(D(2024, 1, 1), "m", None), (D(2024, 1, 1), None, 5.0)],
                               "timeOpen timestamp, market string, baseVolUSD double")
    rows = views.daily_sum(df, ["market"], "baseVolUSD").collect()
    assert [(r.market, r.baseVolUSD) for r in rows] == [("m", 0.0)]


def test_asof_matches_brute_force(spark):
    rng = random.Random(7)
    keys = ["a", "b", "c"]
    # prices at odd times within days, several per day for some keys
    points = sorted({(k, D(2024, 1, 1) + dt.timedelta(hours=rng.randrange(0, 24 * 20))) for k in keys for _ in range(25)})
    prices = [(k, t, float(i)) for i, (k, t) in enumerate(points)]
    facts = [(i, rng.choice(keys + ["z"]), D(2023, 12, 30) + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 25)))
             for i in range(400)]
    # exact matches count
    facts += [(1000 + i, k, t) for i, (k, t) in enumerate(points[:10])]
    fdf = spark.createDataFrame(facts, "id long, k string, t timestamp")
    pdf = spark.createDataFrame(prices, "asset string, time timestamp, v double")
    got = {r.id: (r.asof_time, r.v) for r in asof.asof_lookup(fdf, "t", pdf, "time", ["v"], fact_key="k", point_key="asset").collect()}
    assert len(got) == len(facts)
    for fid, k, t in facts:
        best = max(((pt, v) for pk, pt, v in prices if pk == k and pt <= t), default=(None, None))
        assert got[fid] == best, (fid, k, t)
    # a global series: the latest point of any key
    glob = pdf.select("time").distinct()
    last_day = max(t for _, _, t in facts).date()
    got_g = {r.id: r.asof_time for r in asof.asof_lookup(fdf, "t", glob, "time", [], end_day=last_day).collect()}
    times = sorted({pt for _, pt, _ in prices})
    for fid, _, t in facts:
        assert got_g[fid] == max((pt for pt in times if pt <= t), default=None)


def test_fill_daily_prices_carries_last_usable(spark):
    m = _metrics(spark, [("x", D(2024, 1, 1), 1.0, None), ("x", D(2024, 1, 2), float("nan"), None),
                         ("x", D(2024, 1, 4), 4.0, None), ("y", D(2024, 1, 1), None, None)])
    rows = asof.fill_daily_prices(m, dt.date(2024, 1, 5)).orderBy("day").collect()
    assert [(r.day.day, r.price, r.source_day.day) for r in rows] == [
        (1, 1.0, 1), (2, 1.0, 1), (3, 1.0, 1), (4, 4.0, 4), (5, 4.0, 4)]


def test_pivot_reproduces_golden_prices(spark):
    from marketlake.plans.prices import pivot_metric, select_metric

    golden = {
        "2018-01-01": (13464.653612, 106.121930, 756.071766),
        "2018-01-02": (14754.322205, 105.131133, 863.918308),
        "2018-01-03": (15010.286160, 106.430008, 943.648126),
    }
    long = [(a, D.fromisoformat(d), v[i], None) for d, v in golden.items() for i, a in enumerate(["btc", "dcr", "eth"])]
    m = _metrics(spark, long)
    sel = select_metric(m, ["dcr", "btc", "eth"], "PriceUSD", dt.date(2018, 1, 1), dt.date(2018, 1, 3))
    wide = pivot_metric(sel, "PriceUSD", ["dcr", "btc", "eth"]).orderBy("date")
    assert wide.columns == ["date", "btc", "dcr", "eth"]
    got = [(r.date.strftime("%Y-%m-%d"), (r.btc, r.dcr, r.eth)) for r in wide.collect()]
    assert got == list(golden.items())


def test_pivot_refuses_repeated_asset_and_date(spark):
    import pytest
    from marketlake.plans.prices import pivot_metric

    m = _metrics(spark, [("a", D(2024, 1, 1), 1.0, None), ("a", D(2024, 1, 1), 2.0, None)])
    with pytest.raises(Exception, match="repeated"):
        pivot_metric(m, "PriceUSD", ["a"]).collect()


def test_fill_stops_at_the_last_day_within_a_gap(spark):
    rows = [("a", dt.datetime(2025, 1, 1), 1.0), ("a", dt.datetime(2025, 1, 9), 2.0)]
    filled = asof.fill_daily_prices(spark.createDataFrame(rows, "asset string, time timestamp, PriceUSD double"), dt.date(2025, 1, 3))
    assert sorted(r.day for r in filled.collect()) == [dt.date(2025, 1, d) for d in (1, 2, 3)]
