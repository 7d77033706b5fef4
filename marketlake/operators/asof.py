"""As-of join: match each row to the latest price point at or before its time.

Spark has no public as-of join. A window over the facts (union both sides,
carry the last price forward) would put every row of one asset into one task
and skew on a dominant asset. Prices are a small daily series, so the work is
moved to their side instead:

1. each price point becomes an interval ``[time, next time)``;
2. bounded intervals are expanded to the UTC calendar days they touch;
3. facts equi-join on ``(key, day)`` with a range filter inside the day, and
   the open-ended last interval of each key joins on the key alone.

Both interval tables have a row per key and day at most, so the fact side is
never shuffled and the result has exactly one row per fact row. Exact matches
count, there is no tolerance, and rows before the first point get NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import asset_root, nan_to_null, utc_day



def _midnight(day: dt.date) -> Column:
    """UTC midnight of a calendar day as a timestamp literal, zone-independent."""
    return F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86400))


def _day_seq(start: Column, end: Column) -> Column:
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))


def asof_lookup(
    facts: DataFrame,
    fact_time: str,
    points: DataFrame,
    point_time: str,
    carry: list[str],
    fact_key: str | None = None,
    point_key: str | None = None,
    end_day: dt.date | None = None,
) -> DataFrame:
    """Add the ``carry`` columns of the latest point at or before ``fact_time``.

    ``points`` must have at most one row per ``(point_key, point_time)``.
    With keys, a fact only matches points of its own key. Without keys the
    points form one global series (e.g. the set of price dates) and
    ``end_day``, the last fact day, bounds the open-ended last interval.
    The added columns are named ``carry`` as given; the point time is added as
    ``asof_time``.
    """
    keyed = fact_key is not None
    if not keyed and end_day is None:
        raise ValueError("a global as-of series needs end_day")
    order = Window.orderBy(point_time)
    if keyed:
        order = Window.partitionBy(point_key).orderBy(point_time)
    pts = points.select(
        *([F.col(point_key).alias("_ak")] if keyed else []),
        F.col(point_time).alias("_af"),
        F.lead(point_time).over(order).alias("_at"),
        *[F.col(c).alias(f"_ac_{c}") for c in carry],
    )
    end = F.col("_at") - F.expr("INTERVAL 1 MICROSECOND")
    if not keyed:
        end = F.coalesce(end, _midnight(end_day))
    daily = pts.where(F.col("_at").isNotNull() | F.lit(not keyed)).select(
        "*",
        F.explode(_day_seq(utc_day("_af"), F.greatest(utc_day("_af"), utc_day(end)))).alias("_ad"),
    )
    f = facts.withColumn("_fd", utc_day(fact_time))
    t = F.col(fact_time)
    cond = (f["_fd"] == daily["_ad"]) & (t >= daily["_af"]) & (
        daily["_at"].isNull() | (t < daily["_at"])
    )
    if keyed:
        cond = cond & (f[fact_key] == daily["_ak"])
    joined = f.join(daily, cond, "left")
    found = [F.col("_af").alias("asof_time")] + [F.col(f"_ac_{c}").alias(c) for c in carry]
    keep = [c for c in f.columns if c != "_fd"]
    if not keyed:
        return joined.select(*keep, *found)
    last = pts.where(F.col("_at").isNull()).select(
        F.col("_ak").alias("_lk"),
        F.col("_af").alias("_lf"),
        *[F.col(f"_ac_{c}").alias(f"_lc_{c}") for c in carry],
    )
    both = joined.join(last, (joined[fact_key] == last["_lk"]) & (t >= last["_lf"]), "left")
    return both.select(
        *keep,
        F.coalesce("_af", "_lf").alias("asof_time"),
        *[
            F.when(F.col("_af").isNotNull(), F.col(f"_ac_{c}")).otherwise(F.col(f"_lc_{c}")).alias(c)
            for c in carry
        ],
    )


def time_bounds(df: DataFrame, time_col: str) -> DataFrame:
    """One row: the earliest (``start``) and latest (``end``) value of a time column."""
    return df.agg(F.min(time_col).alias("start"), F.max(time_col).alias("end"))


def day_span(df: DataFrame, time_col: str) -> tuple[dt.date | None, dt.date | None]:
    """UTC days of the earliest and latest time, fetched as two scalars."""
    row = df.agg(F.min(utc_day(time_col)).alias("a"), F.max(utc_day(time_col)).alias("b")).first()
    return (row["a"], row["b"]) if row is not None else (None, None)


def scope_prices(
    metrics: DataFrame,
    roots: DataFrame,
    first_day: dt.date | None,
    last_day: dt.date | None,
    metric: str = "PriceUSD",
) -> DataFrame:
    """Price rows of the given roots whose UTC day lies in ``[first_day, last_day]``.

    ``roots`` is a one-column frame of root symbols. The day range becomes a
    time-range predicate pushed into the Parquet scan. NaN becomes NULL.
    """
    if first_day is None or last_day is None:
        return metrics.select("asset", "time", nan_to_null(metric).alias(metric)).where(F.lit(False))
    inside = metrics.where(
        (F.col("time") >= _midnight(first_day))
        & (F.col("time") < _midnight(last_day + dt.timedelta(days=1)))
    )
    roots = roots.select(F.col(roots.columns[0]).alias("_root")).distinct()
    return inside.join(roots, inside["asset"] == roots["_root"], "left_semi").select(
        "asset", "time", nan_to_null(metric).alias(metric)
    )


def usable(prices: DataFrame, metric: str = "PriceUSD") -> DataFrame:
    """Price rows whose value is neither NULL nor NaN, one per (asset, time)."""
    v = nan_to_null(metric)
    return (
        prices.select("asset", "time", v.alias(metric))
        .where(F.col(metric).isNotNull())
        .dropDuplicates(["asset", "time"])
    )


def price_snapshot(
    facts: DataFrame,
    time_col: str,
    root_col: str,
    scoped: DataFrame,
    end_day: dt.date | None,
    metric: str = "PriceUSD",
) -> DataFrame:
    """Snapshot pricing: take the latest scoped price *date*, then the root's price then.

    The price dates are the distinct times of all scoped rows, whatever their
    values; a root with no usable price on the matched date gets NULL and does
    not fall back to an earlier date. Adds ``price_date`` and ``price``.
    """
    if end_day is None:
        return facts.withColumn("price_date", F.lit(None).cast("timestamp")).withColumn(
            "price", F.lit(None).cast("double")
        )
    dates = scoped.select(F.col("time").alias("_pd")).distinct()
    matched = asof_lookup(facts, time_col, dates, "_pd", [], end_day=end_day).withColumnRenamed(
        "asof_time", "price_date"
    )
    prices = scoped.dropDuplicates(["asset", "time"]).select(
        F.col("asset").alias("_pa"), F.col("time").alias("_pt"), F.col(metric).alias("_pv")
    )
    out = matched.join(
        prices,
        (matched[root_col] == prices["_pa"]) & (matched["price_date"] == prices["_pt"]),
        "left",
    )
    return out.select(*matched.columns, F.col("_pv").alias("price"))


def price_per_asset(
    facts: DataFrame,
    time_col: str,
    root_col: str,
    prices: DataFrame,
    metric: str = "PriceUSD",
) -> DataFrame:
    """Per-asset pricing: each row takes its own root's latest usable price.

    Adds ``price_date`` and ``price``; both NULL before the root's first
    usable price.
    """
    pts = usable(prices, metric)
    out = asof_lookup(
        facts, time_col, pts, "time", [metric], fact_key=root_col, point_key="asset"
    )
    return out.withColumnRenamed("asof_time", "price_date").withColumnRenamed(metric, "price")


def fill_daily_prices(metrics: DataFrame, last_day: dt.date, metric: str = "PriceUSD") -> DataFrame:
    """Forward-fill each asset's usable price to one row per UTC calendar day.

    From the day of the asset's first usable value to ``last_day``; ``price``
    is the latest usable value on or before the day and ``source_day`` its
    day. The window runs per asset over a daily series, which stays small.
    """
    daily = (
        usable(metrics, metric)
        .withColumn("source_day", utc_day("time"))
        .groupBy("asset", "source_day")
        .agg(F.max_by(metric, "time").alias("price"))
    )
    w = Window.partitionBy("asset").orderBy("source_day")
    nxt = F.lead("source_day").over(w)
    spans = daily.select(
        "asset", "source_day", "price",
        F.least(F.date_sub(nxt, 1), F.lit(last_day)).alias("_end"),
    ).where(F.col("source_day") <= F.lit(last_day))
    return spans.select(
        "asset",
        F.explode(_day_seq(F.col("source_day"), F.col("_end"))).alias("day"),
        "price",
        "source_day",
    )


def roots_of(df: DataFrame, symbol_col: str) -> DataFrame:
    """Distinct root symbols of a symbol column, NULLs dropped."""
    return df.select(asset_root(symbol_col).alias("root")).where(F.col("root").isNotNull()).distinct()
