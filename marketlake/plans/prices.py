"""Daily vendor price metrics: selection, wide pivot, forward fill, ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import asset_root, nan_to_null
from marketlake.operators import asof
from marketlake.sources.tables import Tables


def _midnight(day: dt.date):
    return F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86400))


def select_metric(
    metrics: DataFrame,
    assets: list[str] | DataFrame,
    metric: str,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """One named metric of the given assets, both end dates inclusive, in long form.

    ``assets`` is a list of symbols or a one-column frame of them (joined as
    a semi-join, so the list never passes through the driver). The day range
    is pushed into the scan as ``start 00:00 <= time < end + 1 day``.
    NaN becomes NULL.
    """
    rows = metrics.where(
        (F.col("time") >= _midnight(start)) & (F.col("time") < _midnight(end + dt.timedelta(days=1)))
    )
    if isinstance(assets, DataFrame):
        names = assets.select(F.col(assets.columns[0]).alias("_asset")).distinct()
        rows = rows.join(names, rows["asset"] == names["_asset"], "left_semi")
    else:
        rows = rows.where(F.col("asset").isin(list(assets)))
    return rows.select("asset", "time", nan_to_null(metric).alias(metric))


def pivot_metric(long: DataFrame, metric: str, assets: list[str]) -> DataFrame:
    """``date`` plus one column per asset, in alphabetical order.

    Gaps and NaN are NULL; every listed asset gets a column. A repeated
    ``(asset, time)`` fails the query instead of being combined.
    """
    names = sorted(set(assets))
    checked = long.where(F.col("asset").isin(names)).groupBy("time", "asset").agg(
        F.when(F.count(F.lit(1)) > 1, F.raise_error(F.lit("repeated (date, asset) in metric input")))
        .otherwise(F.first(nan_to_null(metric)))
        .alias("_v")
    )
    wide = checked.groupBy("time").pivot("asset", names).agg(F.first("_v"))
    return wide.select(F.col("time").alias("date"), *[F.col(n).cast("double") for n in names])


def read_metric(spark: SparkSession, tables_dir: str, metric: str = "PriceUSD",
                start: dt.date = dt.date(2025, 11, 1), end: dt.date = dt.date(2025, 11, 30)) -> DataFrame:
    """One metric, long form, for the roots of all stored market base symbols."""
    t = Tables(spark, tables_dir)
    roots = t.read("markets").select(asset_root("base").alias("root"))
    return select_metric(t.read("asset_metrics"), roots, metric, start, end)


def get_metric_wide(spark: SparkSession, tables_dir: str, assets: tuple[str, ...] = ("usd", "grd"),
                    metric: str = "PriceUSD", start: dt.date = dt.date(2025, 11, 1),
                    end: dt.date = dt.date(2025, 11, 15)) -> DataFrame:
    """Daily metric of a list of assets as one row per date, one column per asset."""
    t = Tables(spark, tables_dir)
    long = select_metric(t.read("asset_metrics"), list(assets), metric, start, end)
    return pivot_metric(long, metric, list(assets)).orderBy("date")


def pivot_metric_query(spark: SparkSession, tables_dir: str, assets: tuple[str, ...] = ("usd", "grd"),
                       metric: str = "ReferenceRateUSD") -> DataFrame:
    """All dates of one metric pivoted wide for a list of assets."""
    m = Tables(spark, tables_dir).read("asset_metrics")
    return pivot_metric(m, metric, list(assets))


def fill_daily_prices(spark: SparkSession, tables_dir: str, last_day: dt.date = dt.date(2025, 11, 30)) -> DataFrame:
    """Each asset's usable PriceUSD forward-filled to every calendar day."""
    return asof.fill_daily_prices(Tables(spark, tables_dir).read("asset_metrics"), last_day)


def sort_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily prices by ascending time, missing times last, then by asset."""
    m = Tables(spark, tables_dir).read("asset_metrics")
    return m.orderBy(F.col("time").asc_nulls_last(), F.col("asset").asc())
