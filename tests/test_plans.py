"""Plan shape: no Python UDF, no cartesian product, pruned scans."""

from __future__ import annotations

import pytest

from marketlake.operators import collect
from marketlake.plans import ingest, payloads, reports, store
from marketlake.sources.tables import create_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.daily_usd_volume, reports.daily_usd_volume_per_asset, reports.book_depth_usd,
     reports.daily_book_depth_usd, reports.book_spread, reports.candle_gaps,
     payloads.book_levels, store.latest_books, store.candle_revisions, payloads.run_summary],
)
def test_no_python_udf_or_cartesian(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_fact_side_not_shuffled_for_asof(spark, data_root):
    # Candles meet dimensions, day intervals and prices in broadcast joins;
    # the only shuffle of fact rows is the final daily aggregate.
    plan = _plan(reports.daily_usd_volume(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin [_fd" in plan
    assert "SortMergeJoin [marketID" not in plan and "SortMergeJoin [_fd" not in plan
    assert plan.count("Exchange hashpartitioning(_groupingexpression") == 1


def test_scan_prunes_columns_and_pushes_filter(spark, data_root):
    df = store.wide_bars(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThan(baseVolume,0)" in pushed
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "quoteVolume" not in scan and "timeClose" not in scan


def test_book_depth_shuffles_books_once(spark, data_root):
    # A repeated level shares its snapshot, so one exchange on (marketID,
    # TimeStamp) serves both the de-duplication and the per-snapshot sum.
    plan = _plan(reports.book_depth_usd(spark, f"{data_root}/sf0.001"))
    book_exchanges = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "TimeStamp" in line
    ]
    assert len(book_exchanges) == 1
    assert "qty" not in book_exchanges[0]


def test_rejects_read_the_cached_decode(spark, data_root, scratch):
    # Within a pass each endpoint's bodies are parsed once: the rejects of an
    # endpoint scan the persisted decode instead of parsing bodies again.
    create_tables(spark, scratch).collect()
    with ingest.Job(spark, f"{data_root}/sf0.001", scratch) as job:
        job.decoded("config").count()
        rows = collect.payload_rejects(
            job.decoded("config"), job.store.read("exchanges"), job.store.read("markets")
        )
        top = _plan(rows).split("InMemoryRelation")[0]
    assert "InMemoryTableScan" in top
    assert "parseJson" not in top
