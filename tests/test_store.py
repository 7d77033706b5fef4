"""Keyed writes, the collection pass and the streaming ingest."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.operators import collect, keyed
from marketlake.plans import ingest
from marketlake.session import checkpoint_dir
from marketlake.sources.tables import Tables, create_tables, import_tables, read_table
from marketlake.streaming.ingest import ingest_stream

STORED = ["exchanges", "markets", "market_config", "books", "candles"]


def _kv(spark, rows):
    return spark.createDataFrame(rows, "k string, v long, o long")


def test_insert_ignore_and_upsert(spark):
    stored = _kv(spark, [("a", 10, 0)])
    batch = _kv(spark, [("a", 11, 1), ("b", 20, 2), ("b", 21, 3)])
    added = keyed.insert_ignore(stored, batch, ["k"], ["o"])
    assert sorted((r.k, r.v) for r in stored.unionByName(added).collect()) == [("a", 10), ("b", 20)]
    merged = keyed.upsert(stored, batch, ["k"], ["o"])
    assert sorted((r.k, r.v) for r in merged.collect()) == [("a", 11), ("b", 21)]


def test_not_null_rule(spark):
    batch = spark.createDataFrame([("c", None), ("d", 1)], "k string, v long")
    assert [r.k for r in keyed.enforce_not_null(batch, ["k", "v"], "ignore").collect()] == ["d"]
    with pytest.raises(ValueError):
        keyed.enforce_not_null(batch, ["k", "v"], "replace")


def test_assign_ids_continue_after_largest(spark):
    new = spark.createDataFrame([("y", 2), ("x", 1)], "name string, first long")
    got = sorted((r.ID, r.name) for r in keyed.assign_ids(new, ["first"], 7).collect())
    assert got == [(8, "x"), (9, "y")]


def test_create_tables_is_idempotent(spark, scratch):
    first = {r.table: r.rows for r in create_tables(spark, scratch).collect()}
    again = {r.table: r.rows for r in create_tables(spark, scratch).collect()}
    assert first == again == {name: 0 for name in STORED}
    for name in STORED:
        assert Tables(spark, scratch).read(name).schema == schemas.STORED[name]


def test_a_day_is_written_by_one_task(spark, scratch):
    levels = spark.range(400, numPartitions=8).select(
        F.lit(1).cast("long").alias("marketID"), (F.lit("2024-01-01").cast("timestamp") + F.make_dt_interval(F.col("id") % 5)).alias("TimeStamp"),
        F.lit("buy").alias("side"), F.col("id").alias("rate"), F.col("id").alias("qty"),
    )
    Tables(spark, scratch).append("books", levels)
    assert Tables(spark, scratch).read("books").count() == 400
    assert len(list(Path(scratch, "books.parquet").rglob("*.parquet"))) == 5


def test_bodies_are_decoded_before_they_are_used(spark, scratch):
    create_tables(spark, scratch)
    body = '{"orders":[{"rate":1,"qty":2,"side":1}]}'
    rows = [(i, 1, "ex", "orderbook", "a", "b", None, dt.datetime(2024, 1, 1), 200, body) for i in range(3)]
    values = dict(zip(["payload_id", "run_id", "exchange", "endpoint", "base", "quote", "period", "fetched_at", "status", "body"], zip(*rows, strict=True), strict=True))
    payloads = spark.createDataFrame([tuple(values[c][i] for c in schemas.PAYLOADS.names) for i in range(3)], schemas.PAYLOADS)
    with ingest.Job(spark, None, scratch, payloads=payloads, runs=payloads) as job:
        before = {r.id() for r in spark.sparkContext._jsc.sc().getRDDStorageInfo()}
        job.decoded("orderbook")
        kept = [r for r in spark.sparkContext._jsc.sc().getRDDStorageInfo() if r.id() not in before]
        assert [r.numCachedPartitions() == r.numPartitions() for r in kept] == [True]


def _snapshot(spark, store):
    t = Tables(spark, store)
    return {name: sorted(map(tuple, t.read(name).collect()), key=str) for name in STORED + ["rejects"]}


def _files(*folders: str) -> set[str]:
    return {str(f) for folder in folders for f in Path(folder).rglob("*.parquet") if f.is_file()}


def test_collection_pass_is_idempotent(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    import_tables(spark, src, scratch)
    ingest.ingest_batch(spark, src, scratch)
    once = _snapshot(spark, scratch)
    folders = scratch, checkpoint_dir(spark).removeprefix("file:")
    files = _files(*folders)
    ingest.ingest_batch(spark, src, scratch)
    assert _snapshot(spark, scratch) == once
    # nothing was written again, and no rows of single steps are left
    assert _files(*folders) == files
    # every stored key stays unique
    t = Tables(spark, scratch)
    c = t.read("candles")
    assert c.count() == c.select("marketID", "timeOpen").distinct().count()
    m = t.read("markets")
    assert m.count() == m.select("ID").distinct().count() == m.select("exchangeID", "name", "base", "quote").distinct().count()
    # stored IDs never change
    given = {(r.ID, r.name) for r in Tables(spark, src).read("markets").collect()}
    assert given <= {(r.ID, r.name) for r in m.collect()}


def test_replayed_snapshot_is_stored_once(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    import_tables(spark, src, scratch)
    first = ingest.append_snapshot(spark, src, scratch).count()
    assert first > 0
    assert ingest.append_snapshot(spark, src, scratch).count() == 0


def test_stream_equals_batch_across_restart(spark, data_root, tmp_path_factory):
    src = f"{data_root}/sf0.001"
    batch_store = str(tmp_path_factory.mktemp("batch"))
    import_tables(spark, src, batch_store)
    ingest.ingest_batch(spark, src, batch_store)

    root = tmp_path_factory.mktemp("stream")
    landing, store, ckpt = f"{root}/landing", f"{root}/store", f"{root}/ckpt"
    import_tables(spark, src, store)
    payloads = Tables(spark, src).read("payloads")
    cut = payloads.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    payloads.where(F.col("run_id") <= cut).coalesce(1).write.parquet(f"{landing}/part-0")
    ingest_stream(spark, f"{landing}/part-*", src, store, ckpt, max_files_per_trigger=1)
    # stop, land the rest, restart from the checkpoint
    payloads.where(F.col("run_id") > cut).coalesce(1).write.parquet(f"{landing}/part-1")
    ingest_stream(spark, f"{landing}/part-*", src, store, ckpt, max_files_per_trigger=1)
    # every response is logged once, by the micro-batch that wrote it
    log = Tables(spark, store).read("write_log")
    assert log.select("batch_id").distinct().count() == 2
    assert sorted(r.payload_id for r in log.collect()) == sorted(r.payload_id for r in payloads.select("payload_id").collect())
    # a third run finds nothing new and changes nothing
    before = _snapshot(spark, store)
    ingest_stream(spark, f"{landing}/part-*", src, store, ckpt, max_files_per_trigger=1)
    assert _snapshot(spark, store) == before

    b, s = _snapshot(spark, batch_store), before
    for name in ["exchanges", "markets", "candles", "market_config"]:
        assert s[name] == b[name], name
    # books differ only by snapshots whose market was unknown in their micro-batch
    assert set(s["books"]) <= set(b["books"])


def test_stored_partitions_are_pruned(spark, data_root, scratch):
    import_tables(spark, f"{data_root}/sf0.001", scratch)
    store = Tables(spark, scratch)
    for name, part in (("books", "snapshot_day"), ("candles", "open_month")):
        values = [r[0] for r in store.read_on_disk(name).select(part).distinct().limit(1).collect()]
        found = store.read_on_disk(name, values)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert f"PartitionFilters: [(isnull({part}" in plan
        assert found.count() == store.read_on_disk(name).where(F.col(part).isin(values)).count() > 0


def test_a_time_span_skips_stored_partitions(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    import_tables(spark, src, scratch, ["books", "candles"])
    start, end = dt.datetime(2025, 10, 20, 12), dt.datetime(2025, 11, 1)
    for table, time, part in (("candles", "timeOpen", "open_month"), ("books", "TimeStamp", "snapshot_day")):
        found = read_table(spark, scratch, table, ["marketID", time], start=start, end=end)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert re.search(rf"PartitionFilters: \[\(isnull\({part}#\d+\) OR \({part}#\d+ >= 2025-10", plan)
        whole = Tables(spark, src).read(table).where(f"{time} >= '2025-10-20 12:00:00' AND {time} < '2025-11-01'")
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.select("marketID", time).collect()))
    with pytest.raises(ValueError):
        read_table(spark, src, "markets", start=start)


def test_only_a_stream_keeps_newer_configs(spark):
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.MARKET_CONFIG.fields)
    def config(market, lot, day):
        return (market, 1, lot, 1, 1, 1, 1, dt.datetime(2024, 1, day))

    stored = spark.createDataFrame([config(1, 10, 5), config(2, 10, 1)], columns)
    latest = spark.createDataFrame([config(1, 20, 3), config(3, 20, 3)], columns)
    for keep, lots in ((False, {1: 20, 2: 10, 3: 20}), (True, {1: 10, 2: 10, 3: 20})):
        assert {r.marketID: r.lotsize for r in collect.merge_configs(stored, latest, keep).collect()} == lots


def _bars(spark, rows):
    return spark.createDataFrame(
        [(m, day, day, *[v] * 6) for m, day, v in rows],
        "marketID int, timeOpen string, timeClose string, baseVolume long, quoteVolume long, high long, low long, open long, close long",
    ).withColumns({c: F.to_timestamp(c) for c in ("timeOpen", "timeClose")})


@pytest.mark.parametrize("stop_at", ["before", "between"])
def test_stopped_rewrite_loses_no_rows(spark, scratch, monkeypatch, stop_at):
    store = Tables(spark, scratch)
    store.append("candles", _bars(spark, [(1, "2024-01-05", 1), (2, "2024-01-06", 2), (1, "2024-02-01", 3)]))
    month = store.read_on_disk("candles", ["2024-01"])
    changed = month.withColumn("high", F.col("high") + 10)
    copy_in = Tables._copy_in

    def stop(self, name, mode, folder):
        if stop_at == "between":
            # What a stop after the old rows went leaves behind: the month is empty.
            fs, path = self._hadoop(f"{self.path(name)}/open_month=2024-01")
            fs.delete(path, True)
        raise RuntimeError("stopped")

    monkeypatch.setattr(Tables, "_copy_in", stop)
    with pytest.raises(RuntimeError):
        store.overwrite_partitions("candles", changed)
    monkeypatch.setattr(Tables, "_copy_in", copy_in)
    for _ in range(2):
        store.finish_rewrites()
        assert sorted(r.high for r in store.read("candles").collect()) == [3, 11, 12]


def test_bad_responses_are_recorded_and_the_rest_stored(spark, scratch):
    """Made-up responses: stamps in nanoseconds, quantities beyond 64 bits, a null, an empty first book."""
    names = ["startStamps", "endStamps", "matchVolumes", "quoteVolumes", "highRates", "lowRates", "startRates", "endRates"]

    def bars(stamp):
        return "{" + ", ".join(f'"{n}": [{stamp if "Stamps" in n else 5}]' for n in names) + "}"

    def book(*orders):
        return '{"orders": [' + ", ".join(f'{{"rate": {r}, "qty": {q}, "side": 1}}' for r, q in orders) + "]}"

    rows = [
        (1, "candles", 1, bars(1_700_000_000_000)), (2, "candles", 2, bars(1_700_000_000_000_000_000)),
        (3, "orderbook", 1, book((7, 2**62), (7, 2**62))), (4, "orderbook", 2, book((7, 2**62), (8, 2**62), (9, "null"))),
        (5, "orderbook", 3, book()), (6, "orderbook", 3, book((7, 1))),
    ]
    payloads = spark.createDataFrame(
        [(i, 1, "x", e, "a", "b", "24h" if e == "candles" else None, f"2024-01-0{day} 00:00:00", 200, body) for i, e, day, body in rows],
        "payload_id long, run_id long, exchange string, endpoint string, base string, quote string, period string, fetched_at string, status int, body string",
    ).withColumn("fetched_at", F.to_timestamp("fetched_at"))
    runs = spark.createDataFrame([], schemas.ALL_TABLES["collection_runs"])
    create_tables(spark, scratch)
    store = Tables(spark, scratch)
    store.append("exchanges", spark.createDataFrame([(1, "x")], "ID int, name string"))
    store.append("markets", spark.createDataFrame([(1, 1, "a_b", "a", "b")], "ID int, exchangeID int, name string, base string, quote string"))
    with ingest.Job(spark, None, scratch, payloads, runs) as job:
        ingest.collection_pass(job)
    assert store.read("candles").count() == 1
    assert sorted((r.rate, r.qty) for r in store.read("books").collect()) == [(7, 2**62), (8, 2**62)]
    assert sorted(r.payload_id for r in store.read("rejects").collect()) == [2, 3]
