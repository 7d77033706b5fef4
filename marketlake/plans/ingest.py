"""Keyed writes to a store folder and the collection pass built from them.

Each job reads landed inputs (``payloads``, ``collection_runs``) from
``landed_dir`` and the five stored tables from ``store_dir``, writes the
store in place and returns the written table as read back. Every write is
idempotent: running a job again on its own output changes nothing, which is
what lets a streaming micro-batch be replayed safely.

Rewrites touch only the partitions they change and survive a stop at any
point: the next job completes them before it reads the store.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import utc_day, utc_month
from marketlake.operators import collect, keyed
from marketlake.sources import payloads as pl
from marketlake.sources.tables import Tables


BAR = schemas.KEYS["candles"]


class Job:
    """The landed inputs and the store a job works on.

    Inputs come from ``landed_dir`` unless given as DataFrames, which is how
    a streaming micro-batch feeds the same steps. A stream also keeps stored
    configs that are newer than its responses (``keep_newer_configs``).
    """

    def __init__(
        self,
        spark: SparkSession,
        landed_dir: str | None,
        store_dir: str,
        payloads: DataFrame | None = None,
        runs: DataFrame | None = None,
        keep_newer_configs: bool = False,
    ):
        self.spark = spark
        self.keep_newer_configs = keep_newer_configs
        landed = Tables(spark, landed_dir) if landed_dir else None
        self._payloads = payloads if payloads is not None else landed.read_payloads()
        self.runs = runs if runs is not None else landed.read("collection_runs")
        self.store = Tables(spark, store_dir)
        self.store.finish_rewrites()
        self._decoded: dict[str, DataFrame] = {}

    def decoded(self, endpoint: str) -> DataFrame:
        """One endpoint's rows, each body parsed once for the whole job.

        The decoded rows (body dropped) feed both the step and its rejects,
        so they are persisted until ``close``; a lost block is recomputed
        from the landed files. They are counted at once, which decodes them in
        one pass: a plan that reads them twice would otherwise do so twice.
        """
        if endpoint not in self._decoded:
            rows = pl.refuse_unstorable(pl.decode_endpoint(self._payloads, endpoint), endpoint)
            self._decoded[endpoint] = rows.persist(StorageLevel.MEMORY_AND_DISK)
            rows.count()
        return self._decoded[endpoint]

    def responses(self, endpoint: str) -> DataFrame:
        """Accepted responses of one endpoint, typed, one row per payload_id."""
        return pl.accepted(self.decoded(endpoint), endpoint)

    def close(self) -> None:
        for rows in self._decoded.values():
            rows.unpersist()
        self._decoded.clear()
        self.store.drop_steps()

    def __enter__(self) -> "Job":
        return self

    def __exit__(self, *exc) -> None:
        self.close()

    def record_rejects(self, rows: DataFrame) -> None:
        """Insert-or-ignore rejects by (payload_id, pos)."""
        self.store.create_if_absent("rejects")
        stored = self.store.read("rejects")
        key = (rows["payload_id"] == stored["payload_id"]) & rows["pos"].eqNullSafe(stored["pos"])
        fresh = rows.dropDuplicates(["payload_id", "pos"]).join(stored, key, "left_anti")
        self.store.append("rejects", fresh)

    def reject_payloads(self, endpoint: str) -> None:
        rows = collect.payload_rejects(
            self.decoded(endpoint), self.store.read("exchanges"), self.store.read("markets")
        )
        self.record_rejects(collect.rejects_rows(rows, _empty_asset_rejects(self.spark)))


def _empty_asset_rejects(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.REJECTS)


def _values(df: DataFrame, col: str) -> list:
    """Distinct values of a low-cardinality column (days or months touched)."""
    return [r[0] for r in df.select(col).distinct().collect()]


# --- dimensions -------------------------------------------------------------------


def exchanges_step(job: Job) -> None:
    """Insert-or-ignore the exchanges named in the runs' lists."""
    new = collect.new_exchanges(job.runs, job.store.read("exchanges"))
    job.store.append("exchanges", new)


def sync_exchanges(spark: SparkSession, landed_dir: str, store_dir: str) -> DataFrame:
    """Register every exchange named in the runs' lists; return all exchanges."""
    with Job(spark, landed_dir, store_dir) as job:
        exchanges_step(job)
        return job.store.read("exchanges")


def assign_market_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets first listed in config responses and not yet stored, with new IDs.

    Read-only: the IDs are those ``sync_markets`` would write.
    """
    responses = pl.config_responses(Tables(spark, tables_dir).read_payloads())
    t = Tables(spark, tables_dir)
    listings = collect.config_listings(responses, t.read("exchanges"))
    new = collect.new_markets(listings, t.read("markets"))
    return new.select("exchangeID", "name", "base", "quote", "ID")


def _upsert_configs(job: Job, listings: DataFrame) -> None:
    latest = job.store.materialize(collect.latest_configs(listings, job.store.read("markets")))
    keyed.enforce_not_null(latest, schemas.REQUIRED["market_config"], "replace")
    stored = job.store.read("market_config")
    merged = collect.merge_configs(stored, latest, job.keep_newer_configs)
    if not keyed.unlike(merged, stored, ["marketID"], schemas.MARKET_CONFIG.names[1:]).isEmpty():
        job.store.overwrite("market_config", merged)


def markets_step(job: Job) -> None:
    """Insert-or-ignore new markets, upsert their config, record rejects."""
    listings = job.store.materialize(
        collect.config_listings(job.responses("config"), job.store.read("exchanges"))
    )
    job.store.append("markets", collect.new_markets(listings, job.store.read("markets")))
    _upsert_configs(job, listings)
    job.reject_payloads("config")
    job.record_rejects(collect.asset_rejects(listings))


def sync_markets(spark: SparkSession, landed_dir: str, store_dir: str) -> DataFrame:
    """Add newly listed markets with new IDs and refresh their config.

    Markets naming an asset id absent from their response, and bad config
    payloads, go to the rejects table.
    """
    with Job(spark, landed_dir, store_dir) as job:
        markets_step(job)
        return job.store.read("markets")


def upsert_config(spark: SparkSession, landed_dir: str, store_dir: str) -> DataFrame:
    """Replace each listed market's config with its latest accepted response.

    Fails before writing anything if a winning row has a NULL.
    """
    with Job(spark, landed_dir, store_dir) as job:
        listings = collect.config_listings(job.responses("config"), job.store.read("exchanges"))
        _upsert_configs(job, listings)
        return job.store.read("market_config")


# --- facts ------------------------------------------------------------------------


def books_step(job: Job, keep_appended: bool = False) -> DataFrame | None:
    """Append new snapshots; with ``keep_appended``, return the appended levels.

    Only the snapshot days touched are read back for the duplicate check
    (partition pruning on ``snapshot_day``). The append may read the table
    it appends to, since the file list is fixed when the write is planned.
    Returning the levels needs a checkpoint first: evaluated after the
    append, the duplicate check would find them stored and return nothing.
    """
    levels = job.store.materialize(
        collect.snapshot_levels(job.responses("orderbook"), job.store.read("exchanges"), job.store.read("markets"))
    )
    days = _values(levels.select(utc_day("TimeStamp").alias("d")), "d")
    stored = job.store.read_on_disk("books", days)
    new = collect.new_snapshots(levels, stored)
    if not keep_appended:
        job.store.append("books", new)
        return None
    new = job.store.materialize(new, keep=True)
    job.store.append("books", new)
    return new


def append_snapshot(spark: SparkSession, landed_dir: str, store_dir: str) -> DataFrame:
    """Append the levels of new book snapshots and return exactly those levels."""
    with Job(spark, landed_dir, store_dir) as job:
        return books_step(job, keep_appended=True)


def snapshot_books(spark: SparkSession, landed_dir: str, store_dir: str) -> DataFrame:
    """Append new book snapshots, reject bad book payloads; return all books."""
    with Job(spark, landed_dir, store_dir) as job:
        books_step(job)
        job.reject_payloads("orderbook")
        return job.store.read("books")


def _stored_bars_of(job: Job, bars: DataFrame) -> DataFrame:
    """Stored candles of the months ``bars`` touch (partition pruning on open_month)."""
    months = _values(bars.select(utc_month("timeOpen").alias("m")), "m")
    return job.store.read_on_disk("candles", months).select(*schemas.CANDLES_ON_DISK.names)


def candles_step(job: Job, period: str = "24h") -> None:
    """Upsert the newest bars by (marketID, timeOpen), record rejects.

    Only months with a bar from a newer response than the stored one are
    rewritten (dynamic partition overwrite).
    """
    bars = collect.candle_bars(job.responses("candles"), job.store.read("exchanges"), job.store.read("markets"), period)
    newest = job.store.materialize(collect.newest_bars(bars).drop("pos"))
    fresh = keyed.unlike(newest, _stored_bars_of(job, newest), BAR, ["fetched_at", "payload_id"])
    months = _values(fresh.select(utc_month("timeOpen").alias("m")), "m")
    if months:
        stored = job.store.read_on_disk("candles", months).select(*schemas.CANDLES_ON_DISK.names)
        merged = collect.merge_bars(stored, newest.where(utc_month("timeOpen").isin(months)))
        job.store.overwrite_partitions("candles", merged)
    job.reject_payloads("candles")


def sync_candles(spark: SparkSession, landed_dir: str, store_dir: str, period: str = "24h") -> DataFrame:
    """Upsert bars of accepted candle responses; the newest response wins."""
    with Job(spark, landed_dir, store_dir) as job:
        candles_step(job, period)
        return job.store.read("candles")


def insert_ignore_candles(spark: SparkSession, landed_dir: str, store_dir: str, period: str = "24h") -> DataFrame:
    """Add bars with new keys only; a stored bar wins, then the earliest response.

    The key check reads only the stored months the bars touch.
    """
    with Job(spark, landed_dir, store_dir) as job:
        bars = job.store.materialize(
            collect.candle_bars(job.responses("candles"), job.store.read("exchanges"), job.store.read("markets"), period)
        )
        stored = _stored_bars_of(job, bars)
        new = keyed.insert_ignore(stored, bars, BAR, ["fetched_at", "payload_id", "pos"])
        job.store.append("candles", new.drop("pos"))
        return job.store.read("candles")


def dedupe_books(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rewrite books keeping every exactly repeated level once.

    A repeated level shares its snapshot day with its copy, so only the days
    that hold a repeat are rewritten (dynamic partition overwrite); every
    other day stays untouched.
    """
    store = Tables(spark, store_dir)
    store.finish_rewrites()
    books = store.read_on_disk("books").select(*schemas.BOOKS.names, schemas.BOOKS_PARTITION)
    repeated = (
        books.groupBy(*books.columns).count().where(F.col("count") > 1).select(schemas.BOOKS_PARTITION).distinct()
    )
    days = _values(repeated, schemas.BOOKS_PARTITION)
    if days:
        affected = store.read_on_disk("books", days).select(*schemas.BOOKS.names).distinct()
        store.overwrite_partitions("books", affected)
    return store.read("books")


def thin_books(spark: SparkSession, store_dir: str, keep_days: int = 30) -> DataFrame:
    """Keep of each older day only every market's last book; return all books left.

    The ``keep_days`` days before that of the newest snapshot stay whole. Older
    days are read once, and only those with a book to drop are rewritten, so a
    second run changes nothing.
    """
    store = Tables(spark, store_dir)
    store.finish_rewrites()
    newest = store.read("books").agg(F.max(utc_day("TimeStamp"))).first()[0]
    if newest is None:
        return store.read("books")
    day = F.col(schemas.BOOKS_PARTITION)
    last = store.read_on_disk("books").where(day < F.date_sub(F.lit(newest), keep_days)).groupBy("marketID", schemas.BOOKS_PARTITION).agg(
        F.min("TimeStamp").alias("first"), F.max("TimeStamp").alias("TimeStamp")
    )
    days = _values(last.where(F.col("first") < F.col("TimeStamp")), schemas.BOOKS_PARTITION)
    if days:
        kept = store.read_on_disk("books", days).join(last.select("marketID", "TimeStamp"), ["marketID", "TimeStamp"], "left_semi")
        store.overwrite_partitions("books", kept)
    return store.read("books")


# --- the collection pass ------------------------------------------------------------


def collection_pass(job: Job) -> None:
    """Exchanges, markets and config, books, candles: each step sees the
    tables the earlier ones wrote."""
    for name in schemas.STORED:
        job.store.create_if_absent(name)
    exchanges_step(job)
    markets_step(job)
    books_step(job)
    job.reject_payloads("orderbook")
    candles_step(job)


def ingest_batch(spark: SparkSession, landed_dir: str, store_dir: str) -> DataFrame:
    """One pass over all landed responses, dimensions before facts.

    Exchanges, then markets and their config, then book snapshots and
    candles; every refused payload lands in ``rejects``. Returns candles.
    """
    with Job(spark, landed_dir, store_dir) as job:
        collection_pass(job)
        return job.store.read("candles")


def rebuild_tables(spark: SparkSession, landed_dir: str, store_dir: str) -> DataFrame:
    """Rebuild an empty store from the kept runs and payloads; return markets."""
    ingest_batch(spark, landed_dir, store_dir)
    return Tables(spark, store_dir).read("markets")


def rejects(spark: SparkSession, store_dir: str) -> DataFrame:
    """The rejects table of a store."""
    store = Tables(spark, store_dir)
    store.create_if_absent("rejects")
    return store.read("rejects")


def record_rejects(spark: SparkSession, landed_dir: str, store_dir: str) -> DataFrame:
    """Write every landed response that the store refuses to its rejects table.

    Each comes with the first reason that applies. Returns the refused responses
    as they stand in the table; those recorded before stay.
    """
    with Job(spark, landed_dir, store_dir) as job:
        found = collect.payload_rejects(
            pl.decode(Tables(spark, landed_dir).read_payloads()), job.store.read("exchanges"), job.store.read("markets")
        )
        job.record_rejects(job.store.materialize(collect.rejects_rows(found, _empty_asset_rejects(spark))))
    return rejects(spark, store_dir).where("pos IS NULL").drop("pos")
