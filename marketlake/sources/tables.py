"""A folder of Parquet tables: readers with declared schemas and keyed writers.

Layout: one ``<name>.parquet`` per table under a root folder. A table may be a
single file (an export) or a folder written by Spark. In a store written by
this package ``books`` is partitioned by ``snapshot_day`` and ``candles`` by
``open_month`` (UTC ``YYYY-MM`` of the bar's open), so that appends and upserts
touch only the partitions they change and readers prune the rest.

Plain Parquet has no MERGE, unique key or NOT NULL enforcement; the keyed
operators in ``marketlake.operators.keyed`` enforce those rules before writing.

The store assumes a single writer. A rewrite first lays its rows down complete
under ``_rewrites`` and then copies them over the old ones. When it is stopped
in between, ``finish_rewrites``, which every writing job calls first, copies
them again, so no stored row is lost.
"""

from __future__ import annotations

import datetime as dt
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import utc_day, utc_month
from marketlake.session import checkpoint_dir, use_utc

# On-disk schema and partition column of the partitioned store tables.
_ON_DISK = {
    "candles": (schemas.CANDLES_ON_DISK, schemas.CANDLES_PARTITION),
    "books": (schemas.BOOKS, schemas.BOOKS_PARTITION),
}

# The time column of each partitioned table, and the partition that a time lies in.
_TIMES = {"candles": ("timeOpen", utc_month), "books": ("TimeStamp", utc_day)}


class Tables:
    """Tables under one root folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = use_utc(spark)
        self.root = root.rstrip("/")
        self._steps: list[str] = []

    # --- reading -------------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _hadoop(self, path: str) -> tuple[JavaObject, JavaObject]:
        """The file system that holds a path, and the path for it."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark._jsc.hadoopConfiguration()), found

    def exists(self, name: str) -> bool:
        fs, path = self._hadoop(self.path(name))
        return fs.exists(path)

    def read(self, name: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
        """The table with exactly its declared columns.

        ``start`` and ``end`` (exclusive, UTC if they name no zone) bound the
        time of books and candles, and skip the days or months outside.
        """
        schema = schemas.ALL_TABLES[name]
        df = self._read_raw(name)
        if start is not None or end is not None:
            if name not in _TIMES:
                raise ValueError(f"{name} has no time to bound")
            time, partition_of = _TIMES[name]
            part = F.col(_ON_DISK[name][1])
            if start is not None:
                first = _instant(start)
                df = df.where(F.col(time) >= first).where(part.isNull() | (part >= partition_of(first)))
            if end is not None:
                last = _instant(end)
                df = df.where(F.col(time) < last).where(part.isNull() | (part <= partition_of(last)))
        return df.select(*schema.names)

    def read_payloads(self) -> DataFrame:
        """Landed payloads, split as their files are."""
        return self.read("payloads")

    def read_on_disk(self, name: str, partitions: list | None = None) -> DataFrame:
        """The table with the store's extra columns (partition, write stamps).

        With ``partitions``, only rows of those days or months. The filter names
        the bare partition column, so Spark skips the other folders. Extra
        columns absent from the files (an export) read as NULL; the partition
        column is then filled from the row itself.
        """
        df = self._read_raw(name)
        if name not in _ON_DISK:
            return df
        part = _ON_DISK[name][1]
        time, partition_of = _TIMES[name]
        filled = F.coalesce(F.col(part), partition_of(time))
        if partitions is not None:
            df = df.where(F.col(part).isNull() | F.col(part).isin(partitions)).where(filled.isin(partitions))
        return df.withColumn(part, filled)

    def _read_raw(self, name: str) -> DataFrame:
        if name in _ON_DISK:
            schema, part = _ON_DISK[name]
            part_type = "string" if name == "candles" else "date"
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            ddl += f", `{part}` {part_type}"
            return self.spark.read.schema(ddl).parquet(self.path(name))
        return self.spark.read.schema(schemas.ALL_TABLES[name]).parquet(self.path(name))

    # --- writing -------------------------------------------------------------

    def _with_layout(self, name: str, df: DataFrame) -> DataFrame:
        if name == "candles":
            cols = [c for c in schemas.CANDLES_ON_DISK.names]
            out = df
            for extra, dtype in (("fetched_at", "timestamp"), ("payload_id", "bigint")):
                if extra not in out.columns:
                    out = out.withColumn(extra, F.lit(None).cast(dtype))
            return out.select(*cols, utc_month("timeOpen").alias(schemas.CANDLES_PARTITION))
        if name == "books":
            return df.select(*schemas.BOOKS.names, utc_day("TimeStamp").alias(schemas.BOOKS_PARTITION))
        return df.select(*schemas.ALL_TABLES[name].names)

    def _writer(self, name: str, df: DataFrame):
        return self._by_partition(name, self._with_layout(name, df))

    def _by_partition(self, name: str, rows: DataFrame):
        """A writer of rows in the table's layout.

        The rows of a day or month are brought together first. Otherwise every task
        writes a file for each, and their number grows with tasks times days.
        Spark splits what is too much for one task.
        """
        if name not in _ON_DISK:
            return rows.write
        part = _ON_DISK[name][1]
        return rows.hint("rebalance", F.col(part)).write.partitionBy(part)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, if there are any; partitioned tables get their partition column."""
        if name in _ON_DISK or not df.isEmpty():
            self._writer(name, df).mode("append").parquet(self.path(name))

    def overwrite_partitions(self, name: str, df: DataFrame) -> None:
        """Replace exactly the partitions present in ``df``, which may read the table."""
        self._rewrite(name, df, "dynamic")

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a whole table; ``df`` may read it."""
        if self.exists(name):
            self._rewrite(name, df, "static")
        else:
            self._writer(name, df).parquet(self.path(name))

    def _rewrite(self, name: str, df: DataFrame, mode: str) -> None:
        folder = f"{self.root}/_rewrites/{name}/{mode}/{uuid.uuid4().hex}"
        self._with_layout(name, df).write.parquet(f"{folder}/rows")
        self._mark(folder, "complete")
        self._copy_in(name, mode, folder)
        self._mark(folder, "done")
        fs, path = self._hadoop(folder)
        fs.delete(path, True)

    def _mark(self, folder: str, what: str) -> None:
        fs, path = self._hadoop(f"{folder}/{what}")
        fs.create(path).close()

    def _copy_in(self, name: str, mode: str, folder: str) -> None:
        """Put laid-down rows in place of the old ones; may be repeated."""
        rows = self._by_partition(name, self.spark.read.parquet(f"{folder}/rows"))
        rows.mode("overwrite").option("partitionOverwriteMode", mode).parquet(self.path(name))

    def finish_rewrites(self) -> None:
        """Complete a rewrite that was stopped while it replaced rows.

        One that was stopped earlier has changed nothing and is left out. The
        folders of stopped rewrites stay, marked as done.
        """
        fs, pattern = self._hadoop(f"{self.root}/_rewrites/*/*/*/complete")
        for found in fs.globStatus(pattern) or []:
            folder = found.getPath().getParent()
            if not fs.exists(self._hadoop(f"{folder}/done")[1]):
                self._copy_in(folder.getParent().getParent().getName(), folder.getParent().getName(), folder.toString())
                self._mark(folder.toString(), "done")

    def materialize(self, df: DataFrame, keep: bool = False) -> DataFrame:
        """Compute rows once, as Parquet in the session's shared checkpoint folder.

        ``drop_steps`` removes them again, unless they are to be kept.
        """
        folder = f"{checkpoint_dir(self.spark)}/step-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        if not keep:
            self._steps.append(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def drop_steps(self) -> None:
        """Remove the materialized rows of finished steps."""
        for folder in self._steps:
            fs, path = self._hadoop(folder)
            fs.delete(path, True)
        self._steps.clear()

    def create_if_absent(self, name: str) -> bool:
        """Create an empty table with its schema; True when it was created."""
        if self.exists(name):
            return False
        schema = schemas.ALL_TABLES[name]
        empty = self.spark.createDataFrame([], schema)
        self._writer(name, empty).mode("ignore").parquet(self.path(name))
        return True


def _instant(time: dt.datetime) -> Column:
    """A time as a timestamp literal, read as UTC if it names no zone."""
    since = (time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(since // dt.timedelta(microseconds=1)))


def create_tables(spark: SparkSession, store_dir: str) -> DataFrame:
    """Declare the five stored tables where absent and report their row counts.

    Existing tables keep their rows and schema, so a repeat call changes
    nothing. Returns ``(table, rows)``, one row per table.
    """
    store = Tables(spark, store_dir)
    for name in schemas.STORED:
        store.create_if_absent(name)
    counts = [
        store.read(name).groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows"
        )
        for name in schemas.STORED
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def import_tables(spark: SparkSession, source_dir: str, store_dir: str, names: list[str] | None = None) -> None:
    """Load exported tables (one Parquet file each) into a partitioned store.

    Each of the stored tables under ``source_dir`` (all five, or those named) is
    read with its declared schema and written to ``store_dir`` in the store layout.
    """
    source = Tables(spark, source_dir)
    store = Tables(spark, store_dir)
    for name in names or schemas.STORED:
        store.overwrite(name, source.read(name))


def read_table(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    columns: list[str] | None = None,
    predicate: str | None = None,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Scan one table, filtered by a SQL predicate, then projected.

    The filter comes first, so the predicate may use columns that are not
    selected; Catalyst still pushes both into the Parquet scan. Give the time
    span of books or candles as ``start`` and ``end`` (exclusive): the scan then
    opens only the stored days or months that the span touches.
    """
    df = Tables(spark, tables_dir).read(table, start, end)
    if predicate:
        df = df.where(F.expr(predicate))
    if columns:
        df = df.select(*columns)
    return df


def run_sql(spark: SparkSession, tables_dir: str, query: str, args: dict | None = None) -> DataFrame:
    """Run Spark SQL with the five stored tables visible under their names."""
    tables = Tables(spark, tables_dir)
    for name in schemas.STORED:
        tables.read(name).createOrReplaceTempView(name)
    return spark.sql(query, args) if args else spark.sql(query)
