"""Bring the store of another collector into this one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.plans.frames import write_frame
from marketlake.sources.tables import Tables

_TIMES = {"market_config": "LastUpdated", "books": "TimeStamp", "candles": "timeOpen"}


def _same(names: list[str]) -> dict[str, str]:
    return {c: c for c in names if c != "ID"}


def merge_stores(spark: SparkSession, other_dir: str, store_dir: str) -> DataFrame:
    """Merge all five tables of ``other_dir`` into the store; return its candles.

    IDs mean nothing outside their store: exchanges are the same if their names
    are, markets if exchange, name, base and quote are. What only the other store
    has gets the next IDs here, in the order of its IDs there. The other store's
    configs and bars replace those here; a snapshot stored here stays.

    Rows of the other store whose market it doesn't know are left out and listed
    in ``merge_rejects``. Merging the same store again changes nothing.
    """
    other, store = Tables(spark, other_dir), Tables(spark, store_dir)
    exchanges, markets = other.read("exchanges"), other.read("markets")
    here = write_frame(exchanges, store_dir, "exchanges", {"name": "name"}, order=["ID"])
    ids = exchanges.join(here.select(F.col("ID").alias("own"), "name"), "name").select(F.col("ID").alias("exchangeID"), "own")
    moved = markets.join(ids, "exchangeID").drop("exchangeID").withColumnRenamed("own", "exchangeID")
    key = schemas.KEYS["markets"]
    here = write_frame(moved, store_dir, "markets", {c: c for c in key}, order=["ID"])
    ids = moved.join(here.select(F.col("ID").alias("own"), *key), key).select(F.col("ID").alias("marketID"), "own")
    for name, mode in (("market_config", "replace"), ("books", "ignore"), ("candles", "replace")):
        rows = other.read(name).join(ids, "marketID").drop("marketID").withColumnRenamed("own", "marketID")
        write_frame(rows, store_dir, name, _same(schemas.STORED[name].names), mode)

    store.create_if_absent("merge_rejects")
    unknown = [
        other.read(name).join(ids, "marketID", "left_anti").select(F.lit(name).alias("table"), "marketID", F.col(time).alias("time")).distinct()
        for name, time in _TIMES.items()
    ]
    rejects = unknown[0].unionByName(unknown[1]).unionByName(unknown[2])
    store.append("merge_rejects", rejects.join(store.read("merge_rejects"), rejects.columns, "left_anti"))
    return store.read("candles")
