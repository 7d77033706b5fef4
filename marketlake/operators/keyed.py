"""Keyed-table rules on plain Parquet: IDs, insert-or-ignore, upsert, NOT NULL.

Plain Parquet enforces no key and no NOT NULL constraint, so these operators
compute exactly the rows a keyed write must add or replace. "First" and
"last" are always defined by explicit ordering columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_id(df: DataFrame, col: str = "ID") -> int:
    """Largest stored ID, 0 for an empty table (one scalar fetched)."""
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def assign_ids(new_rows: DataFrame, order: list[Column | str], start_after: int, id_col: str = "ID") -> DataFrame:
    """Number new dimension rows ``start_after + 1, + 2, ...`` in ``order``.

    The numbering is one global sequence, so it runs in a single task over
    the *new* rows of a dimension (exchanges or markets first seen in a
    batch), never over facts.
    """
    w = Window.orderBy(*order)
    return new_rows.withColumn(id_col, F.lit(start_after) + F.row_number().over(w).cast("bigint"))


def first_per_key(df: DataFrame, keys: list[str], order: list[str], last: bool = False) -> DataFrame:
    """One row per key: the row with the smallest (or largest) ``order`` tuple.

    Implemented as ``min``/``max`` of a struct, which Spark aggregates
    partially before the shuffle, so repeated keys collapse map-side.
    """
    payload = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[F.col(c) for c in order], F.struct(*payload).alias("_row"))
    agg = F.max(ranked) if last else F.min(ranked)
    return df.groupBy(*keys).agg(agg.alias("_pick")).select(*keys, "_pick._row.*")


def insert_ignore(stored: DataFrame, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Rows of ``batch`` to append: new keys only, the first per key by ``order``.

    A stored row always wins; among batch rows the first by ``order`` does.
    """
    first = first_per_key(batch, keys, order)
    return first.join(stored.select(*keys), keys, "left_anti")


def upsert(stored: DataFrame, batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The whole table after replacing rows by key with the last batch row.

    Stored rows whose key the batch lacks stay unchanged.
    """
    return replace_rows(stored, first_per_key(batch, keys, order, last=True).select(*stored.columns), keys)


def replace_rows(stored: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """The whole table with ``rows``, one per key, in place of those with their keys.

    Stored columns that ``rows`` lack become NULL in the new rows.
    """
    return stored.join(rows.select(*keys), keys, "left_anti").unionByName(rows, allowMissingColumns=True)


def unlike(batch: DataFrame, stored: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Batch rows that have no stored row equal in keys and values (NULLs equal)."""
    same = F.lit(True)
    for c in keys:
        same = same & (F.col(f"b.{c}") == F.col(f"s.{c}"))
    for c in values:
        same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"s.{c}"))
    return batch.alias("b").join(stored.select(*keys, *values).alias("s"), same, "left_anti")


def null_rows(df: DataFrame, columns: list[str]) -> Column:
    """True for rows with a NULL in any of ``columns``."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def enforce_not_null(df: DataFrame, columns: list[str], mode: str) -> DataFrame:
    """Apply the NOT NULL rule of the stored tables to a batch.

    ``mode='ignore'`` skips rows with a NULL required column, silently.
    ``mode='replace'`` raises before anything is written if any row has one
    (one small job that stops at the first such row).
    """
    if mode == "ignore":
        return df.where(~null_rows(df, columns))
    if mode == "replace":
        bad = df.where(null_rows(df, columns)).limit(1).count()
        if bad:
            raise ValueError(f"NULL in a required column among {columns}; nothing written")
        return df
    raise ValueError(f"unknown mode {mode!r}")
