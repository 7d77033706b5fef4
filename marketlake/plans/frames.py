"""Keyed writes of any table-shaped input to a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import schemas
from marketlake.functions import utc_day, utc_month
from marketlake.operators import keyed
from marketlake.sources.tables import Tables

_ORDER = "_order"


def _mapped(frame: DataFrame, table: str, mapping: dict[str, str], order: list[str]) -> DataFrame:
    """The frame's rows with the table's columns and types, plus their order."""
    schema = schemas.STORED[table]
    wanted = [f for f in schema.fields if f.name != "ID"]
    absent = [c for c in [*mapping, *order] if c not in frame.columns]
    if absent:
        raise ValueError(f"columns missing from the frame: {absent}")
    if sorted(mapping.values()) != sorted(f.name for f in wanted):
        raise ValueError(f"{table} needs exactly one source for each of {[f.name for f in wanted]}")
    source = {target: name for name, target in mapping.items()}

    def column(name: str):
        return F.col("`" + name.replace("`", "``") + "`")

    return frame.select(
        *[column(source[f.name]).cast(f.dataType).alias(f.name) for f in wanted],
        F.struct(F.lit(0).alias("0"), *[column(c).alias(str(i)) for i, c in enumerate(order, 1)]).alias(_ORDER),
    )


def write_frame(
    frame: DataFrame, store_dir: str, table: str, mapping: dict[str, str], mode: str = "ignore", order: list[str] | None = None
) -> DataFrame:
    """Write a frame to a stored table by its unique key; returns the table.

    ``mapping`` names the table column for each frame column used; all but an
    ``ID``, which the store assigns itself, are needed. Other frame columns are
    left out. ``order`` names frame columns that say which rows come first; rows
    that tie are ordered by their values.

    - ``mode='ignore'`` skips rows with a NULL. A stored row wins over the
      frame, then the frame's first row of a key.
    - ``mode='replace'`` fails before it writes anything if a row has a NULL.
      The frame's last row of a key wins and replaces the stored row.

    ``exchanges`` and ``markets`` consist of their key, so both modes only add
    what is new. ``books`` has no key: a snapshot (marketID, TimeStamp) that is
    stored already stays as it is, in both modes. Writing a frame again changes
    nothing. Of a partitioned table only the days or months that the frame
    touches are read, and only those it changes are rewritten.
    """
    if mode not in ("ignore", "replace"):
        raise ValueError(f"unknown mode {mode!r}")
    store = Tables(frame.sparkSession, store_dir)
    store.finish_rewrites()
    store.create_if_absent(table)
    rows = _mapped(frame, table, mapping, order or [])
    rows = keyed.enforce_not_null(rows, [c for c in rows.columns if c != _ORDER], mode)
    try:
        if table == "books":
            _add_snapshots(store, store.materialize(rows.drop(_ORDER)))
        elif table in ("exchanges", "markets"):
            stored, key = store.read(table), schemas.KEYS[table]
            new = store.materialize(keyed.insert_ignore(stored, rows, key, [_ORDER]))
            store.append(table, keyed.assign_ids(new, [_ORDER, *key], keyed.max_id(stored)))
        else:
            one = keyed.first_per_key(rows, schemas.KEYS[table], [_ORDER], last=mode == "replace").drop(_ORDER)
            _put(store, table, store.materialize(one), mode)
    finally:
        store.drop_steps()
    return store.read(table)


def _partitions(rows: DataFrame, partition) -> list:
    return [r[0] for r in rows.select(partition.alias("part")).distinct().collect()]


def _add_snapshots(store: Tables, levels: DataFrame) -> None:
    snapshot = ["marketID", "TimeStamp"]
    stored = store.read_on_disk("books", _partitions(levels, utc_day("TimeStamp")))
    store.append("books", levels.join(stored.select(*snapshot).distinct(), snapshot, "left_anti"))


def _put(store: Tables, table: str, rows: DataFrame, mode: str) -> None:
    """Add or replace rows of a keyed table, one row for each key given."""
    key, values = schemas.KEYS[table], [c for c in rows.columns if c not in schemas.KEYS[table]]
    month = utc_month("timeOpen") if table == "candles" else None
    stored = store.read(table) if month is None else store.read_on_disk(table, _partitions(rows, month))
    if mode == "ignore":
        store.append(table, rows.join(stored.select(*key), key, "left_anti"))
        return
    changed = keyed.unlike(rows, stored, key, values)
    if month is None:
        if not changed.isEmpty():
            store.overwrite(table, keyed.replace_rows(stored, rows, key))
        return
    months = _partitions(changed, month)
    if months:
        stored = store.read_on_disk(table, months).select(*schemas.CANDLES_ON_DISK.names)
        store.overwrite_partitions(table, keyed.replace_rows(stored, rows.where(month.isin(months)), key))
