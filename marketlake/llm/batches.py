"""Words of whole Arrow text batches as numpy arrays.

A word is a run of bytes other than the six ASCII white-space characters
(space, tab to carriage return). Words are found and hashed for all texts of a
batch at once, so tasks spend no Python time per word.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marketlake.session import checkpoint_dir

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Texts are worked on in slices of about this many bytes, which bounds memory
# whatever the size of Spark's Arrow batches.
SLICE_BYTES = 1 << 20

_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: write the rows to the session's shared folder and read them again.

    The shuffle files behind them go at once, so that a job of many steps never
    holds those of all its steps on the executors' disks. Spark knows the size of
    what was written and joins small results without a shuffle.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/rows-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEAN_SHUFFLES)
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        # A new frame, as the setting counts when a frame is made.
        df.select("*").write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets between them; a null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` text bytes (one row at least)."""
    _, bounds = text_bytes(batch.column(text))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that every bit depends on all others."""
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def powers(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 64), _BASE)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


@dataclass
class Words:
    """Words of several texts in order: where they lie and their 64-bit hashes.

    ``first[i]`` is the index of the first word of text ``i``; the last entry
    is the number of all words.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Find and hash the words of texts laid end to end."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(bounds), np.int64))
    inside = ~SPACE[data]
    start, last = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    start[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(last) + 1
    lengths = ends - starts
    letters = data[inside]
    codes = _BYTE_CODE[LOWER] if lower else _BYTE_CODE
    at = np.cumsum(lengths) - lengths
    if not len(starts):
        return Words(starts, ends, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    values = codes[letters] * powers(int(lengths.max()))[place]
    return Words(starts, ends, mix(np.add.reduceat(values, at)), np.searchsorted(starts, bounds))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of ``size`` consecutive words, starting at every word.

    The last ``size - 1`` entries would run past the end and are left out.
    """
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x100000001B3) + hashes[i : i + n]
    return mix(out)


def positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of several ranges, one after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)
