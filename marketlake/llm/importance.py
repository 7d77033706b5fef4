"""Draw documents that resemble a target text collection, by importance weights.

Raw and target texts are described by counts of hashed word n-grams. A bucket's
gain is the log ratio of its smoothed shares in the target and in the raw texts,
a document's weight the mean gain of its n-grams, and adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement in
proportion to their exponentials.

Tasks work on whole batches: texts are joined with a separator that no word
holds, one pass of a regular expression finds all words, and the offsets of the
documents tell, by binary search, which text a word is in and which n-grams would
reach into the next text.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.batches import LOWER, materialize, read_documents, slices, text_bytes

# Letters, digits and everything outside ASCII, after A to Z became small.
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
_SEPARATOR = np.uint8(10)


class _Checksums(dict):
    """CRC-32 of words, computed once each; starts afresh when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = zlib.crc32(word)
        return value


_checksums = _Checksums()


def hashed_features(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of 1 to ``longest`` words, the text of each, and words per text."""
    data, bounds = text_bytes(column)
    n = len(column)
    joined = np.insert(LOWER[data], bounds[1:], _SEPARATOR) if n else data
    offsets = bounds + np.arange(n + 1)
    starts, found = [], []
    for match in _WORDS.finditer(joined.tobytes()):
        starts.append(match.start())
        found.append(match[0])
    text = np.searchsorted(offsets, np.array(starts, np.int64), side="right") - 1
    sums = np.fromiter(map(_checksums.__getitem__, found), np.int64, len(found))
    parts, owners = [sums % buckets], [text]
    for size in range(2, longest + 1):
        # A CRC goes on where that of the shorter n-gram, begun at the same word, ended.
        longer = [zlib.crc32(b" " + word, before) for word, before in zip(found[size - 1 :], sums.tolist(), strict=False)]
        sums = np.array(longer, np.int64)
        whole = text[: len(sums)] == text[size - 1 :]
        parts.append(sums[whole] % buckets)
        owners.append(text[: len(sums)][whole])
    return np.concatenate(parts), np.concatenate(owners), np.bincount(text, minlength=n)


def feature_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> DataFrame:
    """How often each bucket occurs in all texts: ``bucket``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in (p for batch in batches for p in slices(batch, "text")):
            total += np.bincount(hashed_features(part.column("text"), longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counted = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def _gains(raw: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Each bucket's log ratio in thousandths; at most ``buckets`` rows reach the driver."""
    counts = np.zeros((2, buckets), np.int64)
    for at, found in enumerate((raw, target)):
        for row in found.collect():
            counts[at, row["bucket"]] = row["n"]
    s, t = counts.tolist()
    total_s, total_t = sum(s), sum(t)
    return np.array([math.floor(1000 * math.log((b + 1) * (total_s + buckets) / ((a + 1) * (total_t + buckets)))) for a, b in zip(s, t, strict=True)])


def gumbel(seed: int, id_col: Column) -> Column:
    """Gumbel noise in thousandths, a function of the seed and the id alone."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_col.cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 4294967296.0)))


def weigh(
    docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000, seed: int = 2024,
    id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
) -> DataFrame:
    """Every document's id, ``n_words``, ``n_features``, ``weight`` and noisy ``score``.

    Features are all runs of 1 to ``longest`` consecutive words, repeats counted.
    Weights are means in thousandths, rounded down. A null text has no words, and
    a text without words the weight 0. Rows with equal ids get equal noise. Other
    columns are ignored. An empty table gives no rows; an empty target counts as
    one in which every bucket is as likely. Texts are read whole, and memory
    grows with the longest one.
    """
    gains = _gains(feature_counts(docs, text_col, longest, buckets), feature_counts(target, target_text_col, longest, buckets), buckets)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            found, owner, n_words = hashed_features(part.column("text"), longest, buckets)
            order = np.argsort(owner, kind="stable")
            sums = np.append(0, np.cumsum(gains[found[order]]))
            ends = np.searchsorted(owner[order], np.arange(part.num_rows + 1))
            n = np.diff(ends)
            weight = np.diff(sums[ends]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(n_words), pa.array(n), pa.array(weight)], names=["id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    weighed = rows.mapInArrow(score, f"id {kind}, n_words long, n_features long, weight long")
    return weighed.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", (F.col("weight") + gumbel(seed, F.col("id"))).alias("score"))


def draw(weighed: DataFrame, percent: int = 10, least_words: int = 20, id_col: str = "doc_id") -> DataFrame:
    """Add ``rank`` to the documents drawn: the highest scores, ties to the smaller id.

    Drawn are ``percent`` of the documents with at least ``least_words`` words,
    rounded down; the others keep a null rank. Scores are whole numbers within a
    narrow span, so documents are counted per score first, and only those of one
    score are ever put in order together.
    """
    weighed = materialize(weighed)
    able = F.col("n_words") >= least_words
    per_score = weighed.where(able).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = per_score.select(
        F.col("score").alias("_score"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("_before"),
        F.floor(F.sum("n").over(everything) * percent / 100).alias("_drawn"),
    ).where("_before < _drawn")
    joined = weighed.join(places, able & (weighed["score"] == places["_score"]), "left")
    # Documents that cannot be drawn are told apart by id, so that they don't gather in one task.
    level = Window.partitionBy("_score", F.when(F.col("_score").isNull(), F.col(id_col))).orderBy(id_col)
    rank = F.col("_before") + F.row_number().over(level)
    return joined.withColumn("rank", rank).select(*weighed.columns, F.when(F.col("rank") <= F.col("_drawn"), F.col("rank")).alias("rank"))


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts by their single words."""
    target = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    drawn = draw(weigh(read_documents(spark, tables_dir), target, longest=1))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
