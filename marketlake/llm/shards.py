"""Balanced shards by longest-processing-time scheduling.

Rows whose texts are equal stay together. Groups are sorted by size and each
goes to the least-loaded shard, kept in a heap. The number of groups grows with
the corpus, so only groups above a fixed share of all bytes are scheduled one
by one; the many small ones are first gathered into a fixed number of bundles.
Both lists have a proven bound, so the schedule fits the Spark driver at any
scale and no shard differs from the mean by more than its last unit.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.batches import materialize, read_documents

UNITS = 1 << 14
BLOCKS = 1024


def schedule(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """Longest first, each unit goes to the shard with the least load so far."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed[unit] = shard
    return placed


def assign_shards(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", units: int = UNITS, blocks: int = BLOCKS
) -> DataFrame:
    """Put every row into one of ``shards`` shards of nearly equal bytes.

    Returns ``id, size, text_crc32, shard, slot``: ``size`` is the text's UTF-8
    bytes plus one, ``slot`` numbers a shard's rows from 0 without gaps. At most ``2 * units`` sizes reach the driver.

    A null text counts as an empty one and shares its group. Repeated rows each
    get a slot. An empty table gives no rows. Other columns are not read, so
    their names don't matter. A group larger than a fair share fills its shard
    alone, as its texts may not be parted.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.sha2(text, 256).alias("group"),
    )
    total = sized.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("group"), F.lit(units)).cast("string")
    sizes = (
        sized.groupBy("group").agg(F.sum("size").alias("size"))
        .withColumn("unit", F.when(F.col("size") * units >= total, F.col("group")).otherwise(bundle))
        .groupBy("unit").agg(F.sum("size").alias("size"))
    )
    placed = schedule({unit: size for unit, size in sizes.collect()}, shards)
    schema = "unit string, shard int"
    alone = spark.createDataFrame([(u, s) for u, s in placed.items() if len(u) == 64], schema)
    bundled = spark.createDataFrame([(u, s) for u, s in placed.items() if len(u) < 64], schema)
    rows = materialize(
        sized.withColumn("bundle", bundle)
        .join(F.broadcast(alone.toDF("group", "own_shard")), "group", "left")
        .join(F.broadcast(bundled.toDF("bundle", "bundle_shard")), "bundle", "left")
        .select("id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"),
                F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    )
    # Slots follow (block, id); a block's first slot is the prefix sum of the blocks before it.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy("shard", "block").agg(F.count("*").alias("rows")).select(
        "shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot")
    )
    within = Window.partitionBy("shard", "block").orderBy("id", "text_crc32")
    return rows.withColumn("place", F.row_number().over(within)).join(firsts, ["shard", "block"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place") - 1).alias("slot")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; equal texts share a shard."""
    return assign_shards(read_documents(spark, tables_dir), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
