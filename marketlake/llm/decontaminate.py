"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes the words of a short window at the positions where a fixed mask
has a 1 and ignores the others, so a passage with some words exchanged still
shares seeds with the benchmark item it came from. Each shared seed aligns the
item with the document; the words around the seed are verified one by one, and
the item leaks when enough of them are in place. Words far from the seed don't
count: over a long item, common ones line up by chance. An item too short for
every mask has one seed, of all its words, and is found where they stand unchanged.

Only DataFrame functions run here. Documents are never shuffled: each task
looks its seeds up in a broadcast table of benchmark seeds. That table is held
under a fixed size by working on large benchmarks in several blocks of items,
and holds no words; those of an item join the few places that were hit.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.batches import read_documents

# Two masks of six words each; their gaps differ, so a substitution that spoils
# one seldom spoils the other.
MASKS = ("1101100101", "111010010001")
# Seeds broadcast at once, about 40 bytes each.
BLOCK_SEEDS = 400_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words of letters and digits, in order."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def seed(hashes: Column, at: Column, mask: str) -> Column:
    """The seed of a mask at one word; null where the mask would pass the end."""
    chosen = [F.get(hashes, at + i) for i, bit in enumerate(mask) if bit == "1"]
    return F.when(at + len(mask) <= F.size(hashes), F.xxhash64(F.lit(int(mask, 2)), *chosen))


def find_leaks(
    docs: DataFrame, items: DataFrame, coverage: float = 0.5, window_words: int = 50,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    masks: tuple[str, ...] = MASKS, block_seeds: int = BLOCK_SEEDS,
) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item.

    Returns the document id, the item id, ``item_words``, ``matched_words`` (item
    words in place around the best seed) and ``first_word`` (where the item
    begins in the document, in words). An item leaks when ``coverage`` of the
    ``window_words`` words around a seed match, or of all its words if it has fewer.

    Items shorter than every mask are found as exact copies only. That holds for
    a single word too: leave out items that common text may hold by chance.
    Null and empty texts match nothing.
    Repeated rows give one row per document id and item id. Either table may be
    empty. Other columns are not read.
    """
    items = items.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("item_hashes")).distinct()
    n_words, least = F.size("item_hashes"), min(map(len, masks))
    total, short = items.agg(F.coalesce(F.sum(n_words), F.lit(0)), F.collect_set(F.when((n_words > 0) & (n_words < least), n_words))).first()
    whole = ["1" * n for n in sorted(short)]
    blocks = max(1, -(-total * len(masks) // block_seeds))
    words = docs.select(F.col(id_col).alias("id"), word_hashes(F.col(text_col)).alias("hashes"))
    # The outer form adds no filter on the size of the list, which would split each text twice.
    placed = words.select("id", "hashes", F.posexplode_outer("hashes").alias("word", "_")).select(
        "id", "hashes", "word", F.explode(F.array(*(seed(F.col("hashes"), F.col("word"), m) for m in (*masks, *whole)))).alias("seed")
    )

    window = F.least(F.col("item_words"), F.lit(window_words))

    def leaks(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_hashes"), F.lit(blocks)) == block).withColumn("item_words", n_words)
        at = F.col("item_hashes"), F.col("item_word")
        item_seeds = F.array(*(seed(*at, m) for m in masks), *(F.when(n_words == len(m), seed(*at, m)) for m in whole))
        # A seed lies in the middle of its window, unless the item ends before.
        start = F.greatest(F.lit(0), F.least(F.col("item_word") + least // 2 - F.floor(window / 2).cast("int"), F.col("item_words") - window))
        known = own.select("item", "item_words", "item_hashes", F.posexplode("item_hashes").alias("item_word", "_")).select(
            "item", F.xxhash64("item_hashes").alias("item_text"), "item_words", "item_word", start.alias("window_start"), F.explode(item_seeds).alias("seed")
        ).where("seed is not null")
        hits = placed.join(F.broadcast(known), "seed").select(
            "id", "item", "item_text", "item_words", "window_start", (F.col("word") - F.col("item_word")).alias("first_word"), "hashes"
        )
        first, skipped = F.col("first_word") + F.col("window_start"), F.greatest(F.lit(0), -F.col("first_word") - F.col("window_start"))
        around = hits.select(
            "id", "item", "item_text", "item_words", "first_word", (F.col("window_start") + skipped).alias("window_start"),
            F.slice("hashes", F.greatest(F.lit(0), first) + 1, window - skipped).alias("found"),
        ).distinct()
        texts = own.select("item", F.xxhash64("item_hashes").alias("item_text"), "item_hashes")
        shared = F.zip_with("found", F.slice("item_hashes", F.col("window_start") + 1, F.size("found")), lambda a, b: F.coalesce(a == b, F.lit(False)))
        return around.join(texts, ["item", "item_text"]).select(
            "id", "item", "first_word", "item_words", F.size(F.filter(shared, lambda same: same)).alias("matched_words")
        )

    found = functools.reduce(DataFrame.unionByName, (leaks(b) for b in range(blocks)))
    # Judged after the grouping: inside the join, the comparison would keep it from being compiled.
    return found.groupBy("id", "item").agg(
        F.max(F.struct("matched_words", (-F.col("first_word")).alias("before"), "item_words")).alias("best")
    ).where(F.col("best.matched_words") >= coverage * F.least("best.item_words", F.lit(window_words))).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "best.item_words", "best.matched_words", (-F.col("best.before")).alias("first_word"),
    )


def remove_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark item."""
    leaked = find_leaks(docs, items).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["leaked_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return find_leaks(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
