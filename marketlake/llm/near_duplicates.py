"""Near-duplicate documents by ProbMinHash, banding and exact verification.

Documents are sets of five-word shingles, weighted by their counts in one
signature and alike in a second one, for texts that repeat some. Each shingle sends points of
a Poisson process, at a rate of its weight, to random components of the
signature; a component keeps the earliest arrival. A shingle stops as soon as
its next point comes later than every component's, so long texts cost little
more than one point per shingle. Two components agree with the probability
Jaccard similarity of the texts.

Equal texts are first reduced to one node. Nodes that agree in a band of the
signature are compared with the band's leader, never with each other, so a huge
group of copies makes a number of pairs in proportion to its size. Pairs are
verified by the Jaccard similarity of their shingle sets, and classes are the
connected components of what is left. Bands that still hold several classes get
other leaders while that links many, which joins up large groups. A link can
still hide between two documents that are both unlike every leader, so
what such bands hold is compared once more by a prefix join: in sets ordered by
how rare their shingles are, two similar ones share one of the first few. It
names every similar pair, and pairs of one class are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.batches import Words, materialize, mix, read_documents, slices, text_bytes, windows, words

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 16, 4
# Candidates are marked in this many bits (8 MB), however many there are.
MARKS, _BLOCK = 1 << 26, 1 << 15
_SLICE_BYTES = 4 << 20


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts: their text, hash and count, ordered by text.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    n_texts = len(found.counts)
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    starts = np.arange(len(found.hashes) - size + 1) if len(found.hashes) >= size else np.zeros(0, np.int64)
    rows = found.rows
    whole = rows[starts] == rows[starts + size - 1] if len(starts) else np.zeros(0, bool)
    hashes = windows(found.hashes, size)[whole]
    own = rows[starts][whole]
    if len(short):
        whole_texts = [mix(np.array([found.hashes[a:b].sum(dtype=np.uint64) + np.uint64(b - a)]))[0] for a, b in zip(found.first[short], found.first[short + 1], strict=True)]
        hashes, own = np.append(hashes, np.array(whole_texts, np.uint64)), np.append(own, short)
    # Text number and hash share one sortable key; 40 bits tell a text's own shingles apart.
    assert n_texts < 1 << 24
    keys, counts = np.unique((own.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)), return_counts=True)
    return (keys >> np.uint64(40)).astype(np.int64), keys & np.uint64((1 << 40) - 1), counts


def signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """ProbMinHash signatures, one row of ``size`` shingle hashes per text; 0 where a text has none."""
    first = np.full(n_texts * size, np.inf)
    chosen = np.zeros(n_texts * size, np.uint64)
    active, time, turn = np.arange(len(rows)), np.zeros(len(rows)), 0
    while len(active):
        turn += 1
        draw = mix(hashes[active] + np.uint64(turn * 0xA0761D6478BD642F % 2**64))
        # 53 bits for the waiting time, the others for the component.
        time[active] -= np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53) / weights[active]
        cell = rows[active] * size + (draw % np.uint64(size)).astype(np.int64)
        now = time[active]
        np.minimum.at(first, cell, now)
        won = now == first[cell]
        chosen[cell[won]] = hashes[active[won]]
        texts, index = np.unique(rows[active], return_inverse=True)
        latest = first.reshape(n_texts, size)[texts].max(axis=1)
        active = active[now < latest[index]]
    return chosen.reshape(n_texts, size)


def band_hashes(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """A hash of each band of the texts' signatures, one row per text."""
    signed = signatures(rows, hashes, weights, n_texts, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
    bands = np.zeros(signed.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_ROWS):
        bands = mix(bands * np.uint64(31) + signed[:, :, i])
    return bands.astype(np.int64)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", _SLICE_BYTES):
            rows, hashes, counts = shingles(words(*text_bytes(part.column("text"))))
            # Links compare sets, where a shingle counts once. Both signatures are equal unless one repeats.
            repeats = np.bincount(rows, counts > 1, part.num_rows) > 0
            own = repeats[rows]
            bands = np.hstack([band_hashes(rows, hashes, counts, part.num_rows), band_hashes(rows[own], hashes[own], np.ones(own.sum()), part.num_rows)])
            used = np.repeat(np.column_stack([np.ones(part.num_rows, bool), repeats]), BANDS, axis=1)
            ends = np.append(0, np.cumsum(used.sum(axis=1))).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, bands[used])
            has_words = np.bincount(rows, minlength=part.num_rows) > 0
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("content"), lists, pa.array(has_words)], names=["id", "content", "bands", "has_words"])


def mark(ids: Column | str) -> Column:
    """The place of an id's mark."""
    return F.pmod(F.xxhash64(ids), F.lit(MARKS))


def marks_of(nodes: DataFrame) -> np.ndarray:
    """All marks as packed bits, set where a ``node`` has its own."""
    found = nodes.select(mark("node").alias("at")).groupBy(F.floor(F.col("at") / _BLOCK).alias("block")).agg(F.bitmap_construct_agg(F.col("at") % _BLOCK).alias("bits")).toArrow()
    marks = np.zeros((MARKS // _BLOCK, _BLOCK // 8), np.uint8)
    for block, bits in zip(found.column("block").to_pylist(), found.column("bits").to_pylist(), strict=True):
        marks[block] = np.frombuffer(bits, np.uint8)
    return marks.ravel()


def shingle_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of the texts whose ``id`` is among the nodes.

    Texts are picked by their marks where they are read, so only sets of shingles
    are shuffled. A few other texts share a mark and pass too; joins leave them out.
    """
    sent = texts.sparkSession.sparkContext.broadcast(marks_of(nodes))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("at").to_numpy()
            chosen = batch.filter(pa.array((sent.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))
            for part in slices(chosen, "text"):
                rows, hashes, _ = shingles(words(*text_bytes(part.column("text"))))
                ends = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(ends, hashes.astype(np.int64))], names=["node", "shingles"])

    rows = texts.where("id is not null").select("id", "text", mark("id").alias("at"))
    return rows.mapInArrow(shingled, "node long, shingles array<long>").groupBy("node").agg(F.max("shingles").alias("shingles"))


def connected(links: DataFrame) -> DataFrame:
    """Connected components of links ``a, b``: each ``node`` with the least node of its component.

    Alternates between linking a node's larger and its smaller neighbours to the
    least one, which ends after about as many steps as the logarithm of the
    longest path, once no node is linked both to a smaller and to a larger one.
    Every step writes rows of two ids.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    while not edges.join(edges.select(F.col("v").alias("u")), "u", "left_semi").isEmpty() or edges.count() > edges.select("u").distinct().count():
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        edges = materialize(small.where("u <> v").distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("class")).unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("class")).distinct())


def open_pairs(sets: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a, b`` of different classes among which is every one that reaches ``similarity``.

    ``sets`` has ``node, shingles`` and ``classes`` has ``node, class``. Sets of
    ``m`` and ``n`` shingles are similar if they share ``o = s / (1 + s) * (m + n)``.
    In any order that all sets keep, they then have a common shingle with ``o - 1``
    or more after it in both. Rare shingles come first, so texts that have no more
    than a template in common are paired only if it makes them all but similar.

    The needed overlap depends on both sizes, so sizes are part of the join key,
    in steps of two percent, and exact ones are compared in the join.
    """
    step = math.log(1.02)

    def step_of(size: Column) -> Column:
        return F.floor(F.ln(size) / step + 1e-9).cast("int")

    def overlap(a: Column, b: Column) -> Column:
        # The margin keeps rounding from asking for too much.
        return F.ceil(similarity / (1 + similarity) * (a + b) - 1e-6)

    own = sets.join(classes, "node").select("node", "class", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    # Shingles of one class alone link nothing; they take the first places.
    counts = own.groupBy("shingle").agg(F.count("*").alias("n"), (F.min("class") < F.max("class")).alias("mixed")).where("mixed").select("shingle", "n")
    ordered = own.join(counts, "shingle").groupBy("node", "class", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("ordered"))
    # left: the shingles from this one on.
    placed = materialize(ordered.select("node", "class", "size", F.posexplode("ordered").alias("i", "of"), F.size("ordered").alias("shared")).select(
        "node", "class", "size", F.col("of.shingle").alias("shingle"), (F.col("shared") - F.col("i")).alias("left")
    ).where(F.col("left") >= overlap(F.col("size"), similarity * F.col("size"))))

    def side(name: str, first: Column, last: Column) -> DataFrame:
        """Rows for each step that the other set's size can be in, as long as enough shingles are left."""
        least = F.exp(F.col("other") * step) * (1 - 1e-6)
        rows = placed.select("*", step_of(F.col("size")).alias("own"), F.explode(F.sequence(step_of(first), step_of(last))).alias("other")).where(
            F.col("left") >= overlap(F.col("size"), F.when(F.col("other") == F.col("own"), F.least(least, "size")).otherwise(least))
        )
        large, small = ("own", "other") if name == "a" else ("other", "own")
        return rows.select(
            "shingle", F.col(large).alias("large"), F.col(small).alias("small"), *(F.col(c).alias(f"{c}_{name}") for c in ("node", "class", "size", "left"))
        )

    size, key = F.col("size"), ["shingle", "large", "small"]
    large, small = side("a", F.greatest(F.lit(1), similarity * size), size), side("b", size, size / similarity)
    enough = F.least("left_a", "left_b") >= overlap(F.col("size_a"), F.col("size_b"))

    def of_class(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*key, f"class_{name}").agg(F.min(f"size_{name}").alias(f"size_{name}"), F.max(f"left_{name}").alias(f"left_{name}"))

    # Classes are paired before their members, so members of one class never meet.
    met = of_class(large, "a").join(of_class(small, "b"), key).where((F.col("class_a") != F.col("class_b")) & enough).select(*key, "class_a", "class_b")
    return large.join(met, [*key, "class_a"]).join(small, [*key, "class_b"]).where(
        (F.struct("size_b", "node_b") < F.struct("size_a", "node_a")) & enough
    ).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def find_classes(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and ``class_id``, the least id of its near-duplicates.

    Two texts are linked when the Jaccard similarity of their five-word shingle
    sets reaches ``similarity``; a document like no other is its own class.
    Equal texts are one class, empty ones too; a null text counts as empty. Rows
    that share an id share a class and are returned each; rows with a null id
    have a null class. An empty table gives no rows. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = materialize(texts.select("id", "text", F.unhex(F.md5("text")).alias("content")).mapInArrow(
        _banded, "id long, content binary, bands array<long>, has_words boolean"
    ))
    nodes = materialize(signed.where("id is not null").groupBy("content").agg(F.min("id").alias("node"), F.min("bands").alias("bands"), F.max("has_words").alias("has_words")))
    members = nodes.where("has_words").select("node", F.explode(F.array_distinct("bands")).alias("band"))
    # A band with one node has no pair.
    shared = materialize(members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"), "band"))
    sets = materialize(shingle_sets(texts, shared.select("node")))

    def similar(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar. Only the sets of candidates are shuffled while those are few."""
        ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
        of = sets.join(ends, "node").groupBy("a", "b").agg(F.collect_list("shingles").alias("of"))
        both = F.size(F.array_intersect(F.col("of")[0], F.col("of")[1]))
        return materialize(of.where(both >= similarity * (F.size(F.col("of")[0]) + F.size(F.col("of")[1]) - both)).select("a", "b"))

    def open_bands(classes: DataFrame) -> DataFrame:
        """Members of bands that hold several classes, with their class."""
        placed = shared.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
        mixed = placed.groupBy("band").agg((F.min("class") < F.max("class")).alias("mixed")).where("mixed").select("band")
        return placed.join(mixed, "band")

    # At first each node meets one leader only: the least node that leads one of its bands.
    leaders = shared.groupBy("band").agg(F.min("node").alias("lead"))
    pairs = shared.join(leaders, "band").groupBy(F.col("node").alias("a")).agg(F.min("lead").alias("b")).where("a <> b")
    links, turn = None, 0
    while True:
        tried = materialize(pairs)
        found = similar(tried)
        links = found if links is None else links.unionByName(found)
        classes, turn = connected(links), turn + 1
        if found.count() * 10 < tried.count() or tried.isEmpty():
            break  # more leaders would add little; the exact join below settles the rest
        placed = materialize(open_bands(classes))
        drawn = F.struct(F.xxhash64(F.lit(turn), "node", "band"), F.col("node").alias("node"), F.col("class").alias("class"))
        leaders = placed.groupBy("band").agg(F.min(drawn).alias("lead"))
        pairs = placed.join(leaders, "band").where(F.col("class") != F.col("lead.class")).select(
            F.greatest("node", "lead.node").alias("a"), F.least("node", "lead.node").alias("b")
        ).distinct()
    unsettled = materialize(open_bands(classes).select("node", "class").distinct())
    if not unsettled.isEmpty():
        found = similar(materialize(open_pairs(sets, unsettled, similarity)))
        if not found.isEmpty():
            classes = connected(links.unionByName(found))
    return signed.select("id", "content").join(nodes.select("content", "node"), "content", "left").join(classes, "node", "left").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNotNull(), F.coalesce("class", "node")).alias("class_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, without the near-duplicates of one with a lesser id.

    Of rows with equal id and text one stays; rows with a null id all stay,
    but for such repeats.
    """
    spare = find_classes(docs).where("class_id <> doc_id").select(F.col("doc_id").alias("spare_id")).distinct()
    kept = docs.join(spare, docs["doc_id"] == spare["spare_id"], "left_anti")
    return kept.dropDuplicates(["doc_id", "text"])


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the class of its near-duplicates."""
    return find_classes(read_documents(spark, tables_dir))
