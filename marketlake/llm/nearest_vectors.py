"""Exact top-k search by inner product, with a ball tree for each shard.

Vectors are dealt into shards of bounded size and queries into blocks. A task
searches one shard for one block: it builds a ball tree over the shard and
descends it by branch and bound. No vector in a ball scores above the product
with its centre plus the query's norm times the radius, so leaves are visited by
falling bounds until none can reach the query's kth score.

That kth score is shared: every query is first searched in one shard alone, and
starts from the score it found there in all others, which then return little.
Results are exact whatever the data; how many leaves the bounds skip depends on
how well the vectors cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.batches import materialize

LEAF = 128
_FOUND = "query_id long, vec_id long, score long"


@dataclass
class BallTree:
    """Vectors in leaf order, and the balls of each level from the root down."""

    ids: np.ndarray
    vectors: np.ndarray
    starts: list[np.ndarray]
    centres: list[np.ndarray]
    radii: list[np.ndarray]


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> BallTree:
    """Halve the vectors along the line to their farthest one, until leaves are small."""
    order = np.argsort(ids, kind="stable")
    starts, centres, radii = [], [], []
    bounds = np.array([0, len(ids)])
    while True:
        middle = [vectors[order[a:b]].mean(axis=0) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        away = [vectors[order[a:b]] - c for a, b, c in zip(bounds[:-1], bounds[1:], middle, strict=True)]
        far = [np.sqrt(np.einsum("ij,ij->i", x, x)) for x in away]
        starts.append(bounds)
        centres.append(np.array(middle))
        radii.append(np.array([x.max() for x in far]))
        if np.diff(bounds).max() <= LEAF:
            break
        cuts = []
        for a, b, x, size in zip(bounds[:-1], bounds[1:], away, far, strict=True):
            half = (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(x @ x[np.argmax(size)], half)]
            cuts += [a, a + half]
        bounds = np.array([*cuts, len(ids)])
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        order[a:b] = order[a:b][np.argsort(ids[order[a:b]], kind="stable")]
    return BallTree(ids[order], vectors[order], starts, centres, radii)


def _best(query: np.ndarray, score: np.ndarray, vec: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k highest scores of each query, ties to the smaller id."""
    order = np.lexsort((vec, -score, query))
    query, score, vec = query[order], score[order], vec[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], score[place < k], vec[place < k]


def search_tree(tree: BallTree, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best k vectors of the tree for each query, as (query index, score, id) arrays.

    ``least`` is the score that a vector must reach to matter to each query.
    A query's own id is passed over.
    """
    least = least.astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", queries, queries))
    found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def bound(q: np.ndarray, level: int, node: np.ndarray) -> np.ndarray:
        top = (queries @ tree.centres[level].T)[q, node] + norms[q] * tree.radii[level][node]
        return top + 1e-9 * (1 + np.abs(top) + norms[q] * tree.radii[level][node])  # room for rounding

    pair, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
    top = bound(pair, 0, node)
    for level in range(1, len(tree.starts)):
        keep = top >= least[pair]
        pair, node = np.repeat(pair[keep], 2), np.repeat(2 * node[keep], 2)
        node[1::2] += 1
        top = bound(pair, level, node)
    visits = 1
    while True:
        keep = top >= least[pair]
        order = np.lexsort((-top[keep], pair[keep]))
        pair, node, top = pair[keep][order], node[keep][order], top[keep][order]
        if not len(pair):
            return found
        now = np.arange(len(pair)) - np.searchsorted(pair, pair) < visits
        parts = [found]
        by_leaf = np.flatnonzero(now)[np.argsort(node[now], kind="stable")]
        leaves, first = np.unique(node[by_leaf], return_index=True)
        for leaf, own in zip(leaves, np.split(pair[by_leaf], first[1:]), strict=True):
            a, b = tree.starts[-1][leaf : leaf + 2]
            score = np.rint(queries[own] @ tree.vectors[a:b].T)
            score[(score < least[own, None]) | (ids[own, None] == tree.ids[a:b])] = -np.inf
            # Ids rise within a leaf, so a stable order gives ties to the smaller one.
            columns = np.argsort(-score, axis=1, kind="stable")[:, :k]
            scores = np.take_along_axis(score, columns, axis=1)
            real = scores > -np.inf
            parts.append((np.repeat(own, real.sum(axis=1)), scores[real].astype(np.int64), tree.ids[a:b][columns[real]]))
        found = _best(*(np.concatenate(x) for x in zip(*parts, strict=True)), k)
        full, counts = np.unique(found[0], return_counts=True)
        last = np.cumsum(counts) - 1
        enough = counts == k
        least[full[enough]] = np.maximum(least[full[enough]], found[1][last[enough]])
        pair, node, top = pair[~now], node[~now], top[~now]
        visits *= 2


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(queries: DataFrame, vectors: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Search each group of vectors for the queries that have the same keys."""

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        none = np.zeros(0, np.int64)
        query, score, vec = none, none, none
        if block.num_rows and shard.num_rows:
            width = max(int(np.max(t.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False))) for t in (block, shard))
            ids = block.column("id").to_numpy()
            tree = build_tree(shard.column("id").to_numpy(), _matrix(shard.column("vector"), width))
            at, score, vec = search_tree(tree, ids, _matrix(block.column("vector"), width), block.column("least").to_numpy(), k)
            query = ids[at]
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    # Both come from one table, so the vectors' columns get identities of their own.
    vectors = vectors.select(*[F.col(c).alias(c) for c in vectors.columns])
    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInArrow(search, _FOUND)


def nearest(
    table: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
    shard_rows: int = 16384, block_rows: int = 4096,
) -> DataFrame:
    """Each query's ``k`` best other vectors by integer inner product.

    Components are multiplied by ``scale`` as doubles and rounded down; sums of
    their products must stay below 2**53. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores rank by id. Fewer than ``k`` other
    vectors are all returned.

    Vectors that are null, empty or hold a null or non-finite component take no
    part, nor do null ids. A shorter vector counts as if it ended in zeros. Equal
    vectors under different ids are all candidates; rows with a query's own id
    are not. Other columns are ignored, and an empty table gives no rows.

    Every vector meets every query once, in groups of about ``shard_rows`` by
    ``block_rows``, which bound a task's memory at any table size.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    shards = -(-table.count() // shard_rows) or 1
    own_shard = F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(shards))
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    vectors = usable.select(F.col(id_col).cast("long").alias("id"), scaled.alias("vector"), own_shard.alias("shard"), is_query.alias("asked"))
    queries = vectors.where("asked").drop("asked")
    vectors = vectors.drop("asked")

    lowest = -(2.0**63)
    at_home = materialize(_search(queries.withColumn("least", F.lit(lowest)), vectors, ["shard"], k))
    known = at_home.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("kth"))
    blocks = -(-queries.count() // block_rows) or 1

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    away = queries.join(known, "id", "left").select(
        "id", "vector", F.coalesce(F.col("kth").cast("double"), F.lit(lowest)).alias("least"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"), F.col("shard").alias("home"), each(shards).alias("shard"),
    ).where("shard <> home")
    found = at_home
    if shards > 1:
        found = at_home.unionByName(_search(away, vectors.select("*", each(blocks).alias("block")), ["shard", "block"], k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    table = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    return nearest(table, F.col("vec_id") % 50 == 0)
