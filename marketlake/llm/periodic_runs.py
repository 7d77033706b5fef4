"""Stretches of a text that repeat one passage over and over, and their removal.

A run is a stretch of words with a period ``q``: words ``q`` apart are equal, and
no neighbouring word extends it. Runs of four periods or more come from crawler
loops, broken exports and models that got stuck; one copy says all they say.

Every run has a Lyndon root, the longest Lyndon word that begins at one of its
positions in the order of the words or in the reversed order. For each position
both candidates are read off the order of the suffixes and extended in both
directions by longest common extensions (LCE). Those come from the suffix trees,
built by Ukkonen's algorithm, of the words and of their reversal: two suffixes
agree as far as their lowest common ancestor lies deep, and an Euler tour turns
that into a minimum over a range, answered in constant time for whole arrays.

Trees are built only where a run is possible at all: past its first period each
word of a run has occurred at most one period before. This is exact, and plain
prose hardly ever meets it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import mix, positions, slices, text_bytes, words

RUN = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _suffix_tree(symbols: list[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
    """Ukkonen's suffix tree of symbols that end in a unique one.

    Node 0 is the root. Returns where each node's edge begins and ends in the
    symbols, and its children by first symbol (None for a leaf).
    """
    n = len(symbols)
    begins, ends, links = [0], [0], [0]
    children: list[dict[int, int] | None] = [{}]
    node = edge = length = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            below = children[node].get(symbols[edge])
            if below is None:
                children[node][symbols[edge]] = len(begins)
                begins.append(i)
                ends.append(n)
                links.append(0)
                children.append(None)
                links[unlinked] = node
                unlinked = 0
            else:
                size = ends[below] - begins[below]
                if length >= size:
                    edge += size
                    length -= size
                    node = below
                    continue
                middle = begins[below] + length
                if symbols[middle] == symbol:
                    links[unlinked] = node
                    length += 1
                    break
                split = len(begins)
                children[node][symbols[edge]] = split
                begins += [begins[below], i]
                ends += [middle, n]
                links += [0, 0]
                children += [{symbols[middle]: below, symbol: split + 1}, None]
                begins[below] = middle
                links[unlinked] = split
                unlinked = split
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
        links[0] = 0
    return begins, ends, children


class Extensions:
    """How far any two suffixes of some symbols agree, in constant time.

    ``rank`` is each suffix's place in the order of the symbols. Queries are
    between leaves only, so of the Euler tour just the lowest depth between one
    leaf and the next is kept.
    """

    def __init__(self, symbols: list[int]):
        begins, ends, children = _suffix_tree(symbols)
        n = len(symbols)
        order, lowest = [], []
        low, todo = 0, [(0, 0)]
        while todo:
            node, above = todo.pop()
            if above < low:
                low = above
            below = children[node]
            depth = above + ends[node] - begins[node]
            if below is None:
                order.append(n - depth)
                lowest.append(low)
                low = n
            else:
                todo += [(below[s], depth) for s in sorted(below, reverse=True)]
        self.rank = np.empty(n, np.int64)
        self.rank[order] = np.arange(n)
        self.levels = [np.array(lowest, np.int32)]
        while 2 << (len(self.levels) - 1) <= n:
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of suffixes ``a[i]`` and ``b[i]``, which must differ."""
        a, b = self.rank[a], self.rank[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((last - first).astype(np.float64))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.levels[k][first[own]], self.levels[k][last[own] - (1 << k)])
        return out


def _next_beyond(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix the next one that is smaller, and the next that is larger."""
    ranks, n = rank.tolist(), len(rank)
    smaller, larger = [n] * n, [n] * n
    falling: list[int] = []
    rising: list[int] = []
    for i, r in enumerate(ranks):
        while falling and ranks[falling[-1]] > r:
            smaller[falling.pop()] = i
        while rising and ranks[rising[-1]] < r:
            larger[rising.pop()] = i
        falling.append(i)
        rising.append(i)
    return np.array(smaller), np.array(larger)


def runs_of(symbols: np.ndarray, periods: int = 4, least: int = 6) -> np.ndarray:
    """Runs of some symbols as sorted rows (start, length, period).

    ``least`` is the fewest words of a run and ``periods`` how many periods, two
    or more, it must span.
    """
    n = len(symbols)
    if n < 2:
        return np.zeros((0, 3), np.int64)
    # Symbols count from 1 and 0 marks the end, which makes it the smallest.
    numbers = np.unique(symbols, return_inverse=True)[1] + 1
    ahead, back = Extensions([*numbers.tolist(), 0]), Extensions([*numbers[::-1].tolist(), 0])
    starts = np.tile(np.arange(n), 2)
    ends = np.concatenate([x[:n] for x in _next_beyond(ahead.rank)])
    starts, ends = starts[ends <= n], ends[ends <= n]
    period = ends - starts
    first = starts - back(n - starts, n - ends)
    length = ends + ahead(starts, ends) - first
    found = np.stack([first, length, period], axis=1)
    return np.unique(found[length >= np.maximum(least, periods * period)], axis=0)


def _possible(hashes: np.ndarray, rows: np.ndarray, periods: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of words, each within one text, outside which no run can lie.

    Past its first period ``q`` every word of a run has an equal one at most
    ``q`` words before. Periods are taken together from one power of two to the
    next, and so are the stretches that meet this for long enough.
    """
    n = len(hashes)
    keys = mix(hashes ^ mix(rows.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    since = np.full(n, n + 1)
    again = keys[order[1:]] == keys[order[:-1]]
    since[order[1:][again]] = np.diff(order)[again]
    change = np.zeros(n + 1, np.int64)
    longest = int(np.bincount(rows).max()) if n else 0
    q = 1
    while periods * q <= longest:
        near = np.flatnonzero(np.diff(np.concatenate([[False], since < 2 * q, [False]])))
        begins, ends = near[::2], near[1::2]
        enough = ends - begins >= max((periods - 1) * q, least - 2 * q + 1)
        np.add.at(change, np.maximum(begins[enough] - 2 * q + 1, 0), 1)
        np.add.at(change, ends[enough], -1)
        q *= 2
    inside = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    edges = np.flatnonzero(np.diff(inside))
    begins, ends = edges[::2], edges[1::2]
    # A stretch that reaches over the start of a text is cut there.
    cuts = 1 + np.flatnonzero(np.diff(rows))
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    return np.sort(np.concatenate([begins, cuts])), np.sort(np.concatenate([ends, cuts]))


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    """Texts made of some words of ``data``, one space between; ``first`` is the first word of each."""
    sizes = ends - starts + 1
    at = np.append(0, np.cumsum(sizes))
    out = np.append(data, np.uint8(32))[np.minimum(positions(starts, sizes), len(data))]
    out[at[1:] - 1] = 32
    kept = np.ones(len(out), bool)
    filled = np.diff(first) > 0
    kept[at[first[1:][filled]] - 1] = False  # no space after a text's last word
    bounds = at[first] - np.append(0, np.cumsum(filled))
    return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(out[kept])))


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", periods: int = 4, least: int = 6) -> DataFrame:
    """Runs of every whole text, and the text with one period left of each.

    Words are what white space (ASCII) separates. Returns one row per input row:
    the id, ``n_words``, ``runs`` (start word, length and period, sorted) and
    ``collapsed``, the kept words joined by one space. A word goes if any run
    holds it past its first period.

    A null or empty text has no words, no runs and an empty ``collapsed``. Ids
    are only carried along, so they may repeat or be null. Other columns are
    ignored. An empty table gives no rows. A text is worked on whole by one task
    and needs memory in proportion to the parts of it that may repeat.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            data, bounds = text_bytes(part.column("text"))
            found = words(data, bounds)
            rows = found.rows
            dropped = np.zeros(len(rows) + 1, np.int64)
            runs, owners = [np.zeros((0, 3), np.int64)], [np.zeros(0, np.int64)]
            for a, b in zip(*_possible(found.hashes, rows, periods, least), strict=True):
                own = runs_of(found.hashes[a:b], periods, least)
                np.add.at(dropped, a + own[:, 0] + own[:, 2], 1)
                np.add.at(dropped, a + own[:, 0] + own[:, 1], -1)
                own[:, 0] += a - found.first[rows[a]]
                runs.append(own)
                owners.append(np.full(len(own), rows[a]))
            run = np.concatenate(runs)
            per_text = np.searchsorted(np.concatenate(owners), np.arange(part.num_rows + 1))
            stay = np.cumsum(dropped[:-1]) == 0
            kept_first = np.append(0, np.cumsum(stay))[found.first]
            structs = pa.StructArray.from_arrays([pa.array(run[:, i]) for i in range(3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"), pa.array(found.counts), pa.ListArray.from_arrays(pa.array(per_text, pa.int32()), structs),
                    _joined(data, found.starts[stay], found.ends[stay], kept_first).cast(pa.string()),
                ],
                names=[id_col, "n_words", "runs", "collapsed"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(search, f"`{id_col}` {kind}, n_words long, runs {RUN}, collapsed string")


def run_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row of plain values per text of ``find_runs``, to compare whole corpora.

    ``start``, ``length``, ``period`` and ``exponent_milli`` describe the longest
    run (the first of equal ones, then the one of the smallest period) and are
    null without one. The SHA-256 columns cover all runs, written as
    ``start,length,period`` lines, and the collapsed text.
    """
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    ended = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = F.col("best")
    return found.withColumn("best", F.array_min(ranked)).select(
        id_col, F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(ended, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
