"""Removal of byte strings that occur more than once in a corpus.

A byte is removed when a string of ``length`` bytes covers it that also starts
anywhere else, in the same document or another. The work is dealt out so that
all places of such a string meet in one task without moving the whole corpus:

1. Every window of ``length`` bytes names an anchor, its short gram of least
   hash. Equal windows name equal anchors, so anchors seen once need no further
   look. Neighbouring windows with one anchor form a segment of text.
2. Segments of repeated anchors meet by anchor. Equal segments are counted, not
   kept, so a passage copied a million times is one row. An anchor amid thousands
   of different segments is crowded: its windows go by a digest of their own
   bytes, so equal ones still meet while the others spread over all tasks.
3. A task builds the Burrows-Wheeler transform of its segments and extends
   intervals of suffixes backwards, breadth first. A boundary between two
   suffixes is met first at the length of their common prefix, so the search
   yields common prefixes by increasing value and stops at ``length``: the
   boundaries it never met lie between suffixes that share that many bytes.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.batches import mix, positions, read_documents, slices, text_bytes

LENGTH = 200
# Bytes of an anchor. Longer ones are rarer by chance but lie closer together.
ANCHOR = 64
# Segments are searched in blocks of about this many bytes.
BLOCK_BYTES = 2 << 20
# An anchor is crowded when this many of 64 slots are taken by one in 64 of its
# different segments, which takes about 2,800 of them.
CROWDED_SLOTS = 32
_DIGEST_BYTES = 16
# A byte that UTF-8 never has, between segments.
_END = 255
_CODE = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP, _BACK = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)
_PLACE_BITS = 28
_tables = np.ones((2, 1), np.uint64)


def _step_tables(n: int) -> np.ndarray:
    global _tables
    if _tables.shape[1] < n:
        steps = np.full((2, n), 1, np.uint64)
        steps[:, 1:] = np.array([[_STEP], [_BACK]], np.uint64)
        _tables = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _tables


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every position on, from running sums."""
    forward, back = _step_tables(len(data))
    sums = np.append(np.uint64(0), np.cumsum(_CODE[data] * forward[: len(data)], dtype=np.uint64))
    n = len(data) - size + 1
    return mix((sums[size:] - sums[:n]) * back[:n])


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values, from running minima in both directions."""
    n = len(values) - size + 1
    padded = np.append(values, np.full(-len(values) % size, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, size)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1 : size - 1 + n])


def segments(data: np.ndarray, bounds: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into segments: text number, start, end and anchor hash of each.

    A segment holds the windows of ``length`` bytes that name one anchor, so two
    neighbours overlap by ``length - 1`` bytes. Shorter texts have none.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64)
    grams = gram_hashes(data, anchor)
    # The first of equal grams wins, wherever the window lies: the place breaks ties.
    places = np.arange(len(grams), dtype=np.uint64)
    high = np.uint64(_PLACE_BITS)
    least = sliding_least((grams >> high << high) | places, length - anchor + 1)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    valid = rows[: len(least)] == rows[length - 1 : length - 1 + len(least)]
    change = np.ones(len(least) + 1, bool)
    change[1:-1] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1]) | (rows[1 : len(least)] != rows[: len(least) - 1])
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:] + length - 1
    keep = valid[starts]
    starts, ends = starts[keep], ends[keep]
    return rows[starts], starts, ends, grams[(least[starts] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)]


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data``, taken as a ring, ordered by the ``depth`` bytes from there on."""
    n, known = len(data), 7
    key = np.zeros(n, np.int64)
    for i in range(known):
        key = (key << 8) | np.roll(data, -i)
    while True:
        order = np.argsort(key)
        if known >= depth:
            return order
        ranks = np.empty(n, np.int64)
        ranks[order] = np.cumsum(np.append(0, np.diff(key[order]) != 0))
        key = ranks * n + np.roll(ranks, -known)
        known *= 2


def shared_prefixes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and for each whether it shares ``length`` bytes with the one before.

    Expands intervals of the Burrows-Wheeler transform: from the interval of all
    suffixes that start with a string, one step gives those of every longer
    string with one more byte in front. An interval whose end was met before,
    that is at a shorter common prefix, is not followed further.
    """
    n = len(data)
    order = sort_suffixes(data, length)
    before = data[order - 1]
    last_to_first = np.empty(n, np.int64)
    by_byte = np.argsort(before, kind="stable")
    last_to_first[by_byte] = np.arange(n)
    first_bytes = before[by_byte]
    met = np.zeros(n + 1, bool)
    met[n] = True
    owner = np.empty(n, np.int64)
    lows, highs = np.array([0]), np.array([n])
    for _ in range(length):
        # Rows of one byte keep their order, so each new interval is a run in the sorted list.
        sizes = highs - lows
        to = last_to_first[positions(lows, sizes)]
        owner[to] = np.repeat(np.arange(len(lows)), sizes)
        to = np.sort(to)
        parts = np.ones(len(to) + 1, bool)
        parts[1:-1] = (np.diff(to) != 1) | (owner[to[1:]] != owner[to[:-1]]) | (first_bytes[to[1:]] != first_bytes[to[:-1]])
        edges = np.flatnonzero(parts)
        new_lows, new_highs = to[edges[:-1]], to[edges[1:] - 1] + 1
        fresh = ~met[new_highs]
        met[new_highs] = True
        lows, highs = new_lows[fresh], new_highs[fresh]
        if not len(lows):
            break
    shares = ~met[:n]
    shares[0] = False
    return order, shares


def repeated_windows(pieces: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece the starts of the windows that occur twice or more in all of them."""
    lengths = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(p + bytes([_END]) for p in pieces), np.uint8)
    starts = np.cumsum(lengths + 1) - lengths - 1
    piece = np.repeat(np.arange(len(pieces)), lengths + 1)
    order, shares = shared_prefixes(data, length)
    group = np.cumsum(~shares) - 1
    often = np.bincount(group, weights=copies[piece[order]]) > 1
    repeated = np.zeros(len(data), bool)
    repeated[order] = often[group]
    whole = np.arange(len(data)) + length <= (starts + lengths)[piece]
    found = np.flatnonzero(repeated & whole)
    return np.split(found - starts[piece[found]], np.searchsorted(found, starts[1:]))


def _runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Windows, by their sorted starts, as the runs of bytes that they cover."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, cuts + 1)].tolist(), (starts[np.append(cuts, len(starts) - 1)] + length).tolist(), strict=True))


def find_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text", crowded_slots: int = CROWDED_SLOTS) -> DataFrame:
    """Rows of ``docs`` as ``text, rest, spans``: the byte ranges to remove from each text.

    ``rest`` is a struct of the other columns.
    ``spans`` lists ``start`` and ``end`` of maximal runs in ascending order. A
    null text is empty; texts under ``length`` bytes have no spans. Rows
    repeated in full count as separate places. Rows may share ids, though an id
    on very many rows would slow one task. An empty table gives no rows.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    # Both joins below take these very columns, so Spark shuffles the texts once and reads them twice.
    texts = docs.select(key.alias("id"), F.col(text_col).alias("text"), F.struct(*(docs[c] for c in docs.columns if c != text_col)).alias("rest"))
    version = F.xxhash64("text").alias("version")

    def name_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                rows, starts, ends, anchors = segments(data, bounds, length)
                # The first and the last window cover a segment.
                whole = gram_hashes(data, length) if len(rows) else anchors
                content = mix(whole[starts] * np.uint64(31) + whole[ends - length])
                slot = np.where(content % np.uint64(64) == 0, np.uint64(1) << (content >> np.uint64(58)), np.uint64(0))
                yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(rows)), pa.array(anchors.astype(np.int64)), pa.array(slot.astype(np.int64))], names=["id", "anchor", "slot"])

    named = texts.select("id", "text").mapInArrow(name_anchors, "id long, anchor long, slot long")
    often = named.groupBy("anchor").agg(F.count("*").alias("n"), F.bit_or("slot").alias("slots")).where("n > 1").select(
        "anchor", (F.bit_count("slots") >= crowded_slots).alias("crowded")
    )
    wanted = named.select("id", "anchor").join(often, "anchor").groupBy("id").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, bounds = text_bytes(part.column("text"))
                rows, starts, ends, anchors = segments(data, bounds, length)
                anchors = anchors.astype(np.int64)
                lists = part.column("anchors")
                keep = np.isin(anchors, lists.flatten().to_numpy())
                rows, starts, ends, anchors = rows[keep], starts[keep], ends[keep], anchors[keep]
                whole = data.tobytes()
                crowded = np.isin(anchors, part.column("crowded").flatten().to_numpy())
                n_windows = (ends - starts - length + 1)[crowded]
                single = positions(starts[crowded], n_windows)
                pieces = [whole[a:b] for a, b in zip(starts[~crowded].tolist(), ends[~crowded].tolist(), strict=True)]
                pieces += [hashlib.blake2b(whole[a : a + length], digest_size=_DIGEST_BYTES).digest() for a in single.tolist()]
                rows, anchors = (np.append(x[~crowded], np.repeat(x[crowded], n_windows)) for x in (rows, anchors))
                starts = np.append(starts[~crowded], single)
                own = [part.column(c).take(pa.array(rows)) for c in ("id", "version")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(starts - bounds[rows]), pa.array(anchors), pa.array(pieces, pa.binary())], names=["id", "version", "start", "anchor", "piece"])

    pieces = texts.join(wanted, "id").select("id", version, "text", "rest", "anchors", "crowded").mapInArrow(cut, "id long, version long, start long, anchor long, piece binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search blocks of whole anchors; rows come ordered by anchor."""
        waiting: list[tuple[int, bytes, int]] = []
        alone: list[tuple[int, bytes, int]] = []
        size = 0

        def result() -> pa.RecordBatch:
            found = repeated_windows([p for _, p, _ in waiting], np.array([n for _, _, n in waiting]), length) if waiting else []
            hits = [(row, _runs(starts, length)) for row, starts in zip(waiting, found, strict=True) if len(starts)]
            # The only text at its anchor, seen more than once, repeats from end to end.
            hits += [(row, [(0, max(length, len(row[1])))]) for row in alone]
            runs = [[{"from": a, "to": b} for a, b in own] for _, own in hits]
            return pa.RecordBatch.from_arrays(
                [pa.array([row[0] for row, _ in hits], pa.int64()), pa.array([row[1] for row, _ in hits], pa.binary()), pa.array(runs, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))],
                names=["anchor", "piece", "runs"],
            )

        rows = ((*row,) for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("anchor", "piece", "n")), strict=True))
        for _, group in itertools.groupby(rows, key=lambda row: (row[0], row[1] if len(row[1]) == _DIGEST_BYTES else None)):
            own = list(group)
            (alone if len(own) == 1 and own[0][2] > 1 else waiting).extend(own)
            size += sum(len(piece) for _, piece, _ in own)
            if size > BLOCK_BYTES:
                yield result()
                waiting, alone, size = [], [], 0
        yield result()

    counted = pieces.groupBy("anchor", "piece").agg(F.count("*").alias("n"))
    digest = F.when(F.length("piece") == _DIGEST_BYTES, F.col("piece"))
    dealt = counted.where(digest.isNull() | (F.col("n") > 1)).repartition("anchor", digest).sortWithinPartitions("anchor", digest)
    found = dealt.mapInArrow(search, "anchor long, piece binary, runs array<struct<from: long, to: long>>").select(
        "anchor", F.xxhash64("piece").alias("content"), "runs"
    )
    placed = pieces.select("id", "version", "start", "anchor", F.xxhash64("piece").alias("content")).join(found, ["anchor", "content"]).select(
        "id", F.struct("version", "start", "runs").alias("place")
    )
    spans = placed.groupBy("id").agg(F.collect_set("place").alias("places"))
    ranges = F.flatten(F.transform(F.filter(F.coalesce("places", F.array()), lambda p: p["version"] == F.xxhash64("text")), lambda p: F.transform(
        p["runs"], lambda r: F.struct((p["start"] + r["from"]).alias("start"), (p["start"] + r["to"]).alias("end"))
    )))
    return texts.join(spans, "id", "left").select("text", "rest", F.array_sort(ranges).alias("spans"))


def merge(spans: list[dict]) -> list[tuple[int, int]]:
    """Sorted ranges that touch or overlap as one."""
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], span["end"]))
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _kept(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in spans for x in span), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents, all columns kept, without the repeated byte strings in ``text``.

    ``n_chars`` follows the new text. A character cut in two by a removal goes
    with it. Null texts stay null.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and _kept(t.encode(), merge(s)).decode(errors="ignore") for t, s in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column("rest")], names=["text", "rest"])

    found = find_repeats(docs, length)
    rows = found.mapInArrow(cut, f"text string, rest {found.schema['rest'].dataType.simpleString()}")
    new = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text"), F.col("rest")["n_chars"])}
    return rows.select(*((new[c] if c in new else F.col("rest")[c]).cast(t).alias(c) for c, t in docs.dtypes))


def deduplicate_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats, and a digest of what is left."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            spans = [merge(s) for s in batch.column("spans").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": [len(t) for t in texts], "n_removed": [sum(b - a for a, b in s) for s in spans],
                "n_spans": [len(s) for s in spans], "kept_sha256": [hashlib.sha256(_kept(t, s)).hexdigest() for t, s in zip(texts, spans, strict=True)],
            })

    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return find_repeats(docs).select("rest.doc_id", "text", "spans").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
