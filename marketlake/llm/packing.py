"""Packing documents into training sequences of several permitted lengths.

Best-fit decreasing with variable capacity: pieces are placed longest first,
each into the open sequence that it leaves fullest. Where none has room, a new
sequence opens at the permitted length with the least cost per token that the
remaining pieces can be expected to fill. At the end each sequence shrinks to
the least permitted length that holds its contents.

Documents are dealt into blocks of bounded size by a hash, and each block is
packed by one task. Only the last few sequences of a block stay part empty, so
the loss against one global packing shrinks with the block size, not with the
size of the corpus.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.batches import materialize, read_documents, slices
from marketlake.llm.tokens import ENCODED_BYTES, encoder, read_vocabulary, vocabulary_path

CAPACITIES = (1024, 2048, 4096, 8192)
BLOCK_PIECES = 20_000
_RESULT = "block long, bin long, capacity long, used long, place long, offset long, id long, piece_start long, piece_length long"


def pack(lengths: np.ndarray, capacities: Sequence[int], costs: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece, for pieces sorted longest first, and each bin's capacity.

    ``costs[i]`` is what a sequence of ``capacities[i]`` costs to train on.
    """
    most = capacities[-1]
    # volume[n]: tokens in pieces of at most n tokens, what may still fill a gap of n.
    volume = np.cumsum(np.bincount(lengths, minlength=most + 1) * np.arange(most + 1))
    by_room: list[list[int]] = [[] for _ in range(most + 1)]
    rooms: list[int] = []
    placed, used, free = np.zeros(len(lengths), np.int64), [], 0
    for i, n in enumerate(lengths.tolist()):
        at = bisect.bisect_left(rooms, n)
        if at < len(rooms):
            room = rooms[at]
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
            free -= n
        else:
            bin_ = len(used)
            used.append(0)

            def cost(k: int) -> float:
                gap = capacities[k] - n
                return costs[k] / (n + min(gap, max(0, int(volume[min(gap, n)]) - free)))

            room = capacities[min((k for k, c in enumerate(capacities) if c >= n), key=cost)]
            free += room - n
        used[bin_] += n
        placed[i] = bin_
        left = room - n
        if left:
            if not by_room[left]:
                bisect.insort(rooms, left)
            by_room[left].append(bin_)
    return placed, np.array(capacities)[np.searchsorted(capacities, used)]


def pack_sequences(
    lengths: DataFrame, capacities: Sequence[int] = CAPACITIES, costs: Sequence[float] | None = None,
    id_col: str = "doc_id", length_col: str = "n_tokens", block_pieces: int = BLOCK_PIECES,
) -> DataFrame:
    """Pack documents, given by id and token count, into sequences.

    Returns one row per piece: ``sequence_id``, its ``capacity`` and ``used``
    tokens, the piece's ``place`` and ``offset`` in it, the document id, and
    ``piece_start`` and ``piece_length`` in the document. Documents longer than
    the largest capacity are cut there; every token is in exactly one piece.

    ``costs`` default to the capacities, the tokens computed. A null or zero
    length gives no piece. Repeated rows are packed once each. An empty table
    gives no rows. Other columns are ignored.
    """
    capacities = sorted(capacities)
    costs = list(costs or capacities)
    most = capacities[-1]
    sized = materialize(lengths.select(F.col(id_col).cast("long").alias("id"), F.col(length_col).cast("long").alias("length")).where("length > 0"))
    pieces = sized.select("id", "length", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(most))).alias("piece_start")).select(
        "id", "piece_start", F.least(F.lit(most), F.col("length") - F.col("piece_start")).alias("piece_length")
    )
    total = sized.agg(F.sum(F.ceil(F.col("length") / most))).first()[0] or 0
    blocks = max(1, -(-int(total) // block_pieces))

    def pack_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["piece_length", "id", "piece_start"], ascending=[False, True, True], ignore_index=True)
        bins, sizes = pack(rows["piece_length"].to_numpy(), capacities, costs)
        rows["bin"], rows["capacity"] = bins, sizes[bins]
        in_bin = rows.groupby("bin")["piece_length"]
        rows["used"], rows["place"] = in_bin.transform("sum"), in_bin.cumcount()
        rows["offset"] = in_bin.cumsum() - rows["piece_length"]
        return rows[[c.split()[0] for c in _RESULT.split(", ")]]

    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("id", "piece_start"), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(pack_block, _RESULT).select(
        (F.shiftleft("block", 32) + F.col("bin")).alias("sequence_id"), "capacity", "used", "place", "offset",
        F.col("id").alias(id_col), "piece_start", "piece_length",
    )


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id and token count with one end token; a null text is empty."""
    rules = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder(rules.value) as coder:
            for batch in batches:
                for part in slices(batch, "text", ENCODED_BYTES):
                    yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(coder.counts(part.column("text")) + 1)], names=[id_col, "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(count, f"`{id_col}` long, n_tokens long")


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack whole documents by their token counts."""
    return pack_sequences(count_tokens(docs, vocabulary_path()))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 to 8,192 tokens."""
    return pack_texts(read_documents(spark, tables_dir))
