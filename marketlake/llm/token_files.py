"""Token ids of a corpus in flat binary files that can be memory-mapped.

The corpus is one sequence of ids in ascending order of document id, cut into
files by ranges of ids. A file set has the same stem:

- ``<stem>.ids``: little-endian unsigned token ids, nothing else, of the least
  width that holds the vocabulary (2 or 4 bytes, ``id_bytes`` in the manifest);
- ``<stem>.offsets``: little-endian unsigned 64-bit offsets into them, one per
  document and one for the end;
- ``<stem>.docs``: little-endian signed 64-bit document ids (the least value
  stands for a null).

``manifest.parquet`` lists the sets that belong to the corpus with the index of
each one's first token, the prefix sum of the token counts before it. Tasks
write under new names and only finished ones reach the manifest, so files of
lost or repeated attempts are never read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.batches import read_documents, slices
from marketlake.llm.tokens import ENCODED_BYTES, encoder, read_vocabulary, vocabulary_path
from marketlake.session import checkpoint_dir

NO_ID = np.iinfo(np.int64).min
_READ_DOCS = 4096


def write_token_files(docs: DataFrame, vocabulary: str, out_dir: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the files; returns the manifest.

    ``vocabulary`` is the path of a ``tokenizers`` file and ``out_dir`` a URI on
    storage that driver and executors share. Ids must be integers. A null text
    is empty and holds the end id only. Repeated ids follow each other, ordered
    by text. An empty table gives an empty manifest. Other columns are ignored.
    """
    rules = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = pafs.FileSystem.from_uri(out_dir)
        stem, ids_so_far, docs_so_far = uuid.uuid4().hex, 0, 0
        fs.create_dir(folder, recursive=True)
        with encoder(rules.value) as coder:
            id_bytes = 2 if max(end_id, len(coder.widths) - 1) < 1 << 16 else 4
            with fs.open_output_stream(f"{folder}/{stem}.ids") as ids_out, fs.open_output_stream(f"{folder}/{stem}.offsets") as offsets_out, fs.open_output_stream(f"{folder}/{stem}.docs") as docs_out:
                offsets_out.write(np.zeros(1, "<u8").tobytes())
                for batch in batches:
                    for part in slices(batch, "text", ENCODED_BYTES):
                        ids, ends = coder.encode(part.column("text"))
                        ids = np.insert(ids, ends[1:], end_id)
                        ends = ends[1:] + np.arange(1, part.num_rows + 1)
                        ids_out.write(ids.astype(f"<u{id_bytes}").tobytes())
                        offsets_out.write((ends + ids_so_far).astype("<u8").tobytes())
                        docs_out.write(part.column("id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                        ids_so_far += len(ids)
                        docs_so_far += part.num_rows
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "stem": [stem], "id_bytes": [id_bytes], "docs": [docs_so_far], "tokens": [ids_so_far]})

    written = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id").sortWithinPartitions("id", "text")
        .mapInArrow(write, "part long, stem string, id_bytes long, docs long, tokens long")
    )
    manifest = f"{out_dir}/manifest.parquet"
    written.where("docs > 0").write.parquet(manifest + "/sizes")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = docs.sparkSession.read.parquet(manifest + "/sizes")
    return sizes.withColumn("first_token", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _mapped(fs: pafs.FileSystem, path: str, dtype: str) -> np.ndarray:
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with fs.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype)


def read_token_files(manifest: DataFrame, out_dir: str, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: its id, first token, token count and checksum.

    ``start`` counts the tokens of all documents before it and ``ids_crc32`` is
    the CRC-32 of its ids, end id included, as unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = pafs.FileSystem.from_uri(out_dir)
        for stem, first, id_bytes in (row.values() for b in batches for row in b.to_pylist()):
            ids, ends, docs = (_mapped(fs, f"{folder}/{stem}.{kind}", dtype) for kind, dtype in (("ids", f"<u{id_bytes}"), ("offsets", "<u8"), ("docs", "<i8")))
            for at in range(0, len(docs), _READ_DOCS):
                own, bounds = np.array(docs[at : at + _READ_DOCS]), np.array(ends[at : at + _READ_DOCS + 1], np.int64)
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == NO_ID), pa.array(bounds[:-1] + first), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                    names=[id_col, "start", "n_tokens", "ids_crc32"],
                )

    # A number of its own keeps Spark from merging these few short rows, and so the reading of all files, into one task.
    spread = manifest.select("stem", "first_token", "id_bytes").repartition(max(1, manifest.count()), "stem")
    return spread.mapInArrow(read, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")


def store_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder and read them back."""
    out_dir = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    manifest = write_token_files(read_documents(spark, tables_dir), vocabulary_path(), out_dir, end_id=0)
    return read_token_files(manifest, out_dir)
