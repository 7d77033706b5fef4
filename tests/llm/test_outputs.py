"""Sharding, packing, token files and the pipeline."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa

import corpus_pipeline
from marketlake.llm import packing, shards, token_files, tokens
from tests.llm.conftest import SCHEMA, prose


def test_chunked_encoding_equals_encoding_whole_texts():
    coder = tokens.encoder(tokens.read_vocabulary(tokens.vocabulary_path()))
    # Made-up texts with unusual white space.
    texts = ["", None, " a  b\n\nc ", "x   y 　z", "\x1c a\x1f b", "don't<|endoftext|> 12 34\t\t5", "é\r\n ü  "]
    ids, ends = coder.encode(pa.array(texts))
    whole = [coder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == whole
    assert coder.counts(pa.array(texts)).tolist() == [len(w) for w in whole]


def test_token_files_round_trip(spark, make_docs, scratch):
    texts = [prose(i, i) for i in range(40)] + [None, ""]
    out = f"file://{scratch}/tokens"
    manifest = token_files.write_token_files(make_docs(texts), tokens.vocabulary_path(), out, end_id=0)
    found = sorted(token_files.read_token_files(manifest, out).collect())
    coder, start = tokens.encoder(tokens.read_vocabulary(tokens.vocabulary_path())), 0
    for i, text in enumerate(texts):
        ids = [*coder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_tasks_leave_no_chunks_in_workers_that_later_jobs_use(spark, make_docs):
    assert packing.count_tokens(make_docs([prose(i) for i in range(64)]), tokens.vocabulary_path()).count() == 64

    def held(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"chunks": pa.array([len(e.known) for e in tokens._encoders.values()], pa.int64())})

    left = [r.chunks for r in spark.range(64, numPartitions=64).mapInArrow(held, "chunks long").collect()]
    assert left and not any(left)


def test_equal_texts_share_a_shard_and_sizes_are_near(make_docs):
    texts = [prose(i, 20) for i in range(300)] + [prose(1, 20)] * 5 + [None, ""]
    rows = shards.assign_shards(make_docs(texts), 4).collect()
    loads = [sum(r.size for r in rows if r.shard == k) for k in range(4)]
    assert len(rows) == len(texts) and max(loads) - min(loads) < 200
    for k in range(4):
        slots = sorted(r.slot for r in rows if r.shard == k)
        assert slots == list(range(len(slots)))
    shard = {r.doc_id: r.shard for r in rows}
    assert len({shard[i] for i in [1, *range(300, 305)]}) == 1 and shard[305] == shard[306]


def test_packing_places_every_token_once(spark):
    draw = random.Random(2)
    lengths = [(i, draw.choice([draw.randint(1, 60), draw.randint(1, 400)])) for i in range(500)] + [(500, 0), (501, None), (502, 1000)]
    rows = packing.pack_sequences(spark.createDataFrame(lengths, "doc_id long, n_tokens long"), (64, 128, 256), block_pieces=200).collect()
    placed = {i: 0 for i, _ in lengths}
    bins: dict[int, list] = {}
    for r in rows:
        placed[r.doc_id] += r.piece_length
        bins.setdefault(r.sequence_id, []).append(r)
    assert placed == {i: n or 0 for i, n in lengths}
    for own in bins.values():
        at = 0
        for r in sorted(own, key=lambda r: r.place):
            assert r.offset == at
            at += r.piece_length
        # Each sequence has the least permitted length that holds it.
        assert own[0].used == at and own[0].capacity == min(c for c in (64, 128, 256) if c >= at)
    assert sum(own[0].used for own in bins.values()) > 0.97 * sum(own[0].capacity for own in bins.values())


def test_stages_keep_columns_and_clean_documents(spark, scratch):
    leak, passage = prose(70, 40), prose(71, 60)
    texts = [prose(i, 80) for i in range(6)] + [prose(0, 80), f"{prose(8, 50)} {leak}", f"{passage} {prose(9, 90)}", f"{prose(10, 90)} {passage}", None]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {0, 1, 2, 3, 4, 5, 8, 9}


def test_stages_take_odd_and_empty_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).dtypes == docs.dtypes
        assert 0 < stage(spark, docs, folder).count() <= docs.count()
