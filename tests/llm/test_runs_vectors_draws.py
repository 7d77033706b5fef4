"""Periodic runs, nearest vectors and importance draws against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm import importance, nearest_vectors, periodic_runs
from tests.llm.conftest import prose


def slow_runs(words: list, periods: int, least: int) -> list[tuple[int, int, int]]:
    """All maximal stretches with a smallest period, by trying every period at every place."""
    n, found = len(words), []
    for q in range(1, n):
        equal = [words[i] == words[i + q] for i in range(n - q)]
        start = 0
        while start < n - q:
            end = start
            while end < n - q and equal[end]:
                end += 1
            length = end - start + q
            smaller = any(all(words[i] == words[i + r] for i in range(start, end + q - r)) for r in range(1, q))
            if end > start and length >= max(least, periods * q) and not smaller:
                found.append((start, length, q))
            start = end + 1
    return sorted(found)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.sampled_from([(2, 2), (3, 4), (4, 6)]))
def test_runs_of_any_sequence(words, rule):
    assert [tuple(r) for r in periodic_runs.runs_of(np.array(words, np.int64), *rule).tolist()] == slow_runs(words, *rule)


def test_runs_and_what_stays_of_whole_texts(make_docs):
    draw = random.Random(5)
    texts: list[str | None] = [None, "", " \n", "a b", "a a a a a a", "x " * 6 + "\n" + "y z " * 4, prose(1)]
    texts += ["a a a a a a"] * 2
    for i in range(60):
        start, loop = prose(i, draw.randint(0, 30)).split(), [draw.choice("abc") for _ in range(draw.randint(1, 9))]
        texts.append("\t".join(start + loop * draw.randint(1, 8) + loop[:2]) + " é" * draw.randint(0, 9))
    texts.append(" ".join(prose(99, 7000).split() * 5))  # a very long text that is one run
    found = {r.doc_id: r for r in periodic_runs.find_runs(make_docs(texts)).collect()}
    digests = {r.doc_id: r for r in periodic_runs.run_digest(periodic_runs.find_runs(make_docs(texts))).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts[:-1]):
        words = (text or "").split()
        runs = slow_runs(words, 4, 6)
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in gone)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (digests[i].start, digests[i].length, digests[i].period) == longest
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert digests[i].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    last = found[len(texts) - 1]
    assert [tuple(r) for r in last.runs] == [(0, 35000, 7000)] and last.collapsed == prose(99, 7000)


def test_no_documents(spark, make_docs):
    empty = make_docs(["x"]).where("false")
    assert periodic_runs.find_runs(empty).count() == 0
    assert importance.draw(importance.weigh(empty, empty)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest(vectors, F.lit(True)).count() == 0


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(10_000, 10_000), (300, 20)])
def test_nearest_vectors_equal_brute_force(spark, shard_rows, block_rows):
    draw = np.random.default_rng(4)
    points = draw.normal(size=(900, 6)) + draw.integers(0, 4, (900, 1)) * 5
    points[100:400] = points[100]  # many equal vectors, so that ties decide
    rows = [(i, [float(x) for x in p], "x", 1) for i, p in enumerate(points)]
    odd = [(1000, None, "x", 1), (1001, [], "x", 1), (1002, [1.0, None], "x", 1), (1003, [float("nan")] * 6, "x", 1), (1010, [float("inf")] * 6, "x", 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, shard string, id long")
    found = nearest_vectors.nearest(table, F.col("vec_id") % 10 == 0, shard_rows=shard_rows, block_rows=block_rows)
    whole, expected = np.floor(points * 256), set()
    for q in range(0, 900, 10):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:5]
        expected |= {(q, rank, int(i), int(score[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_fewer_vectors_than_wanted(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [2.0, 5.0]), (3, [-1.0])], "vec_id long, embedding array<float>")
    found = nearest_vectors.nearest(table, F.col("vec_id") == 1, scale=1)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 2), (1, 2, 3, -1)]


def features(text: str | None, longest: int) -> list[int]:
    words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_draws_equal_brute_force(spark, make_docs, longest):
    texts: list[str | None] = [prose(i, 5 + i) for i in range(60)]
    texts += [None, "", "...", "one", "ÄRGER Über-Maß " * 9, "same words here " * 8, "same words here " * 8, prose(7, 60_000)]
    target = [prose(3), prose(4).upper(), None]
    raw, wanted = (Counter(b for t in side for b in features(t, longest)) for side in (texts, target))
    s, t = raw.total(), wanted.total()
    gains = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 50) / ((raw[b] + 1) * (t + 50)))) for b in range(50)}
    expected = {}
    for i, text in enumerate(texts):
        own = features(text, longest)
        weight = sum(gains[b] for b in own) // len(own) if own else 0
        noise = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[i] = (len(own), weight, weight + math.floor(-1000 * math.log(-math.log(noise))))
    able = sorted((i for i, text in enumerate(texts) if len(features(text, 1)) >= 20), key=lambda i: (-expected[i][2], i))
    ranks = {i: rank for rank, i in enumerate(able[: len(able) * 30 // 100], 1)}
    weighed = importance.weigh(make_docs(texts), spark.createDataFrame([(x,) for x in target], "text string"), longest, 50)
    found = {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in importance.draw(weighed, percent=30).collect()}
    assert found == {i: (*values, ranks.get(i)) for i, values in expected.items()}
