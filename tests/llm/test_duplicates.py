"""Near-duplicates, repeated spans and benchmark leaks against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm import decontaminate, near_duplicates, repeated_spans
from tests.llm.conftest import prose


def shingle_set(text: str) -> set:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_near_duplicates_equal_brute_force_components(make_docs):
    draw = random.Random(3)
    texts: list[str | None] = [prose(i) for i in range(12)]
    for i in range(6):
        for changes in (1, 3, 8):
            words = texts[i].split()
            for at in draw.sample(range(len(words)), changes):
                words[at] = f"new{at}"
            texts.append(" ".join(words))
    texts += [texts[0], texts[0], "two words", "two words", "", None]
    sets = [shingle_set(t or "") for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = {r.doc_id: r.class_id for r in near_duplicates.find_classes(make_docs(texts)).collect()}
    assert found == dict(enumerate(label))


def test_links_between_texts_of_one_template(make_docs):
    template = prose(1, 104)
    texts = [f"{template} {prose(100 + i, 16)}" for i in range(200)]
    texts += [f"{template} {prose(500 + i // 2, 4)} {prose(600 + i, 12)}" for i in range(24)]
    found = {r.doc_id: r.class_id for r in near_duplicates.find_classes(make_docs(texts)).collect()}
    assert found == {i: i if i < 200 else i - i % 2 for i in range(224)}


def test_only_sets_of_candidates_are_shuffled(spark):
    texts = spark.createDataFrame([(i, prose(i, 20)) for i in range(200)] + [(None, "no id")], "id long, text string")
    sets = near_duplicates.shingle_sets(texts, spark.createDataFrame([(3,), (77,), (77,)], "node long"))
    assert {r.node: len(r.shingles) for r in sets.collect()} == {3: 16, 77: 16}
    plan = sets._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning(node") > 0 and "Join" not in plan


def test_texts_of_one_template_are_no_candidates(spark):
    """Sets that share 84 of 100 shingles are about 0.72 alike, however many there are."""
    for n in (200, 1000):
        sets = [(i, list(range(84)) + [1000 * (i + 1) + k for k in range(16)]) for i in range(n)]
        sets += [(n, list(range(84)) + [5_000_000 + k for k in range(16)]), (n + 1, list(range(84)) + [5_000_000 + k for k in range(14)])]
        table = spark.createDataFrame(sets, "node long, shingles array<long>")
        pairs = near_duplicates.open_pairs(table, table.select("node", F.col("node").alias("class")), 0.8)
        assert [tuple(r) for r in pairs.collect()] == [(n, n + 1)]


def test_candidates_hold_every_similar_pair(spark):
    draw = random.Random(9)
    sets = [set(draw.sample(range(40), draw.randint(1, 39))) for _ in range(150)]
    sets += [s ^ set(draw.sample(range(40), draw.randint(0, 5))) for s in sets]
    sets = [s or {1} for s in sets]
    table = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "node long, shingles array<long>")
    classes = table.select("node", (F.col("node") % 150).alias("class"))
    found = {frozenset(r) for r in near_duplicates.open_pairs(table, classes, 0.8).collect()}
    similar = {frozenset((a, b)) for a in range(300) for b in range(a) if a % 150 != b % 150 and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert similar and similar <= found


def test_a_passage_repeated_often_hides_no_link(make_docs):
    texts = []
    for i in range(3):
        lines = [prose(100 * i + k, 30) for k in range(10)]
        texts += ["\n".join(lines), "\n".join(lines[:1] * 50 + lines[1:])]
    found = {r.doc_id: r.class_id for r in near_duplicates.find_classes(make_docs(texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4}


def test_one_document_of_each_class_stays(make_docs):
    docs = make_docs([prose(1), prose(1), prose(2), None, ""])
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_signature_agreement_estimates_similarity():
    a, b = np.arange(1, 1001, dtype=np.uint64), np.arange(251, 1251, dtype=np.uint64)
    rows = np.repeat([0, 1], 1000)
    signed = near_duplicates.signatures(rows, near_duplicates.mix(np.append(a, b)), np.ones(2000), 2, 2048)
    assert abs((signed[0] == signed[1]).mean() - 750 / 1250) < 0.05


def test_search_finds_every_repeated_window():
    draw = random.Random(5)
    for letters in (b"ab", b"abcdefgh"):
        for _ in range(20):
            pieces = [bytes(draw.choices(letters, k=draw.randint(3, 60))) for _ in range(draw.randint(1, 9))]
            seen = Counter(p[i : i + 9] for p in pieces for i in range(len(p) - 8))
            found = repeated_spans.repeated_windows(pieces, np.ones(len(pieces)), 9)
            assert [f.tolist() for f in found] == [[i for i in range(len(p) - 8) if seen[p[i : i + 9]] > 1] for p in pieces]


def test_repeated_spans_equal_brute_force(make_docs):
    passage = prose(100, 60)
    texts = [prose(1), f"{prose(2)} {passage} {prose(3)}", f"é{passage}", f"{passage} {prose(4)} {passage}", prose(1), "x" * 450, "short", "", None]
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    expected = []
    for t in data:
        covered = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                covered[i : i + 200] = True
        edges = np.flatnonzero(np.diff(np.append(False, covered).astype(int)))
        expected.append([(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2], strict=True)])
    for slots in (repeated_spans.CROWDED_SLOTS, 0):  # with 0, every anchor counts as crowded
        found = repeated_spans.find_repeats(make_docs(texts), crowded_slots=slots).select("rest.doc_id", "spans").collect()
        assert {r.doc_id: repeated_spans.merge(r.spans) for r in found} == dict(enumerate(expected))


def test_a_common_line_fills_no_task(make_docs, monkeypatch):
    line = prose(1, 20)
    texts = [f"{prose(10 + i, 40)} {line} {prose(9000 + i, 40)}" for i in range(6000)]
    texts.append(texts[0])

    def few(pieces, copies, length, search=repeated_spans.repeated_windows):
        assert len(pieces) < 5000, "one search holds all neighbours of a line"
        return search(pieces, copies, length)

    monkeypatch.setattr(repeated_spans, "BLOCK_BYTES", 1)
    monkeypatch.setattr(repeated_spans, "repeated_windows", few)
    found = repeated_spans.find_repeats(make_docs(texts)).where("size(spans) > 0").select("rest.doc_id", "spans").collect()
    assert {r.doc_id: repeated_spans.merge(r.spans) for r in found} == {i: [(0, len(texts[0]))] for i in (0, 6000)}


def test_cut_texts_keep_columns(make_docs):
    docs = make_docs([prose(1), prose(1), prose(2), None])
    cut = repeated_spans.remove_repeats(docs)
    assert cut.dtypes == docs.dtypes
    assert {r.doc_id: (r.text, r.n_chars) for r in cut.collect()} == {0: ("", 0), 1: ("", 0), 2: (prose(2), len(prose(2))), 3: (None, None)}


def test_leaks_survive_substitutions_and_clean_documents_stay(spark, make_docs):
    item = prose(50, 30)
    changed = item.split()
    changed[7] = changed[19] = "other"
    docs = make_docs([f"{prose(1)} {item} {prose(2)}", f"{prose(3)}\n{' '.join(changed).upper()}", prose(4), " ".join(item.split()[:9]), "", None, item, item])
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.matched_words for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(0, 1): 30, (1, 1): 28, (6, 1): 30, (7, 1): 30}
    in_blocks = decontaminate.find_leaks(docs, items, block_seeds=20)
    assert in_blocks.count() == 4
    assert sorted(r.doc_id for r in decontaminate.remove_leaks(docs, items).collect()) == [2, 3, 4, 5]
    assert decontaminate.find_leaks(docs, items.limit(0)).count() == 0


def test_a_long_item_leaks_by_a_passage_but_not_by_a_phrase(spark, make_docs):
    common = ["the", "of", "and", "to"]  # words that line up by chance over a long item
    draw = random.Random(8)

    def text(seed: int, n: int) -> list[str]:
        return [draw.choice(common) if draw.random() < 0.4 else w for w in prose(seed, n).split()]

    item = text(70, 3000)
    phrase, passage = item[1500:1512], item[2000:2050]
    for i in (9, 24, 40):
        passage[i] = "other"
    docs = [text(i, 3000) for i in range(6)]
    for words in docs:
        words[1400:1412] = phrase
    docs += [text(20, 100) + passage + text(21, 100), passage, item[:60], item[-45:], item[:20]]
    items = spark.createDataFrame([(1, " ".join(item)), (2, prose(71, 30))], "item_id long, text string")
    found = decontaminate.find_leaks(make_docs([" ".join(d) for d in docs]), items).collect()
    # Brute force: the best window of 50 item words at any alignment.
    def best(words: list[str]) -> int:
        most = 0
        for shift in range(-len(item) + 1, len(words)):
            same = np.array([0 <= i + shift < len(words) and item[i] == words[i + shift] for i in range(max(0, -shift), min(len(item), len(words) - shift))], int)
            most = max(most, int(np.convolve(same, np.ones(50, int)).max()))
        return most

    assert [best(words) for words in docs[6:]] == [47, 47, 50, 45, 20]
    assert {r.doc_id: r.item_id for r in found} == {6: 1, 7: 1, 8: 1, 9: 1}
    assert all(25 <= r.matched_words <= 50 for r in found)


def test_short_items_leak_as_exact_copies(spark, make_docs):
    short, word = prose(60, 6), "zzyzx"
    changed = " ".join([*short.split()[:5], "other"])
    docs = make_docs([f"{prose(1)} {short}", short.upper(), f"{prose(2)} {changed} {prose(3)}", " ".join(short.split()[:5]), f"{word}!"])
    items = spark.createDataFrame([(1, short), (2, word), (3, prose(61, 9)), (4, prose(62, 30))], "item_id long, text string")
    found = decontaminate.find_leaks(docs, items).select("doc_id", "item_id", "matched_words", "first_word").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 6, 120), (1, 1, 6, 0), (4, 2, 1, 0)]


def test_empty_tables(make_docs):
    docs = make_docs(["a"]).limit(0)
    assert near_duplicates.find_classes(docs).count() == 0
    assert repeated_spans.remove_repeats(docs).count() == 0
