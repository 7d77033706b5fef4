"""Language identification, the language model, main text and line quality."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from marketlake.llm import dom, language, line_quality, main_text, maxent
from marketlake.llm.dom import Page
from tests.llm.conftest import SCHEMA, prose

# Made-up sentences in two invented languages.
EAST, WEST = "kor vam tilo nesk dral", "bipo sule ranta mive golu"


def test_text_outweighs_a_wrong_declaration(spark):
    rows = [(i, f"{EAST} {EAST}", "ea", "a", 1) for i in range(40)] + [(i, f"{WEST} {WEST}", "we", "b", 1) for i in range(40, 80)]
    rows += [(80, f"{WEST} {WEST}", "ea", "b", 1), (81, None, "ea", "a", 1), (82, "", None, None, None), (83, EAST, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r.identified for r in language.identify(docs, language.of_documents()).collect()}
    assert {found[i].language for i in range(40)} == {"ea"} and found[80].language == "we" and found[83].language == "ea"
    assert found[80].accepted and not found[81].accepted and not found[82].accepted
    assert language.keep_identified(docs.limit(0)).count() == 0
    undeclared = language.identify(docs.withColumn("lang", F.lit(None).cast("string")), language.of_documents())
    assert undeclared.where("identified.accepted or identified.language is not null").count() == 0


def test_a_rare_language_is_learned(spark):
    rows = [(i, f"{EAST} {EAST}", "ea", "a", 1) for i in range(12_000)]
    # Made-up texts in a third invented language, and one in none.
    rows += [(20_000 + i, "fesh ogra pimb zud hynt " * 10, "ra", "a", 1) for i in range(8)] + [(30_000, prose(7), None, "a", 1)]
    found = language.identify(spark.createDataFrame(rows, SCHEMA), language.of_documents()).where("doc_id >= 20000").collect()
    assert {(r.identified.language, r.identified.accepted) for r in found if r.doc_id < 30_000} == {("ra", True)}
    assert [r.identified.accepted for r in found if r.doc_id == 30_000] == [False]


def test_page_evidence_comes_from_markup_and_address(spark):
    pages = spark.createDataFrame([("http://News.example.org:80/x", '<HTML class=a LANG="en-GB"><p>word</p>'), ("nothing", "<p>")], "url string, html string")
    e = language.Evidence.of_pages()
    first, second = pages.select(e.declared, e.host, e.suffix).collect()
    assert tuple(first) == ("en", "news.example.org", "org") and tuple(second) == (None, None, None)


def test_class_model_is_a_probability_and_beats_frequencies(spark):
    texts = [" ".join([EAST] * 6) if i % 2 else " ".join([WEST] * 6) for i in range(200)]
    docs = spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate([*texts, None, "NEW word"])], SCHEMA)
    found = {r.doc_id: r for r in maxent.score(docs, F.col("doc_id") < 150).collect()}
    assert len(found) == 202
    held = [found[i] for i in range(150, 200)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert (found[200].n_tokens, found[200].n_known) == (1, 1) and (found[201].n_tokens, found[201].n_known) == (3, 1)
    n, v = 150 * 31, 11
    assert found[0].train_tokens == n
    assert np.isclose(found[201].base_score, 2 * np.log10(0.5) + np.log10(150.5) - 3 * np.log10(n + 0.5 * (v + 1)))
    weights = np.random.default_rng(1).normal(size=(10, 6))
    assert np.allclose(np.exp(maxent.class_log_probabilities(weights, np.array([[0, 5, 9]]))).sum(), 1)


def test_last_word_chooses_among_the_words_of_a_class():
    """Weights of pairs, held against a plain sum over all words of the class."""
    share = np.array([0.4, 0.3, 0.2, 0.05])  # the rest belongs to unknown words
    n, seen = np.array([9.0, 40.0, 1.0]), np.array([50.0, 50.0, 7.0])
    group, word = np.array([0, 0, 1]), np.array([2, 3, 0])
    weights, log_sums = maxent.fit_pairs(group, n, seen, share[word])
    for g, total in enumerate((50, 7)):
        raised = np.append(share, 0.05)
        raised[word[group == g]] *= np.exp(weights[group == g])
        assert np.isclose(np.log(raised.sum()), log_sums[g])
        likely = raised / raised.sum()
        claimed = n[group == g] - maxent.DISCOUNT
        expected = (claimed + share[word[group == g]] * (total - claimed.sum())) / total
        assert np.allclose(likely[word[group == g]], expected, atol=0.01)


def test_probabilities_of_all_next_words_sum_to_one(spark):
    """Made-up texts over five words: the scores of every possible last word, the end and an unknown word."""
    draw = np.random.default_rng(3)
    known = ["ab", "cd", "ef", "gh", "ij"]
    texts = [" ".join(np.array(known)[(draw.integers(5) + np.arange(9) * draw.integers(1, 3)) % 5]) for _ in range(300)]
    trained = spark.createDataFrame([(t,) for t in texts], "text string")
    model = maxent.train(trained, maxent.count_words(trained))
    for start in ("", "ab", "ab cd", "zz", "ef zz gh"):
        total = 0.0
        for word in [*known, "unknown", ""]:
            stream, first = maxent.tokens(pa.record_batch({"text": [f"{start} {word}"]}))
            at = len(start.split())
            own, (place, last) = maxent.word_classes(stream, model.classes, model.size), maxent.neighbours(stream, first, model.frequent)
            of_class = maxent.class_log_probabilities(model.weights, maxent.features(stream, first, model.size.features))[at, own[at]]
            count = model.counts[place[at]] if place[at] >= 0 else 0
            p = np.exp(of_class + model.log_within(own, place, last)[at]) * (count + 0.5) / model.class_totals[own[at]]
            if word != "unknown":
                total += p
        # What is left is the share of unknown words, half a count in each class.
        unknown = 0.0
        for k in range(model.size.classes):
            row = maxent.class_log_probabilities(model.weights, maxent.features(stream, first, model.size.features))[at, k]
            unknown += np.exp(row - model.log_sums[last[at], k]) * 0.5 / model.class_totals[k]
        assert np.isclose(total + unknown, 1), start


def test_rare_pairs_count_as_much_as_frequent_ones(spark, monkeypatch):
    """Made-up texts, some not trained on: scores are the same whichever words and pairs are sent to every task."""
    draw = np.random.default_rng(4)
    names = np.array([f"w{i}" for i in range(60)])
    texts = [" ".join(names[(draw.zipf(1.4, 12) * draw.integers(1, 4)) % 60]) for _ in range(150)] + [None, "", "w1 new w2 w2", "new new w59 w58"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    monkeypatch.setattr(maxent, "learn_classes", lambda texts, contexts, size: np.arange(size.buckets) % (size.classes - 1))
    monkeypatch.setattr(maxent, "number_of_parts", lambda n_tokens: 3)
    found = []
    for share in (2.0**-20, 0.02, 0.9):
        monkeypatch.setattr(maxent, "FREQUENT_SHARE", share)
        found.append(sorted(map(tuple, maxent.score(docs, F.col("doc_id") % 5 != 1).collect())))
    assert len(found[0]) == len(texts)
    for other in found[1:]:
        assert [row[:5] for row in other] == [row[:5] for row in found[0]]
        assert np.allclose([row[5:] for row in other], [row[5:] for row in found[0]], atol=1e-4)


def test_places_of_keys():
    keys = np.unique(np.random.default_rng(5).integers(0, 2**64, 5000, dtype=np.uint64))
    assert (maxent.Lookup(keys[::2]).find(keys) == np.where(np.arange(len(keys)) % 2, -1, np.arange(len(keys)) // 2)).all()
    assert (maxent.Lookup(keys[:0]).find(keys) == -1).all()


def test_unseen_training_rows(make_docs):
    row = maxent.score(make_docs(["a b"]), F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)


def test_blocks_of_a_page():
    page = dom.Page("<title>t</title><script>var x='<p>';</script><div>a <b>b</b>\n c<p>d&amp;&eacute;<p>e<br>f</div>tail")
    assert [t for _, t in page.blocks] == ["a b c", "d&é", "e f", "tail"]


def test_article_without_furniture(spark):
    article = [prose(i, 25) + "." for i in range(4)]
    body = "".join(f"<p>{t}</p>" for t in article)
    # Made-up pages in two designs.
    pages = [
        (1, f"<body><nav><ul><li><a>Home</a></li></ul></nav><div class='ad'>Buy this</div><article>{body}</article><footer>(c) site</footer></body>"),
        (2, f"<div id=menu><a>Home</a> <a>News</a></div><div class=post>{body}<div class=promo>Buy this</div></div>"
            f"<section class=comments><p>{prose(9, 12)}</p></section><form><label>Mail</label></form>"),
        (3, None), (4, ""),
    ]
    pages += [(10 + i, "<article>" + "".join(f"<p>{prose(100 * i + k, 3 + 11 * k)}.</p>" for k in range(6)) + "</article>") for i in range(30)]
    table = spark.createDataFrame(pages, "page_id long, html string").withColumn("main_text", F.lit("old"))
    found = {r.page_id: r.main_text for r in main_text.extract(table).collect() if r.page_id < 10}
    assert found == {1: "\n".join(article), 2: "\n".join(article), 3: "", 4: ""}
    assert main_text.extract(table.limit(0)).count() == 0


def test_quality_counts_equal_reference_sql(spark, data_root):
    path = os.path.join(data_root, "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
    expected = sorted(con.execute(line_quality.QUALITY_COUNTS_SQL).fetchall())
    found = line_quality.judge_documents(spark, path).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(map(tuple, found.collect())) == expected


def test_failing_lines_go_before_the_verdict(make_docs):
    good = prose(1, 60)
    docs = make_docs([f"{good}\nhome | news | about\nAll rights reserved", "WIN!! NOW!! BUY!! " * 5 + "\n" + prose(2, 11), None, good])
    found = {r.doc_id: r.quality for r in line_quality.clean_lines(docs).collect()}
    assert [found[i].kept for i in range(4)] == [True, False, False, True]
    assert found[0].text == good and tuple(found[0].faults) == (0, 1, 1)


def test_menus_and_boilerplate_of_other_languages_fail(make_docs):
    """Made-up pages: a plain menu, a German footer, and a text with a short list."""
    menu = "\n".join(["Home", "Products", "About us", "News", "Our team", "Careers", "Press", "Contact", "Help", "Shop", "Blog", "Login"])
    footer = "Alle Rechte vorbehalten\nDatenschutzerklärung und Impressum\nJetzt unseren Newsletter abonnieren\nZurück nach oben"
    listed = f"{prose(3, 60)}\nred\ngreen\nblue\n{prose(4, 60)}"
    found = {r.doc_id: r.quality for r in line_quality.clean_lines(make_docs([menu, footer, listed])).collect()}
    assert [found[i].kept for i in range(3)] == [False, False, True]
    assert found[0].text == "" and found[0].faults.navigation == 12 and found[2].text == listed


def test_lines_recurring_in_unlike_documents_go(make_docs):
    """Made-up texts: one line stands in twelve unlike documents, another in twelve copies of one."""
    line, copied = "Read more stories like this one below.", "This sentence is part of the story."
    texts = [f"{prose(i, 40)}\n{line}" for i in range(12)] + [f"{prose(99, 60)}\n{copied}\n" + prose(98, 60)] * 12 + [line + " " + prose(97, 20), None]
    found = {r.doc_id: r.quality for r in line_quality.clean_lines(make_docs(texts)).collect()}
    assert all(found[i].text == prose(i, 40) and found[i].faults.boilerplate == 1 and found[i].kept for i in range(12))
    assert all(found[i].text == texts[i] for i in range(12, 25))
    assert line_quality.clean_lines(make_docs(texts).limit(0)).count() == 0


def test_scripts_and_icons_divide_no_paragraph():
    """Made-up pages with tags in unusual places."""
    def blocks(html: str) -> list[str]:
        return [text for _, text in Page(html).blocks]

    assert blocks("<p>a <script>x</script> b<svg><g>i</g></svg>c</p><p>d</p>") == ["a bc", "d"]
    assert blocks("<head><title>t</title><body></head><script>var x</script><p>a<style>y</style></p>") == ["a"]
    assert blocks("<head><script>x</script></head><body></noscript><template>z</template>a</body>") == ["a"]
