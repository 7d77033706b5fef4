"""Main text of web pages by boosted trees over their elements.

Gradient-boosted trees judge every block element by its tag, attribute words,
depth, siblings and the density of text and links below it: is all of its text
part of the article? A page's elements are then decided together. Taking an
element takes everything below it, and of all choices without such a
contradiction the likeliest is found from the leaves up.

The trees are trained on pages whose parts are known: texts of a bounded sample
of the pages are laid out anew in many site designs, with menus, sidebars,
notices, adverts, forms and comments around and within the article.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.dom import Page, features

SAMPLE_PAGES = 300
# Training pages laid out from their texts, however few pages there are.
LAYOUTS = 1500
TREES, DEPTH = 20, 4

# Names under which sites keep their parts, for the laid-out training pages.
NAMES = {
    "main": ["article", "content", "post-body", "entry", "story", "main", "text"],
    "menu": ["nav", "menu", "navigation", "breadcrumbs"], "header": ["header", "masthead", "topbar"], "footer": ["footer", "site-footer", "bottom"],
    "sidebar": ["sidebar", "widget", "side", "related"], "advert": ["ad", "ads", "advert", "sponsored", "promo", "banner"],
    "notice": ["cookie", "notice", "consent", "alert"], "form": ["search", "newsletter", "login-form"], "comments": ["comments", "responses", "discussion", "replies"],
    "share": ["share", "social", "tags", "related-posts"],
}
ELEMENTS = {"main": ["article", "main"], "menu": ["nav"], "header": ["header"], "footer": ["footer"], "sidebar": ["aside"], "form": ["form"], "comments": ["section"]}


def lay_out(texts: list[str], draw: random.Random) -> str:
    """A page in a random site design; elements that are all article carry ``data-main``."""
    def escaped() -> str:
        return draw.choice(texts).replace("&", "&amp;").replace("<", "&lt;")

    def short() -> str:
        return " ".join(escaped().split()[: draw.randint(1, 12)])

    def part(kind: str, inner: str, mark: str = "") -> str:
        tag = draw.choice([*ELEMENTS.get(kind, []) * 2, "div", "section"])
        name = draw.choice(NAMES[kind]) if draw.random() < 0.75 else f"c{draw.randint(0, 999)}"
        plain = tag != "div" and draw.random() < 0.4
        return f"<{tag}{'' if plain else f' {draw.choice(["class", "id"])}={chr(34)}{name}{chr(34)}'}{mark}>{inner}</{tag}>"

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/">{short()}</a></li>' for _ in range(n)) + "</ul>"

    def paragraphs(n: int, mark: str = "") -> str:
        return "".join(f"<p{mark}>{escaped() if draw.random() < 0.8 else short()}</p>" for _ in range(n))

    def aside(kind: str) -> str:
        if kind in ("menu", "share"):
            return part(kind, links(draw.randint(2, 9)))
        if kind == "form":
            return part(kind, f"<label>{short()}</label><input><button>{short()}</button>")
        if kind == "comments":
            one = draw.choice(["<p>{1}</p>", "<div class='comment'><b>{0}</b><p>{1}</p></div>", "<li><b>{0}</b> {1}</li>"])
            return part(kind, f"<h3>{short()}</h3>" * draw.randint(0, 1) + "".join(one.format(short(), escaped()) for _ in range(draw.randint(1, 6))))
        inner = short() if draw.random() < 0.5 else escaped()[:200]
        return part(kind, (f"<p>{inner}</p>" if draw.random() < 0.4 else inner) + (links(draw.randint(1, 5)) if draw.random() < 0.3 else ""))

    main = ' data-main=""'
    body = [f"<h1{main}>{short()}</h1>"] if draw.random() < 0.75 else []
    tiny = draw.random() < 0.2
    if tiny:
        body.append(f"<p{main}>{short()}</p>" * draw.randint(1, 2))
    for _ in range(0 if tiny else draw.randint(1, 5)):
        body.append(paragraphs(draw.randint(1, 5), main))
        if draw.random() < 0.25:
            body.append(f"<h2{main}>{short()}</h2>")
        if draw.random() < 0.15:
            body.append(f"<ul{main}>" + "".join(f"<li{main}>{short()}</li>" for _ in range(draw.randint(2, 5))) + "</ul>")
        if draw.random() < 0.1:
            body.append(f"<blockquote{main}>{escaped()}</blockquote>")
    mixed = draw.random() < 0.25
    if mixed:
        for kind in draw.sample(["advert", "share", "comments", "form", "notice"], draw.randint(1, 2)):
            body.insert(len(body) if kind == "comments" else draw.randint(0, len(body)), aside(kind))
    above = [aside(k) for k in ("notice", "header", "menu", "advert", "sidebar", "form") if draw.random() < 0.5]
    below = [aside(k) for k in ("sidebar", "share", "comments", "advert", "form", "notice", "footer") if draw.random() < 0.5]
    middle = part("main", "".join(body), "" if mixed else main)
    if draw.random() < 0.4:
        middle = f'<div class="{draw.choice(["wrapper", "container", "content", "page"])}">{middle}{below.pop(0) if below and draw.random() < 0.5 else ""}</div>'
    return f"<html><body>{''.join(above)}{middle}{''.join(below)}</body></html>"


Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def read_tree(description: str) -> Tree:
    """A fitted tree's printed form as arrays: feature, threshold, left, right, value."""
    nodes: list[list[float]] = []
    lines = iter(re.findall(r"(If|Else|Predict:?)\s*\(?(?:feature (\d+) <= )?([-\d.eE]+)?", description))

    def node() -> int:
        word, feature, value = next(lines)
        at = len(nodes)
        nodes.append([-1, 0, at, at, 0])
        if word == "If":
            left = node()
            next(lines)  # its Else
            nodes[at] = [int(feature), float(value), left, node(), 0]
        else:
            nodes[at][4] = float(value)
        return at

    node()
    feature, threshold, left, right, value = np.array(nodes).T
    return feature.astype(int), threshold, left.astype(int), right.astype(int), value


def probabilities(trees: list[Tree], weights: list[float], rows: np.ndarray) -> np.ndarray:
    """The boosted trees' probability that an element is all article."""
    margin = np.zeros(len(rows))
    for (feature, threshold, left, right, value), weight in zip(trees, weights, strict=True):
        at = np.zeros(len(rows), int)
        for _ in range(DEPTH):
            at = np.where(rows[np.arange(len(rows)), feature[at]] <= threshold[at], left[at], right[at])
        margin += weight * value[at]
    return 1 / (1 + np.exp(-2 * margin))


def decide(page: Page, likely: np.ndarray) -> np.ndarray:
    """Which elements are article: the likeliest choice where all below an article element is article too."""
    likely = likely.clip(1e-4, 1 - 1e-4)
    inside, best = np.log(likely), np.log(1 - likely)
    has_text = np.zeros(len(likely), bool)
    has_text[[node for node, _ in page.blocks]] = True
    take = np.zeros(len(likely), bool)
    for i in range(len(likely) - 1, -1, -1):
        take[i] = inside[i] > best[i]
        if i and has_text[i]:
            up = page.parent[i]
            has_text[up] = True
            inside[up] += inside[i]
            best[up] += max(inside[i], best[i])
    for i in range(1, len(take)):
        take[i] |= take[page.parent[i]]
    return take


def fit(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> tuple[list[Tree], list[float]] | None:
    """Train on the texts of ``sample_pages`` different pages, chosen by a hash of all; None without text.

    Hashes are compared first, so that only the pages chosen reach the driver.
    """
    hashed = pages.where("html is not null").select("html", F.xxhash64("html").alias("hash"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(sample_pages).agg(F.max("hash")).first()[0]
    sample = hashed.where(F.col("hash") <= F.lit(last)).dropDuplicates(["hash"]).orderBy("hash").select("html").collect()
    rows, labels = [], []
    sources = [texts for texts in ([text for _, text in Page(html).blocks] for html, in sample) if texts]
    for number in range(LAYOUTS if sources else 0):
        page = Page(lay_out(sources[number % len(sources)], random.Random(number)))
        known = features(page)
        shown = np.expm1(known[:, -11]) > 0.5
        rows.append(known[shown])
        labels.append(np.array(page.main)[shown])
    if not rows:
        return None
    table = zip(np.vstack(rows).tolist(), np.concatenate(labels).astype(float).tolist(), strict=True)
    data = pages.sparkSession.createDataFrame(table, "features array<double>, label double").select(array_to_vector("features").alias("features"), "label").repartition(4).cache()
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(data)
    data.unpersist()
    return [read_tree(t.toDebugString) for t in model.trees], list(model.treeWeights)


def extract(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """Add the main text to every page, as a column ``main_text``.

    Blocks are joined in page order by a line feed; white space within a block is
    one space. A null or empty page, or one without an article, gives an empty
    text. Repeated pages give equal texts; an empty table stays empty. A column
    named ``main_text`` is replaced. The other columns are kept.
    """
    model = pages.sparkSession.sparkContext.broadcast(fit(pages, sample_pages))
    rows = pages.select(F.struct(*(pages[c] for c in pages.columns if c != "main_text")).alias("row"), F.coalesce("html", F.lit("")).alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                parsed = [Page(html) for html in part.column("html").to_pylist()]
                if model.value:
                    known = [features(page) for page in parsed]
                    likely = np.split(probabilities(*model.value, np.vstack(known)), np.cumsum([len(k) for k in known])[:-1])
                    taken = [decide(page, p) for page, p in zip(parsed, likely, strict=True)]
                    texts = ["\n".join(text for node, text in page.blocks if take[node]) for page, take in zip(parsed, taken, strict=True)]
                else:
                    texts = [""] * len(parsed)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "main_text"])

    return rows.mapInArrow(read, f"row {rows.schema['row'].dataType.simpleString()}, main_text string").select("row.*", "main_text")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
