"""Line-first cleaning of documents by quality rules.

Every line is judged: by its punctuation, by marks of navigation, by standing
in a run of short lines that end in no punctuation, as menus do, by boilerplate
phrases, and by recurring in many unlike documents. Failing lines are removed,
and a document is rejected when too much of its text went with them, when it is
too short or when it repeats itself. Only DataFrame functions run here. Lines are
counted over the whole table first; the documents themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.batches import read_documents

SPACES = " \t\n\x0b\x0c\r"
BREAK = r"[\x20\x09-\x0D]+"
# Phrases of site furniture that end up in extracted text, looked for in short lines.
BOILERPLATE = (
    "all rights reserved", "terms of service", "terms of use", "privacy policy", "accept cookies", "cookie policy", "uses cookies",
    "enable javascript", "subscribe to our newsletter", "sign up for our newsletter", "click here to", "log in to comment",
    "share on facebook", "share on twitter", "powered by wordpress", "back to top", "skip to content", "add to cart",
    "alle rechte vorbehalten", "datenschutzerklärung", "impressum", "nutzungsbedingungen", "cookies akzeptieren", "newsletter abonnieren",
    "nach oben", "in den warenkorb", "auf facebook teilen",
    "tous droits réservés", "mentions légales", "politique de confidentialité", "conditions d'utilisation", "accepter les cookies",
    "haut de page", "ajouter au panier", "partager sur facebook",
    "todos los derechos reservados", "aviso legal", "política de privacidad", "política de cookies", "aceptar cookies", "términos de uso",
    "volver arriba", "añadir al carrito", "compartir en facebook",
)
BOILERPLATE_CHARS = 200
# A menu is a run of at least so many lines, each with at most so many words and characters.
MENU_LINES, MENU_WORDS, MENU_CHARS = 4, 4, 40
# Shorter lines, such as a closing bracket, recur in good texts too.
RECURRING_WORDS = 3
WINDOW = 5


def split_words(text: Column) -> Column:
    """Words between the six ASCII white-space characters; [''] for none."""
    return F.split(F.btrim(text, F.lit(SPACES)), BREAK)


def line_fault(line: Column) -> Column:
    """The rule a line breaks: 'punctuation', 'navigation' or 'boilerplate', else null."""
    def frequent(marks: str) -> Column:
        return 5 * F.regexp_count(line, F.lit(marks)) > F.size(split_words(line))

    boilerplate = F.when((F.length(line) <= BOILERPLATE_CHARS) & F.lower(line).rlike("|".join(BOILERPLATE)), "boilerplate")
    # One search for any mark decides for most lines that none needs counting.
    return F.when(~line.rlike("[#$%&*<>!?|»›•·]"), boilerplate).otherwise(
        F.when(frequent(r"[#$%&*<>]{2,}|!{2,}|\?{2,}"), "punctuation").when(frequent("[|»›•·]"), "navigation").otherwise(boilerplate)
    )


def menu_entry(line: Column) -> Column:
    """Whether a line is short and ends in no punctuation."""
    text = F.btrim(line, F.lit(SPACES))
    return (F.length(text) <= MENU_CHARS) & ~text.rlike(r"[\p{Punct}…。！？»”’]$") & (F.size(F.split(text, BREAK)) <= MENU_WORDS)


def line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(SPACES)))


def recurring_lines(docs: DataFrame, text_col: str = "text", share: float = 0.001, least: int = 10) -> list[int]:
    """Keys of short lines that stand in at least ``share`` of all documents, and in ``least`` of them.

    Copies of a document don't make its lines recur: at least half of the
    documents with the line must differ in the window of words that hashes lowest
    in their other lines, which most near-copies have in common. As each line needs its share of the
    documents, there are at most ``1 / share`` times as many such lines as a
    document has on average, whatever the size of the table.
    """
    least = max(least, share * docs.count())
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    short = F.filter(F.split("text", "\n"), lambda x: (F.length(x) <= BOILERPLATE_CHARS) & (F.size(split_words(x)) >= RECURRING_WORDS))
    keys = F.array_distinct(F.transform(short, line_key))
    counted = texts.select(F.explode(keys).alias("key")).groupBy("key").count().where(F.col("count") >= least)
    frequent = [r.key for r in counted.collect()]
    if not frequent:
        return []
    found = texts.select("text", F.filter(keys, lambda k: k.isin(frequent)).alias("keys")).where(F.size("keys") > 0)

    def lowest(line: Column) -> Column:
        hashes = F.transform(F.array(split_words(line)), lambda ws: F.array_min(F.transform(ws, lambda w, i: F.xxhash64(w, *(F.get(ws, i + k) for k in range(1, WINDOW))))))
        return F.struct(hashes[0].alias("lowest"), line_key(line).alias("key"))

    # The lowest window outside the line itself is in one of the two lines that come first.
    first = F.slice(F.array_sort(F.array_distinct(F.transform(F.split("text", "\n"), lowest))), 1, 2)
    unlike = found.select("keys", first.alias("first")).select(F.explode("keys").alias("key"), "first").select(
        "key", F.get(F.filter("first", lambda x: x["key"] != F.col("key")), F.lit(0))["lowest"].alias("lowest")
    ).groupBy("key", "lowest").count().groupBy("key").agg(F.count("*").alias("unlike"), F.sum("count").alias("n"))
    return [r.key for r in unlike.where((F.col("unlike") >= least) & (2 * F.col("unlike") >= F.col("n"))).collect()]


def words_in_repeated_windows(windows: Column, size: int = WINDOW) -> Column:
    """How many words lie in windows that occur again, given the hash of the window at each word."""
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Bound to a name, or the sort would run again for each element.
    starts = F.transform(F.array(ordered), lambda s: F.filter(
        s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])
    ))[0]
    return F.aggregate(
        F.array_sort(F.transform(starts, lambda x: x["i"])),
        F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n")),
        lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(F.lit(size), at - seen["last"])).alias("n")),
        lambda seen: seen["n"],
    )


def clean_lines(docs: DataFrame, text_col: str = "text", least_words: int = 10, most_repeated: float = 0.2, least_text: float = 0.7) -> DataFrame:
    """Judge every document and remove its failing lines.

    Adds to the columns of ``docs`` one struct ``quality``: counts over the
    whole text (``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``), ``base_failed`` (under ``least_words`` words, or more
    than ``most_repeated`` of them in repeated runs of five), ``faults`` (how
    many lines broke each rule), ``text`` (the lines that passed) and ``kept``:
    false when ``base_failed`` or when less than ``least_text`` of the
    characters passed. Lines of a menu count as ``navigation``, recurring ones as
    ``boilerplate``. Recurring lines are counted when this is called.

    A null text counts as an empty one, which fails. Repeated rows are judged
    each; an empty table stays empty. A column named ``quality`` is replaced.
    """
    recurring = recurring_lines(docs, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    has_word = F.btrim("text", F.lit(SPACES)) != ""
    # Each step is a projection of its own: what a later one uses twice is worked out once.
    hashed = docs.select(F.struct(*(docs[c] for c in docs.columns if c != "quality")).alias("row"), text.alias("text")).withColumns({
        "words": split_words(F.col("text")),
        "lines": F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != ""),
    }).withColumns({"hashes": F.transform("words", lambda w: F.xxhash64(w)), "entries": F.transform("lines", menu_entry)}).withColumn(
        "menus", F.transform("entries", lambda e, i: e & F.forall(F.slice("entries", i + 1, MENU_LINES), lambda x: x) & (i + MENU_LINES <= F.size("entries")))
    )

    def fault(line: Column, i: Column) -> Column:
        in_menu = F.exists(F.array(*(F.coalesce(F.get("menus", i - k), F.lit(False)) for k in range(MENU_LINES))), lambda x: x)
        found = F.coalesce(line_fault(line), F.when(in_menu, "navigation"))
        return F.coalesce(found, F.when(line_key(line).isin(recurring), "boilerplate")) if recurring else found

    # Windows that would pass the end hash fewer words, so no two of them are equal.
    counted = hashed.withColumn(
        "windows", F.transform("hashes", lambda h, i: F.xxhash64(h, *(F.get("hashes", i + k) for k in range(1, WINDOW))))
    ).select(
        "row", "lines", F.transform("lines", lambda x, i: F.struct(x.alias("line"), fault(x, i).alias("fault"))).alias("judged_lines"),
        F.when(has_word, F.size("words")).otherwise(0).cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), words_in_repeated_windows(F.col("windows"))).otherwise(0).cast("long").alias("n_repeat_words"),
    )
    judged = counted.withColumns({
        "base_failed": (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words")),
        "passed": F.transform(F.filter("judged_lines", lambda x: x["fault"].isNull()), lambda x: x["line"]),
    })

    def broken(rule: str) -> Column:
        return F.size(F.filter("judged_lines", lambda x: x["fault"] == rule)).alias(rule)

    return judged.select("row.*", F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.struct(broken("punctuation"), broken("navigation"), broken("boilerplate")).alias("faults"),
        F.array_join("passed", "\n").alias("text"),
        (~F.col("base_failed") & (F.length(F.array_join("passed", "")) >= least_text * F.length(F.array_join("lines", "")))).alias("kept"),
    ).alias("quality"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document."""
    q = "quality."
    return clean_lines(read_documents(spark, tables_dir)).select(
        "doc_id", q + "n_words", q + "word_chars", q + "n_symbols", q + "n_dup_lines", q + "n_repeat_words", q + "base_failed", q + "kept",
        q + "faults", F.length(q + "text").cast("long").alias("kept_chars"),
    )


# The counts and the base rule in DuckDB SQL over the same table.
QUALITY_COUNTS_SQL = r"""
WITH t AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
w AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(text, chr(10)), lambda x: regexp_matches(x, '[^\x20\x09-\x0D]')) AS lines
    FROM t
),
g AS (SELECT doc_id, i, words[i:i + 4] AS gram FROM w, range(1, len(words) - 3) r(i)),
d AS (SELECT doc_id, i FROM g QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1),
r AS (SELECT doc_id, count(DISTINCT i + k) AS n FROM d, range(0, 5) o(k) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       length(text) - length(regexp_replace(text, '[#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(r.n, 0) AS n_repeat_words,
       len(words) < 10 OR 100 * coalesce(r.n, 0) > 20 * len(words) AS base_failed
FROM w LEFT JOIN r USING (doc_id)
"""
