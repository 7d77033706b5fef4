"""Language identification by fusing several kinds of evidence.

For each language the log-probabilities of four sources are added, as Bayes'
rule does for independent evidence:

- the text, by how often each hashed word occurs in texts declared to be in the
  language;
- the declared markup language, by how often texts that read as language A are
  declared as B;
- the address suffix, and
- the host, by the languages found on them. A host with few documents leans on
  its suffix, and a suffix with few on all documents.

All tables come from grouped aggregation over the whole corpus. Every declared
language with enough words is learned, however small its share. Word counts are
held in a fixed number of buckets, so the model grows with the languages only.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.batches import Words, materialize, read_documents, slices, text_bytes, words

BUCKETS = 1 << 16
# Words that a declared language needs to be learned: with fewer, one page would make a language.
LEAST_WORDS = 300
# Should more names than this be declared, those with the most words are learned.
MOST_LANGUAGES = 1000
# Word likelihoods held at once, one for each word and language.
_CELLS = 1 << 22
# Documents of a suffix or host that weigh as much as the level above it.
PRIOR_DOCUMENTS = 20.0
# Parts that the documents of a host are dealt into where they are shuffled.
HOST_PARTS = 16


@dataclass
class Evidence:
    """What each document offers: columns or expressions, null where unknown."""

    text: Column
    declared: Column
    host: Column
    suffix: Column

    @classmethod
    def of_pages(cls) -> Evidence:
        """Web pages: the markup's ``lang`` attribute and the address."""
        host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]+)", 1))
        declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
        body = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
        return cls(body, F.nullif(declared, F.lit("")), F.nullif(host, F.lit("")), F.nullif(F.substring_index(host, ".", -1), F.lit("")))


def _bucket_words(part: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    found = words(*text_bytes(part.column("text")), lower=True)
    return found, (found.hashes % np.uint64(BUCKETS)).astype(np.int64)


def learn_words(seen: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages learned and each word bucket's log-probability in them, as bucket by language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, buckets = _bucket_words(part)
                names = part.column("declared").dictionary_encode()
                own = names.indices.to_numpy(zero_copy_only=False)[found.rows].astype(np.int64)
                keys, n = np.unique(own * BUCKETS + buckets, return_counts=True)
                yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(keys // BUCKETS)), pa.array(keys % BUCKETS), pa.array(n)], names=["declared", "bucket", "n"])

    counted = materialize(seen.where("declared is not null").mapInArrow(count, "declared string, bucket long, n long").groupBy("declared", "bucket").agg(F.sum("n").alias("n")))
    totals = counted.groupBy("declared").agg(F.sum("n").alias("words")).where(F.col("words") >= LEAST_WORDS)
    languages = sorted(r.declared for r in totals.orderBy(F.desc("words"), "declared").limit(MOST_LANGUAGES).collect())
    logs = np.zeros((BUCKETS, len(languages)), np.float32)
    for at in range(0, len(languages), 16):  # a few at a time, to hold few rows at once
        names = languages[at : at + 16]
        found = counted.where(F.col("declared").isin(names)).select(F.array_position(F.lit(names), F.col("declared")).alias("i"), "bucket", "n").toPandas()
        counts = np.zeros((BUCKETS, len(names)))
        counts[found["bucket"], found["i"] - 1] = found["n"]
        # Half a count for every bucket, but never more than a quarter of the words seen:
        # else a small language would be as likely as any for text that is in none.
        counts += np.minimum(0.5, counts.sum(axis=0) / 4 / BUCKETS)
        logs[:, at : at + 16] = np.log(counts / counts.sum(axis=0))
    return languages, logs


def text_likelihoods(logs: np.ndarray, buckets: np.ndarray, rows: np.ndarray, n_texts: int) -> np.ndarray:
    """The log-probability of each text in each language; ``rows`` names each word's text, in order."""
    sums = np.zeros((n_texts, logs.shape[1]))
    step = max(1, _CELLS // logs.shape[1])
    for at in range(0, len(buckets), step):
        own = rows[at : at + step]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        sums[own[first]] += np.add.reduceat(logs[buckets[at : at + step]], first, axis=0, dtype=np.float64)
    return sums


def _per_language(counts: DataFrame, keys: list[str], n: int) -> DataFrame:
    """For each value of the keys, an array with the documents of each language."""
    found = counts.groupBy(*keys, "language").agg(F.sum("n").cast("double").alias("n")).groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("language", "n"))).alias("of")
    )
    return found.select(*keys, F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(F.col("of")[i.cast("long")], F.lit(0.0))).alias("found"))


def _lean(found: str, on: Column) -> Column:
    """Shares of each language, leaning on those one level up."""
    total = F.aggregate(found, F.lit(0.0), lambda a, b: a + b) + PRIOR_DOCUMENTS
    return F.zip_with(found, on, lambda n, p: (n + PRIOR_DOCUMENTS * p) / total)


def identify(docs: DataFrame, evidence: Evidence, least_confidence: float = 0.5, least_fit: float = -1.0) -> DataFrame:
    """Add a struct ``identified`` with the language of every row.

    Its fields are ``language``, its probability ``confidence``, ``fit`` and
    ``accepted``. ``fit`` compares the text with words drawn evenly from all
    buckets: the mean log-likelihood ratio of its words, with ten neutral words
    added so that a short text is not judged by a rare word. Text in no known
    language falls well below 0. A row is accepted when it has a word,
    ``confidence`` reaches ``least_confidence`` and ``fit`` ``least_fit``.

    Null and empty texts have no word and are not accepted; their language comes
    from the other evidence. Null evidence of any kind says nothing. When no
    declared language has enough words, nothing can be learned: ``language`` is null and no row
    is accepted. Repeated rows are judged alike. An existing column named
    ``identified`` is replaced.
    """
    text = F.coalesce(evidence.text, F.lit("")).alias("text")
    beside = evidence.declared.alias("declared"), evidence.host.alias("host"), evidence.suffix.alias("suffix")
    whole = F.struct(*(docs[c] for c in docs.columns if c != "identified")).alias("row")
    hashable = [docs[c] for c in docs.columns if "map<" not in docs.schema[c].dataType.simpleString()]
    rows = docs.select(whole, *beside, F.pmod(F.xxhash64(*hashable), F.lit(HOST_PARTS)).cast("int").alias("part"))
    languages, logs = learn_words(docs.select(text, beside[0]))
    if not languages:
        nothing = F.struct(F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"), F.lit(0.0).alias("fit"), F.lit(False).alias("accepted"))
        return rows.select("row.*", nothing.alias("identified"))
    n = len(languages)
    model = docs.sparkSession.sparkContext.broadcast(logs)

    def likelihoods(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        found, buckets = _bucket_words(part)
        return text_likelihoods(model.value, buckets, found.rows, part.num_rows), found.counts

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                of_text, counts = likelihoods(part)
                language = np.where(counts > 0, of_text.argmax(axis=1), -1)
                yield pa.RecordBatch.from_arrays([part.column("declared"), part.column("host"), part.column("suffix"), pa.array(language)], names=["declared", "host", "suffix", "language"])

    counts = materialize(
        docs.select(text, *beside).mapInArrow(read, "declared string, host string, suffix string, language long")
        .where("language >= 0").groupBy("declared", "host", "suffix", "language").agg(F.count("*").alias("n"))
    )
    overall = np.full(n, 1.0)
    for language, seen in counts.groupBy("language").agg(F.sum("n")).collect():
        overall[language] += seen
    everywhere = F.array(*(F.lit(float(p)) for p in overall / overall.sum()))
    suffixes = _per_language(counts, ["suffix"], n).select(
        F.col("suffix").alias("known_suffix"), F.when(F.col("suffix").isNull(), everywhere).otherwise(_lean("found", everywhere)).alias("of_suffix")
    )
    hosts = _per_language(counts, ["host", "suffix"], n).join(suffixes, F.col("suffix").eqNullSafe(F.col("known_suffix"))).select(
        F.col("host").alias("known_host"), "known_suffix", F.when(F.col("host").isNull(), F.col("of_suffix")).otherwise(_lean("found", F.col("of_suffix"))).alias("prior")
    )
    # Written, so that Spark knows their size: texts are shuffled only where hosts are too many to broadcast,
    # and then the documents of one host are dealt into several parts.
    hosts = materialize(hosts).select("*", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("known_part"))
    declared = materialize(_per_language(counts, ["declared"], n).where("declared is not null").select(
        F.col("declared").alias("known_declared"),
        F.zip_with("found", F.array(*(F.lit(float(x)) for x in overall)), lambda a, b: (a + 0.5) / (b + 0.5)).alias("of_declared"),
    ))
    of_host = F.col("host").eqNullSafe(F.col("known_host")) & F.col("suffix").eqNullSafe(F.col("known_suffix")) & (F.col("part") == F.col("known_part"))
    known = F.struct(F.coalesce("prior", everywhere).alias("prior"), F.coalesce("of_declared", F.array_repeat(F.lit(1.0), n)).alias("of_declared"), "row")
    beyond = f"known_{uuid.uuid4().hex}"  # no column of the documents has this name
    # The text is read off the row again, so that no shuffle carries it twice.
    joined = rows.join(hosts, of_host, "left").join(declared, F.col("declared") == F.col("known_declared"), "left").select("row.*", known.alias(beyond)).select(
        text, f"{beyond}.*"
    )

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                of_text, counts = likelihoods(part)
                others = [np.log(part.column(c).flatten().to_numpy().reshape(-1, n)) for c in ("prior", "of_declared")]
                score = of_text + sum(others)
                best = score.argmax(axis=1)
                at = np.arange(len(best))
                confidence = 1 / np.exp(score - score[at, best][:, None]).sum(axis=1)
                fit = (of_text[at, best] + counts * np.log(BUCKETS)) / (counts + 10)
                accepted = (counts > 0) & (confidence >= least_confidence) & (fit >= least_fit)
                found = pa.StructArray.from_arrays([pa.array([languages[i] for i in best], pa.string()), pa.array(confidence), pa.array(fit), pa.array(accepted)], names=["language", "confidence", "fit", "accepted"])
                yield pa.RecordBatch.from_arrays([part.column("row"), found], names=["row", "identified"])

    schema = T.StructType([rows.schema["row"], T.StructField("identified", T.StructType.fromDDL("language string, confidence double, fit double, accepted boolean"))])
    return joined.mapInArrow(fuse, schema).select("row.*", "identified")


def of_documents() -> Evidence:
    """Documents: the declared language and, for the host, the source."""
    return Evidence(F.col("text"), F.col("lang"), F.col("source"), F.lit(None).cast("string"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, whose language is accepted."""
    return identify(docs, of_documents()).where("identified.accepted").select(*(F.col(f"`{c}`") for c in docs.columns))


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document and whether it is accepted."""
    return identify(read_documents(spark, tables_dir), of_documents()).select(
        "doc_id", "identified.language", F.col("lang").alias("declared"), "identified.confidence", "identified.fit", F.col("identified.accepted").alias("kept")
    )
