"""A hashed maximum-entropy language model for scoring texts.

A word's probability is that of its class after the words before it, times that
of the word within its class after the last word. The class is predicted by a
softmax whose weights are looked up by hash for the last word, for the two
before it on their own (skips), for the last pair and for a constant. Word
classes come from the company that words keep: hashed word buckets are clustered
by the frequent words they follow.

Within a class, a second softmax starts from the words' shares of the class and
has one weight for each pair of neighbours in the training texts, however rare.

Class weights are trained in rounds over disjoint parts of the training texts.
Each task makes gradient updates on its texts, starting from the weights of the
last round, and the tasks' weights are averaged, feature by feature. The best
weights of pairs follow from their counts.

Classes, word buckets and features grow with the vocabulary up to the bounds in
``Size``; frequent words and pairs are those with a fixed share of all tokens.
These go to every task. All other pairs are dealt out in a shuffle, where equal
ones meet and are counted and scored; counts of all other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.batches import materialize, mix, read_documents, slices, text_bytes, words

CONTEXTS = 64
ROUNDS = 2
# A word or pair is frequent when it makes at least this share of all tokens, so there are at most 2**20 of each.
FREQUENT_SHARE = 2.0**-20
# Taken off each pair's count, so that words not seen after the last one keep a share.
DISCOUNT = 0.75
# The token after a text's last word, and the one that stands before its first.
END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0)
_BATCH_TOKENS = 50_000
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Size:
    """How large a model is; the end token has the last class to itself."""

    classes: int
    buckets: int
    features: int

    @classmethod
    def of(cls, vocabulary: int) -> Size:
        """The size for a number of distinct tokens; buckets and features are powers of two."""
        bits = max(1, vocabulary).bit_length()
        return cls(min(24, max(6, bits - 8)), 1 << min(14, max(10, bits - 8)), 1 << min(16, max(12, bits - 5)))


class Lookup:
    """Places of 64-bit keys in a sorted array of well mixed ones, found by their leading bits."""

    def __init__(self, keys: np.ndarray):
        bits = len(keys).bit_length() + 2
        self.keys, self.shift = keys, np.uint64(64 - bits)
        self.starts = np.searchsorted(keys >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The index of each wanted key, or -1."""
        slot = (wanted >> self.shift).astype(np.int64)
        at, end, found = self.starts[slot], self.starts[slot + 1], np.full(len(wanted), -1)
        left = np.flatnonzero(at < end)
        while len(left):
            hit = self.keys[at[left]] == wanted[left]
            found[left[hit]] = at[left[hit]]
            left = left[~hit]
            at[left] += 1
            left = left[at[left] < end[left]]
        return found


def gather(rows: DataFrame) -> dict[str, np.ndarray]:
    """The columns of a bounded result, brought here as Arrow batches and never as rows."""
    found = rows.toArrow()
    return {name: found.column(name).to_numpy() for name in found.column_names}


def tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-case words with an end after each text, and where texts begin."""
    found = words(*text_bytes(part.column("text")), lower=True)
    return np.insert(found.hashes, found.first[1:], END), found.first + np.arange(len(found.first))


def history(stream: np.ndarray, first: np.ndarray, back: int) -> np.ndarray:
    """For each token the one ``back`` places before it in its text, or START."""
    out = np.full(len(stream), START)
    out[back:] = stream[:-back]
    for i in range(back):
        at = first[:-1] + i
        out[at[at < first[1:]]] = START
    return out


def features(stream: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """The hashed features of every token, one column each; feature 0 is the constant."""
    last, skip, far = (history(stream, first, back) for back in (1, 2, 3))
    keys = [last, skip + np.uint64(1), far + np.uint64(2), last * np.uint64(31) + mix(skip)]
    hashed = [(mix(k + np.uint64(i)) % np.uint64(n - 1)).astype(np.int64) + 1 for i, k in enumerate(keys)]
    return np.column_stack([np.zeros(len(stream), np.int64), *hashed])


def class_log_probabilities(weights: np.ndarray, active: np.ndarray) -> np.ndarray:
    """The log probability of each class for every token, one row per token."""
    scores = np.take(weights, active[:, 0], axis=0)
    for column in active.T[1:]:
        scores += np.take(weights, column, axis=0)
    scores = np.ascontiguousarray(scores.T)
    scores -= scores.max(axis=0)
    scores -= np.log(np.exp(scores).sum(axis=0))
    return scores.T


def word_classes(stream: np.ndarray, classes: np.ndarray, size: Size) -> np.ndarray:
    """Class numbers of words; the end token is a class of its own, the last."""
    return np.where(stream == END, size.classes - 1, classes[(stream % np.uint64(size.buckets)).astype(np.int64)])


def cluster(profiles: np.ndarray, n: int, steps: int = 25) -> np.ndarray:
    """Put rows of counts into ``n`` clusters of similar direction (spherical k-means)."""
    weight = profiles.sum(axis=1)
    scaled = np.sqrt(profiles + 0.01 * profiles.sum(axis=0) / max(1.0, profiles.sum()))
    scaled /= np.linalg.norm(scaled, axis=1, keepdims=True) + 1e-12
    centres = [scaled[weight.argmax()]]
    while len(centres) < n:  # the heaviest row that no centre is near to
        centres.append(scaled[(weight * (1 - (scaled @ np.array(centres).T).max(axis=1).clip(0, 1))).argmax()])
    centres = np.array(centres)
    for _ in range(steps):
        own = (scaled @ centres.T).argmax(axis=1)
        for k in range(n):
            if (own == k).any():
                centres[k] = np.average(scaled[own == k], axis=0, weights=weight[own == k] + 1e-9)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-12
    return own


@dataclass
class Model:
    size: Size
    frequent: Lookup
    counts: np.ndarray  # of the frequent words
    classes: np.ndarray
    class_totals: np.ndarray  # each class's tokens, smoothed
    weights: np.ndarray
    pairs: Lookup  # frequent pairs of neighbours
    pair_weights: np.ndarray  # and a last 0 for all others
    log_sums: np.ndarray  # for each last word and class, the log of the sum over the class
    seen: np.ndarray  # and how many tokens of the class came after the word
    train_tokens: int
    vocabulary: int

    def log_within(self, own: np.ndarray, at: np.ndarray, last: np.ndarray) -> np.ndarray:
        """What the last word adds to the log of each word's share of its class.

        ``own`` are the classes; ``at`` and ``last`` come from ``neighbours``.
        """
        return self.pair_weights[self.pairs.find(pair_keys(last, at, len(self.counts)))] - self.log_sums[last, own]


def neighbours(stream: np.ndarray, first: np.ndarray, frequent: Lookup) -> tuple[np.ndarray, np.ndarray]:
    """Each token's place among the frequent words (-1: none) and that of the one before it.

    After the frequent words come two more places for the latter: the start of a text, and any rare word.
    """
    at, n = frequent.find(stream), len(frequent.keys)
    last = np.full(len(at), n)
    last[1:] = np.where(at[:-1] >= 0, at[:-1], n + 1)
    last[first[:-1]] = n
    return at, last


def pair_keys(last: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    return mix((last * (n + 1) + at).astype(np.uint64))


def count_words(texts: DataFrame) -> DataFrame:
    """Each token of the texts, by hash, with its count."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                found, n = np.unique(tokens(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def learn_classes(texts: DataFrame, contexts: np.ndarray, size: Size) -> np.ndarray:
    """Cluster word buckets by which of the ``contexts`` words stand before them."""
    known = Lookup(np.sort(contexts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size.buckets * CONTEXTS, np.int64)
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                stream, first = tokens(part)
                bucket = (stream % np.uint64(size.buckets)).astype(np.int64)
                places = (known.find(stream) + 1).astype(np.uint64)
                for back in (1, 2):
                    before = history(places, first, back).astype(np.int64)
                    seen += np.bincount((bucket * CONTEXTS + before - 1)[before > 0], minlength=len(seen))
        cell = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(seen[cell])], names=["cell", "n"])

    cells = gather(texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")))
    profiles = np.zeros(size.buckets * CONTEXTS)
    profiles[cells["cell"]] = cells["n"]
    return cluster(profiles.reshape(size.buckets, CONTEXTS), size.classes - 1)


def update(weights: np.ndarray, squares: np.ndarray, active: np.ndarray, target: np.ndarray, rate: float) -> None:
    """One gradient step on a batch of tokens, scaled per weight by its past gradients."""
    error = np.exp(class_log_probabilities(weights, active).T)
    error[target, np.arange(len(target))] -= 1
    used = active[:, 1:].ravel(order="F")  # without the constant, which every token has
    touched = np.flatnonzero(np.bincount(used))
    step = np.empty((len(touched) + 1, len(error)), np.float32)
    step[0] = error.sum(axis=1)
    for k, of_class in enumerate(error):
        step[1:, k] = np.bincount(used, np.tile(of_class, active.shape[1] - 1))[touched]
    touched = np.append(0, touched)
    squares[touched] += step**2
    weights[touched] -= rate * step / np.sqrt(squares[touched] + 1e-8)


def train_round(texts: DataFrame, weights: np.ndarray, classes: np.ndarray, size: Size, rate: float) -> np.ndarray:
    """Gradient updates by every task on its texts, then the mean of their weights.

    A feature's mean counts each task by how often it saw the feature.
    """
    start = texts.sparkSession.sparkContext.broadcast((weights, classes))
    columns = [f"w{k}" for k in range(size.classes)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, own_classes = start.value
        own, squares, seen = before.copy(), np.zeros_like(before), np.zeros(size.features, np.int64)
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                stream, first = tokens(part)
                active, target = features(stream, first, size.features), word_classes(stream, own_classes, size)
                for at in range(0, len(stream), _BATCH_TOKENS):
                    update(own, squares, active[at : at + _BATCH_TOKENS], target[at : at + _BATCH_TOKENS], rate)
                seen += np.bincount(active.ravel(), minlength=size.features)
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used]), *(pa.array(own[used, k]) for k in range(size.classes))], names=["feature", "n", *columns])

    mean = gather(texts.select("text").mapInArrow(learn, "feature long, n long, " + ", ".join(f"{c} float" for c in columns)).groupBy("feature").agg(
        *((F.sum(F.col("n") * F.col(c)) / F.sum("n")).alias(c) for c in columns)
    ))
    new = weights.copy()
    new[mean["feature"]] = np.column_stack([mean[c] for c in columns])
    return new


def deal(part: np.ndarray, parts: int, *columns: np.ndarray) -> list[pa.ListArray]:
    """Deal values out to ``parts`` lists; ``part`` says where each goes."""
    order = np.argsort(part.astype(np.uint16), kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(part, minlength=parts))).astype(np.int32)
    return [pa.ListArray.from_arrays(ends, column[order]) for column in columns]


def number_of_parts(n_tokens: int) -> int:
    """Parts that pairs are dealt out to, so that a task holds about two million tokens at once."""
    return min(1 << 16, 1 + (n_tokens >> 21))


def flat(table: pa.Table, name: str) -> np.ndarray:
    """All values of a column of lists, end to end."""
    return pa.chunked_array([chunk.flatten() for chunk in table.column(name).chunks], table.schema.field(name).type.value_type).to_numpy()


def same(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts equal keys together, where each run of them starts, and its length."""
    # Sorting the keys' leading bits with their places behind them takes a fraction of argsort's time.
    mixed, places = mix(keys.view(np.uint64)), np.uint64((1 << len(keys).bit_length()) - 1)
    packed = np.sort(mixed & ~places | np.arange(len(keys), dtype=np.uint64))
    order = (packed & places).astype(np.int64)
    ordered = keys[order]
    new = ordered[1:] != ordered[:-1]
    for i in np.flatnonzero(new & ((packed[1:] ^ packed[:-1]) <= places)):  # different keys with the same leading bits
        run = slice(*np.searchsorted(packed, [packed[i] & ~places, packed[i] | places]) + np.array([0, 1]))
        order[run] = order[run][np.argsort(keys[order[run]], kind="stable")]
        ordered[run] = keys[order[run]]
    new = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(np.append(True, new)[: len(keys)])
    return order, starts, np.diff(np.append(starts, len(keys)))


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def count_pairs(texts: DataFrame, frequent: Lookup, classes: np.ndarray, size: Size, total: int) -> DataFrame:
    """Count what follows each frequent word or the start of a text.

    Rows with ``follower`` -1 tell how many tokens (``n``) of a class came after
    ``last``, and in how many different pairs. Other rows are the frequent pairs,
    with the place of the word that follows.
    """
    parts, width, least = number_of_parts(total), len(frequent.keys) + 1, FREQUENT_SHARE * total
    sent = texts.sparkSession.sparkContext.broadcast((frequent, word_classes(frequent.keys, classes, size), classes))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, _, classes = sent.value
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                stream, first = tokens(part)
                at, last = neighbours(stream, first, known)
                common, rare = (at >= 0) & (last < width), (at < 0) & (last < width)
                cell, n = np.unique(last[common] * width + at[common], return_counts=True)
                pair = mix(stream[rare] + mix(last[rare].astype(np.uint64)))
                group = last[rare] * size.classes + word_classes(stream[rare], classes, size)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(parts, dtype=np.int32)), *deal((mix(cell.astype(np.uint64)) % np.uint64(parts)).astype(np.int64), parts, cell, n),
                    *deal((pair % np.uint64(parts)).astype(np.int64), parts, pair.view(np.int64), group),
                ], names=["part", "cell", "n", "pair", "of"])

    def count(table: pa.Table) -> pa.Table:
        cell, pair, own = flat(table, "cell"), flat(table, "pair"), sent.value[1]
        order, starts, _ = same(cell)
        cell, n = cell[order][starts], sums(flat(table, "n")[order], starts)
        order, starts, n_rare = same(pair)
        last, follower = cell // width, cell % width
        group, of_all = np.append(last * size.classes + own[follower], flat(table, "of")[order][starts]), np.append(n, n_rare)
        order, starts, pairs = same(group)
        group, often = group[order][starts], n >= least
        return pa.table({
            "last": np.append(group // size.classes, last[often]), "class": np.append(group % size.classes, own[follower[often]]),
            "follower": np.append(np.full(len(group), -1), follower[often]), "n": np.append(sums(of_all[order], starts), n[often]),
            "pairs": np.append(pairs, np.ones(often.sum(), np.int64)),
        })

    dealt = texts.select("text").mapInArrow(read, "part int, cell array<long>, n array<long>, pair array<long>, of array<long>")
    counted = materialize(dealt.groupBy("part").applyInArrow(count, "last long, class long, follower long, n long, pairs long"))
    return counted.groupBy("last", "class", "follower").agg(F.sum("n").alias("n"), F.sum("pairs").alias("pairs"))


def fit_pairs(group: np.ndarray, n: np.ndarray, seen: np.ndarray, share: np.ndarray, rest: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The best weights of pairs, and for each group the log of its sum over the class.

    A group is a last word with a class: ``seen`` is how often that class came,
    ``n`` how often the pair's word did, ``share`` the word's share of its class.
    Each count is lowered by ``DISCOUNT``, and what no pair claims is spread by share;
    ``rest`` is that amount, needed if ``n`` lacks some of a group's pairs. The softmax
    that gives every word just this much has its weights in closed form.
    """
    log_sums = np.zeros(int(group.max(initial=-1)) + 1)
    if rest is None:
        rest = seen - np.bincount(group, n - DISCOUNT, len(log_sums))[group]
    log_sums[group] = np.log(seen / rest)
    return np.log1p((n - DISCOUNT) / (rest * share)), log_sums


def learn_pairs(pairs: DataFrame, counts: np.ndarray, class_totals: np.ndarray) -> tuple[Lookup, np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the frequent pairs; for each last word and class the log of the sum over the class and the tokens seen."""
    found = gather(pairs)
    last, own, follower, n = (found[c] for c in ("last", "class", "follower", "n"))
    is_pair = follower >= 0
    seen, rest = (np.zeros((len(counts) + 2, len(class_totals)), np.float32) for _ in range(2))
    seen[last[~is_pair], own[~is_pair]] = n[~is_pair]
    rest[last[~is_pair], own[~is_pair]] = DISCOUNT * found["pairs"][~is_pair]
    log_sums = np.log(np.divide(seen, rest, out=np.ones_like(seen), where=rest > 0))
    last, own, follower = last[is_pair], own[is_pair], follower[is_pair]
    weights, _ = fit_pairs(np.arange(len(last)), n[is_pair], seen[last, own], (counts[follower] + 0.5) / class_totals[own], rest[last, own])
    keys = pair_keys(last, follower, len(counts))
    order = np.argsort(keys)
    return Lookup(keys[order]), np.append(weights[order], 0), log_sums, seen


def train(texts: DataFrame, vocabulary: DataFrame, rounds: int = ROUNDS, rate: float = 0.15) -> Model:
    """Fit the model to a column ``text``, whose counted words are ``vocabulary``."""
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = Size.of(distinct)
    common = gather(vocabulary.where(F.col("n") >= F.lit(FREQUENT_SHARE * total)))
    hashes, counts = common["word"].view(np.uint64), common["n"]
    order = np.argsort(hashes)
    frequent, counts = Lookup(hashes[order]), counts[order]
    weights, classes = np.zeros((size.features, size.classes), np.float32), np.zeros(size.buckets, np.int64)
    if total:
        classes = learn_classes(texts, frequent.keys[np.argsort(-counts, kind="stable")[:CONTEXTS]], size)
        share = F.pmod(F.xxhash64("text"), F.lit(rounds))
        for turn in range(rounds):
            weights = train_round(texts.where(share == turn), weights, classes, size, rate)
    # 2**64 is a multiple of the buckets, so signed and unsigned hashes share them.
    sums = gather(vocabulary.groupBy((F.col("word") == int(END.view(np.int64))).alias("end"), F.pmod("word", F.lit(size.buckets)).alias("bucket")).agg(F.sum("n").alias("n"), F.count("*").alias("words")))
    own = np.where(sums["end"], size.classes - 1, classes[sums["bucket"]])
    totals = np.bincount(own, sums["n"], size.classes) + 0.5 * (np.bincount(own, sums["words"], size.classes) + 1)
    pairs = learn_pairs(count_pairs(texts, frequent, classes, size, total), counts, totals)
    return Model(size, frequent, counts, classes, totals, weights, *pairs, int(total), int(distinct))


def score_classes(rows: DataFrame, model: Model) -> DataFrame:
    """Score what every task can: classes, frequent words and frequent pairs.

    All other pairs are dealt out in lists, equal ones to the same part, and those
    after a rare word by that word. ``doc`` holds the rows of texts themselves.
    """
    sent, parts, width = rows.sparkSession.sparkContext.broadcast(model), number_of_parts(model.train_tokens), len(model.counts) + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, n_rows = sent.value, 0
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                stream, first = tokens(part)
                owner = np.repeat(np.arange(part.num_rows), np.diff(first))
                own, (at, last) = word_classes(stream, m.classes, m.size), neighbours(stream, first, m.frequent)
                active, likely = features(stream, first, m.size.features), np.empty(len(stream))
                for i in range(0, len(stream), _BATCH_TOKENS):
                    to = slice(i, i + _BATCH_TOKENS)
                    likely[to] = class_log_probabilities(m.weights, active[to])[np.arange(len(own[to])), own[to]]
                common = at >= 0
                often = common & (last < width)
                often[often] = m.pairs.find(pair_keys(last[often], at[often], len(m.counts))) >= 0
                likely[often] += m.log_within(own[often], at[often], last[often])
                likely = likely / np.log(10) - np.log10(m.class_totals)[own]
                base = (TaskContext.get().partitionId() << 33) + n_rows
                n_rows += part.num_rows
                doc = pa.StructArray.from_arrays([
                    pa.array(base + np.arange(part.num_rows)), part.column("id"), part.column("trains"), pa.array(np.diff(first)),
                    pa.array(np.bincount(owner, likely, part.num_rows).astype(float)),
                    pa.array(np.bincount(owner[common], np.log10(m.counts[at[common]] + 0.5), part.num_rows).astype(float)),
                    pa.array(np.bincount(owner[common], minlength=part.num_rows)),
                ], names=["row", "id", "trains", "n_tokens", "of_model", "of_counts", "known"])
                row = (2 * owner + part.column("trains").to_numpy(zero_copy_only=False)[owner]).astype(np.int32)
                plain, other = common & (last < width) & ~often, ~common | (last >= width)
                cell = last[plain] * width + at[plain]
                after_known = last[other] < width
                before = np.where(after_known, last[other].astype(np.uint64), history(stream, first, 1)[other])
                key = mix(before + np.where(after_known, stream[other], np.uint64(0)))
                to = int(base % parts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(parts, dtype=np.int32)), pa.array(np.full(parts, base)),
                    *deal((mix(cell.astype(np.uint64)) % np.uint64(parts)).astype(np.int64), parts, cell, row[plain]),
                    *deal((key % np.uint64(parts)).astype(np.int64), parts, before.view(np.int64), stream[other].view(np.int64), row[other]),
                    pa.ListArray.from_arrays(np.where(np.arange(parts + 1) > to, part.num_rows, 0).astype(np.int32), doc),
                ], names=["part", "base", "cell", "cell_row", "last", "word", "word_row", "doc"])

    return rows.mapInArrow(read, "part int, base long, cell array<long>, cell_row array<int>, last array<long>, word array<long>, word_row array<int>, "
                           "doc array<struct<row long, id long, trains boolean, n_tokens long, of_model double, of_counts double, known long>>")


def score_pairs(dealt: DataFrame, model: Model) -> DataFrame:
    """Count the pairs dealt out by ``score_classes`` in the training texts and score them.

    After a last word, a word of a class has the probability ``claimed`` + ``spread`` * its
    share of the class. Rows with a ``word`` are tokens of rare words, whose shares are not known
    here; their ``claimed`` is times the class's total. Other rows add to the sums of a text.
    """
    sent, width, n_classes = dealt.sparkSession.sparkContext.broadcast(model), len(model.counts) + 1, model.size.classes

    def rows_of(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
        """The row of each token, and whether it trains."""
        lengths = np.concatenate([chunk.value_lengths().to_numpy() for chunk in table.column(name).chunks])
        row = flat(table, name)
        return np.repeat(table.column("base").to_numpy(), lengths) + (row >> 1), row & 1

    def shares(n: np.ndarray, seen: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        some = np.maximum(seen, 1)
        return np.where(n > 0, n - DISCOUNT, 0) / some, np.where(seen > 0, rest / some, 1)

    def count(table: pa.Table) -> pa.Table:
        m = sent.value
        row, trains = rows_of(table, "cell_row")
        cell = flat(table, "cell")
        order, starts, lengths = same(cell)
        cell, n = cell[order][starts], sums(trains[order], starts)
        last, at = cell // width, cell % width
        own = word_classes(m.frequent.keys[at], m.classes, m.size)
        claimed, spread = shares(n, m.seen[last, own], m.seen[last, own] * np.exp(-m.log_sums[last, own]))
        by_row, adds = [row[order]], [np.repeat(np.log10(claimed * m.class_totals[own] / (m.counts[at] + 0.5) + spread), lengths)]

        row, trains = rows_of(table, "word_row")
        last, word = flat(table, "last").view(np.uint64), flat(table, "word").view(np.uint64)
        order, starts, lengths = same(mix(word + mix(last)))
        last, word, n = last[order][starts], word[order][starts], sums(trains[order], starts)
        own, at = word_classes(word, m.classes, m.size), m.frequent.find(word)
        # All tokens after a rare word are here, so its groups are counted now.
        by_group, first, pairs = same(mix(last + mix(own.astype(np.uint64))))
        seen = np.empty(len(n))
        rest = np.empty(len(n))
        seen[by_group] = np.repeat(sums(n[by_group], first), pairs)
        rest[by_group] = np.repeat(DISCOUNT * sums((n[by_group] > 0).astype(np.int64), first), pairs)
        known = last < width
        place = last[known].astype(np.int64)
        seen[known] = m.seen[place, own[known]]
        rest[known] = seen[known] * np.exp(-m.log_sums[place, own[known]])
        claimed, spread = shares(n, seen, rest)
        claimed *= m.class_totals[own]
        row, common = row[order], np.repeat(at >= 0, lengths)
        by_row.append(row[common])
        adds.append(np.repeat(np.log10(claimed[at >= 0] / (m.counts[at[at >= 0]] + 0.5) + spread[at >= 0]), lengths[at >= 0]))

        by_row, adds = np.concatenate(by_row), np.concatenate(adds)
        order, starts, _ = same(by_row)
        docs = pa.Table.from_batches([pa.RecordBatch.from_struct_array(chunk.flatten()) for chunk in table.column("doc").chunks])
        rare = pa.table({
            "row": row[~common], "word": np.repeat(word, lengths)[~common].view(np.int64),
            "claimed": np.repeat(claimed, lengths)[~common].astype(np.float32), "spread": np.repeat(spread, lengths)[~common].astype(np.float32),
        })
        found = pa.concat_tables([docs, pa.table({"row": by_row[order][starts], "of_model": sums(adds[order], starts)}), rare], promote_options="default")
        return found.select(["row", "id", "trains", "n_tokens", "of_model", "of_counts", "known", "word", "claimed", "spread"])

    return dealt.groupBy("part").applyInArrow(
        count, "row long, id long, trains boolean, n_tokens long, of_model double, of_counts double, known long, word long, claimed float, spread float"
    )


def score(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the rows where ``trains`` holds and score all rows.

    Returns per row the id, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (the
    log10 probability by word frequencies alone, half a count added to each word
    and to the unknown) and ``score`` (by the model). Both are proper
    probabilities: each class keeps half a count for its unknown words.

    A null text is empty and has one token, the end. Repeated rows are scored
    each. With no training rows, every word is unknown. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    texts = rows.where("trains").select("text")
    vocabulary = materialize(count_words(texts))
    model = train(texts, vocabulary)
    scored = materialize(score_pairs(score_classes(rows, model), model))
    # A rare word's count comes by a join, for its own score and for what the last word adds.
    rare = scored.where("word is not null").select("row", "word", "claimed", "spread").join(vocabulary, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("of_counts"), F.count("n").alias("known"),
        F.sum(F.log10(F.col("claimed") / (F.coalesce("n", F.lit(0)) + 0.5) + F.col("spread"))).alias("of_model"),
    )
    whole = scored.where("word is null").select("row", "id", "trains", "n_tokens", "of_counts", "known", "of_model").unionByName(rare, allowMissingColumns=True)
    summed = whole.groupBy("row").agg(
        F.max("id").alias("id"), F.max("trains").alias("trains"), F.max("n_tokens").alias("n_tokens"), *(F.sum(c).alias(c) for c in ("of_counts", "known", "of_model"))
    )
    return summed.select(
        F.col("id").alias(id_col), (~F.col("trains")).alias("held_out"), "n_tokens", F.col("known").alias("n_known"),
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("of_counts") - F.col("n_tokens") * float(np.log10(model.train_tokens + 0.5 * (model.vocabulary + 1)))).alias("base_score"),
        (F.col("of_counts") + F.col("of_model")).alias("score"),
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by a model of four fifths of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score(read_documents(spark, tables_dir), fold != 1)
