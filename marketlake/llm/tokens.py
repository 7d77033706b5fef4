"""Exact, memoised encoding of text batches with a ``tokenizers`` vocabulary.

Byte-level BPE never merges across the start of a white-space run, so a text's
ids are those of its chunks, each a white-space run with the word after it,
laid end to end. Most chunks repeat, and each distinct one is encoded once per
task, many in one go: ids know how many bytes they stand for, which tells the
chunks apart again. Texts with white space outside ASCII, and all texts of vocabularies
that split differently, are encoded whole.
"""

from __future__ import annotations

import itertools
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketlake.llm.batches import SPACE, positions, text_bytes

# White space outside ASCII, where a text could be cut inside a run.
_OTHER_SPACES = r"[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# A chunk that can be encoded between others: white space, then a word.
_BETWEEN = r"^[\t-\r ]+[^\t-\r " + _OTHER_SPACES[1:-1] + "]+$"
# Chunks encoded in one go.
_TOGETHER = 100
# Chunks learned at once: the tokenizer's own results take far more memory than their ids.
_LEARNED = 20_000
# Text bytes to encode at once: larger slices repeat fewer chunks.
ENCODED_BYTES = 4 << 20
# Chunks and ids kept per task before the memory starts afresh.
_MOST_CHUNKS, _MOST_IDS = 400_000, 8_000_000


def vocabulary_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The file's JSON text, sent to tasks so that executors need no copy of it."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes columns of texts; keeps the ids of chunks it has seen.

    Tasks use it in a ``with`` block: Spark keeps workers for the tasks of later
    jobs, and chunks left behind would add to the memory that those jobs need.
    """

    def __init__(self, vocabulary: str):
        rules = json.loads(vocabulary)
        split = rules.get("pre_tokenizer") or {}
        self.chunked = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not rules.get("normalizer") and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in rules.get("added_tokens", []))
        )
        self.tokenizer = Tokenizer.from_str(vocabulary)
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        # A letter of a byte-level token stands for one byte; added tokens are plain text.
        self.widths = np.zeros(max(names.values()) + 1, np.int64)
        self.widths[list(names.values())] = [len(name) for name in names]
        for added in rules.get("added_tokens", []):
            self.widths[added["id"]] = len(added["content"].encode())
        self.forget()

    def __enter__(self) -> Encoder:
        return self

    def __exit__(self, *_: object) -> None:
        self.forget()

    def forget(self) -> None:
        """Drop the chunks seen, but not the vocabulary."""
        self.known: dict[bytes, int] = {}
        self.lengths: list[int] = []
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, chunks: list[bytes]) -> np.ndarray:
        """Number new chunks and note their lengths; returns their ids, end to end."""
        fit = pc.match_substring_regex(pa.array(chunks, pa.large_binary()).cast(pa.large_string()), _BETWEEN).to_pylist() if self.chunked else [False] * len(chunks)
        joined, alone = list(itertools.compress(chunks, fit)), [c for c, f in zip(chunks, fit, strict=True) if not f]
        texts = [b"".join(joined[i : i + _TOGETHER]).decode() for i in range(0, len(joined), _TOGETHER)]
        found = self.tokenizer.encode_batch_fast([*texts, *(c.decode() for c in alone)], add_special_tokens=False)
        ids = np.fromiter(itertools.chain.from_iterable(x.ids for x in found), np.uint32)
        ends = np.cumsum(self.widths[ids[: sum(map(len, found[: len(texts)]))]])
        last = np.searchsorted(ends, np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined))))
        self.known.update(zip([*joined, *alone], itertools.count(len(self.lengths))))
        self.lengths += np.diff(last, prepend=-1).tolist() + [len(x) for x in found[len(texts) :]]
        return ids

    def lookup(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each chunk of all texts its number in this memory, and the first chunk of each text."""
        data, bounds = text_bytes(column)
        if len(self.known) > _MOST_CHUNKS or len(self.ids) > _MOST_IDS:
            self.forget()
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
        cut = SPACE[data]
        cut[1:] &= ~cut[:-1]
        whole = pc.match_substring_regex(column.fill_null(""), _OTHER_SPACES).to_numpy(zero_copy_only=False) if self.chunked else np.ones(len(column), bool)
        for i in np.flatnonzero(whole):
            cut[bounds[i] : bounds[i + 1]] = False
        cut[bounds[bounds < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts, len(data)).astype(np.int64)
        chunks = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        distinct = chunks.dictionary.to_pylist()
        new = [c for c in distinct if c not in self.known]
        self.ids = np.concatenate([self.ids, *(self._learn(new[i : i + _LEARNED]) for i in range(0, len(new), _LEARNED))])
        known = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        return known[chunks.indices.to_numpy()], np.searchsorted(starts, bounds)

    def counts(self, column: pa.Array) -> np.ndarray:
        """The number of ids of each text."""
        chunks, first = self.lookup(column)
        ends = np.append(0, np.cumsum(np.array(self.lengths, np.int64)[chunks]))
        return np.diff(ends[first])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets between texts."""
        chunks, first = self.lookup(column)
        lengths = np.array(self.lengths, np.int64)
        at = np.cumsum(lengths) - lengths
        ends = np.append(0, np.cumsum(lengths[chunks]))
        return self.ids[positions(at[chunks], lengths[chunks])], ends[first]


_encoders: dict[int, Encoder] = {}


def encoder(vocabulary: str) -> Encoder:
    """The worker's encoder for a vocabulary, which stays loaded between tasks."""
    # A task has one core; threads for all cores of the machine would each hold memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary)
    return _encoders[key]
