"""Small documents that the tests build: words are made up."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 120) -> str:
    """Made-up words, so that no two texts share a passage by chance."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioulmnrst", k=draw.randint(3, 8))) for _ in range(n))


def rows_of(texts: list[str | None]) -> list[tuple]:
    return [(i, t, "en", "site", len(t) if t is not None else None) for i, t in enumerate(texts)]


@pytest.fixture()
def make_docs(spark):
    """Documents with the given texts, plus extra columns with names that the operators use themselves."""
    def make(texts: list[str | None]):
        rows = [(*row, "x", 1, 2) for row in rows_of(texts)]
        return spark.createDataFrame(rows, SCHEMA + ", row string, id long, class long")

    return make
