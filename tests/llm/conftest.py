"""Rows with the odd cases that every operator has to take."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, id string"


def prose(seed: int, n: int) -> str:
    """Made-up words in sentences and lines."""
    rng = random.Random(seed)
    words = ["".join(rng.choice(["ka", "to", "ri", "né", "su", "mol"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return "".join(w + rng.choice([" "] * 12 + [". ", ",  ", "\n"]) for w in words).strip()


def odd_rows() -> list[tuple]:
    texts = [None, "", "  \n\t ", "one", "don't 12 <|endoftext|>", prose(1, 3000), prose(2, 60), prose(2, 60), "x" * 5000, "é漢🙂\n" * 30]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(None, prose(3, 40)), (6, prose(2, 60)), (6, prose(2, 60)), (-5, prose(4, 200))]
    # Columns whose names an operator might use itself.
    return [(i, t, "en", None, 0, "clash", "clash") for i, t in rows]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)
