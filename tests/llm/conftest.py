"""Small made-up documents with the odd rows that every operator must handle."""

from __future__ import annotations

import pytest
from samples import invented_text

SCHEMA = "doc_id bigint, text string, lang string, id string, node string, n_words int, path string"


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with nulls, empty and very long texts, repeated rows and columns whose names may clash."""
    base = [invented_text(i, 60) for i in range(12)]
    texts = [*base, base[0], base[1] + " extra", None, "", "\n\n", "one two", "one  two", "é漢字🙂 " * 3, invented_text(99, 20_000), "x" * 30_000]
    rows = [(i, t, "xx" if i % 2 else None, "a", "b", 1, "c") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, base[5], None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
