"""Small tables with awkward rows for the corpus operators. All texts, names and identifiers are made up for the tests."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """The 200 smallest bundled documents' table."""
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001/documents.parquet")


@pytest.fixture()
def odd(spark):
    """Nulls in every column, empty and long texts, repeated rows, and extra columns named like internal ones."""
    long_text = " ".join(f"word{i % 7919}" for i in range(30_000))
    rows = [
        (1, "The cat sat on the mat and looked at the dog.", "en", "a", 45), (1, "The cat sat on the mat and looked at the dog.", "en", "a", 45),
        (2, None, "en", "a", None), (3, "", None, None, 0), (None, "A row without an id, but with a text of its own.", "en", "b", 1),
        (4, " \n\t ", "fr", "b", 4), (5, long_text, "en", None, len(long_text)), (6, "12345 67890 !!!", None, "c", 15), (7, "é", "fr", "c", 1),
    ]
    extra = "key string, row string, words string, value string, start string, same string, copies string, items string, rate string"
    return spark.createDataFrame([(*r, *"123456789") for r in rows], f"{DOCUMENTS}, {extra}")


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)
