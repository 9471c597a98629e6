import os
from pathlib import Path

import pytest

# Spark's Python workers import the library, wherever the tests are started from.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts, numbered from 0."""
    def made(texts, source="a"):
        return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)], SCHEMA)

    return made


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows with nulls, empty and very long texts, repeated rows and clashing extra columns."""
    words = [f"w{i}" for i in range(30_000)]
    long = " ".join(words)
    rows = [
        (1, "", "en", "a", 0), (2, None, None, None, None), (None, "a text without an id " * 5, "en", "b", None),
        (None, None, None, None, None), (3, " \n\t ", "en", "b", 4), (4, long, "en", "a", len(long)),
        (5, long + " and a tail", "en", None, None), (6, "naïve café 🙂 „quoted“ " * 9, "fr", "c", 1),
        (7, "one", "en", "a", 3), (7, "one", "en", "a", 3), (8, "x" * 5_000, "en", "a", 5_000),
        (9, "Same words in every line.\n" * 12, "en", "a", 0), (9, "another text under a used id", "en", "a", 0),
    ]
    extra = [(*row, f"kept {i}", i, "mark", -1, "c", i) for i, row in enumerate(rows)]
    return spark.createDataFrame(extra, SCHEMA + ", kept string, size int, mark string, copies int, host string, bucket int")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
