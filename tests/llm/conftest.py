import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))


@pytest.fixture(scope="session")
def rows(spark):
    """A small ``documents`` table from (doc_id, text, lang, source), with columns that nobody asked for."""
    def make(data, extra=True):
        frame = spark.createDataFrame(data, "doc_id long, text string, lang string, source string")
        frame = frame.selectExpr("*", "cast(length(text) as bigint) as n_chars")
        return frame.selectExpr("*", "1 as id", "'x' as hash", "2 as fingerprint") if extra else frame
    return make


@pytest.fixture(scope="session")
def odd(rows):
    """Nulls, empty and very long texts, repeats and ties; the words are made up for the tests."""
    long = " ".join(f"word{i % 977}" for i in range(30_000))
    return rows([(1, None, None, None), (2, "", "en", "a"), (3, "one two", "en", "a"), (4, "one two", "en", "b"),
                 (5, long, "en", "b"), (6, long, "en", None), (7, "!!! ... 12", "de", "a"),
                 (8, "der Hund und die Katze", "de", "a"), (9, "\t\n ", None, "c")])
