import pytest

#: Columns of a corpus table, and further ones whose names operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string, row string, node string, features string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A corpus table of (doc_id, text, lang, source) rows."""

    def make(rows):
        return spark.createDataFrame([(*r, None, 7, "s", "r", "n", "f") for r in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Made up for the tests: nulls in every column, empty, blank and very long texts, copies and repeated rows."""
    prose = "the quick brown fox jumps over the lazy dog while seven wise owls look on from an old oak tree. "
    return make_docs([
        (1, prose * 3, "en", "a"), (2, prose * 3, "en", "a"), (3, None, "en", "b"), (4, "", None, None), (5, " \t\n ", "de", "b"),
        (6, "one", "en", None), (7, prose * 3000, "en", "a"), (8, "Größe und Maß 漢字 🙂 " * 20, "de", "c"), (8, "Größe und Maß 漢字 🙂 " * 20, "de", "c"),
        (None, prose, None, "a"), (2**60, "1234 5678", "en", "c"),
    ])


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
