import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Rows made up for the tests: ids and texts, with a column that operators also use inside."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, source string, row int")

    return make


@pytest.fixture(scope="session")
def odd(documents):
    """Null, empty, blank, short, long and repeated texts, a null id and a repeated row."""
    long = " ".join(f"w{i % 977}" for i in range(30_000))
    return documents([(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, long), (6, long), (None, "a b c"), (7, "a b c"), (7, "a b c"), (7, "other text")])
