import pytest


@pytest.fixture
def make_docs(spark):
    """A document table from (doc_id, text) pairs, with columns whose names could clash."""

    def make(rows):
        data = [(i, t, None, "made up", None) for i, t in rows]
        return spark.createDataFrame(data, "doc_id long, text string, id string, node string, n_chars long")

    return make


def words(rng, n, vocabulary=5000):
    """Made-up words, enough of them that passages do not meet by chance."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]
