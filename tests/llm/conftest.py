import pytest


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with columns whose names the operators use themselves."""
    def make(*rows):
        return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in rows],
                                     "doc_id long, text string, id string, n_words int, line string")
    return make
