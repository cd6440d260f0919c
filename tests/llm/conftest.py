import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table of texts, with the ids 0, 1, ... or given pairs."""

    def make(texts):
        rows = texts if texts and isinstance(texts[0], tuple) else list(enumerate(texts))
        return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)

    return make
