import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts (ids count from 0) with extra columns whose names clash."""

    def make(texts, ids=None, partitions=3):
        rows = [(i, t, "x", "y", 1) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, kept string, keep_id string, count int").repartition(partitions)

    return make
