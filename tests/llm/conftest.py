import pytest



@pytest.fixture(scope="session")
def docs(spark):
    """Builds documents from texts made up for a test, with ids from 0."""
    def build(*texts):
        return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return build


@pytest.fixture(scope="session")
def odd_texts():
    return [None, "", " ", "\n\t", "a", "é", "…", "x" * 70_000, "ab " * 30_000, "İſK 123 \x1c\x85 ½", "same", "same"]
