import pytest

from tickloom.llm.jobs import read_table


@pytest.fixture(scope="session")
def corpus(archive):
    return archive


@pytest.fixture(scope="session")
def documents(spark, corpus):
    return read_table(spark, corpus, "documents")
