import pytest

from tests.llm.corpora import make_corpus, make_edge_case_docs, with_conflicting_columns


@pytest.fixture(scope="session")
def odd(spark):
    return with_conflicting_columns(make_corpus(spark, make_edge_case_docs()))


@pytest.fixture(scope="session")
def empty(spark):
    return make_corpus(spark, [])


@pytest.fixture(autouse=True)
def on_bare_workers(bare_workers):
    """Run every operator and job test on workers that cannot import the package."""
