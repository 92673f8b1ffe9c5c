import pyarrow.parquet as pq
import pytest

from tests.conftest import sample_data_dir
from tests.llm.corpora import create_corpus_df, make_edge_case_rows


@pytest.fixture(scope="session")
def rows():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return create_corpus_df(spark, rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_corpus_df(spark, [])


@pytest.fixture(scope="session")
def corpus_dir(request) -> str:
    return str(
        sample_data_dir() / (request.config.getoption("--tables", None) or "sf0.001")
    )


@pytest.fixture(scope="session")
def sample_rows(corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
