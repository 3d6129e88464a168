import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallymeans.llm.queries import TOKENIZER_FILE
from tallymeans.llm.tokens import tokenizer_path


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir", "no_documents_dir"])
def corpus_dir(request):
    """Parametrize over all corpus directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """``(doc_id, text)`` pairs from ``corpus_dir``, with null text replaced by an empty string."""
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"] or "") for row in rows]


@pytest.fixture(scope="session")
def tokenizer_file():
    return tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture
def documents(table):
    """Factory that creates a documents DataFrame from texts and optional sources, with ids from 0."""

    def make_documents(texts, sources=None):
        rows = zip(
            range(len(texts)), texts, sources or ["host"] * len(texts), strict=True
        )
        return table(rows, "doc_id long, text string, source string")

    return make_documents
