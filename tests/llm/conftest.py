import pytest

from hearthbook.llm.corpus import read_table
from hearthbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from hearthbook.llm.tokenizer import Tokenizer
from tests.llm.texts import EDGE_CASE_ROWS, documents
from tests.support import get_sample_dir


@pytest.fixture(scope="session")
def sample(spark):
    """Return the sample corpus rows, left-joined to their labels and ordered by ``doc_id``."""
    docs_df, labels_df = (
        read_table(spark, get_sample_dir("sf0.01"), table)
        for table in ("documents", "labels")
    )
    return docs_df.join(labels_df, "doc_id", "left").orderBy("doc_id").collect()


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_file(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_file(WORD_TOKENIZER)
