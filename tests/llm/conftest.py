import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus():
    """Path to a corpus of 1,000 documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    """Corpus texts keyed by `doc_id`, in ascending id order."""
    table = pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )
