"""Fixtures for sample, edge-case and empty corpus directories."""

import pytest

from stocktide.llm.queries import LABEL_SCHEMA
from tests.llm.support import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import frame


@pytest.fixture(scope="session")
def write_corpus(spark, tmp_path_factory):
    """Provide a function that writes documents and quality labels to a new directory and returns its path."""

    def write(rows, labels=()):
        data_dir = tmp_path_factory.mktemp("corpus")
        with_conflicting_columns(documents(spark, rows)).write.parquet(
            f"{data_dir}/documents.parquet"
        )
        label_rows = (
            {"doc_id": doc_id, "quality": quality} for doc_id, quality in labels
        )
        frame(spark, label_rows, LABEL_SCHEMA).write.parquet(
            f"{data_dir}/labels.parquet"
        )
        return str(data_dir)

    return write


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def corpus_dir(request, data_root, write_corpus):
    """Run a test against the sample, edge-case and empty corpora."""
    if request.param == "sample":
        return f"{data_root}/sf0.01"
    if request.param == "empty":
        return write_corpus([])
    doc_rows = [
        (*row, ("aa", None)[n % 2], ("a", None, "é")[n % 3])
        for n, row in enumerate(make_edge_case_rows())
    ]
    return write_corpus(
        [*doc_rows, doc_rows[9]],
        [(9004, 1), (9004, 1), (9007, 1), (9007, 0), (None, 1), (9005, None)],
    )
