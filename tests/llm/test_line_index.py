"""Tests that repeated lines are removed and that an incrementally updated index matches a full rebuild."""

import random
import shutil

import numpy as np
import pytest
from pyspark.sql.functions import sha2

from stocktide.llm import line_index
from stocktide.llm.cuckoo import SLOTS, CuckooFilter
from stocktide.llm.line_index import LineIndex, drop_repeated_lines
from stocktide.llm.queries import read_documents, repeated_line_removal
from stocktide.llm.queries_sql import REPEATED_LINE_REMOVAL
from tests.llm.support import assert_matches_sql, documents, with_conflicting_columns
from tests.support import rows

TWENTY = "twenty code points é"
NINETEEN = "é" * 19


def assert_matches_full_rebuild(index, docs):
    cleaned = index.drop_repeated(docs, carry=["doc_id"]).withColumn(
        "kept_sha256", sha2("kept_text", 256)
    )
    assert_matches_sql(cleaned.drop("kept_text"), docs, REPEATED_LINE_REMOVAL)


def test_repeated_line_removal_matches_sql(spark, corpus_dir):
    docs = read_documents(spark, corpus_dir)
    assert_matches_sql(
        repeated_line_removal(spark, corpus_dir), docs, REPEATED_LINE_REMOVAL
    )


def test_repeated_line_removal_matches_hand_computed_result(spark):
    two_doc_line = "a line that only two documents hold"
    docs = [
        (None, f" \t{TWENTY}\r"),
        (
            1,
            f"Twenty Code Points é\n{NINETEEN}\n\n{TWENTY}\n{two_doc_line}\n{two_doc_line}",
        ),
        *[(2, f"{TWENTY}\n{NINETEEN}\n{TWENTY}\n{two_doc_line}")] * 2,
        (3, f"{TWENTY.upper()}\n{NINETEEN}\n"),
    ]
    cleaned = drop_repeated_lines(with_conflicting_columns(documents(spark, docs)))
    assert rows(cleaned, "doc_id", "n_lines", "n_dropped", "kept_text", "lines") == [
        (1, 6, 2, f"{NINETEEN}\n\n{two_doc_line}\n{two_doc_line}", "lines"),
        *[(2, 4, 0, docs[2][1], "lines")] * 2,
        (3, 3, 0, docs[4][1], "lines"),
        (None, 1, 1, "", "lines"),
    ]


def test_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    rng = random.Random(1)
    docs = [
        (n, "\n".join(f"{TWENTY} {rng.randrange(60)}" for _ in range(5)))
        for n in range(60)
    ]
    index = LineIndex(spark, str(tmp_path))
    index.insert(documents(spark, docs[:30]))
    index.insert(documents(spark, docs[25:]))
    keys_before_delete = set(rows(index.repeated(), "key"))

    # Five of the deleted documents were inserted twice, and one was never inserted.
    index.delete(documents(spark, [*docs[25:30], *docs[35:], (99, docs[0][1])]))
    reopened = LineIndex(spark, str(tmp_path))
    assert set(rows(reopened.repeated(), "key")) < keys_before_delete
    assert_matches_full_rebuild(reopened, documents(spark, docs[:35]))

    reopened.insert(documents(spark, [*docs[35:], (99, docs[0][1])]))
    assert_matches_full_rebuild(reopened, documents(spark, [*docs, (99, docs[0][1])]))


def test_compaction_purges_deleted_documents_and_allows_further_deletes(
    spark, tmp_path
):
    index = LineIndex(spark, str(tmp_path))
    docs = documents(spark, ((n, f"{TWENTY}\n{TWENTY}") for n in range(4)))
    index.insert(docs)
    index.delete(docs.where("doc_id = 3"))
    index.compact()
    for path in index.superseded():
        shutil.rmtree(path)
    assert index.superseded() == []
    assert rows(spark.read.parquet(f"{tmp_path}/*/*/references"), "doc_id", "refs") == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]
    assert rows(index.repeated(), "documents", "keeper") == [(3, 2)]
    index.delete(docs.where("doc_id = 2"))
    assert rows(index.repeated()) == []


@pytest.mark.parametrize("highest_load", [0.85, 5.0])
def test_full_or_overflowing_filters_are_resharded(
    spark, tmp_path, monkeypatch, highest_load
):
    monkeypatch.setattr(line_index, "_HIGHEST_LOAD", highest_load)
    monkeypatch.setattr(line_index, "_PROBES_PER_TASK", 5000)
    docs = documents(
        spark,
        (
            (n, "\n".join(f"{TWENTY} {line}" for line in range(SLOTS + 9)))
            for n in range(3)
        ),
    )
    index = LineIndex(spark, str(tmp_path))
    index.insert(docs.where("doc_id < 2"))
    cleaned = index.drop_repeated(docs, insert=True)
    assert rows(cleaned, "doc_id", "n_dropped") == [
        (0, SLOTS + 9),
        (1, SLOTS + 9),
        (2, 0),
    ]


def test_failed_update_leaves_index_unchanged(spark, tmp_path, monkeypatch):
    index = LineIndex(spark, str(tmp_path))
    docs = documents(spark, ((n, TWENTY) for n in range(3)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(line_index, "_INITIAL_LOAD", 0)
        index.insert(docs)
    assert rows(index.drop_repeated(docs), "n_dropped") == [(0,)] * 3


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletes():
    retained, deleted, absent = np.random.default_rng(1).integers(
        -(2**63), 2**63 - 1, (3, int(SLOTS * 0.42))
    )
    cuckoo = CuckooFilter()
    assert cuckoo.insert(retained) and cuckoo.insert(deleted)
    assert cuckoo.may_contain(deleted).all() and cuckoo.may_contain(absent).sum() < 6
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    cuckoo.delete(deleted)
    assert cuckoo.may_contain(retained).all() and cuckoo.may_contain(deleted).sum() < 6
    cuckoo.delete(retained)
    assert not any(cuckoo.to_bytes())
    assert not cuckoo.insert(np.concatenate([retained, deleted, absent]))
