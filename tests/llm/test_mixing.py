"""Tests that source mixing meets each source's target to within one document, and samples without bias."""

import re
from collections import Counter, defaultdict

import pytest

from stocktide.errors import InvalidArgumentError
from stocktide.llm.mixing import TrainingMix, cyclic_weights, named_weights
from stocktide.llm.queries import read_documents, source_mix
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan, collect_records, rows


def reference_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2.0 * sizes[source]
            for source in shares
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_mix_matches_targets(docs, report):
    doc_sizes = [
        (doc.doc_id, len(re.findall(rb"\S+", (doc.text or "").encode())), doc.source)
        for doc in docs.collect()
    ]
    source_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = reference_target_sizes(source_sizes)
    assert_rows_equal(
        (row[:4] for row in report),
        (
            (doc_id, size, source_sizes[source], targets[source])
            for doc_id, size, source in doc_sizes
        ),
    )
    by_source = defaultdict(list)
    for row in report:
        assert row.taken == row.copies * row.size and row.copies <= 2
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
        by_source[row.source].append(row)
    for source, source_rows in by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= max(
            row.size for row in source_rows
        )


def test_source_mix_matches_targets_without_python_udfs(spark, corpus_dir):
    report = source_mix(spark, corpus_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(report))
    assert_mix_matches_targets(
        read_documents(spark, corpus_dir), collect_records(report)
    )


def test_handles_deep_tree_duplicate_rows_and_many_sources(spark):
    hot_source_rows = [(n, "w " * (1 + n % 9), None, "z") for n in range(3000)]
    long_tail_rows = [
        (n, "w " * (1 + n % 5), None, ("", "a", "￿", "🙂")[n % 4] + str(n % 97))
        for n in range(500)
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*hot_source_rows, *long_tail_rows, *[(7, "same row", None, None)] * 5000],
        )
    )
    mix = TrainingMix.plan(docs, cyclic_weights([5, 2, 1]), fan_in=8)
    report = collect_records(mix.report())
    assert_mix_matches_targets(docs, report)
    assert (
        collect_records(
            TrainingMix.plan(
                docs.repartition(3), cyclic_weights([5, 2, 1]), fan_in=8
            ).report()
        )
        == report
    )
    expected_rows = [
        (row.doc_id, row.source, "unit") for row in report for _ in range(row.copies)
    ]
    assert mix.documents().columns == docs.columns
    assert_rows_equal(rows(mix.documents(), "doc_id", "source", "unit"), expected_rows)


def test_sampling_probability_is_independent_of_document_size(spark):
    sizes = (1, 2, 7, 30, 31)
    docs = documents(
        spark,
        (
            (size, "w " * size, None, str(source))
            for source in range(2000)
            for size in sizes
        ),
    )
    report = TrainingMix.plan(
        docs, named_weights({}, others=1), volume=0.3, fan_in=2
    ).report()
    assert rows(report.groupBy("size").avg("copies")) == [
        (size, pytest.approx(0.3, abs=0.035)) for size in sizes
    ]


def test_caps_unreachable_volume_and_rejects_negative_named_weights(spark):
    docs = documents(
        spark,
        [(1, "a b", None, "web"), (2, "a b", None, "books"), (3, "a b", None, None)],
    )
    report = TrainingMix.plan(
        docs, named_weights({"books": 1, None: 3}), volume=10, most_copies=3
    ).report()
    assert rows(report, "doc_id", "target", "copies") == [
        (1, 0.0, 0),
        (2, 6.0, 3),
        (3, 6.0, 3),
    ]
    with pytest.raises(InvalidArgumentError):
        TrainingMix.plan(docs, named_weights({"web": -1}))
