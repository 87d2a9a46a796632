"""Tests that sort-based exact deduplication finds the same groups as a GROUP BY on the content."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import lpad

from stocktide.llm import exact_duplicates
from stocktide.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from stocktide.llm.queries import exact_duplicate_groups, read_documents
from stocktide.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from stocktide.llm.splitters import Splitters
from tests.llm.support import assert_matches_sql, documents, with_conflicting_columns
from tests.support import get_physical_plan, rows

COMMON_PREFIX = "an opening that is longer than a splitter "


def test_duplicate_groups_match_sql_without_python_udfs(spark, corpus_dir):
    groups = exact_duplicate_groups(spark, corpus_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(groups))
    assert_matches_sql(
        groups, read_documents(spark, corpus_dir), EXACT_DUPLICATE_GROUPS
    )


def test_normalizes_only_ascii_whitespace_runs(spark):
    texts = [
        "a \t\r\n\x0b\x0cb",
        "a b",
        "a\nb",
        " a b",
        "A b",
        "a b",
        "ab",
        None,
        "",
        " ",
        "\n\n",
    ]
    docs = with_conflicting_columns(documents(spark, [*enumerate(texts), (0, "a b")]))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in (0, 3, 4, 5, 6, 7, 9)
    ]


def test_finds_groups_spanning_many_range_partitions(spark):
    docs = documents(
        spark, ((5000 - n, COMMON_PREFIX + str(n % 3 and n % 40)) for n in range(3000))
    )
    assert_matches_sql(
        find_exact_duplicates(docs, carry=["doc_id"]), docs, EXACT_DUPLICATE_GROUPS
    )


def test_hash_collisions_do_not_merge_groups(spark, monkeypatch):
    monkeypatch.setattr(
        exact_duplicates,
        "_hash_digits",
        lambda v: lpad(F.hex(F.abs(F.hash(v) % 3)), 16, "0"),
    )
    docs = documents(spark, ((n, COMMON_PREFIX + str(n % 50)) for n in range(1000)))
    assert_matches_sql(
        find_exact_duplicates(docs, carry=["doc_id"]), docs, EXACT_DUPLICATE_GROUPS
    )


def test_splitters_produce_balanced_ascending_ranges(spark):
    numbers = spark.range(20_000)
    key = lpad(F.hex("id"), 8, "0")
    by_range = numbers.groupBy(
        Splitters.sample(numbers, key).range_of(key).alias("range")
    )
    ranges = rows(by_range.agg(F.min("id"), F.max("id")))
    assert [low for _, low, _ in ranges[1:]] == [high + 1 for *_, high in ranges[:-1]]
    assert max(high - low for _, low, high in ranges) < 1000
