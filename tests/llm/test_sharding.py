"""Tests that sharding balances byte sizes, co-locates identical texts and numbers rows contiguously."""

import random
import zlib
from collections import Counter, defaultdict

from stocktide.llm.queries import balanced_shards, read_documents
from stocktide.llm.sharding import assign_shards, difference, write_shards
from tests.llm.support import documents, generate_random_text, with_conflicting_columns
from tests.support import assert_rows_equal, collect_records, rows


def get_shard_loads(sizes, shards):
    loads = Counter()
    for size, shard in zip(sizes, shards):
        loads[shard] += size
    return sorted(loads.values())


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_differencing_matches_known_values():
    sizes = [8, 7, 6, 5, 4]
    assert get_shard_loads(sizes, difference(sizes, [0, 0])) == [14, 16]
    assert get_shard_loads(sizes, difference(sizes, [0, 0, 0])) == [8, 11, 11]
    assert difference([3, 2], [0, 5]) == [0, 0]
    assert difference([], [1, 2]) == []


def test_differencing_balances_better_than_greedy_assignment():
    rng = random.Random(1)
    sizes = [rng.randrange(10**6) for _ in range(1000)]
    greedy_loads = [0] * 8
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    loads = get_shard_loads(sizes, difference(sizes, [0] * 8))
    assert (loads[-1] - loads[0]) * 10 < max(greedy_loads) - min(greedy_loads)


def test_every_document_is_assigned_a_shard_and_slot(spark, corpus_dir):
    assignments = collect_records(balanced_shards(spark, corpus_dir))
    docs = [
        (doc.doc_id, (doc.text or "").encode())
        for doc in read_documents(spark, corpus_dir).collect()
    ]
    assert_rows_equal(
        (row[:3] for row in assignments),
        ((doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in docs),
    )
    assert all(
        row.law == "bytes" and row.grown_shard is None and 0 <= row.shard < 40
        for row in assignments
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {row.text_crc32 for row in assignments}
    )
    assert_contiguous_slots(assignments)


def test_multi_block_assignment_compensates_for_skewed_groups(spark):
    texts = (
        [generate_random_text(5 + n % 40, n) for n in range(3000)]
        + ["giant " * 20] * 1500
        + ["large " * 20] * 400
    )
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    result = assign_shards(docs_df, 8, block_groups=150).toArrow()
    assignments = collect_records(result)
    *other_loads, max_load = get_shard_loads(
        (row.size for row in assignments), (row.shard for row in assignments)
    )
    assert (
        max_load == 1500 * 136
        and len(other_loads) == 7
        and other_loads[-1] - other_loads[0] < 60
    )
    assert_contiguous_slots(assignments)
    repartitioned_result = assign_shards(docs_df.repartition(5), 8, block_groups=150)
    assert rows(repartitioned_result, "doc_id", "shard", "slot", "key") == rows(
        result, "doc_id", "shard", "slot", "key"
    )


def test_write_shards_preserves_rows_and_partitions_by_shard(spark, tmp_path):
    docs_df = documents(spark, ((n, generate_random_text(10, n)) for n in range(50)))
    write_shards(docs_df, f"{tmp_path}/shards", 3)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert rows(written_df, *docs_df.columns) == rows(docs_df)
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        "shard=0",
        "shard=1",
        "shard=2",
    }
