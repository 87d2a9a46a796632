"""Balance shards by byte size using Karmarkar-Karp differencing, keeping identical texts in the same shard.

Each group of identical texts starts as its own partial partition. The two partial partitions with the largest
spread are merged, pairing the largest subset of one with the smallest of the other, until only one remains.

Differencing runs on bounded blocks of groups, one tier at a time: first the few large groups, then most of the
rest, then progressively smaller remainders. Each block also receives its share of the current shard loads as a
partial partition, so it offsets skew from earlier tiers. The last tier is a single block that balances the totals.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from stocktide.errors import InvalidArgumentError
from stocktide.llm.rows import (
    content_key,
    or_empty,
    pack_columns,
    deterministic_uniform,
    unpack_columns,
)
from stocktide.workspace import materialize

_SIZE_TIER_RATIO = 16
_ROWS_PER_LANE = 20_000


def difference(sizes: Sequence[int], loads: Sequence[float]) -> list[int]:
    """Assign each item to a shard with the largest differencing method, given the shards' existing ``loads``.

    A partial partition lists its non-empty subsets in descending order as (total bytes, representative node).
    Nodes are numbered with the items first, followed by the shards.
    """
    n_items, n_shards = len(sizes), len(loads)
    parent = list(range(n_items + n_shards))

    def make_heap_entry(
        subsets: list[tuple[float, int]],
    ) -> tuple[float, list[tuple[float, int]]]:
        subsets.sort(reverse=True)
        return (subsets[-1][0] if len(subsets) == n_shards else 0) - subsets[0][
            0
        ], subsets

    heap = [make_heap_entry([(size, item)]) for item, size in enumerate(sizes)]
    heap.append(
        make_heap_entry([(load, n_items + shard) for shard, load in enumerate(loads)])
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, first), (_, second) = heapq.heappop(heap), heapq.heappop(heap)
        n_first_unpaired = n_shards - len(second)
        n_second_unpaired = n_shards - len(first)
        subsets = first[:n_first_unpaired] + second[:n_second_unpaired]
        for (size, node), (other_size, other_node) in zip(
            first[n_first_unpaired:], reversed(second[n_second_unpaired:])
        ):
            parent[min(node, other_node)] = max(node, other_node)
            subsets.append((size + other_size, max(node, other_node)))
        heapq.heappush(heap, make_heap_entry(subsets))
    for item in reversed(range(n_items)):
        parent[item] = parent[parent[item]]
    return [node - n_items for node in parent[:n_items]]


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    row_overhead: int = 16,
    carry: Sequence[str] | None = None,
    block_groups: int = 50_000,
) -> DataFrame:
    """Assign rows to shards 0 to ``n_shards - 1``, processing about ``block_groups`` groups per task.

    Returns the ``carry`` columns (all by default), ``size`` (UTF-8 bytes of the text plus ``row_overhead``),
    ``shard`` and ``slot``, a contiguous zero-based index within the shard. Identical texts, including null and
    empty ones, always share a shard, even if they exceed the target shard size. Duplicate rows get distinct slots.
    With fewer groups than shards, some shards are empty. The result is independent of row order and partitioning.
    """
    if n_shards < 1 or block_groups < 1:
        raise InvalidArgumentError("shards and block_groups must be at least 1")
    size = (octet_length(or_empty("text")).cast("long") + row_overhead).alias("size")
    keyed_df = materialize(
        docs.select(
            pack_columns(docs, carry), "doc_id", content_key("text").alias("key"), size
        ),
        "shard-rows",
    )
    groups_df = materialize(
        keyed_df.groupBy("key").agg(
            F.sum("size").alias("size"), count("*").alias("rows")
        ),
        "groups",
    )
    n_groups, total_bytes, n_rows = groups_df.agg(
        count("*"), F.sum("size"), F.sum("rows")
    ).first()

    loads, assignment_dfs = [0] * n_shards, []
    for tier_filter, n_blocks in _iter_size_tiers(
        n_groups, total_bytes or 0, block_groups
    ):
        assignment_dfs.append(
            materialize(
                _assign_groups_to_shards(groups_df.where(tier_filter), n_blocks, loads),
                "shard-wave",
            )
        )
        for shard, added_bytes in (
            assignment_dfs[-1].groupBy("shard").sum("size").collect()
        ):
            loads[shard] += added_bytes

    sharded_df = keyed_df.join(
        reduce(DataFrame.union, assignment_dfs).select("key", "shard"), "key"
    )
    n_buckets = math.ceil((n_rows or 1) / n_shards / _ROWS_PER_LANE)
    return unpack_columns(
        _with_slots(sharded_df, n_buckets), size="size", shard="shard", slot="slot"
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write ``assign_shards`` output as Parquet, partitioned by shard and sorted by slot. ``path`` must not exist."""
    sorted_df = (
        assign_shards(docs, n_shards)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _iter_size_tiers(
    n_groups: int, total_bytes: int, block_groups: int
) -> Iterator[tuple[Column, int]]:
    """Yield each tier's filter and block count. Fewer than ``block_groups`` groups can exceed the size threshold."""
    is_large = col("size") > total_bytes / block_groups
    hash_position = deterministic_uniform("key") * n_groups
    remaining = n_groups
    yield is_large, 1
    while remaining > block_groups:
        deferred = max(remaining // _SIZE_TIER_RATIO, block_groups)
        yield ~is_large & (hash_position < remaining) & (
            hash_position >= deferred
        ), math.ceil((remaining - deferred) / block_groups)
        remaining = deferred
    yield ~is_large & (hash_position < remaining), 1


def _assign_groups_to_shards(
    groups_df: DataFrame, n_blocks: int, loads: Sequence[int]
) -> DataFrame:
    block_loads = [load / n_blocks for load in loads]

    def assign_block(block: pa.Table) -> pa.Table:
        block = block.select(["key", "size"]).sort_by("key")
        return block.append_column(
            "shard",
            pa.array(difference(block["size"].to_pylist(), block_loads), pa.int32()),
        )

    grouped_by_block = groups_df.withColumn(
        "block", pmod(F.hash("key"), lit(n_blocks))
    ).groupBy("block")
    return grouped_by_block.applyInArrow(
        assign_block, "key binary, size long, shard int"
    )


def _with_slots(df: DataFrame, n_buckets: int) -> DataFrame:
    """Number each shard's rows in pseudorandom order, using hash buckets (``lane``) so no task sorts a whole shard."""
    df = df.withColumn("order", xxhash64("doc_id", "key")).withColumn(
        "lane", pmod("order", lit(n_buckets))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets_df = (
        df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", bucket_offset.alias("before"))
    )
    index_in_bucket = (
        row_number().over(
            Window.partitionBy("shard", "lane").orderBy("order", "doc_id", "key")
        )
        - 1
    )
    return df.join(offsets_df, ["shard", "lane"]).withColumn(
        "slot", col("before") + index_in_bucket
    )
