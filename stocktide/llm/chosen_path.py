"""Chosen Path candidate generation for a set similarity join (Christiani, Pagh and Sivertsen 2018).

All sets start at the root of a tree. Each node samples ``1 / threshold`` MinHash positions on average and routes
each set to one child per position, keyed by its token at that position. Sufficiently similar sets therefore share
one child on average at every level, while dissimilar sets quickly diverge. Small nodes are compared by brute force,
and enough independent trees are built in parallel to find a pair at the threshold with the target recall.

The output is candidate clusters (identified by the ``circle`` column) that need full verification, rather than
candidate pairs. The row count for a group of duplicates is therefore linear in its size instead of quadratic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    inline,
    lit,
    named_struct,
    pmod,
    sequence,
    signum,
    transform,
    xxhash64,
)

from stocktide.errors import InvalidArgumentError
from stocktide.functions.kernels import iter_complete_groups
from stocktide.llm.batches import (
    list_array,
    odd_constants,
    apply_text_kernel,
    utf8_bytes,
)
from stocktide.llm.components import label_components
from stocktide.llm.rows import deterministic_uniform
from stocktide.llm.shingles import minhash_signature, shingle_sets
from stocktide.operators.joins import frozen_lookup
from stocktide.workspace import materialize

TOKENS = 128

_PERMUTATIONS = odd_constants(TOKENS, seed=4)
_CHUNK_BYTES = 2**20

# Trees are deep enough to split a corpus in which unrelated sets match on one in this many tokens.
_SUBSAMPLING_FACTOR = 3
_MIN_DEPTH = 6

# Number of tokens used to estimate the mean similarity within a large node.
_WITNESS_TOKENS = 32

# Fraction of the false negative budget allocated to sketch comparison. The rest is allocated to the trees.
_SKETCH_SHARE = 0.001


def signature(text: Column | str, width: int) -> Column:
    """Return a struct of the shingle count (``size``), MinHash values (``tokens``) and one byte per token (``sketch``)."""
    return_type = "struct<size: long, tokens: array<int>, sketch: binary>"
    return apply_text_kernel(
        partial(_compute_signatures, width), return_type, text, _CHUNK_BYTES
    )


@dataclass(frozen=True)
class ChosenPathSearch:
    """Candidate search that achieves ``recall`` even for pairs exactly at ``threshold`` in the deepest nodes.

    Most pairs collide in a small first-level node, where a false negative is many orders of magnitude less likely.
    """

    threshold: float = 0.75
    recall: float = 0.999
    small_node: int = 250
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.2 <= self.threshold <= 1 and 0 < self.recall < 1 and self.small_node >= 1
        ):
            raise InvalidArgumentError(
                "threshold must be from 0.2 to 1, recall between 0 and 1, small_node at least 1"
            )

    def depth(self, num_sets: int) -> int:
        """Return the maximum tree depth for ``num_sets`` sets."""
        return max(
            _MIN_DEPTH,
            math.floor(
                math.log(max(num_sets / self.small_node, 1), _SUBSAMPLING_FACTOR)
            ),
        )

    def trees(self, depth: int) -> int:
        """Return the tree count needed for a pair at the threshold to share a path of ``depth`` levels at the target recall."""
        agreement, (min_fanout, extra_child_prob) = np.arange(
            TOKENS + 1
        ) / TOKENS, divmod(1 / self.threshold, 1)
        survival_prob = np.ones(TOKENS + 1)
        for _ in range(depth):
            survival_prob = 1 - (1 - agreement * survival_prob) ** min_fanout * (
                1 - extra_child_prob * agreement * survival_prob
            )
        agreement_pmf = self._agreement_chances()
        max_miss_rate = (1 - self.recall) * (1 - _SKETCH_SHARE)
        return next(
            num_trees
            for num_trees in count(1)
            if agreement_pmf @ (1 - survival_prob) ** num_trees <= max_miss_rate
        )

    def circles(self, signatures: DataFrame) -> DataFrame:
        """Return cluster memberships (``circle``, ``id``) from a materialized table of ``id``, ``tokens`` and ``sketch``.

        A cluster is identified by its minimum member id, so clusters from different trees with the same minimum merge.
        Sets in a small node are clustered by sketch similarity. A large leaf node becomes a single cluster.
        """
        leaves = reduce(
            DataFrame.union, self._leaves(signatures.select("id", "tokens"))
        )
        is_small = col("members") <= self.small_node
        min_agreement = int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) * _SKETCH_SHARE
            )
        )
        small_node_clusters = (
            leaves.where(is_small)
            .join(signatures.select("id", "sketch"), "id")
            .select("node", "id", "sketch")
            .repartition("node")
            .sortWithinPartitions("node", "id")
            .mapInArrow(
                partial(_cluster_within_nodes, min_agreement), "circle long, id long"
            )
        )
        return small_node_clusters.union(
            leaves.where(~is_small).select("lowest", "id")
        ).distinct()

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        p = self.threshold
        return np.array(
            [
                math.comb(TOKENS, k) * p**k * (1 - p) ** (TOKENS - k)
                for k in range(TOKENS + 1)
            ]
        )

    def _leaves(self, signatures: DataFrame) -> Iterator[DataFrame]:
        """Yield, for each level, the members of leaf nodes that contain more than one set.

        Both small and dense nodes become leaves. A dense node retains a ``threshold`` fraction of its parent and has
        similar members. These are near-duplicates, which further splitting would replicate rather than separate.
        """
        depth = self.depth(signatures.count())
        tree_ids = sequence(lit(1), lit(self.trees(depth)))
        roots = transform(
            tree_ids,
            lambda tree_id: _node_struct(xxhash64(tree_id, lit(self.seed)), lit(2**62)),
        )
        frontier = signatures.withColumn("nodes", roots)
        for level in range(1, depth + 1):
            children = self._branched(frontier)
            node_size = F.count("*")
            parent_size = F.max("parent_members")
            should_split = (
                (node_size > self.small_node)
                & (node_size < self.threshold * parent_size)
                & lit(level < depth)
            )
            agg_exprs = (
                node_size.alias("members"),
                F.min("id").alias("lowest"),
                should_split.alias("branches"),
            )
            nodes = materialize(
                children.groupBy("node").agg(*agg_exprs).where(col("members") > 1),
                "nodes",
            )
            if 1 < level < depth:
                nodes = self._branching_unless_alike(nodes, children)
            assignments = materialize(
                children.select("node", "id").join(nodes, "node"), "placed"
            )
            yield assignments.where(~col("branches"))
            if nodes.where("branches").isEmpty():
                return
            next_nodes = collect_list(_node_struct("node", "members")).alias("nodes")
            active_sets = assignments.where("branches").groupBy("id").agg(next_nodes)
            frontier = materialize(
                frontier.drop("nodes").join(active_sets.hint("shuffle_hash"), "id"),
                "walking",
            )

    def _branching_unless_alike(
        self, nodes: DataFrame, children: DataFrame
    ) -> DataFrame:
        """Mark apparently dense nodes for further splitting if their mean similarity is low.

        A boilerplate line can supply the minimum shingle for many unrelated sets at several positions. Those sets
        then share nodes like near-duplicates, but match on few of their other tokens.
        """
        dense_nodes = frozen_lookup(
            nodes.where(~col("branches") & (col("members") > self.small_node)).select(
                "node"
            )
        )
        if dense_nodes is None:
            return nodes
        agreements = (
            children.join(dense_nodes, "node")
            .groupBy("node")
            .agg(_mean_agreement().alias("agreement"))
        )
        should_split = coalesce(col("agreement") <= 1 / _SUBSAMPLING_FACTOR, "branches")
        return (
            nodes.join(frozen_lookup(agreements), "node", "left")
            .withColumn("branches", should_split)
            .drop("agreement")
        )

    def _branched(self, frontier: DataFrame) -> DataFrame:
        fanout = floor(deterministic_uniform("node") + 1 / self.threshold).cast("int")
        position = pmod(F.hash("node", "choice"), lit(TOKENS))
        child_id = xxhash64("node", "choice", get("tokens", position))
        return (
            frontier.select("id", "tokens", inline("nodes"))
            .withColumn("choice", explode(sequence(lit(1), fanout)))
            .select(
                child_id.alias("node"),
                "id",
                "tokens",
                col("members").alias("parent_members"),
            )
        )


def _node_struct(node_id: Column | str, node_size: Column | str) -> Column:
    return named_struct(lit("node"), node_id, lit("members"), node_size)


def _mean_agreement() -> Column:
    """Estimate the mean pairwise fraction of matching ``tokens`` in a group. The signs of unequal tokens cancel out."""
    signs = (signum(get("tokens", position)) for position in range(_WITNESS_TOKENS))
    return sum(F.sum(sign) ** 2 for sign in signs) / (
        F.count("*") ** 2 * _WITNESS_TOKENS
    )


def _compute_signatures(width: int, texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts, width)
    tokens = np.stack([minhash_signature(shingles, _PERMUTATIONS) for shingles in sets])
    fields = {
        "size": pa.array(map(len, sets), pa.int64()),
        "tokens": list_array(
            np.arange(len(sets) + 1) * TOKENS, tokens.view(np.int32).ravel()
        ),
        "sketch": pa.array(map(bytes, (tokens >> 24).astype(np.uint8)), pa.binary()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _cluster_within_nodes(
    least_agreement: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare sketches pairwise within each small node and label each connected component with its minimum id."""
    for rows, is_group_start in iter_complete_groups(["node"], batches):
        ids = rows["id"].to_numpy()
        node_index = np.append(np.cumsum(is_group_start), 0)
        sketches = utf8_bytes(rows["sketch"].combine_chunks())[0].reshape(-1, TOKENS)
        left = np.arange(len(ids))
        left_matches = []
        right_matches = []
        for offset in count(1):
            left = left[node_index[left] == node_index[left + offset]]
            match_mask = sketches.take(left, axis=0) == sketches.take(
                left + offset, axis=0
            )
            left_matches.append(
                left[
                    np.bitwise_count(match_mask.view(np.uint64)).sum(axis=1)
                    >= least_agreement
                ]
            )
            right_matches.append(left_matches[-1] + offset)
            if not len(left):
                break
        labels = label_components(
            len(ids), np.concatenate(left_matches), np.concatenate(right_matches)
        )
        has_match = np.bincount(labels)[labels] > 1
        yield pa.record_batch({"circle": ids[labels[has_match]], "id": ids[has_match]})
