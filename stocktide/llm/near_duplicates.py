"""Near-duplicate detection: chosen-path search over MinHash tokens, verified against the full shingle sets.

Exact duplicates are searched once. The search produces candidate groups (``circle``), which are split into tiles of
bounded size. Each tile compares all pairs of full sets and emits only the edges needed to preserve connectivity.

A group too large for one tile is first compared against a few pivots, which connects a cluster of near-duplicates
in linear time. If several components remain, their shingles are counted, also in linear time. Shingles unique to one
component cannot link it to another, which prunes texts that merely share a long passage. The few members
that could still add an edge are compared with the rest of the group, so no match is missed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
)

from stocktide.errors import InvalidArgumentError
from stocktide.functions.kernels import iter_complete_groups
from stocktide.llm.chosen_path import ChosenPathSearch, signature
from stocktide.llm.components import connected_components, label_components
from stocktide.llm.rows import (
    WORD_PATTERN,
    content_key,
    nulls_last,
    or_empty,
    pack_columns,
    unpack_columns,
)
from stocktide.llm.shingles import intersection_sizes, shingle_sets
from stocktide.workspace import materialize

_TILE = ("circle", "down", "across")

# A text with more shingles than this counts as multiple rows when sizing tiles.
_SHINGLES_PER_TILE_ROW = 1_000

# The pivots of a large candidate group take up about 1 / _PIVOT_RATIO of a block.
_PIVOT_RATIO = 16

# Maximum size of the broadcast bitmap, in 64-bit words.
_BITMAP_WORDS = 2**21


@dataclass(frozen=True)
class NearDuplicates:
    """Groups texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``search.threshold``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words is one shingle.
    Null texts and texts without words have no shingles and never match. A tile contains at most two blocks of about
    ``block_texts`` texts each.
    """

    search: ChosenPathSearch = ChosenPathSearch()
    width: int = 5
    block_texts: int = 500

    def __post_init__(self) -> None:
        if self.width < 1 or self.block_texts < 1:
            raise InvalidArgumentError("width and block_texts must be at least 1")

    def find(self, docs: DataFrame, carry: Sequence[str] | None = None) -> DataFrame:
        """Return the ``carry`` columns (all by default) plus ``n_shingles``, ``component_id`` and ``kept``.

        ``component_id`` is the smallest id in the row's connected component, and is null only if all of those
        ids are null. ``kept`` flags every row with that id, including duplicate rows.
        """
        keyed_docs = docs.select(
            pack_columns(docs, carry), "doc_id", content_key("text").alias("key")
        )
        component = when(col("size") > 0, col("first.doc_id")).otherwise(col("doc_id"))
        joined = keyed_docs.join(self._groups(docs), "key")
        return unpack_columns(
            joined,
            n_shingles="size",
            component_id=component,
            kept=component.eqNullSafe(col("doc_id")),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per component, keeping a row with the smallest id and its original columns.

        Texts without words are deduplicated only on exact id and text.
        """
        representatives = self._groups(docs).where(col("key") == col("first.key"))
        representatives = representatives.select(
            _row_key(col("key"), col("first.doc_id")), lit(True).alias("is_first")
        )
        is_blank = (~or_empty("text").rlike(WORD_PATTERN)).alias("wordless")
        keyed_docs = docs.select(
            _row_key(content_key("text"), col("doc_id")), pack_columns(docs), is_blank
        )
        retained = keyed_docs.join(representatives, "row_key", "left").where(
            col("is_first") | col("wordless")
        )
        return unpack_columns(retained.dropDuplicates(["row_key"]))

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.search.threshold).limit_denominator(10**6)

    def _groups(self, docs: DataFrame) -> DataFrame:
        """Return each distinct text's ``key``, ``size`` and its component's representative document (``first``)."""
        keyed_docs = docs.select(content_key("text").alias("key"), "doc_id", "text")
        signatures = keyed_docs.select(
            "key", "doc_id", signature("text", self.width).alias("signature")
        )
        deduplicated = signatures.groupBy("key").agg(
            F.min("doc_id").alias("doc_id"), first("signature").alias("signature")
        )
        texts = deduplicated.select(
            monotonically_increasing_id().alias("id"), "key", "doc_id", "signature.*"
        )
        texts = materialize(texts, "signatures")

        candidate_groups = self.search.circles(texts.where(col("size") > 0))
        row_weight = greatest(col("size") / _SHINGLES_PER_TILE_ROW, lit(1)).alias(
            "seats"
        )
        members = materialize(
            candidate_groups.join(texts.select("id", "key", "size", row_weight), "id"),
            "circles",
        )
        candidate_keys = materialize(members.select("key", "id").distinct(), "wanted")
        candidates = (
            _prefilter_by_bitmap(keyed_docs, candidate_keys)
            .join(candidate_keys.hint("shuffle_hash"), "key")
            .select("id", "text")
        )
        candidates = materialize(candidates.dropDuplicates(["id"]), "suspects")
        roots = self._confirmed(members.drop("key"), candidates)

        labeled = texts.join(roots, "id", "left").select(
            "key", "size", "doc_id", coalesce("root", "id").alias("root")
        )
        labeled = materialize(labeled, "rooted")
        representatives = materialize(
            labeled.groupBy("root").agg(
                F.min(nulls_last("doc_id", "key")).alias("first")
            ),
            "firsts",
        )
        return materialize(
            labeled.join(representatives, "root").select("key", "size", "first"),
            "groups",
        )

    def _confirmed(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the connected components of all verified matches within the candidate groups."""
        block_counts = self._blocks(members, "blocks", least=2)
        members = members.join(block_counts, "circle", "left").fillna(1, ["blocks"])
        is_pivot = (col("id") == col("circle")) | (
            _block_id(col("blocks") * _PIVOT_RATIO) == 0
        )
        block_ids = when(is_pivot, _all_block_ids("blocks")).otherwise(
            array(_block_id("blocks"))
        )
        roots = connected_components(
            self._links(
                _assign_to_tiles(members, lit(0), explode(block_ids)), candidates
            )
        )
        if block_counts.isEmpty():
            return roots

        large_groups = members.where(col("blocks") > 1).join(roots, "id", "left")
        large_groups = materialize(
            large_groups.withColumn("root", coalesce("root", "id")), "large-circles"
        )
        components = large_groups.groupBy("circle", "root").count().groupBy("circle")
        disconnected = components.agg(
            max_by("root", "count").alias("main"), count("*").alias("components")
        )
        disconnected = materialize(disconnected.where(col("components") > 1), "divided")
        if disconnected.isEmpty():
            return roots
        linkable = materialize(
            self._linkable(large_groups.join(disconnected, "circle"), candidates),
            "linkable",
        )
        probes = linkable.where("is_probe")
        probe_block_counts = self._blocks(probes, "rows", least=1)
        if probe_block_counts.isEmpty():
            return roots
        probe_tiles = _assign_to_tiles(
            probes.join(probe_block_counts, "circle"),
            _block_id("rows"),
            explode(_all_block_ids("blocks")),
        )
        member_tiles = _assign_to_tiles(
            linkable.join(probe_block_counts, "circle"),
            explode(_all_block_ids("rows")),
            _block_id("blocks"),
        )
        return connected_components(
            roots.union(self._links(probe_tiles.union(member_tiles), candidates))
        )

    def _linkable(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return members that may match another component in their group. Every such pair has an ``is_probe`` member.

        The number of shingles a text can share bounds the size of any text it matches (``reach``). So the smaller
        text of a matching pair is within its own bound. Also, at least one of the pair is outside the group's
        main component. Whichever of these two conditions selects fewer members defines the probes.
        """
        size = col("size")
        max_match_size = col("reach")
        threshold = self._threshold
        max_size_sum = (
            F.least("size", "shared")
            * (threshold.numerator + threshold.denominator)
            / threshold.numerator
        )
        member_stats = members.join(self._shared_shingles(members, candidates), "root")
        member_stats = materialize(
            member_stats.withColumn("reach", floor(max_size_sum) - size), "reaches"
        )
        is_within_bound = size <= max_match_size
        is_outside_main = col("root") != col("main")
        group_stats = member_stats.groupBy("circle").agg(
            F.min(when(is_within_bound, size)).alias("least_open"),
            (count_if(is_within_bound) < count_if(is_outside_main)).alias("few_open"),
        )
        eligible = member_stats.join(
            materialize(group_stats, "openness"), "circle"
        ).where(col("least_open") <= max_match_size)
        is_probe = (
            when(col("few_open"), is_within_bound)
            .otherwise(is_outside_main)
            .alias("is_probe")
        )
        return eligible.select("circle", "id", "seats", "blocks", is_probe)

    def _shared_shingles(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Count, per ``root``, the distinct shingles that are ``shared`` with another component."""
        tiles = _attach_texts(self._component_tiles(members), candidates)
        owners = tiles.mapInArrow(
            partial(_emit_shingle_owners, self.width),
            "shingle long, root long, count long",
        ).distinct()
        owner_counts = owners.groupBy("shingle").agg(
            F.min("root").alias("root"), count("shingle").alias("holders")
        )
        unshared = owner_counts.where(col("holders") == 1).select("root", lit(-1))
        shared_counts = (
            owners.select("root", "count")
            .union(unshared)
            .groupBy("root")
            .agg(F.sum("count").alias("shared"))
        )
        return materialize(shared_counts, "shared").where(col("root").isNotNull())

    def _component_tiles(self, members: DataFrame) -> DataFrame:
        """Assign each member to exactly one tile, keeping its ``root``.

        A component that fits in a block goes into a single tile, co-located with others from its candidate group,
        with which it shares the most shingles. A larger component is split across dedicated tiles.
        """
        group_id = F.min("circle").alias("circle")
        fits_in_block = col("seats") <= self.block_texts
        texts = members.groupBy("id", "root", "seats").agg(group_id)
        components = materialize(
            texts.groupBy("root").agg(group_id, F.sum("seats").alias("seats")),
            "components",
        )
        block_counts = self._blocks(components.where(fits_in_block), "blocks", least=1)
        shared_block = pmod(F.hash("root"), "blocks")
        dedicated_block = _block_id(ceil(col("seats") / self.block_texts))
        joined = texts.select("id", "root").join(
            components.join(block_counts, "circle", "left"), "root"
        )
        tile_row = when(fits_in_block, -1).otherwise(col("root"))
        return _assign_to_tiles(
            joined,
            tile_row,
            when(fits_in_block, shared_block).otherwise(dedicated_block),
            "root",
        )

    def _blocks(self, members: DataFrame, output_col: str, least: int) -> DataFrame:
        """Count the blocks each candidate group needs, keeping only groups with ``least`` or more."""
        num_blocks = (
            F.least(ceil(F.sum("seats") / self.block_texts), count("*"))
            .cast("int")
            .alias(output_col)
        )
        return materialize(
            members.groupBy("circle").agg(num_blocks).where(col(output_col) >= least),
            "blocks",
        )

    def _links(self, tiles: DataFrame, candidates: DataFrame) -> DataFrame:
        find_edges = partial(_link_tiles, self.width, self._threshold)
        return _attach_texts(tiles, candidates).mapInArrow(
            find_edges, "id long, root long"
        )


def _prefilter_by_bitmap(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` may be in ``keys``, to avoid shuffling most texts. False positives rise as the bitmap fills."""
    word_index = pmod(F.hash("key"), lit(min(keys.count() + 1, _BITMAP_WORDS)))
    bit_mask = expr("shiftleft(1L, int(pmod(xxhash64(key), 64)))")
    bitmap = broadcast(
        keys.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    )
    return (
        df.withColumn("word", word_index)
        .join(bitmap, "word")
        .where(bit_mask.bitwiseAND(col("bits")) != 0)
    )


def _row_key(key: Column, doc_id: Column) -> Column:
    return concat(key, or_empty(doc_id.cast("string")).cast("binary")).alias("row_key")


def _assign_to_tiles(
    members: DataFrame, tile_row: Column, tile_col: Column, *carry: str
) -> DataFrame:
    return members.select(
        "circle", tile_row.alias("down"), tile_col.alias("across"), "id", *carry
    )


def _attach_texts(tiles: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join texts to their tile assignments, making each tile contiguous within a single partition."""
    joined = tiles.join(candidates, "id").withColumn("text", make_valid_utf8("text"))
    return joined.repartition(*_TILE).sortWithinPartitions(*_TILE, "id")


def _block_id(num_blocks: Column | str) -> Column:
    return pmod(F.hash("id"), num_blocks)


def _all_block_ids(num_blocks_col: str) -> Column:
    return sequence(lit(0), col(num_blocks_col) - 1)


def _emit_shingle_owners(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each ``shingle`` once per tile with its owning ``root``, or null if it has multiple owners in that tile.

    Shingles with multiple owners are already known to be shared, so each owner gets one row with their total ``count``.
    """
    for rows, is_tile_start in iter_complete_groups(_TILE, batches):
        for start, end in pairwise(
            [*np.flatnonzero(is_tile_start).tolist(), len(rows)]
        ):
            sets = shingle_sets(rows["text"][start:end].combine_chunks(), width)
            owners = rows["root"][start:end].to_numpy().repeat(list(map(len, sets)))
            pairs = pa.table(
                {"shingle": np.concatenate(sets).view(np.int64), "root": owners}
            )
            pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
            roots = pairs["root"].to_numpy()
            shingles, first_indices, inverse_indices, owner_counts = np.unique_all(
                pairs["shingle"].to_numpy()
            )
            sole_owners = pa.array(roots[first_indices], mask=owner_counts > 1)
            yield pa.record_batch(
                {
                    "shingle": shingles,
                    "root": sole_owners,
                    "count": np.ones_like(shingles),
                }
            )
            overlapping_roots, counts = np.unique_counts(
                roots[owner_counts[inverse_indices] > 1]
            )
            yield pa.record_batch(
                {
                    "shingle": pa.nulls(len(overlapping_roots), pa.int64()),
                    "root": overlapping_roots,
                    "count": counts,
                }
            )


def _link_tiles(
    width: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs of full shingle sets in each tile, and link each text to the lowest id in its local component."""
    for rows, is_tile_start in iter_complete_groups(_TILE, batches):
        ids, roots = rows["id"].to_numpy(), []
        for start, end in pairwise([*np.flatnonzero(is_tile_start).tolist(), len(ids)]):
            sets = shingle_sets(rows["text"][start:end].combine_chunks(), width)
            sizes = np.array(list(map(len, sets)))
            overlaps = intersection_sizes(sets)
            adjacency = (
                overlaps * threshold.denominator
                >= (np.add.outer(sizes, sizes) - overlaps) * threshold.numerator
            )
            roots.append(
                ids[start + label_components(len(sets), *np.nonzero(adjacency))]
            )
        yield pa.record_batch({"id": ids, "root": np.concatenate(roots)})
