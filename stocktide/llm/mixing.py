"""Mix sources to target weights using pivotal sampling, with built-in Spark functions only.

If a source's target is 1.4 times its size, each document gets one copy plus a second with probability 0.4.
Independent Bernoulli sampling would only hit the target in expectation. Instead, pairs of documents randomly
transfer their fractional mass, measured in words, until one of them rounds to a full copy or to zero. This
preserves each document's inclusion probability and the source total. Blocks are processed independently, and each
passes its one unresolved document up a reduction tree, so no task has to hold an entire source.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stocktide.errors import InvalidArgumentError
from stocktide.functions.steps import Transform
from stocktide.llm.rows import (
    WORD_PATTERN,
    content_key,
    or_empty,
    pack_columns,
    deterministic_uniform,
    unpack_columns,
)
from stocktide.llm.splitters import with_rank
from stocktide.operators.joins import join_null_safe
from stocktide.workspace import materialize

_ROWS_PER_ARRAY = 10_000


def cyclic_weights(weights: Sequence[float]) -> Transform:
    """Assign ``weights`` to sources round-robin, in code point order with nulls last."""
    weight_array = lit([float(weight) for weight in weights])
    weight = get(weight_array, (col("rank") % len(weights)).cast("int"))
    return (
        lambda sources: with_rank(sources, "source")
        .withColumn("weight", weight)
        .drop("rank")
    )


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Transform:
    """Assign weights by source name, defaulting to ``others`` for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    weight = coalesce(*cases, lit(float(others)))
    return lambda sources: sources.withColumn("weight", weight)


@dataclass(frozen=True)
class TrainingMix:
    """The number of copies of each document in a training mix. Create with ``TrainingMix.plan``.

    Rows with the same id, source and text form one sampling *unit*, whose copies are distributed evenly across them.
    """

    docs: DataFrame
    units: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        add_weights: Transform,
        volume: float = 1.5,
        most_copies: int = 2,
        seed: int = 0,
        fan_in: int = 512,
    ) -> Self:
        """Allocate ``volume`` times the total word count across sources, by the ``weight`` from ``add_weights``.

        Each target is capped at ``most_copies`` times the source size, and the excess is redistributed by weight.
        A source's sampled word count is less than one document away from its target. The result depends on the rows
        and ``seed``, not on row order or partitioning. Null is treated as a regular source, and texts without
        words are never sampled. Each node of the reduction tree processes about ``fan_in`` documents.
        """
        if volume < 0 or most_copies < 1 or fan_in < 2:
            raise InvalidArgumentError(
                "volume must be at least 0, most_copies at least 1 and fan_in at least 2"
            )
        word_count = (
            regexp_count(or_empty("text"), lit(WORD_PATTERN)).cast("long").alias("size")
        )
        units = docs.select(_unit_key(), "doc_id", "source", word_count).groupBy(
            "unit", "doc_id", "source", "size"
        )
        units = materialize(units.agg(F.count("*").alias("rows")), "mix-units")
        source_size = F.sum(col("size") * col("rows")).alias("source_size")
        sources = materialize(
            units.groupBy("source").agg(
                source_size, F.count("*").alias("source_units")
            ),
            "mix-sources",
        )
        sources = _with_targets(
            materialize(add_weights(sources), "mix-weights"), volume, most_copies
        )

        expected_copies = when(
            col("size") > 0, col("target") / col("source_size") * col("rows")
        ).otherwise(0.0)
        base_copies = join_null_safe(units, sources, ["source"]).withColumn(
            "copies", floor(expected_copies)
        )
        residuals = base_copies.withColumn(
            "mass", (expected_copies - col("copies")) * col("size")
        ).where(col("mass") > 0)
        max_source_units = sources.agg(F.max("source_units")).first()[0] or 1
        extra_copies = _pivotal_sample(
            residuals, max_source_units, fan_in, seed
        ).withColumn("extra", lit(1))
        total_copies = col("copies") + coalesce("extra", lit(0))
        return cls(
            docs,
            base_copies.join(extra_copies, "unit", "left").withColumn(
                "copies", total_copies
            ),
        )

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` per input row."""
        copies = expr("(copies + repeat) div rows").alias("copies")
        sampled_words = (copies * col("size")).alias("taken")
        return _replicate_rows(self.units, "rows").select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", copies
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset with the input columns and one row per sampled copy."""
        unique_docs = self.docs.select(
            _unit_key(), pack_columns(self.docs)
        ).dropDuplicates(["unit"])
        sampled_units = self.units.where(col("copies") > 0).select("unit", "copies")
        return unpack_columns(
            _replicate_rows(unique_docs.join(sampled_units, "unit"), "copies")
        )


def _unit_key() -> Column:
    return content_key("text", "doc_id", "source").alias("unit")


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` (>= 1) times, indexed from 0 in ``repeat``. Exploding twice keeps arrays small."""
    last = col(count_col) - 1
    start = col("repeat")
    blocks = df.withColumn(
        "repeat", explode(sequence(lit(0), last, lit(_ROWS_PER_ARRAY)))
    )
    return blocks.withColumn(
        "repeat", explode(sequence(start, least(last, start + _ROWS_PER_ARRAY - 1)))
    )


def _with_targets(sources: DataFrame, volume: float, most_copies: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    cap = col("source_size") * most_copies
    weight = col("weight")
    total_words, min_weight = sources.agg(F.sum("source_size"), F.min(weight)).first()
    if not 0 <= (min_weight or 0) < math.inf:
        raise InvalidArgumentError("weights must be finite and not negative")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (volume * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _pivotal_sample(
    residuals: DataFrame, max_source_units: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the units whose fractional ``mass`` is rounded up to a full copy."""
    selected_dfs = []
    for level in count(1):
        block = pmod(
            xxhash64("unit", lit(level), lit(seed)),
            ceil(col("source_units") / fan_in**level),
        )
        entry = struct(
            "size",
            "unit",
            "mass",
            deterministic_uniform("unit", lit(-level), lit(seed)).alias("coin"),
        )
        # Sort by descending size so that documents are paired with others of similar size.
        entries = sort_array(collect_list(entry), asc=False).alias("entries")
        blocks = residuals.groupBy("source", "source_units", block.alias("block")).agg(
            entries
        )
        initial_state = struct(
            col("entries")[0].alias("open"),
            array().cast("array<binary>").alias("whole"),
        )
        outcome = aggregate(
            F.slice("entries", 2, size("entries")), initial_state, _pivotal_step
        ).alias("outcome")
        block_results = materialize(
            blocks.select("source", "source_units", outcome), "mix-level"
        )
        selected_dfs.append(
            block_results.select(explode("outcome.whole").alias("unit"))
        )
        residuals = block_results.select("source", "source_units", "outcome.open.*")
        if fan_in**level >= max_source_units:
            break
    final_sample = residuals.where(
        deterministic_uniform("unit", lit(0), lit(seed)) * col("size") < col("mass")
    )
    return reduce(DataFrame.union, selected_dfs, final_sample.select("unit"))


def _pivotal_step(state: Column, entry: Column) -> Column:
    """Randomly give one of two units their combined mass, capped at its size, preserving each unit's expected mass."""
    pivot = state["open"]
    total_mass = pivot["mass"] + entry["mass"]
    min_mass = greatest(total_mass - entry["size"], lit(0))
    max_mass = least(total_mass, pivot["size"])
    pivot_receives = entry["coin"] * (max_mass - min_mass) < pivot["mass"] - min_mass

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        residual = donor.withField("mass", total_mass - recipient["size"])
        recipient_selected = struct(
            residual.alias("open"),
            array_append(state["whole"], recipient["unit"]).alias("whole"),
        )
        donor_rejected = struct(
            recipient.withField("mass", total_mass).alias("open"),
            state["whole"].alias("whole"),
        )
        return when(total_mass >= recipient["size"], recipient_selected).otherwise(
            donor_rejected
        )

    return when(pivot_receives, transfer_mass(pivot, entry)).otherwise(
        transfer_mass(entry, pivot)
    )
