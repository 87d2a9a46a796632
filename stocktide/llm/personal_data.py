"""Detect personal data (PII) by bootstrapping from identifiers that match a known format.

These seeds and all other candidate identifiers form a bipartite graph with the lexical patterns they occur in,
such as ``call me on _``. Each round scores a pattern by the fraction of its distinct identifiers known to be of
one kind, then propagates that kind to all identifiers of the high-confidence patterns. A local phone number or
a spelled-out address is therefore detected from its context first, and then everywhere else it occurs.
An identifier's spelling is also a pattern, which recovers numbers whose format match is broken by adjacent digits.
The texts are scanned once; each round only runs joins and aggregations over the graph.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
    transform,
)

from stocktide.llm.mentions import KINDS, identifier_value, mentions
from stocktide.llm.rows import or_empty, pack_columns, unpack_columns
from stocktide.workspace import materialize

# Pattern confidence is the lower bound of the Wilson score interval at this z-score.
_Z_SCORE = 1.96


def find_personal_data(
    docs: DataFrame,
    carry: Sequence[str] | None = None,
    min_confidence: float = 0.5,
    rounds: int = 3,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Return the ``carry`` columns (all by default) and ``spans``, sorted by start and then by ``KINDS`` order.

    Each span has ``kind``, ``start``, ``end`` (code points, exclusive), ``confidence`` and ``learned``.
    Format-matched spans have confidence 1 and may overlap across kinds. Learned spans never overlap other spans
    and are at most ``rounds`` pattern hops from a seed. Null or empty text has no spans. An identifier is counted
    once per pattern, so duplicate rows or texts do not inflate a pattern's confidence.

    ``examples`` supplies extra seeds with no recognizable format, such as patient numbers. It has the columns
    ``identifier`` and ``kind`` (any label); rows containing a null are ignored. An identifier needs at least six
    characters, including four digits or an at sign. Its spans are marked as learned, with confidence 1.
    """
    parsed_df = docs.select(
        pack_columns(docs, carry), mentions("text").alias("mentions")
    )
    parsed_df = materialize(
        parsed_df.withColumn("row_id", monotonically_increasing_id()), "mentions"
    )
    mentions_df = parsed_df.select("row_id", inline("mentions"))
    seeds_df = mentions_df.select("value", "kind")
    if examples is not None:
        seeds_df = seeds_df.union(
            examples.select(identifier_value("identifier"), "kind")
        )
    learned_df = _bootstrap_identifiers(mentions_df, seeds_df, min_confidence, rounds)

    matched_df = (
        mentions_df.where(col("kind").isNull()).drop("kind").join(learned_df, "value")
    )
    learned_spans_df = matched_df.groupBy("row_id").agg(
        collect_list(_sortable_span(struct("*"), col("confidence"), True)).alias(
            "added"
        )
    )
    format_spans = transform(
        F.filter("mentions", lambda m: m["kind"].isNotNull()),
        lambda m: _sortable_span(m, lit(1.0), False),
    )
    spans = sort_array(concat(format_spans, coalesce("added", array())))
    return unpack_columns(
        parsed_df.join(learned_spans_df, "row_id", "left"),
        spans=transform(spans, lambda span: span["span"]),
    )


def mask_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in the text with ``<kind>``. Overlapping spans are merged and use the first span's kind."""

    def mask_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_text, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return arrow_udf(mask_batch, "string")(make_valid_utf8(or_empty(text)), spans)


def _mask_text(text: str, spans: list[dict] | None) -> str:
    parts, cursor = [], 0
    for span in spans or ():
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"<{span['kind']}>"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _sortable_span(mention: Column, confidence: Column, learned: bool) -> Column:
    """Build a struct of two sort keys, start offset and kind rank, followed by the span."""
    mention_fields = (mention[name].alias(name) for name in ("kind", "start", "end"))
    span = struct(
        *mention_fields, confidence.alias("confidence"), lit(learned).alias("learned")
    )
    rank = array_position(lit(list(KINDS)), mention["kind"])
    return struct(
        mention["start"].alias("start"), rank.alias("rank"), span.alias("span")
    )


def _bootstrap_identifiers(
    mentions_df: DataFrame, seeds_df: DataFrame, min_confidence: float, rounds: int
) -> DataFrame:
    """Propagate the seed labels and return each labelled ``value`` with its ``kind`` and ``confidence``."""
    seeds_df = (
        seeds_df.dropna(subset="kind").groupBy("value").agg(F.min("kind").alias("kind"))
    )
    labelled_df = seeds_df = materialize(
        seeds_df.withColumn("confidence", lit(1.0)), "seeds"
    )
    edges_df = materialize(
        mentions_df.select(explode("patterns").alias("pattern"), "value").distinct(),
        "edges",
    )
    pattern_counts_df = edges_df.groupBy("pattern").agg(count("*").alias("instances"))
    candidate_patterns_df = pattern_counts_df.where(
        _wilson_lower_bound(col("instances"), col("instances")) >= min_confidence
    )
    edges_df = materialize(
        edges_df.join(materialize(candidate_patterns_df, "patterns"), "pattern"),
        "graph",
    )

    labelled_count = labelled_df.count()
    for _ in range(rounds):
        confidence = _wilson_lower_bound(F.sum("confidence"), F.max("instances")).alias(
            "confidence"
        )
        pattern_scores_df = (
            edges_df.join(labelled_df, "value")
            .groupBy("pattern", "kind")
            .agg(confidence)
        )
        accepted_patterns_df = materialize(
            pattern_scores_df.where(col("confidence") >= min_confidence), "trusted"
        )
        # Overlapping patterns are not independent evidence, so take the maximum confidence per identifier.
        evidence_df = seeds_df.unionByName(
            edges_df.join(accepted_patterns_df, "pattern").select(seeds_df.columns)
        )
        best_df = evidence_df.groupBy("value").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        labelled_df = materialize(best_df.select("value", "best.*"), "known")
        labelled_count, previous_count = labelled_df.count(), labelled_count
        if labelled_count == previous_count:
            break
    return labelled_df


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _Z_SCORE * sqrt(
        successes * (trials - successes) / trials + _Z_SCORE**2 / 4
    )
    return (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)
