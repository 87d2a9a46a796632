"""Queries that run each corpus operator with production settings on a data directory's ``documents`` table.

Each returns an audit table with one row per document, with hashes in place of texts and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from stocktide.errors import InvalidArgumentError
from stocktide.llm.exact_duplicates import find_exact_duplicates
from stocktide.llm.language import LanguageModel
from stocktide.llm.line_index import drop_repeated_lines
from stocktide.llm.mentions import KINDS
from stocktide.llm.mixing import TrainingMix, cyclic_weights
from stocktide.llm.near_duplicates import NearDuplicates
from stocktide.llm.personal_data import find_personal_data
from stocktide.llm.piece_model import PieceModel, load_piece_model
from stocktide.llm.pieces import round_trip
from stocktide.llm.quality import QualityModel, extract_text_features
from stocktide.llm.rows import or_empty
from stocktide.llm.sharding import assign_shards
from stocktide.workspace import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
MIN_QUALITY_SCORE = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``<data_dir>/documents.parquet``."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def is_held_out() -> Column:
    """Flag the 20% of document ids that are held out from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def load_production_tokenizer(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from ``tokenizer_dir``, or from ``$TOKENIZER_DIR`` by default."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise InvalidArgumentError(
            "Set TOKENIZER_DIR to the folder that holds piece_bpe_32k.model."
        )
    return load_piece_model(f"{tokenizer_dir}/piece_bpe_32k.model")


def tokenize_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return each document's token ``ids`` (with EOS), token count, and hashes of the ids and the decoded text."""
    round_trip_df = docs.select(
        "doc_id", round_trip("text", model).alias("both_ways")
    ).select("doc_id", "both_ways.*")
    return round_trip_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with the production tokenizer and decode it again."""
    return tokenize_documents(
        read_documents(spark, data_dir), load_production_tokenizer()
    ).drop("ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all PII spans as ``kind:start:end``. The per-kind counts and the hash cover only format-matched spans."""

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(format_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    format_spans = F.filter("spans", lambda span: ~span["learned"])
    return find_personal_data(read_documents(spark, data_dir), carry=["doc_id"]).select(
        "doc_id",
        *map(count_spans, KINDS),
        sha2(serialize_spans(format_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        (size("spans") - size(format_spans)).cast("long").alias("n_learned"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 size-balanced shards. Resharding recomputes the layout, so ``grown_shard`` is null."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(or_empty("text"))
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(docs, SHARDS, carry=["doc_id", "text_crc32"])
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that share 75% of their five-word shingles, including transitive matches."""
    return NearDuplicates().find(read_documents(spark, data_dir), carry=["doc_id"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 1.5x the corpus word count, cycling source weights 5, 2, 1 and using each document at most twice."""
    return TrainingMix.plan(
        read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)
    ).report()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a model that treats those labelled good as positives and all others as unlabelled."""
    labels_df = spark.read.schema(LABEL_SCHEMA).parquet(f"{data_dir}/labels.parquet")
    trusted_df = (
        labels_df.where(col("quality") == 1)
        .select("doc_id", lit(True).alias("trusted"))
        .distinct()
    )
    docs = read_documents(spark, data_dir)
    features_df = materialize(
        docs.select(
            "doc_id", is_held_out(), extract_text_features("text").alias("traits")
        ),
        "traits",
    )
    model = QualityModel.fit(
        features_df.where(~col("held_out")).join(trusted_df, "doc_id", "left"),
        "traits",
        "trusted",
    )
    scored_df = features_df.select(
        "doc_id", "held_out", model.score("traits").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that are identical after whitespace normalization."""
    return find_exact_duplicates(read_documents(spark, data_dir), carry=["doc_id"])


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document line deduplication: a line of 20+ characters found in 3+ documents is kept in only one."""
    cleaned_df = drop_repeated_lines(read_documents(spark, data_dir), carry=["doc_id"])
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language, with the margin as ``score``. Low-margin predictions are flagged ``rejected``."""
    docs = read_documents(spark, data_dir)
    prediction = (
        LanguageModel.fit(docs.where(~is_held_out())).identify("text").alias("verdict")
    )
    return docs.select("doc_id", is_held_out(), prediction).select(
        "doc_id", "held_out", "verdict.*"
    )
