"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns. See ``stocktide.llm`` and its operators for how edge-case rows are handled.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from stocktide.llm.language import LanguageModel
from stocktide.llm.line_index import drop_repeated_lines
from stocktide.llm.mixing import TrainingMix, cyclic_weights
from stocktide.llm.near_duplicates import NearDuplicates
from stocktide.llm.queries import (
    SOURCE_WEIGHTS,
    is_held_out,
    load_production_tokenizer,
    read_documents,
    tokenize_documents,
)
from stocktide.llm.rows import pack_columns, unpack_columns
from stocktide.session import build_session
from stocktide.workspace import create_scratch_dir, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with no confident language prediction, including those whose text is null or has no letters."""
    model = LanguageModel.fit(docs.where(~is_held_out()))
    return docs.where(~model.identify("text")["rejected"])


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Rows are kept even if their text becomes empty."""
    packed_df = docs.select(
        pack_columns(docs).withField("text", lit("")).alias("row"), "doc_id", "text"
    )
    row = (
        col("row")
        .withField("text", col("kept_text"))
        .withField("n_chars", length("kept_text").cast("long"))
    )
    return unpack_columns(
        drop_repeated_lines(packed_df, carry=["row"]).select(row.alias("row"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return NearDuplicates().drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times so every source meets its target. Documents with no words are dropped."""
    return TrainingMix.plan(docs, cyclic_weights(SOURCE_WEIGHTS)).documents()


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return token IDs for every document copy in the mix, with digests of the decoded text."""
    return tokenize_documents(docs, load_production_tokenizer())


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``.

    Each stage's output is materialized as Parquet on shared storage, then its intermediate tables are deleted.
    """
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        stage_dir = create_scratch_dir(spark, name)
        with scratch_scope():
            result = stage(spark, docs, data_dir)
            result.write.mode("append").parquet(stage_dir)
        docs = spark.read.schema(result.schema).parquet(stage_dir)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into a tokenized training mix."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
