"""Helpers for building small test corpora. All texts, names and numbers in them are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stocktide.llm.queries import DOCUMENT_SCHEMA
from tests.support import assert_rows_equal, frame, collect_in_order

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = "row key size id root range run lane shard slot unit rows copies kept spans mentions lines n_lines".split()


def generate_random_text(
    num_words: int,
    seed: object,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ten", "ru", "sha", "pe"),
) -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples of ``doc_id``, ``text``, and optionally ``lang`` and ``source``."""
    return frame(
        spark,
        (dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows),
        DOCUMENT_SCHEMA,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts; null, negative and duplicate ids; and a duplicate row."""
    duplicate_text = generate_random_text(30, "shared")
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, generate_random_text(60_000, "long")),
        (9005, "x" * 200_000),
        (9006, "Ünï ΣΑΣ 日本語 🙂\x00 a b c"),
        (None, duplicate_text),
        (None, generate_random_text(30, "anonymous")),
        (None, None),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, generate_random_text(30, "same id")),
        (-(2**63), "one"),
        (2**63 - 1, "ONE"),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' columns, and one whose name needs quoting."""
    return docs.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMN_NAMES, "a.`b"))
    )


def read_sample_table(data_root: str, name: str, scale: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_root}/{scale}/{name}.parquet").to_pylist()


def assert_matches_sql(result: DataFrame, docs: DataFrame, query: str) -> None:
    """Assert that ``result`` has the schema and rows of a DuckDB query over ``docs``, registered as ``documents``."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        expected = connection.sql(query).to_arrow_table()
    actual = result.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(collect_in_order(actual), collect_in_order(expected))
