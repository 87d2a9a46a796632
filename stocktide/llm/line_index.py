"""Incremental, reversible line-level deduplication across documents.

A ``LineIndex`` is a folder of three tables:

* ``references`` records exactly which documents contain which lines. Inserts append a count of +1 and
  deletes append a negative count; ``compact`` sums these deltas.
* ``repeated`` lists the lines that currently meet the threshold, their document count, and the document that keeps each.
* ``filters`` stores the same lines as sharded cuckoo filters. At two bytes per entry they rule out most lines,
  so only the rest need an exact lookup. A line is removed from its filter when a delete takes it below the threshold.

An update recounts the lines in its documents. It is written as a new version and then committed with a single
marker file, so a failed update has no effect. Concurrent writers are not supported.
"""

import math
import uuid
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from stocktide.files import SharedPath
from stocktide.llm.batches import apply_text_kernel
from stocktide.llm.cuckoo import SLOTS, CuckooFilter
from stocktide.llm.rows import content_key, or_empty, pack_columns, unpack_columns
from stocktide.operators.joins import join_null_safe, lookup_table
from stocktide.workspace import materialize, create_scratch_dir, scratch_scope

_SCHEMAS = {
    "references": "key binary, doc_id long, refs long",
    "repeated": "key binary, documents long, keeper long",
    "filters": "shard int, stored binary",
}

# Load factors: filters start half full and are rebuilt with more shards once they exceed the maximum.
_INITIAL_LOAD, _HIGHEST_LOAD = 0.5, 0.85
_PROBES_PER_TASK = 50_000

# Suffix for versions that store a full snapshot of the references rather than a delta.
_WHOLE = "-whole"


class LineIndex:
    """Persistent index of the lines repeated across the documents inserted so far.

    Texts are split on line feeds; a null or empty text is one empty line. A line's key is the line trimmed of ASCII
    whitespace, with A-Z lowercased. A key is repeated if it has at least ``least_chars`` code points and occurs under
    at least ``least_documents`` distinct ids. Null ids count as a single id that sorts before all others.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        least_chars: int = 20,
        least_documents: int = 3,
    ):
        self._spark = spark
        self._least_chars = least_chars
        self._least_documents = least_documents
        self._folder = f"{folder}/chars-{least_chars}-documents-{least_documents}"

    def insert(self, docs: DataFrame) -> None:
        """Index the documents' lines. A row inserted twice counts as one document but must be deleted twice."""
        with scratch_scope():
            self._update(_build_references(self._lines(docs)))

    def delete(self, docs: DataFrame) -> None:
        """Undo ``insert`` for these rows. Lines that were never inserted under a row's id are ignored."""
        with scratch_scope():
            requested = _sum_references(_build_references(self._lines(docs)), "asked")
            existing = _sum_references(
                self._table("references").join(
                    requested.select("key").distinct(), "key"
                ),
                "held",
            )
            matched = join_null_safe(requested, existing, ["key", "doc_id"])
            self._update(
                matched.select("key", "doc_id", (-least("asked", "held")).alias("refs"))
            )

    def compact(self) -> None:
        """Write the net reference counts as a snapshot that later updates build on. Results are unaffected.

        Once the ``superseded`` folders are removed, the index retains no data from deleted documents.
        """
        version = self._next_version() + _WHOLE
        self._write(
            _sum_references(self._table("references"), "refs"), "references", version
        )
        for name in ("repeated", "filters"):
            self._write(self._table(name), name, version)
        self._commit(version)

    def superseded(self) -> list[str]:
        """List the folders of committed versions that the index no longer reads, for use by a retention job."""
        versions = self._versions()
        obsolete = (
            f"{self._folder}/{v}/{name}"
            for name in _SCHEMAS
            for v in versions[: _last_full_version_index(name, versions)]
        )
        return [
            folder for folder in obsolete if SharedPath(self._spark, folder).exists()
        ]

    def repeated(self) -> DataFrame:
        """Return each repeated line's hashed ``key``, its ``documents`` count, and the largest id as ``keeper``."""
        return self._table("repeated")

    def drop_repeated(
        self, docs: DataFrame, carry: Sequence[str] | None = None, insert: bool = False
    ) -> DataFrame:
        """Remove each repeated line from all documents except its ``keeper``, indexing ``docs`` first if ``insert``.

        Returns the ``carry`` columns (all by default), ``n_lines`` (before removal), ``n_dropped`` and ``kept_text``,
        which is empty if every line was removed.
        """
        lines = self._lines(docs)
        if insert:
            self._update(_build_references(lines))
        matched = self._passing_filters(lines).join(self.repeated(), "key")
        duplicates = matched.where(~col("doc_id").eqNullSafe(col("keeper")))
        dropped = materialize(
            duplicates.groupBy("row_key").agg(collect_set("line").alias("dropped")),
            "dropped-lines",
        )
        rows = docs.select(
            pack_columns(docs, carry), _row_key(), or_empty("text").alias("text")
        )
        rows = rows.join(dropped, "row_key", "left").withColumn(
            "lines", split("text", "\n")
        )
        keep_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
        kept_text = array_join(transform(keep_indices, lambda i: get("lines", i)), "\n")
        return unpack_columns(
            rows,
            n_lines=size("lines").cast("long"),
            n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
            kept_text=coalesce(kept_text, "text"),
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        """Return the ``line`` number and hashed key of every line that meets the minimum length."""
        keys = apply_text_kernel(
            partial(_line_keys, self._least_chars), "array<binary>", "text"
        ).alias("keys")
        keyed_docs = materialize(
            docs.select(_row_key(), col("doc_id").cast("long"), keys), "line-keys"
        )
        return keyed_docs.select(
            "row_key", "doc_id", posexplode("keys").alias("line", "key")
        ).dropna(subset="key")

    def _versions(self) -> list[str]:
        return sorted(SharedPath(self._spark, f"{self._folder}/commits").names())

    def _next_version(self) -> str:
        return f"{len(self._versions()):010d}-{uuid.uuid4().hex}"

    def _commit(self, version: str) -> None:
        SharedPath(self._spark, f"{self._folder}/commits/{version}").touch()

    def _table(self, name: str) -> DataFrame:
        versions = self._versions()
        return self._read(name, *versions[_last_full_version_index(name, versions) :])

    def _read(self, name: str, *versions: str) -> DataFrame:
        return self._spark.read.schema(_SCHEMAS[name]).parquet(
            *(f"{self._folder}/{v}/{name}" for v in versions)
        )

    def _write(self, rows: DataFrame, name: str, version: str) -> DataFrame:
        rows.write.parquet(f"{self._folder}/{version}/{name}")
        return self._read(name, version)

    def _update(self, changes: DataFrame) -> None:
        version = self._next_version()
        references = self._write(changes, "references", version)
        unchanged = self.repeated()
        if self._versions():
            changed_keys = materialize(
                references.select("key").distinct(), "touched-lines"
            )
            references = references.union(
                self._table("references").join(changed_keys, "key", "left_semi")
            )
            unchanged = unchanged.join(changed_keys, "key", "left_anti")
        doc_counts = (
            _sum_references(references, "refs")
            .groupBy("key")
            .agg(count("*").alias("documents"), F.max("doc_id"))
        )
        repeated = unchanged.union(
            doc_counts.where(col("documents") >= self._least_documents)
        )
        self._write(
            self._updated_filters(self._write(repeated, "repeated", version)),
            "filters",
            version,
        )
        self._commit(version)

    def _updated_filters(self, repeated: DataFrame) -> DataFrame:
        """Insert newly repeated keys and delete stale ones, rebuilding with more shards if capacity is exceeded."""
        filters = self._table("filters")
        old_keys = self.repeated().select("key")
        new_keys = repeated.select("key")
        num_shards = filters.count()
        num_keys = new_keys.count()
        has_capacity = 0 < num_keys <= _HIGHEST_LOAD * SLOTS * num_shards
        while True:
            if not has_capacity:
                num_shards = (
                    max(math.ceil(num_keys / (_INITIAL_LOAD * SLOTS)), num_shards + 1)
                    if num_keys
                    else 1
                )
                filters = filters.limit(0)
                old_keys = old_keys.limit(0)
            added = new_keys.join(old_keys, "key", "left_anti")
            removed = old_keys.join(new_keys, "key", "left_anti")
            changes = added.withColumn("added", lit(True)).union(
                removed.withColumn("added", lit(False))
            )
            all_shards = self._spark.range(num_shards).select(
                col("id").cast("int").alias("shard")
            )
            changes_by_shard = changes.select(
                *_shard_and_hash_columns(num_shards), "added"
            ).groupBy("shard")
            cogrouped = changes_by_shard.cogroup(
                all_shards.join(filters, "shard", "left").groupBy("shard")
            )
            updated = materialize(
                cogrouped.applyInArrow(_update_shard_filter, _SCHEMAS["filters"]),
                "filters",
            )
            if has_capacity := updated.where(col("stored").isNull()).isEmpty():
                return updated

    def _passing_filters(self, lines: DataFrame) -> DataFrame:
        """Return the lines that may be repeated. Skewed shards, e.g. from one very common line, are salted by ``lane``."""
        filters = self._table("filters")
        num_shards = max(filters.count(), 1)
        probes = lines.select("*", *_shard_and_hash_columns(num_shards))
        salt_counts = probes.groupBy("shard").agg(
            ceil(count("*") / _PROBES_PER_TASK).alias("lanes")
        )
        salt_counts = lookup_table(materialize(salt_counts, "lanes"), num_shards)
        probes = (
            probes.join(salt_counts, "shard")
            .withColumn("lane", pmod(xxhash64("row_key"), "lanes"))
            .drop("lanes")
        )
        salted_filters = filters.join(salt_counts, "shard").withColumn(
            "lane", explode(sequence(lit(0), col("lanes") - 1))
        )
        cogrouped = probes.groupBy("shard", "lane").cogroup(
            salted_filters.drop("lanes").groupBy("shard", "lane")
        )
        return cogrouped.applyInArrow(_probe_shard_filter, lines.schema)


def drop_repeated_lines(
    docs: DataFrame,
    carry: Sequence[str] | None = None,
    least_chars: int = 20,
    least_documents: int = 3,
) -> DataFrame:
    """Run ``LineIndex.drop_repeated`` on a single corpus, using a temporary index in the shared scratch folder."""
    index = LineIndex(
        docs.sparkSession,
        create_scratch_dir(docs.sparkSession, "line-index"),
        least_chars,
        least_documents,
    )
    return index.drop_repeated(docs, carry, insert=True)


def _last_full_version_index(name: str, versions: Sequence[str]) -> int:
    """Return the index of the latest version with a full snapshot of table ``name``."""
    snapshot_indices = (
        i
        for i, version in enumerate(versions)
        if name != "references" or version.endswith(_WHOLE)
    )
    return max(snapshot_indices, default=0)


def _row_key() -> Column:
    return content_key("text", "doc_id").alias("row_key")


def _build_references(lines: DataFrame) -> DataFrame:
    return lines.select("key", "doc_id", lit(1).cast("long").alias("refs"))


def _sum_references(references: DataFrame, name: str) -> DataFrame:
    return (
        references.groupBy("key", "doc_id")
        .agg(F.sum("refs").alias(name))
        .where(col(name) > 0)
    )


def _shard_and_hash_columns(num_shards: int) -> tuple[Column, Column]:
    return pmod(F.hash("key"), lit(num_shards)).alias("shard"), xxhash64("key").alias(
        "hash"
    )


def _line_keys(least_chars: int, texts: pa.Array) -> pa.Array:
    def hash_line(line: bytes) -> bytes | None:
        normalized = line.strip().lower()
        return (
            xxhash.xxh3_128_digest(normalized)
            if len(normalized.decode()) >= least_chars
            else None
        )

    keys = (
        list(map(hash_line, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    return pa.array(keys, pa.list_(pa.binary()))


def _update_shard_filter(changes: pa.Table, shard: pa.Table) -> pa.Table:
    """Apply ``changes`` to one shard's filter. ``stored`` is null in the result if the filter overflowed."""
    cuckoo = CuckooFilter(shard["stored"][0].as_py())
    changes = changes.sort_by("hash")
    cuckoo.delete(changes["hash"].filter(pc.invert(changes["added"])).to_numpy())
    inserted = cuckoo.insert(changes["hash"].filter(changes["added"]).to_numpy())
    return pa.table(
        {
            "shard": shard["shard"],
            "stored": pa.array([cuckoo.to_bytes() if inserted else None], pa.binary()),
        }
    )


def _probe_shard_filter(probes: pa.Table, shard: pa.Table) -> pa.Table:
    cuckoo = CuckooFilter(*shard["stored"].to_pylist())
    return probes.filter(cuckoo.may_contain(probes["hash"].to_numpy())).drop_columns(
        ["shard", "lane", "hash"]
    )
