"""Merge-on-read upserts on plain Parquet, with write cost that scales with the changes rather than table size."""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from stocktide.errors import NotPublishedError
from stocktide.files import SharedPath
from stocktide.functions.aggregates import sum_columns
from stocktide.functions.columns import any_of
from stocktide.functions.steps import Transform, unchanged

VERSION_COL = "_version"

COMPACTION_INTERVAL = 32

_CHANGES = "changes"
_FULL = "full"
# A "since<N>" directory holds the compacted changes from version N through its own version.
_SINCE = "since"
_FOLDER_NAME_PATTERN = re.compile(rf"(\d+)-({_CHANGES}|{_FULL}|{_SINCE}\d+)")

# Rewrite a compacted directory once its size is at most this multiple of all newer directories combined.
_REWRITE_RATIO = 2

# Bucket versions into parent directories so that listing the latest ones stays cheap as history grows.
_VERSIONS_PER_DIRECTORY = 500


def latest_by_key(keys: Sequence[str]) -> Transform:
    """Return a merge function that keeps the row with the highest version for each key."""

    def merge(df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in keys))
        latest_rows = df.groupBy(*keys).agg(max_by(values, VERSION_COL).alias("newest"))
        return latest_rows.select(*keys, "newest.*").select(*df.columns)

    return merge


def sum_by_key(keys: Sequence[str]) -> Transform:
    """Return a merge function that sums value columns by key and drops keys whose sums are all zero."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, VERSION_COL)]
        return (
            df.groupBy(*keys)
            .agg(*sum_columns(*value_cols))
            .where(any_of(col(name) != 0 for name in value_cols))
        )

    return merge


class MergeTable:
    """A merge-on-read table with one Parquet directory per batch of changes, combined by ``merge``.

    A version is committed once Spark writes its ``_SUCCESS`` marker and is immutable afterwards. Commits
    are therefore atomic for readers and idempotent on replay. Only a single writer is supported.

    When a read would span more than ``compact_every`` directories, the newest are compacted into one.
    Much larger, older directories are skipped, so a large table is only rewritten once changes reach half its size.
    ``merge`` may therefore receive partial history and must preserve tombstones and retractions; ``purge``
    removes them from the fully merged result. Compacted data is clustered by ``cluster_by`` to enable data
    skipping for filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Transform,
        compact_every: int | None = COMPACTION_INTERVAL,
        cluster_by: str | None = None,
        purge: Transform = unchanged,
    ):
        self.spark = spark
        self.path = path
        self._merge = merge
        self._compact_every = compact_every
        self._cluster_by = cluster_by
        self._purge = purge
        self._schema: StructType | None = None

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version (below ``before``, if given), or ``None`` if there is none."""
        return next((version for version, _ in self._current(before)), None)

    def has(self, version: int) -> bool:
        """Return whether ``version`` or a later version has been committed."""
        latest = self.latest_version()
        return latest is not None and latest >= version

    def commit(self, version: int, changes: DataFrame) -> None:
        """Commit ``changes`` as ``version``, unless the table is already at or past that version."""
        if self.has(version):
            return
        self._write(changes, version, _CHANGES)
        if (
            self._compact_every
            and len(active_entries := list(self._current())) > self._compact_every
        ):
            self._compact(active_entries)

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the table with ``df`` as of ``version``, unless it is already at or past that version."""
        if not self.has(version):
            self._write(df, version, _FULL)

    def read(
        self, before: int | None = None, narrow: Transform = unchanged
    ) -> DataFrame:
        """Read the merged table, using only versions below ``before`` if given. ``narrow`` filters keys pre-merge."""
        paths = [self._folder(*entry) for entry in self._current(before)]
        if not paths:
            raise NotPublishedError(f"Nothing has been stored at {self.path} yet.")
        return self._purge(self._merge(narrow(self._scan(paths)))).drop(VERSION_COL)

    def changes(self, version: int) -> DataFrame:
        """Return the rows committed as ``version``."""
        return self._scan([self._folder(version, _CHANGES)]).drop(VERSION_COL)

    def superseded(self) -> list[str]:
        """List directories no longer needed to read the table or replay its last batch, for retention cleanup."""
        required_entries = set(self._current(before=self.latest_version()))
        cutoff = max(required_entries, default=())
        return [
            self._folder(*entry)
            for entry in self._listed()
            if entry < cutoff and entry not in required_entries
        ]

    def _compact(self, active_entries: Sequence[tuple[int, str]]) -> None:
        """Compact single-batch directories along with older ones, stopping at the first that is much larger."""
        paths = [self._folder(*entry) for entry in active_entries]
        sizes = [SharedPath(self.spark, path).size() for path in paths]
        num_selected = max(sum(kind == _CHANGES for _, kind in active_entries), 2)
        while num_selected < len(paths) and sizes[num_selected] <= _REWRITE_RATIO * sum(
            sizes[:num_selected]
        ):
            num_selected += 1
        if num_selected == len(paths):
            merged, kind = self.read(), _FULL
        else:
            merged, kind = (
                self._merge(self._scan(paths[:num_selected])),
                f"{_SINCE}{active_entries[num_selected][0] + 1}",
            )
        if self._cluster_by:
            merged = merged.repartitionByRange(self._cluster_by).sortWithinPartitions(
                self._cluster_by
            )
        self._write(merged, active_entries[0][0], kind)

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version // _VERSIONS_PER_DIRECTORY}/{version}-{kind}"

    def _listed(self) -> Iterator[tuple[int, str]]:
        """Yield ``(version, kind)`` for every version directory, committed or not, newest first."""
        for bucket in sorted(
            filter(str.isdigit, SharedPath(self.spark, self.path).names()),
            key=int,
            reverse=True,
        ):
            matches = map(
                _FOLDER_NAME_PATTERN.fullmatch,
                SharedPath(self.spark, f"{self.path}/{bucket}").names(),
            )
            yield from sorted(
                ((int(match[1]), match[2]) for match in matches if match), reverse=True
            )

    def _current(self, before: int | None = None) -> Iterator[tuple[int, str]]:
        """Yield ``(version, kind)`` for the committed directories that make up the table, newest first.

        A commit implies that earlier change batches are committed, so only the newest and compacted directories
        are checked for a ``_SUCCESS`` marker.
        """
        found_commit = False
        for version, kind in self._listed():
            if before is not None and version >= before:
                continue
            success_marker = f"{self._folder(version, kind)}/_SUCCESS"
            if (found_commit and kind == _CHANGES) or SharedPath(
                self.spark, success_marker
            ).exists():
                found_commit = True
                yield version, kind
                if kind == _FULL:
                    return
                if kind != _CHANGES:
                    before = int(kind.removeprefix(_SINCE))

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*paths)

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        versioned = df.withColumn(VERSION_COL, lit(version).cast("long"))
        writer = versioned.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").parquet(self._folder(version, kind))
        self._schema = versioned.schema
