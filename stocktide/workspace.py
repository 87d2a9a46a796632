"""Intermediate tables on shared storage, so that jobs survive the loss of any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from stocktide.errors import InvalidArgumentError
from stocktide.files import TemporaryFolder
from stocktide.settings import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(sc):
        raise InvalidArgumentError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stocktide-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, deleted when the enclosing scope (or, without one, the application) exits."""
    path = f"{get_checkpoint_root(spark)}/stocktide-{label}-{uuid.uuid4().hex}"
    scratch_dir = TemporaryFolder(spark, path)
    if (scoped_dirs := _scope.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block. Required for long-running jobs."""
    scoped_dirs: list[TemporaryFolder] = []
    token = _scope.set(scoped_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage like a checkpoint, while downstream queries still get column pruning, predicate
    pushdown and join planning based on the table's actual size. Pass ``spark`` to read it in another session:
    a micro-batch belongs to its stream's cloned session, where adaptive query execution may be disabled.
    """
    spark = spark or df.sparkSession
    path = create_scratch_dir(spark, label)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_position_hash() -> Column:
    """Hash each row's file path and row index. Stable across reads; requires rows read directly from Parquet."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")
