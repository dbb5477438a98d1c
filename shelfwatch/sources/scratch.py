"""Intermediate tables in the cluster's shared checkpoint directory.

Writing intermediate results as Parquet truncates their lineage. The tables survive executor loss,
support column pruning, and have a known size that Spark uses to plan downstream joins.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.session import is_local
from shelfwatch.sources.files import ManagedFolder, parquet_writer

# Duplicate rows compress to almost nothing, so size-based splits alone would not bound the rows read per task.
_ROWS_PER_FILE = 1_000_000

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwatch-"))
    return sc.getCheckpointDir()


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique output path under the checkpoint root, separate from scratch tables, which may be expired."""
    return ManagedFolder(
        spark, f"{get_checkpoint_root(spark)}/shelfwatch-output", f"{label}-"
    ).path


def resolve_output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return a job's output path under ``out_dir`` if given, otherwise a unique path under the checkpoint root."""
    return new_output_folder(spark, name) if out_dir is None else f"{out_dir}/{name}"


def _register_for_cleanup(folder: ManagedFolder) -> None:
    if (scratch_folders := _scope.get()) is not None:
        scratch_folders.append(folder)


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint root, which the enclosing :func:`scratch_scope` cleans up."""
    folder = ManagedFolder(
        spark, f"{get_checkpoint_root(spark)}/shelfwatch-scratch", "table-"
    )
    _register_for_cleanup(folder)
    return folder.path


def stored(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly materialize ``df`` as a scratch table and read it back in ``spark``, or by default in its own session."""
    spark = spark or df.sparkSession
    path = new_scratch_folder(spark)
    parquet_writer(df).option("maxRecordsPerFile", _ROWS_PER_FILE).save(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[list[ManagedFolder]]:
    """Track the scratch tables written inside the block and delete them on exit."""
    scratch_folders: list[ManagedFolder] = []
    token = _scope.set(scratch_folders)
    try:
        yield scratch_folders
    finally:
        _scope.reset(token)
        for folder in scratch_folders:
            folder.remove()


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    with scratch_scope() as scratch_folders:
        result = stored(compute())
        result_folder = scratch_folders.pop()
    _register_for_cleanup(result_folder)
    return result


class _RollingCheckpoint:
    """A checkpoint replaced at each step. The previous one and the step's scratch tables are then deleted."""

    def __init__(self, df: DataFrame):
        self.rows = df
        self._folder: ManagedFolder | None = None

    def apply(self, step: Callable[[DataFrame], DataFrame]) -> None:
        with scratch_scope() as scratch_folders:
            self.rows = stored(step(self.rows))
            previous_folder, self._folder = self._folder, scratch_folders.pop()
        _register_for_cleanup(self._folder)
        if previous_folder is not None:
            previous_folder.remove()


def apply_checkpointed_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, checkpointing after each. Only the final result stays on disk."""
    checkpoint = _RollingCheckpoint(df)
    for step in steps:
        checkpoint.apply(step)
    return checkpoint.rows


def iterate_until_converged(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    get_pending: Callable[[DataFrame], DataFrame],
    passes: int,
) -> DataFrame:
    """Apply ``step`` until ``get_pending`` returns no rows, and fail if that takes more than ``passes`` iterations.

    Each iteration is checkpointed, so query plans stay small and executor loss costs at most one
    iteration. The previous checkpoint is then deleted.
    """
    checkpoint = _RollingCheckpoint(stored(df))
    while not get_pending(checkpoint.rows).isEmpty():
        if (passes := passes - 1) < 0:
            raise ArithmeticError("an iteration did not come to an end")
        checkpoint.apply(step)
    return checkpoint.rows
