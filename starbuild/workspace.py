"""Temporary directories and intermediate tables on storage shared by all executors."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starbuild.sources.files import Location, ScratchDirectory

_scratch: ContextVar[ScratchDirectory | None] = ContextVar("scratch", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="starbuild-"))
    return context.getCheckpointDir()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, deleted when the application or `scratch` block exits."""
    if parent_dir := _scratch.get():
        folder = ScratchDirectory(parent_dir)
        folder.make_folder()
        return str(folder)
    return str(
        Location(spark, shared_folder(spark)).new_temporary_folder(f"starbuild-{label}")
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit so streaming jobs do not accumulate them."""
    folder = ScratchDirectory(Location(spark, shared_folder(spark)))
    token = _scratch.set(folder)
    try:
        yield
    finally:
        _scratch.reset(token)
        folder.remove()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if set; otherwise create a temporary output directory for a trial run."""
    return output or create_temp_folder(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate the DataFrame once, write it to Parquet on shared storage, and read it back.

    Unlike caching, this truncates the lineage, survives executor loss, and gives the planner
    accurate size statistics.
    """
    return _stored(rows, create_temp_folder(rows.sparkSession, "step"))


class IterationState:
    """Materializes the state of each iteration and deletes that of the previous one."""

    def __init__(self, spark: SparkSession):
        self._parent = Location(spark, create_temp_folder(spark, "steps"))
        self._current: ScratchDirectory | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize and return the next state, which may be derived from the current one."""
        previous_dir, self._current = self._current, ScratchDirectory(self._parent)
        materialized_df = _stored(rows, str(self._current))
        if previous_dir is not None:
            previous_dir.remove()
        return materialized_df


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
