"""Start streaming jobs, and replay a stored log through them to backfill their tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date
from pyspark.sql.streaming import StreamingQuery

from starbuild.functions.numbers import truncating_div
from starbuild.schemas import Layout
from starbuild.sources.files import Location
from starbuild.sources.journal import JournaledTable
from starbuild.workspace import create_temp_folder, resolve_output_folder, scratch

REPLAY_WAVES = 3


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one output directory.

    Spark reprocesses a micro-batch if the job stops before committing it to the checkpoint, so
    `apply` must be idempotent.

    Attributes:
        name: the job identifier used on the command line and in the checkpoint path.
        fields: the input stream columns that the job reads.
    """

    name: str
    fields: Sequence[str]

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.spark = spark
        self.output = resolve_output_folder(spark, output)
        self.progress = Location(spark, self.output) / "_progress" / self.name

    def table(self, layout: Layout) -> JournaledTable:
        return JournaledTable(self.spark, self.output, layout)

    @abstractmethod
    def select(self, stream: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, selecting the rows and columns the job needs."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_key: str) -> None:
        """Update the job's tables with one micro-batch of the selected rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every `interval`, or `availableNow` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.select(stream)
            .writeStream.foreachBatch(self._apply_cached)
            .option("checkpointLocation", str(self.progress))
            .trigger(**trigger)
            .start()
        )

    def _apply_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint; the query ID keeps batch keys unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_df.persist()
        try:
            with scratch(self.spark):
                self.apply(batch_df, f"{query_id}-{batch_id}")
        finally:
            batch_df.unpersist()


def run_in_waves(
    job: StreamJob,
    read_stream: Callable[[], DataFrame],
    wave_dirs: Iterable[Location],
    input_dir: Location,
) -> DataFrame:
    """Move each wave of files into the stream's input directory, restarting the job for each."""
    if job.progress.exists():
        raise ValueError(
            f"{job.output} has been fed before; a replay would count events twice"
        )
    for wave_dir in wave_dirs:
        wave_dir.move_to(input_dir / wave_dir.name.replace("=", "-"))
        job.start(read_stream()).awaitTermination()
    return job.result()


def replay_events(
    job: StreamJob, events: DataFrame, n_waves: int = REPLAY_WAVES
) -> DataFrame:
    """Replay stored events through the job in arrival order, in equal `file_date` ranges."""
    spark = events.sparkSession
    day = unix_date("file_date")
    first_day, last_day = events.agg(F.min(day), F.max(day)).first()
    if first_day is None:
        return job.result()
    wave_index = truncating_div((day - first_day) * n_waves, last_day - first_day + 1)
    pending_dir, input_dir = (
        Location(spark, create_temp_folder(spark, name)) for name in ("waves", "inbox")
    )
    replay_df = events.select(*job.fields, wave_index.alias("wave"))
    replay_df.write.partitionBy("wave").parquet(str(pending_dir), mode="append")
    wave_dirs = [pending_dir / f"wave={i}" for i in range(n_waves)]

    def read_stream() -> DataFrame:
        reader = spark.readStream.schema(replay_df.drop("wave").schema)
        return reader.parquet(str(input_dir), recursiveFileLookup=True)

    return run_in_waves(job, read_stream, filter(Location.exists, wave_dirs), input_dir)
