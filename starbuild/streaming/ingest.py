"""Ingest JSON log files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from starbuild.functions.events import is_play
from starbuild.functions.numbers import hash_bucket
from starbuild.operators.summaries import union_with_label
from starbuild.schemas import LOG_RECORD, STRING, Layout, extend_schema
from starbuild.sources import archive, feeds, staging
from starbuild.sources.files import Location
from starbuild.streaming.runner import REPLAY_WAVES, StreamJob, run_in_waves
from starbuild.workspace import create_temp_folder

LOG_RECORDS = Layout("log_records", extend_schema(LOG_RECORD, path=STRING))


class LogIngest(StreamJob):
    """Parses a stream of (path, body), staging valid lines and quarantining invalid ones."""

    name = "log_ingest"
    fields = ("path", "body")

    def select(self, stream: DataFrame) -> DataFrame:
        return feeds.typed_lines(stream, LOG_RECORD)

    def apply(self, batch_df: DataFrame, batch_key: str) -> None:
        self.table(LOG_RECORDS).append_once(
            batch_key, feeds.select_good_records(batch_df)
        )
        self.table(feeds.BAD_LOG_LINES).append_once(
            batch_key, feeds.select_bad_lines(batch_df)
        )

    def result(self) -> DataFrame:
        """Return each file's valid line, play and invalid line counts, and latest event time."""
        tables = {
            "good": self.table(LOG_RECORDS),
            "bad": self.table(feeds.BAD_LOG_LINES),
        }
        lines = union_with_label(
            "kind", {kind: table.read() for kind, table in tables.items()}
        )
        return lines.groupBy("path").agg(
            count_if(col("kind") == "good").alias("n_good"),
            count_if(is_play()).alias("n_plays"),
            count_if(col("kind") == "bad").alias("n_bad"),
            F.max("ts").alias("max_ts"),
        )


def stream_log_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay archived log files in waves, ingest each exactly once, and summarize the output.

    Returns one row per file, computed from the stored tables: the counts of valid lines, plays
    among them and quarantined lines, and the latest event time.
    """
    archived_lines = staging.log_lines(spark, data_dir)
    input_dir = Location(spark, create_temp_folder(spark, "inbox"))
    wave_index = hash_bucket("path", REPLAY_WAVES)
    wave_dirs = (
        Location(spark, archive.restore_files(archived_lines.filter(wave_index == i)))
        for i in range(REPLAY_WAVES)
    )

    def read_stream() -> DataFrame:
        pattern = f"*/{archive.in_volumes(feeds.MONTHLY_LOG_FILES)}"
        return archive.with_archived_paths(
            feeds.stream_lines(spark, str(input_dir), pattern), depth=2
        )

    return run_in_waves(LogIngest(spark, output), read_stream, wave_dirs, input_dir)
