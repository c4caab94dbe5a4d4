"""Run a streaming job on the JSON log files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starbuild.config import LoadConfig
from starbuild.functions.paths import split_pattern
from starbuild.operators import facts
from starbuild.plans.deliveries import extend_star
from starbuild.plans.fact_table import FactTable
from starbuild.schemas import LOG_RECORD
from starbuild.sources import feeds
from starbuild.sources.delivery import Delivery
from starbuild.sources.tables import require_songs
from starbuild.streaming.counts import HourlyPlays, TrendingSongs
from starbuild.streaming.ingest import LogIngest
from starbuild.streaming.journeys import ListeningSpells, PlaysBeforeUpgrade
from starbuild.streaming.runner import StreamJob
from starbuild.streaming.star import CurrentUsers, UniquePlays


class LiveStar(StreamJob):
    """Incrementally loads the users, time and songplays tables from a stream of (path, body).

    The fact table's manifest of processed log files is shared with loads, appends and catch-ups,
    so a file already ingested by any of them is skipped.
    """

    name = "songplays"
    fields = ("path", "body")

    def __init__(self, spark: SparkSession, config: LoadConfig):
        super().__init__(spark, config.output)
        self.config = config
        self.songs = facts.build_title_index(require_songs(spark, config.output).read())
        # Fail at startup, rather than in the first batch, if the fact table has no file manifest.
        FactTable(spark, config.output).taken_files()

    def select(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch_df: DataFrame, batch_key: str) -> None:
        extend_star(Delivery(self.spark, self.config, batch_df), self.songs, batch_key)

    def result(self) -> DataFrame:
        return FactTable(self.spark, self.output).read()


STREAM_JOBS = {
    job.name: job
    for job in (
        LogIngest,
        LiveStar,
        UniquePlays,
        CurrentUsers,
        HourlyPlays,
        TrendingSongs,
        ListeningSpells,
        PlaysBeforeUpgrade,
    )
}


def open_job(spark: SparkSession, name: str, config: LoadConfig) -> StreamJob:
    """Create the named job, with its tables in the configured output directory."""
    if name == LiveStar.name:
        return LiveStar(spark, config)
    return STREAM_JOBS[name](spark, config.output)


def start_log_stream(
    job: StreamJob, config: LoadConfig, interval: str | None = None
) -> StreamingQuery:
    """Start the job on unprocessed log files, triggering every `interval`, or once if unset.

    Jobs that read `body` receive all raw lines; other jobs receive only valid parsed records.
    """
    lines = feeds.stream_lines(job.spark, *split_pattern(config.location("logs")))
    if "body" in job.fields:
        return job.start(lines, interval)
    records = feeds.select_good_records(feeds.typed_lines(lines, LOG_RECORD))
    return job.start(feeds.with_file_date(records), interval)
