"""Read a delivery: the JSON files of both feeds at the configured locations."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from starbuild.config import LoadConfig
from starbuild.functions.events import is_play
from starbuild.functions.paths import split_pattern
from starbuild.operators.facts import PLAY_FIELDS
from starbuild.operators.privacy import anonymize_plays
from starbuild.schemas import LOG_RECORD, SONG_RECORD, Layout
from starbuild.sources import feeds
from starbuild.sources.tables import Table
from starbuild.workspace import materialize

# The log fields that are loaded into the star schema or determine which rows are loaded.
_STAR_FIELDS = ("page", "firstName", "lastName", "gender", *PLAY_FIELDS)


class Delivery:
    """Reader for a delivery's valid records. Bad lines go to the quarantine, if one is configured.

    JSON parsing dominates the cost of a load, so each feed is parsed on first access and
    materialized as Parquet for all downstream tables. If `log_lines` is given, only those
    (path, body) rows of the configured log files are used.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: LoadConfig,
        log_lines: DataFrame | None = None,
    ):
        self.spark = spark
        self.config = config
        self._listed = {} if log_lines is None else {"logs": log_lines}

    def lines(self, feed: str) -> DataFrame:
        """Return the raw lines of `songs` or `logs`. Lists files once and raises if none are found."""
        if feed not in self._listed:
            root, pattern = split_pattern(self.config.location(feed))
            read_feed = feeds.read_tiny_files if feed == "songs" else feeds.read_lines
            self._listed[feed] = read_feed(self.spark, root, pattern)
        return self._listed[feed]

    @cached_property
    def song_records(self) -> DataFrame:
        # Rebalance to compact the many small input files into a few large ones.
        parsed_df = feeds.typed_lines(self.lines("songs"), SONG_RECORD).hint(
            "rebalance"
        )
        return feeds.select_good_records(self._stored(parsed_df, feeds.BAD_SONG_LINES))

    @cached_property
    def events(self) -> DataFrame:
        """Log records for all page types, with every field and the source URI in `file`."""
        parsed_df = self._stored(
            feeds.typed_lines(self.lines("logs"), LOG_RECORD), feeds.BAD_LOG_LINES
        )
        return feeds.select_good_records(parsed_df).withColumn("file", self.log_file)

    @cached_property
    def _star_lines(self) -> DataFrame:
        """Parsed log lines with their source `file`, pruned to the fields the star schema needs."""
        parsed_df = feeds.typed_lines(self.lines("logs"), LOG_RECORD, _STAR_FIELDS)
        return self._stored(parsed_df, feeds.BAD_LOG_LINES).withColumn(
            "file", self.log_file
        )

    @cached_property
    def plays(self) -> DataFrame:
        """Play events from the log, anonymized for users who requested erasure."""
        plays = self._star_lines.filter(is_play())
        requests = self.erasure_requests()
        return plays if requests is None else anonymize_plays(plays, requests)

    def erasure_requests(self) -> DataFrame | None:
        """Read the current erasure requests, if configured. Raises if the table or column is missing."""
        if not self.config.erasures:
            return None
        requests = self.spark.read.parquet(self.config.erasures)
        return requests.select(requests["userId"].cast("string"))

    @property
    def log_files(self) -> DataFrame:
        return self._star_lines.select("file").distinct()

    @property
    def log_file(self) -> Column:
        """Column expression that resolves a row's `path` to the URI of its log file."""
        return feeds.file_uri(
            self.spark, split_pattern(self.config.location("logs"))[0]
        )

    def _stored(self, parsed_df: DataFrame, quarantine_layout: Layout) -> DataFrame:
        materialized_df = materialize(parsed_df)
        if self.config.quarantine:
            feeds.quarantine(
                materialized_df,
                Table(self.spark, self.config.quarantine, quarantine_layout),
            )
        return materialized_df
