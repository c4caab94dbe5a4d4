"""The songplays fact table and its incremental updates between full loads."""

from __future__ import annotations

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, pmod

from starbuild.functions.clock import month_filter
from starbuild.functions.text import all_not_null
from starbuild.operators import dimensions, facts
from starbuild.operators.ordering import add_row_numbers_without_shuffle
from starbuild.operators.skew import skew_join
from starbuild.schemas import BIGINT, BOOLEAN, INT, SONGPLAYS, STRING, Layout, struct
from starbuild.session import create_literal_df
from starbuild.sources.files import Location
from starbuild.sources.journal import JournaledTable
from starbuild.workspace import materialize, scratch

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Fact layout that retains the song title so that unmatched rows can be backfilled later.
REPAIRABLE_SONGPLAYS = SONGPLAYS.with_columns(
    item_in_session=BIGINT, song=STRING, backfilled=BOOLEAN
)

# Manifest entry for a log file. If year and month are set, only that month's plays were ingested;
# otherwise the whole file was.
INGESTED_FILE_SCHEMA = struct(file=STRING, year=INT, month=INT)


class FactTable(JournaledTable):
    """The songplays table. Ids stay unique, and interrupted writes never lose or duplicate rows.

    The table also keeps a manifest of ingested log files. The manifest is stored in the table's
    directory and committed together with the rows, so replacing the table discards it.
    """

    def __init__(self, spark: SparkSession, root: str, layout: Layout = SONGPLAYS):
        super().__init__(spark, root, layout)

    def taken_files(self) -> DataFrame:
        """Return the manifest of ingested log files.

        Raises ValueError if a non-empty table has no manifest, as new files cannot be identified.
        """
        if self._taken.exists():
            reader = self.spark.read.schema(INGESTED_FILE_SCHEMA)
            return reader.parquet(str(self._taken), recursiveFileLookup=True)
        if not self.read().isEmpty():
            raise ValueError(
                f"{self.location} has no record of its log files; load the logs again"
            )
        return create_literal_df(self.spark, [], INGESTED_FILE_SCHEMA)

    def replace_from_files(self, df: DataFrame, files: DataFrame) -> None:
        """Overwrite the table with `df` and record its source log files in the manifest."""
        batch_id = uuid4().hex
        self.replace(df)
        self._announce(batch_id, files)
        self._with_change(batch_id)

    def append_batch(
        self, batch_id: str, df: DataFrame, files: DataFrame | None = None
    ) -> None:
        """Append fact rows exactly once per `batch_id`, partitioned by the month of the play."""
        if not self.has_batch(batch_id):
            with scratch(self.spark):
                self._announce(batch_id, files)
                self.append_once(batch_id, self._with_new_ids(df))

    def rebuild_month(
        self,
        year: int,
        month: int,
        plays: DataFrame,
        songs: DataFrame,
        files: DataFrame | None = None,
    ) -> None:
        """Overwrite one month's partition with fact rows for the plays that started in it."""
        month_plays = plays.filter(month_filter("ts", year, month))
        batch_id = uuid4().hex
        if not month_plays.isEmpty():
            if files is not None:
                files = files.withColumns({"year": lit(year), "month": lit(month)})
            self._announce(batch_id, files)
            with scratch(self.spark):
                self._commit(
                    "replace",
                    self._with_new_ids(facts.songplays(month_plays, songs)),
                    batch_id,
                )
        elif not self.read_partitions([(year, month)]).isEmpty():
            self.clear_partition((year, month))

    def backfill(self, song_updates: DataFrame) -> None:
        """Backfill unmatched rows with the ids of the earliest delivered song with the same title.

        Requires the `REPAIRABLE_SONGPLAYS` layout. Only affected partitions are rewritten.
        """
        earliest_song = F.min(F.struct("file_date", "song_id", "artist_id")).alias(
            "found"
        )
        titled_songs = dimensions.filter_songs_with_ids(song_updates).filter(
            all_not_null("title")
        )
        song_lookup = materialize(
            titled_songs.groupBy(col("title").alias("song")).agg(earliest_song)
        )
        is_unmatched = col("song_id").isNull()
        unmatched_titles = (
            self.read().filter(is_unmatched).select("year", "month", "song").distinct()
        )
        affected_months = self.partitions_of(
            unmatched_titles.join(song_lookup, "song", "left_semi")
        )
        if not affected_months:
            return
        df = self.read_partitions(affected_months)
        backfilled = skew_join(
            df.filter(is_unmatched), song_lookup, ["song"], "left"
        ).withColumns(
            {
                "song_id": col("found.song_id"),
                "artist_id": col("found.artist_id"),
                "backfilled": col("found").isNotNull(),
            }
        )
        self.rewrite_partitions(
            df.filter(~is_unmatched).unionByName(backfilled.drop("found"))
        )

    def month_sizes(self) -> DataFrame:
        """Return (year, month, n_files, n_bytes) for each monthly partition."""
        files_by_month = self.files().groupBy("year", "month")
        return files_by_month.agg(
            count("*").alias("n_files"), F.sum("bytes").alias("n_bytes")
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact partitions that have more files than needed at `target_bytes` per file."""
        plan, n_tasks = [], 0
        for year, month, n_files, n_bytes in self.month_sizes().collect():
            n_target_files = -(-n_bytes // target_bytes)
            if n_files > n_target_files:
                plan.append((year, month, n_tasks, n_target_files))
                n_tasks += n_target_files
        if plan:
            df = self.read_partitions(entry[:2] for entry in plan)
            self.rewrite_partitions(
                df, lambda staged: _repartition_by_file_plan(staged, plan, n_tasks)
            )

    def _with_new_ids(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by month and assign consecutive ids to avoid exhausting the id range."""
        rebalanced = df.drop("songplay_id").hint("rebalance", *self.layout.partition_by)
        numbered = add_row_numbers_without_shuffle(rebalanced, "songplay_id")
        return numbered.withColumn(
            "songplay_id", col("songplay_id") + (self._next_id() - 1)
        )

    @property
    def _taken(self) -> Location:
        return self.journal / "taken"

    def _announcement(self, batch_id: str) -> Location:
        return self.journal / f"files-{sha256(batch_id.encode()).hexdigest()}"

    def _announce(self, batch_id: str, files: DataFrame | None) -> None:
        """Stage a batch's file list. It is added to the manifest only when the batch commits."""
        if files is not None:
            files.write.parquet(str(self._announcement(batch_id)), mode="overwrite")

    def _with_change(self, batch_id: str) -> None:
        staged_manifest = self._announcement(batch_id)
        if staged_manifest.exists():
            # The first file list becomes the manifest directory, so that directory is never empty.
            staged_manifest.move_to(
                self._taken / staged_manifest.name
                if self._taken.exists()
                else self._taken
            )

    def _next_id(self) -> int:
        """Return an id greater than all existing ids.

        The value is saved in the journal, so only the first batch needs a table scan.
        """
        id_state = (self.journal / "ids").read_note()
        if id_state is None:
            id_state = {"next": _get_next_id(self.read())}
            (self.journal / "ids").write_note(id_state)
        return id_state["next"]

    def _before_commit(self, staged: DataFrame) -> None:
        id_state = (self.journal / "ids").read_note()
        if id_state is not None:
            (self.journal / "ids").write_note(
                {"next": max(id_state["next"], _get_next_id(staged))}
            )


def _get_next_id(df: DataFrame) -> int:
    return df.agg(coalesce(F.max("songplay_id") + 1, lit(0))).first()[0]


def _repartition_by_file_plan(
    df: DataFrame, plan: list[tuple], n_tasks: int
) -> DataFrame:
    """Distribute each month's rows evenly across the task range that `plan` assigns to it."""
    task_ranges = create_literal_df(
        df.sparkSession, plan, struct(_year=INT, _month=INT, first=INT, n=INT)
    )
    same_month = df["year"].eqNullSafe(task_ranges["_year"]) & df["month"].eqNullSafe(
        task_ranges["_month"]
    )
    task_id = col("first") + pmod(F.hash("songplay_id"), col("n"))
    # Safe to broadcast: the plan has one row per month.
    with_task_id = df.join(broadcast(task_ranges), same_month).select(
        *df.columns, task_id.alias("_task")
    )
    return with_task_id.repartitionById(n_tasks, "_task").drop("_task")
