"""Exactly-once, crash-safe table writes backed by a write-ahead journal.

New rows are first written to a staging directory. A commit record pointing to them then commits
the change, and only after that is the table modified. A failure before the commit leaves the table
unchanged; after the commit, the change is rolled forward the next time the table is opened.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from starbuild.schemas import Layout
from starbuild.sources.files import HIDDEN_PREFIXES, Location, ScratchDirectory
from starbuild.sources.tables import Table

Transform = Callable[[DataFrame], DataFrame]


class JournaledTable(Table):
    """A table that tracks writes by batch ID. Opening it completes any interrupted commit.

    The journal is stored inside the table directory, hidden from readers, so overwriting the whole
    table also clears its batch history.
    """

    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        super().__init__(spark, root, layout)
        self.create()
        self.journal = self.location / "_journal"
        self._pending = self.journal / "pending"
        pending_commit = self._pending.read_note()
        if pending_commit:
            self._publish(pending_commit)

    def has_batch(self, batch_id: str) -> bool:
        return self._receipt(batch_id).exists()

    def append_once(self, batch_id: str, df: DataFrame) -> None:
        """Append `df` unless this batch has already been applied."""
        if not self.has_batch(batch_id):
            self._commit("append", self._arranged(df), batch_id)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Transform,
        batch_id: str | None = None,
        partitions: Sequence[Sequence] | None = None,
    ) -> None:
        """Upsert `df` by applying `merge_fn` to the existing and new rows of its partitions.

        `merge_fn` must not move rows between partitions or leave a partition empty. Pass a
        `batch_id` if the merge is not idempotent, as with counts. Pass `partitions`, if known,
        to avoid evaluating `df` twice.
        """
        if batch_id is None or not self.has_batch(batch_id):
            existing_df = self.read_partitions(partitions or self.partitions_of(df))
            self._commit(
                "replace",
                self._arranged(merge_fn(existing_df.unionByName(df))),
                batch_id,
            )

    def rewrite_partitions(
        self,
        df: DataFrame,
        into_files: Transform | None = None,
        emptied: Sequence[Sequence] = (),
    ) -> None:
        """Overwrite the partitions present in `df`, which may itself be read from this table.

        `into_files` controls how rows are distributed across write tasks. The `emptied`
        partitions are truncated in the same commit.
        """
        self._commit(
            "replace", self._arranged(df), into_files=into_files, emptied=emptied
        )

    def _receipt(self, batch_id: str) -> Location:
        return self.journal / f"applied-{quote(batch_id, safe='')}"

    def _commit(
        self,
        action: str,
        df: DataFrame,
        batch_id: str | None = None,
        into_files: Transform | None = None,
        emptied: Sequence[Sequence] = (),
    ) -> None:
        if action == "replace" and not self.layout.partition_by:
            raise ValueError(f"{self.layout.name} has no partitions to replace")
        staging_dir = ScratchDirectory(self.journal)
        self._write(df, staging_dir, "errorifexists")
        self._before_commit(self._read([staging_dir], base=staging_dir))
        commit = {
            "action": action,
            "rows": staging_dir.name,
            "batch": batch_id or staging_dir.name,
        }
        commit["emptied"] = list(emptied)
        self._pending.write_note(commit)
        self._publish(commit, into_files)
        staging_dir.remove()

    def _before_commit(self, staged_df: DataFrame) -> None:
        """Pre-commit hook that gives subclasses the staged rows. The commit may still fail."""

    def _with_change(self, batch_id: str) -> None:
        """Hook for subclasses to apply their part of a commit. May run again during recovery."""

    def _publish(self, commit: dict, into_files: Transform | None = None) -> None:
        staging_dir = self.journal / commit["rows"]
        if commit["action"] == "append":
            _move_data_files(staging_dir, self.location)
        else:
            df = self._read([staging_dir], base=staging_dir)
            df = into_files(df) if into_files else df
            self._write(df, self.location, "overwrite", scope="dynamic")
        for partition in commit.get("emptied", ()):
            self.clear_partition(partition)
        self._with_change(commit["batch"])
        self._pending.move_to(self._receipt(commit["batch"]))


class RewritableTable(Table):
    """An unpartitioned table that can be overwritten with rows read from itself.

    Overwriting clears the table directory, so the staged rows and commit record are stored outside
    it. Opening the table restores it from them only if a failure left it incomplete.
    """

    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        super().__init__(spark, root, layout)
        self.journal = Location(spark, root) / "_journal" / layout.name
        self._pending = self.journal / "pending"
        if pending_commit := self._pending.read_note():
            if not self.is_complete():
                self._replace_from(self.journal / pending_commit["rows"])
            self._pending.write_note({})

    def rewrite(self, df: DataFrame) -> None:
        staging_dir = ScratchDirectory(self.journal)
        self._write(df, staging_dir, "errorifexists")
        self._pending.write_note({"rows": staging_dir.name})
        self._replace_from(staging_dir)
        self._pending.write_note({})
        staging_dir.remove()

    def _replace_from(self, staging_dir: Location) -> None:
        self.replace(self._read([staging_dir], base=staging_dir))


def _move_data_files(source: Location, target: Location) -> None:
    """Move data files to the matching partitions of `target`. Spark file names are unique."""
    for entry in source.children():
        if entry.name.startswith(HIDDEN_PREFIXES):
            continue
        destination = target / entry.name
        if not destination.exists():
            entry.move_to(destination)
        elif "=" in entry.name:
            _move_data_files(entry, destination)
