"""Tests for table round trips, write scope, idempotency and crash recovery."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starbuild.schemas import BIGINT, INT, SONGS, STRING, Layout, struct
from starbuild.sources.files import Location
from starbuild.sources.journal import JournaledTable
from starbuild.sources.tables import Table
from starbuild.sources.upserts import MIN_DELTAS_TO_COMPACT, UpsertTable
from starbuild.workspace import IterationState, materialize, scratch, shared_folder
from tests.builders import data_files, create_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.stops import stopping

COUNTS_LAYOUT = Layout(
    "counts", struct(part=INT, key=STRING, n=BIGINT), partition_by=("part",)
)
EXISTING_ROWS = [(None, "c", 1), (1, "a", 1), (2, "b", 1)]


def counts(spark, rows):
    return create_df(spark, "part int, key string, n bigint", rows)


def add_up(rows):
    return rows.groupBy("part", "key").agg(F.sum("n").alias("n"))


@pytest.fixture
def reopen(spark, tmp_path):
    """Seed a table with EXISTING_ROWS and return a factory that reopens it as a new run would."""
    Table(spark, str(tmp_path), COUNTS_LAYOUT).replace(counts(spark, EXISTING_ROWS))
    return lambda: JournaledTable(spark, str(tmp_path), COUNTS_LAYOUT)


def test_partition_values_round_trip(spark, tmp_path):
    artist_ids = ["", "007", "7", "1e3", "null", "a/b=c", " ü %41", "_a", "."]
    rows = [
        ("SO1", "t", artist_id, year, 1.5)
        for artist_id in artist_ids
        for year in (None, 0, 2**40)
    ]
    table = Table(spark, str(tmp_path), SONGS)
    table.replace(create_df(spark, SONGS.schema.toDDL(), rows))
    assert collect_sorted_rows(table.read()) == sort_rows(rows)
    assert dict(table.read().dtypes)["year"] == "bigint"


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, reopen):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        reopen().replace(counts(spark, [(1, "new", 5)]))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert collect_sorted_rows(reopen().read()) == [(1, "new", 5)]


def test_replace_partitions_preserves_other_partitions(spark, reopen):
    reopen().replace_partitions(counts(spark, [(1, "new", 5)]))
    assert collect_sorted_rows(reopen().read()) == [
        EXISTING_ROWS[0],
        (1, "new", 5),
        EXISTING_ROWS[2],
    ]


def test_read_partitions_lists_only_requested_partitions(reopen):
    df = reopen().read_partitions([(None,), (2,), (9,)])
    assert collect_sorted_rows(df) == [EXISTING_ROWS[0], EXISTING_ROWS[2]]
    assert not any("part=1" in file for file in df.inputFiles())


def test_missing_row_lookup_is_null_safe(spark, reopen):
    incoming_df = counts(spark, [*EXISTING_ROWS, (None, None, None)])
    table = reopen()
    assert collect_sorted_rows(table.missing(incoming_df)) == [(None, None, None)]
    table.append(table.missing(incoming_df))
    assert table.missing(incoming_df).isEmpty()


def test_small_batch_lookup_does_not_shuffle_large_table(spark, reopen, capsys):
    table = reopen()
    table.append(
        spark.range(400_000).selectExpr(
            "1 AS part", "sha(string(id)) AS key", "id AS n"
        )
    )
    missing_df = table.missing(counts(spark, [*EXISTING_ROWS, (1, None, 7)]))
    missing_df.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
    assert collect_sorted_rows(missing_df) == [(1, None, 7)]


def test_writes_with_batch_id_are_idempotent_across_runs(spark, reopen):
    for _ in range(2):
        reopen().append_once("first", counts(spark, [(1, "a", 2)]))
        reopen().merge(counts(spark, [(1, "a", 4)]), add_up, "second")
    assert collect_sorted_rows(reopen().read()) == [
        EXISTING_ROWS[0],
        (1, "a", 7),
        EXISTING_ROWS[2],
    ]


def test_merge_does_not_rewrite_other_partitions(spark, reopen):
    files_before = data_files(reopen().location)
    reopen().merge(counts(spark, [(1, "a", 4)]), add_up)
    unaffected_files = {
        name: mtime
        for name, mtime in files_before.items()
        if not name.startswith("part=1")
    }
    assert unaffected_files.items() <= data_files(reopen().location).items()


def test_replace_clears_batch_history(spark, reopen):
    reopen().append_once("first", counts(spark, EXISTING_ROWS))
    reopen().replace(counts(spark, []))
    assert not reopen().has_batch("first")


@pytest.mark.parametrize(
    ("step", "call"),
    [("write_note", 1), ("move_to", 1), ("move_to", 2), ("move_to", 4)],
)
def test_append_recovers_from_crash_at_any_step(spark, reopen, step, call):
    new_rows = [(1, "x", 1), (2, "y", 1), (3, "z", 1)]
    with stopping(Location, step, call):
        reopen().append_once("batch", counts(spark, new_rows))
    assert collect_sorted_rows(reopen().read()) in (
        EXISTING_ROWS,
        sort_rows(EXISTING_ROWS + new_rows),
    )
    reopen().append_once("batch", counts(spark, new_rows))
    assert collect_sorted_rows(reopen().read()) == sort_rows(EXISTING_ROWS + new_rows)


@pytest.mark.parametrize("step", ["write_note", "move_to"])
def test_merge_recovers_from_crash_before_or_after_commit(spark, reopen, step):
    with stopping(Location, step):
        reopen().merge(counts(spark, [(1, "a", 4)]), add_up, "batch")
    reopen().merge(counts(spark, [(1, "a", 4)]), add_up, "batch")
    assert collect_sorted_rows(reopen().read()) == [
        EXISTING_ROWS[0],
        (1, "a", 5),
        EXISTING_ROWS[2],
    ]


def test_merge_recovers_from_crash_that_left_partition_empty(spark, reopen):
    table = reopen()
    with stopping(Location, "move_to"):
        table.merge(counts(spark, [(1, "a", 4)]), add_up, "batch")
    table.clear_partition((1,))
    assert collect_sorted_rows(reopen().read()) == [
        EXISTING_ROWS[0],
        (1, "a", 5),
        EXISTING_ROWS[2],
    ]


def test_truncated_journal_entry_commits_nothing(spark, reopen):
    table = reopen()
    table.journal.make_folder()
    # Simulate a partially written journal entry.
    Path(str(table.journal), "pending").write_text('{"action": "app')
    reopen().append_once("batch", counts(spark, [(3, "z", 1)]))
    assert collect_sorted_rows(reopen().read()) == [*EXISTING_ROWS, (3, "z", 1)]


def test_materialize_writes_to_shared_directory(spark):
    materialized_df = materialize(counts(spark, EXISTING_ROWS))
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert collect_sorted_rows(materialized_df) == EXISTING_ROWS
    assert all(shared_dir in file for file in materialized_df.inputFiles())


def test_iteration_state_and_scratch_clean_up_only_their_own_tables(spark):
    def is_stored(rows) -> bool:
        return Location(spark, rows.inputFiles()[0]).exists()

    outer_df = materialize(spark.range(3))
    state = IterationState(spark)
    with scratch(spark):
        scratch_df = materialize(outer_df)
        first_df = state.replace(scratch_df)
        second_df = state.replace(first_df)
    assert list(map(is_stored, (outer_df, scratch_df, first_df, second_df))) == [
        True,
        False,
        False,
        True,
    ]


def test_small_upserts_are_compacted_without_rewriting_base_files(spark, tmp_path):
    def generate_counts(n_keys: int):
        return spark.range(n_keys).selectExpr(
            "1 AS part", "sha(string(id)) AS key", "1L AS n"
        )

    table = UpsertTable(spark, str(tmp_path), COUNTS_LAYOUT, add_up)
    table.upsert(generate_counts(100_000))
    base_files, row_counts = data_files(tmp_path), {}
    for _ in range(2 * MIN_DELTAS_TO_COMPACT):
        table.upsert(generate_counts(200))
        delta_files = data_files(tmp_path).keys() - base_files.keys()
        row_counts |= {
            name: pq.read_metadata(tmp_path / name).num_rows for name in delta_files
        }
        assert (
            sum(row_counts[name] > 0 for name in delta_files) <= MIN_DELTAS_TO_COMPACT
        )
    assert base_files.items() <= data_files(tmp_path).items()
    assert sum(row_counts.values()) <= 200 * (2 * MIN_DELTAS_TO_COMPACT + 2)
    assert collect_sorted_rows(table.read().groupBy("n").count()) == [
        (1, 99_800),
        (1 + 2 * MIN_DELTAS_TO_COMPACT, 200),
    ]


def test_crash_during_delta_compaction_does_not_double_count(spark, tmp_path):
    def upsert(batch_id: int) -> UpsertTable:
        table = UpsertTable(spark, str(tmp_path), COUNTS_LAYOUT, add_up)
        table.upsert(counts(spark, EXISTING_ROWS), f"batch {batch_id}")
        return table

    for batch_id in range(MIN_DELTAS_TO_COMPACT):
        upsert(batch_id)
    with stopping(Table, "clear_partition", 2):
        upsert(MIN_DELTAS_TO_COMPACT)
    upsert(0)
    assert collect_sorted_rows(upsert(MIN_DELTAS_TO_COMPACT).read()) == [
        (*row[:2], MIN_DELTAS_TO_COMPACT + 1) for row in EXISTING_ROWS
    ]
