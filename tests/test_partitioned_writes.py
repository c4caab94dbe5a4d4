"""Test that tasks stream rows to partition directories instead of buffering them for a sort."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from starbuild.operators import dimensions, facts
from starbuild.plans.fact_table import FactTable
from tests.builders import event, events, ms, song, song_records
from tests.comparing import collect_sorted_rows

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_compaction_uses_concurrent_writers_and_preserves_all_partitions(
    spark, tmp_path, monkeypatch
):
    months = [
        f"{year}-{month:02}-05" for year in (2023, 2024) for month in range(1, 13)
    ]
    plays_df = events(spark, *[event(ts=ms(month)) for month in months])
    fact_table = FactTable(spark, str(tmp_path))
    for batch_id in "ab":
        songs_df = dimensions.songs(song_records(spark, song()))
        fact_table.append_batch(batch_id, facts.songplays(plays_df, songs_df))
    rows_before = collect_sorted_rows(fact_table.read())
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(writer, *args, **options):
        writer_limits.append(int(writer._spark.conf.get(MAX_WRITERS_KEY)))
        assert spark.conf.get(MAX_WRITERS_KEY) == "0"
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    fact_table.compact()
    assert min(writer_limits) > 1
    assert spark.conf.get(MAX_WRITERS_KEY) == "0"
    assert collect_sorted_rows(fact_table.read()) == rows_before
    assert collect_sorted_rows(fact_table.month_sizes().select("n_files")) == [
        (1,)
    ] * len(months)
