"""Test the physical plan properties required to scale to large inputs."""

from __future__ import annotations

import re
from itertools import product
from pathlib import Path

import pytest

from starbuild.analytics.charts import top_songs_by_state
from starbuild.analytics.flow import song_pagerank, compute_track_pagerank
from starbuild.analytics.transitions import find_top_next_tracks, next_song_transitions
from starbuild.catalogue.misspellings import suggest_title_corrections
from starbuild.operators import dimensions, facts
from starbuild.schemas import LOG_RECORD
from starbuild.session import repartition_small_input
from starbuild.sources import feeds, staging
from starbuild.workspace import shared_folder
from tests.builders import event, events, song, song_records, write_files
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def plan(spark, capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_songplays_pushes_down_page_filter_and_prunes_columns(spark, odd_dir, plan):
    plan_text = plan(
        facts.songplays(staging.plays(spark, odd_dir), staging.songs(spark, odd_dir))
    )
    read_schema = next(
        schema
        for schema in re.findall(r"ReadSchema: (.*)", plan_text)
        if "page" in schema
    )
    assert set(re.findall(r"(\w+):", read_schema)) == {"page", *facts.PLAY_FIELDS}
    assert "EqualTo(page,NextSong)" in plan_text
    assert "Python" not in plan_text


def test_catalogue_is_broadcast_only_below_threshold(spark, odd_dir, plan, request):
    def explain_songplays() -> str:
        return plan(
            facts.songplays(
                staging.plays(spark, odd_dir), staging.songs(spark, odd_dir)
            )
        )

    assert "BroadcastHashJoin" in explain_songplays()
    request.getfixturevalue("without_broadcasts")
    assert "Broadcast" not in explain_songplays()


def test_songplays_distributes_skewed_title_across_partitions(
    spark, without_broadcasts, uncoalesced
):
    single_play_df = events(spark, event()).drop("ts", "song")
    plays_df = single_play_df.selectExpr("*", "explode(sequence(1L, 1500000L)) AS ts")
    plays_df = plays_df.selectExpr("*", "if(ts % 3 = 0, 'Dawn', string(ts)) AS song")
    songplays_df = facts.songplays(
        plays_df, dimensions.songs(song_records(spark, song()))
    )
    partition_counts_df = (
        songplays_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [count for _, count in collect_sorted_rows(partition_counts_df)]
    assert sum(partition_sizes) == 1_500_000
    assert max(partition_sizes) < 1_500_000 / 4


def test_time_dimension_shuffles_only_on_start_time(spark, odd_dir, plan):
    plan_text = plan(dimensions.time(staging.plays(spark, odd_dir)))
    assert re.findall(r"hashpartitioning\((\w+)#\d+, \d+\)", plan_text) == [
        "start_time"
    ]


def test_valid_line_is_parsed_once(spark, tmp_path, plan):
    lines_df = feeds.read_lines(
        spark, write_files(tmp_path, {"a.json": ["{}"]}), "*.json"
    )
    plays_df = dimensions.plays(
        feeds.select_good_records(feeds.typed_lines(lines_df, LOG_RECORD))
    )
    assert plan(plays_df).count("StructField(userAgent") == 1


def test_only_small_inputs_are_repartitioned_for_parallelism(spark, plan):
    assert "Exchange" in plan(
        repartition_small_input(spark.range(0, 1000, numPartitions=1))
    )
    assert "Exchange" not in plan(repartition_small_input(spark.range(10**12)))


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan):
    assert "row_number(), 5, Partial" in plan(top_songs_by_state(spark, odd_dir))


@pytest.mark.parametrize("crowded", [0, 1000])
def test_pagerank_matches_sql_with_hubs_or_explicit_edges(spark, odd_dir, crowded):
    ranks_df = compute_track_pagerank(staging.events(spark, odd_dir), crowded=crowded)
    assert_matches_sql(ranks_df, song_pagerank, odd_dir)


def test_pagerank_scratch_table_count_does_not_grow_with_iterations(spark, odd_dir):
    def count_scratch_tables() -> int:
        return len(
            list(Path(shared_folder(spark).removeprefix("file:")).rglob("_SUCCESS"))
        )

    counts = [count_scratch_tables()]
    for iterations in (1, 4):
        compute_track_pagerank(staging.events(spark, odd_dir), iterations=iterations)
        counts.append(count_scratch_tables())
    assert counts[2] - counts[1] == counts[1] - counts[0]


@pytest.mark.parametrize("crowded", [0, 3])
def test_top_next_tracks_match_sql_when_skewed_positions_are_deferred(
    spark, odd_dir, crowded
):
    result_df = find_top_next_tracks(staging.events(spark, odd_dir), crowded=crowded)
    assert_matches_sql(result_df, next_song_transitions, odd_dir)


def test_top_next_tracks_avoid_pair_explosion_for_skewed_session_positions(spark):
    single_play_df = events(spark, event()).drop("itemInSession", "song")
    numbered_df = single_play_df.selectExpr(
        "*", "explode(sequence(100000L, 199999L)) AS n"
    )
    plays_df = numbered_df.selectExpr(
        "*", "n % 2 AS itemInSession", "string(n) AS song"
    )
    counts_df = (
        find_top_next_tracks(plays_df)
        .groupBy("next_song", "n_transitions", "probability")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        (f"10000{digit}", 1, 1 / 50_000, 50_000) for digit in (1, 3, 5)
    ]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def test_substring_blocking_finds_all_titles_within_two_edits(spark):
    texts = [
        "".join(letters) for size in range(8) for letters in product("a🎶", repeat=size)
    ]
    titles = texts[::4]
    played_titles = [text for n, text in enumerate(texts) if n % 4]
    # Give each title its own artist so that a closer match cannot mask a missed candidate.
    records_df = song_records(
        spark, *[song(title=t, artist_name=f"by {t}") for t in titles]
    )
    pairs = list(product(titles, played_titles))
    plays_df = events(
        spark, *[event(artist=f"by {title}", song=text) for title, text in pairs]
    )
    suggestions_df = suggest_title_corrections(plays_df, records_df).filter(
        "distance IS NOT NULL"
    )
    expected = [
        (*pair, edit_distance(*pair)) for pair in pairs if edit_distance(*pair) <= 2
    ]
    assert collect_sorted_rows(
        suggestions_df.select("suggested_title", "song", "distance")
    ) == sorted(expected)
