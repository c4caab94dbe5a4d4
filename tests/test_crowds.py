"""Skewed sessions, session positions and title series scale linearly with unchanged results."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from starbuild import workspace
from starbuild.analytics.co_listening import artist_co_listening, find_similar_artists
from starbuild.analytics.overlap import find_candidate_pairs
from starbuild.analytics.sessions import with_next_start
from starbuild.analytics.transitions import find_top_next_tracks
from starbuild.catalogue.misspellings import (
    SKEW_THRESHOLD,
    find_candidate_titles,
    suggest_title_corrections,
    unmatched_title_suggestions,
)
from starbuild.operators.baskets import find_frequent_itemsets
from starbuild.operators.skew import ROWS_PER_SALT_SETTING
from starbuild.plans import warehouse
from starbuild.session import setting
from starbuild.sources import staging
from tests.builders import event, events, create_df, song, song_records, write_staging
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def stored_rows(monkeypatch) -> list[int]:
    """Record the row count of every materialised intermediate table."""
    row_counts = []
    original_stored = workspace._stored

    def stored_spy(df, path):
        stored_df = original_stored(df, path)
        files = Path(path.removeprefix("file:")).glob("part-*")
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
        return stored_df

    monkeypatch.setattr(workspace, "_stored", stored_spy)
    return row_counts


def generate_plays(spark, n_plays: int, **column_exprs: str):
    """Generate plays, overriding columns with SQL expressions over the row index `n`."""
    plays = events(spark, event()).selectExpr(
        "*", f"explode(sequence(0L, {n_plays - 1}L)) AS n"
    )
    return plays.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_similar_artists_match_sql_with_skewed_sessions(spark, tmp_path):
    rng = Random(1)
    session_sizes = [55, 50, 40, 12, 9, *[4, 3, 2] * 12]
    play_events = [
        event(sessionId=session_id, artist=f"artist {artist}")
        for session_id, size in enumerate(session_sizes)
        for artist in rng.sample(range(70), size)
    ]
    data_dir = write_staging(tmp_path, staging_events=play_events)
    actual = find_similar_artists(staging.events(spark, data_dir), crowded=5)
    assert_matches_sql(actual, artist_co_listening, data_dir)


def test_skewed_sessions_avoid_pair_explosion(spark, stored_rows):
    plays = generate_plays(
        spark, 30_000, sessionId="n % 3", artist="string(10000 + n div 3)"
    )
    top_matches = (
        find_similar_artists(plays)
        .where("position = 1")
        .groupBy("other_artist", "n_shared")
    )
    assert collect_sorted_rows(top_matches.count()) == [
        ("10000", 3, 9_999),
        ("10001", 3, 1),
    ]
    assert max(stored_rows) <= 2 * 30_000


def test_skewed_session_positions_avoid_pair_explosion(spark, stored_rows):
    plays = generate_plays(
        spark, 40_000, itemInSession="n % 4", song="string(10000 + n div 4)"
    )
    next_track_counts = (
        find_top_next_tracks(plays)
        .groupBy("next_song", "n_transitions", "probability")
        .count()
    )
    assert collect_sorted_rows(next_track_counts) == [
        (f"1000{digit}", 3, 1 / 10_000, 10_000) for digit in range(3)
    ]
    assert max(stored_rows) <= 40_000


def test_only_frequent_pairs_are_materialised(spark, stored_rows):
    rng = Random(2)
    rows = [
        (basket, member)
        for basket in range(200)
        for member in rng.sample(range(500), 50)
    ]
    find_frequent_itemsets(
        create_df(spark, "basket int, member int", rows), min_baskets=10
    )
    assert max(stored_rows) <= len(rows)


def test_resplitting_skewed_segments_preserves_title_matches(spark, tmp_path):
    rng = Random(3)

    def random_text(length: int) -> str:
        return "".join(rng.choices("abc🎶", k=length))

    def add_typos(title: str) -> str:
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(title) + 1)
            title = (
                title[:index]
                + random_text(rng.randrange(2))
                + title[index + rng.randrange(2) :]
            )
        return title

    titles = [
        title
        for _ in range(25)
        for title in (
            f"Suite no. {random_text(6)} (live)",
            f"{random_text(3)} in D minor {random_text(3)}",
            random_text(4),
        )
    ]
    data_dir = write_staging(
        tmp_path,
        staging_songs=[song(title=title) for title in titles],
        staging_events=[event(song=add_typos(title)) for title in titles * 20],
    )
    plays = staging.plays(spark, data_dir)
    records = staging.song_records(spark, data_dir)
    actual = suggest_title_corrections(plays, records, crowded=1)
    assert_matches_sql(actual, unmatched_title_suggestions, data_dir)


def test_titles_with_common_prefix_have_few_candidates(spark):
    title_expr = "'Concerto in D no. ' || left(sha(string(id)), 8) AS title"
    titles = spark.range(5000).selectExpr("'Vela' AS artist", title_expr)
    tracks = titles.selectExpr("artist", "replace(title, 'no. ', 'No ') AS song")
    candidates = (
        find_candidate_titles(tracks, titles, 2).select("song", "title").toPandas()
    )
    assert len(candidates) < 30 * 5000
    is_true_match = candidates["song"].str[-8:] == candidates["title"].str[-8:]
    assert candidates["song"][is_true_match].nunique() == 5000


@pytest.mark.parametrize("n_titles", [5000, 10_000])
def test_numbered_titles_have_bounded_candidate_count(spark, n_titles):
    numbers = spark.range(10_000, 10_000 + n_titles)
    titles = numbers.selectExpr(
        "'Vela' AS artist", "'Concerto in D no. ' || id AS title"
    )
    tracks = titles.selectExpr("artist", "replace(title, 'no. 1', 'no. 2') AS song")
    assert (
        n_titles
        <= find_candidate_titles(tracks, titles, 1).count()
        <= SKEW_THRESHOLD * n_titles
    )


def test_signatures_prune_low_overlap_audience_pairs(spark):
    # Thirty audiences with pairwise Jaccard similarity 1/9, plus a duplicate of the first.
    rows = [
        (a, user + 1000 * (a % 30) * (user >= 60))
        for a in range(31)
        for user in range(300)
    ]
    candidate_pairs = collect_sorted_rows(
        find_candidate_pairs(
            create_df(spark, "member long, user long", rows), min_overlap=0.2
        )
    )
    assert (0, 30) in candidate_pairs and len(candidate_pairs) < 31


def test_skewed_single_hour_session_is_spread_across_partitions(
    spark, without_broadcasts, uncoalesced
):
    plays_with_next_start = with_next_start(generate_plays(spark, 60_000, ts="n div 3"))
    assert largest_task_share(plays_with_next_start.where("next_ts = ts + 1")) < 1 / 4


def test_sql_load_salts_hot_track_across_partitions(
    spark, without_broadcasts, uncoalesced
):
    warehouse.stage(song_records(spark, song()), generate_plays(spark, 60_000, ts="n"))
    with setting(spark, ROWS_PER_SALT_SETTING, "500"):
        join_sql = (
            "SELECT ts FROM salted_plays JOIN salted_tracks USING (song, artist, salt)"
        )
        assert largest_task_share(warehouse.query_staged(spark, join_sql)) < 1 / 4
