"""Approximate results match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from starbuild.analytics import sketches
from starbuild.analytics.overlap import (
    approx_audience_overlap,
    compute_audience_overlap,
)
from tests.comparing import get_data_dir, query, collect_sorted_rows


@pytest.fixture(params=["sf0.1", "odd"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else get_data_dir(request.param)


def test_approx_artist_listeners_within_tolerance(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT artist, count(*), count(DISTINCT userId)
           FROM plays WHERE artist <> '' AND userId <> '' GROUP BY ALL ORDER BY ALL""",
    )
    actual = collect_sorted_rows(sketches.approx_artist_listeners(spark, data_dir))
    assert actual == [
        (*row[:2], pytest.approx(row[2], rel=0.05, abs=2)) for row in exact
    ]


def test_approx_audience_rollup_within_tolerance(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, event_date)::DATE END,
                  count(*), count(DISTINCT userId)
           FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM user_plays)
           GROUP BY ALL ORDER BY ALL""",
    )
    actual = collect_sorted_rows(sketches.approx_audience_rollup(spark, data_dir))
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact
    ]


def test_daily_sketch_stays_small_at_high_cardinality(spark):
    users = spark.range(500_000)
    plays = users.selectExpr("'NextSong' AS page", "string(id) AS userId", "0L AS ts")
    daily_sketches = sketches.build_daily_audience_sketches(plays)
    assert len(daily_sketches.first().audience) < 20_000
    for period in sketches.roll_up_audience_sketches(daily_sketches).collect():
        assert period.listeners == pytest.approx(500_000, rel=0.05)


def test_approx_length_quantiles_within_rank_error(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT date_trunc('month', event_date)::DATE, level, list(length ORDER BY length)
           FROM plays WHERE ts IS NOT NULL AND length IS NOT NULL GROUP BY ALL""",
    )
    lengths_by_group = {(month, level): lengths for month, level, lengths in exact}
    actual = collect_sorted_rows(sketches.approx_length_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(lengths_by_group)
    for month, level, percentile, n_plays, length in actual:
        lengths = lengths_by_group[month, level]
        assert n_plays == len(lengths) and length in lengths
        assert bisect_left(lengths, length) / n_plays <= percentile / 100 + 0.005
        assert bisect_right(lengths, length) / n_plays >= percentile / 100 - 0.005


def assert_heavy_hitters(actual: list[tuple], exact: dict[str, int]) -> None:
    total = sum(exact.values())
    assert {song for song, n in exact.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for song, estimate, total_plays in actual:
        assert total_plays == total and exact[song] >= 0.004 * total
        assert abs(estimate - exact[song]) <= 0.001 * total


def test_heavy_hitter_titles_within_tolerance(spark, data_dir):
    exact = query(
        data_dir, "SELECT song, count(*) FROM plays WHERE song IS NOT NULL GROUP BY ALL"
    )
    assert_heavy_hitters(
        collect_sorted_rows(sketches.approx_heavy_songs(spark, data_dir)), dict(exact)
    )


def test_detects_heavy_hitter_followed_by_long_tail(spark):
    song = when(col("id") < 1000, "early").otherwise(col("id").cast("string"))
    plays = spark.range(0, 200_000, 1, 2).withColumns(
        {"page": lit("NextSong"), "song": song}
    )
    exact = dict(collect_sorted_rows(plays.groupBy("song").count()))
    assert_heavy_hitters(
        collect_sorted_rows(sketches.find_heavy_hitter_titles(plays)), exact
    )


def test_approx_audience_overlap_within_tolerance(spark, data_dir):
    exact = query(
        data_dir,
        """WITH heard AS (
               SELECT artist, userId, count(*) OVER (PARTITION BY artist) AS n
               FROM plays WHERE artist <> '' AND userId <> '' GROUP BY artist, userId
               QUALIFY n >= 10
           )
           SELECT a.artist, b.artist, a.n, b.n, count(*) / (a.n + b.n - count(*))
           FROM heard AS a JOIN heard AS b ON a.userId = b.userId AND a.artist < b.artist
           GROUP BY a.artist, b.artist, a.n, b.n""",
    )
    exact_overlaps = {row[:4]: row[4] for row in exact}
    rows = collect_sorted_rows(approx_audience_overlap(spark, data_dir))
    approx_overlaps = {row[:4]: row[4] for row in rows}
    expected_pairs = {
        pair for pair, overlap in exact_overlaps.items() if overlap >= 0.25
    }
    assert len(approx_overlaps) == len(rows)
    assert len(expected_pairs & approx_overlaps.keys()) >= 0.9 * len(expected_pairs) > 0
    for pair, overlap in approx_overlaps.items():
        assert (
            exact_overlaps[pair] >= 0.15 and abs(overlap - exact_overlaps[pair]) <= 0.1
        )


def test_large_audience_overlap_within_tolerance(spark):
    def build_artist_plays(artist: str, first_user_id: int):
        users = spark.range(first_user_id, first_user_id + 30_000)
        return users.selectExpr(
            "'NextSong' AS page", f"'{artist}' AS artist", "string(id) userId"
        )

    plays = (
        build_artist_plays("b", 0)
        .union(build_artist_plays("a", 10_000))
        .union(build_artist_plays("c", 35_000))
    )
    expected = ("a", "b", 30_000, 30_000, pytest.approx(0.5, abs=0.03))
    assert collect_sorted_rows(compute_audience_overlap(plays)) == [expected]
