"""Test model invariants on edge-case data and model accuracy on held-out data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from starbuild.analytics.co_listening import artist_communities
from starbuild.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from starbuild.models import (
    abnormal,
    embeddings,
    forecast,
    outlook,
    recommend,
    segments,
)
from starbuild.models.release_years import release_year_estimate, estimate_release_years
from starbuild.sources import staging
from tests.builders import event, events, ms, song, song_records
from tests.comparing import assert_same_rows, get_data_dir, query, collect_sorted_rows

CUTOFF = date(2025, 2, 1)
CUTOFF_MS = ms("2025-02-01")


@pytest.fixture
def large_dir() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(params=["sf0.1", "odd"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else get_data_dir(request.param)


def tracks_by_user(data_dir: str, condition: str) -> dict[str, set]:
    user_tracks = defaultdict(set)
    sql = f"SELECT userId, artist, song FROM track_plays WHERE userId <> '' AND {condition}"
    for user, *track in query(data_dir, sql):
        user_tracks[user].add(tuple(track))
    return user_tracks


def test_recommendations_are_unseen_ranked_and_beat_popularity_baseline(
    spark, data_dir
):
    train_tracks = tracks_by_user(data_dir, f"ts < {CUTOFF_MS}")
    holdout_tracks = tracks_by_user(data_dir, f"ts >= {CUTOFF_MS}")
    listener_counts = pd.Series(
        [track for tracks in train_tracks.values() for track in tracks]
    ).value_counts()
    popular_tracks = [
        track for _, track in sorted(zip(-listener_counts, listener_counts.index))
    ]
    recs_by_user = defaultdict(list)
    for user, position, *track, score in collect_sorted_rows(
        recommend.recommend_songs(spark, data_dir)
    ):
        recs_by_user[user].append((position, tuple(track), score))

    catalogue = set(popular_tracks)
    hits = 0
    baseline_hits = 0
    assert recs_by_user.keys() <= train_tracks.keys()
    for user, seen_tracks in train_tracks.items():
        n_expected = min(10, len(catalogue) - len(seen_tracks))
        tracks = {track for _, track, _ in recs_by_user[user]}
        scores = [score for *_, score in recs_by_user[user]]
        assert [position for position, *_ in recs_by_user[user]] == list(
            range(1, n_expected + 1)
        )
        assert (
            len(tracks) == n_expected
            and tracks <= catalogue
            and not tracks & seen_tracks
        )
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        hits += len(tracks & holdout_tracks[user])
        unseen_tracks = [
            track
            for track in popular_tracks[: len(seen_tracks) + 10]
            if track not in seen_tracks
        ]
        baseline_hits += len(set(unseen_tracks[:10]) & holdout_tracks[user])
    assert len(train_tracks) < 1000 or hits > 1.5 * baseline_hits


@pytest.mark.parametrize("block_size", [3, 1000])
def test_recommendations_match_brute_force_scoring(spark, odd_dir, block_size):
    train_tracks = tracks_by_user(odd_dir, f"ts < {CUTOFF_MS}")
    listener_counts = Counter(
        track for tracks in train_tracks.values() for track in tracks
    )
    artist_totals = Counter(artist for artist, _ in listener_counts.elements())
    expected = []
    for user, seen_tracks in train_tracks.items():
        user_artist_counts = Counter(artist for artist, _ in seen_tracks)
        scores = {
            track: recommend.ARTIST_AFFINITY_WEIGHT
            * (
                user_artist_counts[track[0]]
                / len(seen_tracks)
                * (n / artist_totals[track[0]])
            )
            + (1 - recommend.ARTIST_AFFINITY_WEIGHT) * (n / listener_counts.total())
            for track, n in listener_counts.items()
            if track not in seen_tracks
        }
        top_tracks = sorted(scores, key=lambda track: (-scores[track], track))[:10]
        expected += [
            (user, n, *track, scores[track])
            for n, track in enumerate(top_tracks, start=1)
        ]
    result_df = recommend.recommendations(
        staging.events(spark, odd_dir), CUTOFF, block_size=block_size
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_recommends_all_unseen_tracks_in_small_catalogue(spark):
    play_events = [event(song="a"), event(song="b"), event(song="a", userId="2")]
    play_events.append(event(song="too late", userId="3", ts=CUTOFF_MS))
    result_df = recommend.recommendations(events(spark, *play_events), CUTOFF)
    assert collect_sorted_rows(result_df.drop("score")) == [("2", 1, "Vela", "b")]


def test_embeddings_have_unit_norm_and_cluster_by_artist(spark, data_dir):
    result_pdf = embeddings.song_embeddings(spark, data_dir).toPandas()
    counts_sql = "SELECT artist, song, count(*) AS n FROM session_tracks GROUP BY ALL HAVING n >= 5"
    assert_same_rows(
        result_pdf.iloc[:, :3].itertuples(index=False), query(data_dir, counts_sql)
    )
    vectors = np.stack(result_pdf["vector"])
    assert vectors.shape[1] == 32
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-6)

    n = len(vectors)
    by_artist = pd.DataFrame(vectors).groupby(result_pdf["artist"])
    intra_similarity_sum = (by_artist.sum() ** 2).sum().sum() - n
    n_intra_pairs = (by_artist.size() ** 2).sum() - n
    inter_similarity_sum = (vectors.sum(axis=0) ** 2).sum() - n - intra_similarity_sum
    assert (
        n < 1000
        or intra_similarity_sum / n_intra_pairs
        - inter_similarity_sum / (n * (n - 1) - n_intra_pairs)
        > 0.3
    )


def test_single_track_embedding_has_unit_norm(spark):
    events_df = events(spark, *[event(itemInSession=item) for item in range(5)])
    assert np.linalg.norm(
        embeddings.train_track_embeddings(events_df).first().vector
    ) == pytest.approx(1)


def test_communities_have_exact_degrees_and_high_modularity(spark, data_dir):
    result_pdf = artist_communities(spark, data_dir).toPandas().set_index("artist")
    edges_sql = """SELECT a.artist, b.artist, count(b.artist) FROM session_artists AS a
               LEFT JOIN session_artists AS b ON a.sessionId = b.sessionId AND a.artist <> b.artist
               GROUP BY ALL"""
    edges_pdf = pd.DataFrame(query(data_dir, edges_sql), columns=["a", "b", "weight"])
    assert (
        result_pdf["degree"].to_dict()
        == edges_pdf.groupby("a")["weight"].sum().to_dict()
    )
    assert all(
        name == min(group.index) for name, group in result_pdf.groupby("community")
    )

    total_weight = edges_pdf["weight"].sum()
    community = result_pdf["community"]
    intra_weight = edges_pdf["weight"][
        edges_pdf["a"].map(community) == edges_pdf["b"].map(community)
    ].sum()
    modularity = (
        intra_weight / total_weight
        - ((result_pdf.groupby("community")["degree"].sum() / total_weight) ** 2).sum()
    )
    assert len(result_pdf) < 1000 or modularity > 0.3


def test_segments_have_exact_shares_and_explain_most_variance(spark, data_dir):
    result_pdf = segments.listener_segments(spark, data_dir).toPandas()
    daypart_exprs = ", ".join(
        f"avg((hour(instant) // 6 = {daypart})::INT)" for daypart in range(4)
    )
    shares_sql = f"SELECT userId, {daypart_exprs}, avg((isodow(instant) > 5)::INT) FROM user_plays GROUP BY ALL"
    assert_same_rows(
        result_pdf.iloc[:, :6].itertuples(index=False), query(data_dir, shares_sql)
    )
    assert set(result_pdf["segment"]) == set(range(6))
    shares_pdf = result_pdf.iloc[:, 1:6]
    within_cluster_sse = (
        (
            (shares_pdf - shares_pdf.groupby(result_pdf["segment"]).transform("mean"))
            ** 2
        )
        .sum()
        .sum()
    )
    assert (
        within_cluster_sse <= 0.35 * ((shares_pdf - shares_pdf.mean()) ** 2).sum().sum()
    )


def test_identical_listeners_share_a_segment(spark):
    result_df = segments.cluster_by_listening_time(
        events(spark, event(), event(userId="2"))
    )
    assert collect_sorted_rows(result_df.select("segment")) == [(0,), (0,)]


PAST = f"ts < {CUTOFF_MS}"
AHEAD = f"ts >= {CUTOFF_MS} AND ts < {CUTOFF_MS + 28 * DAY_MS}"
OUTCOME_QUERIES = {
    outlook.churn_risks: f"""
        SELECT userId, count(*) FILTER ({PAST}), NOT bool_or({AHEAD})
        FROM log WHERE userId <> '' GROUP BY ALL HAVING bool_or({PAST})""",
    outlook.upgrade_chances: f"""
        SELECT userId, count(*) FILTER ({PAST} AND page = 'Upgrade'),
               count(*) FILTER ({AHEAD} AND page = 'Submit Upgrade') > 0
        FROM log WHERE userId <> '' GROUP BY ALL
        HAVING bool_or({PAST})
           AND count(*) FILTER ({PAST} AND (level = 'paid' OR page = 'Submit Upgrade')) = 0""",
}


@pytest.mark.parametrize(
    ("model", "min_auc"), [(outlook.churn_risks, 0.78), (outlook.upgrade_chances, 0.68)]
)
def test_predictions_meet_minimum_auc(spark, data_dir, model, min_auc):
    predictions = collect_sorted_rows(model(staging.events(spark, data_dir), CUTOFF))
    assert_same_rows(
        [row[:3] for row in predictions], query(data_dir, OUTCOME_QUERIES[model])
    )
    assert all(0 <= row[3] <= 1 for row in predictions)
    positive_scores, negative_scores = (
        [row[3] for row in predictions if row[2] == label] for label in (True, False)
    )
    if min(len(positive_scores), len(negative_scores)) >= 40:
        assert (
            np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
        ) / 2 >= min_auc


@pytest.mark.parametrize("model", [*OUTCOME_QUERIES, recommend.recommendations])
def test_no_data_leakage_from_events_after_cutoff(spark, model):
    events_df = staging.events(spark, get_data_dir("sf0.01"))
    label_columns = ("churned", "upgraded")
    full_df, truncated_df = (
        model(df, CUTOFF).drop(*label_columns)
        for df in (events_df, events_df.where(PAST))
    )
    assert collect_sorted_rows(full_df) == collect_sorted_rows(truncated_df)


def test_churn_probability_defaults_to_half_without_training_history(spark):
    result_df = outlook.churn_risks(events(spark, event(ts=CUTOFF_MS - 1)), CUTOFF)
    assert collect_sorted_rows(result_df) == [("1", 1, True, 0.5)]


def test_release_year_estimates_beat_median_baseline(spark, large_dir):
    result_pdf = release_year_estimate(spark, large_dir).toPandas()
    train_pdf, test_pdf = (
        result_pdf[result_pdf["role"] == role] for role in ("train", "test")
    )
    mae = (test_pdf["estimated_year"] - test_pdf["known_year"]).abs().mean()
    assert (
        mae
        <= 0.25
        * (train_pdf["known_year"].median() - test_pdf["known_year"]).abs().mean()
    )
    assert (
        result_pdf["estimated_year"]
        .between(*train_pdf["known_year"].agg(["min", "max"]))
        .all()
    )


def test_release_years_fall_back_from_artist_id_to_name_to_catalogue(spark):
    other_artist = {"artist_id": "AR2", "artist_name": "Other"}
    records = [
        song(song_id="A3", year=1970),
        song(song_id="A3", year=0),
        song(song_id="B3", year=2010, **other_artist),
        song(song_id="B4", year=2010, **other_artist),
        song(song_id="C0", year=2020),
        song(song_id="D", year=None, artist_id=None, artist_name=" VELA"),
        song(song_id="E", year=-1, artist_id="AR9", artist_name=None),
        song(song_id=None),
    ]
    assert collect_sorted_rows(
        estimate_release_years(song_records(spark, *records))
    ) == [
        ("A3", 1970, "train", 1970),
        ("B3", 2010, "train", 2010),
        ("B4", 2010, "train", 2010),
        ("C0", 2020, "test", 1970),
        ("D", None, "unknown", 1970),
        ("E", None, "unknown", 2010),
    ]


def test_flags_each_abnormal_account_type_but_not_heavy_listeners(spark):
    def make_plays(
        user: str, timestamps, device: str = "phone", song: str | None = None
    ) -> list[dict]:
        user_agent = f"App/1 (Sys; {device})"
        return [
            event(userId=user, ts=ts, userAgent=user_agent, song=song or str(ts))
            for ts in timestamps
        ]

    day_starts = range(0, 14 * DAY_MS, DAY_MS)
    play_events = [
        *make_plays(
            "keen", [day + n * 4 * MINUTE_MS for day in day_starts for n in range(150)]
        ),
        *make_plays("keen", [day + 20 * HOUR_MS for day in day_starts], device="tv"),
        *make_plays("resent", [0] * 500),
        *make_plays("shared", day_starts),
        *make_plays("shared", day_starts, device="tv"),
        *[
            row
            for n in range(6)
            for row in make_plays("passed on", [n * DAY_MS], device=str(n))
        ],
        *[
            event(userId="club", ts=n * DAY_MS, userAgent=f"App/{n % 6}")
            for n in range(14)
        ],
        *[
            event(userId="updating", ts=n * DAY_MS, userAgent=f"App/{n // 2}")
            for n in range(14)
        ],
        *make_plays("sleepless", range(0, DAY_MS, HOUR_MS)),
        *make_plays("racing", range(0, HOUR_MS, 20_000)),
        *make_plays("looping", range(0, 8 * HOUR_MS, 4 * MINUTE_MS), song="same"),
    ]
    result_df = abnormal.flag_abnormal_accounts(events(spark, *play_events))
    assert collect_sorted_rows(
        result_df.select("user_id", "is_abnormal", "reasons")
    ) == [
        ("club", True, "installations"),
        ("keen", False, None),
        ("looping", True, "loops_in_a_day"),
        ("passed on", True, "n_devices"),
        ("racing", True, "plays_in_an_hour"),
        ("resent", False, None),
        ("shared", True, "parallel_days"),
        ("sleepless", True, "hours_in_a_day"),
        ("updating", False, None),
    ]


def test_account_signals_match_reference_sql_on_edge_cases(spark, odd_dir):
    signals_sql = """
        WITH once AS (
            SELECT DISTINCT userId, sessionId, itemInSession, instant, event_date AS day, artist,
                   song, nullif(userAgent, '') AS agent, date_trunc('hour', instant) AS hour
            FROM user_plays
        ),
        spans AS (SELECT userId, agent, min(day) AS a, max(day) AS z FROM once GROUP BY ALL),
        rated AS (
            SELECT *,
                   count(DISTINCT agent) OVER (
                       PARTITION BY userId, time_bucket('5 minutes', instant)
                   ) AS n_agents,
                   (SELECT count(s.agent) FROM spans AS s
                    WHERE s.userId = once.userId AND a <= day AND day < z) AS n_installed,
                   count(DISTINCT hour) OVER (PARTITION BY userId, day) AS n_hours,
                   count(*) OVER (PARTITION BY userId, hour) AS n_in_hour,
                   count(*) FILTER (artist <> '' AND song <> '') OVER (
                       PARTITION BY userId, day, artist, song
                   ) AS n_loops
            FROM once
        )
        SELECT userId, count(*), count(DISTINCT day) FILTER (n_agents > 1),
               greatest(max(n_installed), 1), max(n_hours), max(n_in_hour), max(n_loops)
        FROM rated GROUP BY ALL"""
    result_df = abnormal.compute_account_signals(staging.events(spark, odd_dir)).drop(
        "n_devices"
    )
    assert_same_rows(collect_sorted_rows(result_df), query(odd_dir, signals_sql))


def test_flag_rate_is_low_for_normal_accounts(spark, large_dir):
    result_pdf = abnormal.abnormal_listener_detection(spark, large_dir).toPandas()
    assert 0 < result_pdf["is_abnormal"].mean() < 0.01


def test_forecast_captures_weekly_seasonality(spark):
    def get_play_count(day: date) -> int:
        return 40 if day.weekday() == 5 else 10

    days = [date(2024, 12, 1) + timedelta(days=n) for n in range(25)]
    play_events = [
        event(ts=ms(str(day)), file_date=day)
        for day in days
        for _ in range(get_play_count(day))
    ]
    play_events.append(event(artist="Clock ahead", ts=ms("2025-06-01")))
    forecast_df = forecast.forecast_daily_plays(
        events(spark, *play_events), horizon_days=7
    )
    forecast_rows = collect_sorted_rows(forecast_df.drop("low", "high"))
    forecast_dates = [days[-1] + timedelta(days=n) for n in range(1, 8)]
    # The play with a future timestamp is attributed to its file date.
    weights = {
        day: 0.5 ** ((days[-1] - day).days / forecast.HALF_LIFE_DAYS) for day in days
    }
    share = weights[event()["file_date"]] / sum(
        weights[day] * get_play_count(day) for day in days
    )
    assert forecast_rows == [
        *[
            ("Clock ahead", day, pytest.approx(share * get_play_count(day), rel=0.03))
            for day in forecast_dates
        ],
        *[
            ("Vela", day, pytest.approx(get_play_count(day), rel=0.03))
            for day in forecast_dates
        ],
    ]


def test_forecast_has_finite_interval_per_artist_and_day_on_edge_cases(spark, odd_dir):
    result_pdf = forecast.artist_plays_forecast(spark, odd_dir).toPandas()
    counts_sql = "SELECT DISTINCT artist, 28 FROM plays WHERE artist <> ''"
    assert result_pdf.groupby("artist").size().to_dict() == dict(
        query(odd_dir, counts_sql)
    )
    assert np.isfinite(result_pdf[["low", "plays", "high"]]).all(axis=None)
    assert result_pdf.eval("0 <= low <= plays <= high").all()


def test_forecast_beats_naive_baselines_on_held_out_weeks(spark, large_dir):
    train_df = staging.events(spark, large_dir).where(col("file_date") < CUTOFF)
    result_pdf = forecast.forecast_daily_plays(train_df).toPandas()
    daily_plays = query(
        large_dir, "SELECT artist, event_date, count(*) FROM plays GROUP BY ALL"
    )
    counts = {(artist, day): n for artist, day, n in daily_plays}

    def get_observed_plays(lag_days: int) -> pd.Series:
        keys = zip(
            result_pdf["artist"], result_pdf["forecast_date"] - timedelta(days=lag_days)
        )
        return pd.Series([counts.get(key, 0) for key in keys])

    actual = get_observed_plays(0)
    four_weeks_ago = get_observed_plays(28)
    recent_mean = four_weeks_ago.groupby(result_pdf["artist"]).transform("mean")
    forecasts = (result_pdf["plays"], four_weeks_ago, recent_mean)
    model_mse, *baseline_mses = (
        ((predicted - actual) ** 2).mean() for predicted in forecasts
    )
    assert model_mse < min(baseline_mses)
    assert actual.between(result_pdf["low"], result_pdf["high"]).mean() > 0.9


def test_forecast_includes_old_and_misdated_plays(spark):
    recent_events = [
        event(),
        event(artist="Wrong clock", ts=5),
        event(artist="No clock", ts=None),
    ]
    old_event = event(artist="Silent", ts=ms("2024-09-01"), file_date=date(2024, 9, 1))
    forecast_rows = forecast.forecast_daily_plays(
        events(spark, *recent_events, old_event), horizon_days=1
    ).collect()
    plays = {row.artist: row.plays for row in forecast_rows}
    assert (
        0 < plays["Silent"] < plays["Vela"] == plays["Wrong clock"] == plays["No clock"]
    )
    assert all(row.high > row.plays for row in forecast_rows)
