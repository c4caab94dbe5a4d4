"""Test reports on small, hand-written datasets with easily verified results."""

from __future__ import annotations

from datetime import date, timedelta

from starbuild.analytics.royalties import compute_payout_shares
from starbuild.analytics.traffic import compute_daily_peak_concurrency
from starbuild.analytics.users import compute_weekly_growth
from starbuild.functions.clock import DAY_MS
from starbuild.plans.dimension_upkeep import song_versions
from starbuild.quality.deliveries import build_field_history
from starbuild.quality.events import (
    check_daily_volumes,
    log_dedup_events,
    log_validation,
)
from starbuild.schemas import LOG_RECORD
from starbuild.sources import staging
from tests.builders import event, events, create_df, ms, song, song_updates
from tests.comparing import assert_same_rows, collect_sorted_rows

MONDAY = date(2024, 12, 2)


def test_user_centric_payout_limits_heavy_listener_to_own_fee(spark):
    heavy_user_plays = [
        event(level="paid", artist="Loop", itemInSession=item) for item in range(9)
    ]
    light_user_play = event(level="paid", userId="2")
    duplicate_play = light_user_play | {"ts": light_user_play["ts"] + 5}
    free_play = event(userId="3")
    shares_df = compute_payout_shares(
        events(spark, *heavy_user_plays, light_user_play, duplicate_play, free_play)
    ).drop("month_start")
    assert_same_rows(
        collect_sorted_rows(shares_df),
        [("Loop", 9, 1, 0.9, 0.5), ("Vela", 1, 1, 0.1, 0.5)],
    )


def test_plays_with_null_session_are_deduplicated_only_on_equal_timestamps(spark):
    days = ("2024-11-05", "2024-12-05", "2024-12-06", "2025-01-05", "2025-01-05")
    plays = [event(level="paid", sessionId=None, ts=ms(day)) for day in days]
    shares_df = compute_payout_shares(events(spark, *plays)).select(
        "month_start", "n_plays"
    )
    assert [n_plays for _, n_plays in collect_sorted_rows(shares_df)] == [1, 2, 1]


def test_weekly_growth_includes_week_when_all_users_churn(spark):
    plays = [event(ts=ms(str(MONDAY)) + 7 * week * DAY_MS) for week in (0, 3)]
    assert collect_sorted_rows(compute_weekly_growth(events(spark, *plays))) == [
        (MONDAY, 1, 1, 0, 0, 0),
        (MONDAY + timedelta(weeks=1), 0, 0, 0, 0, 1),
        (MONDAY + timedelta(weeks=3), 1, 0, 0, 1, 0),
    ]


def test_validation_and_deduplication_write_complete_records(spark, odd_dir, tmp_path):
    def read_output(name: str):
        return spark.read.parquet(f"{tmp_path}/{name}_events_table.parquet").select(
            *events_df.columns
        )

    events_df = staging.events(spark, odd_dir)
    log_validation(spark, odd_dir, str(tmp_path))
    assert not read_output("clean").isEmpty()
    assert collect_sorted_rows(
        read_output("clean").union(read_output("quarantined"))
    ) == collect_sorted_rows(events_df)
    assert (
        log_dedup_events(spark, odd_dir, str(tmp_path)).count()
        == read_output("unique").count()
    )
    assert read_output("unique").exceptAll(events_df).isEmpty()


def test_weekly_growth_accounts_for_every_user(spark):
    weeks_by_user = {"steady": [0, 1, 2], "back": [0, 2], "once": [1]}
    plays = [
        event(userId=user, ts=ms(str(MONDAY)) + 7 * week * DAY_MS)
        for user, active_weeks in weeks_by_user.items()
        for week in active_weeks
    ]
    growth = [
        row[1:]
        for row in collect_sorted_rows(compute_weekly_growth(events(spark, *plays)))
    ]
    assert growth == [(2, 2, 0, 0, 0), (2, 1, 1, 0, 1), (2, 0, 1, 1, 1)]


def test_daily_volume_check_uses_same_weekday_baseline(spark):
    baseline_week = [4, 4, 4, 4, 4, 20, 20]
    daily_counts = [*baseline_week, 4, 0, 1, 9, 8, 20, 4]
    log_events = [
        event(file_date=MONDAY + timedelta(days=day))
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    alerts_df = check_daily_volumes(events(spark, *log_events)).filter(
        "alert IS NOT NULL"
    )
    assert [row[1:] for row in collect_sorted_rows(alerts_df)] == [
        (0, 4, "missing"),
        (1, 4, "low"),
        (9, 4, "high"),
        (4, 20, "low"),
    ]


def test_song_versions_ignore_duplicates_but_track_reverted_values(spark):
    days = [None, *(MONDAY + timedelta(weeks=n) for n in range(3))]
    records = [
        song(file_date=day, year=year)
        for day, year in zip(days, (1999, 1999, None, 1999))
    ]
    versions_df = song_versions(song_updates(spark, *records))
    assert collect_sorted_rows(
        versions_df.select("version", "year", "changed", "valid_from", "valid_to")
    ) == [
        (1, 1999, None, None, days[2]),
        (2, None, "year", days[2], days[3]),
        (3, 1999, "year", days[3], None),
    ]


def test_peak_concurrency_counts_extremely_long_play_on_all_later_days(spark):
    plays_df = events(spark, event(length=1e300), event(ts=ms("2025-06-01")))
    assert collect_sorted_rows(
        compute_daily_peak_concurrency(plays_df).select("peak")
    ) == [(1,), (2,)]


def test_field_history_counts_duplicate_json_key_once_per_line(spark):
    # Synthetic line with a duplicate JSON key.
    lines_df = create_df(
        spark, "path string, body string", [("2024-12-02.json", '{"ts": 1, "ts": 2.5}')]
    )
    assert collect_sorted_rows(build_field_history(lines_df, LOG_RECORD)) == [
        ("ts", "number", 1, MONDAY, MONDAY, True)
    ]
