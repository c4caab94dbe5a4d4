"""Test that recommendations score only candidate tracks that can reach a user's top N."""

from __future__ import annotations

from datetime import date

from starbuild.models import recommend
from tests.builders import event, events
from tests.comparing import collect_sorted_rows


def test_candidates_per_user_do_not_grow_with_artist_count(spark, monkeypatch):
    artists = [f"a{n:02}" for n in range(40)]
    plays = [
        event(userId="2", artist=name, song=str(n))
        for name in artists
        for n in range(10)
    ]
    plays += [event(userId="1", artist=name, song="0") for name in artists]
    plays += [event(userId="3", artist=name, song="7") for name in artists[-5:]]
    original_top_rows = recommend.top_rows
    candidate_counts = []

    def top_rows_spy(df, *args):
        candidate_counts.append(df.filter("user_id = '1'").count())
        return original_top_rows(df, *args)

    monkeypatch.setattr(recommend, "top_rows", top_rows_spy)
    result_df = recommend.recommendations(events(spark, *plays), date(2025, 2, 1))
    tracks = [(name, "7") for name in artists[-5:]] + [
        ("a00", str(n)) for n in range(1, 6)
    ]
    expected = [(position, *track) for position, track in enumerate(tracks, start=1)]
    assert (
        collect_sorted_rows(
            result_df.filter("user_id = '1'").select("position", "artist", "song")
        )
        == expected
    )
    assert max(candidate_counts) <= sum(range(11)) + 10
