"""Community detection is independent of partitioning and shuffles one row per membership."""

from __future__ import annotations

from random import Random

from starbuild.operators import communities as module
from starbuild.operators.skew import ROWS_PER_SALT_SETTING
from starbuild.session import setting
from tests.builders import create_df
from tests.comparing import collect_sorted_rows


def test_skew_handling_does_not_change_communities(spark, request, monkeypatch):
    rng = Random(1)
    baskets = [rng.sample(range(n % 3, 45, 3), 4) for n in range(90)]
    baskets += [range(25), range(20, 45), *([0, n] for n in range(1, 45))]
    rows = [
        (basket, member) for basket, members in enumerate(baskets) for member in members
    ]
    memberships = create_df(spark, "basket int, member int", rows)
    original_links = module._links
    vote_row_counts = set()

    def links_spy(votes_df, *args):
        vote_row_counts.add(votes_df.count())
        return original_links(votes_df, *args)

    monkeypatch.setattr(module, "_links", links_spy)
    expected = collect_sorted_rows(module.detect_communities(memberships, min_gain=0.5))
    request.getfixturevalue("without_broadcasts")
    with setting(spark, ROWS_PER_SALT_SETTING, "5"):
        assert (
            collect_sorted_rows(
                module.detect_communities(memberships, min_gain=0.5, crowded=3)
            )
            == expected
        )
    assert len({community for *_, community in expected}) < len(expected) == 45
    assert vote_row_counts == {len(rows)}
