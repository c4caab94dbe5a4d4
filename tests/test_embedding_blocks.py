"""Compare track embeddings trained on blocks of session segments with the plain-join baseline."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from starbuild.models import embeddings
from starbuild.operators.skew import ROWS_PER_SALT_SETTING
from starbuild.session import setting
from starbuild.workspace import IterationState
from tests.builders import event, events


@pytest.mark.parametrize("giant", [0, 30])
def test_blockwise_embeddings_match_plain_join_baseline(
    spark, request, monkeypatch, capsys, giant
):
    rng = Random(1)
    session_items = [(n // 6, n % 6, rng.randrange(30)) for n in range(300)]
    session_items += [(99, 0, track) for track in range(giant)]
    play_events = [
        event(sessionId=s, itemInSession=item, song=str(track))
        for s, item, track in session_items
    ]
    original_replace = IterationState.replace

    def train_vectors() -> np.ndarray:
        embeddings_df = embeddings.train_track_embeddings(
            events(spark, *play_events), iterations=3
        )
        return np.array([row.vector for row in embeddings_df.orderBy("song").collect()])

    def explain_and_replace(state, df):
        df.explain()
        return original_replace(state, df)

    expected = train_vectors()
    request.getfixturevalue("without_broadcasts")
    monkeypatch.setattr(IterationState, "replace", explain_and_replace)
    with setting(spark, ROWS_PER_SALT_SETTING, "20"):
        assert train_vectors() == pytest.approx(expected, abs=1e-8)
    assert ("hashpartitioning(stretch" in capsys.readouterr().out) == bool(giant)
