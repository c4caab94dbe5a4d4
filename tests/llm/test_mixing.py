"""Tests for token budgets against known values and sampling against a sequential reference."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import lit, xxhash64

from starbuild.llm.mixing import (
    MixConfig,
    allocate_budgets,
    mix_sources,
    mixed_documents,
)
from tests.builders import create_df
from tests.comparing import get_data_dir, collect_sorted_rows
from tests.llm.builders import DOCUMENTS_SCHEMA, documents, with_clashing_columns

LEAVES = [
    ("books", "en", "novels", 1000),
    ("web", "de", "forum", 1000),
    ("web", "en", "blog", 10),
    ("web", "en", "news", 200),
]


@pytest.mark.parametrize(
    ("tokens", "weights", "expected"),
    [
        (80, {}, [40, 20, 10, 10]),
        (800, {}, [400, 200, 10, 190]),
        (1600, {}, [800, 590, 10, 200]),
        (2000, {"web": 3}, [790, 1000, 10, 200]),
        (9000, {}, [1000, 1000, 10, 200]),
        (100, {"books": 0, "web/de": 0.2, "web/en": 0.1}, [0, 67, 10, 23]),
    ],
    ids=[
        "by weight",
        "to a source",
        "to a language",
        "to a domain",
        "too little",
        "rounded",
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, tokens, weights, expected
):
    leaves = create_df(
        spark, "domain string, lang string, source string, available long", LEAVES
    )
    budgets = allocate_budgets(
        leaves, MixConfig(weights=weights, tokens=tokens, max_epochs=1)
    )
    assert [row[-1] for row in collect_sorted_rows(budgets)] == expected


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(cluster):
    rng = Random(1)
    sources = ["hot"] * 600 + ["small"] * 60 + ["tiny"] * 3
    token_counts = [rng.randint(1, 30) for _ in sources]
    rows = [
        (n, "w " * token_counts[n], "en", source, 0) for n, source in enumerate(sources)
    ]
    docs = create_df(cluster, DOCUMENTS_SCHEMA, rows)
    budgets = {"hot": 2500, "small": 2500, "tiny": 4 * sum(token_counts[-3:])}
    config = MixConfig(tokens=sum(budgets.values()), max_epochs=4, seed=5)

    expected = []
    for epoch in range(4):
        epoch_order = docs.select(xxhash64(lit(5), lit(epoch), "doc_id"), "doc_id")
        for _, doc_id in collect_sorted_rows(epoch_order):
            if budgets[sources[doc_id]] > 0:
                budgets[sources[doc_id]] -= token_counts[doc_id]
                expected.append((doc_id, epoch))
    assert collect_sorted_rows(
        mix_sources(docs, config).select("doc_id", "epoch")
    ) == sorted(expected)


def test_handles_nulls_duplicates_long_texts_and_extra_columns(spark):
    rows = [(1, "w " * 200_000, None, None, None)] * 2 + [(None, "a b", None, None, 1)]
    rows += [(2, None, "en", "x", 0), (3, " ", "en", None, 1)]
    docs = with_clashing_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "epoch", "budget"
    )
    mixed_df = mix_sources(docs, MixConfig())
    assert mixed_df.columns == [
        *docs.drop("epoch").columns,
        "domain",
        "n_tokens",
        "epoch",
    ]
    actual = collect_sorted_rows(
        mixed_df.select("doc_id", "lang", "n_tokens", "epoch", "budget")
    )
    assert actual == [(None, None, 2, 0, "mine")] + [(1, None, 200_000, 0, "mine")] * 2


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), MixConfig()).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixConfig(weights={"web": -1})


def test_query_token_shares_match_domain_weights(spark):
    mixed_df = mixed_documents(spark, get_data_dir("sf0.1"))
    tokens_by_domain = dict(
        collect_sorted_rows(mixed_df.groupBy("domain").sum("n_tokens"))
    )
    shares = {
        domain: n / sum(tokens_by_domain.values())
        for domain, n in tokens_by_domain.items()
    }
    assert shares == pytest.approx({"web": 0.5, "wiki": 0.3, "books": 0.2}, abs=0.01)
