"""Tests for reconstructing conversation threads from quoted text. All messages are synthetic."""

from __future__ import annotations

from random import Random

from starbuild.llm import reply_trees
from starbuild.llm.quotations import link_conversations
from starbuild.llm.reply_trees import compute_thread_order
from starbuild.session import setting
from tests.builders import create_df
from tests.comparing import collect_sorted_rows
from tests.llm.builders import prose, with_clashing_columns

MESSAGES_SCHEMA = "sent int, role string, text string"


def linked(spark, texts: list[str | None], *columns: str) -> list[tuple]:
    messages = create_df(
        spark,
        MESSAGES_SCHEMA,
        [(n, "user", text) for n, text in enumerate(texts, start=1)],
    )
    return collect_sorted_rows(
        link_conversations(messages, ["sent"]).select("sent", *columns)
    )


def quote(text: str) -> str:
    return "\n".join(f"> {line}" for line in text.split("\n"))


def reference_tree_traversal(parents: dict[int, int]) -> list[tuple]:
    children = {}
    for message, parent in sorted(parents.items(), reverse=True):
        children.setdefault(parent, []).append(message)
    rows = []
    for root in children.keys() - parents.keys():
        stack = [(child, 1) for child in children[root]]
        position = 0
        while stack:
            (message, depth), position = stack.pop(), position + 1
            rows.append((message, root, depth, position))
            stack += [(child, depth + 1) for child in children.get(message, [])]
    return sorted(rows)


def test_links_replies_to_parents_across_quoting_styles(spark):
    texts = [
        "The build fails on Fridays. Does anybody know why?",
        "Lunch is at noon.",
        "On Monday, Ada wrote:\r\n> the build FAILS on\r\n> Fridays.  Does anybody\r\n> know why?"
        "\r\n\r\nThe disk fills up.",
        "Which disk?\n\nBo wrote:\n> Ada wrote:\n>> Does anybody know why?\n>\n"
        "> The disk fills up.",
        "I do.\n  >Does anybody know why?\nIt is 2 > 1, as she wrote:\nthe clock.",
        "> A message that was lost.\n> > Which disk?\nThe second.",
        "> A long line from a book that nobody sent. Which disk?\nWell said.",
    ]
    columns = ("reply_to", "quote_level", "conversation", "position", "depth", "text")
    assert linked(spark, texts, *columns) == [
        (1, None, None, 1, 0, 0, texts[0]),
        (2, None, None, 2, 0, 0, texts[1]),
        (3, 1, 1, 1, 1, 1, "The disk fills up."),
        (4, 3, 1, 1, 2, 2, "Which disk?"),
        (5, 1, 1, 1, 4, 1, "I do.\nIt is 2 > 1, as she wrote:\nthe clock."),
        (6, 4, 2, 1, 3, 3, "The second."),
        (7, None, None, 7, 0, 0, "Well said."),
    ]


def test_reconstructs_random_threads_with_shared_boilerplate(cluster):
    rng = Random(1)
    unquoted_texts = {}
    emails = {}
    parents = {}
    for message in range(1, 150):
        emails[message] = unquoted_texts[message] = (
            f"{prose(message, 30)}.\nBest regards."
        )
        if message > 3:
            parents[message] = rng.randrange(1, message)
            emails[message] = (
                f"Ada wrote:\n{quote(emails[parents[message]])}\n\n{unquoted_texts[message]}"
            )
    expected_order = [
        (root, root, 0, 0) for root in (1, 2, 3)
    ] + reference_tree_traversal(parents)
    actual = linked(
        cluster, list(emails.values()), "conversation", "depth", "position", "text"
    )
    assert actual == [(*row, unquoted_texts[row[0]]) for row in expected_order]


def test_orders_deep_and_wide_trees_depth_first(spark):
    parents = (
        {n: n - 1 for n in range(2, 130)}
        | dict.fromkeys(range(200, 900), 3)
        | {1000: 2}
    )
    thread_order = compute_thread_order(
        create_df(spark, "message long, parent long", parents.items())
    )
    assert collect_sorted_rows(thread_order) == reference_tree_traversal(parents)


def test_long_thread_does_not_multiply_work_for_short_threads(spark, monkeypatch):
    row_counts = []
    original_materialize = reply_trees.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(reply_trees, "materialize", materialize_spy)
    parents = {n: n - 1 for n in [*range(2, 70), *range(101, 20_000, 2)]}
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "30k"):
        thread_order = compute_thread_order(
            create_df(spark, "message long, parent long", parents.items())
        )
    assert collect_sorted_rows(thread_order) == reference_tree_traversal(parents)
    assert sum(row_counts) < 5 * len(parents)


def test_reply_links_to_latest_preceding_duplicate(spark):
    long_text = prose(1, 50_000)
    texts = [
        "> Hello.\nToo early.",
        "Hello.",
        "Hello.",
        "> Hello.\nHello.",
        long_text,
        quote(long_text),
    ]
    assert [row[1] for row in linked(spark, texts, "reply_to")] == [
        None,
        None,
        None,
        3,
        None,
        5,
    ]


def test_handles_nulls_duplicates_and_extra_columns_without_python_udfs(spark, capsys):
    rows = [
        (None, None, None),
        (1, "system", ""),
        (2, "assistant", "Hi."),
        (2, "assistant", "Hi."),
    ]
    messages = with_clashing_columns(create_df(spark, MESSAGES_SCHEMA, rows), "chat")
    conversations = link_conversations(messages, ["sent"])
    assert collect_sorted_rows(
        conversations.select("conversation", "text", "chat", "parent")
    ) == [
        (1, None, "<|im_start|>user\n<|im_end|>\n", "mine"),
        (2, "", "<|im_start|>system\n<|im_end|>\n", "mine"),
        *[(n, "Hi.", "<|im_start|>assistant\nHi.<|im_end|>\n", "mine") for n in (3, 4)],
    ]
    conversations.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert linked(spark, []) == []
