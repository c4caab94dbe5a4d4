"""Reconstruct chat conversations from quoted replies, such as emails and forum posts.

Only built-in DataFrame functions are used, so no Python code runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    explode,
    flatten,
    format_string,
    inline,
    left,
    length,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starbuild.llm import corpus
from starbuild.llm.reply_trees import compute_thread_order
from starbuild.operators.ordering import (
    add_running_aggregates_by_number,
    max_before,
    add_ordered_row_numbers,
)
from starbuild.workspace import materialize

CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
DEFAULT_ROLE = "user"

# Minimum fraction of a quotation's characters that a message must contain to count as its source.
MIN_QUOTED_SHARE = 0.5

# "On Monday, A wrote:" counts as part of the quotation when followed by a deeper quote level.
_ATTRIBUTION_VERB_PATTERN = r"(?<=\b(?:wrote|writes|schrieb|a écrit|escribió) ?: ?)"
_ATTRIBUTION_PATTERN = rf"(?md)^([ \t>]*+).*+{_ATTRIBUTION_VERB_PATTERN}\s*\n(?=\1 ?>)"
_SENTENCE_TERMINATORS = ".!?。！？"


def link_conversations(
    messages: DataFrame, sent_cols: Sequence[str], template: str = CHAT_TEMPLATE
) -> DataFrame:
    """Assign each (role, text) row to a conversation, preserving its other columns.

    Quoted lines start with one `>` per quote level. A passage is a sentence or the remainder of a
    paragraph. Passages are normalised to lowercase letters and digits, so rewrapped and trimmed
    quotes still match. Each is matched to the latest earlier message that contains it unquoted.
    A message's parent is the source of its shallowest matched quote level, so deeper levels act as
    a fallback when a message is missing. If two sources match equal shares of a level, the later
    one is used.

    The following columns are added, replacing any with the same name:

    - `message`: 1-based message number, ordered by `sent_cols` with nulls first.
    - `conversation`, `reply_to`: message numbers of the thread root and the parent.
    - `position`, `depth`: 0-based position in depth-first order, and depth in the thread.
    - `quote_level`: the quote level that matched the parent.
    - `text`: the text with quotations and attribution lines removed.
    - `chat`: role and text rendered with `template`. Concatenate by `position` for a conversation.

    A message with no matched quotations starts a new conversation, as does a null or empty text.
    Null text stays null in `text` and renders as empty in `chat`. A null role defaults to `user`.
    Long texts are not truncated. Duplicate rows are kept and numbered separately, and ties in
    `sent_cols` are broken by a hash of role and text. Empty input returns no rows.
    """
    text = col("text")
    for line_break in ("\r\n", "\r"):
        text = replace(text, lit(line_break), lit("\n"))
    rows = corpus.nest_row(
        messages,
        sent=struct(*sent_cols),
        tie=xxhash64("role", "text"),
        role=coalesce("role", lit(DEFAULT_ROLE)),
        lines=_parse_message_lines(regexp_replace(text, _ATTRIBUTION_PATTERN, "")),
    )
    rows = rows.select(
        col("row").dropFields("text").alias("row"),
        "sent",
        "tie",
        "role",
        _extract_unquoted_text(col("lines")).alias("text"),
        _extract_passages(col("lines")).alias("passages"),
    )
    # Number the messages by sorting only their keys, so text is shuffled at most once, at the end.
    with corpus.shuffle_cleanup(messages.sparkSession):
        parsed = materialize(rows.withColumn("key", monotonically_increasing_id()))
        sort_cols = ["sent", "tie", "key"]
        message_numbers = add_ordered_row_numbers(
            parsed.select(*sort_cols), sort_cols, "message"
        ).select("key", "message")
        replies = materialize(
            _build_reply_edges(_find_quotation_sources(parsed, message_numbers))
        )
        thread_positions = replies.join(
            compute_thread_order(replies.select("message", "parent")), "message"
        )
    output_cols = {
        "conversation": coalesce("root", "message"),
        "position": coalesce("position", lit(0)),
        "depth": coalesce("depth", lit(0)),
        "reply_to": col("parent"),
        "chat": format_string(template, "role", coalesce("text", lit(""))),
    }
    threaded = parsed.join(
        message_numbers.join(thread_positions, "message", "left"), "key"
    ).withColumns(output_cols)
    return corpus.unnest_row(threaded, "text", "message", "quote_level", *output_cols)


def _extract_unquoted_text(lines: Column) -> Column:
    unquoted = array_join(transform(lines, lambda x: when(x.level == 0, x.line)), "\n")
    return btrim(regexp_replace(unquoted, r"\n\n\n+", "\n\n"), lit(" \t\n"))


def _parse_message_lines(text: Column) -> Column:
    """Parse each line into a (line, level, body) struct. A blank line's body is a newline."""

    def strip_quote_prefix(line: Column) -> Column:
        return struct(line.alias("line"), ltrim(line, lit(" \t>")).alias("body"))

    def add_quote_level(entry: Column) -> Column:
        prefix = left(entry.line, octet_length(entry.line) - octet_length(entry.body))
        level = octet_length(prefix) - octet_length(replace(prefix, lit(">")))
        body = when(entry.body == "", "\n").otherwise(entry.body)
        return struct(
            entry.line.alias("line"), level.alias("level"), body.alias("body")
        )

    return transform(transform(split(text, "\n"), strip_quote_prefix), add_quote_level)


def _extract_passages(lines: Column) -> Column:
    """Return (level, passage, n_chars) for each level's distinct passages. Level 0 is unquoted."""

    def extract_level_passages(level: Column) -> Column:
        bodies = transform(
            lines, lambda x: when(x.level == level, x.body).otherwise("\n")
        )
        # Use literal replacements where possible, since a regex costs far more per match.
        unwrapped = replace(array_join(bodies, ""), lit(" "))
        for terminator in _SENTENCE_TERMINATORS:
            unwrapped = replace(unwrapped, lit(terminator), lit("\n"))
        normalised = regexp_replace(lower(unwrapped), r"[^a-z\n\p{L}\p{N}]++", "")
        passages = array_remove(array_distinct(split(normalised, "\n")), "")
        return transform(
            passages,
            lambda x: struct(
                level.alias("level"),
                xxhash64(x).alias("passage"),
                length(x).alias("n_chars"),
            ),
        )

    return flatten(transform(array_distinct(lines["level"]), extract_level_passages))


def _find_quotation_sources(parsed: DataFrame, message_numbers: DataFrame) -> DataFrame:
    """Return each quoted passage with its `message` and its latest earlier source as `parent`.

    Quoted and original passages are joined by sorting them together. A skewed key, such as
    boilerplate in a third of all messages, is spread across tasks and still yields one match per
    quotation.
    """
    passages = parsed.join(message_numbers, "key").select("message", inline("passages"))
    with_sources = add_running_aggregates_by_number(
        passages.withColumn("is_own", col("level") == 0),
        by=["passage"],
        order=["message", "is_own"],
        sample_from=parsed.select(explode("passages.passage").alias("passage")),
        parent=max_before(when(col("is_own"), col("message"))),
    )
    return with_sources.filter(~col("is_own"))


def _build_reply_edges(quotations: DataFrame) -> DataFrame:
    """Return (message, parent, quote_level) for each message with a matched quotation."""
    candidates = quotations.groupBy("message", "level", "parent").agg(
        F.sum("n_chars").alias("n_chars")
    )
    level_window = Window.partitionBy("message").orderBy("level").rangeBetween(0, 0)
    quoted_chars = F.sum("n_chars").over(level_window)
    candidates = candidates.withColumn("share", col("n_chars") / quoted_chars)
    sources = candidates.filter(
        col("parent").isNotNull() & (col("share") >= MIN_QUOTED_SHARE)
    )
    best_match = F.max(
        struct((-col("level")).alias("shallow"), "share", "parent", "level")
    )
    best_sources = sources.groupBy("message").agg(best_match.alias("best"))
    return best_sources.select(
        "message", "best.parent", col("best.level").alias("quote_level")
    )
