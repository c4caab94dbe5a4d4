"""String helpers for the feeds. Empty strings and nulls are distinct values throughout."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    trim,
    when,
)

from starbuild.functions.numbers import column


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return reduce(and_, [col(name).isNotNull() for name in names])


def all_non_empty(*names: str) -> Column:
    """Check that all string columns are non-null and non-empty."""
    return reduce(and_, [col(name) != "" for name in names])


def empty_to_null(text: Column | str) -> Column:
    return nullif(column(text), lit(""))


def normalise_text(text: Column | str) -> Column:
    """Lowercase the text, trim leading and trailing spaces, and collapse repeated spaces."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")


def extract_states(location: Column | str) -> Column:
    """Extract distinct states from a location like `Town-Town, ST-ST`; null if it has no comma."""
    location = column(location)
    state_pattern = lit("[^- ](?:[^-]*[^- ])?")
    states = regexp_extract_all(substring_index(location, ",", -1), state_pattern, 0)
    return when(location.contains(","), array_distinct(states))


def extract_user_agent_field(user_agent: Column | str, index: int) -> Column:
    """Extract a semicolon-delimited field (zero-based) from the user agent's first parentheses."""
    fields = split(regexp_extract(user_agent, r"\A[^(]*+\(([^)]*+)\)", 1), ";")
    return empty_to_null(trim(get(fields, index)))
