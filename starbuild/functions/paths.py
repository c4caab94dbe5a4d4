"""File path parsing and glob matching. Wildcards never match a slash."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    replace,
    substring_index,
    url_decode,
)

from starbuild.functions.numbers import column

_WILDCARD = re.compile(r"(\*|\?|\[[^\]/]+\]|\{[^{}/]*\})")


def _to_regex(pattern: str) -> str:
    parts = _WILDCARD.split(pattern)
    parts[0::2] = map(re.escape, parts[0::2])
    parts[1::2] = map(_wildcard_to_regex, parts[1::2])
    return "".join(parts)


def _wildcard_to_regex(wildcard: str) -> str:
    if wildcard.startswith("{"):
        return "(?:" + "|".join(map(_to_regex, wildcard[1:-1].split(","))) + ")"
    if wildcard.startswith("["):
        return "(?!/)" + wildcard.replace("[!", "[^")
    return "[^/]*" if wildcard == "*" else "[^/]"


def matches_glob(path: Column | str, pattern: str) -> Column:
    """Check whether the entire path matches a glob. Supports `*`, `?`, `[a-c]` and `{x,y}`."""
    return column(path).rlike(rf"\A{_to_regex(pattern)}\z")


def split_pattern(location: str) -> tuple[str, str]:
    """Split a location into its literal root directory and a relative glob pattern.

    A trailing slash matches the files directly in that directory.
    """
    if location.endswith("/"):
        location += "*"
    literal_prefix = _WILDCARD.split(location, maxsplit=1)[0]
    root, slash, _ = literal_prefix.rpartition("/")
    return (root or "/", location[len(root) + 1 :]) if slash else (".", location)


def partition_value(path: Column | str, name: str) -> Column:
    """Extract the decoded value of a `name=value` partition directory, or null if absent."""
    escaped = regexp_extract(path, rf"(?:\A|/){re.escape(name)}=([^/]+)/", 1)
    return url_decode(replace(nullif(escaped, lit("")), lit("+"), lit("%2B")))


def extract_file_date(path: Column | str) -> Column:
    """Parse the file name's YYYY-MM-DD prefix as a date, or return null if there is none."""
    file_name = substring_index(path, "/", -1)
    return regexp_extract(file_name, r"\A\d{4}-\d\d-\d\d", 0).try_cast("date")
