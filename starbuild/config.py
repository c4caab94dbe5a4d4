"""Input and output locations for a load. Credentials come from the cluster's own provider."""

from __future__ import annotations

from configparser import ConfigParser
from dataclasses import dataclass, fields

# Config file section reserved for Spark settings; it cannot be used as a profile.
SPARK_SECTION = "spark"


@dataclass(frozen=True)
class LoadConfig:
    """Locations for one load. Each is a local path or any URI that Spark supports.

    Attributes:
        output: Directory containing the five star schema tables.
        songs, logs: Glob patterns for the feeds. A trailing slash matches all files in a directory.
        quarantine: Directory for invalid lines. If None, they are dropped without being saved.
        erasures: Parquet table of `userId`s to exclude from users and songplays. Their plays are
            anonymised on load. Staged records and quarantined lines are not modified.
    """

    output: str
    songs: str | None = None
    logs: str | None = None
    quarantine: str | None = None
    erasures: str | None = None

    def location(self, feed: str) -> str:
        """Return the glob pattern for `songs` or `logs`, raising ValueError if it is not set."""
        pattern = {"songs": self.songs, "logs": self.logs}[feed]
        if not pattern:
            raise ValueError(f"the configuration names no location for {feed}")
        return pattern


def read_config(path: str, profile: str) -> tuple[dict[str, str], dict[str, str]]:
    """Read a profile's locations and the shared Spark settings from an INI file."""
    parser = ConfigParser(interpolation=None, delimiters=("=",))
    parser.optionxform = str
    with open(path, encoding="utf-8") as file:
        parser.read_file(file)
    if profile == SPARK_SECTION or not parser.has_section(profile):
        raise ValueError(f"{path} has no profile [{profile}]")
    locations = dict(parser[profile])
    unknown = sorted(set(locations) - {field.name for field in fields(LoadConfig)})
    if unknown:
        raise ValueError(f"unknown keys in [{profile}] of {path}: {', '.join(unknown)}")
    return locations, (
        dict(parser[SPARK_SECTION]) if parser.has_section(SPARK_SECTION) else {}
    )
