from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starbuild.config import LoadConfig
from tests.builders import event, line, ms, song, write_files, write_staging
from tests.odd_data import write_edge_case_staging


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.driver.memory": "4g",
        # On inputs this small, explain output and code generation take longer than execution.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        # A half-hour UTC offset with DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(folder / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def uncoalesced(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles span multiple tasks, like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_staging(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_staging(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def config(tmp_path) -> LoadConfig:
    """Return the config for a small JSON dataset: two songs and one play in each of two months."""
    january_play = event(ts=ms("2025-01-05"), song="Unknown", userId=2)
    files = {
        "song_data/A/A/A/1.json": [line(song())],
        "song_data/A/B/C/2.json": [line(song(song_id="SO2", artist_id="AR2", year=0))],
        # A synthetic malformed file, and one not nested deeply enough to match the glob.
        "song_data/A/B/C/3.json": ['{"song_id": "SO3", "artist_id": "AR3", "ye'],
        "song_data/A/B/4.json": [line(song(song_id="SO4"))],
        "log_data/2024/12/a.json": [
            line(event()),
            line(event(page="Home", userId="9")),
        ],
        "log_data/2025/01/b.json": [line(january_play), line(event(status="fine"))],
        "log_data/2025/01/c.json.tmp": [line(event())],
    }
    root = write_files(tmp_path / "in", files)
    songs_glob = f"{root}/song_data/*/*/*/"
    logs_glob = f"{root}/log_data/*/*/*.json"
    return LoadConfig(str(tmp_path / "out"), songs_glob, logs_glob)
