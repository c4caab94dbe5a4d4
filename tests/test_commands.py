"""End-to-end CLI tests, from JSON input files to console output."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from starbuild.cli import main
from starbuild.config import LoadConfig
from starbuild.plans.load import StarLoad
from starbuild.schemas import SONG_TABLES
from starbuild.streaming.live import STREAM_JOBS
from tests.builders import data_files, event, line, ms, song, write_files, write_table


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test session and returns stdout with spaces removed."""
    monkeypatch.setattr("starbuild.commands.build_session", lambda settings=None: spark)

    def run(*arguments: object) -> str:
        main(list(map(str, arguments)))
        return capsys.readouterr().out.replace(" ", "")

    return run


def test_cli_loads_and_inspects_tables(command, config, tmp_path):
    config_file = tmp_path / "job.ini"
    config_file.write_text(
        f"[local]\nsongs = {config.songs}\nlogs = {config.logs}\noutput = unused\n"
    )
    common_args = ("--config", config_file, "--output", config.output)
    assert "|songplays|3|" in command("load", *common_args)
    assert "|songplays|song_id|string|NULL|1|" in command("check", *common_args)
    assert "|songs|year|2|999.5|" in command("profile", *common_args)
    assert "|songs|2|0|0|1|0|2|" in command("links", *common_args)
    assert "monthsrefreshed:2" in command("rollup", *common_args)
    titles_sql = "SELECT title FROM songplays JOIN songs USING (song_id)"
    assert "|Dawn|" in command("sql", titles_sql, *common_args)


def test_cli_runs_jobs_with_settings(spark, command, odd_dir, tmp_path):
    assert "weekly_song_chart" in command("jobs")
    assert "year=2024" in command("jobs", "songplays_month_read")
    report_path = tmp_path / "report"
    command(
        "run",
        "songplays_month_read",
        odd_dir,
        "year=1970",
        "month=1",
        "--save",
        report_path,
    )
    assert {
        row.play_date.year for row in spark.read.parquet(str(report_path)).collect()
    } == {1970}


@pytest.mark.parametrize(
    "arguments",
    [
        "load",
        "stage data",
        "compact --output nowhere",
        "append today *.json --output nowhere",
        "catch-up --logs *.json --output nowhere",
        "purge 2025-01-01 --output nowhere",
        "run nothing data",
        "run dim_time data colour=red",
    ],
)
def test_cli_reports_invalid_arguments(command, capsys, arguments):
    with pytest.raises(SystemExit, match="1"):
        command(*arguments.split())
    assert capsys.readouterr().err.startswith("starbuild: ")


def get_logs_glob(config: LoadConfig, year: int) -> str:
    return config.logs.replace("*/*/", f"{year}/*/")


@pytest.fixture
def loaded_until_december(spark, config) -> tuple[str, str]:
    StarLoad(spark, replace(config, logs=get_logs_glob(config, 2024))).run()
    return "--output", config.output


def test_append_matches_full_load_and_is_idempotent(
    spark, command, config, loaded_until_december
):
    full_load_config = replace(config, output=f"{config.output}-whole")
    StarLoad(spark, full_load_config).run()
    assert "|songplays|3|2|1|0|" in command(
        "diff", full_load_config.output, *loaded_until_december
    )

    command("append", "2025/01", get_logs_glob(config, 2025), *loaded_until_december)
    assert (
        command("diff", full_load_config.output, *loaded_until_december).count("|0|0|")
        == 5
    )
    files_before_rerun = data_files(config.output)
    command("append", "2025/01", get_logs_glob(config, 2025), *loaded_until_december)
    assert data_files(config.output) == files_before_rerun


def test_reload_month_includes_late_arriving_plays_and_users(
    command, config, loaded_until_december
):
    late_files = {"log_data/2025/01/late.json": [line(event(userId="late"))]}
    write_files(Path(config.output).with_name("in"), late_files)
    stdout = command(
        "reload-month", 2024, 12, "--logs", config.logs, *loaded_until_december
    )
    assert all(count in stdout for count in ("|users|2|", "|time|1|", "|songplays|4|"))


def test_compaction_merges_appended_files(command, config, loaded_until_december):
    command("append", "resent", get_logs_glob(config, 2024), *loaded_until_december)
    assert "|2024|12|1|" in command("compact", *loaded_until_december)
    distinct_ids_sql = "SELECT count(DISTINCT songplay_id) FROM songplays"
    assert "|4|" in command("sql", distinct_ids_sql, *loaded_until_december)


def test_audit_reports_bad_lines_and_skipped_files(command, config):
    stdout = command("audit", "--songs", config.songs, "--logs", config.logs)
    assert "|logs|2025/01|false|1|1|0|0|0|1|" in stdout
    assert "|logs|2025/01|true|1|2|0|0|1|1|" in stdout
    assert "|songs|A/B|false|1|1|0|0|0|1|" in stdout
    assert "|songs|A/B/C|true|2|2|0|1|0|1|" in stdout


def test_staging_is_incremental_and_idempotent(command, tmp_path):
    files = {
        "logs/2024-12-10-events.json": [line(event())],
        "logs/2024-12-11-events.json": [line(event()), line(event(song="Unknown"))],
        "songs/first.json": [line(song())],
        "updates/second.json": [line(song(year=2001))],
    }
    root = write_files(tmp_path / "in", files)
    staging_dir = tmp_path / "staging"
    command(
        "stage", staging_dir, "--songs", f"{root}/songs/", "--logs", f"{root}/logs/"
    )
    command("stage", staging_dir, "--logs", f"{root}/logs/2024-12-11*")
    command(
        "stage",
        staging_dir,
        "--songs",
        f"{root}/updates/",
        "--update-day",
        "2024-12-16",
    )

    rates = command("run", "song_match_rates", staging_dir)
    assert "|2024-12-10|1|1|" in rates and "|2024-12-11|2|1|" in rates
    assert "|2001|200.0|year|2024-12-16|NULL|true|" in command(
        "run", "songs_history", staging_dir
    )


def test_late_arriving_file_appends_to_staged_day(command, tmp_path):
    files = {f"2024-12-10-events-0{n}.json": [line(event())] * n for n in (5, 1)}
    root = write_files(tmp_path / "in", files)
    staging_dir = tmp_path / "staging"
    for name in (*files, "2024-12-10-events-01.json"):
        command("stage", staging_dir, "--logs", f"{root}/{name}")
    assert "|2024-12-10|6|" in command("run", "log_volume_alerts", staging_dir)


def test_stream_after_batch_load_ingests_only_new_files_and_users(
    spark, command, config, loaded_until_december
):
    full_load_config = replace(config, output=f"{config.output}-whole")
    StarLoad(spark, full_load_config).run()
    command("stream", "songplays", "--logs", config.logs, *loaded_until_december)
    assert (
        command("diff", full_load_config.output, *loaded_until_december).count("|0|0|")
        == 5
    )
    assert "newlogfiles:0" in command(
        "catch-up", "--logs", config.logs, *loaded_until_december
    )


def test_cli_erases_users_and_purges_old_data(spark, command, config, tmp_path):
    StarLoad(spark, config).run()
    write_table(tmp_path / "requests.parquet", "erasure_requests", [{"userId": "2"}])
    stdout = command("erase", tmp_path / "requests.parquet", "--output", config.output)
    assert "|users|1|" in stdout and "|songplays|3|" in stdout
    stdout = command("purge", "2025-01-01", "--output", config.output)
    assert "|users|0|" in stdout and "|songplays|1|" in stdout


EXPECTED_STREAM_OUTPUT = {
    "log_ingest": "|2024-12-11-events.json|2|1|1|",
    "songplays": "|paid|NULL|NULL|",
    "unique_plays": "|Vela|Dusk|",
    "current_users": "|Ada|Orm|F|paid|",
    "hourly_plays": "|paid|1|200.0|0|",
    "trending_songs": "|2|Vela|Dusk|1|",
    "listening_spells": "|2|400.0|",
    "plays_before_upgrade": "|Vela|Dawn|",
}


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_resumes_with_unprocessed_files(spark, command, config, job):
    if job == "songplays":
        StarLoad(spark, config).run(SONG_TABLES)
    input_dir = Path(config.output).with_name("inbox")
    upgrade_ts = ms("2024-12-10 12:10")
    stream_args = (
        "stream",
        job,
        "--logs",
        f"{input_dir}/*.json",
        "--output",
        config.output,
    )
    write_files(input_dir, {"2024-12-10-events.json": [line(event())]})
    assert EXPECTED_STREAM_OUTPUT[job] not in command(*stream_args)
    upgrade = event(ts=upgrade_ts, page="Submit Upgrade")
    play = event(ts=upgrade_ts + 1, song="Dusk", level="paid")
    # The malformed line is synthetic.
    write_files(input_dir, {"2024-12-11-events.json": [line(upgrade), "{", line(play)]})
    assert EXPECTED_STREAM_OUTPUT[job] in command(*stream_args)
