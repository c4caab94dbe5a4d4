"""Load, maintain, inspect and analyse the star schema of a music app."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException

from starbuild import commands
from starbuild.streaming.live import STREAM_JOBS


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starbuild").setLevel(logging.INFO)
    try:
        result = arguments.command(arguments)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is None:
        return
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.rows, truncate=60)


def _build_parent_parsers() -> tuple[ArgumentParser, ...]:
    result, profile, feeds, tables = (ArgumentParser(add_help=False) for _ in range(4))
    result.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    result.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet instead"
    )
    profile.add_argument(
        "--config", metavar="FILE", help="INI file with locations and settings"
    )
    profile.add_argument(
        "--profile", default="local", help="section of that file (default: local)"
    )
    feeds.add_argument("--songs", metavar="PATTERN", help="song files")
    feeds.add_argument("--logs", metavar="PATTERN", help="log files")
    feeds.add_argument(
        "--quarantine", metavar="FOLDER", help="where to store bad lines"
    )
    tables.add_argument("--output", metavar="FOLDER", help="folder of the tables")
    return result, profile, feeds, tables


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starbuild", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    result, profile, feeds, tables = _build_parent_parsers()
    loading = (profile, feeds, tables, result)
    stored = (profile, tables, result)

    def add(command: Callable, *parents: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        added = subparsers.add_parser(
            name, help=text, description=text, parents=parents
        )
        added.set_defaults(command=command)
        return added

    load = add(commands.load, *loading)
    load.add_argument("part", nargs="?", choices=commands.TABLE_GROUPS, default="all")
    load.add_argument(
        "--load-id", help="give the same id again to resume a stopped load"
    )

    # The profile's pattern covers the whole log, so an append has to be told which files are new.
    append = add(commands.append, *stored)
    append.add_argument("batch", help="a name for these files, such as their day")
    append.add_argument("logs", metavar="PATTERN", help="the new log files")
    append.add_argument(
        "--quarantine", metavar="FOLDER", help="where to store bad lines"
    )

    catch_up = add(commands.catch_up, *stored)
    catch_up.add_argument(
        "--logs", metavar="PATTERN", help="all log files, old and new"
    )
    catch_up.add_argument(
        "--quarantine", metavar="FOLDER", help="where to store bad lines"
    )

    reload_month = add(commands.reload_month, *loading)
    reload_month.add_argument("year", type=int)
    reload_month.add_argument("month", type=int)

    compact = add(commands.compact, *stored)
    compact.add_argument(
        "--file-mb", type=int, default=128, help="file size to aim for"
    )

    purge = add(commands.purge, *stored)
    purge.add_argument(
        "keep_from", type=date.fromisoformat, help="the first day to keep"
    )

    erase = add(commands.erase, *stored)
    erase.add_argument(
        "requests", metavar="TABLE", help="a Parquet table with a userId column"
    )

    add(commands.rollup, profile, tables)

    stream = add(commands.stream, *stored)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument("--logs", metavar="PATTERN", help="log files")
    stream.add_argument(
        "--every", metavar="INTERVAL", help="such as '5 minutes'; default: once"
    )

    for command in (load, append, catch_up, reload_month, stream):
        command.add_argument(
            "--erasures",
            metavar="TABLE",
            help="userIds to keep out of users and songplays",
        )

    add(commands.audit, profile, feeds, result)
    add(commands.check, *stored)
    add(commands.links, *stored)
    add(commands.profile, *stored)
    add(commands.diff, *stored).add_argument(
        "before", metavar="FOLDER", help="the older tables"
    )
    add(commands.sql, *stored).add_argument("statement")

    stage = add(commands.stage, profile, feeds, result)
    stage.add_argument(
        "output", metavar="DATA_DIR", help="folder of the staging tables"
    )
    stage.add_argument(
        "--update-day",
        type=date.fromisoformat,
        help="stage the songs as the updates of this day",
    )

    add(commands.jobs).add_argument("job", nargs="?")

    run = add(commands.run, result)
    run.add_argument("job")
    run.add_argument("data_dir", help="folder of the staging tables")
    run.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="such as output=FOLDER"
    )
    return parser
