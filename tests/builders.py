"""Builders for small test inputs. All users, songs and malformed lines in tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starbuild.sources.staging import SCHEMAS


def ms(iso_timestamp: str) -> int:
    """Convert an ISO timestamp in UTC to epoch milliseconds."""
    return (datetime.fromisoformat(iso_timestamp) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )


def event(**overrides) -> dict:
    """Build a valid play event, with optional field overrides."""
    return {
        "artist": "Vela",
        "auth": "Logged In",
        "firstName": "Ada",
        "gender": "F",
        "itemInSession": 0,
        "lastName": "Orm",
        "length": 200.0,
        "level": "free",
        "location": "Tarn, XA",
        "method": "PUT",
        "page": "NextSong",
        "registration": float(ms("2024-10-01")),
        "sessionId": 1,
        "song": "Dawn",
        "status": 200,
        "ts": ms("2024-12-10 12:00"),
        "userAgent": "App/1 (Sys; phone; r1)",
        "userId": "1",
        "file_date": date(2024, 12, 10),
    } | overrides


def song(**overrides) -> dict:
    """Build the song record that matches `event()`, with optional field overrides."""
    return {
        "song_id": "SO1",
        "title": "Dawn",
        "artist_id": "AR1",
        "artist_name": "Vela",
        "artist_location": "",
        "artist_latitude": None,
        "artist_longitude": None,
        "duration": 200.0,
        "year": 1999,
        "num_songs": 1,
    } | overrides


def line(record: Mapping) -> str:
    return json.dumps(
        {name: value for name, value in record.items() if name != "file_date"}
    )


def _table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _table((dict(zip(schema.names, row)) for row in rows), schema)
    )


def events(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(_table(rows, SCHEMAS["staging_events"]))


def song_records(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(_table(rows, SCHEMAS["staging_songs"]))


def song_updates(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(_table(rows, SCHEMAS["song_updates"]))


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_table(rows, SCHEMAS[name]), path)


def write_staging(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all staging tables, leaving those not provided empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, ()))
    return str(folder)


def write_files(folder: Path, files: Mapping[str, Sequence[str]]) -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{text}\n" for text in lines), encoding="utf-8"
        )
    return str(folder)


def data_files(folder: object) -> dict[str, int]:
    """Map each data file visible to table readers to its modification time."""
    part_files = {
        path.relative_to(str(folder)): path
        for path in Path(str(folder)).rglob("part-*")
    }
    return {
        str(relative_path): path.stat().st_mtime_ns
        for relative_path, path in part_files.items()
        if not any(part.startswith(("_", ".")) for part in relative_path.parts)
    }
