"""File system access for Python tasks, which use PyArrow clients instead of Hadoop's."""

from __future__ import annotations

import re
from collections.abc import Callable
from string import punctuation
from urllib.parse import quote, unquote

from pyarrow import fs
from pyspark.sql import SparkSession

FileSystemResolver = Callable[[str], tuple[fs.FileSystem, str]]

# Maps Hadoop `fs.s3a.` config keys to the equivalent PyArrow options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_GLOBAL_ENDPOINT = "s3.amazonaws.com"


def make_filesystem_resolver(spark: SparkSession, root: str) -> FileSystemResolver:
    """Return a function tasks use to resolve a Hadoop URI under `root` to (file system, path).

    On S3 it uses the session's credentials, endpoint and region, preferring per-bucket settings.
    If none are set, and on other file systems, PyArrow falls back to the executor's environment.
    The function is a closure, so this package need not be installed on the executors.
    """
    bucket_match = re.match(r"s3[an]?://([^/]+)", root)
    options = _get_s3_options(spark, bucket_match[1]) if bucket_match else {}

    def resolve_filesystem(hadoop_uri: str) -> tuple[fs.FileSystem, str]:
        # Hadoop leaves non-ASCII characters unescaped, which PyArrow rejects.
        uri = quote(re.sub(r"^s3[an]:", "s3:", hadoop_uri), safe=punctuation)
        if not options:
            return fs.FileSystem.from_uri(uri)
        path = unquote(uri.removeprefix("s3://"))
        if "region" not in options and "endpoint_override" not in options:
            options["region"] = fs.resolve_s3_region(path.partition("/")[0])
        return fs.S3FileSystem(**options), path

    return resolve_filesystem


def _get_s3_options(spark: SparkSession, bucket: str) -> dict[str, str]:
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

    def get_conf_value(key: str) -> str:
        # Unlike `get`, `getPassword` also checks the session's credential providers.
        bucket_value = hadoop_conf.getPassword(f"fs.s3a.bucket.{bucket}.{key}")
        return "".join(
            bucket_value or hadoop_conf.getPassword(f"fs.s3a.{key}") or ""
        ).strip()

    options = {option: get_conf_value(key) for key, option in _S3_OPTIONS.items()}
    if get_conf_value("connection.ssl.enabled").lower() == "false":
        options["scheme"] = "http"
    return {
        name: value
        for name, value in options.items()
        if value not in ("", _GLOBAL_ENDPOINT)
    }
