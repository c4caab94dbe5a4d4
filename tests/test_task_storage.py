"""Tests that Python tasks access storage using the session config. No network requests are made."""

from __future__ import annotations

import pytest
from pyarrow import fs

from starbuild.session import clone_session
from starbuild.sources.task_storage import make_filesystem_resolver

# All credentials, buckets and hosts are dummy test values.
S3_CREDENTIALS = {"fs.s3a.access.key": "someone", "fs.s3a.secret.key": "not/a+secret"}


def test_per_bucket_config_overrides_global_config(spark):
    s3_conf = {
        "fs.s3a.bucket.lake.access.key": "keeper",
        "fs.s3a.bucket.lake.endpoint": "store.invalid:9000",
        "fs.s3a.bucket.other.secret.key": "unused",
        "fs.s3a.endpoint.region": "eu-west-1",
        "fs.s3a.connection.ssl.enabled": "false",
    }
    filesystem, path = make_filesystem_resolver(
        clone_session(spark, S3_CREDENTIALS | s3_conf), "s3a://lake"
    )("s3a://lake/é%20x/a.json")
    assert path == "lake/é x/a.json"
    assert filesystem == fs.S3FileSystem(
        access_key="keeper",
        secret_key="not/a+secret",
        endpoint_override="store.invalid:9000",
        region="eu-west-1",
        scheme="http",
    )


def test_resolves_bucket_region_when_not_configured(spark, monkeypatch):
    monkeypatch.setattr(fs, "resolve_s3_region", {"lake": "us-west-2"}.get)
    session = clone_session(
        spark, S3_CREDENTIALS | {"fs.s3a.endpoint": "s3.amazonaws.com"}
    )
    filesystem, _ = make_filesystem_resolver(session, "s3a://lake/in")(
        "s3a://lake/in/a.json"
    )
    expected = fs.S3FileSystem(
        access_key="someone", secret_key="not/a+secret", region="us-west-2"
    )
    assert filesystem == expected


@pytest.mark.parametrize("file", ["file:/in/é%20x", "file:///in/%C3%A9%20x"])
def test_non_s3_schemes_ignore_s3_credentials(spark, file):
    filesystem, path = make_filesystem_resolver(
        clone_session(spark, S3_CREDENTIALS), "file:/in"
    )(file)
    assert isinstance(filesystem, fs.LocalFileSystem) and path == "/in/é x"
