from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from starbuild.operators.skew import ROWS_PER_SALT_SETTING
from tests.comparing import get_data_dir
from tests.llm.builders import EDGE_CASE_TEXTS, documents, prose


@pytest.fixture(scope="session")
def cluster(spark: SparkSession) -> SparkSession:
    """Return a session that mimics large-scale plans: salted keys, no broadcasts or coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(ROWS_PER_SALT_SETTING, "20")
    return session


@pytest.fixture(scope="session", params=["ordinary", "odd"])
def corpus_dir(request, spark, tmp_path_factory) -> str:
    if request.param == "ordinary":
        return get_data_dir("sf0.01")
    folder = tmp_path_factory.mktemp("corpus")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1, 60),
        f"{prose(1, 60)}\n" * 3,
        "ha " * 40,
    ]
    pq.write_table(documents(spark, texts).toArrow(), folder / "documents.parquet")
    return str(folder)
