"""Test every job against its independent reference SQL, and on empty and extreme input."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from starbuild.crosscheck import get_sql_path
from starbuild.operators.skew import ROWS_PER_SALT_SETTING
from starbuild.registry import jobs
from tests.comparing import assert_matches_sql, get_data_dir
from tests.odd_data import write_extreme_staging

JOBS = jobs()
EXACT_JOBS = [name for name, job in JOBS.items() if get_sql_path(job).exists()]

# Reports with one row per table or column, even when the input is empty.
FIXED_ROW_COUNTS = {
    "catalogue_update_impact": 3,
    "etl_full_load": 5,
    "etl_sql_load": 5,
    "load_reconciliation": 4,
    "profile_staging": 46,
    "profile_star_tables": 30,
    "star_integrity_check": 4,
    "star_schema_check": 33,
}


def check_and_drop_nondeterministic_columns(
    name: str, result_df: DataFrame
) -> DataFrame:
    """Check the invariants of nondeterministic columns, then drop those columns."""
    if name in ("fact_songplays", "stream_songplays"):
        n_rows, n_ids = result_df.agg(count("*"), count_distinct("songplay_id")).first()
        assert n_ids == n_rows
        return result_df.drop("songplay_id")
    if name == "users_erasure":
        fact_df = result_df.filter("table_name = 'songplays'")
        assert (
            fact_df.select("songplay_id").dropna().distinct().count() == fact_df.count()
        )
        return result_df.drop("songplay_id")
    if name == "songplays_compaction":
        assert all(
            row.files_before >= row.files_after == 1 for row in result_df.collect()
        )
        return result_df.drop("files_before", "files_after")
    return result_df


def compare_with_sql(spark: SparkSession, data_dir: str, name: str) -> None:
    result_df = check_and_drop_nondeterministic_columns(
        name, JOBS[name](spark, data_dir)
    )
    assert_matches_sql(result_df, JOBS[name], data_dir)


def run_concurrently(
    request, run_job: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `run_job` to a thread pool for the `name` of each selected test in the class.

    On small input, query planning dominates, so running jobs serially would leave cores idle.
    """
    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


class TestOrdinaryRows:
    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark):
        yield from run_concurrently(
            request, partial(compare_with_sql, spark, get_data_dir("sf0.01"))
        )

    @pytest.mark.parametrize("name", EXACT_JOBS)
    def test_job_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


class TestOddRows:
    """Simulate large-scale plans: no broadcast joins, salted keys and no partition coalescing."""

    @pytest.fixture(scope="class")
    @staticmethod
    def comparisons(request, spark, odd_dir):
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", "3")
        session.conf.set(ROWS_PER_SALT_SETTING, "8")
        yield from run_concurrently(
            request, partial(compare_with_sql, session, odd_dir)
        )

    @pytest.mark.parametrize("name", EXACT_JOBS)
    def test_job_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, empty_dir):
        yield from run_concurrently(
            request, lambda name: JOBS[name](spark, empty_dir).collect()
        )

    @pytest.mark.parametrize("name", JOBS)
    def test_job_handles_empty_input(self, results, name):
        assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)


class TestExtremeValues:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, tmp_path_factory):
        data_dir = write_extreme_staging(tmp_path_factory.mktemp("extreme"))
        yield from run_concurrently(
            request, lambda name: JOBS[name](spark, data_dir).toArrow()
        )

    @pytest.mark.parametrize("name", JOBS)
    def test_job_handles_extreme_values(self, results, name):
        results[name].result()


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []
