"""Discover the jobs that run on a staging area, and their settings.

A job is any public function that takes `(spark, data_dir, ...)` and returns a DataFrame. New jobs
are picked up by the CLI and the tests without explicit registration.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame

from starbuild import analytics, catalogue, models, plans, quality, streaming

Job = Callable[..., DataFrame]

_PARSERS = {int: int, float: float, date: date.fromisoformat}


def jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    jobs_by_name = {}
    for package in (plans, quality, catalogue, analytics, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and _is_job(function):
                    jobs_by_name[name] = function
    return jobs_by_name


def find_job(name: str) -> Job:
    job = jobs().get(name)
    if job is None:
        raise ValueError(f"there is no job {name}; `starbuild jobs` lists them")
    return job


def get_default_settings(job: Job) -> dict[str, object]:
    """Return the job's optional parameters and their default values."""
    optional_parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in optional_parameters}


def parse_setting(job: Job, setting: str) -> tuple[str, object]:
    """Parse a `name=value` setting, converting the value to the type of the parameter's default."""
    name, _, raw_value = setting.partition("=")
    defaults = get_default_settings(job)
    if name not in defaults:
        raise ValueError(
            f"{job.__name__} has no setting {name}; it has {list(defaults)}"
        )
    return name, _PARSERS.get(type(defaults[name]), str)(raw_value)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
