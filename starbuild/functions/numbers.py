"""Exact integer arithmetic without floating-point conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, pmod


def column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def truncating_div(value: Column | str, divisor: int) -> Column:
    """Divide and truncate toward zero: -3 divided by 2 is -1."""
    return call_function("div", column(value), lit(divisor))


def floor_to(value: Column | str, step: int) -> Column:
    """Round an integer down to the nearest multiple of `step`."""
    return column(value) - pmod(column(value), lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide and round down: -3 divided by 2 is -2."""
    return truncating_div(floor_to(value, divisor), divisor)


def sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def hash_bucket(key: Column | str, n_buckets: int) -> Column:
    return pmod(F.hash(key), lit(n_buckets))
