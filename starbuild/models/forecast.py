"""Forecast daily plays per artist as the artist's recent level times global weekly seasonality.

Most artists have too few plays to estimate their own seasonality, so weekday factors are pooled
across artists. Levels are exponentially weighted means, which reduce to sums: all artists are
fitted in one aggregation, and days without plays need no rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
)

from starbuild.functions.clock import utc_date
from starbuild.functions.text import all_non_empty
from starbuild.operators import dimensions
from starbuild.sources import staging
from starbuild.workspace import materialize

HALF_LIFE_DAYS = 21

# The half-width of the prediction interval, in standard deviations.
_INTERVAL_MULTIPLIER = 2


def _compute_weekday_factors(plays_by_age: dict[int, int], n_days: int) -> list[float]:
    """Return each weekday's play volume relative to the average, indexed by age in days modulo 7.

    Add-one smoothing is applied to each weekday's total.
    """
    weekday_ages = [range(weekday, n_days, 7) for weekday in range(7)]
    means = [
        (sum(plays_by_age.get(age, 0) for age in ages) + 1) / len(ages)
        for ages in weekday_ages
        if ages
    ]
    factors = [mean * len(means) / sum(means) for mean in means]
    return factors + [1.0] * (7 - len(factors))


def forecast_daily_plays(events: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Return (artist, forecast_date, plays, low, high) for the days after the latest `file_date`.

    All plays contribute, with weights that decay with age. File dates define the date range because
    event timestamps can be wrong: a play with a missing or out-of-range timestamp falls back to its
    `file_date`. The prediction interval assumes Poisson counts, widened by the artist's historical
    overdispersion and the uncertainty of the level estimate, so it never has zero width.
    """
    first_day, last_day = events.agg(F.min("file_date"), F.max("file_date")).first()
    last_day = last_day or date.today()
    n_days = (last_day - (first_day or last_day)).days + 1
    event_age, file_age = (
        datediff(lit(last_day), day) for day in (utc_date("ts"), "file_date")
    )
    age = (
        when(event_age.between(0, n_days - 1), event_age)
        .otherwise(file_age)
        .alias("age")
    )
    plays = dimensions.plays(events).filter(all_non_empty("artist"))
    daily_plays = materialize(plays.groupBy("artist", age).count())

    factors = _compute_weekday_factors(
        dict(daily_plays.groupBy("age").sum("count").collect()), n_days
    )
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    weighted_exposure = sum(decay**day * factors[day % 7] for day in range(n_days))
    exposure = sum(factors[day % 7] for day in range(n_days))

    count = col("count").cast("double")
    sum_of_squares = F.sum(count * count / get(lit(factors), col("age") % 7))
    pearson_chi2 = sum_of_squares * exposure / F.sum(count) - F.sum(count)
    artist_params = daily_plays.groupBy("artist").agg(
        (F.sum(count * F.pow(decay, "age")) / weighted_exposure).alias("level"),
        greatest(pearson_chi2 / max(n_days - 1, 1), lit(1.0)).alias("dispersion"),
    )

    forecast_steps = artist_params.withColumn(
        "step", explode(sequence(lit(1), lit(horizon_days)))
    )
    expected = col("level") * lit(factors)[pmod(-col("step"), lit(7))]
    level_variance = (expected + 1 / weighted_exposure) / weighted_exposure
    margin = _INTERVAL_MULTIPLIER * sqrt(col("dispersion") * expected + level_variance)
    return forecast_steps.select(
        "artist",
        date_add(lit(last_day), "step").alias("forecast_date"),
        expected.alias("plays"),
        greatest(expected - margin, lit(0.0)).alias("low"),
        (expected + margin).alias("high"),
    )


def artist_plays_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each artist's daily plays for the next four weeks.

    Returns one row per artist and day after the latest `file_date`, with the expected `plays` and a
    prediction interval from `low` to `high` with over 90% coverage.
    """
    return forecast_daily_plays(staging.events(spark, data_dir))
