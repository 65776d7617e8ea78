"""Daily departure forecasts per station, with model parameters selected by backtesting."""

import math
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import product, starmap
from statistics import fmean, median
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    percentile_approx,
    sort_array,
    try_add,
    zeroifnull,
)

from spokewise.functions import utc
from spokewise.operators.rides import valid_rides
from spokewise.schemas import START
from spokewise.sources import tables
from spokewise.workspace import materialise

FIRST_TRAINING_DAY = date(2023, 12, 1)
FIRST_FORECAST_DAY = date(2024, 3, 18)
FORECAST_DAYS = 14

_DAYS_PER_WEEK = utc.DAYS_PER_WEEK
_BUSY_DAY_QUANTILE = 0.9


class ForecastParams(NamedTuple):
    """Hyperparameters that adjust the baseline forecast, a station's mean for the weekday.

    ``borrowed_rides`` is the prior weight, in rides, for shrinking the station's weekday profile
    towards the network's. The network level is the median of the last ``recent_weeks`` weekly
    totals, or the mean week over all days if that is 0. Daily counts are capped at
    ``freak_multiple`` times the station's 90th percentile to limit the effect of outliers.
    """

    borrowed_rides: int
    recent_weeks: int
    freak_multiple: float


PARAM_GRID = tuple(
    starmap(ForecastParams, product((0, 10, 100, 1_000), (0, 5), (2.0, math.inf)))
)


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's daily departures two weeks ahead, alongside the actual counts."""
    return forecast_departures(tables.read_rides(spark, data_dir))


def forecast_departures(
    rides: DataFrame,
    first_training_day: date = FIRST_TRAINING_DAY,
    first_forecast_day: date = FIRST_FORECAST_DAY,
    horizon_days: int = FORECAST_DAYS,
    param_grid: Sequence[ForecastParams] = PARAM_GRID,
    max_drift: float = 0.25,
) -> DataFrame:
    """Return daily ``forecast_rides`` and ``actual_rides`` for each station with training data.

    Each entry in ``param_grid`` is backtested by holding out the last ``horizon_days`` of the
    training period. The entry with the lowest squared error is used, with ties going to the
    earliest. The network's weekly forecast stays within the fraction ``max_drift`` of its mean
    weekly total.
    """
    first_holdout_day = first_forecast_day - timedelta(horizon_days)
    if (first_holdout_day - first_training_day).days < _DAYS_PER_WEEK:
        raise ValueError("training must span a week more than the forecast")
    daily_counts = materialise(
        valid_rides(rides)
        .groupBy(START, utc.day("start_date").alias("day"))
        .agg(count("*").alias("rides"))
        .filter(
            col("day").between(
                first_training_day, first_forecast_day + timedelta(horizon_days)
            )
        )
    )

    def forecast_from(
        first_day: date, candidates: Sequence[ForecastParams]
    ) -> DataFrame:
        training_dates = _date_range(
            first_training_day, (first_day - first_training_day).days
        )
        return _forecast_param_grid(
            daily_counts,
            training_dates,
            _date_range(first_day, horizon_days),
            candidates,
            max_drift,
        )

    squared_error = F.sum((col("forecast_rides") - col("actual_rides")) ** 2).cast(
        "float"
    )
    errors = (
        forecast_from(first_holdout_day, param_grid)
        .groupBy("setting")
        .agg(squared_error)
    )
    _, best_index = min(
        ((error, index) for index, error in errors.collect()), default=(0, 0)
    )
    return forecast_from(first_forecast_day, [param_grid[best_index]]).drop("setting")


def _forecast_param_grid(
    daily_counts: DataFrame,
    training_dates: list[date],
    forecast_dates: list[date],
    param_grid: Sequence[ForecastParams],
    max_drift: float,
) -> DataFrame:
    """Fit on ``training_dates`` and forecast ``forecast_dates`` for each parameter set.

    The ``setting`` column holds the parameter set's index in ``param_grid``.
    """
    cap_multiples = sorted({float(params.freak_multiple) for params in param_grid})
    busy_day_rides = percentile_approx("rides", _BUSY_DAY_QUANTILE).over(
        Window.partitionBy(START)
    )
    training = (
        daily_counts.filter(col("day") <= training_dates[-1])
        .withColumn("busy_day", busy_day_rides)
        .withColumn("multiple", explode(lit(cap_multiples)))
        .withColumn("capped", least("rides", col("multiple") * col("busy_day")))
    )
    daily_sums = training.groupBy("multiple", "day").sum("capped", "rides").collect()
    network_totals = {
        (multiple, day): (capped, rides) for multiple, day, capped, rides in daily_sums
    }
    factor_rows = []
    for index, params in enumerate(param_grid):
        capped, uncapped = zip(
            *(
                network_totals.get((params.freak_multiple, day), (0, 0))
                for day in training_dates
            )
        )
        weekly_mean = _mean_weekly_total(capped)
        growth = _estimate_growth_factor(
            capped, uncapped, params.recent_weeks, max_drift
        )
        for day in forecast_dates:
            same_weekday_counts = capped[
                (day - training_dates[0]).days % _DAYS_PER_WEEK :: _DAYS_PER_WEEK
            ]
            factor_rows.append(
                {
                    "setting": index,
                    "multiple": float(params.freak_multiple),
                    "borrowed": params.borrowed_rides,
                    "growth": growth,
                    "day": day,
                    "weekday": day.weekday(),
                    "network_share": fmean(same_weekday_counts) / (weekly_mean or 1),
                }
            )

    weekday_occurrences = lit(
        [
            sum(day.weekday() == n for day in training_dates)
            for n in range(_DAYS_PER_WEEK)
        ]
    )
    weekday_means = training.groupBy(
        START, "multiple", F.weekday("day").alias("weekday")
    ).agg(
        (F.sum("capped") / get(weekday_occurrences, F.weekday(F.min("day")))).alias(
            "mean"
        )
    )
    weekly_totals = weekday_means.groupBy(START, "multiple").agg(
        aggregate(sort_array(collect_list("mean")), lit(0.0), try_add).alias("week")
    )
    shrinkage = col("borrowed") / (
        col("borrowed") + col("week") * len(training_dates) / _DAYS_PER_WEEK
    )
    station_mean = zeroifnull("mean")
    prior_mean = col("week") * col("network_share")
    return (
        weekly_totals.join(
            daily_counts.sparkSession.createDataFrame(
                pa.Table.from_pylist(factor_rows)
            ),
            "multiple",
        )
        .join(weekday_means, [START, "multiple", "weekday"], "left")
        .join(daily_counts, [START, "day"], "left")
        .select(
            "setting",
            START,
            col("day").alias("forecast_day"),
            zeroifnull("rides").alias("actual_rides"),
            (
                (station_mean + shrinkage * (prior_mean - station_mean)) * col("growth")
            ).alias("forecast_rides"),
        )
    )


def _estimate_growth_factor(
    capped: Sequence[float],
    uncapped: Sequence[int],
    recent_weeks: int,
    max_drift: float,
) -> float:
    """Return the ratio of the network's expected weekly total to its mean capped weekly total."""
    level = weekly_mean = _mean_weekly_total(capped)
    if recent_weeks:
        end_indices = range(len(capped), _DAYS_PER_WEEK - 1, -_DAYS_PER_WEEK)[
            :recent_weeks
        ]
        level = median(sum(capped[end - _DAYS_PER_WEEK : end]) for end in end_indices)
    lower, upper = (
        _mean_weekly_total(uncapped) * (1 + drift) for drift in (-max_drift, max_drift)
    )
    return min(max(level, lower), upper) / (weekly_mean or 1)


def _mean_weekly_total(counts: Sequence[float]) -> float:
    return sum(
        fmean(counts[weekday::_DAYS_PER_WEEK]) for weekday in range(_DAYS_PER_WEEK)
    )


def _date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(days=n) for n in range(num_days)]
