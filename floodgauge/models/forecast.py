"""Forecast hourly traffic from its daily and weekly seasonality.

The model is fitted with medians and quantiles, because bursts would bias means upwards.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    floor,
    get,
    greatest,
    lit,
    percentile,
    percentile_approx,
    pmod,
    sqrt,
    timestamp_seconds,
)

from floodgauge.functions.numbers import floor_div, zero_if_null
from floodgauge.functions.times import HOUR_S, period_index
from floodgauge.models.scoring import EvaluationResult, report_metrics
from floodgauge.plans.inputs import load_requests
from floodgauge.sources.scratch import materialize

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7
_MAX_RECENCY_WEIGHT = 2**20


@dataclass(frozen=True)
class SeasonalModel:
    """A baseline count per hour of day, a factor per weekday, and headroom for the upper bound."""

    daily: tuple[float, ...]
    weekly: tuple[float, ...] = (1.0,) * _DAYS_PER_WEEK
    headroom: float = 0.0

    def forecast(self, hour: Column) -> Column:
        """Return the expected request count for ``hour``, given in hours since the epoch."""
        baseline = get(lit(list(self.daily)), _hour_of_day(hour))
        return baseline * get(lit(list(self.weekly)), _weekday(hour))

    def noise(self, hour: Column) -> Column:
        """Return the error scale, which grows with the forecast as it does for Poisson counts."""
        return sqrt(self.forecast(hour) + 1)

    def upper_bound(self, hour: Column) -> Column:
        """Return the upper prediction bound on the request count for ``hour``."""
        return self.forecast(hour) + self.headroom * self.noise(hour)


def fit_seasonal_model(
    hourly_counts: DataFrame,
    coverage: float = 0.9,
    half_life_h: float = 2 * _DAYS_PER_WEEK * _HOURS_PER_DAY,
) -> SeasonalModel:
    """Fit on ``hour`` and ``request_count``, so that the bound covers ``coverage`` of the hours.

    Each hour of day is pooled with the two adjacent hours, and factors for weekdays with few
    observations are shrunk towards 1. Both stabilize the fit on short histories. The overall level
    and the bound are estimated from all hours, with weights that decay with a half-life of
    ``half_life_h`` hours, so that they track growth or decline in traffic.
    """
    hour = col("hour")
    count = col("request_count")
    pooled = hourly_counts.withColumn("hour", explode(array(hour - 1, hour, hour + 1)))
    medians = dict(
        pooled.groupBy(_hour_of_day(hour)).agg(percentile_approx(count, 0.5)).collect()
    )
    fallback = sum(medians.values()) / max(len(medians), 1)
    model = SeasonalModel(
        tuple(float(medians.get(h, fallback)) for h in range(_HOURS_PER_DAY))
    )

    median_ratio = percentile_approx(_actual_to_forecast_ratio(model), 0.5)
    shrinkage_factor = F.count("*") / (F.count("*") + _HOURS_PER_DAY)
    factors = dict(
        hourly_counts.groupBy(_weekday(hour))
        .agg(1 + (median_ratio - 1) * shrinkage_factor)
        .collect()
    )
    model = replace(
        model, weekly=tuple(factors.get(day, 1.0) for day in range(_DAYS_PER_WEEK))
    )

    age_h = hourly_counts.agg(F.max(hour)).scalar() - hour
    weight = greatest(floor(_MAX_RECENCY_WEIGHT * 0.5 ** (age_h / half_life_h)), lit(1))
    weighted_counts = hourly_counts.withColumn("weight", weight)
    level = (
        _weighted_quantile(weighted_counts, _actual_to_forecast_ratio(model), 0.5)
        or 1.0
    )
    model = replace(model, daily=tuple(level * baseline for baseline in model.daily))

    scaled_residual = (count - model.forecast(hour)) / model.noise(hour)
    headroom = _weighted_quantile(weighted_counts, scaled_residual, coverage)
    return replace(model, headroom=max(headroom or 0.0, 0.0))


def backtest_forecast(
    requests: DataFrame, max_hours: int = _HOURS_PER_DAY * _DAYS_PER_WEEK
) -> EvaluationResult:
    """Hold out the last 25% of the history, up to ``max_hours``, and forecast it from the rest."""
    hour = col("hour")
    count = col("request_count")
    observed_counts = materialize(
        requests.groupBy(period_index("event_time", HOUR_S).alias("hour")).count()
    )
    start_hour, end_hour = observed_counts.agg(
        zero_if_null(F.min(hour)), zero_if_null(F.max(hour) + 1)
    ).first()
    split_hour = end_hour - min((end_hour - start_hour) // 4, max_hours)

    def fill_missing_hours(start: int, stop: int) -> DataFrame:
        hours = (
            requests.sparkSession.range(start, stop)
            .toDF("hour")
            .join(observed_counts, "hour", "left")
        )
        return hours.select(hour, zero_if_null("count").alias("request_count"))

    model = fit_seasonal_model(fill_missing_hours(start_hour, split_hour))
    forecasts = fill_missing_hours(split_hour, end_hour).select(
        timestamp_seconds(hour * HOUR_S).alias("hour_start"),
        count,
        model.forecast(hour).alias("forecast"),
        model.upper_bound(hour).alias("upper_bound"),
    )
    metrics = forecasts.agg(
        avg(F.abs(count - col("forecast"))).alias("mean_absolute_error"),
        avg((count <= col("upper_bound")).cast("int")).alias("coverage"),
    )
    return report_metrics(forecasts, metrics.first().asDict())


def _actual_to_forecast_ratio(model: SeasonalModel) -> Column:
    """Return the ratio of the actual count to the forecast, with add-one smoothing."""
    return (col("request_count") + 1) / (model.forecast(col("hour")) + 1)


def _weighted_quantile(df: DataFrame, value: Column, quantile: float) -> float | None:
    """Compute a weighted quantile. Three decimals are precise enough and keep cardinality low."""
    return df.agg(percentile(F.round(value, 3), quantile, col("weight"))).first()[0]


def _hour_of_day(hour: Column) -> Column:
    return pmod(hour, lit(_HOURS_PER_DAY)).cast("int")


def _weekday(hour: Column) -> Column:
    return pmod(floor_div(hour, _HOURS_PER_DAY), lit(_DAYS_PER_WEEK)).cast("int")


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts for the most recent hours, with an upper bound for capacity planning."""
    return backtest_forecast(load_requests(spark, data_dir)).rows
