"""Forecast yearly disaster counts per country."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.disasters import COUNTRY
from isotherm.functions.numeric import count_or_zero
from isotherm.plans.series import drop_null_country_year
from isotherm.schemas import FIRST_YEAR, LAST_YEAR
from isotherm.tables import Source, open_tables
from isotherm.workspace import materialise

TEST_YEARS = 5
TREND_YEARS = 20
MAX_YEARLY_GROWTH = 0.1
# Weight of each year relative to the following year when estimating a country's level.
DECAY_FACTOR = 0.9


def _estimate_growth_factor(totals: list[int]) -> float:
    """Estimate the yearly growth factor from the Theil-Sen slope of the recent log totals."""
    log_totals = np.log(np.array(totals[-TREND_YEARS:]) + 0.5)
    if len(log_totals) < 3:
        return 1.0
    earlier, later = np.triu_indices(len(log_totals), 1)
    slope = np.median((log_totals[later] - log_totals[earlier]) / (later - earlier))
    return math.exp(np.clip(slope, -MAX_YEARLY_GROWTH, MAX_YEARLY_GROWTH))


def _cap_outlier(count: Column) -> Column:
    """Cap a yearly count at twice the country's second-highest count, plus five."""
    by_count = Window.partitionBy("country").orderBy(count.desc())
    all_years = by_count.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    second_highest = F.coalesce(F.nth_value(count, 2).over(all_years), F.lit(0))
    return F.when(count.isNotNull(), F.least(count, 2 * second_highest + 5))


def disaster_count_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return actual and predicted disaster counts per country, holding out the last five years.

    Most countries have too few disasters to fit their own trend, so all share the global growth
    rate. Each country's level is estimated from exponentially weighted counts with outliers capped.
    """
    year = F.col("year")
    disaster_count = F.col("disaster_count")
    counts = drop_null_country_year(
        open_tables(spark, source).disasters.counts("year", required=[COUNTRY])
    )
    counts = materialise(counts.filter(year.between(FIRST_YEAR, LAST_YEAR)))
    totals = dict(counts.groupBy(year).agg(F.sum(disaster_count)).collect()) or {
        LAST_YEAR: 0
    }
    cutoff = max(totals) - TEST_YEARS + 1
    train_years = range(min(totals), cutoff)
    growth = _estimate_growth_factor(
        [totals.get(train_year, 0) for train_year in train_years]
    )

    exposure = sum(
        (DECAY_FACTOR / growth) ** (cutoff - train_year) for train_year in train_years
    )
    train_count = F.when(year < cutoff, disaster_count)
    weighted_sum = F.sum(F.col("learnt") * F.pow(DECAY_FACTOR, cutoff - year))
    forecasts = [
        F.struct(
            F.lit(cutoff + horizon).alias("year"),
            count_or_zero(F.when(year == cutoff + horizon, disaster_count)).alias(
                "actual_count"
            ),
            F.try_divide(weighted_sum * growth**horizon, F.lit(exposure)).alias(
                "predicted_count"
            ),
        )
        for horizon in range(TEST_YEARS)
    ]
    return (
        counts.withColumn(
            "learnt", _cap_outlier(train_count) if len(train_years) > 1 else train_count
        )
        .groupBy("country")
        .agg(F.when(weighted_sum.isNotNull(), F.array(*forecasts)).alias("forecasts"))
        .select("country", F.inline("forecasts"))
    )
