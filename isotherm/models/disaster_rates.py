"""Poisson regression of disaster counts on temperature."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.disasters import COUNTRY, SUBGROUP, Disasters
from isotherm.functions.numeric import weighted_mean
from isotherm.operators.rows import union_by_name
from isotherm.plans.series import get_yearly_temperatures
from isotherm.schemas import COUNTRY_YEAR_KEY, FIRST_YEAR, LAST_YEAR
from isotherm.tables import Source, open_tables
from isotherm.workspace import materialise

_CONVERGENCE_TOLERANCE = 1e-7


def _newton_step(solver_state: DataFrame) -> DataFrame:
    """Take one Newton step on the decreasing `score`, bisecting if it leaves the root's bracket."""
    log_ratio = F.col("log_ratio")
    score = F.col("score")
    information = F.col("information")
    low = F.when(score > 0, log_ratio).otherwise(F.col("low"))
    high = F.when(score > 0, F.col("high")).otherwise(log_ratio)
    max_step = 1 + F.abs(log_ratio)
    needs_clipping = F.abs(score) >= max_step * information
    step = F.when(needs_clipping, F.signum(score) * max_step).otherwise(
        score / information
    )
    has_converged = F.abs(step) < _CONVERGENCE_TOLERANCE
    accept_step = has_converged | ((low < log_ratio + step) & (log_ratio + step < high))
    return solver_state.select(
        "disaster_subgroup",
        F.when(accept_step, log_ratio + step)
        .otherwise((low + high) / 2)
        .alias("log_ratio"),
        low.alias("low"),
        high.alias("high"),
        (has_converged | (high - low < _CONVERGENCE_TOLERANCE) | F.isnan(step)).alias(
            "is_done"
        ),
    )


def _log_likelihood_derivatives(
    observations: DataFrame, solver_state: DataFrame
) -> DataFrame:
    """Return the first and the negated second derivative of the log-likelihood per subgroup.

    Conditional on a country's total, its disasters are distributed across years in proportion to
    r^t, so the country fixed effect cancels out.
    """
    # Measure temperature relative to the year with the highest rate to avoid overflow in exp().
    t = F.when(F.col("log_ratio") > 0, F.col("from_warmest")).otherwise(
        F.col("from_coldest")
    )
    weight = F.exp(F.col("log_ratio") * t)
    disaster_count = F.col("disaster_count")
    mean = weighted_mean(t, weight)
    mean_square = weighted_mean(t * t, weight)
    return (
        observations.join(solver_state, "disaster_subgroup")
        .groupBy("disaster_subgroup", "country")
        .agg(
            (F.sum(disaster_count * t) - F.sum(disaster_count) * mean).alias("score"),
            (F.sum(disaster_count) * (mean_square - mean * mean)).alias("information"),
        )
        .groupBy("disaster_subgroup")
        .agg(F.sum("score").alias("score"), F.sum("information").alias("information"))
    )


def _yearly_observations(temperatures: DataFrame, disasters: Disasters) -> DataFrame:
    """Count disasters for each observed subgroup-country pair in every year with a temperature."""
    temperature = F.col("temperature")
    country_window = Window.partitionBy("country")
    # Round so that temperatures differing only by floating-point summation order compare equal.
    temperature_offsets = temperatures.select(
        *COUNTRY_YEAR_KEY,
        F.round(temperature - F.min(temperature).over(country_window), 11).alias(
            "from_coldest"
        ),
        F.round(temperature - F.max(temperature).over(country_window), 11).alias(
            "from_warmest"
        ),
    )
    counts_by_year = F.map_from_entries(
        F.collect_list(F.struct("year", "disaster_count"))
    )
    return (
        disasters.counts("year", required=(COUNTRY, SUBGROUP))
        .filter(
            F.isnotnull("disaster_subgroup")
            & F.col("year").between(FIRST_YEAR, LAST_YEAR)
        )
        .groupBy("disaster_subgroup", "country")
        .agg(counts_by_year.alias("by_year"))
        .join(temperature_offsets, "country")
        .withColumn(
            "disaster_count", F.coalesce(F.try_element_at("by_year", "year"), F.lit(0))
        )
        .drop("by_year")
    )


def disaster_temperature_sensitivity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each subgroup's yearly disaster rate ratio per degree of warming.

    This is the maximum-likelihood estimate of r for Poisson counts with mean a * r^t, where t is
    the country's yearly mean temperature and a is a country fixed effect. The result is null if all
    disasters occurred in their countries' warmest years, or all in the coldest, because no finite
    estimate exists.
    """
    tables = open_tables(spark, source)
    observations = materialise(
        _yearly_observations(get_yearly_temperatures(tables), tables.disasters)
    )
    has_finite_mle = (F.max("from_coldest") > 0) & (F.min("from_warmest") < 0)
    subgroups = (
        observations.filter(F.col("disaster_count") > 0)
        .groupBy("disaster_subgroup")
        .agg(
            F.sum("disaster_count").alias("disaster_count"),
            has_finite_mle.alias("has_best"),
        )
    )
    initial_state = {
        "log_ratio": 0.0,
        "low": -math.inf,
        "high": math.inf,
        "is_done": False,
    }
    solver_state = materialise(
        subgroups.filter("has_best")
        .select("disaster_subgroup")
        .withColumns({name: F.lit(value) for name, value in initial_state.items()})
    )
    while not (active := solver_state.filter(~F.col("is_done"))).isEmpty():
        derivatives = active.join(
            _log_likelihood_derivatives(observations, active), "disaster_subgroup"
        )
        solver_state = materialise(
            union_by_name(solver_state.filter("is_done"), _newton_step(derivatives))
        )
    return subgroups.join(solver_state, "disaster_subgroup", "left").select(
        "disaster_subgroup", "disaster_count", F.exp("log_ratio").alias("rate_ratio")
    )
