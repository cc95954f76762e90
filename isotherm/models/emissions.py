"""Regression model that predicts emissions from fossil fuel consumption."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.numeric import finite_or_zero, is_finite, total
from isotherm.schemas import COUNTRY_YEAR_KEY, FOSSIL_SOURCES
from isotherm.tables import Source, open_tables

EMISSIONS = "gas_emissions_ton"
TEST_EVERY_YEARS = 5
# For each reweighting iteration, the relative error at which a report's weight is halved.
TOLERANCES = (0.2, 0.05, 0.03)


def _predict_emissions(factors: np.ndarray) -> Column:
    return sum(
        F.col(fuel) * float(factor) for fuel, factor in zip(FOSSIL_SOURCES, factors)
    )


def _fit_weighted_least_squares(reports: DataFrame, scale: Column) -> np.ndarray:
    """Return the factors that minimise the sum of squared residuals, each divided by `scale`."""
    columns = [*FOSSIL_SOURCES, EMISSIONS]
    scaled = reports.withColumn("scale", scale).filter(is_finite(F.col("scale")))
    scaled = scaled.select(
        *(F.try_divide(name, "scale").alias(name) for name in columns)
    )
    products = [
        F.expr(f"coalesce(sum({a} * {b}), 0)") for a in FOSSIL_SOURCES for b in columns
    ]
    moments = np.reshape(
        scaled.agg(*products).first(), (len(FOSSIL_SOURCES), len(columns))
    )
    return np.linalg.lstsq(moments[:, :-1], moments[:, -1])[0]


def fit_emission_factors(reports: DataFrame) -> np.ndarray:
    """Estimate the tons emitted per unit of each fuel by iteratively reweighted least squares.

    Residuals are relative to each report's magnitude so that the largest countries do not dominate
    the fit. Each refit downweights outliers, such as data entry errors.
    """
    reported = F.col(EMISSIONS)
    reports = reports.filter(reported > 0)
    factors = _fit_weighted_least_squares(
        reports, reported + sum(map(F.abs, FOSSIL_SOURCES))
    )
    for tolerance in TOLERANCES:
        predicted = _predict_emissions(factors)
        magnitude = reported + F.abs(predicted)
        factors = _fit_weighted_least_squares(
            reports, F.hypot(magnitude, (reported - predicted) / tolerance)
        )
    return factors


def emissions_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict emissions for every report that has values for all three fossil fuels.

    Every fifth year is held out as the "test" set. "missing" rows have a prediction but no
    reported emissions.
    """
    role = (
        F.when(F.isnull(EMISSIONS), "missing")
        .when(F.col("year") % TEST_EVERY_YEARS == 0, "test")
        .otherwise("train")
    )
    reports = (
        open_tables(spark, source)
        .energy.filter(total(FOSSIL_SOURCES).isNotNull())
        .select(*COUNTRY_YEAR_KEY, *FOSSIL_SOURCES, EMISSIONS, role.alias("role"))
    )
    train_df = reports.filter(F.col("role") == "train")
    if train_df.isEmpty():
        return reports.withColumn("predicted_ton", F.lit(None).cast("double"))
    predicted = finite_or_zero(_predict_emissions(fit_emission_factors(train_df)))
    return reports.withColumn("predicted_ton", F.greatest(predicted, F.lit(0.0)))
