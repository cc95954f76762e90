"""Disaster severity in relation to temperature anomalies and policy adoption."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.disasters import COUNTRY, IMPACT_METRICS, TYPE
from isotherm.plans.series import (
    get_first_policy_years,
    drop_null_country_year,
    get_yearly_temperatures,
)
from isotherm.schemas import COUNTRY_YEAR_KEY
from isotherm.tables import Source, open_tables


def disaster_severity_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise deaths, people affected and damage per disaster, by type and policy period.

    The period is "before" or "after" the country's first policy, or "no policy" if it never had
    one. `disaster_count` includes all disasters; `assessed_count` only those with a non-null
    metric. Since a few extreme events dominate the arithmetic mean, `typical_severity` is a
    geometric mean. `factor_per_degree` is its multiplicative change per degree of temperature
    anomaly (the yearly temperature minus the country's mean).
    """
    tables = open_tables(spark, source)
    disasters = tables.disasters
    group_cols = ["disaster_type", "policy_period"]
    anomalies = get_yearly_temperatures(tables).withColumn(
        "anomaly",
        F.col("temperature") - F.avg("temperature").over(Window.partitionBy("country")),
    )
    policy_period = (
        F.when(F.isnull("first_policy_year"), "no policy")
        .when(F.col("year") < F.col("first_policy_year"), "before")
        .otherwise("after")
    )
    log_severity = F.log1p("severity")
    anomaly = F.col("anomaly")
    has_variance = F.regr_sxx(log_severity, anomaly) > 1e-9 * F.regr_count(
        log_severity, anomaly
    )
    return (
        drop_null_country_year(
            disasters.with_names(disasters.assessed(), required=(COUNTRY, TYPE))
        )
        .join(anomalies, COUNTRY_YEAR_KEY, "left")
        .join(get_first_policy_years(tables.policies), "country", "left")
        .withColumn("policy_period", policy_period)
        .unpivot([*group_cols, "anomaly"], IMPACT_METRICS, "figure", "severity")
        .groupBy(*group_cols, "figure")
        .agg(
            F.count("*").alias("disaster_count"),
            F.count("severity").alias("assessed_count"),
            F.avg("severity").alias("mean_severity"),
            F.expm1(F.avg(log_severity)).alias("typical_severity"),
            F.regr_count(log_severity, anomaly).alias("measured_count"),
            F.when(has_variance, F.exp(F.regr_slope(log_severity, anomaly))).alias(
                "factor_per_degree"
            ),
        )
    )
