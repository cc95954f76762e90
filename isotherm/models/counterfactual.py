"""Estimate counterfactual emissions, using countries with no policy yet as the control group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions import regions
from isotherm.functions.numeric import is_finite, previous_year_value
from isotherm.operators.rows import union_by_name
from isotherm.plans.series import (
    yearly_window,
    get_first_policy_years,
    drop_null_country_year,
)
from isotherm.schemas import COUNTRY_YEAR_KEY, REGION_YEAR_KEY
from isotherm.tables import Source, Tables, open_tables
from isotherm.workspace import materialise

MIN_PEERS = 3


def _emission_histories(tables: Tables) -> DataFrame:
    """Return each country's yearly emissions with its continent and first policy year."""
    reports = drop_null_country_year(tables.energy)
    emissions = F.col("emissions_ton")
    country_window = Window.partitionBy("country")
    prev_emissions = previous_year_value(emissions, yearly_window("country"))
    most_common_region = F.mode("region", deterministic=True).over(country_window)
    return (
        reports.groupBy(*COUNTRY_YEAR_KEY)
        .agg(
            F.min("gas_emissions_ton").alias("emissions_ton"),
            F.min(regions.energy_continent()).alias("region"),
        )
        .filter((emissions > 0) & is_finite(emissions))
        .withColumn("region", F.coalesce(most_common_region, F.lit(regions.UNMAPPED)))
        .withColumn("growth", F.log(emissions / prev_emissions))
        .join(get_first_policy_years(tables.policies), "country", "left")
    )


def _control_trajectories(histories: DataFrame) -> DataFrame:
    """Return the control group's cumulative log emissions growth (`path`) per continent and year.

    `unknown` is the running count of years with no control observations on any continent.
    """
    has_policy = F.coalesce(F.col("year") >= F.col("first_policy_year"), F.lit(False))
    control_growth = F.when(~has_policy, F.col("growth"))
    distinct_keys = histories.agg(
        *(F.collect_set(name).alias(name) for name in REGION_YEAR_KEY)
    )
    key_grid = distinct_keys.withColumn("region", F.explode("region")).withColumn(
        "year", F.explode("year")
    )
    year_window = Window.partitionBy("year")
    cumulative_window = yearly_window("region")
    has_enough_peers = F.col("peer_count") >= MIN_PEERS
    pooled = {
        name: F.when(has_enough_peers, F.col(name)).otherwise(
            F.sum(name).over(year_window)
        )
        for name in ("peer_count", "growth_sum")
    }
    mean_growth = F.try_divide("growth_sum", "peer_count")
    return (
        union_by_name(histories, key_grid)
        .groupBy(*REGION_YEAR_KEY)
        .agg(
            F.count(control_growth).alias("peer_count"),
            F.sum(control_growth).alias("growth_sum"),
        )
        .withColumns(pooled)
        .select(
            *REGION_YEAR_KEY,
            "peer_count",
            F.sum(F.coalesce(mean_growth, F.lit(0.0)))
            .over(cumulative_window)
            .alias("path"),
            F.count_if(mean_growth.isNull()).over(cumulative_window).alias("unknown"),
        )
    )


def policy_counterfactual_emissions(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each country's emissions without policies, from its first policy year onward.

    The last pre-policy emissions are projected forward using the mean yearly growth of the
    country's peers: countries on the same continent with no policy yet, or all such countries
    worldwide if the continent has fewer than three. The estimate is null if there is no pre-policy
    baseline or there are no peers.
    """
    histories = materialise(_emission_histories(open_tables(spark, source)))
    is_pre_policy = F.col("year") < F.col("first_policy_year")
    baseline = F.struct("year", "emissions_ton", "path", "unknown")
    projected = F.col("base.emissions_ton") * F.exp(F.col("path") - F.col("base.path"))
    estimate = F.when(F.col("unknown") == F.col("base.unknown"), projected)
    return (
        histories.join(materialise(_control_trajectories(histories)), REGION_YEAR_KEY)
        .withColumn(
            "base",
            F.max(F.when(is_pre_policy, baseline)).over(Window.partitionBy("country")),
        )
        .filter(~is_pre_policy)
        .select(
            *COUNTRY_YEAR_KEY,
            "first_policy_year",
            "peer_count",
            F.col("emissions_ton").alias("actual_ton"),
            estimate.alias("counterfactual_ton"),
            (estimate - F.col("emissions_ton")).alias("avoided_ton"),
        )
    )
