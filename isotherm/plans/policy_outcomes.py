"""Changes in a country's emissions in the years after a policy."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.numeric import weighted_mean, offset_year
from isotherm.plans.series import yearly_window, count_policies, yearly_emissions
from isotherm.schemas import COUNTRY_YEAR_KEY, POLICY_KEY
from isotherm.tables import Source, open_tables

HORIZON_YEARS = 5


def policy_delay_to_lower_emissions(
    spark: SparkSession, source: Source, horizon: int = HORIZON_YEARS
) -> DataFrame:
    """Compute the mean delay to emissions reports below the policy-year baseline, by policy type.

    All reports within the horizon count, including duplicates. Policies with the same country and
    year match the same reports, so reports are aggregated once and weighted by the policy count.
    """
    tables = open_tables(spark, source)
    policy_counts = count_policies(tables.policies, "policy_type")
    baselines = (
        yearly_emissions(tables.energy)
        .join(policy_counts, COUNTRY_YEAR_KEY, "left_semi")
        .withColumn("delay", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("report_year", offset_year(F.col("delay")))
    )
    report_counts = tables.energy.groupBy(
        "country", F.col("year").alias("report_year"), "gas_emissions_ton"
    ).agg(F.count("*").cast("double").alias("copies"))
    below_baseline = (
        report_counts.join(baselines, ["country", "report_year"])
        .filter(F.col("gas_emissions_ton") < F.col("emissions_ton"))
        .groupBy(*COUNTRY_YEAR_KEY, "delay")
        .agg(F.sum("copies").alias("reports"))
    )
    pair_count = F.col("reports") * F.col("policy_count")
    return (
        policy_counts.join(below_baseline, COUNTRY_YEAR_KEY)
        .groupBy("policy_type")
        .agg(weighted_mean(F.col("delay"), pair_count).alias("avg_delay_years"))
        .orderBy("avg_delay_years")
    )


def policy_first_emission_drop(
    spark: SparkSession, source: Source, horizon: int = HORIZON_YEARS
) -> DataFrame:
    """Compute the years from each policy until emissions first fall below the policy-year level."""
    tables = open_tables(spark, source)
    baseline = F.col("emissions_ton")
    lookahead_window = yearly_window("country").rangeBetween(1, horizon)
    below_baseline = F.filter("ahead", lambda x: x.emissions_ton < baseline)
    first_drops = (
        yearly_emissions(tables.energy)
        .withColumn(
            "ahead",
            F.collect_list(F.struct("year", "emissions_ton")).over(lookahead_window),
        )
        .withColumn("first_lower", F.array_min(below_baseline))
        .select(
            F.col("country").alias("pays"),
            "year",
            baseline.alias("baseline_ton"),
            (F.col("first_lower.year") - F.col("year")).alias("delay_years"),
            (baseline - F.col("first_lower.emissions_ton")).alias("drop_ton"),
        )
    )
    return tables.policies.join(first_drops, ["pays", "year"], "left").select(
        *POLICY_KEY, "policy_type", "pays", "baseline_ton", "delay_years", "drop_ton"
    )


def policy_effectiveness_by_region(
    spark: SparkSession, source: Source, horizon: int = HORIZON_YEARS
) -> DataFrame:
    """Rank policy types in each region by mean relative emissions change after `horizon` years."""
    tables = open_tables(spark, source)
    baseline = F.col("emissions_ton")
    outcome = F.col("later_ton")
    policy_count = F.col("policy_count")
    horizon_window = yearly_window("country").rangeBetween(horizon, horizon)
    valid_emissions = (
        yearly_emissions(tables.energy)
        .withColumn("later_ton", F.min(baseline).over(horizon_window))
        .filter((baseline > 0) & outcome.isNotNull())
    )
    # Round so that floating-point differences caused by summation order do not break ties.
    rank_window = Window.partitionBy("ipcc_region").orderBy(F.round("mean_change", 9))
    return (
        count_policies(tables.policies, "ipcc_region", "policy_type")
        .join(valid_emissions, COUNTRY_YEAR_KEY)
        .groupBy("ipcc_region", "policy_type")
        .agg(
            F.sum(policy_count).alias("policy_count"),
            weighted_mean(outcome / baseline - 1, policy_count).alias("mean_change"),
            weighted_mean((outcome < baseline).cast("int"), policy_count).alias(
                "share_lower"
            ),
        )
        .withColumn("type_rank", F.rank().over(rank_window))
    )
