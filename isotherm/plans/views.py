"""Standard data lake views. Each view function registers a temp view with its own name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.disasters import COUNTRY, LOOKUPS, REGION, SUBGROUP, SUBTYPE, TYPE
from isotherm.functions import regions
from isotherm.functions.numeric import count_or_zero, total, offset_year
from isotherm.plans.series import yearly_window
from isotherm.schemas import FOSSIL_SOURCES, LOW_CARBON_SOURCES, REGION_YEAR_KEY
from isotherm.tables import Source, open_tables

# Disaster subgroups that are pivoted into columns in the fossil report.
REPORTED_SUBGROUPS = [
    "Biological",
    "Climatological",
    "Geophysical",
    "Hydrological",
    "Meteorological",
]

_DIMENSIONS_WITHOUT_SUBGROUP = (COUNTRY, REGION, TYPE, SUBTYPE)


def _register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def _select_detail_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "year",
        "region_name",
        F.col("country").alias("country_name"),
        "disaster_type",
        "disaster_subtype",
        "disaster_subgroup",
    )


def _consumption_by_continent(energy: DataFrame) -> DataFrame:
    return energy.groupBy(regions.energy_continent(), "year").agg(
        F.sum(total(FOSSIL_SOURCES)).alias("total_fossil"),
        F.sum(total(LOW_CARBON_SOURCES)).alias("total_renewable"),
    )


def _subgroup_aggregates(count: Column) -> list[Column]:
    """Build aggregate expressions that sum `count` overall and for each reported subgroup."""
    subgroup_counts = {
        name: F.when(F.col("disaster_subgroup") == name, count)
        for name in REPORTED_SUBGROUPS
    }
    return [
        count_or_zero(expr).alias(f"{name.lower()}_disasters")
        for name, expr in {"total": count, **subgroup_counts}.items()
    ]


def _build_fossil_report(
    energy: DataFrame, disaster_counts: DataFrame, agg_exprs: list[Column]
) -> DataFrame:
    disasters = disaster_counts.groupBy(regions.disaster_continent(), "year").agg(
        *agg_exprs
    )
    fossil_consumption = _consumption_by_continent(energy).drop("total_renewable")
    return fossil_consumption.join(disasters, REGION_YEAR_KEY).orderBy(*REGION_YEAR_KEY)


def temperature_harmonised(spark: SparkSession, source: Source) -> DataFrame:
    """Return yearly mean temperatures with region names normalised to match the other sources."""
    means = open_tables(spark, source).yearly_means
    harmonised = means.withColumn("region", regions.temperature_continent())
    return _register_view(harmonised, "temperature_harmonised")


def disaster_details(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve all five dimension IDs to names, dropping disasters with any unmatched ID."""
    disasters = open_tables(spark, source).disasters
    enriched = disasters.with_names(disasters.events, required=LOOKUPS)
    return _register_view(_select_detail_columns(enriched), "disaster_details")


def disaster_details_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Return disaster details cross joined with every subgroup, as in the legacy reports.

    The legacy join had no condition on subgroup ID. This view exists to reconcile those reports.
    """
    disasters = open_tables(spark, source).disasters
    classified = disasters.events.filter(F.isnotnull(SUBGROUP.id_column))
    enriched = disasters.with_names(classified, required=_DIMENSIONS_WITHOUT_SUBGROUP)
    cross_joined = enriched.crossJoin(disasters.names(SUBGROUP))
    return _register_view(
        _select_detail_columns(cross_joined), "disaster_details_fanout"
    )


def fossil_vs_disasters(spark: SparkSession, source: Source) -> DataFrame:
    """Join each continent's yearly fossil consumption with its disaster counts by subgroup.

    The total adds tons of coal to cubic metres of gas and oil, so it is an index, not a quantity.
    """
    tables = open_tables(spark, source)
    disaster_counts = tables.disasters.tally("year", required=LOOKUPS)
    agg_exprs = _subgroup_aggregates(F.col("disaster_count"))
    return _register_view(
        _build_fossil_report(tables.energy, disaster_counts, agg_exprs),
        "fossil_vs_disasters",
    )


def fossil_vs_disasters_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Reproduce the legacy fossil report, which counts each disaster under every subgroup.

    To avoid a cross join, the counts are multiplied by the number of subgroups with each name.
    """
    tables = open_tables(spark, source)
    disasters = tables.disasters
    disaster_counts = disasters.tally(
        "year", SUBGROUP.id_column, required=_DIMENSIONS_WITHOUT_SUBGROUP
    )
    classified = disaster_counts.filter(F.isnotnull(SUBGROUP.id_column))
    fanout_factors = (
        disasters.names(SUBGROUP).agg(*_subgroup_aggregates(F.lit(1))).first().asDict()
    )
    agg_exprs = [
        (F.sum("disaster_count") * factor).alias(name)
        for name, factor in fanout_factors.items()
    ]
    return _register_view(
        _build_fossil_report(tables.energy, classified, agg_exprs),
        "fossil_vs_disasters_fanout",
    )


def policy_effect_on_energy(spark: SparkSession, source: Source) -> DataFrame:
    """Join each continent's year-over-year change in consumption with its policy count.

    "Renewable" includes nuclear power. A year that follows a gap has no row, and a year without
    policies has a null count.
    """
    tables = open_tables(spark, source)
    window = yearly_window("region")
    deltas = {
        f"{energy_type}_delta": F.col(f"total_{energy_type}")
        - F.lag(f"total_{energy_type}").over(window)
        for energy_type in ("fossil", "renewable")
    }
    yearly_changes = (
        _consumption_by_continent(tables.energy)
        .filter(F.isnotnull("region"))
        .withColumns({"year_before": F.lag("year").over(window), **deltas})
        .filter(F.col("year_before") == offset_year(-1))
    )
    policy_counts = tables.policies.groupBy(regions.policy_continent(), "year").agg(
        F.count("*").alias("policy_count")
    )
    report = yearly_changes.join(policy_counts, REGION_YEAR_KEY, "left").select(
        *REGION_YEAR_KEY, "policy_count", *deltas
    )
    return _register_view(report.orderBy(*REGION_YEAR_KEY), "policy_effect_on_energy")


def register_views(spark: SparkSession, source: Source) -> None:
    """Register the four standard views as temp views in this session."""
    temperature_harmonised(spark, source)
    disaster_details(spark, source)
    fossil_vs_disasters(spark, source)
    policy_effect_on_energy(spark, source)
