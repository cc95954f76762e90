"""Two-way fixed-effects regression estimating the effect of each policy type on emissions.

Country fixed effects are removed by demeaning. Year fixed effects are then fitted by conjugate
gradients, for the outcome and all treatment series at once. Each iteration takes two joins with
the panel, so there is no limit on the number of years, countries or policy types.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.numeric import count_or_zero
from isotherm.operators.rows import union_by_name
from isotherm.plans.series import get_first_policy_years, yearly_emissions
from isotherm.schemas import COUNTRY_YEAR_KEY
from isotherm.tables import Source, open_tables
from isotherm.workspace import materialise

# Sentinel policy type that lets the outcome be processed alongside the treatment series.
_OUTCOME_SERIES = ""
# A treatment is collinear with the fixed effects if they leave less than this share of variance.
_MIN_RESIDUAL_VARIANCE = 1e-10
_CONVERGENCE_TOLERANCE = 1e-16


def _demean(value: Column, *keys: str) -> Column:
    return value - F.avg(value).over(Window.partitionBy(*keys))


def _series_sum(value: Column) -> Column:
    return F.sum(value).over(Window.partitionBy("policy_type"))


def _build_panel(energy: DataFrame) -> DataFrame:
    """Build the country-year panel of demeaned log emissions `y`.

    `years` is the observation count per country, and `countries` is the count per year.
    """
    observations = materialise(
        yearly_emissions(energy)
        .filter(F.col("emissions_ton") > 0)
        .select(
            *COUNTRY_YEAR_KEY,
            _demean(F.log("emissions_ton"), "country").alias("y"),
            F.count("*").over(Window.partitionBy("country")).alias("years"),
        )
    )
    countries_per_year = observations.groupBy("year").agg(
        F.count("*").alias("countries")
    )
    return materialise(observations.join(countries_per_year, "year"))


def _yearly_sums(panel: DataFrame, policies: DataFrame) -> DataFrame:
    """Sum `x`, the country-demeaned treatment indicator, and its products per series and year."""
    is_treated = F.col("year") >= F.col("first_policy_year")
    x = F.col("x")
    treatments = (
        get_first_policy_years(
            policies.filter(F.col("policy_type") != ""), "policy_type"
        )
        .join(panel, "country", "left")
        .withColumn("x", _demean(is_treated.cast("double"), "policy_type", "country"))
    )
    return (
        union_by_name(
            treatments,
            panel.withColumns({"policy_type": F.lit(_OUTCOME_SERIES), "x": F.col("y")}),
        )
        .groupBy("policy_type", "year", "countries")
        .agg(
            F.count_if(is_treated).alias("treated"),
            F.sum(x).alias("x"),
            F.sum(x * x).alias("xx"),
            F.sum(x * F.col("y")).alias("xy"),
        )
    )


def _weighted_squared_residuals() -> Column:
    return _series_sum(F.col("residual") ** 2 / F.col("countries"))


def _is_unconverged() -> Column:
    return ~F.isnan(_weighted_squared_residuals()) & (
        _weighted_squared_residuals()
        > _CONVERGENCE_TOLERANCE * (1 + _series_sum(F.col("xx")))
    )


def _gradient_step(state: DataFrame, panel: DataFrame) -> DataFrame:
    """Run one conjugate gradient step, updating the year effects (`level`) and search direction."""
    direction = F.col("direction")
    country_count = F.col("countries")
    country_means = (
        state.drop("countries")
        .join(panel, "year")
        .groupBy("policy_type", "country")
        .agg(F.sum(direction / F.col("years")).alias("mean"))
    )
    sum_cols = ["x", "xx", "level", "residual", "direction", "mean"]
    matvec = country_count * direction - F.col("mean")
    curvature = _series_sum(direction * matvec)
    step_size = F.when(
        curvature > 0, _weighted_squared_residuals() / curvature
    ).otherwise(0.0)
    solution_updates = {
        "level": F.col("level") + F.col("stride") * direction,
        "residual": F.col("residual") - F.col("stride") * matvec,
    }
    search_updates = {
        "direction": F.col("residual") / country_count
        + _weighted_squared_residuals() / F.col("misfit") * direction,
        "is_unsettled": _is_unconverged() & (F.col("stride") > 0),
    }
    return (
        union_by_name(state, country_means.join(panel, "country"))
        .groupBy("policy_type", "year", "countries")
        .agg(*(F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in sum_cols))
        .withColumns({"misfit": _weighted_squared_residuals(), "stride": step_size})
        .withColumns(solution_updates)
        .withColumns(search_updates)
        .select(*state.columns)
    )


def _fit_year_effects(yearly_sums: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the fitted year effect (`level`) and `residual` of the sum `x` per series and year."""
    x = F.col("x")
    is_unconverged = F.col("is_unsettled")
    state = materialise(
        yearly_sums.filter(F.isnotnull("year"))
        .drop("treated", "xy")
        .withColumns(
            {"level": F.lit(0.0), "residual": x, "direction": x / F.col("countries")}
        )
        .withColumn("is_unsettled", _is_unconverged())
    )
    while not state.filter(is_unconverged).isEmpty():
        updated = _gradient_step(state.filter(is_unconverged), panel)
        state = materialise(union_by_name(state.filter(~is_unconverged), updated))
    return state


def policy_fixed_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the change in log emissions after a country adopts each policy type.

    Each type is fitted by least squares with country and year fixed effects. The effect is null
    if the treatment is collinear with the fixed effects.
    """
    tables = open_tables(spark, source)
    panel = _build_panel(tables.energy)
    yearly_sums = materialise(_yearly_sums(panel, tables.policies))
    year_effects = _fit_year_effects(yearly_sums, panel)
    is_outcome = F.col("policy_type") == _OUTCOME_SERIES
    outcome = year_effects.filter(is_outcome).select(
        "year", F.struct("x", "level").alias("outcome")
    )
    year_effect = F.col("level")
    residual = F.col("residual")
    explained = year_effects.join(outcome, "year").select(
        "policy_type",
        (-year_effect * (F.col("x") + residual)).alias("xx"),
        (-year_effect * F.col("outcome.x") - residual * F.col("outcome.level")).alias(
            "xy"
        ),
    )
    is_identified = F.sum("xx") > _MIN_RESIDUAL_VARIANCE * F.sum(F.abs("xx"))
    return (
        union_by_name(yearly_sums, explained)
        .filter(~is_outcome)
        .groupBy("policy_type")
        .agg(
            F.lit(panel.count()).cast("bigint").alias("observation_count"),
            count_or_zero("treated").alias("treated_count"),
            F.when(is_identified, F.sum("xy") / F.sum("xx")).alias("effect"),
        )
    )
