"""The stand-alone analyses, run over a lake and published as its tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.filesystem import AnyPath
from isotherm.lake import MEAN_FILES, Lake
from isotherm.loads.copies import create_lake_copy
from isotherm.loads.temperature import register_mean_files
from isotherm.operators.rows import conform_to_schema, union_by_name
from isotherm.plans import energy_disasters, policy_outcomes, policy_timing, warming
from isotherm.session import run_concurrently

# Each analysis, and the column that its control total adds up.
ANALYSES = {
    warming.policies_by_temperature: "policy_count",
    warming.temperature_rise_vs_disasters: "disaster_count",
    policy_timing.disasters_before_after_policy: "disaster_count",
    policy_timing.policies_with_disaster_counts: "disaster_count",
    energy_disasters.energy_around_disasters: "next_max_fossil",
    warming.disaster_temperature_range: "min_temp",
    policy_outcomes.policy_delay_to_lower_emissions: "avg_delay_years",
    policy_timing.policy_disaster_lag: "avg_delay_years",
}


def control_totals(lake: Lake) -> DataFrame:
    """Per published analysis and year, its rows and the sum of its measure."""

    def totals(name: str, measure: str) -> DataFrame:
        rows = conform_to_schema(lake.read(name), f"year int, {measure} double")
        return rows.groupBy(F.lit(name).alias("report"), "year").agg(
            F.count("*").alias("row_count"), F.sum(measure).alias("measure_total")
        )

    return union_by_name(
        *(totals(analysis.__name__, measure) for analysis, measure in ANALYSES.items())
    )


def run_analyses(lake: Lake, means_folder: AnyPath) -> DataFrame:
    """Write each analysis as the table of its name, and return the control totals of those tables.

    Temperatures come from the folder of yearly means, and all else from the lake's tables.
    """

    def publish(analysis: Callable[[SparkSession, Lake], DataFrame]) -> None:
        lake.replace(analysis.__name__, analysis(lake.spark, lake))

    register_mean_files(lake, means_folder)
    run_concurrently(lake.spark, *(partial(publish, analysis) for analysis in ANALYSES))
    return control_totals(lake)


def lake_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """The control totals of `run_analyses` on a lake of copies of the raw tables."""
    lake = create_lake_copy(spark, folder)
    return run_analyses(lake, lake.folder(MEAN_FILES))
