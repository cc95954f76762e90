"""The four persistent views, stored in the catalog for other sessions and SQL clients.

Catalog views must be defined in SQL, so this module duplicates the definitions in `plans.views`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.disasters import LOOKUPS
from isotherm.functions import regions
from isotherm.lake import ENERGY, MEAN_FILES, POLICIES, Lake
from isotherm.loads.copies import create_lake_copy
from isotherm.loads.energy import load_snapshot
from isotherm.loads.temperature import register_mean_files
from isotherm.operators.rows import union_by_name
from isotherm.plans.views import REPORTED_SUBGROUPS
from isotherm.schemas import FOSSIL_SOURCES, LOW_CARBON_SOURCES
from isotherm.tables import FolderTables

# View names exposed to SQL clients.
TEMPERATURES = "temperature_h_ext_harm"
DETAILS = "vw_disaster_details"
FOSSIL_REPORT = "v_energy_variation_catastrophe"
POLICY_REPORT = "vw_policy_effect_on_energy"


def _temperatures_sql(lake: Lake) -> str:
    region = regions.region_mapping_sql("region", regions.TEMPERATURE_REGIONS, "region")
    return f"""
        SELECT coalesce({region}, '') AS region, coalesce(country, '') AS country, year,
          avgtemperature
        FROM {lake.listed_name(lake.means_table)}"""


def _disaster_details_sql(lake: Lake) -> str:
    joins = [
        f"JOIN {lake.listed_name(table)} USING ({key})" for table, key, _ in LOOKUPS
    ]
    return f"""
        SELECT year, disasterregion.name AS region_name, country.name AS country_name,
          disastertype.name AS disaster_type, disastersubtype.name AS disaster_subtype,
          disastersubgroup.name AS disaster_subgroup
        FROM {lake.listed_name("disaster")} {" ".join(joins)}"""


def _consumption_sql(lake: Lake) -> str:
    return f"""
        SELECT {regions.region_mapping_sql("region", regions.ENERGY_REGIONS, "region")} AS region, year,
          sum({" + ".join(FOSSIL_SOURCES)}) AS total_fossil,
          sum({" + ".join(LOW_CARBON_SOURCES)}) AS total_renewable
        FROM {lake.listed_name(ENERGY)} GROUP BY ALL"""


def _fossil_report_sql(lake: Lake) -> str:
    counts = [
        f"count_if(disaster_subgroup = '{name}') AS {name.lower()}_disasters"
        for name in REPORTED_SUBGROUPS
    ]
    return f"""
        WITH consumption AS ({_consumption_sql(lake)}),
        disasters AS (
          SELECT {regions.region_mapping_sql("region_name", regions.DISASTER_REGIONS)} AS region, year,
            count(*) AS total_disasters, {", ".join(counts)}
          FROM {lake.full_name(DETAILS)} GROUP BY ALL
        )
        SELECT * EXCEPT (total_renewable) FROM consumption JOIN disasters USING (region, year)
        ORDER BY region, year"""


def _policy_report_sql(lake: Lake) -> str:
    return f"""
        WITH consumption AS ({_consumption_sql(lake)}),
        changes AS (
          SELECT region, year, lag(year) OVER series AS year_before,
            total_fossil - lag(total_fossil) OVER series AS fossil_delta,
            total_renewable - lag(total_renewable) OVER series AS renewable_delta
          FROM consumption WHERE region IS NOT NULL
          WINDOW series AS (PARTITION BY region ORDER BY year)
        ),
        policies AS (
          SELECT {regions.region_mapping_sql("ipcc_region", regions.POLICY_REGIONS)} AS region, year,
            count(*) AS policy_count
          FROM {lake.listed_name(POLICIES)} GROUP BY ALL
        )
        SELECT region, year, policy_count, fossil_delta, renewable_delta
        FROM changes LEFT JOIN policies USING (region, year)
        WHERE year_before = try_subtract(year, 1)
        ORDER BY region, year"""


STORED_VIEWS = {
    TEMPERATURES: _temperatures_sql,
    DETAILS: _disaster_details_sql,
    FOSSIL_REPORT: _fossil_report_sql,
    POLICY_REPORT: _policy_report_sql,
}


def store_views(lake: Lake) -> None:
    """Create or replace the four views in the lake's database. They reflect all later loads."""
    for name, build_sql in STORED_VIEWS.items():
        lake.store_view(name, build_sql(lake))


def lake_stored_views(spark: SparkSession, folder: str) -> DataFrame:
    """Create the views, append a snapshot, then return the views' rows from a new session."""
    lake = create_lake_copy(spark, folder)
    register_mean_files(lake, lake.folder(MEAN_FILES))
    store_views(lake)
    load_snapshot(lake, FolderTables(spark, folder).read("energy_docs"))

    new_session = spark.newSession()
    return union_by_name(
        *(
            new_session.table(lake.full_name(name)).select(
                F.lit(name).alias("view_name"), "*"
            )
            for name in STORED_VIEWS
        )
    )
