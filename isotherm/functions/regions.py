"""Mappings from source-specific region names to continents."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys match the region names in the source data exactly, including misspellings.
TEMPERATURE_REGIONS = {
    "Australia/South Pacific": "Oceania",
    "Middle East": "Asia",
    "South/Central America & Carribean": "South America",
}
ENERGY_REGIONS = {"Europe/Asia": "Europe"}
DISASTER_REGIONS = {
    "Caribbean": "North America",
    "Central America": "North America",
    "Northern America": "North America",
    "Eastern Asia": "Asia",
    "South-Eastern Asia": "Asia",
    "Southern Asia": "Asia",
    "Western Africa": "Africa",
    "Western Europe": "Europe",
}
POLICY_REGIONS = {
    "Africa": "Africa",
    "Asia-Pacific Developed": "Asia",
    "Eastern Asia": "Asia",
    "Middle East": "Asia",
    "South-East Asia and developing Pacific": "Asia",
    "Southern Asia": "Asia",
    "Eurasia": "Europe",
    "Europe": "Europe",
    "North America": "North America",
    "Latin America and Caribbean": "South America",
}
UNMAPPED = "Other"


def _map_region(column: str, mapping: Mapping[str, str], fallback: Column) -> Column:
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(lookup, F.col(column)), fallback).alias("region")


def region_mapping_sql(
    column: str, mapping: Mapping[str, str], fallback: str = f"'{UNMAPPED}'"
) -> str:
    """Build a SQL CASE expression for a region mapping, for use in persistent views."""
    when_clauses = " ".join(
        f"WHEN '{region}' THEN '{continent}'" for region, continent in mapping.items()
    )
    return f"CASE {column} {when_clauses} ELSE {fallback} END"


def temperature_continent(column: str = "region") -> Column:
    """Map temperature regions to continents, leaving unmapped regions unchanged."""
    return _map_region(column, TEMPERATURE_REGIONS, F.col(column))


def energy_continent(column: str = "region") -> Column:
    """Map energy regions to continents, leaving unmapped regions unchanged."""
    return _map_region(column, ENERGY_REGIONS, F.col(column))


def disaster_continent(column: str = "region_name") -> Column:
    """Map disaster regions to continents, using "Other" for unknown and null regions."""
    return _map_region(column, DISASTER_REGIONS, F.lit(UNMAPPED))


def policy_continent(column: str = "ipcc_region") -> Column:
    """Map policy regions to continents, using "Other" for unknown and null regions."""
    return _map_region(column, POLICY_REGIONS, F.lit(UNMAPPED))
