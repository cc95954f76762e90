"""Spark DDL schemas for the raw inputs and data lake tables."""

TEMPERATURE_LINES = "line_id bigint, source_file string, line string"
YEARLY_MEANS = "region string, country string, year int, avgtemperature double"
YEARLY_MEAN_FILES = YEARLY_MEANS.replace("year int", "year string")

ENERGY_DOCS = "doc_id string, rev string, update_seq bigint, doc string"
ENERGY_CHANGES = "seq bigint, doc_id string, rev string, deleted boolean, doc string"
ENERGY = (
    "country string, region string, hydro_twh double, solar_twh double, wind_twh double, "
    "coal_ton double, gas_m3 double, oil_m3 double, nuclear_twh double, "
    "gas_emissions_ton double, population int, year int"
)
ENERGY_WITH_ORIGIN = f"doc_id string, seq bigint, {ENERGY}"
ENERGY_VERSIONS = f"doc_id string, rev string, seq bigint, {ENERGY}"

POLICY_RECORDS = "record_id bigint, record_text string"
POLICY_REJECTS = "record_id bigint, reason string, record_text string"
POLICY_STORE = (
    "ipcc_region string, year int, policy_index bigint, bm25_score_first float, "
    "policy_raw string, policy_type string, sector string, pays string"
)
POLICY_EXPORT = POLICY_STORE.replace(
    "bm25_score_first float", "bm25_score_first double"
)

DISASTER = (
    "disasterid bigint, year int, countryid bigint, regionid bigint, disastersubgroupid bigint, "
    "disastertypeid bigint, disastersubtypeid bigint, eventname string"
)

SCHEMAS_BY_TABLE = {
    "temperature_lines": TEMPERATURE_LINES,
    "energy_docs": ENERGY_DOCS,
    "energy_changes": ENERGY_CHANGES,
    "energy_consumptions": ENERGY,
    "policy_csv": POLICY_RECORDS,
    "climate_policies": POLICY_STORE,
    "disaster": DISASTER,
    "disaster_impact": "disasterid bigint, deaths bigint, affected bigint, damage_usd double",
    "country": "countryid bigint, name string",
    "disasterregion": "regionid bigint, name string",
    "disastersubgroup": "disastersubgroupid bigint, name string",
    "disastertype": "disastertypeid bigint, name string",
    "disastersubtype": "disastersubtypeid bigint, name string",
}


def column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema into an ordered name-to-type mapping. Types must not contain spaces."""
    return dict(field.split() for field in schema.split(", "))


def column_names(schema: str) -> list[str]:
    return list(column_types(schema))


CITY_KEY = ["country", "state", "city"]
COUNTRY_YEAR_KEY = ["country", "year"]
REGION_YEAR_KEY = ["region", "year"]
POLICY_KEY = ["ipcc_region", "year", "policy_index"]
POLICY_COLUMNS = column_names(POLICY_STORE)
ENERGY_COLUMNS = column_names(ENERGY)
RENEWABLE_SOURCES = ["hydro_twh", "solar_twh", "wind_twh"]
FOSSIL_SOURCES = ["coal_ton", "gas_m3", "oil_m3"]
ENERGY_FAMILIES = {"renewable": RENEWABLE_SOURCES, "fossil": FOSSIL_SOURCES}
LOW_CARBON_SOURCES = [*RENEWABLE_SOURCES, "nuclear_twh"]
ENERGY_SOURCES = [*RENEWABLE_SOURCES, *FOSSIL_SOURCES, "nuclear_twh"]

# Valid year range when generating a dense daily or yearly time series.
FIRST_YEAR, LAST_YEAR = 1900, 2100
