"""Access to the disaster fact table and its five lookup tables."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.numeric import is_finite


class Lookup(NamedTuple):
    table: str
    id_column: str
    name_column: str


COUNTRY = Lookup("country", "countryid", "country")
REGION = Lookup("disasterregion", "regionid", "region_name")
SUBGROUP = Lookup("disastersubgroup", "disastersubgroupid", "disaster_subgroup")
TYPE = Lookup("disastertype", "disastertypeid", "disaster_type")
SUBTYPE = Lookup("disastersubtype", "disastersubtypeid", "disaster_subtype")
LOOKUPS = (COUNTRY, REGION, SUBGROUP, TYPE, SUBTYPE)
DISASTER_TABLES = ("disaster", *(lookup.table for lookup in LOOKUPS))
OPTIONAL_TABLES = ("continent", "disaster_impact")
IMPACT_METRICS = ["deaths", "affected", "damage_usd"]


class Disasters:
    """Joins and counts over the disaster tables, which `read_table` loads by name.

    Lookup ids are unique, but names may be duplicated or null. A `required` lookup (inner join)
    drops disasters with a null or unmatched id; an `optional` one (left join) gives a null name.
    """

    def __init__(
        self, read_table: Callable[[str], DataFrame], events: DataFrame | None = None
    ):
        self._read = read_table
        self.events = read_table("disaster") if events is None else events

    def only(self, keys_df: DataFrame, join_keys: Sequence[str]) -> "Disasters":
        """Filter to the disasters that match `keys_df` on `join_keys`."""
        return Disasters(
            self._read, self.events.join(keys_df, list(join_keys), "left_semi")
        )

    def assessed(self) -> DataFrame:
        """Left join disasters to their `IMPACT_METRICS`, nulling negative and non-finite values."""
        cleaned_metrics = {
            name: F.when(
                (F.col(name) >= 0) & is_finite(F.col(name).cast("double")), F.col(name)
            )
            for name in IMPACT_METRICS
        }
        impacts = self._read("disaster_impact").withColumns(cleaned_metrics)
        return self.events.join(impacts, "disasterid", "left")

    def lookup(self, lookup: Lookup) -> DataFrame:
        """Read a lookup table's id and name, aliasing the name to its output column."""
        name = F.col("name").alias(lookup.name_column)
        return self._read(lookup.table).select(lookup.id_column, name)

    def names(self, lookup: Lookup) -> DataFrame:
        """Return the name column of a lookup table."""
        return self.lookup(lookup).drop(lookup.id_column)

    def with_names(
        self,
        df: DataFrame,
        required: Sequence[Lookup] = (),
        optional: Sequence[Lookup] = (),
    ) -> DataFrame:
        """Join the lookup tables to add names for the ids in `df`."""
        for lookups, join_type in ((required, "inner"), (optional, "left")):
            for lookup in lookups:
                df = df.join(self.lookup(lookup), lookup.id_column, join_type)
        return df

    def tally(
        self,
        *columns: str | Column,
        required: Sequence[Lookup] = (),
        optional: Sequence[Lookup] = (),
    ) -> DataFrame:
        """Compute `disaster_count` grouped by `columns` and lookup ids, then join the names.

        Aggregating before the joins avoids skew, even if one country has a third of all disasters.
        Callers must sum the counts, since several ids may share a name.
        """
        id_columns = [lookup.id_column for lookup in (*required, *optional)]
        counts = self.events.groupBy(*columns, *id_columns).agg(
            F.count("*").alias("disaster_count")
        )
        return self.with_names(counts, required, optional)

    def counts(
        self,
        *columns: str | Column,
        required: Sequence[Lookup] = (),
        optional: Sequence[Lookup] = (),
    ) -> DataFrame:
        """Compute `disaster_count` grouped by `columns` and lookup names."""
        id_columns = [lookup.id_column for lookup in (*required, *optional)]
        partial_counts = self.tally(
            *columns, required=required, optional=optional
        ).drop(*id_columns)
        group_keys = [
            column for column in partial_counts.columns if column != "disaster_count"
        ]
        return partial_counts.groupBy(*group_keys).agg(
            F.sum("disaster_count").alias("disaster_count")
        )
