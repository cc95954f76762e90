"""A large table with one row per key, for streams that update a few keys at a time.

Merging every micro-batch would repeatedly rewrite the table, so upserts are merge-on-read. Each
upsert writes only its own rows, as a numbered revision alongside the base table, and a catalog view
applies the revisions at query time. Readers use that view, or `read`, which runs the same SQL; both
are up to date after every upsert. Revisions are merged into the base table once they reach a set
fraction of its size, which bounds write amplification.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.filesystem import AnyPath, Location, ManagedFolder
from isotherm.lake import Lake
from isotherm.operators.layout import estimate_input_bytes
from isotherm.operators.rows import (
    conform_to_schema,
    latest_per_key,
    get_shuffle_partitions,
    union_by_name,
    null_safe_semi_join,
)
from isotherm.schemas import column_names, column_types
from isotherm.sinks.partitioned import SMALL_PAGE_OPTIONS, PartitionedTable

# Every COMPACTION_INTERVAL upserts, revisions are merged into the base table if they have reached
# FOLD_SHARE of its size. Otherwise they are only compacted into a single revision.
COMPACTION_INTERVAL = 200
FOLD_SHARE = 0.05
# Maximum number of lookup keys pushed down to the scan. Larger lookups rely on the join alone.
MAX_PUSHDOWN_KEYS = 1024

_COMBINED, _FOLDED = "combined", "folded"


def _chunked_isin(column: str, values: list[int]) -> Column:
    """Build an OR of short IN lists, as Spark pushes only a long list's min/max down to Parquet."""
    if len(values) <= 10:
        return F.col(column).isin(values)
    return _chunked_isin(column, values[::2]) | _chunked_isin(column, values[1::2])


class KeyedTable:
    """A table that keeps the row with the highest `version` per key. Ties go to the last write.

    The table is partitioned by `partition`, which must be a key column. If omitted, the table is
    bucketed and sorted by a hash of the first key column, so a lookup reads few rows per key. As
    with Spark's streaming state, the first session's shuffle partitions fix the bucket count.
    `shown` is the query over the `current` rows that defines the table's view.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: AnyPath,
        schema: str,
        key: Sequence[str],
        version: str | None = None,
        partition: str | None = None,
        shown: str = "SELECT * FROM current",
    ):
        self.key = list(key)
        self.fold_every = COMPACTION_INTERVAL
        self._spark = spark
        self._schema = schema
        self._shown = shown
        self._order = [version, "_revision"] if version else ["_revision"]
        self._is_bucketed = not partition
        if partition:
            self._table = PartitionedTable(spark, path, schema, partition)
        else:
            bucketed_schema = f"{schema}, slot bigint, bucket int"
            self._table = PartitionedTable(
                spark, path, bucketed_schema, "bucket", sorted_by="slot"
            )
        self.journal = self._table.journal
        self._written: list[ManagedFolder] = []

    @property
    def revision(self) -> int:
        """The number of completed upserts."""
        last_compacted = self._last_tidied()
        return last_compacted + len(
            self._revisions_after(last_compacted).find("[0-9]*/_complete")
        )

    @property
    def is_seeded(self) -> bool:
        return self._table.is_seeded

    def publish(self, lake: Lake, view_name: str) -> None:
        """Register the table as a view in the lake. All later writers keep the view up to date."""
        lake.store_view(view_name, self._statement(self._shown))
        (self.journal / "views" / lake.database / view_name).touch()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        if not self._revision_names():
            return self._settled()
        return self._spark.sql(self._statement("SELECT * FROM current"))

    def read_shown(self) -> DataFrame:
        """Return the rows of the table's view, whether or not it is published."""
        return self._spark.sql(self._statement(self._shown))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `keys_df`."""
        matched_df = null_safe_semi_join(self.written_near(keys_df), keys_df, self.key)
        return self._latest(matched_df).drop("_revision")

    def written_near(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows that match `keys_df` on the first key column.

        The result includes both current and superseded rows.
        """
        keys_df = self._in_buckets(keys_df)
        candidates_df = self._table.read_partitions_of(keys_df).withColumn(
            "_revision", F.lit(0)
        )
        if (revisions_df := self._revised()) is not None:
            candidates_df = union_by_name(candidates_df, revisions_df)
        if self._is_bucketed:
            slots = [
                slot
                for (slot,) in keys_df.select("slot")
                .distinct()
                .take(MAX_PUSHDOWN_KEYS + 1)
            ]
            if len(slots) <= MAX_PUSHDOWN_KEYS:
                candidates_df = candidates_df.filter(
                    F.isnull("slot") | _chunked_isin("slot", slots)
                )
        return candidates_df.select(*column_names(self._schema), "_revision")

    def seed(self, df: DataFrame) -> None:
        """Load the initial rows, one per key, unless the table is already seeded."""
        self._table.seed(self._in_buckets(df))
        self._update_views()

    def upsert(self, df: DataFrame) -> None:
        """Upsert one row per key. The write is atomic and idempotent."""
        last_compacted = self._last_tidied()
        revision = self.revision + 1
        revision_df = conform_to_schema(df, self._schema).withColumn(
            "_revision", F.lit(revision)
        )
        self._written.append(self._write(revision_df, last_compacted, str(revision)))
        self._update_views()
        if revision - last_compacted < self.fold_every:
            return
        if estimate_input_bytes(self._revised()) >= FOLD_SHARE * estimate_input_bytes(
            self._settled()
        ):
            self.fold()
        else:
            compacted_dir = self._write(
                self._latest(self._revised()), revision, _COMBINED
            )
            self._retire_revisions(_COMBINED)
            self._written.append(compacted_dir)

    def merge(self, df: DataFrame) -> None:
        """Merge one row per key directly into the base table, ignoring versions."""
        self.fold()
        self._table.merge(self._in_buckets(df), self.key)
        self._update_views()

    def fold(self) -> None:
        """Merge the pending revisions into the base table."""
        self.recover()
        if (revisions_df := self._revised()) is not None:
            self._table.merge(self._in_buckets(self.lookup(revisions_df)), self.key)
            self._retire_revisions(_FOLDED)

    def recover(self) -> None:
        """Complete an interrupted merge. Writers call this before reading the table."""
        self._table.finish_merges()

    def _scan(self, path: str | None, revision_expr: str) -> str:
        """Build SQL that scans `path` (no rows if None), adding `_revision` and `_key`."""
        types = column_types(self._schema)
        if path is None:
            nulls = ", ".join(f"NULL AS {name}" for name in types)
            source = f"(SELECT {nulls}, 0 AS _revision WHERE false)"
        else:
            source = f"parquet.`{path.replace('`', '``')}`"
        casts = ", ".join(
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in types.items()
        )
        typed_query = f"SELECT {casts}, {revision_expr} AS _revision FROM {source}"
        return f"SELECT *, struct({', '.join(self.key)}) AS _key FROM ({typed_query})"

    def _statement(self, query: str) -> str:
        """Prefix `query` with the `current` CTE. Only keys with revisions are deduplicated."""
        columns = ", ".join(column_names(self._schema))
        revision_names = ",".join(self._revision_names())
        base_path = str(self._table.folder) if self._table.has_partitions else None
        revisions_glob = (
            f"{self._revisions_after(self._last_tidied())}/{{{revision_names}}}"
            if revision_names
            else None
        )
        return f"""
            WITH settled AS ({self._scan(base_path, "0")}),
            revised AS ({self._scan(revisions_glob, "_revision")}),
            contested AS (
              SELECT max_by(struct({columns}), struct({", ".join(self._order)})) AS newest
              FROM (
                SELECT * FROM settled LEFT SEMI JOIN revised ON settled._key = revised._key
                UNION ALL SELECT * FROM revised
              )
              GROUP BY _key
            ),
            current AS (
              SELECT {columns} FROM settled LEFT ANTI JOIN revised ON settled._key = revised._key
              UNION ALL SELECT newest.* FROM contested
            )
            {query}"""

    def _update_views(self) -> None:
        for database, name in (
            view.split("/") for view in (self.journal / "views").find("*/*")
        ):
            if self._spark.catalog.databaseExists(database):
                Lake(self._spark, database).store_view(
                    name, self._statement(self._shown)
                )

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        bucket_count_path = self.journal / "buckets"
        if not bucket_count_path.saved_number():
            bucket_count_path.save_number(get_shuffle_partitions(df))
        key_hash = F.xxhash64(F.col(self.key[0]).cast("string"))
        bucket = F.pmod(key_hash, F.lit(bucket_count_path.saved_number()))
        # Slot ranges are disjoint across buckets, so a slot filter skips all other buckets' pages.
        slot = F.shiftleft(bucket, 32) + F.shiftrightunsigned(key_hash, 32)
        return df.withColumns({"bucket": bucket, "slot": slot})

    def _last(self, compaction_type: str) -> int:
        """Return the last revision covered by the given type of compaction, or 0 if none."""
        return (self.journal / compaction_type).saved_number() or 0

    def _last_tidied(self) -> int:
        return max(self._last(_COMBINED), self._last(_FOLDED))

    def _revisions_after(self, last_compacted: int) -> Location:
        return self.journal / f"revisions_after_{last_compacted}"

    def _write(self, df: DataFrame, last_compacted: int, label: str) -> ManagedFolder:
        revision_dir = ManagedFolder(self._revisions_after(last_compacted), label)
        sorted_df = self._in_buckets(df).drop("bucket").sortWithinPartitions("slot")
        sorted_df.write.options(**SMALL_PAGE_OPTIONS).parquet(str(revision_dir))
        (revision_dir / "_complete").touch()
        return revision_dir

    def _retire_revisions(self, compaction_type: str) -> None:
        (self.journal / compaction_type).save_number(self.revision)
        self._update_views()
        while self._written:
            self._written.pop().remove()

    def _settled(self) -> DataFrame:
        return self._table.read().select(*column_names(self._schema))

    def _revision_names(self) -> list[str]:
        has_combined = self._last(_COMBINED) > self._last(_FOLDED)
        parent_dir = self._revisions_after(self._last_tidied())
        markers = parent_dir.find("*/_complete" if has_combined else "[0-9]*/_complete")
        return [marker.partition("/")[0] for marker in markers]

    def _revised(self) -> DataFrame | None:
        parent_dir = self._revisions_after(self._last_tidied())
        paths = [f"{parent_dir}/{name}" for name in self._revision_names()]
        reader = self._spark.read.schema(f"{self._schema}, slot bigint, _revision int")
        return reader.parquet(*paths) if paths else None

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, *self._order)
