"""Appends and merges on a plain partitioned Parquet directory.

Spark's built-in append duplicates rows when a job is retried, and its overwrite loses a partition
if interrupted between the delete and the rename. Rows are therefore staged once in the `_journal`
subdirectory, which readers ignore, and committed with an empty marker file. The subsequent renames
can be retried until they succeed. A table supports one writer at a time.
"""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.filesystem import AnyPath, Location, ManagedFolder
from isotherm.operators.layout import repartition_for_write
from isotherm.operators.rows import (
    conform_to_schema,
    null_safe_semi_join,
    null_safe_anti_join,
)
from isotherm.schemas import column_names
from isotherm.workspace import cached

JOURNAL_DIR = "_journal"
# Maximum number of partition values pushed down to the scan. Above this, a semi join is used.
MAX_NAMED_PARTITIONS = 10_000
# In sorted files, Parquet's page index narrows a key lookup to a single small page.
SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "64",
    "parquet.enable.dictionary": "false",
}

_MAX_CONCURRENT_RENAMES = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_READY_TO_SWAP = "_swap"


def _run_in_parallel(func: Callable[[str], None], names: Iterable[str]) -> None:
    """Call `func` on each name concurrently, since a rename on an object store is a copy."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(func, names))


class PartitionedTable:
    """A Parquet directory partitioned by the `partition` column, created if it does not exist.

    If `catalog_name` is set, that catalog table is refreshed after every change. If `sorted_by` is
    set, the files are optimised for point lookups on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: AnyPath,
        schema: str,
        partition: str,
        catalog_name: str | None = None,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.folder = Location.of(spark, path)
        self.journal = self.folder / JOURNAL_DIR
        self._partition = partition
        self._catalog_name = catalog_name
        self._sorted_by = sorted_by
        self._listed_partitions: list[str] = []
        self._own_partitions: set[str] = set()
        # Spark ignores top-level files once partition directories exist, so they would be lost.
        if set(self.folder.find("[!_.]*")) - set(self._partitions_in(self.folder)):
            raise ValueError(f"{self.folder} holds more than partitions by {partition}")
        self.folder.make_folder()

    @property
    def is_seeded(self) -> bool:
        return (self.journal / "seeded").exists()

    @property
    def has_partitions(self) -> bool:
        return bool(self._partitions_in(self.folder))

    def read(self) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(str(self.folder))
        return df.select(*column_names(self.schema))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in `df`."""
        partition = F.col(self._partition)
        partitions_df = df.select(partition).distinct()
        values = [value for (value,) in partitions_df.take(MAX_NAMED_PARTITIONS + 1)]
        if len(values) > MAX_NAMED_PARTITIONS:
            return null_safe_semi_join(self.read(), partitions_df, [self._partition])
        return self.read().filter(
            partition.isin(values) | (partition.isNull() & (None in values))
        )

    def append(self, df: DataFrame, receipt: Location) -> None:
        """Append `df` exactly once, using `receipt` as the idempotency key.

        `receipt` is a marker directory that stays empty until rows have been fully staged.
        """
        self.finish_merges()
        if already_staged := receipt.find("rows_*"):
            self._move_in(self.journal / already_staged[0])
            return
        staging_dir = self._stage(df)
        if self._partitions_in(staging_dir):
            (receipt / staging_dir.name).touch()
            self._own_partitions |= self._move_in(staging_dir)
        staging_dir.remove()

    def seed(self, df: DataFrame) -> None:
        """Load the initial rows, unless the table is already seeded."""
        if not self.is_seeded:
            self.append(df, self.journal / "seed")
            (self.journal / "seeded").touch()

    def merge(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        deleted: Column | None = None,
        receipt: Location | None = None,
    ) -> None:
        """Upsert `df`, replacing all rows with a matching key and inserting rows with a new key.

        The key must determine the partition value, which must be an integer. Unaffected partitions
        are not read. Rows matching `deleted` are tombstones that only remove their key. Rows
        derived from the stored ones need a `receipt` for idempotency, as in `append`. Replaced
        partitions that this writer did not write are backed up in `_journal/replaced`.
        """
        self.finish_merges()
        if receipt and (already_staged := receipt.find("rows_*")):
            self._swap_in(already_staged[0])
            return
        with cached(conform_to_schema(df, self.schema)) as updates_df:
            keys_df = updates_df.select(*key_columns).distinct()
            unchanged_df = null_safe_anti_join(
                self.read_partitions_of(updates_df), keys_df, key_columns
            )
            if deleted is None:
                staging_dir = self._stage(unchanged_df.unionByName(updates_df))
            else:
                staging_dir = self._stage(
                    unchanged_df.unionByName(updates_df.filter(~deleted))
                )
                self._make_partitions_of(updates_df.filter(deleted), staging_dir)
        if receipt:
            (receipt / staging_dir.name).touch()
        (staging_dir / _READY_TO_SWAP).touch()
        self._own_partitions |= self._swap_in(staging_dir.name)
        staging_dir.remove()

    def finish_merges(self) -> None:
        """Swap in the partitions of any merge that was staged but did not complete."""
        for marker in self.journal.find(f"rows_*/{_READY_TO_SWAP}"):
            self._swap_in(marker.partition("/")[0])

    def _stage(self, df: DataFrame) -> ManagedFolder:
        staging_dir = ManagedFolder(self.journal, "rows")
        options = {}
        output_df = repartition_for_write(
            conform_to_schema(df, self.schema), self._partition
        )
        if self._sorted_by:
            output_df = output_df.sortWithinPartitions(self._partition, self._sorted_by)
            options = SMALL_PAGE_OPTIONS
        output_df.write.options(**options).partitionBy(self._partition).parquet(
            str(staging_dir)
        )
        return staging_dir

    def _make_partitions_of(self, df: DataFrame, staging_dir: Location) -> None:
        """Stage a directory per partition in `df`, so fully deleted partitions are replaced too."""
        for (value,) in df.select(self._partition).distinct().toLocalIterator():
            name = _NULL_PARTITION if value is None else value
            (staging_dir / f"{self._partition}={name}").make_folder()

    def _partitions_in(self, directory: Location) -> list[str]:
        return directory.find(f"{self._partition}=*")

    def _move_in(self, staging_dir: Location) -> set[str]:
        """Move the staged files into the table and return the newly created partitions."""
        partitions = set(self._partitions_in(staging_dir))
        new_partitions = partitions - set(self._partitions_in(self.folder))
        files = [
            name
            for partition in partitions - new_partitions
            for name in staging_dir.find(f"{partition}/*.parquet")
        ]
        _run_in_parallel(
            lambda name: (staging_dir / name).move_to(self.folder / name),
            [*new_partitions, *files],
        )
        self._tell_catalog()
        return new_partitions

    def _swap_in(self, staging_name: str) -> set[str]:
        staging_dir = self.journal / staging_name
        existing_partitions = set(self._partitions_in(self.folder))

        def swap_partition(partition: str) -> None:
            if partition in existing_partitions:
                is_owned = partition in self._own_partitions
                backup_dir = (
                    staging_dir / "_replaced"
                    if is_owned
                    else self.journal / "replaced" / staging_name
                )
                (self.folder / partition).move_to(backup_dir / partition)
            (staging_dir / partition).move_to(self.folder / partition)

        if partitions := set(self._partitions_in(staging_dir)):
            _run_in_parallel(swap_partition, partitions)
            self._tell_catalog()
        return partitions

    def _tell_catalog(self) -> None:
        if not self._catalog_name:
            return
        partitions = self._partitions_in(self.folder)
        if partitions == self._listed_partitions:
            self.spark.catalog.refreshTable(self._catalog_name)
        else:
            self.spark.catalog.recoverPartitions(self._catalog_name)
            self._listed_partitions = partitions
