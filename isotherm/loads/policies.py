"""Import the policy file into the keyed policy store, and export the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.cleaning import policies
from isotherm.filesystem import AnyPath, Location, unique_name
from isotherm.lake import POLICIES, Lake, scratch_lake
from isotherm.operators.rows import conform_to_schema, latest_per_key, union_by_name
from isotherm.schemas import (
    POLICY_COLUMNS,
    POLICY_EXPORT,
    POLICY_KEY,
    POLICY_REJECTS,
    POLICY_STORE,
)
from isotherm.sinks.keyed import KeyedTable
from isotherm.sinks.partitioned import JOURNAL_DIR
from isotherm.sources.databases import Connection
from isotherm.sources.policy_file import read_policy_file
from isotherm.tables import FolderTables, Source, open_tables
from isotherm.workspace import cached, materialise, create_scratch_folder


def policy_store(spark: SparkSession, folder: AnyPath) -> KeyedTable:
    """Open the store in `folder`: one row per policy, with its source `record_id` if streamed."""
    schema = f"{POLICY_STORE}, record_id bigint"
    return KeyedTable(
        spark, folder, schema, POLICY_KEY, version="record_id", partition="year"
    )


def import_policies(records: DataFrame, store: KeyedTable) -> DataFrame:
    """Upsert a file's records into the store and return the rejected records.

    For duplicate keys, the last record in the file replaces the entire stored row. Only affected
    year partitions are rewritten, and the upsert is idempotent. The rejected records of each import
    are saved in the store's journal.
    """
    rejects_path = str(store.journal / "rejects" / unique_name("import"))
    with cached(policies.parse_records(records)) as parsed:
        policies.get_rejected_records(parsed).write.parquet(rejects_path)
        latest = latest_per_key(
            policies.get_valid_records(parsed), POLICY_KEY, "record_id"
        )
        store.merge(latest.drop("record_id"))
    return records.sparkSession.read.schema(POLICY_REJECTS).parquet(rejects_path)


def audit_import(
    records: DataFrame, stored: DataFrame, rejects_folder: AnyPath
) -> DataFrame:
    """Dry-run an import: return each record's outcome and write the rejects to a new folder."""
    parsed = policies.parse_records(records)
    validated = materialise(
        parsed.select("record_id", *POLICY_KEY, "reject_reason", "record_text")
    )
    rejected = policies.get_rejected_records(validated)
    rejected.write.parquet(str(rejects_folder))

    accepted = validated.filter(F.isnull("reject_reason"))
    keys = (
        union_by_name(accepted, stored.select(*POLICY_KEY))
        .groupBy(*POLICY_KEY)
        .agg(
            F.max("record_id").alias("last_id"),
            F.bool_or(F.isnull("record_id")).alias("stored"),
        )
        .filter(F.isnotnull("last_id"))
    )
    outcome = (
        F.when(F.col("record_id") < F.col("last_id"), "superseded")
        .when(F.col("stored"), "updated")
        .otherwise("inserted")
    )
    return union_by_name(
        accepted.join(materialise(keys), POLICY_KEY).withColumn("outcome", outcome),
        rejected.withColumnRenamed("reason", "outcome"),
    ).select("record_id", "outcome", *POLICY_KEY)


def publish_policies(lake: Lake, stored: DataFrame, folder: AnyPath) -> None:
    """Overwrite a Parquet folder with the policies and register it as the lake's policy table."""
    target = Location.of(lake.spark, folder)
    if any(map(target.contains, stored.inputFiles())):
        raise ValueError(f"exporting to {target} would overwrite the store itself")
    conform_to_schema(stored, POLICY_EXPORT).write.parquet(str(folder), "overwrite")
    lake.register(POLICIES, folder, POLICY_EXPORT)


def export_policies(lake: Lake, store: Connection, folder: AnyPath) -> None:
    """Publish a store read through any Spark connector. The policy file's column names also work.

    If the source is a `policy_store` folder, the export includes all streaming upserts so far.
    """
    path = store.options.get("path") if store.source_format == "parquet" else None
    if path and (Location.of(lake.spark, path) / JOURNAL_DIR).exists():
        stored = policy_store(lake.spark, path).read()
    else:
        stored = store.read(lake.spark).withColumnsRenamed(policies.FILE_COLUMNS)
    publish_policies(lake, stored.select(*POLICY_COLUMNS), folder)


def policy_csv_import(spark: SparkSession, folder: str) -> DataFrame:
    """Run `import_policies` on a copy of the policy store and return its rows."""
    tables = FolderTables(spark, folder)
    store = policy_store(spark, create_scratch_folder(spark, "policies"))
    store.seed(tables.policies)
    import_policies(
        read_policy_file(spark, tables.path("policy_csv"), "parquet"), store
    )
    return store.read().select(*POLICY_COLUMNS)


def policy_import_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each pending record would be rejected, superseded, inserted or updated."""
    tables = open_tables(spark, source)
    rejects_folder = create_scratch_folder(spark, "policies") / "rejects"
    return audit_import(tables.read("policy_csv"), tables.policies, rejects_folder)


def policy_store_export(spark: SparkSession, folder: str) -> DataFrame:
    """Run `export_policies` on a scratch lake and return the registered external table."""
    lake = scratch_lake(spark)
    store = Connection("parquet", {"path": FolderTables(spark, folder).path(POLICIES)})
    export_policies(lake, store, lake.folder(POLICIES))
    return lake.policies
