"""Streaming job that upserts policy records into the keyed store as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.cleaning import policies
from isotherm.filesystem import AnyPath, Location
from isotherm.lake import scratch_lake
from isotherm.loads.policies import policy_store
from isotherm.operators.rows import latest_per_key
from isotherm.schemas import POLICY_KEY, POLICY_REJECTS
from isotherm.sinks.keyed import KeyedTable
from isotherm.sinks.partitioned import PartitionedTable
from isotherm.sources.landing import read_table_stream
from isotherm.streaming.job import StreamJob
from isotherm.tables import FolderTables
from isotherm.workspace import cached, create_scratch_folder

STORE_VIEW = "current_policies"


def upsert_policies(
    records: DataFrame, store: KeyedTable, rejects_folder: AnyPath
) -> StreamJob:
    """Build a job that upserts valid records and appends rejects to a folder partitioned by reason.

    For each key, the record with the highest `record_id` is kept regardless of arrival order.
    """
    rejects = PartitionedTable(
        records.sparkSession, rejects_folder, POLICY_REJECTS, "reason"
    )

    def write_batch(batch_df: DataFrame, receipt: Location) -> None:
        with cached(batch_df):
            rejects.append(policies.get_rejected_records(batch_df), receipt)
            store.upsert(
                latest_per_key(
                    policies.get_valid_records(batch_df), POLICY_KEY, "record_id"
                )
            )

    return StreamJob(
        policies.parse_records(records), write_batch, store.journal / "stream", store
    )


def policy_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all pending records into a scratch copy of the policy store and return its contents."""
    lake = scratch_lake(spark)
    scratch_folder = create_scratch_folder(spark, "policies")
    store = policy_store(spark, scratch_folder / "store")
    store.seed(FolderTables(spark, folder).policies)
    store.publish(lake, STORE_VIEW)
    upsert_policies(
        read_table_stream(spark, folder, "policy_csv"),
        store,
        scratch_folder / "rejects",
    ).catch_up()
    return lake.read(STORE_VIEW)
