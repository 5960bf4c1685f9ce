"""Streaming updates to the SCD Type 2 customer dimension, with a version for every change."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.feeds import CUSTOMERS
from tillhouse.operators import scd2
from tillhouse.operators.cleaning import get_valid_rows
from tillhouse.operators.rows import get_time_range, union_all
from tillhouse.run import Run
from tillhouse.sources.tables import Transaction
from tillhouse.sources.upserts import AppendTable, UpsertTable
from tillhouse.streaming.batches import maintain_tables, with_quarantine

CUSTOMER_VERSIONS = UpsertTable(
    "dim_customer_scd2",
    ("customer_id", "processed_timestamp"),
    "customer_id string, customer_name string, email string, city string, state string, gender string,"
    " record_hash string, effective_start_date date, effective_end_date date, current_flag string,"
    " processed_timestamp timestamp",
)
# A separate copy of the current versions, so in-order batches never scan the expired ones.
_CURRENT_CUSTOMERS = UpsertTable(
    "current_customers", ("customer_id",), CUSTOMER_VERSIONS.schema
)
_CUSTOMER_DELIVERIES = AppendTable("customer_deliveries", ("customer_id",))


def start_customer_scd2_stream(
    raw_customers: DataFrame, root: str, run: Run | None, every: str | None = None
) -> StreamingQuery:
    """Keep ``CUSTOMER_VERSIONS`` consistent with a full replay of the input, and quarantine incomplete rows.

    Effective dates come from each row's arrival time, never from processing time.
    """
    return maintain_tables(
        raw_customers, root, with_quarantine(_update_versions, CUSTOMERS, run), every
    )


def _update_versions(batch: DataFrame, draft: Transaction) -> None:
    incoming_df = _CUSTOMER_DELIVERIES.append(draft, get_valid_rows(batch, CUSTOMERS))
    earliest, latest = get_time_range(incoming_df, "arrived_at")
    if earliest is None:
        return
    affected_keys = incoming_df.select(CUSTOMERS.key)
    high_watermark = (
        datetime.fromisoformat(draft.notes["seen_until"])
        if "seen_until" in draft.notes
        else None
    )
    if high_watermark is None or earliest > high_watermark:
        versions = _extend_versions(
            _CURRENT_CUSTOMERS.read(draft, matching=affected_keys), incoming_df
        )
    else:
        versions = _rebuild_versions(
            *(
                table.read(draft, matching=affected_keys)
                for table in (CUSTOMER_VERSIONS, _CUSTOMER_DELIVERIES)
            )
        )
    upserted_df = CUSTOMER_VERSIONS.upsert(
        draft, versions, delete_if=F.isnull("current_flag")
    )
    _CURRENT_CUSTOMERS.upsert(draft, scd2.get_current_versions(upserted_df))
    draft.notes["seen_until"] = max(latest, high_watermark or latest).isoformat()


def _extend_versions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Apply in-order rows on top of each customer's current version; earlier history is not needed."""
    current_df = existing_df.select(
        *CUSTOMERS.columns, F.col("processed_timestamp").alias("arrived_at")
    )
    return scd2.replay(current_df.unionByName(incoming_df), scd2.CUSTOMER_DIMENSION)


def _rebuild_versions(existing_df: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rebuild versions from the full history, since late-arriving rows can split or invalidate existing ones.

    Obsolete versions are returned with only their key columns set, which marks them for deletion.
    """
    replayed_df = scd2.replay(deliveries, scd2.CUSTOMER_DIMENSION)
    key_columns = list(CUSTOMER_VERSIONS.key)
    return union_all(
        [
            replayed_df,
            existing_df.select(key_columns).join(replayed_df, key_columns, "anti"),
        ]
    )
