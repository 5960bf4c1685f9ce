"""Derive the status of every started load from warehouse state, including loads killed before they could log."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS
from tillhouse.operators.rows import union_all
from tillhouse.plans.warehouse import Warehouse

MAX_LOAD_DURATION = timedelta(hours=1)

_UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def get_run_statuses(
    warehouse: Warehouse, now: datetime, max_duration: timedelta = MAX_LOAD_DURATION
) -> DataFrame:
    """Return the ``status`` of each started run.

    SUCCESS, SUPERSEDED and FAILED come from the audit log. Other runs are OVERDUE or RUNNING, depending on age.
    """
    run_records = [
        dict(run_id=run.id, job_name=run.job_name, started_at=run.time)
        for run in warehouse.started_runs()
    ]
    schema = pa.schema(
        {
            "run_id": pa.int64(),
            "job_name": pa.string(),
            "started_at": _UTC_TIMESTAMP_TYPE,
        }
    )
    audit_statuses = (
        warehouse.audit.read()
        .groupBy("run_id")
        .agg(F.collect_set("job_status").alias("audited"))
    )
    status = F.coalesce(
        *[
            F.when(F.array_contains("audited", outcome), outcome)
            for outcome in ("SUCCESS", "SUPERSEDED", "FAILED")
        ],
        F.when(F.col("started_at") < now - max_duration, "OVERDUE").otherwise(
            "RUNNING"
        ),
    )
    started_runs = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(run_records, schema)
    )
    return started_runs.join(audit_statuses, "run_id", "left").select(
        *schema.names, status.alias("status")
    )


def count_pending_rows(
    warehouse: Warehouse, now: datetime, max_duration: timedelta = MAX_LOAD_DURATION
) -> DataFrame:
    """Per started run and feed, return the run status and the count of input rows no successful load has covered.

    Only batches after the last successful run are read. They are scanned once and aggregated before being
    attributed to the unsuccessful runs.
    """
    statuses = get_run_statuses(warehouse, now, max_duration)
    (last_success_id,) = (
        statuses.filter("status = 'SUCCESS'")
        .agg(F.max_by("run_id", "started_at"))
        .first()
    )
    last_loaded_batch, batch_by_run = 0, {}
    for run in reversed(warehouse.started_runs()):
        batch = run_input.batch if (run_input := warehouse.input_of(run)) else 0
        if run.id == last_success_id:
            last_loaded_batch = batch
            break
        batch_by_run[run.id] = batch
    pending_df = union_all(
        warehouse.intake.raw(feed)
        .read_numbered(
            last_loaded_batch + 1,
            max(batch_by_run.values(), default=0),
            keep_number=True,
        )
        .select(F.lit(feed.name).alias("feed"), "batch", "arrived_at")
        for feed in FEEDS
    )
    run_ids = F.array(
        *[
            F.when(F.col("batch") <= batch, F.lit(run_id))
            for run_id, batch in batch_by_run.items()
        ]
    )
    pending_counts = (
        pending_df.groupBy("feed", "batch")
        .agg(F.count("*").alias("rows"), F.min("arrived_at").alias("since"))
        .select("*", F.explode(run_ids.cast("array<long>")).alias("run_id"))
        .groupBy("run_id", "feed")
        .agg(F.sum("rows").alias("rows"), F.min("since").alias("waiting_since"))
    )
    return (
        statuses.withColumn("feed", F.explode(F.lit([feed.name for feed in FEEDS])))
        .join(pending_counts, ["run_id", "feed"], "left")
        .select(
            "started_at",
            "feed",
            "status",
            F.zeroifnull("rows").alias("waiting_rows"),
            "waiting_since",
        )
    )
