"""Detect failures and anomalies in the audit and reconciliation logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.operators.joins import splittable_join
from tillhouse.operators.rows import first_per_key, union_all
from tillhouse.operators.windows import with_preceding

BASELINE_RUNS = 5


def detect_run_alerts(audit: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """Return alerts for failed loads, failed reconciliations, and loads that reconciled but wrote no audit record."""
    audit = audit.withColumnRenamed("audit_timestamp", "logged_at")
    reconciliation = reconciliation.withColumnRenamed(
        "reconciliation_timestamp", "logged_at"
    )
    unaudited_df = splittable_join(
        reconciliation, audit.select("run_id").distinct(), "run_id", "anti"
    )
    alert_sources = {
        "LOAD_FAILED": audit.filter(F.col("job_status") == "FAILED"),
        "RECONCILIATION_FAILED": reconciliation.filter(
            F.col("reconciliation_status") == "FAIL"
        ),
        "AUDIT_MISSING": unaudited_df.drop("entity_name"),
    }
    return (
        union_all(
            df.withColumn("alert", F.lit(alert)) for alert, df in alert_sources.items()
        )
        .groupBy("run_id", "job_name", "alert", "entity_name")
        .agg(F.min("logged_at").alias("alert_timestamp"))
    )


def detect_volume_anomalies(reconciliation: DataFrame) -> DataFrame:
    """Find loads where a feed's row count is below 50% or above 150% of its baseline.

    The baseline is the median of the previous five loads, so one outlier doesn't cause the next load to be flagged.
    """
    keys = ["job_name", "entity_name"]
    timestamp_col = "reconciliation_timestamp"
    runs = first_per_key(
        reconciliation,
        [*keys, "run_id"],
        [F.desc(timestamp_col), F.desc("source_count")],
    )
    history = with_preceding(
        runs,
        keys,
        utc_date(timestamp_col),
        [timestamp_col, "run_id"],
        "source_count",
        BASELINE_RUNS,
    )
    median = F.get(F.sort_array("preceding"), BASELINE_RUNS // 2)
    anomaly = F.when(F.col("source_count") < median * 0.5, "drop").when(
        F.col("source_count") > median * 1.5, "jump"
    )
    return (
        history.filter(F.size("preceding") == BASELINE_RUNS)
        .select(
            *keys,
            "run_id",
            "source_count",
            median.alias("usual_count"),
            anomaly.alias("anomaly")
        )
        .dropna(subset="anomaly")
    )
