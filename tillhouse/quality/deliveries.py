"""Pre-load validation of the landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import split_fields
from tillhouse.sources import csv_files
from tillhouse.sources.folders import Folder
from tillhouse.sources.notices import parse_file_created_events


def check_folder(spark: SparkSession, root: str) -> DataFrame:
    """Run ``check_files`` on all files under a landing folder."""
    folders = {
        name: path
        for name, path in csv_files.get_feed_folders(root).items()
        if Folder(spark, path).exists()
    }
    if not folders:
        raise FileNotFoundError(f"{root} holds none of the feeds' folders")
    return check_files(
        csv_files.list_files(spark, root), csv_files.read_feed_lines(spark, folders)
    )


def check_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return a ``verdict`` for each ``file_path`` in ``files``, with data and ragged line counts for readable files.

    ``lines`` holds the lines of those files, as read by ``csv_files``. A line is ragged if its field count differs
    from the header's. Lines are pre-aggregated by field count to avoid shuffling them.
    """
    width_counts = lines.groupBy(
        "file_path", F.size(split_fields(F.col("line"))).alias("width")
    ).count()
    is_readable = F.col("verdict").isin("ok", "drifted")
    ragged_count = F.when(F.col("width") != F.size("names"), F.col("count")).otherwise(
        0
    )
    file_stats = (
        csv_files.validate_file_headers(lines)
        .join(width_counts, "file_path")
        .groupBy("file_path", "verdict")
        .agg(
            F.when(is_readable, F.sum("count") - 1).alias("data_lines"),
            F.when(is_readable, F.sum(ragged_count)).alias("ragged_lines"),
        )
    )
    return csv_files.fill_missing_verdicts(
        files.select("file_path").join(file_stats, "file_path", "left")
    )


def reconcile_notices(files: DataFrame, notifications: DataFrame) -> DataFrame:
    """Reconcile landed files with event notifications to find files that triggered no load or are missing."""
    notification_stats = (
        parse_file_created_events(notifications)
        .groupBy("file_path")
        .agg(
            F.count_distinct("notice_id").alias("notice_count"),
            F.min("noticed_at").alias("first_noticed_at"),
        )
    )
    status = (
        F.when(F.isnull("arrived_at"), "missing_file")
        .when(F.col("notice_count") == 0, "unannounced")
        .when(F.col("notice_count") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        notification_stats.join(
            files.select("file_path", "arrived_at"), "file_path", "full"
        )
        .fillna({"notice_count": 0})
        .select(
            "file_path",
            status.alias("status"),
            "notice_count",
            "first_noticed_at",
            "arrived_at",
        )
    )
