"""Remediation reports for data that needs correcting upstream. ``raw_feeds`` maps feed names to raw DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, Feed
from tillhouse.functions.text import normalize_text
from tillhouse.operators.cleaning import (
    column_checks,
    is_valid,
    parse_columns,
    get_valid_rows,
)
from tillhouse.operators.joins import splittable_join
from tillhouse.operators.rows import union_all
from tillhouse.quality.integrity import RELATIONS, find_orphan_keys


def find_unloaded_keys(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return business keys that appear only in invalid rows, with the columns that failed in the latest row.

    This can't be derived from the reject directories: they include rows whose key was later resent correctly,
    and omit rows dropped for invalid numeric values.
    """

    def find_unloaded_in_feed(feed: Feed) -> DataFrame:
        parsed = parse_columns(raw_feeds[feed.name], feed).filter(F.isnotnull(feed.key))
        failed_columns = [
            F.when(~check.eqNullSafe(True), name)
            for name, check in column_checks(feed).items()
        ]
        failure_details = F.struct(
            "arrived_at",
            "source_file",
            F.concat_ws(",", *failed_columns).alias("faulty_columns"),
        )
        failures_by_key = (
            parsed.filter(~is_valid(feed).eqNullSafe(True))
            .groupBy(feed.key)
            .agg(F.count("*").alias("row_count"), F.max(failure_details).alias("last"))
        )
        loaded_keys = parsed.filter(is_valid(feed)).select(feed.key).distinct()
        return failures_by_key.join(loaded_keys.hint("merge"), feed.key, "anti").select(
            F.lit(feed.name).alias("feed"),
            F.col(feed.key).alias("business_key"),
            "row_count",
            "last.*",
        )

    return union_all(map(find_unloaded_in_feed, FEEDS))


def find_misspelled_keys(raw_feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return orphan keys that match exactly one parent key after normalizing case and padding."""

    def get_parent_keys(relation: str) -> DataFrame:
        _, parent = RELATIONS[relation]
        return (
            get_valid_rows(raw_feeds[parent.name], parent)
            .select(F.lit(relation), parent.key)
            .toDF("relation", "key")
        )

    unambiguous_keys = (
        union_all(map(get_parent_keys, RELATIONS))
        .groupBy("relation", normalize_text("key").alias("spelling"))
        .agg(F.min("key").alias("suggested_key"), F.max("key").alias("other_key"))
        .filter(F.col("suggested_key") == F.col("other_key"))
    )
    orphan_keys = find_orphan_keys(raw_feeds).withColumn(
        "spelling", normalize_text("missing_key")
    )
    matches = splittable_join(
        orphan_keys, unambiguous_keys, ["relation", "spelling"], "inner"
    )
    return matches.select("relation", "missing_key", "suggested_key", "row_count")
