"""Parse, validate and deduplicate raw feeds, and select the rows to quarantine.

Clean and quarantined rows are not complements. A row with no date is both quarantined and loaded, because its
revenue still counts; a row with an invalid number is neither. ``quality.profiling.summarize_row_disposition``
accounts for every row.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import INGESTION_METADATA_COLUMNS, Feed, quoted
from tillhouse.functions.parsing import PARSERS
from tillhouse.operators.rows import first_per_key, union_all
from tillhouse.run import Run


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return reduce(or_, (F.isnull(name) for name in columns), F.lit(False))


def rejects(raw_df: DataFrame, feed: Feed, run: Run) -> DataFrame:
    """Return unparsed rows missing a required field, including duplicates, with a reject reason and timestamp."""
    return (
        raw_df.filter(any_null(feed.required))
        .drop("arrived_at")
        .withColumns(
            {
                "reject_reason": F.lit(feed.reject_reason),
                "rejected_timestamp": F.lit(run.time),
            }
        )
    )


def parse_columns(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Replace the raw numeric and date columns with their parsed values."""
    return raw_df.withColumns(
        {name: PARSERS[dtype](F.col(name)) for name, dtype in feed.types.items()}
    )


def column_checks(feed: Feed) -> dict[str, Column]:
    """Map each essential column to a predicate that checks its parsed value is non-null and in range."""
    return (
        {name: F.isnotnull(name) for name in feed.essential}
        | {name: F.col(name) > 0 for name in feed.positive}
        | {name: F.col(name) >= 0 for name in feed.non_negative}
    )


def is_valid(feed: Feed) -> Column:
    """Return a predicate that is true if a parsed row passes all column checks."""
    return reduce(and_, column_checks(feed).values())


def get_valid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the parsed, valid rows with their arrival time, without deduplicating."""
    return parse_columns(raw_df.drop("source_file"), feed).filter(is_valid(feed))


def dedup_order(df: DataFrame, feed: Feed) -> list[Column]:
    """Return the deduplication sort order: latest arrival first, then ascending values as deterministic tiebreakers."""
    tiebreakers = [
        quoted(name)
        for name in df.columns
        if name not in (feed.key, *INGESTION_METADATA_COLUMNS)
    ]
    return [F.desc("arrived_at"), *map(F.asc_nulls_last, tiebreakers)]


def get_latest_rows(valid_df: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate valid rows to the latest row per business key, keeping its arrival time."""
    return first_per_key(valid_df, [feed.key], dedup_order(valid_df, feed))


def get_rows_to_upsert(
    raw_df: DataFrame, existing_df: DataFrame, feed: Feed
) -> DataFrame:
    """Return the latest valid rows that are new or supersede an existing row, with the old row in ``replaced``."""
    candidates = get_latest_rows(get_valid_rows(raw_df, feed), feed)
    is_candidate = F.isnull("stored")
    # Each key has at most two rows. Ties keep the existing row, so exact duplicates are not rewritten.
    dedup_window = Window.partitionBy(feed.key).orderBy(
        *dedup_order(candidates, feed), is_candidate
    )
    return (
        union_all(
            [
                candidates,
                existing_df.drop("replaced").withColumn("stored", F.struct("*")),
            ]
        )
        .withColumns(
            {
                "place": F.row_number().over(dedup_window),
                "replaced": F.lead("stored").over(dedup_window),
            }
        )
        .filter((F.col("place") == 1) & is_candidate)
        .select(*candidates.columns, "replaced")
    )


def clean(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one typed row per business key. Validation runs first, so an invalid row never replaces a valid one."""
    return get_latest_rows(get_valid_rows(raw_df, feed), feed).drop("arrived_at")
