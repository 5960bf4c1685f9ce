"""Sessionization of file-arrival notifications, producing one load request per session."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import MICROS_PER_SECOND
from tillhouse.operators.joins import lookup
from tillhouse.sources.csv_files import extract_feed_name, is_feed_file
from tillhouse.sources.notices import parse_file_created_events
from tillhouse.sources.tables import Transaction, Snapshot
from tillhouse.sources.upserts import AppendTable
from tillhouse.streaming.batches import maintain_tables

SESSION_GAP_MICROS = 10 * 60 * MICROS_PER_SECOND

_NOTICES = AppendTable("notices", ("noticed_at",))
_LOAD_REQUESTS_TABLE = "load_requests"
_LOAD_REQUESTS_SCHEMA = "feed string, first_noticed_at timestamp, last_noticed_at timestamp, notice_count bigint, file_count bigint"


def start_load_request_stream(
    notices: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one load request per feed and session. Late notifications may extend or merge existing sessions."""
    path = F.col("file_path")
    feed_files = (
        parse_file_created_events(notices)
        .filter(is_feed_file(path))
        .withColumn("feed", extract_feed_name(path))
    )
    return maintain_tables(feed_files, root, _update_load_requests, every)


def load_requests(snapshot: Snapshot) -> DataFrame:
    """Read the stored load requests."""
    return snapshot.read(_LOAD_REQUESTS_TABLE, if_missing=_LOAD_REQUESTS_SCHEMA)


def sessionize_notices(notices: DataFrame) -> DataFrame:
    """Group each feed's notifications into sessions separated by gaps of more than ten minutes.

    A session window would shuffle all of a feed's notifications into one task. Notifications in the same ten-minute
    bucket always share a session, so only the buckets are sorted, and their number is bounded by the time range.
    """
    micros = F.unix_micros("noticed_at")
    bucketed_df = notices.distinct().withColumn(
        "slot", micros - F.pmod(micros, SESSION_GAP_MICROS)
    )
    buckets = bucketed_df.groupBy("feed", "slot").agg(
        F.min(micros).alias("first"), F.max(micros).alias("last")
    )
    feed_window = Window.partitionBy("feed").orderBy("slot")
    session_ids = buckets.withColumn(
        "after_quiet",
        F.col("first") - F.lag("last").over(feed_window) > SESSION_GAP_MICROS,
    ).select("feed", "slot", F.count_if("after_quiet").over(feed_window).alias("burst"))
    return (
        lookup(bucketed_df, session_ids, ["feed", "slot"])
        .groupBy("feed", "burst")
        .agg(
            F.min("noticed_at").alias("first_noticed_at"),
            F.max("noticed_at").alias("last_noticed_at"),
            F.count("*").alias("notice_count"),
            F.count_distinct("file_path").alias("file_count"),
        )
        .drop("burst")
    )


def _update_load_requests(batch: DataFrame, draft: Transaction) -> None:
    """Recompute each feed's sessions, starting from the first one the batch's earliest notification can affect."""
    requests = load_requests(draft)
    incoming_df = _NOTICES.append(draft, batch)
    earliest_per_feed = incoming_df.groupBy("feed").agg(
        F.min(F.unix_micros("noticed_at")).alias("earliest")
    )
    is_affected = (
        F.unix_micros("last_noticed_at") >= F.col("earliest") - SESSION_GAP_MICROS
    )
    recompute_start = F.least(
        "earliest", F.when(is_affected, F.unix_micros("first_noticed_at"))
    )
    feed_starts = (
        earliest_per_feed.join(requests, "feed", "left")
        .groupBy("feed")
        .agg(F.min(recompute_start))
        .collect()
    )

    def needs_recompute(time_column: str) -> Column:
        predicates = (
            (F.col("feed") == feed)
            & (F.col(time_column) >= F.timestamp_micros(F.lit(start_micros)))
            for feed, start_micros in feed_starts
        )
        return reduce(or_, predicates, F.lit(False))

    recomputed_df = sessionize_notices(
        _NOTICES.read(draft).filter(needs_recompute("noticed_at"))
    )
    draft.replace(
        _LOAD_REQUESTS_TABLE,
        requests.filter(~needs_recompute("first_noticed_at")).unionByName(
            recomputed_df
        ),
    )
