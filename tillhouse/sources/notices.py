"""Parse object store event notifications for the landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def parse_file_created_events(events: DataFrame) -> DataFrame:
    """Return ``notice_id``, ``noticed_at`` and ``file_path`` for each file-created event.

    Malformed JSON, other actions and non-string paths are skipped. Events are not deduplicated.
    Supports batch and streaming DataFrames.
    """
    # Spark's parser stops after the first value, so add an end marker that it only reaches without trailing text.
    parsed_payload = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(',"end"]')))
    parsed_df = events.withColumn("json", parsed_payload).select(
        "notice_id",
        "noticed_at",
        F.try_variant_get("json", "$[0].action", "string").alias("action"),
        F.try_variant_get("json", "$[0].object.path", "variant").alias("path"),
        F.try_variant_get("json", "$[1]", "string").alias("marker"),
    )
    return parsed_df.filter(
        (F.col("marker") == "end")
        & (F.col("action") == "created")
        & (F.schema_of_variant("path") == "STRING")
    ).select("notice_id", "noticed_at", F.col("path").cast("string").alias("file_path"))
