"""Append-only storage for rejects, control logs and raw tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.feeds import Feed, quoted
from tillhouse.sources.folders import Folder

AUDIT_SCHEMA = (
    "run_id bigint, job_name string, entity_name string, target_path string, record_count bigint,"
    " job_status string, audit_timestamp timestamp"
)
RECONCILIATION_SCHEMA = (
    "run_id bigint, job_name string, entity_name string, source_count bigint, valid_count bigint,"
    " reject_count bigint, target_count bigint, reconciliation_status string,"
    " reconciliation_timestamp timestamp"
)

# Every load rewrites its tables, so Parquet output uses stronger compression than Spark's default.
CODEC = "zstd"

_OPTIONS = {
    # By default Spark's JSON writer drops null fields, which explain rejects, and truncates times to milliseconds.
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
    # A scan can't split a row group, and one of the default size holds more raw rows than a task can sort in memory.
    "parquet": {"compression": CODEC, "parquet.block.size": 4 * 2**20},
}


@dataclass(frozen=True)
class Log:
    """An append-only table partitioned by batch. Appends are atomic and idempotent across job retries."""

    spark: SparkSession
    path: str
    schema: StructType | str
    format: str = "json"

    def has(self, batch_pattern: str) -> bool:
        """Check whether any stored batch matches the given ID or glob pattern."""
        return bool(Folder(self.spark, self.path).names(f"batch={batch_pattern}"))

    def append(self, batch_id: str, df: DataFrame) -> None:
        """Append ``df`` as a new batch, unless ``batch_id`` already exists."""
        Folder(self.spark, self.path).add_once(
            f"batch={batch_id}", partial(self.write, df)
        )

    def write(self, df: DataFrame, folder: str) -> None:
        """Write a batch's rows to a new staging folder in the log's format."""
        df.write.format(self.format).options(**_OPTIONS.get(self.format, {})).save(
            folder
        )

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read all batches, or only ``batch_id``. Return an empty DataFrame if they don't exist yet."""
        return self._load(
            f"{self.path}/batch={batch_id}" if batch_id else self.path, self.schema
        ).drop("batch")

    def read_numbered(
        self, first_batch_id: int, last_batch_id: int, keep_number: bool = False
    ) -> DataFrame:
        """Read an inclusive range of batches from a log with numeric batch IDs."""
        df = self._with_batch("long")
        df = df.filter(df["batch"].between(first_batch_id, last_batch_id))
        return df if keep_number else df.drop("batch")

    def copy_to(
        self, target: "Log", filter_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Copy the rows to a new log, applying ``filter_fn`` if given and preserving the batch partitions."""
        if Folder(self.spark, self.path).exists():
            df = self._with_batch("string")
            writer = (filter_fn(df) if filter_fn else df).write.partitionBy("batch")
            writer.format(self.format).options(**_OPTIONS.get(self.format, {})).save(
                target.path
            )

    def _with_batch(self, data_type: str) -> DataFrame:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return self._load(self.path, StructType([*schema]).add("batch", data_type))

    def _load(self, path: str, schema: StructType | str) -> DataFrame:
        if not Folder(self.spark, path).exists():
            return empty_table(self.spark, schema)
        return (
            self.spark.read.format(self.format)
            .options(**_OPTIONS.get(self.format, {}))
            .schema(schema)
            .load(path)
        )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def get_reject_log(spark: SparkSession, root: str, feed: Feed) -> Log:
    """Return the log of a feed's quarantined rows under ``root``."""
    columns_ddl = ", ".join(
        f"{quoted(name)} string"
        for name in (*feed.columns, "source_file", "reject_reason")
    )
    return Log(
        spark,
        f"{root}/rejects/{feed.name}",
        f"{columns_ddl}, rejected_timestamp timestamp",
    )
