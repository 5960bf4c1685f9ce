"""Read landed CSV files, resolving columns from each file's own header.

Spark's CSV source applies one header to all files by position, which misreads a file with reordered
columns. This module reads files as *lines*, so a large file is split across many tasks. The first pass finds each
file's header. The second parses the lines and selects fields by name. Only files that differ from their
feed's most common header need a lookup, so even the lines of millions of files require no shuffle.

A lines DataFrame has the columns ``feed``, ``file_path``, ``arrived_at``, ``offset`` (the start of the
input split within the file) and ``line``. It can be batch or streaming.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import INGESTION_METADATA_COLUMNS, FEEDS, Feed
from tillhouse.functions.csv_text import field_value, split_fields
from tillhouse.operators.joins import hash_table_bytes, size_aware_join
from tillhouse.operators.rows import union_all
from tillhouse.session import materialize
from tillhouse.sources.folders import Folder

FILE_COLUMNS = ("feed", "file_path", "arrived_at")
FILE_VERDICTS_SCHEMA = (
    "feed string, file_path string, arrived_at timestamp, verdict string"
)
# Streams process a backlog in micro-batches of this size to limit the work lost on interruption.
BATCH_BYTES = 256 * 2**30

_ALREADY_INGESTED = "held"


def get_feed_folders(root: str) -> dict[str, str]:
    """Map each feed name to its default landing folder, ``<root>/<feed name>``."""
    return {feed.name: f"{root}/{feed.name}" for feed in FEEDS}


def extract_feed_name(file_path: Column) -> Column:
    """Extract the feed name from the first segment of a relative path."""
    return F.substring_index(file_path, "/", 1)


def is_feed_file(file_path: Column) -> Column:
    """Check whether a relative path points to a CSV file in a known feed's folder."""
    return file_path.endswith(".csv") & extract_feed_name(file_path).isin(
        [feed.name for feed in FEEDS]
    )


def read_feed_lines(
    spark: SparkSession,
    folders: Mapping[str, str],
    streaming: bool = False,
    batch_bytes: int = BATCH_BYTES,
    archived: bool = False,
) -> DataFrame:
    """Read the lines of all ``.csv`` files under each feed's folder, using modification time as ``arrived_at``.

    A streaming micro-batch contains whole files, up to about ``batch_bytes`` per feed. With ``archived``,
    compressed ``.csv.gz`` files are read as well.
    """
    file_glob = "*.{csv,csv.gz}" if archived else "*.csv"
    # By default a stream ignores files that are a week older than the newest one it has seen.
    stream_options = {"maxFileAge": "36500d", "maxBytesPerTrigger": batch_bytes}

    def read_lines(feed_name: str, folder: str) -> DataFrame:
        reader = spark.readStream.options(**stream_options) if streaming else spark.read
        df = reader.text(
            folder, lineSep="\n", pathGlobFilter=file_glob, recursiveFileLookup=True
        )
        offset = F.col("_metadata.file_block_start").alias("offset")
        return df.select(
            *_file_metadata_columns(feed_name, Folder(spark, folder)),
            offset,
            F.col("value").alias("line"),
        )

    return _drop_blank_lines(
        union_all(read_lines(name, folder) for name, folder in folders.items())
    )


def read_file_metadata(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Return ``FILE_COLUMNS`` for every non-empty file, regardless of extension, without opening any file."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return union_all(
        reader.load(folder).select(*_file_metadata_columns(name, Folder(spark, folder)))
        for name, folder in folders.items()
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List every ``file_path`` relative to ``root``. Uses Spark's file listing because scans skip empty files."""
    jvm = spark._jvm
    input_files = spark.read.text(root, recursiveFileLookup=True)._jdf.inputFiles()
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(input_files)
    uris = DataFrame(
        spark._jsparkSession.createDataset(
            paths, jvm.org.apache.spark.sql.Encoders.STRING()
        ),
        spark,
    )
    return uris.select(
        _relative_path(Folder(spark, root), F.col("value")).alias("file_path")
    )


def fill_missing_verdicts(files: DataFrame) -> DataFrame:
    """Fill in the ``verdict`` for files that ``validate_file_headers`` missed because no lines were read from them."""
    path = F.col("file_path")
    verdict = (
        F.when(~path.endswith(".csv"), "not_csv")
        .when(~is_feed_file(path), "unknown_feed")
        .otherwise("empty")
    )
    return files.withColumn("verdict", F.coalesce("verdict", verdict))


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode the feed files in a DataFrame of ``file_path``, ``arrived_at`` and ``content`` into lines."""
    path = F.col("file_path")
    lines = files.filter(is_feed_file(path)).select(
        extract_feed_name(path).alias("feed"),
        path,
        "arrived_at",
        F.lit(0).cast("long").alias("offset"),
        F.explode(
            F.split(F.regexp_replace("content", "^\N{BYTE ORDER MARK}", ""), "\n")
        ).alias("line"),
    )
    return _drop_blank_lines(lines)


def validate_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file in ``lines``, with its ``header``, column ``names`` and validation ``verdict``.

    The verdict is ``missing_columns`` if required columns are absent, ``drifted`` if the columns or their
    order differ from the expected schema, and otherwise ``ok``. ``positions`` maps each column name to its
    position in the file, and ``header_lines`` counts the lines that equal the header. Lines that don't
    contain the feed's key column name can't be a valid header, so they are collapsed before the shuffle.
    """

    def lookup_by_feed(get_value: Callable[[Feed], str]) -> Column:
        return F.coalesce(
            *[F.when(F.col("feed") == feed.name, get_value(feed)) for feed in FEEDS]
        )

    header_candidate = F.when(
        F.col("line").contains(lookup_by_feed(lambda feed: feed.key)), F.col("line")
    )
    headers = (
        lines.withColumn("row", F.monotonically_increasing_id())
        .groupBy(*FILE_COLUMNS, "offset", header_candidate.alias("header"))
        .agg(F.min("row").alias("row"), F.count("*").alias("copies"))
        .repartition("file_path")
        .groupBy(*FILE_COLUMNS, "header")
        .agg(
            F.min(F.struct("offset", "row")).alias("position"),
            F.sum("copies").alias("header_lines"),
        )
        .groupBy(*FILE_COLUMNS)
        .agg(F.min_by(F.struct("header", "header_lines"), "position").alias("first"))
        .select(*FILE_COLUMNS, "first.*")
        .withColumn(
            "names",
            F.transform(split_fields(F.coalesce("header", F.lit(""))), field_value),
        )
    )
    expected_columns = F.split(lookup_by_feed(lambda feed: ",".join(feed.columns)), ",")
    required_columns = F.split(
        lookup_by_feed(lambda feed: ",".join(feed.header_columns)), ","
    )
    distinct_names = F.array_distinct(F.array_compact("names"))
    positions = F.transform(
        distinct_names,
        lambda name: F.struct(name, F.array_position("names", name).cast("int")),
    )
    verdict = (
        F.when(F.size(F.array_except(required_columns, "names")) > 0, "missing_columns")
        .when(F.col("names") == expected_columns, "ok")
        .otherwise("drifted")
    )
    return headers.withColumns(
        {"positions": F.map_from_entries(positions), "verdict": verdict}
    )


@dataclass(frozen=True)
class FeedLayout:
    """The column layout of a feed's readable files.

    Attributes:
        header, positions: The most common header and its column positions, from ``validate_file_headers``.
        width: The maximum number of fields to parse per line, across all files.
        exception_bytes: The size of the lookup table of the feed's files with any other header, readable or not.
        names: All column names in the readable files.
    """

    header: str
    positions: Mapping[str, int]
    width: int
    exception_bytes: int
    names: Sequence[str]


@dataclass(frozen=True)
class CsvBatch:
    """A batch of CSV files: their lines, their validated headers, and the layout of each feed with a readable file."""

    lines: DataFrame
    headers: DataFrame
    layouts: Mapping[str, FeedLayout]

    def verdicts(self, files: DataFrame | None = None) -> DataFrame:
        """Return the verdict for each new file that has lines or is listed in ``files``."""
        verdicts_df = self.headers.select(*FILE_COLUMNS, "verdict")
        if files is not None:
            verdicts_df = fill_missing_verdicts(
                verdicts_df.join(files, list(FILE_COLUMNS), "full")
            )
        return verdicts_df.filter(F.col("verdict") != _ALREADY_INGESTED)

    def skipped_files(self, files: DataFrame | None = None) -> DataFrame:
        """Return the ``verdicts`` of unreadable files."""
        return self.verdicts(files).filter(~_is_readable())

    def widened(self, feed: Feed) -> Feed:
        """Return the feed with its schema extended by any extra columns in its readable files."""
        return (
            feed.with_columns(*self.layouts[feed.name].names)
            if feed.name in self.layouts
            else feed
        )

    def rows(self, feed: Feed, archived: bool = False) -> DataFrame:
        """Return a feed's raw rows. Missing fields are null; extra fields and unknown columns are ignored.

        ``archived`` files consolidate earlier files, whose names and arrival times would be lost by copying. These
        are read from the ``source_file`` and ``arrived_at`` columns, falling back to the archive file's metadata.
        """
        parsed_df = self._values(
            [feed], feed.columns + (INGESTION_METADATA_COLUMNS if archived else ())
        )
        source_file = F.col("file_path")
        arrived_at = F.col("arrived_at")
        if archived:
            source_file = F.coalesce("values.source_file", source_file)
            arrived_at = F.coalesce(
                F.col("values.arrived_at").try_cast("timestamp"), arrived_at
            )
        values = [F.col("values")[name].alias(name) for name in feed.columns]
        return parsed_df.select(
            *values, source_file.alias("source_file"), arrived_at.alias("arrived_at")
        )

    def all_rows(self) -> DataFrame:
        """Return the rows of all feeds with their file path and feed name. Other feeds' columns are null."""
        columns = list(dict.fromkeys(name for feed in FEEDS for name in feed.columns))
        return self._values(FEEDS, columns).select("file_path", "feed", "values.*")

    def _values(self, feeds: Sequence[Feed], columns: Sequence[str]) -> DataFrame:
        """Parse each data line of ``feeds`` into a ``values`` struct of ``columns``, keeping its file metadata."""
        layouts = {
            feed.name: self.layouts[feed.name]
            for feed in feeds
            if feed.name in self.layouts
        }
        if not layouts:
            null_struct = F.struct(
                *[F.lit(None).cast("string").alias(name) for name in columns]
            )
            return self.headers.limit(0).select(
                *FILE_COLUMNS, null_struct.alias("values")
            )
        lines = _with_fields(
            self._data_lines(layouts, columns),
            max(layout.width for layout in layouts.values()),
        )
        values = [
            F.nullif(
                F.try_element_at("fields", F.col("places")[index]), F.lit("")
            ).alias(name)
            for index, name in enumerate(columns)
        ]
        return lines.select(*FILE_COLUMNS, F.struct(*values).alias("values"))

    def _data_lines(
        self, layouts: Mapping[str, FeedLayout], columns: Sequence[str]
    ) -> DataFrame:
        """Return each data ``line`` of the readable files, with its file's column positions in ``places``."""

        def get_default_layout(feed_name: str) -> Column:
            default = layouts[feed_name]
            default_positions = F.lit(
                [default.positions.get(name) for name in columns]
            ).alias("places")
            return F.when(
                F.col("feed") == feed_name,
                F.struct(F.lit(default.header).alias("header"), default_positions),
            )

        lines, headers = (
            df.filter(F.col("feed").isin(*layouts)) for df in (self.lines, self.headers)
        )
        positions = F.array(*[F.col("positions")[name] for name in columns]).alias(
            "places"
        )
        layout = F.coalesce(*map(get_default_layout, layouts))
        if exception_bytes := sum(
            feed_layout.exception_bytes for feed_layout in layouts.values()
        ):
            # Unreadable files get a null header, so the filter below drops all of their lines.
            file_layout = F.struct(
                F.when(_is_readable(), F.col("header")).alias("header"), positions
            ).alias("own")
            overrides = headers.filter(
                ~F.col("header").eqNullSafe(layout["header"])
            ).select("file_path", file_layout)
            lines = size_aware_join(
                lines, overrides, "file_path", "left", exception_bytes
            )
            layout = F.coalesce("own", layout)

        # Row IDs are not stable across scans, so the header is matched by its text. Later lines with the same
        # text count as data and are added back.
        data_lines = lines.filter(F.col("line") != layout["header"])
        repeated_headers = F.explode(
            F.array_repeat("header", F.col("header_lines").cast("int") - 1)
        )
        return data_lines.select(
            *FILE_COLUMNS, "line", layout["places"].alias("places")
        ).union(
            headers.filter(_is_readable()).select(
                *FILE_COLUMNS, repeated_headers, positions
            )
        )


def read_csv_batch(
    lines: DataFrame, folder: str | None = None, ingested: DataFrame | None = None
) -> CsvBatch:
    """Validate every file's header and materialize the results in ``folder`` or a scratch folder.

    Files listed in ``ingested`` were already processed and produce neither rows nor verdicts.
    """
    headers = validate_file_headers(lines)
    if ingested is not None:
        flagged_df = headers.join(
            ingested.select(*FILE_COLUMNS, F.lit(_ALREADY_INGESTED).alias("held")),
            list(FILE_COLUMNS),
            "left",
        )
        updates = {
            "header": F.when(F.isnull("held"), F.col("header")),
            "verdict": F.coalesce("held", "verdict"),
        }
        headers = flagged_df.withColumns(updates).drop("held")
    headers = materialize(headers, folder)
    header_stats = headers.groupBy("feed", "header", "verdict").agg(
        F.first("positions").alias("positions"),
        hash_table_bytes("file_path", "header").alias("bytes"),
    )
    readable_bytes = F.when(_is_readable(), F.col("bytes"))
    feed_stats = header_stats.groupBy("feed").agg(
        F.max_by(F.struct("header", "positions"), readable_bytes).alias("usual"),
        F.max(F.array_max(F.map_values("positions"))).alias("width"),
        (F.sum("bytes") - F.max(readable_bytes)).alias("exception_bytes"),
        F.array_distinct(
            F.flatten(F.collect_set(F.when(_is_readable(), F.map_keys("positions"))))
        ).alias("names"),
    )
    layouts = {
        feed: FeedLayout(*default, *rest)
        for feed, default, *rest in feed_stats.collect()
        if default
    }
    return CsvBatch(lines, headers, layouts)


def _with_fields(lines: DataFrame, num_fields: int) -> DataFrame:
    """Add a ``fields`` array. Only lines with a quote need the CSV parser; the rest are split on commas."""
    schema = ", ".join(f"field_{index} string" for index in range(num_fields))
    has_quote = F.col("line").contains('"')
    parsed_df = lines.withColumn(
        "quoted", F.when(has_quote, F.from_csv("line", schema))
    )
    return parsed_df.withColumn(
        "fields", F.when(has_quote, F.array("quoted.*")).otherwise(F.split("line", ","))
    )


def _is_readable() -> Column:
    return F.col("verdict").isin("ok", "drifted")


def _file_metadata_columns(feed_name: str, folder: Folder) -> list[Column]:
    return [
        F.lit(feed_name).alias("feed"),
        F.concat(
            F.lit(f"{feed_name}/"), _relative_path(folder, F.col("_metadata.file_path"))
        ).alias("file_path"),
        F.col("_metadata.file_modification_time").alias(
            "arrived_at", metadata={"source": "file"}
        ),
    ]


def _relative_path(folder: Folder, uri: Column) -> Column:
    prefix = f"{urlparse(folder.uri).path.rstrip('/')}/"
    encoded = F.substr(uri, F.instr(uri, prefix) + len(prefix))
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    # Spark infers that this coalesce is non-nullable. Otherwise the join's null check would recompute each path.
    return F.coalesce(F.when(uri.contains("%"), decoded), encoded)


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    line_without_cr = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
    return lines.filter(~F.ltrim(line).isin("", "\r")).withColumn(
        "line", F.coalesce(line_without_cr, line)
    )
