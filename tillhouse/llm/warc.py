"""WARC archives stored as seekable Zstandard bundles, with an index of record locations.

An archive is a directory containing ``bundles/*.warc.zst`` and the Parquet table ``index``. Each task attempt writes
uniquely named bundles, and Spark commits the index rows of only one attempt. Reads go through the index, so orphaned
files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.seekable import FrameReader, FrameWriter
from tillhouse.llm.warc_records import RECORD_SCHEMA, format_record, parse_record
from tillhouse.operators.joins import hash_table_bytes, size_aware_join
from tillhouse.operators.rows import repartition_by_keys
from tillhouse.session import materialize
from tillhouse.sources.folders import Folder

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_FRAMES_PER_READ = 16


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**30,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive, and return its index.

    Identical payloads are deduplicated: the page with the smallest id becomes a response record, and the others become
    revisit records that reference it. Duplicate rows produce duplicate records. A null html becomes an empty payload,
    a null url becomes ``about:blank``, and a page with a null id is never referenced. Frames and bundles roll over
    after the record that reaches their size limit, so records are never split. The index's ``offset`` is relative to
    the start of the decompressed ``frame``.

    ``folder`` must be on a filesystem that both Spark and PyArrow can access from every executor.
    """
    archive = Folder(pages.sparkSession, folder)
    uri = archive.uri
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_bundles(
            _build_frames(_iter_rows(batches), date, frame_bytes), uri, bundle_bytes
        )

    _resolve_duplicate_payloads(pages).mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    ).write.parquet(f"{archive.path}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records, or those whose ``record_id`` is in ``record_ids``, decompressing only the required frames.

    Revisit records have a null ``payload`` but include its size and digest. A corrupt frame or payload fails the read.
    Frame ranges are distributed across tasks, so even a single large bundle is read in parallel.
    """
    index = read_index(spark, folder)
    uri = Folder(spark, folder).uri
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "semi")
    locations = index.select(
        "bundle",
        "frame",
        "offset",
        F.expr(f"frame DIV {_FRAMES_PER_READ}").alias("run"),
    )
    locations = repartition_by_keys(locations, "bundle", "run").sortWithinPartitions(
        "bundle", "frame", "offset"
    )
    return locations.mapInArrow(
        lambda batches: _read_records(_iter_rows(batches), uri),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _resolve_duplicate_payloads(pages: DataFrame) -> DataFrame:
    """Detect duplicate payloads by digest and attach the ``original`` page to each duplicate.

    Payloads are shuffled only if the lookup table of duplicates is too large to broadcast.
    """
    payload = text_or_empty("html").cast("binary")
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("binary").alias("url"),
    )
    rows = pages.select(
        page.alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    first_page = F.min(F.when(F.isnotnull("page.page_id"), F.col("page")))
    digest_groups = rows.groupBy("content").agg(
        first_page.alias("original"), F.count("*").alias("copies")
    )
    duplicates = materialize(digest_groups.filter("copies > 1").drop("copies"))
    (size_bytes,) = duplicates.agg(hash_table_bytes("content", "original.url")).first()
    original = F.when(F.col("original") != F.col("page"), F.col("original"))
    return size_aware_join(rows, duplicates, "content", "left", size_bytes).select(
        "page.*", "payload", original.alias("original")
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _build_frames(
    pages: Iterable[dict], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list[dict]]]:
    content, entries = bytearray(), []
    for page in pages:
        record_id, record = format_record(page, date)
        entries.append(
            dict(
                record_id=record_id,
                page_id=page["page_id"],
                offset=len(content),
                length=len(record),
            )
        )
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundles(
    frames: Iterator[tuple[bytes, list[dict]]], uri: str, bundle_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, bundle_dir = _resolve_bundle_folder(uri)
    for first_frame in frames:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        filesystem.create_dir(bundle_dir)
        with filesystem.open_output_stream(
            f"{bundle_dir}/{bundle_name}", compression=None
        ) as file:
            writer = FrameWriter(file)
            for content, entries in chain([first_frame], frames):
                location = {"bundle": bundle_name, "frame": writer.add(content)}
                yield pa.RecordBatch.from_pylist(
                    [entry | location for entry in entries], INDEX_SCHEMA
                )
                if file.tell() >= bundle_bytes:
                    break
            writer.finish()


def _read_records(locations: Iterable[dict], uri: str) -> Iterator[pa.RecordBatch]:
    filesystem, bundle_dir = _resolve_bundle_folder(uri)
    for bundle_name, bundle_locations in groupby(locations, itemgetter("bundle")):
        with filesystem.open_input_file(f"{bundle_dir}/{bundle_name}") as file:
            reader = FrameReader(file)
            for frame_index, frame_locations in groupby(
                bundle_locations, itemgetter("frame")
            ):
                content = reader.read(frame_index)
                records = [
                    parse_record(content, location["offset"])
                    for location in frame_locations
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _resolve_bundle_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path of the archive's bundle directory.

    PyArrow uses ``s3`` for Hadoop's ``s3a`` scheme, and rejects characters that Hadoop leaves unescaped in local paths.
    """
    parsed_uri = urlsplit(f"{uri.rstrip('/')}/bundles")
    if parsed_uri.scheme == "file":
        return fs.LocalFileSystem(), unquote(parsed_uri.path)
    return fs.FileSystem.from_uri(
        parsed_uri._replace(scheme=parsed_uri.scheme.replace("s3a", "s3")).geturl()
    )
