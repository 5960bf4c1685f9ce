import base64
import hashlib
import io
from pathlib import Path

import pytest
import zstandard

from tests.llm.corpus import generate_prose, with_conflicting_columns
from tests.support import at, collect_rows, create_df
from tillhouse.llm import queries, warc
from tillhouse.llm.seekable import FrameReader
from tillhouse.llm.warc_records import format_record, parse_record
from tillhouse.operators import joins

SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including adversarial inputs that target WARC record framing.
PAGES = [
    (5, "https://a.test/5", "<p>copy</p>"),
    (2, "https://a.test/ü 2\r\nWARC-Type: forged", "<p>copy</p>"),
    (9, None, "<p>copy</p>"),
    (None, "https://a.test/no-id", "<p>copy</p>"),
    (3, "https://a.test/3", None),
    (4, "", ""),
    (6, "https://a.test/6", "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (7, "https://a.test/7", "twice"),
    (7, "https://a.test/7", "twice"),
    (8, "https://a.test/8", generate_prose(0, 50_000)),
    *[
        (page_id, f"https://b.test/{page_id}", generate_prose(page_id, 100))
        for page_id in range(10, 60)
    ],
]


def expected_records(pages):
    first_id_by_html = {}
    for page_id, _, html in sorted(
        (page for page in pages if page[0] is not None), key=lambda page: page[0]
    ):
        first_id_by_html.setdefault(html or "", page_id)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = first_id_by_html[html or ""]
        record_fields = (
            ("response", None, payload)
            if original_id == page_id
            else ("revisit", original_id, None)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *record_fields


def write(spark, archive_dir, pages=PAGES):
    pages_df = with_conflicting_columns(create_df(spark, SCHEMA, pages)).coalesce(2)
    return warc.write_archive(
        pages_df,
        str(archive_dir),
        at("2026-01-01"),
        frame_bytes=4000,
        bundle_bytes=6000,
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "crawl é"
    write(spark, archive_dir)
    return archive_dir


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_round_trip_ignores_partial_output_from_failed_task(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    write(spark, tmp_path)
    (tmp_path / "bundles" / "unfinished.warc.zst").write_bytes(b"\x28\xb5")
    records_df = warc.read_archive(spark, str(tmp_path))
    actual_df = records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert sorted(collect_rows(actual_df), key=repr) == sorted(
        expected_records(PAGES), key=repr
    )


def test_index_locates_records_in_standard_zstd_frames(spark, archive):
    index_rows = warc.read_index(spark, str(archive)).collect()
    assert (
        len({row.bundle for row in index_rows}) > 2
        and max(row.frame for row in index_rows) > 1
    )
    for row in index_rows:
        compressed = Path(archive, "bundles", row.bundle).read_bytes()
        reader = FrameReader(io.BytesIO(compressed))
        record = reader.read(row.frame)[row.offset : row.offset + row.length]
        assert parse_record(record, 0)["record_id"] == row.record_id
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(compressed, read_across_frames=True)
            .read()
        )
        assert decompressed == b"".join(map(reader.read, range(reader.frames)))


def test_revisit_record_references_original_response(spark, archive):
    lookup_df = (
        warc.read_archive(spark, str(archive))
        .filter("page_id = 9")
        .selectExpr("refers_to_record AS record_id")
    )
    (response,) = warc.read_archive(spark, str(archive), lookup_df).collect()
    assert (response.page_id, response.payload) == (2, b"<p>copy</p>")
    assert response.url == "https://a.test/%C3%BC%202%0D%0AWARC-Type:%20forged"


def test_detects_corrupt_payload_and_missing_seek_table():
    _, record = format_record(
        {"page_id": 1, "url": "u", "payload": b"intact", "original": None}, "2026-01-01"
    )
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"intact", b"broken"), 0)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(zstandard.compress(record)))


def test_empty_archive_round_trip(spark, tmp_path):
    write(spark, tmp_path, [])
    assert warc.read_archive(spark, str(tmp_path)).isEmpty()


def test_query_reads_back_every_page(spark, medium_data):
    pages = collect_rows(queries.read_table(spark, medium_data, "pages"))
    result_df = queries.archived_pages(spark, medium_data).drop("record_id")
    assert collect_rows(result_df) == [
        record[:-1] for record in expected_records(pages)
    ]
