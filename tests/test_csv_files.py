"""Tests for reading CSV files from the landing zone. The malformed files are synthetic."""

import gzip

import pytest

from tests.shop import HEADERS, write_file
from tests.support import at, final_plan, collect_rows
from tillhouse.feeds import FEEDS, PAYMENTS, PRODUCTS
from tillhouse.quality.deliveries import check_folder
from tillhouse.session import settings
from tillhouse.sources.csv_files import (
    get_feed_folders,
    read_feed_lines,
    read_csv_batch,
)
from tillhouse.sources.inputs import read_raw
from tillhouse.sources.intake import Intake

HEADER = HEADERS["payments"]


def read(spark, landing_dir, feed):
    return read_csv_batch(
        read_feed_lines(spark, {feed.name: str(landing_dir / feed.name)})
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_file(
        tmp_path,
        "products/a.csv",
        f"\N{BYTE ORDER MARK}\r\n  \r\n{HEADERS['products']}\r\nP1, A ,\"\",1\r\n",
    )
    reordered_csv = (
        'price,note,"category",product_name,product_id,price\n2,n,c,B,P2,9,9'
    )
    write_file(tmp_path, "products/x y/b+%20é.csv", reordered_csv)
    write_file(
        tmp_path, "products/renamed.csv", "id,product_name,category,price\nP3,C,c,3"
    )
    write_file(
        tmp_path,
        "products/late header.csv",
        f"P4,D,c,4\n{HEADERS['products']}\nP5,E,c,5",
    )
    write_file(
        tmp_path, "products/uploading.csv.tmp", f"{HEADERS['products']}\nP6,F,c,6"
    )
    batch = read(spark, tmp_path, PRODUCTS)
    assert collect_rows(batch.rows(PRODUCTS)) == [
        ("P1", " A ", None, "1", None, "products/a.csv", at("2026-06-01")),
        ("P2", "B", "c", "2", None, "products/x y/b+%20é.csv", at("2026-06-01")),
    ]
    skipped_df = batch.skipped_files().select("file_path")
    assert collect_rows(skipped_df) == [
        ("products/late header.csv",),
        ("products/renamed.csv",),
    ]


@pytest.mark.parametrize(
    ("max_broadcast_bytes", "join"), [(400, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_join_is_used_only_for_uncommon_headers(
    spark, tmp_path, monkeypatch, max_broadcast_bytes, join
):
    monkeypatch.setattr(
        "tillhouse.operators.joins.MAX_BROADCAST_BYTES", max_broadcast_bytes
    )
    expected = [(f"Y{n}", "O1", "SUCCESS", "CARD") for n in range(10)]
    for row in expected[1:]:
        write_file(
            tmp_path,
            f"payments/{row[0]}.csv",
            f"{','.join(PAYMENTS.columns[::-1])}\n{','.join(row[::-1])}",
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Exchange" not in final_plan(
            read(spark, tmp_path, PAYMENTS).rows(PAYMENTS)
        )
        write_file(
            tmp_path, "payments/uncommon.csv", f"{HEADER}\n{','.join(expected[0])}"
        )
        write_file(
            tmp_path,
            "payments/headless.csv",
            "Y98,O1,SUCCESS,CARD\nY99,O1,SUCCESS,CARD",
        )
        payments_df = (
            read(spark, tmp_path, PAYMENTS).rows(PAYMENTS).select(*PAYMENTS.columns)
        )
        assert join in final_plan(payments_df)
        assert collect_rows(payments_df) == expected


def test_large_file_is_split_across_partitions_and_keeps_repeated_headers(
    spark, tmp_path
):
    rows = [
        PAYMENTS.columns if n % 400 == 0 else (f"Y{n}", "O1", "SUCCESS", "CARD")
        for n in range(2000)
    ]
    lines = [*[" "] * 5000, *(",".join(row[::-1]) for row in [PAYMENTS.columns, *rows])]
    write_file(tmp_path, "payments/big.csv", "\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        batch = read(spark, tmp_path, PAYMENTS)
        assert batch.lines.select("offset").distinct().count() > 5
        assert collect_rows(batch.rows(PAYMENTS).select(*PAYMENTS.columns)) == sorted(
            rows
        )


def test_spark_csv_archives_round_trip_losslessly(spark, awkward_data, tmp_path):
    feed_folders = get_feed_folders(str(tmp_path))
    for feed in FEEDS:
        read_raw(spark, awkward_data, feed).write.csv(
            feed_folders[feed.name],
            header=True,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        )
    batch = read_csv_batch(read_feed_lines(spark, feed_folders))
    for feed in FEEDS:
        assert collect_rows(batch.rows(feed, archived=True)) == collect_rows(
            read_raw(spark, awkward_data, feed)
        )


def test_check_folder_reports_validation_status_for_every_file(spark, tmp_path):
    cases = {
        "payments/a ragged.csv": (f"{HEADER}\na,b,c,d\na,b\na,b,c,d,e\n", "ok", 3, 2),
        "payments/b.csv": (f"{HEADER},note", "drifted", 0, 0),
        "payments/c.csv": ("payment_id,order_id\na,b", "missing_columns", None, None),
        "payments/d.csv": ("", "empty", None, None),
        "payments/e.csv.tmp": (HEADER, "not_csv", None, None),
        "returns/f.csv": (HEADER, "unknown_feed", None, None),
    }
    for path, (content, *_) in cases.items():
        write_file(tmp_path, path, content)
    assert collect_rows(check_folder(spark, str(tmp_path))) == [
        (path, *expected) for path, (_, *expected) in cases.items()
    ]


@pytest.mark.parametrize("archived", [True, False])
def test_compressed_files_are_ingested_only_in_archive_mode(spark, tmp_path, archived):
    (tmp_path / "payments").mkdir()
    csv_text = f"{HEADER},source_file,arrived_at\nY1,O1,SUCCESS,CARD,payments/old.csv,2025-03-01T00:00:00Z"
    (tmp_path / "payments/a.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    intake = Intake(spark, str(tmp_path / "warehouse"))
    intake.ingest_folders({"payments": str(tmp_path / "payments")}, archived)
    expected_row = ("Y1", "O1", "SUCCESS", "CARD", "payments/old.csv", at("2025-03-01"))
    assert collect_rows(intake.tables()["payments"]) == (
        [expected_row] if archived else []
    )
    assert collect_rows(intake.skipped_files.read().select("verdict")) == (
        [] if archived else [("not_csv",)]
    )
