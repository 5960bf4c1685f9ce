"""Tests for ingestion on file arrival alongside manual loads, backlogs and interruptions, using synthetic data."""

import os

import pytest

from tests.shop import seed_landing_zone
from tests.support import at
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.csv_files import get_feed_folders, read_feed_lines
from tillhouse.sources.folders import Folder
from tillhouse.sources.intake import Intake


@pytest.fixture
def landing(tmp_path):
    return seed_landing_zone(tmp_path / "landing")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def read_landing_stream(spark, landing_dir, **options):
    return read_feed_lines(
        spark, get_feed_folders(str(landing_dir)), streaming=True, **options
    )


def test_retry_completes_partially_committed_batch(landing, warehouse, monkeypatch):
    allowed_moves = [Folder.move]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Folder, "move", lambda *args: allowed_moves.pop()(*args))
        warehouse.intake.ingest_folders(get_feed_folders(str(landing)))
    warehouse.intake.ingest_folders(get_feed_folders(str(landing)))
    assert [df.count() for df in warehouse.intake.tables().values()] == [5, 5, 9, 5, 5]


def test_concurrent_jobs_ingest_each_file_exactly_once(landing, warehouse, monkeypatch):
    original_accept = Intake._accept
    feed_folders = get_feed_folders(str(landing))

    def accept_after_concurrent_ingest(*args):
        monkeypatch.setattr(Intake, "_accept", original_accept)
        warehouse.intake.ingest_folders({"orders": feed_folders["orders"]})
        return original_accept(*args)

    monkeypatch.setattr(Intake, "_accept", accept_after_concurrent_ingest)
    warehouse.intake.ingest_folders(feed_folders)
    assert [df.count() for df in warehouse.intake.tables().values()] == [5, 5, 9, 5, 5]
