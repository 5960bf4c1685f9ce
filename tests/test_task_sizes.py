"""Tests that high-cardinality aggregations scale task count, rather than task size, as input grows."""

import shutil

import pytest
from pyspark.sql import SparkSession

from tests.support import data_folder
from tillhouse.feeds import FEEDS, ORDERS
from tillhouse.models import queries as models
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.session import clone_session, settings
from tillhouse.sources.inputs import input_path, read_raw

NUM_ORDER_FILES = 40
QUERIES = [
    reports.revenue_rollup,
    models.product_recommendations,
    quality.misspelled_keys,
    quality.orphan_keys,
    quality.unloaded_keys,
    quality.row_disposition,
]


@pytest.fixture(scope="module")
def many_files(tmp_path_factory):
    root = tmp_path_factory.mktemp("many")
    for feed in FEEDS:
        folder = root / f"raw_{feed.name}.parquet"
        folder.mkdir()
        for file_index in range(NUM_ORDER_FILES if feed is ORDERS else 1):
            shutil.copyfile(
                input_path(data_folder("sf0.001"), folder.stem),
                folder / f"{file_index}.parquet",
            )
    return str(root)


@pytest.mark.parametrize("query", QUERIES)
def test_partition_count_scales_with_input_without_changing_caller_session(
    spark, many_files, query
):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        original_conf = spark.conf.getAll
        query_session = query(spark, many_files).sparkSession
        assert spark.conf.getAll == original_conf
    assert (
        read_raw(query_session, many_files, ORDERS).rdd.getNumPartitions()
        >= NUM_ORDER_FILES / 2
    )
    assert (
        int(query_session.conf.get("spark.sql.shuffle.partitions")) >= NUM_ORDER_FILES
    )
    assert query_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_clone_session_preserves_builder_only_config(spark):
    source_session = SparkSession(
        spark.sparkContext,
        spark._jsparkSession.newSession(),
        {"spark.executor.memory": "3g"},
    )
    assert clone_session(source_session, {}).conf.get("spark.executor.memory") == "3g"
