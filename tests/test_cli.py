"""End-to-end CLI tests, using synthetic customer data."""

from pathlib import Path

import pytest

from tests.shop import HEADERS, write_feed_batch, seed_landing_zone, write_file
from tests.support import collect_rows
from tillhouse.cli import QUERIES, STREAMS, main
from tillhouse.sources.inputs import read_input
from tillhouse.sources.tables import Snapshot
from tillhouse.streaming import customers, orders, payments, stock, triggers


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


@pytest.fixture(scope="module")
def ingested(spark, awkward_data, tmp_path_factory):
    """Create a warehouse with two batches ingested but not loaded, plus arrival notices in its raw layer."""
    landing_dir = seed_landing_zone(tmp_path_factory.mktemp("landing"))
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    for _ in range(2):
        main(["watch", str(landing_dir), str(warehouse_dir), "--ingest-only"])
        write_feed_batch(landing_dir, "orders", ["O1,C1,P1,3,2026-01-15"], "2026-06-02")
    read_input(spark, awkward_data, "arrival_notices").write.parquet(
        f"{warehouse_dir}/raw/arrival_notices.parquet"
    )
    return warehouse_dir


def test_load_query_and_report(run, awkward_data, tmp_path):
    landing_dir = seed_landing_zone(tmp_path / "landing")
    warehouse_dir = tmp_path / "warehouse"
    write_file(
        landing_dir,
        "customers/tiers.csv",
        f"{HEADERS['customers']},tier\nC99,Eve,eve@example.com,Ely,NV,F,gold",
    )
    write_file(landing_dir, "orders/renamed.csv", "id,quantity\nO99,1")
    write_file(landing_dir, "orders/shouted.CSV", HEADERS["orders"])
    assert "|drifted|1|" in run("check-files", landing_dir, tmp_path / "checks")
    run(
        "adopt-history",
        f"{awkward_data}/customer_history.parquet",
        warehouse_dir,
        "--repair",
    )
    load_output = run("load", landing_dir, warehouse_dir, "--run-time", "2026-06-01")
    assert "|products|5|2|1|2|PASS|" in load_output
    assert "skipped:2," in load_output
    assert "|C99|" in run(
        "sql", warehouse_dir, "SELECT customer_id FROM customers WHERE tier = 'gold'"
    )
    assert "|true|" in run(
        "sql",
        warehouse_dir,
        "SELECT count(*) = count(DISTINCT customer_id) FROM customers",
    )
    assert "|low_stock|3|6.0|" in run("report", warehouse_dir, tmp_path / "reports")
    assert "RECONCILIATION_FAILED" in run("alerts", warehouse_dir, tmp_path / "alerts")
    assert "|fact_orders|7|" in run("status", warehouse_dir)
    assert "|2026|1|1|1|1|1|20.0|" in run("status", warehouse_dir, "--of", "months")
    run("serve", warehouse_dir)
    assert "|fact_orders|7|6|7|" in run("status", warehouse_dir, "--of", "served")
    assert "dim_customer_scd2/write=v1-" in run("unused", warehouse_dir, "--keep", 1)


def test_ingested_files_are_listed_and_applied_to_fact_table(run, ingested, tmp_path):
    assert "|orders/2026-06-01/batch.csv|orders|2026-06-0100:00:00|9|2|" in run(
        "status", ingested, "--of", "files"
    )
    assert "applied:2" in run("update-fact", ingested, tmp_path)


def test_builtin_query_runs_on_ingested_tables(spark, run, ingested, tmp_path):
    assert "|172.0|" in run("query", "total_revenue", ingested / "raw", tmp_path)
    assert collect_rows(
        Snapshot.latest(spark, str(tmp_path)).read("total_revenue")
    ) == [(172.0,)]


def test_builtin_query_accepts_date_parameter_overrides(run, ingested, tmp_path):
    query_args = ("query", "unpaid_order_ageing", ingested / "raw", tmp_path)
    assert "|C9|future|" in run(*query_args)
    assert "|C9|0-30|" in run(*query_args, "--set", "today", "2026-03-01")
    with pytest.raises(SystemExit, match="it has: today"):
        run(*query_args, "--set", "tomorrow", "2026-03-01")


def test_reload_requires_ingested_data(run, ingested, tmp_path):
    assert "|orders|10|6|2|7|FAIL|" in run("reload", ingested)
    with pytest.raises(SystemExit, match="ingested no files"):
        run("reload", tmp_path)


def test_alerts_command_fails_for_missing_warehouse(run, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("alerts", tmp_path / "nowhere", tmp_path / "alerts")


@pytest.mark.parametrize(
    ("name", "read", "measure", "expected"),
    [
        ("clean_orders", orders.CLEAN_ORDERS.read, "sum(quantity)", 11),
        ("customer_versions", customers.CUSTOMER_VERSIONS.read, "count(*)", 3),
        ("daily_revenue", orders.daily_revenue, "sum(revenue)", 146.5),
        ("order_payments", payments.PAYMENT_MATCHES.read, "count(paid_at)", 2),
        ("low_stock", stock.LOW_STOCK.read, "count(*)", 2),
        ("load_requests", triggers.load_requests, "count(DISTINCT feed)", 5),
    ],
)
def test_stream_runs_on_ingested_tables(
    spark, run, ingested, tmp_path, name, read, measure, expected
):
    run("stream", name, ingested / "raw", tmp_path)
    assert (
        read(Snapshot.latest(spark, str(tmp_path))).selectExpr(measure).first()[0]
        == expected
    )


@pytest.mark.parametrize(("command", "jobs"), [("query", QUERIES), ("stream", STREAMS)])
def test_help_describes_every_job(capsys, command, jobs):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ in help_text for name, job in jobs.items()
    )


def test_documentation_lists_every_query():
    lines = (Path(__file__).parents[1] / "docs" / "queries.md").read_text().splitlines()
    assert [line.split("`")[1] for line in lines if line.startswith("| `")] == list(
        QUERIES
    )
