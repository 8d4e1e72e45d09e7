import json

import pytest

from tests import builders as build
from tillwise.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: object) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_warehouse_lifecycle_from_initial_load_to_delete(run, single_row_dir, tmp_path):
    assert "loaded" in run("refresh", single_row_dir, tmp_path, "--today", "2024-01-01")
    run("bootstrap", single_row_dir, tmp_path)
    assert "appended" in run(
        "append", single_row_dir, tmp_path, "--delivery-id", "second"
    )
    assert "400.00" in run("query", "financial_kpis", tmp_path)
    assert "unchanged" in run("merge-orders", single_row_dir, tmp_path)
    assert "unchanged" in run("upsert-catalog", single_row_dir, tmp_path)
    assert "200.00" in run("preview-delete", single_row_dir, tmp_path)
    assert "cascade" in run("delete", single_row_dir, tmp_path)
    assert "order 2" in run(
        "sql", tmp_path, "SELECT concat('order ', min(id)) FROM shop_orders"
    )
    assert set(run("folders", tmp_path).split()).isdisjoint(
        run("folders", tmp_path, "--unused").split()
    )


def test_correction_propagates_to_live_panel_after_reorganize(
    run, warehouse, single_row_dir, tmp_path
):
    changes_dir = build.write_tables(
        tmp_path / "changes", {"order_updates": [build.update(1, 1, status="Returned")]}
    )
    today_args = ("--today", "2024-01-01")
    run("bootstrap", single_row_dir, warehouse.root)
    run("publish", "metrics", warehouse.root, *today_args)
    run("reorganize", warehouse.root)
    assert "200.00" in run("query", "live_panel", warehouse.root, *today_args)
    assert "-200.00" in run("correct", changes_dir, warehouse.root, *today_args)
    assert "200.00" not in run("query", "live_panel", warehouse.root, *today_args)


@pytest.mark.parametrize(
    "table",
    ["fact", "mart", "metrics", "links", "audit", "sketches", "anomalies", "churn"],
)
def test_publish(run, warehouse, single_row_dir, table):
    run("bootstrap", single_row_dir, warehouse.root)
    run("publish", table, warehouse.root, "--today", "2024-06-01")
    assert len(warehouse.snapshot().tables()) > 4


@pytest.mark.parametrize(
    "job",
    [
        *(
            "daily-revenue",
            "daily-distinct",
            "customer-rfm",
            "leaderboard",
            "region-revenue",
            "metrics",
        ),
        *("ingest", "late-lines", "product-pairs", "anomalies", "revised-revenue"),
    ],
)
def test_stream(run, warehouse, single_row_dir, job):
    run("bootstrap", single_row_dir, warehouse.root)
    run("stream", job, single_row_dir, warehouse.root)
    assert len(warehouse.snapshot().marks) == 1


def test_dashboard(run, single_row_dir, tmp_path):
    assert "financial_kpis" in run(
        "dashboard",
        single_row_dir,
        tmp_path,
        "--start",
        "2024-01-01",
        "--regions",
        "Sudeste",
    )


def test_report_accepts_only_supported_parameters(run, capsys, single_row_dir):
    assert "200.00" in run(
        "query",
        "monthly_trend",
        single_row_dir,
        "--end",
        "2024-01-01",
        "--regions",
        "Sudeste",
    )
    assert "200.00" not in run(
        "query", "monthly_trend", single_row_dir, "--regions", "Sul"
    )
    assert "200.00" in run(
        "query",
        "live_panel",
        single_row_dir,
        "--today",
        "2024-01-01",
        "--regions",
        "Sul",
    )
    assert "Product 1" in run(
        "query", "lifecycle_stage_catalog", single_row_dir, "--stage", "Stable"
    )
    assert main(["query", "monthly_trend", single_row_dir, "--k", "3"]) == 1
    assert "monthly_trend does not take k" in capsys.readouterr().err


def test_history_and_sync(run, warehouse, single_row_dir):
    run("bootstrap", single_row_dir, warehouse.root)
    assert "true" in run("history", single_row_dir, warehouse.root)
    assert "sales_fact" in run("sync", single_row_dir, warehouse.root)


def test_report_exports_to_csv(run, single_row_dir, tmp_path):
    run(
        "query",
        "monthly_trend",
        single_row_dir,
        "--output",
        tmp_path / "trend",
        "--output-format",
        "csv",
    )
    (file,) = (tmp_path / "trend").glob("*.csv")
    assert file.read_text() == "year_month,revenue,profit\n2024-01,200.00,100.00\n"


def test_missing_table_prints_error_and_exits_nonzero(spark, capsys, tmp_path):
    assert main(["query", "late_deliveries", str(tmp_path)]) == 1
    assert capsys.readouterr().err.startswith("tillwise: Table shop_orders is missing")


def test_help_lists_reports(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "cohort_retention" in capsys.readouterr().out
