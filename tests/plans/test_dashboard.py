import pytest

from tests import builders as build
from tests.builders import day
from tests.support import rows
from tillwise import schema
from tillwise.plans.dashboard import DATASETS, refresh_dashboard
from tillwise.plans.loading import bootstrap_if_empty
from tillwise.plans.publishing import publish_sales_fact
from tillwise.plans.risk import ANOMALY_REPORT
from tillwise.queries.index import all_queries
from tillwise.queries.requests import report
from tillwise.queries.statements import statement
from tillwise.sources.files import read_shop
from tillwise.sources.warehouse import Warehouse

TODAY = day("2025-06-18")
UNFILTERED = (
    "lifecycle_distribution",
    "lifecycle_reasons",
    "top_products",
    "live_panel",
)


@pytest.fixture(params=["files", "published fact"])
def source(request, spark, awkward_dir, tmp_path) -> str:
    if request.param == "files":
        return awkward_dir
    source_warehouse = Warehouse(spark, tmp_path / "stored")
    bootstrap_if_empty(source_warehouse, read_shop(spark, awkward_dir))
    publish_sales_fact(source_warehouse)
    return source_warehouse.root


def test_rerun_with_no_matching_rows_empties_filtered_datasets_and_preserves_schemas(
    spark, warehouse, tmp_path
):
    records = [
        [build.customer(1)],
        [build.product(1)],
        [build.order(1)],
        [build.line(key) for key in range(60)],
    ]
    source = build.write_tables(
        tmp_path / "source", dict(zip(schema.SHOP_TABLES, records))
    )
    refresh_dashboard(spark, source, warehouse.root, TODAY)
    expected_dtypes = {
        name: warehouse.read(name).dtypes for name in [*DATASETS, ANOMALY_REPORT]
    }
    totals = refresh_dashboard(spark, source, warehouse.root, TODAY, regions=[])
    assert {
        name: warehouse.read(name).dtypes for name in warehouse.snapshot().tables()
    } == expected_dtypes
    assert {name for name, count, _ in rows(totals) if count} == {
        *UNFILTERED,
        "financial_kpis",
    }
    assert totals.count() == 13


def filtered_statement(name: str, condition: str) -> str:
    return statement(name, sales=f"FROM ({statement('sales')}) WHERE {condition}")


@pytest.mark.parametrize(
    ("name", "parameters", "complaint"),
    [
        ("profits", {}, "no report 'profits'"),
        ("top_products", {"k": 0}, "k must be a positive"),
        ("monthly_trend", {"start": "2024-13-01"}, "start must be a date"),
        ("monthly_trend", {"regions": "Sul"}, "regions must be a list"),
    ],
)
def test_rejects_malformed_report_request(
    spark, single_row_dir, name, parameters, complaint
):
    with pytest.raises(ValueError, match=complaint):
        report(spark, single_row_dir, name, **parameters)
