from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import builders as build
from tests.awkward import generate_edge_case_tables
from tillwise import schema
from tillwise.session import build_session
from tillwise.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_dir_from_env(env_var: str, contents: str) -> Path:
    if not os.environ.get(env_var):
        pytest.fail(
            f"Set the environment variable {env_var} to the folder that holds {contents}.",
            pytrace=False,
        )
    return Path(os.environ[env_var])


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(get_dir_from_env("TEST_DATA_DIR", "sf0.01") / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(get_dir_from_env("TEST_DATA_DIR", "sf0.001") / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return build.write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return build.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def single_row_dir(tmp_path_factory) -> str:
    records = [
        *(
            builder(1)
            for builder in (build.customer, build.product, build.order, build.line)
        ),
        *(
            builder(1)
            for builder in (
                build.raw_customer,
                build.raw_product,
                build.raw_order,
                build.raw_line,
            )
        ),
        build.feed_line(1),
        build.update(1, 1),
        build.delete_request(1, order_id=1),
        build.event(1, "viral", "2024-01-01", "2024-01-02"),
    ]
    tables = {
        table: [record] for table, record in zip(schema.SCHEMAS, records, strict=True)
    }
    return build.write_tables(tmp_path_factory.mktemp("single"), tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
