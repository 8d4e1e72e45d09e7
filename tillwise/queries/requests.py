"""Run individual dashboard reports by name with user-supplied filters."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans.dashboard import DashboardRequest, build_dataset
from tillwise.queries.inputs import TODAY


def report(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: date | None = None,
    end: date | None = None,
    regions: Collection[str] | None = None,
    today: date = TODAY,
    k: int | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Build the named dashboard dataset. Raises ``ValueError`` for an unknown name or an invalid parameter."""
    return build_dataset(
        spark, data_dir, name, DashboardRequest(today, start, end, regions, k, stage)
    )
