import threading

import pytest

from tests.support import settings
from tillwise.queries.index import all_queries
from tillwise.session import borrowing, run_concurrently, apply_recommended_settings

SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"


def test_recommended_settings_apply_without_overriding_explicit_config(spark):
    assert (
        apply_recommended_settings(spark.newSession()).conf.get(SKEW_SETTING) == "true"
    )
    with settings(spark, {SKEW_SETTING: "false"}):
        assert apply_recommended_settings(spark).conf.get(SKEW_SETTING) == "false"


@pytest.mark.parametrize("name", ["rfm_segments", "stream_daily_revenue"])
def test_query_leaves_session_config_unchanged(spark, single_row_dir, name):
    session = spark.newSession()
    original_conf = session.conf.getAll
    all_queries()[name](session, single_row_dir).collect()
    assert session.conf.getAll == original_conf


def test_temporary_setting_is_restored_only_after_last_context_exits(spark):
    session = spark.newSession()
    with borrowing(session, {SKEW_SETTING: "true"}):
        with borrowing(session, {SKEW_SETTING: "true"}):
            pass
        assert session.conf.get(SKEW_SETTING) == "true"
    assert session.conf.get(SKEW_SETTING, None) is None


def test_actions_run_concurrently_and_return_results_in_order(spark):
    barrier = threading.Barrier(2, timeout=30)
    actions = [
        lambda size=size: (barrier.wait(), spark.range(size).count())[1]
        for size in (5, 3)
    ]
    assert run_concurrently(spark, actions) == [5, 3]


def test_failure_is_raised_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
