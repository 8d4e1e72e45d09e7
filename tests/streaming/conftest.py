import pytest

from tests.streaming.inbox import Inbox
from tests.support import settings


@pytest.fixture(autouse=True, scope="module")
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "inbox")
