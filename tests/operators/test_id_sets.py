import pytest

from tests.support import rows
from tillwise.operators import id_sets

IDS = [None, -(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 63, 64, 2**63 - 1]


@pytest.mark.parametrize("max_words", [1, 100])
def test_id_set_filters_same_rows_with_and_without_broadcast(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(id_sets, "MAX_WORDS", max_words)
    df, members_df = (
        spark.createDataFrame([(key,) for key in keys], "key long")
        for keys in (IDS, IDS[::2] * 2)
    )
    id_set = id_sets.IdSet.packed(members_df)
    assert id_set.is_broadcast == (max_words == 100)
    assert [key for (key,) in rows(id_set.among(df, "key"))] == [
        -65,
        -1,
        1,
        32,
        63,
        63,
        2**63 - 1,
    ]
    assert [key for (key,) in rows(id_set.not_among(df, "key"))] == [
        None,
        -(2**63),
        -64,
        0,
        31,
        64,
    ]
