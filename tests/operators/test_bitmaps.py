import random

from pyspark.sql import functions as F
from pyspark.sql.functions import bitmap_count

from tests.support import rows
from tillwise.operators import bitmaps
from tillwise.sources.warehouse import merge_rows_by_key


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "id long")


def test_merged_bitmaps_match_set_union(spark):
    rng = random.Random(2)
    boundary_ids = [-(2**63), -32769, -32768, -1, 0, 7, 8, 32767, 32768, 2**63 - 1]
    all_ids = [*boundary_ids, *rng.sample(range(-70_000, 70_000), 3000)]
    left_ids = [*boundary_ids[::2], *rng.sample(all_ids, 900), None]
    right_ids = rng.sample(all_ids, 900) * 2
    left_df, right_df = (
        bitmaps.to_bitmaps(ids(spark, values), "id") for values in (left_ids, right_ids)
    )
    merged_df = merge_rows_by_key(left_df.union(right_df), bitmaps.BITMAP_UNION_AGG)
    members = {*left_ids, *right_ids} - {None}
    assert merged_df.agg(F.sum(bitmap_count("bitmap"))).first()[0] == len(members)
    non_members = sorted((value,) for value in all_ids if value not in members)
    assert rows(bitmaps.not_among(ids(spark, all_ids), "id", merged_df)) == non_members
    assert rows(bitmaps.among(ids(spark, {*all_ids, None}), "id", merged_df)) == [
        (value,) for value in sorted(members)
    ]
