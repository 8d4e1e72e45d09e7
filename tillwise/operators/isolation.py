"""Isolation Forests on Spark: one forest per value of a ``model`` column, all fitted and applied in the same pass.

The input is a table of *points*: ``model``, the feature columns, and ``weight``, the number of rows that have exactly
those features. Using distinct points keeps the full table out of the Python workers and makes the result independent
of that table's physical layout.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tillwise.functions.draws import DEFAULT_SEED, uniform
from tillwise.operators.isolation_trees import build_trees, score
from tillwise.operators.quantiles import exact_quantile
from tillwise.sources.scratch import materialize

_TREE_ARRAYS = ("feature", "cut", "share")
_FOREST_SCHEMA = (
    "model string, feature array<tinyint>, cut array<double>, share array<double>"
)
_POINTS_PER_SHARD = 50_000


@dataclass(frozen=True)
class IsolationForest:
    """An Isolation Forest estimator. Models with fewer than ``min_rows`` rows are neither fitted nor scored."""

    features: tuple[str, ...]
    trees: int = 100
    sample_size: int = 256
    contamination: float = 0.01
    min_rows: int = 51
    seed: int = DEFAULT_SEED

    @property
    def normal_share(self) -> float:
        """The score quantile above which a point is an anomaly."""
        return round(1 - self.contamination, 12)

    def fit(self, points: DataFrame) -> FittedForests:
        """Fit one forest per model and score the training points. ``points`` is scanned three times."""
        model_sizes = points.groupBy("model").agg(
            F.sum("weight").alias("_rows"),
            ceil(count("*") / _POINTS_PER_SHARD).alias("_shards"),
        )
        model_sizes = materialize(
            model_sizes.filter(col("_rows") >= max(self.min_rows, 2))
        )
        samples_by_model = self._pool(points.join(model_sizes, "model")).groupBy(
            "model"
        )
        forests = materialize(
            samples_by_model.applyInArrow(self._grower(), _FOREST_SCHEMA)
        )
        scored_df = materialize(self._score(points, forests, model_sizes))
        thresholds = exact_quantile(
            scored_df, "score", self.normal_share, by=["model"], weight="weight"
        )
        return FittedForests(
            forests,
            scored_df,
            materialize(thresholds.select("model", col("quantile").alias("threshold"))),
        )

    def fit_and_score(self, points: DataFrame) -> DataFrame:
        """Return the points with the same ``score`` as ``fit``, assuming they all belong to one model.

        A single model's row count, sample and forest are small, so they are collected to the driver.
        """
        row_count = points.agg(F.sum("weight")).first()[0] or 0
        if row_count < max(self.min_rows, 2):
            return points.limit(0).withColumn("score", lit(0.0))
        forest = self._grower()(
            self._pool(points.withColumn("_rows", lit(row_count))).toArrow()
        ).to_pylist()[0]
        return materialize(points.withColumn("score", self.score_with(forest)))

    def _feature_columns(self) -> list[Column]:
        return [
            col(feature).cast("double").alias(name)
            for feature, name in zip(self.features, self._input_names())
        ]

    def _input_names(self) -> list[str]:
        return [f"_x{index}" for index in range(len(self.features))]

    def _pool(self, points_with_counts: DataFrame) -> DataFrame:
        """Downsample each model to at most about ``trees * sample_size`` rows."""
        fraction = least(self.trees * self.sample_size / col("_rows"), lit(1.0))
        copies = floor(
            col("weight") * fraction
            + uniform(self.seed, "forest", *self._feature_columns())
        )
        return points_with_counts.select(
            "model", *self._feature_columns(), copies.alias("copies")
        ).filter("copies > 0")

    def _grower(self) -> Callable[[pa.Table], pa.Table]:
        """Return a function that fits a forest to one model's sample and can be serialized to executors."""
        input_names = self._input_names()
        num_trees = self.trees
        sample_size = self.sample_size
        seed = self.seed

        def fit_forest(sample: pa.Table) -> pa.Table:
            sample = sample.sort_by([(name, "ascending") for name in input_names])
            distinct_points = np.column_stack(
                [sample[name].to_numpy() for name in input_names]
            )
            arrays = build_trees(
                np.repeat(distinct_points, sample["copies"].to_numpy(), axis=0),
                num_trees,
                sample_size,
                seed,
            )
            return pa.table(
                {
                    "model": sample["model"][:1],
                    **{name: [array] for name, array in arrays.items()},
                }
            )

        return fit_forest

    def _score(
        self, points: DataFrame, forests: DataFrame, model_sizes: DataFrame
    ) -> DataFrame:
        """Score points in shards, replicating each forest to its model's shards to scale to any number of models."""
        input_names = self._input_names()
        columns = points.columns
        shard_id = pmod(xxhash64(*self.features), "_shards").alias("_shard")
        sharded_points = points.join(model_sizes, "model").select(
            *columns, *self._feature_columns(), shard_id
        )
        shards = model_sizes.selectExpr(
            "model AS _model", "explode(sequence(0, _shards - 1)) AS _shard"
        )
        replicated_forests = forests.join(shards, expr("model = _model")).select(
            "_model", "_shard", *_TREE_ARRAYS
        )

        def score_shard(shard: pa.Table, forest: pa.Table) -> pa.Table:
            arrays = [forest[name][0].values.to_numpy() for name in _TREE_ARRAYS]
            scores = score(
                np.column_stack([shard[name].to_numpy() for name in input_names]),
                *arrays,
            )
            return shard.select(columns).append_column("score", pa.array(scores))

        schema = StructType([*points.schema, StructField("score", DoubleType())])
        shards_with_forest = sharded_points.groupBy("model", "_shard").cogroup(
            replicated_forests.groupBy("_model", "_shard")
        )
        return shards_with_forest.applyInArrow(score_shard, schema)

    def score_with(self, forest: Row | dict) -> Column:
        """Score each row with one collected forest (under 0.5 MB by default). Also works on streaming DataFrames."""
        arrays = [np.array(forest[name]) for name in _TREE_ARRAYS]

        @arrow_udf("double")
        def isolation_score(*columns: pa.Array) -> pa.Array:
            return pa.array(
                score(
                    np.column_stack([column.to_numpy(False) for column in columns]),
                    *arrays,
                )
            )

        return isolation_score(*self._feature_columns())


@dataclass(frozen=True)
class FittedForests:
    """The result of ``IsolationForest.fit``.

    ``forests`` and ``thresholds`` have one row per model. At most a ``contamination`` fraction of a model's rows score
    above its threshold. ``scored`` holds the points with their ``score``.
    """

    forests: DataFrame
    scored: DataFrame
    thresholds: DataFrame
