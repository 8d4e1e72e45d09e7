"""Predict customer churn with logistic regression on purchase history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    floor,
    lit,
    log1p,
    when,
    zeroifnull,
)

from tillwise.functions.measures import safe_divide
from tillwise.operators.frames import create_values_df
from tillwise.operators.rfm import SegmentRules
from tillwise.sources.scratch import materialize

_FEATURE_COLUMNS = ("recency", "tenure", "orders", "orders_last_year")
_AUC_BINS = 100_000


def predict_churn(
    sold_orders: DataFrame,
    cutoff: date,
    horizon_days: int = SegmentRules.churn_days,
    past_periods: int = 4,
) -> DataFrame:
    """For each customer who purchased by ``cutoff``, predict the probability of no purchase in the next ``horizon_days``.

    The model is trained on ``past_periods`` earlier cutoffs whose labels were known by ``cutoff``; four 90-day periods
    average out seasonality. The period length equals the horizon, capped at half of the available history. Predictions
    are extrapolated to the full horizon by assuming that the odds of a purchase scale linearly with time.
    Sales after ``cutoff`` are used only for the ground-truth ``churned`` label.
    """
    purchases = materialize(sold_orders.select("customer_id", "order_date"))
    first_sale_date = purchases.agg(F.min("order_date")).first()[0] or cutoff
    period_days = min(horizon_days, max((cutoff - first_sale_date).days // 2, 1))
    cutoffs = [
        cutoff - timedelta(days=period_days * period)
        for period in range(1, past_periods + 1)
    ]
    model = _fit_churn_model(_build_customer_histories(purchases, cutoffs, period_days))

    predictions = model.transform(
        _build_customer_histories(purchases, [cutoff], horizon_days).withColumn(
            "features", _feature_vector()
        )
    )
    period_prob = vector_to_array(col("probability"))[1]
    horizon_prob = period_prob / (
        period_prob + (1 - period_prob) * horizon_days / period_days
    )
    return predictions.select(
        "customer_id", "recency", "churned", horizon_prob.alias("churn_probability")
    )


def _fit_churn_model(training_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model, collapsing identical rows into weighted examples so solver cost barely grows with customer count.

    One synthetic new customer is added per class (Laplace smoothing), so a model can be fitted on any history.
    """
    weighted_df = training_df.groupBy(
        *_FEATURE_COLUMNS, col("churned").cast("double").alias("label")
    ).count()
    prior_df = create_values_df(
        training_df.sparkSession, "label", [0.0, 1.0]
    ).selectExpr("0", "0", "1", "1", "label", "1")
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.001, maxIter=50, tol=1e-4
    )
    return estimator.fit(
        weighted_df.union(prior_df).withColumn("features", _feature_vector())
    )


def _build_customer_histories(
    sold_orders: DataFrame, cutoffs: Sequence[date], horizon_days: int
) -> DataFrame:
    """Compute point-in-time features and the ``churned`` label for each cutoff and customer."""
    exploded_df = sold_orders.select(
        "customer_id", "order_date", explode(lit(list(cutoffs))).alias("cutoff")
    )
    age_days = datediff("cutoff", "order_date")
    return (
        exploded_df.filter(age_days >= -horizon_days)
        .groupBy("cutoff", "customer_id")
        .agg(
            F.min(when(age_days >= 0, age_days)).alias("recency"),
            F.max(age_days).alias("tenure"),
            count_if(age_days >= 0).alias("orders"),
            count_if(age_days.between(0, 364)).alias("orders_last_year"),
            (F.min(age_days) >= 0).alias("churned"),
        )
        .filter(col("orders") > 0)
    )


def _feature_vector() -> Column:
    recency = col("recency")
    return array_to_vector(
        array(
            *map(log1p, _FEATURE_COLUMNS), recency / 365, recency / (col("tenure") + 1)
        )
    )


def evaluate_churn_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics comparing the output of ``predict_churn`` with actual outcomes.

    ``auc`` is the area under the ROC curve, with probabilities binned to five decimal places to bound the size of the
    global sort. ``brier`` is the mean squared error, and ``baseline_brier`` is the same score for a baseline that
    always predicts ``churn_rate``.
    """
    probability = col("churn_probability")
    churned = col("churned")
    bins_df = predictions.groupBy(floor(probability * _AUC_BINS).alias("step")).agg(
        count_if(churned).alias("gone"),
        count_if(~churned).alias("stayed"),
        F.sum(F.pow(probability - churned.cast("double"), 2)).alias("squared_error"),
    )
    negatives_below = F.sum("stayed").over(Window.orderBy("step")) - col("stayed") / 2
    num_churned = F.sum("gone")
    num_retained = F.sum("stayed")
    churn_rate = safe_divide(num_churned, num_churned + num_retained)
    return bins_df.withColumn("outranked", negatives_below).agg(
        zeroifnull(num_churned + num_retained).alias("customers"),
        churn_rate.alias("churn_rate"),
        safe_divide(
            F.sum(col("gone") * col("outranked")),
            num_churned.cast("double") * num_retained,
        ).alias("auc"),
        safe_divide(F.sum("squared_error"), num_churned + num_retained).alias("brier"),
        (churn_rate * (1 - churn_rate)).alias("baseline_brier"),
    )
