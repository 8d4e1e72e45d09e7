"""Daily demand compared with a baseline of seasonality, growth and market events.

Large tables are aggregated to daily grain first, so all later steps are bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tillwise.functions.dates import is_weekend, years_since
from tillwise.functions.measures import safe_divide
from tillwise.functions.rules import lookup
from tillwise.functions.seasons import (
    EVENT_FACTORS,
    SEASONS,
    YEARLY_GROWTH,
    Season,
    growth_factor,
    season_factor,
    season_name,
)
from tillwise.operators.frames import create_values_df, scalar_subquery
from tillwise.operators.series import fill_gaps
from tillwise.sources.scratch import materialize

_BASE_TERM = "base"


def adjust_for_seasonality(
    daily_df: DataFrame, measure: str = "revenue", seasons: Sequence[Season] = SEASONS
) -> DataFrame:
    """Tag each day with its ``season`` and ``factor``, and divide the measure by that factor."""
    seasonal_df = daily_df.select(
        "order_date",
        season_name("order_date", seasons).alias("season"),
        season_factor("order_date", seasons).alias("factor"),
        measure,
    )
    return seasonal_df.withColumn(f"adjusted_{measure}", safe_divide(measure, "factor"))


def adjust_for_growth(
    daily_df: DataFrame,
    measure: str = "revenue",
    rate: float = YEARLY_GROWTH,
    start: date | None = None,
) -> DataFrame:
    """Divide the measure by the compound growth since ``start``, which defaults to 1 January of the earliest year."""
    start_date = (
        lit(start)
        if start
        else trunc(F.min("order_date").over(Window.partitionBy()), "year")
    )
    growth_df = daily_df.select(
        "order_date",
        measure,
        growth_factor(start_date, "order_date", rate).alias("growth_factor"),
    )
    return growth_df.withColumn(
        f"adjusted_{measure}", safe_divide(measure, "growth_factor")
    )


def _explode_event_days(events: DataFrame, days: DataFrame) -> DataFrame:
    """Explode events to one row per event and day, turning a range join into an equi-join on ``order_date``.

    Each interval is ``[start_date, end_date)``, clipped to the date range of ``days``.
    """
    intervals = events.dropna(subset=["start_date", "end_date"]).withColumns(
        {
            "first": greatest("start_date", scalar_subquery(days, F.min("order_date"))),
            "last": least(
                date_sub("end_date", 1), scalar_subquery(days, F.max("order_date"))
            ),
        }
    )
    offsets = when(
        col("first") <= col("last"), sequence(lit(0), datediff("last", "first"))
    )
    return intervals.withColumn("offset", explode(offsets)).select(
        "event_id",
        "kind",
        "start_date",
        date_add("first", col("offset")).alias("order_date"),
    )


def event_impact(
    daily_df: DataFrame, events: DataFrame, measure: str = "revenue"
) -> DataFrame:
    """Compare the measure's daily mean during each event with its mean on non-event days. Missing days count as 0."""
    days = materialize(fill_gaps(daily_df, "order_date", measure))
    event_days = _explode_event_days(events, days)
    mean = safe_divide(F.sum(measure), count("*"))
    by_event = event_days.join(days, "order_date").groupBy("event_id")
    event_stats = by_event.agg(count("*").alias("days"), mean.alias("event_mean"))
    comparison_df = events.join(event_stats, "event_id", "left").select(
        "event_id",
        "kind",
        zeroifnull("days").cast("int").alias("event_days"),
        "event_mean",
        scalar_subquery(days.join(event_days, "order_date", "left_anti"), mean).alias(
            "baseline_mean"
        ),
    )
    return comparison_df.withColumn("lift", safe_divide("event_mean", "baseline_mean"))


def daily_demand(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Count ``orders`` of any status for every day from the earliest order date (``first_day``) to the latest.

    ``event_id`` and ``kind`` identify the day's event. If events overlap, the earliest to start takes precedence.
    """
    counts = orders.groupBy("order_date").agg(count("*").alias("orders"))
    first_day = F.min("order_date").over(Window.partitionBy())
    days = materialize(
        fill_gaps(counts, "order_date", "orders").withColumn("first_day", first_day)
    )
    earliest_event = F.min(struct("start_date", "event_id", "kind")).alias("event")
    daily_events = (
        _explode_event_days(events, days).groupBy("order_date").agg(earliest_event)
    )
    return days.join(daily_events, "order_date", "left").select(
        *days.columns, "event.event_id", "event.kind"
    )


def demand_vs_baseline(
    demand: DataFrame,
    base: float | None = None,
    seasons: Sequence[Season] = SEASONS,
    rate: float = YEARLY_GROWTH,
    event_factors: Mapping[str, float] = EVENT_FACTORS,
) -> DataFrame:
    """Compare ``daily_demand`` with ``base`` multiplied by the assumed season, growth and event factors.

    By default, ``base`` is calibrated so that expected and actual order totals match. ``residual`` is the difference in
    Poisson standard deviations; a magnitude above about 3 indicates a day that the baseline does not explain.
    """
    factor = (
        season_factor("order_date", seasons)
        * growth_factor("first_day", "order_date", rate)
        * lookup("kind", event_factors, 1.0)
    )
    window = Window.partitionBy()
    base_volume = (
        safe_divide(F.sum("orders").over(window), F.sum("factor").over(window))
        if base is None
        else lit(base)
    )
    baseline_df = demand.withColumn("factor", factor).withColumn(
        "expected", base_volume * col("factor")
    )
    residual = safe_divide(col("orders") - col("expected"), sqrt("expected"))
    return baseline_df.select(
        "order_date", "orders", "event_id", "expected", residual.alias("residual")
    )


def fit_demand_factors(
    demand: DataFrame,
    seasons: Sequence[Season] = SEASONS,
    event_kinds: Sequence[str] = tuple(EVENT_FACTORS),
) -> DataFrame:
    """Estimate the factors that ``demand_vs_baseline`` assumes, using Poisson regression on ``daily_demand``.

    Returns each ``term`` with its ``active_days`` and ``factor``. A term with no orders on its active days has no
    finite coefficient, so its factor is null and both the term and those days are excluded from the fit.
    """
    terms = {
        _BASE_TERM: lit(1),
        "growth": years_since("first_day", "order_date"),
        "weekend": is_weekend("order_date"),
        **{season.name: season.covers("order_date") for season in seasons},
        **{kind: col("kind").eqNullSafe(kind) for kind in event_kinds},
    }
    design_matrix = materialize(
        demand.select(
            "orders", *(expr.cast("double").alias(term) for term, expr in terms.items())
        )
    )
    active_df = design_matrix.unpivot("orders", list(terms), "term", "value").filter(
        col("value") != 0
    )
    term_stats = (
        active_df.groupBy("term")
        .agg(count("*").alias("days"), F.sum("orders").alias("orders"))
        .collect()
    )

    for row in term_stats:
        if row.orders == 0:
            design_matrix = design_matrix.filter(col(row.term) == 0)
    estimable_terms = {row.term for row in term_stats if row.orders > 0}
    feature_terms = [
        term for term in terms if term in estimable_terms and term != _BASE_TERM
    ]
    coefficients = (
        _fit_poisson_coefficients(design_matrix, feature_terms)
        if estimable_terms
        else {}
    )
    return create_values_df(demand.sparkSession, "term", terms).select(
        "term",
        lookup("term", {row.term: row.days for row in term_stats}, 0)
        .cast("int")
        .alias("active_days"),
        exp(lookup("term", coefficients)).alias("factor"),
    )


def _fit_poisson_coefficients(
    design_matrix: DataFrame, terms: Sequence[str]
) -> dict[str, float]:
    if not terms:
        return {_BASE_TERM: design_matrix.agg(log(avg("orders"))).first()[0]}
    training_df = design_matrix.select(
        "orders", array_to_vector(array(*terms)).alias("features")
    )
    regression = GeneralizedLinearRegression(
        family="poisson", link="log", labelCol="orders", maxIter=100, tol=1e-8
    )
    model = regression.fit(training_df)
    return {
        _BASE_TERM: model.intercept,
        **dict(zip(terms, model.coefficients.toArray().tolist())),
    }
