"""Least-squares cubic fit of an evenly spaced series, computed from four moments.

The discrete Chebyshev polynomials are orthogonal on the points 0 to n - 1, so each coefficient is a single quotient and
no linear system has to be solved. A fit needs only the sums of y, y*x, y*x^2 and y*x^3. Spark can compute these as
aggregates or running totals for any number of series at once, and points where y is 0 can be omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

_MOMENTS = ("moment_0", "moment_1", "moment_2", "moment_3")


def moments(x: str, y: str, window: WindowSpec | None = None) -> list[Column]:
    """Return the four moments as aliased aggregates, or as window functions if ``window`` is given."""
    totals = [
        F.sum(col(y).cast("double") * F.pow(x, power)) for power in range(len(_MOMENTS))
    ]
    return [
        (total if window is None else total.over(window)).alias(name)
        for total, name in zip(totals, _MOMENTS)
    ]


def evaluate_cubic_fit(x: Column, num_points: Column) -> Column:
    """Evaluate the fit at ``x`` from the row's ``moments``, for a series of ``num_points`` values (at least 4)."""
    m0, m1, m2, m3 = map(col, _MOMENTS)
    n = num_points.cast("double")
    n2 = n * n
    centre = (n - 1) / 2

    centred_m1 = m1 - centre * m0
    centred_m2 = m2 - centre * (2 * m1 - centre * m0)
    centred_m3 = m3 - centre * (3 * m2 - centre * (3 * m1 - centre * m0))

    # With t = x - centre, the orthogonal basis is 1, t, t^2 - offset_2 and t^3 - offset_3*t.
    offset_2 = (n2 - 1) / 12
    offset_3 = (3 * n2 - 7) / 20
    norm_1 = n * offset_2
    norm_2 = norm_1 * (n2 - 4) / 15
    norm_3 = norm_2 * (n2 - 9) * 9 / 140

    t = x - centre
    return (
        m0 / n
        + centred_m1 / norm_1 * t
        + (centred_m2 - offset_2 * m0) / norm_2 * (t * t - offset_2)
        + (centred_m3 - offset_3 * centred_m1) / norm_3 * t * (t * t - offset_3)
    )
