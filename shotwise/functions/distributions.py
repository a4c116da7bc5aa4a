"""Tail probabilities for significance tests. Spark has no built-in equivalent."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import udf

# Above this many degrees of freedom, the log-gamma differences lose more precision than the normal approximation.
_NORMAL_APPROX_DOF = 200_000


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Evaluate the regularised incomplete beta function using its continued fraction expansion."""
    if x == 0:
        return 0.0
    if x > (a + 1) / (a + b + 2):
        return 1 - _incomplete_beta(b, a, one_minus_x, x)
    fraction = 1.0
    for m in range(100 + 2 * math.isqrt(int(a + b)), 0, -1):
        even_term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd_term = (
            -(a + m - 1) * (a + b + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
        )
        fraction = 1 + odd_term / (1 + even_term / fraction)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / (
        a * fraction
    )


def student_tails(t_value: float | None, degrees: int) -> float | None:
    """Return the two-sided p-value of ``t_value`` under Student's t distribution."""
    if t_value is None or degrees < 1:
        return None
    t_squared = t_value * t_value
    if degrees > _NORMAL_APPROX_DOF:
        return math.erfc(
            math.sqrt((degrees - 0.5) * math.log1p(t_squared / degrees) / 2)
        )
    return _incomplete_beta(
        degrees / 2,
        0.5,
        degrees / (degrees + t_squared),
        t_squared / (degrees + t_squared),
    )


def two_sided_p(t_value: Column, degrees: Column) -> Column:
    """Apply ``student_tails`` as a UDF. Intended for aggregated data with one row per test."""
    return udf(student_tails, "double", useArrow=True)(t_value, degrees)
