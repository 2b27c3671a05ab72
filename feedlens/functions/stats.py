"""Closed-form test statistics as column expressions.

Distribution functions come from Apache Commons Math, which ships with Spark,
through ``reflect``; they run in the JVM on one row per test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("reflect", F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """Regularized incomplete beta function I_x(a, b)."""
    return _reflect("org.apache.commons.math3.special.Beta", "regularizedBeta", x, a, b)


def erfc(x: Column) -> Column:
    """Complementary error function."""
    return _reflect("org.apache.commons.math3.special.Erf", "erfc", x)


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom (NULL-safe)."""
    x = df / (df + t * t)
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0),
                  F.least(F.lit(1.0), F.greatest(F.lit(0.0), regularized_beta(x, df / 2.0, F.lit(0.5)))))


def normal_two_sided_p(z: Column) -> Column:
    """``min(1, erfc(z / sqrt 2))`` for a non-negative z."""
    return F.when(z.isNotNull(), F.least(F.lit(1.0), erfc(z / F.sqrt(F.lit(2.0)))))


def welch(n_c: Column, mean_c: Column, var_c: Column,
          n_t: Column, mean_t: Column, var_t: Column) -> dict[str, Column]:
    """Welch's unequal-variance t-test from group moments, control first.

    ``t = (mean_c - mean_t) / sqrt(s_c + s_t)`` with ``s = var / n``; NULL when a
    group has fewer than two values or ``s_c + s_t`` is zero. The effect is
    treatment minus control, so it has the opposite sign of ``t``.
    """
    s_c = var_c / n_c
    s_t = var_t / n_t
    s = s_c + s_t
    ok = (n_c >= 2) & (n_t >= 2) & (s > 0)
    t = F.when(ok, (mean_c - mean_t) / F.sqrt(s))
    df = F.when(ok, (s * s) / (s_c * s_c / (n_c - 1) + s_t * s_t / (n_t - 1)))
    return {"effect": F.when((n_c > 0) & (n_t > 0), mean_t - mean_c), "t": t, "df": df,
            "p_value": student_t_two_sided_p(t, df)}
