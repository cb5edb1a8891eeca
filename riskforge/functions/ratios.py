"""Ratios, guarded correlation and left-closed bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; null when either side is null or den is 0."""
    return F.try_divide(num.cast("double"), F.when(den.cast("double") != 0, den.cast("double")))


def guarded_corr(x: Column, y: Column) -> Column:
    """Sample Pearson correlation over rows where both values are present.

    Null (never an error) with fewer than two pairs or a constant side.
    Must be used inside an aggregation.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    den = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(F.count(xs) >= 2, F.try_divide(F.covar_samp(xs, ys), F.when(den > 0, den)))


def band(c: Column, edges: Sequence[float], labels: Sequence[str], unknown: str | None = None) -> Column:
    """Label of the left-closed band of ``c``; ``unknown`` (default null) for null.

    ``labels`` has one more entry than ``edges``: below the first edge, between
    consecutive edges, and at or above the last edge.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have one more entry than edges")
    expr = F.when(c.isNull(), F.lit(unknown))
    for edge, label in zip(edges, labels):
        expr = expr.when(c < edge, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def edge_labels(edges: Sequence[float]) -> list[str]:
    """Labels '<a', 'a-b', ..., '>=z' for left-closed bands on ``edges``."""

    def fmt(v: float) -> str:
        return str(int(v)) if float(v).is_integer() else str(v)

    labels = [f"<{fmt(edges[0])}"]
    labels += [f"{fmt(a)}-{fmt(b)}" for a, b in zip(edges, edges[1:])]
    labels.append(f">={fmt(edges[-1])}")
    return labels


# Money has at most three decimals; sums run as decimal(38, 6), so they are
# exact and do not depend on the order rows arrive in.
MONEY_DECIMAL = "decimal(38,6)"


def exact_sum(c: Column) -> Column:
    """Sum of a money column as an exact decimal, returned as double (NaN and null skipped)."""
    v = F.when(~F.isnan(c), c)
    return F.sum(v.cast(MONEY_DECIMAL)).cast("double")


def exact_avg(c: Column) -> Column:
    """Mean of a money column: exact decimal sum divided by the count of values (NaN and null skipped)."""
    v = F.when(~F.isnan(c), c)
    return F.sum(v.cast(MONEY_DECIMAL)).cast("double") / F.count(v)
