"""Small building blocks used by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def qcol(name: str) -> Column:
    """Column by stored name, quoted so spaces and dots are safe."""
    return F.col(f"`{name}`")


def parameter_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A DataFrame holding job parameters (candidate keys, rules, contracts, bands).

    Its size is set by the caller's parameters, never by the data.
    """
    return spark.createDataFrame(list(rows), schema=schema)


def attach_total(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    ``totals`` is a global aggregate, so it has exactly one row; it is broadcast
    and joined on a constant key, which costs one pass over ``df``.
    """
    one = "__one"
    return df.withColumn(one, F.lit(1)).join(F.broadcast(totals.withColumn(one, F.lit(1))), one).drop(one)


def unpivot(df: DataFrame, rows: Sequence[Sequence[Column]], names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Turn each input row into ``len(rows)`` output rows with columns ``names`` (plus ``keep``).

    ``rows`` lists, per output row, one expression per name; expressions at the
    same position must share a type.  Uses the ``stack`` generator, which stays
    in generated code.
    """
    flat = [c for r in rows for c in r]
    return df.select(*[F.col(k) for k in keep], F.stack(F.lit(len(rows)), *flat).alias(*names))
