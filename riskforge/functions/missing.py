"""Missing values: null everywhere, and NaN as well in floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _is_float(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(name: str, dtype: DataType) -> Column:
    """True where the column is null, or NaN for float columns."""
    c = F.col(f"`{name}`")
    if _is_float(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_flags(df: DataFrame) -> dict[str, Column]:
    """One missing-value predicate per column of ``df``, in column order."""
    return {f.name: is_missing(f.name, f.dataType) for f in df.schema.fields}


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values, null included, pass through."""
    return F.when(~F.isnan(c), c)


def clean_numeric(name: str, dtype: DataType) -> Column:
    """The column with NaN turned into null when it is a float column."""
    c = F.col(f"`{name}`")
    return nan_to_null(c) if _is_float(dtype) else c
