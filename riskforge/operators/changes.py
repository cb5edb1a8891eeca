"""What a new full extract of a table changes against the one before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from riskforge.operators.common import qcol


def _fingerprint(df: DataFrame) -> Column:
    """128 bits that are equal for equal rows: null is a value of its own, NaN is NaN and -0.0 is 0.0."""
    same = [F.when(qcol(f.name) == 0, F.lit(0.0)).otherwise(qcol(f.name)) if isinstance(f.dataType, (DoubleType, FloatType)) else qcol(f.name) for f in df.schema.fields]
    # A hash skips nulls, so where they stand is hashed as well.
    nulls = F.array(*[qcol(c).isNull() for c in df.columns])
    return F.struct(F.xxhash64(nulls, *same).alias("a"), F.xxhash64(F.lit(1), *same, nulls).alias("b"))


def compare_extracts(old: DataFrame, new: DataFrame, key: str, keep: str) -> DataFrame:
    """One row per key that differs: ``change`` ('added', 'removed', 'changed') and ``changed_columns``.

    ``old_<keep>`` and ``new_<keep>`` have the column ``keep`` of both extracts.
    Only keys and fingerprints of the whole extracts meet; whole rows are fetched
    and compared column by column just for keys whose fingerprints differ.

    ``key`` must be unique and not null, and both extracts must have the same
    columns.  Null equals null, NaN equals NaN and 0.0 equals -0.0.
    """
    marks = lambda df, name: df.select(qcol(key).alias("key"), _fingerprint(df).alias(name))
    differ = marks(old, "old").join(marks(new, "new"), "key", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("key")
    rows = lambda df, name: df.select(qcol(key).alias("key"), F.struct(*map(qcol, df.columns)).alias(name))
    both = differ.join(rows(old, "old"), "key", "left").join(rows(new, "new"), "key", "left")
    field = lambda side, c: F.col(side).getField(c)
    changed = F.concat_ws(",", *[F.when(~field("old", c).eqNullSafe(field("new", c)), F.lit(c)) for c in old.columns])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(
        F.col("key").alias(key),
        change.alias("change"),
        F.when(change == "changed", changed).alias("changed_columns"),
        field("old", keep).alias(f"old_{keep}"),
        field("new", keep).alias(f"new_{keep}"),
    )
