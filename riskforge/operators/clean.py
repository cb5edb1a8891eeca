"""Cleaning operators for the Silver layer.

Row-identity work (deduplication, occurrence numbers, keep-first-per-key) is
expressed as aggregations, which Spark combines map-side, instead of windows
over groups of copies: one group of identical rows may hold a large share of a
table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from riskforge.functions.codes import arrears_level, status_state
from riskforge.functions.missing import clean_numeric, is_missing, nan_to_null
from riskforge.functions.text import emp_years, month_year_date, normalize_title, snake_case, term_months, trim_text
from riskforge.functions.text import parse_percent as pct_text
from riskforge.operators.common import parameter_table, qcol, unpivot
from riskforge.operators.order_stats import lower_median, totals_before
from riskforge.operators.profile import column_stats

OTHER = "other"


def _cast_text(text: Column, dtype: str, date_format: str) -> Column:
    """Cast trimmed text to ``dtype``; null when it does not cast. Integer text like '2.0' casts to 2."""
    if dtype == "string":
        return text
    if dtype == "date":
        return F.try_to_date(text, date_format)
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        d = text.try_cast("decimal(38,10)")
        return F.when(d == F.floor(d), d.try_cast(dtype))
    if dtype.startswith("decimal"):
        return text.try_cast(dtype)
    return text.try_cast(dtype)


def _cast_value(c: Column, src: DataType, dtype: str, date_format: str) -> tuple[Column, Column]:
    """(typed value, source value that counts as present) for one column."""
    if isinstance(src, StringType):
        text = trim_text(c)
        return _cast_text(text, dtype, date_format), text
    present = nan_to_null(c) if isinstance(src, (DoubleType, FloatType)) else c
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return F.when(present == F.floor(present), present.try_cast(dtype)), present
    if dtype == "string":
        return present.cast("string"), present
    if dtype == "date":
        return F.try_to_date(present.cast("string"), date_format), present
    return present.try_cast(dtype), present


def standardize_schema(
    df: DataFrame, schema: Mapping[str, str], date_format: str = "yyyy-MM-dd"
) -> tuple[DataFrame, DataFrame]:
    """snake_case names, trimmed text, declared types; returns (typed table, failed casts per column).

    ``schema`` maps snake_case names to Spark type names.  Columns absent from
    ``schema`` keep their type (text is still trimmed).  The typed table keeps
    every input row and column: of names with one snake_case form, the later ones
    get a number (``loan_title``, ``loan_title_2``).
    """
    fields = {}
    for f in df.schema.fields:
        name, number = snake_case(f.name), 2
        while name in fields:
            name, number = f"{snake_case(f.name)}_{number}", number + 1
        fields[name] = f
    typed, fails = [], []
    for name, f in fields.items():
        src = qcol(f.name)
        dtype = schema.get(name)
        if dtype is None:
            typed.append((trim_text(src) if isinstance(f.dataType, StringType) else src).alias(name))
            continue
        value, present = _cast_value(src, f.dataType, dtype, date_format)
        typed.append(value.alias(name))
        fails.append(F.count_if(present.isNotNull() & value.isNull()).cast("bigint").alias(name))
    out = df.select(*typed)
    names = [n for n in schema if n in fields]
    if not fails:
        return out, parameter_table(df.sparkSession, [], "column_name string, failed_casts bigint")
    return out, unpivot(df.agg(*fails), [[F.lit(n), F.col(n)] for n in names], ["column_name", "failed_casts"])


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None, order_by: Sequence[str] | None = None) -> DataFrame:
    """Drop exact duplicate rows, or keep the first row per key under ``order_by``.

    The first row per key is the minimum of a struct (order columns, then every
    other column, so the order is total), computed as an aggregate.
    """
    if not keys:
        return df.distinct()
    order = list(order_by or [])
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*[qcol(k) for k in keys]).agg(
        F.min(F.struct(*[qcol(c).alias(c) for c in order + rest])).alias("__first")
    )
    return best.select(*[qcol(c) if c in keys else F.col(f"__first.`{c}`").alias(c) for c in df.columns])


def row_hash(cols: Sequence[str]) -> Column:
    """SHA-256 of the row's values as JSON, keeping nulls in place so (a, null) != (null, a)."""
    return F.sha2(F.to_json(F.struct(*[qcol(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def surrogate_key(df: DataFrame, chunk: int = 100_000) -> DataFrame:
    """Every row plus ``row_key``: a hash of its values and its occurrence number among copies.

    Copies are counted with an aggregate, and occurrence numbers are generated
    in chunks of ``chunk`` spread over partitions, so a group of identical rows
    of any size never lands in one task.
    """
    cols = df.columns
    counts = df.groupBy(*[qcol(c) for c in cols]).agg(F.count(F.lit(1)).alias("__n"))
    chunks = counts.select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("__n") - 1) / chunk).cast("bigint"))).alias("__chunk")
    )
    spread = chunks.repartition(F.xxhash64(row_hash(cols), F.col("__chunk")))
    start = F.col("__chunk") * chunk + 1
    stop = F.least(F.col("__n"), (F.col("__chunk") + 1) * chunk)
    rows = spread.select(*[qcol(c) for c in cols], F.explode(F.sequence(start, stop)).alias("__occ"))
    return rows.select(
        *[qcol(c) for c in cols],
        F.sha2(F.concat_ws("#", row_hash(cols), F.col("__occ").cast("string")), 256).alias("row_key"),
    )


def parse_percent(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Adds the number in percentage text ('38.64%' -> 38.64) as ``out`` (default ``<col>_pct``)."""
    return df.withColumn(out or f"{col}_pct", pct_text(qcol(col)))


def type_loan_fields(
    df: DataFrame,
    term: str = "term",
    emp_length: str = "emp_length",
    dates: Sequence[str] = ("issue_d", "earliest_cr_line", "last_pymnt_d"),
    date_format: str = "MMM-yyyy",
) -> DataFrame:
    """Adds term_months, emp_years and a first-of-month date per month-year text column."""
    out = df.withColumn("term_months", term_months(qcol(term))).withColumn("emp_years", emp_years(qcol(emp_length)))
    for c in dates:
        out = out.withColumn(f"{c}_date", month_year_date(qcol(c), date_format))
    return out


def normalize_status(balance: DataFrame, col: str = "status") -> DataFrame:
    """Adds ``status_state`` and ``arrears_level`` decoded from the bureau status code."""
    return balance.select("*", status_state(F.col(col)).alias("status_state"), arrears_level(F.col(col)).alias("arrears_level"))


def null_placeholders(df: DataFrame, tokens: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Values equal to a token (exact, case-sensitive) become null in the listed columns."""
    chosen = set(cols)
    return df.select(
        *[
            F.when(~qcol(c).isin(*tokens) | qcol(c).isNull(), qcol(c)).alias(c) if c in chosen else qcol(c)
            for c in df.columns
        ]
    )


def classify_nulls(df: DataFrame, column: str, applies: Column) -> DataFrame:
    """Split a column's missing values into not-applicable ones and real gaps.

    ``applies`` says where the field applies; a null rule counts as not applying.
    """
    dtype = df.schema[column].dataType
    miss = is_missing(column, dtype)
    ok = F.coalesce(applies, F.lit(False))
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(miss).alias("null_total"),
        F.count_if(miss & ~ok).alias("not_applicable"),
        F.count_if(miss & ok).alias("real_gaps"),
        F.count_if(~miss & ~ok).alias("filled_not_applicable"),
    )


def sparse_column_report(df: DataFrame, max_pct: float = 90.0) -> DataFrame:
    """Per column: null percentage and whether it is kept (all-null columns never are)."""
    stats = column_stats(df)
    kept = (
        F.col("null_pct").isNotNull()
        & (F.col("null_pct") <= max_pct)
        & (F.col("null_count") < F.col("rows"))
    )
    return stats.orderBy("position").select("column_name", "null_pct", F.coalesce(kept, F.lit(False)).alias("kept"))


def drop_sparse_columns(df: DataFrame, max_pct: float = 90.0) -> tuple[DataFrame, DataFrame]:
    """(table without the sparse columns, per-column report).

    The report has one row per column, so collecting the kept names is bounded
    by the schema, not the data.
    """
    report = sparse_column_report(df, max_pct)
    kept = {r["column_name"] for r in report.where("kept").select("column_name").collect()}
    return df.select(*[qcol(c) for c in df.columns if c in kept]), report


def impute(
    df: DataFrame, strategies: Mapping[str, str | tuple[str, object]], key: str, fit_on: DataFrame | None = None
) -> DataFrame:
    """Fill missing values by 'mean', 'median' (lower middle), 'mode' (ties: smallest) or ('constant', v).

    Adds ``<column>_was_missing``.  Statistics come from ``fit_on`` (default:
    ``df``), so a model can fit them on training rows only.  Means come from
    one aggregate, modes from a grouped count, and exact medians from
    :func:`riskforge.operators.order_stats.lower_median`, which never gathers
    a column into one task; each statistic is one value.
    """
    src = fit_on if fit_on is not None else df
    types = {f.name: f.dataType for f in df.schema.fields}
    fills: dict[str, Column] = {}
    means = [c for c, s in strategies.items() if s == "mean"]
    if means:
        row = src.agg(*[F.avg(clean_numeric(c, types[c])).alias(c) for c in means]).first()
        fills.update({c: F.lit(row[c]) for c in means})
    for c, s in strategies.items():
        v = clean_numeric(c, types[c])
        if s == "median":
            fills[c] = F.lit(lower_median(src, v))
        elif s == "mode":
            best = (
                src.where(v.isNotNull())
                .groupBy(v.alias("v"))
                .agg(F.count(F.lit(1)).alias("n"))
                .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v").alias("v"))).alias("m"))
                .first()["m"]
            )
            fills[c] = F.lit(None if best is None else best["v"])
        elif isinstance(s, tuple) and s[0] == "constant":
            fills[c] = F.lit(s[1])
    cols = [qcol(key)]
    for c in strategies:
        miss = is_missing(c, types[c])
        cols.append(F.when(miss, fills[c].cast(types[c])).otherwise(qcol(c)).alias(c))
        cols.append(miss.alias(f"{c}_was_missing"))
    return df.select(*cols)


def group_rare_categories(df: DataFrame, col: str, min_count: int = 50, key: str = "id") -> DataFrame:
    """Normalised free text with values held by fewer than ``min_count`` rows folded into 'other'.

    Only the distinct raw values are normalised (the Unicode step runs in
    Python), their counts are added up per normal form, and the resulting
    raw-to-group mapping is joined back to the rows.
    """
    raw = df.groupBy(qcol(col).alias("__raw")).agg(F.count(F.lit(1)).alias("__n_raw"))
    normal = raw.select("__raw", "__n_raw", normalize_title(F.col("__raw")).alias("__norm"))
    per_form = normal.where(F.col("__norm").isNotNull()).groupBy("__norm").agg(F.sum("__n_raw").alias("__n"))
    group = F.when(F.col("__norm").isNull(), F.lit(None)).when(F.col("__n") < min_count, OTHER).otherwise(F.col("__norm"))
    mapping = normal.join(per_form, "__norm", "left").select("__raw", group.alias(f"{col}_group"))
    rows = df.select(qcol(key), qcol(col))
    joined = rows.join(mapping, qcol(col).eqNullSafe(F.col("__raw")), "left")
    return joined.select(qcol(key), qcol(col), F.col(f"{col}_group"))


def category_codes(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Code table: per (column, value) the frequency, share and a code from 1 by frequency.

    Ties are broken by value in binary order.  Codes are ranks from
    :func:`riskforge.operators.order_stats.totals_before`, so a column with very
    many distinct values is spread over tasks.
    """
    cols = list(cols) if cols is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    stacked = unpivot(df, [[F.lit(c), qcol(c)] for c in cols], ["column_name", "value"])
    freq = stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    ranked = totals_before(freq.withColumn("values", F.lit(1)), ["column_name"], [F.col("frequency").desc(), F.col("value")], ["values"])
    per_col = ranked.groupBy("column_name").agg(F.sum("frequency").alias("non_null"))
    out = ranked.join(per_col, "column_name")
    return out.select(
        "column_name",
        "value",
        (F.col("values_before") + 1).cast("int").alias("code"),
        "frequency",
        (F.col("frequency") / F.col("non_null")).alias("share"),
    )


def apply_codes(df: DataFrame, codes: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each listed text column by its code (0 for null or unseen values)."""
    out = df
    for c in cols:
        table = codes.where(F.col("column_name") == c).select(F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__c_{c}"))
        out = out.join(table, qcol(c) == F.col(f"__v_{c}"), "left")
    return out.select(
        *[F.coalesce(F.col(f"__c_{c}"), F.lit(0)).alias(c) if c in cols else qcol(c) for c in df.columns]
    )
