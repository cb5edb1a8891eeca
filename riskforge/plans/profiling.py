"""Profiling jobs: the per-table exploratory recipe run over the raw tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskforge.operators import profile as P
from riskforge.operators.load_profiles import profile_to_date, summarise_loads
from riskforge.operators.null_sets import missing_together_by_table
from riskforge.session import run_dir
from riskforge.tables import ALL_TABLES, read_table

# Candidate keys examined when profiling the panel and payment tables.
PANEL_KEY_CANDIDATES = {
    "bureau_balance": [["sk_id_bureau"], ["sk_id_bureau", "months_balance"]],
    "installments_payments": [
        ["sk_id_prev"],
        ["sk_id_curr"],
        ["sk_id_prev", "num_instalment_number", "num_instalment_version"],
    ],
    "pos_cash_balance": [["sk_id_prev"], ["sk_id_curr"], ["sk_id_prev", "months_balance"]],
}

# Candidate keys of every table; requests that were rejected have none.
KEY_CANDIDATES = {
    "application_train": [["sk_id_curr"]],
    "bureau": [["sk_id_bureau"], ["sk_id_curr"]],
    "previous_application": [["sk_id_prev"], ["sk_id_curr"]],
    **PANEL_KEY_CANDIDATES,
    "credit_card_balance": [["sk_id_prev"], ["sk_id_curr"], ["sk_id_prev", "months_balance"]],
    "accepted": [["id"], ["member_id"]],
    "rejected": [],
}

# Foreign keys of the lender's child tables.
CHILD_FOREIGN_KEYS = [
    ("bureau", "sk_id_curr"),
    ("bureau_balance", "sk_id_bureau"),
    ("previous_application", "sk_id_curr"),
    ("installments_payments", "sk_id_prev"),
    ("installments_payments", "sk_id_curr"),
    ("pos_cash_balance", "sk_id_prev"),
    ("pos_cash_balance", "sk_id_curr"),
    ("credit_card_balance", "sk_id_prev"),
    ("credit_card_balance", "sk_id_curr"),
]

# Status-like columns whose value shares are reported.
STATUS_COLUMNS = [
    ("bureau_balance", "status"),
    ("previous_application", "name_contract_status"),
    ("previous_application", "name_contract_type"),
    ("pos_cash_balance", "name_contract_status"),
    ("credit_card_balance", "name_contract_status"),
]

# Columns shown when previewing bureau credits.
BUREAU_PREVIEW_COLUMNS = ["sk_id_curr", "sk_id_bureau", "credit_active", "credit_type", "amt_credit_sum", "amt_credit_sum_debt"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _per_table(spark: SparkSession, root: str, tables: Iterable[str], report: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """The reports of several tables as one, each row with its ``table_name``."""
    return _union([report(t, read_table(spark, root, t)).select(F.lit(t).alias("table_name"), "*") for t in tables])


def bronze_null_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing values of every column of the nine raw tables, banded and ranked per table."""
    frames = [
        P.column_stats(read_table(spark, root, t)).select(F.lit(t).alias("table_name"), "column_name", "null_count", "null_pct")
        for t in ALL_TABLES
    ]
    order = Window.partitionBy("table_name").orderBy(F.col("null_pct").desc_nulls_last(), F.col("column_name").asc())
    return _union(frames).select(
        "table_name",
        "column_name",
        "null_count",
        "null_pct",
        P.null_band(F.col("null_pct")).alias("band"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null profile of the bureau credits."""
    return P.null_profile(read_table(spark, root, "bureau"))


def top_null_columns(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The emptiest columns of the earlier applications."""
    return P.top_null_columns(read_table(spark, root, "previous_application"), k)


def null_bands(spark: SparkSession, root: str) -> DataFrame:
    """Null bands of the current applications."""
    return P.null_bands(read_table(spark, root, "application_train"))


def schema_info(spark: SparkSession, root: str) -> DataFrame:
    """Column positions, types and non-null counts of the funded loans."""
    return P.schema_info(read_table(spark, root, "accepted"))


def dtype_counts(spark: SparkSession, root: str) -> DataFrame:
    """Columns per type of the current applications and of the funded loans."""
    return _per_table(spark, root, ["application_train", "accepted"], lambda _, df: P.dtype_counts(df))


def key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Candidate keys of the panels and of the payment log."""
    return _per_table(spark, root, PANEL_KEY_CANDIDATES, lambda t, df: P.key_profile(df, PANEL_KEY_CANDIDATES[t]))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats among the rejected requests."""
    return P.duplicate_rows(read_table(spark, root, "rejected"))


def rows_per_parent(spark: SparkSession, root: str) -> DataFrame:
    """Mean child rows per parent for every foreign key of the lender's tables."""
    frames = [
        P.rows_per_parent(read_table(spark, root, t), fk).select(F.lit(t).alias("table_name"), F.lit(fk).alias("fk_column"), "*")
        for t, fk in CHILD_FOREIGN_KEYS
    ]
    return _union(frames)


def value_shares(spark: SparkSession, root: str, digits: int = 2) -> DataFrame:
    """Value shares of the status columns of the panels and earlier applications."""
    frames = [
        P.value_shares(read_table(spark, root, t), c, digits).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "*"
        )
        for t, c in STATUS_COLUMNS
    ]
    return _union(frames)


def categorical_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of each text column of the funded loans."""
    return P.categorical_cardinality(read_table(spark, root, "accepted"))


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First bureau credits by id, business columns only."""
    return P.business_columns(read_table(spark, root, "bureau"), BUREAU_PREVIEW_COLUMNS, ["sk_id_bureau"], n)


def approx_distinct_counts(spark: SparkSession, root: str, rsd: float = 0.05) -> DataFrame:
    """Approximate distinct values per column of the two longest tables."""
    return _per_table(spark, root, ["installments_payments", "rejected"], lambda _, df: P.approx_distinct_counts(df, rsd))


def cardinality_classes(spark: SparkSession, root: str, low: int = 10, high: int = 100) -> DataFrame:
    """Cardinality class of each column of the earlier applications and of the funded loans."""
    return _per_table(spark, root, ["previous_application", "accepted"], lambda _, df: P.cardinality_classes(df, low, high))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Full profile of the bureau credits with their candidate keys."""
    keys = [["sk_id_bureau"], ["sk_id_curr"], ["sk_id_curr", "sk_id_bureau"]]
    return P.table_profile(read_table(spark, root, "bureau"), keys)


def profile_all_tables(spark: SparkSession, root: str) -> DataFrame:
    """The full profile of each of the nine tables, written and read back as one long table."""
    folder = run_dir(spark, "profile_all_tables")
    _per_table(spark, root, ALL_TABLES, lambda t, df: P.table_profile(df, KEY_CANDIDATES[t])).write.parquet(folder)
    return spark.read.parquet(folder)


def missing_together(spark: SparkSession, root: str, min_support: float = 0.1) -> DataFrame:
    """Groups of columns that go missing together in the three wide tables."""
    wide = ("application_train", "previous_application", "accepted")
    return missing_together_by_table({t: read_table(spark, root, t) for t in wide}, min_support)


def stored_profile(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Summarise the rejected requests by year of application, and profile every year with all before it."""
    store = store or run_dir(spark, "stored_profile")
    summarise_loads(read_table(spark, root, "rejected").withColumn("load", F.substring("application_date", 1, 4)), "load", store)
    return profile_to_date(spark, store)


# Each job's result stated as a DuckDB statement over the raw tables (registered as views
# under their names); the tests compare the job with it.

DUPLICATE_ROWS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM rejected GROUP BY ALL)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(coalesce(sum(n), 0) AS BIGINT) - count(*) AS duplicate_rows,
       (coalesce(sum(n), 0) - count(*)) * 100.0 / nullif(coalesce(sum(n), 0), 0) AS duplicate_pct
FROM d
"""

ROWS_PER_PARENT_SQL = "\nUNION ALL".join(
    f"""
SELECT '{t}' AS table_name, '{fk}' AS fk_column, count(*) AS rows, count(DISTINCT {fk}) AS parents,
       count(*) / nullif(count(DISTINCT {fk}), 0) AS rows_per_parent FROM {t}"""
    for t, fk in CHILD_FOREIGN_KEYS
)

VALUE_SHARES_SQL = "\nUNION ALL".join(
    f"""
SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS count,
       round_even(count(*) * 100.0 / sum(count(*)) OVER (), 2) AS pct,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct_exact
FROM {t} WHERE {c} IS NOT NULL GROUP BY {c}"""
    for t, c in STATUS_COLUMNS
)

PREVIEW_ROWS_SQL = f"""
SELECT {", ".join(BUREAU_PREVIEW_COLUMNS)} FROM bureau ORDER BY sk_id_bureau LIMIT 5
"""

KEY_PROFILE_SQL = "\nUNION ALL".join(
    f"""
SELECT '{t}' AS table_name, '{",".join(k)}' AS key_columns, rows, "distinct", rows - "distinct" AS duplicates, null_rows,
       rows = "distinct" AND null_rows = 0 AS is_key
FROM (SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT {", ".join(k)} FROM {t})) AS "distinct",
             count(*) FILTER (WHERE {" OR ".join(f"{c} IS NULL" for c in k)}) AS null_rows FROM {t})"""
    for t, keys in PANEL_KEY_CANDIDATES.items()
    for k in keys
)


def null_counts_sql(table: str) -> str:
    """Missing values (null, or NaN in numbers) of every column of ``table``, as (column_name, null_count)."""
    return f"""
    SELECT column_name, CAST(null_count AS BIGINT) AS null_count, (SELECT count(*) FROM {table}) AS table_rows
    FROM (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(*) IS NULL OR coalesce(isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)), false)
                                   THEN 1 ELSE 0 END)
                   FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE null_count)"""


NULL_PROFILE_SQL = f"""
WITH c AS ({null_counts_sql("bureau")})
SELECT column_name, null_count, 100.0 * null_count / nullif(table_rows, 0) AS null_pct, null_count > 0 AS has_nulls,
       CAST(row_number() OVER (ORDER BY 100.0 * null_count / nullif(table_rows, 0) DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM c
"""

TOP_NULL_COLUMNS_SQL = f"""
WITH c AS ({null_counts_sql("previous_application")})
SELECT column_name, 100.0 * null_count / nullif(table_rows, 0) AS null_percentage
FROM c ORDER BY null_percentage DESC NULLS LAST, column_name LIMIT 20
"""

BRONZE_NULL_REPORT_SQL = "\nUNION ALL".join(
    f"""
SELECT '{t}' AS table_name, column_name, null_count, 100.0 * null_count / nullif(table_rows, 0) AS null_pct,
       CASE WHEN 100.0 * null_count / table_rows > 50 THEN 'high' WHEN 100.0 * null_count / table_rows > 20 THEN 'medium'
            WHEN null_count > 0 THEN 'low' ELSE 'none' END AS band,
       CAST(row_number() OVER (ORDER BY 100.0 * null_count / nullif(table_rows, 0) DESC NULLS LAST, column_name) AS INTEGER) AS rank
FROM ({null_counts_sql(t)})"""
    for t in ALL_TABLES
)

SCHEMA_INFO_SQL = """
WITH d AS (SELECT row_number() OVER () AS position, column_name, column_type FROM (DESCRIBE accepted)),
n AS (""" + null_counts_sql("accepted") + """)
SELECT CAST(d.position AS INTEGER) AS position, d.column_name,
       CASE d.column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(d.column_type) END AS dtype,
       n.table_rows - n.null_count AS non_null
FROM d JOIN n USING (column_name)
"""

NULL_BANDS_SQL = """
WITH c AS (""" + null_counts_sql("application_train") + """),
b AS (SELECT column_name, CASE WHEN 100.0 * null_count / table_rows > 50 THEN 'high'
                               WHEN 100.0 * null_count / table_rows > 20 THEN 'medium'
                               WHEN null_count > 0 THEN 'low' END AS band FROM c),
bands(band, ord) AS (VALUES ('high', 1), ('medium', 2), ('low', 3))
SELECT bands.band, CAST(count(b.column_name) AS INTEGER) AS columns,
       coalesce(list(b.column_name ORDER BY b.column_name) FILTER (WHERE b.column_name IS NOT NULL), []) AS column_names
FROM bands LEFT JOIN b ON b.band = bands.band GROUP BY bands.band, bands.ord
"""

DTYPE_COUNTS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{t}' AS table_name, CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                             ELSE lower(column_type) END AS dtype, CAST(count(*) AS INTEGER) AS columns
FROM (DESCRIBE {t}) GROUP BY ALL"""
    for t in ("application_train", "accepted")
)


def distinct_values_sql(table: str) -> str:
    """(column_name, distinct_values, null_count, column_type, position) of every column; NaN counts as missing."""
    return f"""
    WITH d AS (UNPIVOT (SELECT count(DISTINCT CASE WHEN coalesce(isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)), false) THEN NULL
                                                   ELSE COLUMNS(*) END) FROM {table})
               ON COLUMNS(*) INTO NAME column_name VALUE distinct_values),
    t AS (SELECT row_number() OVER () AS position, column_name, column_type FROM (DESCRIBE {table}))
    SELECT t.position, d.column_name, CAST(d.distinct_values AS BIGINT) AS distinct_values, n.null_count, t.column_type, n.table_rows
    FROM d JOIN ({null_counts_sql(table)}) n USING (column_name) JOIN t USING (column_name)"""


CATEGORICAL_CARDINALITY_SQL = f"""
SELECT column_name, distinct_values, null_count FROM ({distinct_values_sql("accepted")}) WHERE column_type = 'VARCHAR'
"""

CARDINALITY_CLASSES_SQL = "\nUNION ALL".join(
    f"""
SELECT '{t}' AS table_name, column_name, distinct_values,
       CASE WHEN table_rows > 0 AND null_count = 0 AND distinct_values = table_rows THEN 'identifier'
            WHEN distinct_values <= 10 THEN 'low' WHEN distinct_values <= 100 THEN 'medium' ELSE 'high' END AS class
FROM ({distinct_values_sql(t)})"""
    for t in ("previous_application", "accepted")
)


def _key_sql(table: str, cols: list[str]) -> str:
    key = ",".join(cols)
    return f"""
SELECT 'keys', '{key}', 'distinct', CAST(count(*) AS DOUBLE), CAST(NULL AS VARCHAR) FROM (SELECT DISTINCT {key} FROM {table})
UNION ALL
SELECT 'keys', '{key}', 'duplicates', CAST((SELECT count(*) FROM {table}) - count(*) AS DOUBLE), NULL
FROM (SELECT DISTINCT {key} FROM {table})"""


def profile_sql(table: str, candidates: list[list[str]]) -> str:
    """The full profile of ``table`` with its candidate keys."""
    keys = "".join(f"UNION ALL {_key_sql(table, k)}" for k in candidates)
    return f"""
WITH s AS ({distinct_values_sql(table)}),
p AS (SELECT *, 100.0 * null_count / nullif(table_rows, 0) AS pct FROM s)
SELECT 'shape' AS section, CAST(NULL AS VARCHAR) AS column_name, 'rows' AS metric,
       CAST((SELECT count(*) FROM {table}) AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS text_value
UNION ALL SELECT 'shape', NULL, 'columns', CAST(count(*) AS DOUBLE), NULL FROM p
UNION ALL SELECT 'types', column_name, 'dtype', NULL,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
            ELSE lower(column_type) END FROM p
UNION ALL SELECT 'types', column_name, 'non_null', CAST(table_rows - null_count AS DOUBLE), NULL FROM p
UNION ALL SELECT 'nulls', column_name, 'null_count', CAST(null_count AS DOUBLE), NULL FROM p
UNION ALL SELECT 'nulls', column_name, 'null_pct', pct, NULL FROM p
UNION ALL SELECT 'bands', NULL, 'high', CAST(count(*) FILTER (WHERE pct > 50) AS DOUBLE), NULL FROM p
UNION ALL SELECT 'bands', NULL, 'medium', CAST(count(*) FILTER (WHERE pct > 20 AND pct <= 50) AS DOUBLE), NULL FROM p
UNION ALL SELECT 'bands', NULL, 'low', CAST(count(*) FILTER (WHERE pct > 0 AND pct <= 20) AS DOUBLE), NULL FROM p
{keys}
UNION ALL SELECT 'duplicates', NULL, 'duplicate_rows',
       CAST((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS DOUBLE), NULL
UNION ALL SELECT 'cardinality', column_name, 'distinct_values', CAST(distinct_values AS DOUBLE), NULL
FROM p WHERE column_type = 'VARCHAR'"""


TABLE_PROFILE_SQL = profile_sql("bureau", [["sk_id_bureau"], ["sk_id_curr"], ["sk_id_curr", "sk_id_bureau"]])

PROFILE_ALL_TABLES_SQL = "\nUNION ALL".join(f"\nSELECT '{t}' AS table_name, * FROM ({profile_sql(t, KEY_CANDIDATES[t])})" for t in ALL_TABLES)
