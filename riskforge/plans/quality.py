"""Data-quality jobs over the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.functions.text import month_year_date
from riskforge.operators import quality as Q
from riskforge.operators.common import attach_total
from riskforge.plans.profiling import null_counts_sql
from riskforge.session import run_dir
from riskforge.tables import ALL_TABLES, read_table

# Declared columns of the bureau credits: (column, type, required).
BUREAU_CONTRACT = [
    ("sk_id_curr", "bigint", True),
    ("sk_id_bureau", "bigint", True),
    ("credit_active", "string", True),
    ("amt_credit_sum", "double", True),
    ("amt_credit_sum_debt", "double", False),
    ("days_enddate_fact", "bigint", False),
    ("credit_status", "string", False),
]

CREDIT_STATES = ("Active", "Closed", "Sold", "Bad debt")
CONTRACT_STATUSES = ("Approved", "Canceled", "Refused", "Unused offer")


def _quality_rules() -> list[Q.Rule]:
    """The rules checked on the bureau credits and earlier applications."""
    return [
        Q.not_null("R1", "bureau", "sk_id_bureau"),
        Q.unique("R2", "bureau", "sk_id_bureau"),
        Q.allowed("R3", "bureau", "credit_active", CREDIT_STATES),
        Q.at_least("R4", "bureau", "amt_credit_sum_debt", 0),
        Q.check("R5", "bureau", F.when(F.col("credit_active") == "Active", F.col("days_enddate_fact").isNull()).otherwise(F.lit(True))),
        Q.at_least("R6", "previous_application", "amt_credit", 0),
        Q.allowed("R7", "previous_application", "name_contract_status", CONTRACT_STATUSES),
    ]


# Foreign keys of the lender's tables: (child, fk, parent).
RELATIONS = [
    ("bureau", "sk_id_curr", "application_train"),
    ("bureau_balance", "sk_id_bureau", "bureau"),
    ("previous_application", "sk_id_curr", "application_train"),
    ("installments_payments", "sk_id_prev", "previous_application"),
    ("installments_payments", "sk_id_curr", "application_train"),
    ("pos_cash_balance", "sk_id_prev", "previous_application"),
    ("pos_cash_balance", "sk_id_curr", "application_train"),
    ("credit_card_balance", "sk_id_prev", "previous_application"),
    ("credit_card_balance", "sk_id_curr", "application_train"),
]

# Monthly panels and their entity ids.
PANELS = [("bureau_balance", "sk_id_bureau"), ("pos_cash_balance", "sk_id_prev"), ("credit_card_balance", "sk_id_prev")]

# Declared keys per table (None: the table has no key).
DECLARED_KEYS = {
    "application_train": ["sk_id_curr"],
    "bureau": ["sk_id_bureau"],
    "bureau_balance": ["sk_id_bureau", "months_balance"],
    "previous_application": ["sk_id_prev"],
    "installments_payments": None,
    "pos_cash_balance": ["sk_id_prev", "months_balance"],
    "credit_card_balance": ["sk_id_prev", "months_balance"],
    "accepted": ["id"],
    "rejected": None,
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_contract(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_contract(read_table(spark, root, "bureau"), BUREAU_CONTRACT)


def check_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule results; the failing rows are written with their rule id under ``failures``."""
    rules: dict[str, list[Q.Rule]] = {}
    for rule in _quality_rules():
        rules.setdefault(rule.table, []).append(rule)
    base = run_dir(spark, "check_rules")
    _union([Q.rule_failures(read_table(spark, root, t), of_table) for t, of_table in rules.items()]).write.mode("overwrite").parquet(f"{base}/failures")
    return _union([Q.rule_summary(read_table(spark, root, t), of_table) for t, of_table in rules.items()])


def check_references(spark: SparkSession, root: str) -> DataFrame:
    return _union(
        [
            Q.check_references(read_table(spark, root, c), fk, read_table(spark, root, p)).select(
                F.lit(c).alias("child"), F.lit(fk).alias("fk"), F.lit(p).alias("parent"),
                "orphan_rows", "orphan_keys", "childless_parents", "null_fk_rows",
            )
            for c, fk, p in RELATIONS
        ]
    )


def check_month_continuity(spark: SparkSession, root: str) -> DataFrame:
    return _union(
        [Q.month_continuity(read_table(spark, root, t), e).select(F.lit(t).alias("table_name"), "*") for t, e in PANELS]
    )


def null_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Which columns go missing together among the earlier and among the current applications."""
    tables = ["previous_application", "application_train"]
    earlier, current = (Q.null_patterns(read_table(spark, root, t)).select(F.lit(t).alias("table_name"), "*") for t in tables)
    return earlier.unionByName(current)


def check_freshness(spark: SparkSession, root: str, as_of: str = "2019-01-31", max_age_days: int = 45) -> DataFrame:
    rej = read_table(spark, root, "rejected")
    acc = read_table(spark, root, "accepted")
    return Q.freshness(F.try_to_date(F.trim(F.col("application_date")), "yyyy-MM-dd"), rej, as_of, max_age_days).select(
        F.lit("rejected").alias("table_name"), "*"
    ).unionByName(
        Q.freshness(month_year_date(F.col("issue_d")), acc, as_of, max_age_days).select(F.lit("accepted").alias("table_name"), "*")
    )


def duplicate_impact(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_impact(read_table(spark, root, "rejected"), "state", "amount_requested")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw table: rows, exact and key duplicates, orphans, missing months, null cells; written."""
    tables = {t: read_table(spark, root, t) for t in ALL_TABLES}
    orphans: dict[str, DataFrame] = {}
    for c, fk, p in RELATIONS:
        o = Q.check_references(tables[c], fk, tables[p]).select("orphan_rows")
        orphans[c] = o if c not in orphans else attach_total(orphans[c].withColumnRenamed("orphan_rows", "_a"), o).select(
            (F.col("_a") + F.col("orphan_rows")).alias("orphan_rows")
        )
    panels = dict(PANELS)
    rows = []
    for t, df in tables.items():
        part = attach_total(Q.null_cells(df), Q.exact_duplicates(df))
        keys = DECLARED_KEYS[t]
        part = attach_total(part, Q.key_duplicates(df, keys) if keys else df.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("key_duplicates")))
        part = attach_total(part, orphans.get(t, df.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("orphan_rows"))))
        if t in panels:
            mm = Q.month_continuity(df, panels[t]).agg(F.coalesce(F.sum("missing_months"), F.lit(0)).cast("bigint").alias("missing_months"))
        else:
            mm = df.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("missing_months"))
        part = attach_total(part, mm)
        rows.append(part.select(F.lit(t).alias("table_name"), "rows", "duplicate_rows", "key_duplicates", "orphan_rows", "missing_months", "null_cells"))
    path = f"{run_dir(spark, 'quality_report')}/report"
    _union(rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Each job's result stated as a DuckDB statement over the raw tables (registered as views
# under their names); the tests compare the job with it.


def _references_sql(child: str, fk: str, parent: str) -> str:
    return f"""
SELECT '{child}' AS child, '{fk}' AS fk, '{parent}' AS parent,
  (SELECT count(*) FROM {child} c WHERE c.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{fk} = c.{fk})) AS orphan_rows,
  (SELECT count(DISTINCT c.{fk}) FROM {child} c WHERE c.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{fk} = c.{fk})) AS orphan_keys,
  (SELECT count(*) FROM {parent} p WHERE p.{fk} IS NULL OR NOT EXISTS (SELECT 1 FROM {child} c WHERE c.{fk} = p.{fk})) AS childless_parents,
  (SELECT count(*) FROM {child} c WHERE c.{fk} IS NULL) AS null_fk_rows"""


CHECK_REFERENCES_SQL = "\nUNION ALL".join(_references_sql(c, fk, p) for c, fk, p in RELATIONS)


def _continuity_sql(table: str, entity: str) -> str:
    return f"""
SELECT '{table}' AS table_name, {entity} AS entity_id, count(DISTINCT months_balance) AS months,
       min(months_balance) AS first_month, max(months_balance) AS last_month,
       max(months_balance) - min(months_balance) + 1 - count(DISTINCT months_balance) AS missing_months,
       (SELECT count(*) FROM (SELECT DISTINCT months_balance AS m FROM {table} x
                              WHERE x.{entity} = t.{entity} AND x.months_balance IS NOT NULL) d
         WHERE d.m < max(t.months_balance) AND NOT EXISTS (
           SELECT 1 FROM {table} y WHERE y.{entity} = t.{entity} AND y.months_balance = d.m + 1)) AS gaps,
       count(months_balance) - count(DISTINCT months_balance) AS repeated_rows,
       count(*) - count(months_balance) AS null_month_rows
FROM {table} t GROUP BY {entity}"""


CHECK_MONTH_CONTINUITY_SQL = "\nUNION ALL".join(_continuity_sql(t, e) for t, e in PANELS)

DUPLICATE_IMPACT_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM rejected GROUP BY ALL)
SELECT CASE GROUPING(state) WHEN 1 THEN 'all' ELSE 'state' END AS scope, state,
       sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS duplicate_rows,
       CAST(sum(CAST(amount_requested * n AS DECIMAL(38,6))) AS DOUBLE) AS amount_total, CAST(sum(CAST(amount_requested AS DECIMAL(38,6))) AS DOUBLE) AS amount_dedup,
       CAST(sum(CAST(amount_requested * n AS DECIMAL(38,6))) AS DOUBLE) - CAST(sum(CAST(amount_requested AS DECIMAL(38,6))) AS DOUBLE) AS amount_inflation
FROM d GROUP BY GROUPING SETS ((state), ())
"""

CHECK_FRESHNESS_SQL = """
WITH r AS (SELECT 'rejected' AS table_name, max(TRY_CAST(trim(application_date) AS DATE)) AS newest_date FROM rejected
           UNION ALL
           SELECT 'accepted', max(CAST(try_strptime(trim(issue_d), '%b-%Y') AS DATE)) FROM accepted)
SELECT table_name, newest_date, CAST(DATE '2019-01-31' - newest_date AS INTEGER) AS age_days,
       coalesce(DATE '2019-01-31' - newest_date <= 45, false) AS fresh
FROM r
"""

CHECK_RULES_SQL = """
WITH r AS (
SELECT 'R1' AS rule_id, 'bureau' AS table_name, count(*) AS checked, count(*) FILTER (WHERE sk_id_bureau IS NULL) AS failed FROM bureau
UNION ALL SELECT 'R2', 'bureau', (SELECT count(*) FROM bureau),
  coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM bureau GROUP BY sk_id_bureau) WHERE n > 1), 0)
UNION ALL SELECT 'R3', 'bureau', count(*), count(*) FILTER (WHERE NOT coalesce(credit_active IN ('Active', 'Closed', 'Sold', 'Bad debt'), false)) FROM bureau
UNION ALL SELECT 'R4', 'bureau', count(*), count(*) FILTER (WHERE NOT coalesce(NOT isnan(amt_credit_sum_debt) AND amt_credit_sum_debt >= 0, false)) FROM bureau
UNION ALL SELECT 'R5', 'bureau', count(*), count(*) FILTER (WHERE credit_active = 'Active' AND days_enddate_fact IS NOT NULL) FROM bureau
UNION ALL SELECT 'R6', 'previous_application', count(*), count(*) FILTER (WHERE NOT coalesce(NOT isnan(amt_credit) AND amt_credit >= 0, false)) FROM previous_application
UNION ALL SELECT 'R7', 'previous_application', count(*), count(*) FILTER (WHERE NOT coalesce(name_contract_status IN ('Approved', 'Canceled', 'Refused', 'Unused offer'), false)) FROM previous_application
)
SELECT rule_id, table_name, checked, failed, failed = 0 AS passed FROM r
"""


CHECK_CONTRACT_SQL = """
WITH expected(column_name, expected_type, required, ord) AS (VALUES
  ('sk_id_curr', 'bigint', true, 0), ('sk_id_bureau', 'bigint', true, 1), ('credit_active', 'string', true, 2),
  ('amt_credit_sum', 'double', true, 3), ('amt_credit_sum_debt', 'double', false, 4),
  ('days_enddate_fact', 'bigint', false, 5), ('credit_status', 'string', false, 6)),
actual AS (
  SELECT d.column_name, CASE d.column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                             WHEN 'VARCHAR' THEN 'string' ELSE lower(d.column_type) END AS actual_type, n.null_count
  FROM (DESCRIBE bureau) d
  JOIN (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(*) IS NULL OR coalesce(isnan(TRY_CAST(COLUMNS(*) AS DOUBLE)), false)
                                 THEN 1 ELSE 0 END) FROM bureau)
        ON COLUMNS(*) INTO NAME column_name VALUE null_count) n USING (column_name))
SELECT coalesce(e.column_name, a.column_name) AS column_name, e.expected_type, a.actual_type,
       CASE WHEN a.actual_type IS NULL THEN 'missing' WHEN e.expected_type IS NULL THEN 'extra'
            WHEN e.expected_type <> a.actual_type THEN 'type' WHEN e.required AND a.null_count > 0 THEN 'nulls'
            ELSE 'ok' END AS issue,
       CAST(a.null_count AS BIGINT) AS null_count
FROM expected e FULL JOIN actual a ON e.column_name = a.column_name
"""


def _report_row_sql(table: str) -> str:
    keys = DECLARED_KEYS[table]
    key_dups = (
        f"(SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT count(*) AS n FROM {table} GROUP BY {', '.join(keys)}))"
        if keys else "CAST(NULL AS BIGINT)"
    )
    orphans = [
        f"(SELECT count(*) FROM {c} x WHERE x.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{fk} = x.{fk}))"
        for c, fk, p in RELATIONS if c == table
    ]
    panels = dict(PANELS)
    months = (
        f"""(SELECT CAST(coalesce(sum(mx - mn + 1 - d), 0) AS BIGINT) FROM (
              SELECT max(months_balance) AS mx, min(months_balance) AS mn, count(DISTINCT months_balance) AS d
              FROM {table} GROUP BY {panels[table]}))"""
        if table in panels else "CAST(NULL AS BIGINT)"
    )
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows,
       (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL)) AS duplicate_rows,
       {key_dups} AS key_duplicates,
       CAST({' + '.join(orphans) if orphans else '0'} AS BIGINT) AS orphan_rows,
       {months} AS missing_months,
       (SELECT CAST(sum(null_count) AS BIGINT) FROM ({null_counts_sql(table)})) AS null_cells"""


QUALITY_REPORT_SQL = "\nUNION ALL".join(_report_row_sql(t) for t in ALL_TABLES)


# Patterns over every column equal patterns over the columns that have gaps:
# a column with no missing value never appears in a pattern.
def _null_patterns_sql(table: str) -> str:
    return f"""
WITH t AS (SELECT row_number() OVER () AS __rid, * FROM {table}),
cols AS (SELECT row_number() OVER () AS position, column_name FROM (DESCRIBE {table})),
tv AS (SELECT __rid, coalesce(CASE WHEN coalesce(isnan(TRY_CAST(COLUMNS(* EXCLUDE (__rid)) AS DOUBLE)), false) THEN '<missing>'
                                  ELSE CAST(COLUMNS(* EXCLUDE (__rid)) AS VARCHAR) END, '<missing>') FROM t),
u AS (UNPIVOT tv ON COLUMNS(* EXCLUDE (__rid)) INTO NAME column_name VALUE v),
m AS (SELECT u.__rid, u.column_name, cols.position FROM u JOIN cols USING (column_name) WHERE u.v = '<missing>'),
p AS (SELECT t.__rid, coalesce(string_agg(m.column_name, ',' ORDER BY m.position), '') AS pattern,
             count(m.column_name) AS k
      FROM t LEFT JOIN m USING (__rid) GROUP BY t.__rid)
SELECT '{table}' AS table_name, pattern, CAST(k AS INTEGER) AS missing_columns, count(*) AS rows,
       count(*) * 100.0 / (SELECT count(*) FROM {table}) AS pct
FROM p GROUP BY pattern, k
"""


NULL_PATTERNS_SQL = "UNION ALL".join(f"\nSELECT * FROM ({_null_patterns_sql(t)})" for t in ("previous_application", "application_train"))
