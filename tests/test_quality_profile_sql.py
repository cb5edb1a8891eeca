"""Quality checks and table profiles against DuckDB statements of the same result."""

from __future__ import annotations

import pytest

from riskforge.operators import quality as R
from riskforge.plans import models as Mo
from riskforge.plans import profiling as P
from riskforge.plans import quality as Q
from tests.compare import assert_matches
from tests.conftest import data_root

CASES = [
    (Mo.risk_segments, Mo.RISK_SEGMENTS_SQL, ["band"]),
    (Q.check_references, Q.CHECK_REFERENCES_SQL, ["child", "fk", "parent"]),
    (Q.check_month_continuity, Q.CHECK_MONTH_CONTINUITY_SQL, ["table_name", "entity_id"]),
    (Q.duplicate_impact, Q.DUPLICATE_IMPACT_SQL, ["scope", "state"]),
    (Q.check_freshness, Q.CHECK_FRESHNESS_SQL, ["table_name"]),
    (Q.check_rules, Q.CHECK_RULES_SQL, ["rule_id"]),
    (P.duplicate_rows, P.DUPLICATE_ROWS_SQL, ["rows"]),
    (P.rows_per_parent, P.ROWS_PER_PARENT_SQL, ["table_name", "fk_column"]),
    (P.value_shares, P.VALUE_SHARES_SQL, ["table_name", "column_name", "value"]),
    (P.preview_rows, P.PREVIEW_ROWS_SQL, ["sk_id_bureau"]),
    (P.key_profile, P.KEY_PROFILE_SQL, ["table_name", "key_columns"]),
    (P.null_profile, P.NULL_PROFILE_SQL, ["column_name"]),
    (P.top_null_columns, P.TOP_NULL_COLUMNS_SQL, ["column_name"]),
    (P.bronze_null_report, P.BRONZE_NULL_REPORT_SQL, ["table_name", "column_name"]),
    (P.schema_info, P.SCHEMA_INFO_SQL, ["position"]),
    (P.null_bands, P.NULL_BANDS_SQL, ["band"]),
    (P.dtype_counts, P.DTYPE_COUNTS_SQL, ["table_name", "dtype"]),
    (P.categorical_cardinality, P.CATEGORICAL_CARDINALITY_SQL, ["column_name"]),
    (P.cardinality_classes, P.CARDINALITY_CLASSES_SQL, ["table_name", "column_name"]),
    (P.table_profile, P.TABLE_PROFILE_SQL, ["section", "column_name", "metric"]),
    (P.profile_all_tables, P.PROFILE_ALL_TABLES_SQL, ["table_name", "section", "column_name", "metric"]),
    (Q.check_contract, Q.CHECK_CONTRACT_SQL, ["column_name"]),
    (Q.quality_report, Q.QUALITY_REPORT_SQL, ["table_name"]),
    (Q.null_patterns, Q.NULL_PATTERNS_SQL, ["table_name", "pattern"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[f"{c[0].__module__.rsplit('.', 1)[1]}.{c[0].__name__}" for c in CASES])
def test_job_matches_sql_statement(spark, job, sql, keys, folder):
    root = f"{data_root()}/{folder}"
    got = job(spark, root)
    assert_matches(got, sql, root, keys, rel=1e-9, abs_=1e-9)


def test_failing_rows_are_listed_for_each_rule_they_fail(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "b")], "k long, v string")
    rules = [R.not_null("present", "t", "v"), R.allowed("known", "t", "v", ["a"]), R.unique("single", "t", "k")]
    failed = sorted((r["rule_id"], r["row"]) for r in R.rule_failures(df, rules).collect())
    assert failed == [
        ("known", '{"k":1,"v":null}'), ("known", '{"k":2,"v":"b"}'), ("present", '{"k":1,"v":null}'),
        ("single", '{"k":1,"v":"a"}'), ("single", '{"k":1,"v":null}'),
    ]
    assert {(r["rule_id"], r["checked"], r["failed"]) for r in R.rule_summary(df, rules).collect()} == {("present", 3, 1), ("known", 3, 2), ("single", 3, 2)}
