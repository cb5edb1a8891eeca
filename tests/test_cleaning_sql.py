"""Cleaning steps against DuckDB statements of the same result."""

from __future__ import annotations

import pytest

from riskforge.plans import cleaning as C
from tests.compare import assert_matches, assert_same_rows
from tests.conftest import data_root

CASES = [
    (C.parse_percent, C.PARSE_PERCENT_SQL, ["dti_text"]),
    (C.type_loan_fields, C.TYPE_LOAN_FIELDS_SQL, ["id"]),
    (C.null_placeholders, C.NULL_PLACEHOLDERS_SQL, ["sk_id_prev"]),
    (C.deduplicate, C.DEDUPLICATE_SQL, ["sk_id_bureau", "months_balance"]),
    (C.classify_nulls, C.CLASSIFY_NULLS_SQL, ["table_name", "column_name"]),
    (C.encode_categories, C.ENCODE_CATEGORIES_SQL, ["column_name", "value"]),
    (C.impute, C.IMPUTE_SQL, ["sk_id_curr"]),
    (C.drop_sparse_columns, C.DROP_SPARSE_COLUMNS_SQL, ["column_name"]),
    (C.silver_accepted_loans, C.SILVER_ACCEPTED_LOANS_SQL, ["loan_id"]),
    (C.silver_lender_tables, C.SILVER_LENDER_TABLES_SQL, ["table_name"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_statement(spark, job, sql, keys, folder):
    root = f"{data_root()}/{folder}"
    assert_matches(job(spark, root), sql, root, keys)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_status_matches_sql_rows(spark, folder):
    root = f"{data_root()}/{folder}"
    assert_same_rows(C.normalize_status(spark, root), C.NORMALIZE_STATUS_SQL, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_standardize_schema_matches_sql_rows(spark, folder):
    root = f"{data_root()}/{folder}"
    assert_same_rows(C.standardize_schema(spark, root), C.STANDARDIZE_SCHEMA_SQL, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_requests_match_sql_rows(spark, folder):
    root = f"{data_root()}/{folder}"
    assert_same_rows(C.distinct_requests(spark, root), C.DISTINCT_REQUESTS_SQL, root)
