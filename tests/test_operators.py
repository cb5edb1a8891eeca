"""Profiling, cleaning and quality operators on small hand-made frames, checked by hand or with pandas."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskforge.functions import text as TX
from riskforge.operators import clean as C
from riskforge.operators import profile as P
from riskforge.operators import quality as Q
from riskforge.tables import read_table
from tests.conftest import data_root

NAN = float("nan")


@pytest.fixture
def edge(spark):
    # Made-up rows: null shares of 0, 30, 40 and 100 percent, NaN beside null, a row three times.
    rows = [
        (1, "a", 1.0, None, None),
        (2, "b", NAN, "x", None),
        (3, None, None, "y", None),
        (3, None, None, "y", None),
        (3, None, None, "y", None),
        (4, "c", 2.0, None, None),
        (5, "d", 3.0, "z", None),
        (6, "e", 4.0, None, None),
        (7, "f", 5.0, "w", None),
        (8, "g", 6.0, "v", None),
    ]
    return spark.createDataFrame(rows, "id long, s string, d double, t string, empty double")


def test_null_profile_and_bands(edge):
    prof = {r["column_name"]: r for r in P.null_profile(edge).collect()}
    assert prof["id"]["null_pct"] == 0.0 and not prof["id"]["has_nulls"]
    assert prof["s"]["null_count"] == 3 and prof["d"]["null_count"] == 4
    assert prof["t"]["null_pct"] == 30.0 and prof["empty"]["null_pct"] == 100.0
    assert [r["column_name"] for r in sorted(prof.values(), key=lambda r: r["rank"])] == ["empty", "d", "s", "t", "id"]
    bands = {r["band"]: (r["columns"], r["column_names"]) for r in P.null_bands(edge).collect()}
    assert bands == {"high": (1, ["empty"]), "medium": (3, ["d", "s", "t"]), "low": (0, [])}


def test_band_edges_are_exact(spark):
    df = spark.createDataFrame([(i, None if i < 2 else 1.0, None if i < 5 else 1.0) for i in range(10)], "i long, a double, b double")
    bands = {r["band"]: r["column_names"] for r in P.null_bands(df).collect()}
    assert bands == {"high": [], "medium": ["b"], "low": ["a"]}


def test_empty_table_profiles(spark):
    df = spark.createDataFrame([], "a long, b string")
    prof = P.null_profile(df).collect()
    assert all(r["null_pct"] is None for r in prof)
    assert P.duplicate_rows(df).first().asDict() == {"rows": 0, "distinct_rows": 0, "duplicate_rows": 0, "duplicate_pct": None}
    assert {r["non_null"] for r in P.schema_info(df).collect()} == {0}
    shape = {(r["section"], r["metric"]): r["value"] for r in P.table_profile(df, [["a"]]).collect() if r["section"] == "shape"}
    assert shape[("shape", "rows")] == 0


def test_duplicates_and_keys(edge):
    d = P.duplicate_rows(edge).first()
    assert (d["rows"], d["distinct_rows"], d["duplicate_rows"]) == (10, 8, 2)
    keys = {r["key_columns"]: r for r in P.key_profile(edge, [["id"], ["s", "t"]]).collect()}
    assert keys["id"]["duplicates"] == 2 and not keys["id"]["is_key"]
    assert keys["s,t"]["distinct"] == 8 and keys["s,t"]["null_rows"] == 6


def test_distinct_counts_match_pandas(spark, edge):
    pdf = edge.toPandas()
    card = {r["column_name"]: r for r in P.categorical_cardinality(edge).collect()}
    assert card["s"]["distinct_values"] == pdf["s"].nunique() and card["s"]["null_count"] == 3
    classes = {r["column_name"]: r for r in P.cardinality_classes(edge, low=3, high=6).collect()}
    assert classes["d"]["distinct_values"] == pdf["d"].nunique()
    assert classes["empty"]["distinct_values"] == 0 and classes["empty"]["class"] == "low"
    approx = {r["column_name"]: r["approx_distinct"] for r in P.approx_distinct_counts(edge).collect()}
    assert approx["empty"] == 0 and approx["d"] == pdf["d"].nunique()


def test_value_shares_round_half_even(spark):
    rows = [("a",)] * 1 + [("b",)] * 7 + [(None,)] * 3
    df = spark.createDataFrame(rows, "v string")
    shares = {r["value"]: r for r in P.value_shares(df, "v", 1).collect()}
    assert shares["a"]["pct"] == 12.5 and math.isclose(shares["a"]["pct_exact"], 12.5)
    eighth = spark.createDataFrame([("a",)] + [("b",)] * 799, "v string")
    assert {r["value"]: r["pct"] for r in P.value_shares(eighth, "v", 2).collect()}["a"] == 0.12


def test_surrogate_key_unique_and_repeatable(spark):
    # Made-up rows: exact copies, and nulls in different columns.
    rows = [(1, "a", None), (1, "a", None), (1, "a", None), (1, None, "a"), (None, "a", "1")]
    df = spark.createDataFrame(rows, "x long, y string, z string")
    one = C.surrogate_key(df, chunk=2).collect()
    two = C.surrogate_key(df.repartition(3).orderBy(F.rand(7)), chunk=2).collect()
    assert len({r["row_key"] for r in one}) == 5
    assert sorted(map(str, one)) == sorted(map(str, two))


def test_deduplicate_is_idempotent(spark):
    bb = read_table(spark, f"{data_root()}/odd", "bureau_balance")
    once = C.deduplicate(bb, ["sk_id_bureau", "months_balance"], ["status"])
    twice = C.deduplicate(once, ["sk_id_bureau", "months_balance"], ["status"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == bb.select("sk_id_bureau", "months_balance").distinct().count()
    plain = C.deduplicate(bb)
    assert C.deduplicate(plain).count() == plain.count() == bb.distinct().count()


def test_standardize_schema(spark):
    # Made-up rows with untidy names, Unicode spaces and values that do not cast.
    df = spark.createDataFrame(
        [("  12.5 ", "2.0", " CA ", "2019-01-31"), ("abc", "2.5", "", "not a date"), (None, "7", None, "2018-02-01")],
        "`Amount Requested` string, `Policy-Code` string, State string, `Application Date` string",
    )
    typed, report = C.standardize_schema(df, {"amount_requested": "double", "policy_code": "bigint", "application_date": "date"})
    assert typed.columns == ["amount_requested", "policy_code", "state", "application_date"]
    rows = typed.collect()
    assert rows[0]["amount_requested"] == 12.5 and rows[0]["policy_code"] == 2 and rows[0]["state"] == "CA"
    assert rows[1]["amount_requested"] is None and rows[1]["policy_code"] is None and rows[1]["state"] is None
    fails = {r["column_name"]: r["failed_casts"] for r in report.collect()}
    assert fails == {"amount_requested": 1, "policy_code": 1, "application_date": 1}


def test_impute_strategies(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 4.0, "b", None), (2, NAN, 1.0, "a", 3.0), (3, 3.0, 3.0, "a", None), (4, None, 2.0, "b", None), (5, 2.0, None, None, 1.0)],
        "k long, m double, med double, mode string, c double",
    )
    out = {r["k"]: r for r in C.impute(df, {"m": "mean", "med": "median", "mode": "mode", "c": ("constant", 0.0)}, "k").collect()}
    assert out[2]["m"] == 2.0 and out[2]["m_was_missing"] and out[4]["m"] == 2.0
    assert out[5]["med"] == 2.0 and out[5]["med_was_missing"]
    assert out[5]["mode"] == "a" and not out[1]["mode_was_missing"]
    assert out[1]["c"] == 0.0 and out[2]["c"] == 3.0 and not out[2]["c_was_missing"]


def test_rare_categories_fold_into_other(spark):
    titles = ["Teacher"] * 3 + [" teacher  "] * 2 + ["TEACHER"] + ["Nurse"] * 2 + ["Café"] + [None, "  "]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "id string, emp_title string")
    out = {r["id"]: r["emp_title_group"] for r in C.group_rare_categories(df, "emp_title", 3, "id").collect()}
    assert [out[str(i)] for i in range(6)] == ["teacher"] * 6
    assert out["6"] == "other" and out["8"] == "other"
    assert out["9"] is None and out["10"] is None


def test_category_codes_by_frequency_then_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), ("a",), (None,)], "v string")
    codes = {r["value"]: (r["code"], r["frequency"]) for r in C.category_codes(df).collect()}
    assert codes == {"a": (1, 2), "b": (2, 2), "c": (3, 1)}
    encoded = [r["v"] for r in C.apply_codes(df, C.category_codes(df), ["v"]).collect()]
    assert sorted(encoded) == [0, 1, 1, 2, 2, 3]


def test_drop_sparse_columns(spark):
    df = spark.createDataFrame([(1, None, 1.0), (2, None, None)], "a long, b string, c double")
    cleaned, report = C.drop_sparse_columns(df, 40.0)
    assert cleaned.columns == ["a"]
    assert {r["column_name"]: r["kept"] for r in report.collect()} == {"a": True, "b": False, "c": False}


def test_check_contract(spark):
    bureau = read_table(spark, f"{data_root()}/odd", "bureau")
    contract = [("sk_id_curr", "bigint", True), ("days_enddate_fact", "bigint", False), ("amt_annuity", "double", True), ("nope", "string", False)]
    issues = {r["column_name"]: r["issue"] for r in Q.check_contract(bureau, contract).collect()}
    assert issues["sk_id_curr"] == "ok" and issues["days_enddate_fact"] == "type"
    assert issues["amt_annuity"] == "nulls" and issues["nope"] == "missing" and issues["credit_type"] == "extra"


def test_null_patterns_add_up(spark):
    prev = read_table(spark, f"{data_root()}/odd", "previous_application")
    pats = Q.null_patterns(prev).collect()
    assert sum(r["rows"] for r in pats) == prev.count()
    assert math.isclose(sum(r["pct"] for r in pats), 100.0)
    pdf = prev.toPandas()
    cols = [c for c in pdf.columns if pdf[c].isna().any()]
    expected = pdf[cols].isna().apply(lambda r: ",".join(c for c in cols if r[c]), axis=1).value_counts()
    assert {r["pattern"]: r["rows"] for r in pats} == expected.to_dict()


def test_month_continuity_by_hand(spark):
    df = spark.createDataFrame(
        [(1, -5), (1, -4), (1, -1), (1, 0), (1, 0), (2, -3), (2, None), (3, -9), (3, -7), (3, -5)],
        "sk_id_prev long, months_balance long",
    )
    out = {r["entity_id"]: r for r in Q.month_continuity(df, "sk_id_prev").collect()}
    assert (out[1]["months"], out[1]["missing_months"], out[1]["gaps"], out[1]["repeated_rows"]) == (4, 2, 1, 1)
    assert (out[2]["months"], out[2]["gaps"], out[2]["null_month_rows"]) == (1, 0, 1)
    assert (out[3]["missing_months"], out[3]["gaps"]) == (2, 2)


def test_quality_report_matches_pieces(spark):
    from riskforge.plans.quality import quality_report

    root = f"{data_root()}/odd"
    rep = {r["table_name"]: r for r in quality_report(spark, root).collect()}
    rej = read_table(spark, root, "rejected").toPandas()
    assert rep["rejected"]["duplicate_rows"] == int(rej.duplicated().sum())
    assert rep["rejected"]["null_cells"] == int(rej.isna().sum().sum())
    assert rep["rejected"]["key_duplicates"] is None and rep["installments_payments"]["missing_months"] is None


def test_window_free_cadence_on_a_hot_customer(spark):
    """One customer with many same-day applications, checked against a pandas brute force."""
    import random

    rng = random.Random(5)
    rows = [(2_000_000 + i, 100, rng.choice([-30, -30, -20, -5, -1]), rng.choice([None, 1000.0, 2500.0, 7000.0])) for i in range(300)]
    rows += [(3_000_000 + i, 200 + i % 3, -i, float(i)) for i in range(9)]
    df = spark.createDataFrame(rows, "sk_id_prev long, sk_id_curr long, days_decision long, amt_application double")
    from riskforge.operators.features import application_cadence

    got = {r["sk_id_prev"]: r for r in application_cadence(df).collect()}
    pdf = pd.DataFrame(rows, columns=["sk_id_prev", "sk_id_curr", "days_decision", "amt"]).sort_values(["sk_id_curr", "days_decision", "sk_id_prev"])
    pdf["seq"] = pdf.groupby("sk_id_curr").cumcount() + 1
    pdf["gap"] = pdf.groupby("sk_id_curr")["days_decision"].diff()
    pdf["chg"] = pdf["amt"] - pdf.groupby("sk_id_curr")["amt"].shift()
    pdf.loc[pdf["seq"] == 1, "chg"] = float("nan")
    pdf["mean_gap"] = pdf.groupby("sk_id_curr")["gap"].transform("mean")
    for r in pdf.itertuples():
        g = got[r.sk_id_prev]
        assert g["sequence"] == r.seq
        assert (g["days_since_previous"] is None) == pd.isna(r.gap) and (pd.isna(r.gap) or g["days_since_previous"] == r.gap)
        assert (g["amount_change"] is None) == pd.isna(r.chg) and (pd.isna(r.chg) or math.isclose(g["amount_change"], r.chg))
        assert (g["mean_gap_days"] is None) == pd.isna(r.mean_gap) and (pd.isna(r.mean_gap) or math.isclose(g["mean_gap_days"], r.mean_gap))


def test_loan_field_and_percent_operators(spark):
    df = spark.createDataFrame(
        [(" 36 months", "< 1 year", "Dec-2015", "38.64%"), ("60 months", "10+ years", "bad", "-1%"), (None, "n/a", None, "x%")],
        "term string, emp_length string, issue_d string, dti string",
    )
    out = C.parse_percent(C.type_loan_fields(df, dates=["issue_d"]), "dti").collect()
    assert [r["term_months"] for r in out] == [36, 60, None]
    assert [r["emp_years"] for r in out] == [0, 10, None]
    assert str(out[0]["issue_d_date"]) == "2015-12-01" and out[1]["issue_d_date"] is None
    assert [r["dti_pct"] for r in out] == [38.64, -1.0, None]


def test_null_counts_and_composite_keys(edge):
    assert {r["column_name"]: r["null_count"] for r in P.null_counts(edge).collect()}["d"] == 4
    assert P.null_percentages(edge).first()["column_name"] == "empty"
    assert P.duplicate_composite_keys(edge, ["id", "s"]).first()["duplicates"] == 2


def test_text_fields_with_odd_spaces_and_signs(spark):
    df = spark.createDataFrame([("\t38.64%\u00a0", "5+ years"), (" 7 ", "10+ years"), ("x", "\u00a03 years")], "percent string, years string")
    rows = df.select(TX.parse_percent(F.col("percent")), TX.emp_years(F.col("years"))).collect()
    assert [tuple(r) for r in rows] == [(38.64, None), (7.0, 10), (None, 3)]


def test_columns_whose_names_collide_are_all_kept(spark):
    out, _ = C.standardize_schema(spark.createDataFrame([("a", "b")], "`Loan Title` string, `loan-title` string"), {})
    assert out.first().asDict() == {"loan_title": "a", "loan_title_2": "b"}


def test_negative_zero_is_zero(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (None,)], "amount double")
    assert P._distinct_by_column(df, ["amount"]).first()["distinct_values"] == 1
