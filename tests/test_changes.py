"""Comparing two extracts of a table, on made-up rows."""

from __future__ import annotations

from riskforge.operators.changes import compare_extracts

SCHEMA = "id string, amount double, note string, state string"
NAN = float("nan")


def test_differences_are_named_and_equal_values_are_not(spark):
    old = [("same", 1.0, "a", "x"), ("nan", NAN, None, "x"), ("zero", 0.0, "", "x"), ("gone", 1.0, "a", "x"), ("null", None, "a", "x"), ("shift", 1.0, None, "a"), ("case", 1.0, "a ", None)]
    new = [("same", 1.0, "a", "x"), ("nan", NAN, None, "x"), ("zero", -0.0, "", "x"), ("more", 1.0, "a", "y"), ("null", NAN, "a", "x"), ("shift", 1.0, "a", None), ("case", 1.0, "A", "z")]
    df_old, df_new = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    got = {r.id: tuple(r)[1:] for r in compare_extracts(df_old, df_new, "id", "state").collect()}
    assert got == {
        "gone": ("removed", None, "x", None),
        "more": ("added", None, None, "y"),
        "null": ("changed", "amount", "x", "x"),
        "shift": ("changed", "note,state", "a", None),
        "case": ("changed", "note,state", None, "z"),
    }
    assert compare_extracts(df_old, df_old.orderBy("id"), "id", "state").count() == 0
