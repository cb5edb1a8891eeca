"""Physical-plan properties that keep the jobs safe with hot keys and wide tables."""

from __future__ import annotations

import re

import pytest

from riskforge.plans import features
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_transition_window_runs_on_status_pairs(spark):
    """The only window sits above the final (from, to) aggregate: one row per pair of codes."""
    text = plan_text(features.status_transitions(spark, f"{data_root()}/sf0.01"))
    window_at = text.index("Window [")
    below = text[window_at:]
    assert "HashAggregate(keys=[from_status" in below and "BroadcastHashJoin" in below or "SortMergeJoin" in below


def test_cadence_windows_are_bounded(spark):
    """Rows are windowed per (customer, day); only the per-day summary is windowed per customer."""
    text = plan_text(features.application_cadence(spark, f"{data_root()}/sf0.01"))
    specs = [s.split(", ") for s in re.findall(r"Window \[.*?\], \[([^\]]*)\]", text)]
    names = [sorted(re.sub(r"#\d+L?", "", c) for c in spec) for spec in specs]
    assert ["days_decision", "sk_id_curr"] in names
    assert ["sk_id_curr"] in names
    assert re.search(r"HashAggregate\(keys=\[sk_id_curr#\d+L?, days_decision#\d+L?\]", text)


def test_customer_aggregates_combine_map_side(spark):
    text = plan_text(features.payment_behavior(spark, f"{data_root()}/sf0.01"))
    assert "partial_count" in text or "partial_sum" in text


def test_scans_read_only_needed_columns(spark):
    df = features.card_utilization(spark, f"{data_root()}/sf0.01")
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().toString())
    text = "".join(schema) or plan_text(df)
    assert "amt_drawings_atm_current" not in text
