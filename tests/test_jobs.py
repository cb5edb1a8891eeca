"""Job-level laws: feature grain, Silver counts, mart grain and held-out model quality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskforge.operators import models as M
from riskforge.operators import portfolio as L
from riskforge.plans import cleaning, features, marts, models
from riskforge.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_feature_row_per_application(spark, folder):
    root = f"{data_root()}/{folder}"
    feats = features.customer_features(spark, root)
    app = read_table(spark, root, "application_train")
    assert feats.count() == app.count() == feats.select("sk_id_curr").distinct().count()
    counts = [c for c in feats.columns if c in ("bureau_credits", "prev_applications", "card_months", "pos_loans")]
    assert feats.where(" or ".join(f"{c} is null" for c in counts)).count() == 0


def test_silver_lender_counts(spark):
    root = f"{data_root()}/odd"
    rep = {r["table_name"]: r for r in cleaning.silver_lender_tables(spark, root).collect()}
    for t, r in rep.items():
        raw = read_table(spark, root, t)
        assert r["rows_in"] == raw.count() and r["rows_out"] == raw.distinct().count()
        assert r["duplicates_removed"] == r["rows_in"] - r["rows_out"]


def test_silver_loans(spark):
    root = f"{data_root()}/odd"
    acc = cleaning.silver_accepted_loans(spark, root)
    assert acc.count() == acc.select("loan_id").distinct().count()
    assert acc.where("loan_id is null").count() == 0
    rej = cleaning.silver_rejected_loans(spark, root)
    raw = read_table(spark, root, "rejected")
    assert rej.count() == raw.distinct().count() == rej.select("row_key").distinct().count()


def test_facts_keep_their_grain(spark):
    rep = marts.build_facts(spark, f"{data_root()}/odd").collect()
    assert len(rep) == 9 and all(r["grain_kept"] for r in rep)
    dims = {r["dimension"]: r for r in marts.build_dimensions(spark, f"{data_root()}/odd").collect()}
    assert all(r["rows"] == r["distinct_keys"] for r in dims.values())


def test_default_model_quality_and_repeatability(spark):
    root = f"{data_root()}/sf0.1"
    data, numeric, categorical = M.default_model_inputs(read_table(spark, root, "application_train"), features.customer_feature_frame(spark, root))
    data = data.cache()
    holdout = F.col("sk_id_curr") % models.HOLDOUT_MODULUS == 0
    _, scores, auc = M.fit_default_model(data, numeric, categorical, holdout)
    _, again, _ = M.fit_default_model(data, numeric, categorical, holdout)
    assert auc >= 0.62
    a = {r["sk_id_curr"]: r["score"] for r in scores.collect()}
    b = {r["sk_id_curr"]: r["score"] for r in again.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)
    assert all(k % models.HOLDOUT_MODULUS == 0 and 0.0 <= v <= 1.0 for k, v in a.items())


def test_approval_model_holdout_is_later_years(spark):
    root = f"{data_root()}/sf0.1"
    apps = L.unify_applications(read_table(spark, root, "accepted"), read_table(spark, root, "rejected"))
    _, probs, auc = M.fit_approval_model(apps)
    assert auc >= 0.70
    assert probs.where("app_date < date'2018-01-01'").count() == 0
    assert probs.where("probability < 0 or probability > 1").count() == 0


def test_risk_segments_cover_every_applicant(spark):
    root = f"{data_root()}/sf0.01"
    seg = models.risk_segments(spark, root).collect()
    assert sum(r["customers"] for r in seg) == read_table(spark, root, "application_train").count()


def test_risk_profile_scores_every_applicant_and_ranks_held_out_ones(spark, sf001):
    profile = models.customer_risk_profile(spark, sf001).toPandas()
    assert profile["default_score"].between(0, 1).all() and profile["sk_id_curr"].is_unique
    assert (profile["in_training"] == (profile["sk_id_curr"] % 5 != 0)).all()
    held_out = profile[~profile["in_training"]]
    bad, good = (held_out.loc[held_out["target"] == t, "default_score"].to_numpy() for t in (1, 0))
    assert ((bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2) >= 0.62
