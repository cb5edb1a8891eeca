"""Similar titles, columns missing together and stored summaries against brute force on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pandas as pd
import pytest

from riskforge.operators.load_profiles import profile_to_date, summarise_loads
from riskforge.operators.null_sets import missing_together
from riskforge.operators.titles import standard_titles
from riskforge.streaming.totals import current_totals, merge_batch, payments_to_date
from riskforge.tables import read_table

NAN = float("nan")


def close(a, b):
    """Whether one inserted, deleted or replaced character turns one title into the other."""
    if a == b or abs(len(a) - len(b)) > 1 or min(len(a), len(b)) < 5:
        return False
    shared = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[shared + (len(a) >= len(b)) :] == b[shared + (len(b) >= len(a)) :]


def test_titles_follow_their_commonest_spelling(spark):
    rng = random.Random(8)
    words = ["teacher", "teachr", "teachers", "teacherss", "nurse", "nurses", "nurze", "cook", "cooks", "aaaaaa", "aaaaa", "größe x", "grösse x", "größe", "manager of everything " * 20]
    rows = [(rng.choice(["", " "]) + (w.upper() if rng.random() < 0.3 and "ß" not in w else w),) for w in rng.choices(words, range(1, len(words) + 1), k=600)]
    counts = Counter(" ".join(r[0].lower().split()) for r in rows)
    order = sorted(counts, key=lambda t: (-counts[t], t))

    def standard(title):
        better = [t for t in order[: order.index(title)] if close(t, title)]
        return standard(better[0]) if better else title

    got = standard_titles(spark.createDataFrame([*rows, (None,), (" ",)], "t string"), "t").collect()
    assert {(r.title, r.loans, r.standard_title) for r in got} == {(t, n, standard(t)) for t, n in counts.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_sets_of_missing_columns_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    names = list("abcdefg")
    rows = []
    for _ in range(200):
        block, other = rng.random() < 0.4, rng.random() < 0.3
        gone = [block, other, block, rng.random() < 0.2, True, False, block or other]
        rows.append([None if g else 1.0 for g in gone])
    df = spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names))
    flags = pd.DataFrame(rows).isna().to_numpy()
    wanted = {}
    for size in range(2, len(names) + 1):
        for columns in combinations(range(len(names)), size):
            held = flags[:, columns].all(axis=1)
            if held.sum() >= 20 and not any(flags[held][:, c].all() for c in range(len(names)) if c not in columns):
                alone = flags.mean(axis=0)[list(columns)].prod()
                wanted[",".join(names[c] for c in columns)] = (size, held.sum(), held.mean(), held.mean() / alone)
    got = {r.column_set: tuple(r)[1:] for r in missing_together(df).collect()}
    assert set(got) == set(wanted) and len(got) > 3
    assert all(got[k] == pytest.approx(wanted[k]) for k in got)
    assert missing_together(df.select("f")).count() == 0 and missing_together(df.limit(0)).count() == 0


def test_profile_grows_with_loads_and_replaces_repeated_ones(spark, tmp_dir):
    rng = random.Random(5)
    rows = [(str(2001 + i % 3), rng.choice([None, NAN, 0.0, -0.0, rng.random()]), rng.choice([None, "a", "b", str(i)]), None) for i in range(6000)]
    df = spark.createDataFrame(rows, "load string, x double, t string, none double")
    for load in ("2001", "2002", "2003", "2002"):
        summarise_loads(df.where(f"load = '{load}'"), "load", f"{tmp_dir}/store")
    for r in profile_to_date(spark, f"{tmp_dir}/store").collect():
        place = {"x": 1, "t": 2, "none": 3}[r.column_name]
        values = [row[place] for row in rows if row[0] <= r.load]
        present = [v for v in values if v is not None and v == v]
        assert (r.rows, r.missing) == (len(values), len(values) - len(present))
        assert abs(r.approx_distinct - len(set(present))) <= 0.1 * len(set(present))
        if r.column_name == "x":
            assert min(sum(v <= r.approx_median for v in present), sum(v >= r.approx_median for v in present)) >= 0.47 * len(present)
        else:
            assert r.approx_median is None


def test_payment_totals_count_each_batch_once(spark, sf0001, tmp_dir):
    payments = read_table(spark, sf0001, "installments_payments")
    landing, store, checkpoint = (f"{tmp_dir}/{n}" for n in ("landing", "store", "checkpoint"))
    parts = payments.randomSplit([1.0, 1.0, 1.0], seed=2)
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(landing)
    payments_to_date(spark, landing, store, checkpoint, max_files_per_trigger=1)
    parts[2].coalesce(1).write.mode("append").parquet(landing)
    payments_to_date(spark, landing, store, checkpoint)
    got = payments_to_date(spark, landing, store, checkpoint).toPandas().set_index("sk_id_prev").sort_index()

    pdf = payments.toPandas()
    by_loan = pdf.groupby("sk_id_prev")
    assert (got["events"] == by_loan.size()).all() and (got["payments"] == by_loan["amt_payment"].count()).all()
    assert got["total_paid"].sub(by_loan["amt_payment"].sum()).abs().max() < 1e-6
    assert got["last_payment_day"].equals(by_loan["days_entry_payment"].max().rename("last_payment_day"))
    # A batch delivered again replaces what it wrote.
    merge_batch(parts[2], 2, store)
    assert current_totals(spark, store).agg({"events": "sum"}).first()[0] == len(pdf)
