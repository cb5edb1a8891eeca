"""Word use of made-up sources, against exact arithmetic in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskforge.llm import divergence, jobs

LOWER = {c: c + 32 for c in range(65, 91)}
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def brute_force(rows, least_docs=3, top=200):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(LOWER) for t in re.findall(TERM, text or "")]
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def share(name):
            own = sum((counts[g] for g in groups if g[0] == lang and name in (None, g[1])), Counter())
            total = sum(own[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (own[t] + 1) // total for t in kept}

        p, price = share(source), lambda a, b: (a - b) ** 2 // b
        pairs = [(s, sum(price(p[t], q[t]) for t in kept)) for l, s in groups if l == lang and s != source for q in [share(s)]]
        q = share(None)
        terms = [(t, price(p[t], q[t])) for t in kept if counts[lang, source][t] > 0 and p[t] > q[t]]
        for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
            ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
            out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in "aBécß" for b in ["", "x", "Yy", "ñ", "zz", "É"]]
    out = [(None, None, None), ("en", "only here", "x1 9"), ("de", "a", ""), ("en", "s0", "long " * 20000)]
    for i in range(120):
        some = vocabulary[i % 4 * 5 :]
        out.append((rng.choice(["en", "de", None]), f"s{i % 5}", rng.choice([" ", ",", "4"]).join(rng.choice(some) for _ in range(rng.randint(1, 60)))))
    return out + out[-2:]


@pytest.mark.parametrize("cells", [divergence.CELLS, 40])
def test_audit_equals_plain_arithmetic(spark, rows, monkeypatch, cells):
    """With one range of terms for each language, and with several."""
    monkeypatch.setattr(divergence, "CELLS", cells)
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, n int")
    got = divergence.audit(df, top_terms=7).collect()
    assert sorted(map(tuple, got)) == brute_force(rows, top=7)


def test_empty_table(spark):
    assert divergence.audit(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_equal_subtrees_are_one_node():
    trees = divergence.SegmentTrees(np.array([[0, 0, 0, 0, 1, 0, 1, 0], [0, 0, 0, 0, 0, 0, 1, 0]]))
    assert [level.shape[1] for level in trees.levels] == [2, 3, 2]
    other, theirs, own, times = trees.matched_leaves(0, np.array([1]))
    assert sorted(zip(own, theirs, times)) == [(0, 0, 6), (1, 0, 1), (1, 1, 1)]


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 7, 10**14]), 3 * 10**14 + 1
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]


def test_the_job_returns_its_columns(spark, sf0001):
    got = jobs.source_divergence(spark, sf0001)
    assert got.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    assert {r.part for r in got.select("part").distinct().collect()} == {"pair", "term"}
