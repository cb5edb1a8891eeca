"""Ranked search over made-up texts, against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from riskforge.llm import jobs, ranked_search

LOWER = {c: c + 32 for c in range(65, 91)}
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return [t.translate(LOWER) for t in re.findall(TERM, text or "")]


def brute_force(texts, items, k):
    counts = [(i, Counter(terms(t))) for i, t in texts]
    counts = [(i, c) for i, c in counts if c]
    documents, length = len(counts), sum(sum(c.values()) for _, c in counts)
    frequency = Counter(t for _, c in counts for t in c)
    asked = defaultdict(set)
    for i, text in items:
        asked[i] |= set(terms(text))
    out = []
    for item, wanted in asked.items():
        found = []
        for i, c in counts:
            norm = 10 + 90 * sum(c.values()) * documents // length
            weight = lambda t: int(1000 * math.log((2 * documents + 2) / (2 * frequency[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in wanted if c[t])
            if score > 0:
                found.append((-score, i is None, i or 0))
        out += [(str(item), at + 1, None if none else i, -score) for at, (score, none, i) in enumerate(sorted(found)[:k])]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(11)
    vocabulary = [f"w{n}" for n in range(60)] + ["The", "É", "ß9"]
    weights = [1 / (n + 1) for n in range(len(vocabulary))]
    salad = lambda n: " ".join(rng.choices(vocabulary, weights, k=n))
    texts = [(i, salad(rng.choice([1, 5, 30, 200]))) for i in range(700)]
    texts += [(9000, None), (9001, ""), (9002, " ,"), (None, "w1 w2 w3"), (9003, "w1 w2 w3"), (9004, "w1 w2 w3"), (9004, "w1 w2 w3"), (9005, "w5 " * 30000)]
    items = [(i, salad(rng.choice([1, 3, 12]))) for i in range(25)] + [(3, "w7"), (None, "w8 w9"), (50, None), (51, "unknown"), (52, "w1 w2 w3")]
    return texts, items


@pytest.fixture(scope="module")
def tables(spark, made_up):
    texts, items = made_up
    documents = spark.createDataFrame([(*r, "x", "y") for r in texts], "doc_id long, text string, item_id string, n string")
    return documents.repartition(3), spark.createDataFrame([(*r, 1) for r in items], "item_id int, text string, doc_id int")


@pytest.mark.parametrize("cells, at_once", [(ranked_search.CELLS, ranked_search.TERMS_AT_ONCE), (4000, 50)])
def test_best_documents_equal_scoring_them_all(tables, made_up, monkeypatch, cells, at_once):
    """With all queries at once in one segment a task, and with several passes over small segments."""
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", at_once)
    monkeypatch.setattr(ranked_search, "BLOCK", 8)
    got = ranked_search.search(*tables, k=10).collect()
    assert sorted(((str(r.item_id), r.rank, r.doc_id, r.score) for r in got), key=str) == brute_force(*made_up, 10)


def test_empty_tables(tables):
    documents, items = tables
    assert ranked_search.search(documents.limit(0), items).count() == 0
    assert ranked_search.search(documents, items.limit(0)).count() == 0


def test_the_job_returns_its_columns(spark, sf0001):
    got = jobs.benchmark_matches(spark, sf0001)
    assert got.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert got.where("rank = 1").count() > 0
