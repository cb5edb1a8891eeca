"""Vector operators against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from riskforge.llm import cap_filters, rotated_codes
from riskforge.llm.components import connected_components, local_labels

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string, rank string"


@pytest.fixture(scope="module")
def vectors():
    """Clusters of noisy copies, exact copies and vectors that have no direction."""
    rng = np.random.default_rng(4)
    rows = []
    for cluster in range(60):
        centre = rng.normal(size=16)
        for _ in range(rng.integers(1, 12)):
            rows.append(((centre + rng.normal(size=16) * 0.2).astype(np.float32).tolist(), cluster % 3))
    rows += [(rows[0][0], rows[0][1])] * 30 + [(rows[1][0], None), (None, 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None] * 16, 1), ([], 1), ([1.0, 2.0], 1)]
    return [(i, v, label) for i, (v, label) in enumerate(rows)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(i, v, label, "x", "x") for i, v, label in vectors], SCHEMA)


def usable(v):
    return bool(v) and None not in v and np.isfinite(v).all() and np.any(v)


@pytest.mark.parametrize("part", [2048, 16])
def test_near_duplicates_equal_all_pairs(table, vectors, monkeypatch, part):
    monkeypatch.setattr(cap_filters, "PART", part)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in cap_filters.near_duplicates(table, threshold=0.93).collect()}
    links = {i: set() for i, _, _ in vectors}
    for i, v, a in vectors:
        for j, w, b in vectors:
            if i < j and a is not None and a == b and usable(v) and usable(w) and len(v) == len(w):
                v_, w_ = np.array(v, float), np.array(w, float)
                if v_ @ w_ / np.linalg.norm(v_) / np.linalg.norm(w_) >= 0.93:
                    links[i].add(j)
                    links[j].add(i)
    ends = [(i, j) for i in links for j in links[i]]
    roots = local_labels(len(vectors), *np.array(ends).T)
    assert got == {i: (len(links[i]), roots[i], roots[i] == i) for i in links}


def test_neighbours_equal_brute_force(table, vectors, monkeypatch):
    monkeypatch.setattr(rotated_codes, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(rotated_codes, "QUERIES_PER_BLOCK", 20)
    got = {}
    for r in rotated_codes.nearest(table, table.where("vec_id % 5 = 0"), k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = total = 0
    for i, v, _ in vectors:
        if i % 5 == 0 and usable(v):
            near = [(-(np.array(w, float) * np.array(v, float)).sum(), j) for j, w, _ in vectors if j != i and usable(w) and len(w) == len(v)]
            best = [(j, -s) for s, j in sorted(near)[:7]]
            hits, total = hits + len(set(best) & set(got.get(i, []))), total + len(best)
    assert hits >= 0.99 * total and set(got) <= {i for i, v, _ in vectors if i % 5 == 0 and usable(v)}


def test_empty_tables(table):
    assert cap_filters.near_duplicates(table.limit(0)).count() == 0
    assert rotated_codes.nearest(table.limit(0), table.limit(0)).count() == 0


def test_components_of_a_path_a_star_and_self_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 30)] + [(200, 200), (None, 3), (5, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 30)}
