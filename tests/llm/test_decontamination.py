"""Benchmark passages in made-up texts, against a plain Python search."""

from __future__ import annotations

import random
import re

import pytest

from riskforge.llm import decontamination, jobs

LOWER = {c: c + 32 for c in range(65, 91)}
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, (text or "").translate(LOWER))


def brute_force(text, items, size=10):
    own, covered, named = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        for at in range(max(1, len(item) - size + 1)) if item else ():
            window = item[at : at + size]
            for start in range(len(own) - len(window) + 1):
                if own[start : start + len(window)] == window:
                    covered |= set(range(start, start + len(window)))
                    named |= {str(item_id)} - {"None"}
    return len(own), covered, sorted(named)


@pytest.fixture(scope="module")
def made_up():
    """Word salad with some passages of the items set into it, in other spelling."""
    rng = random.Random(5)
    vocabulary = ["The", "of", "é", "Ünder", "x1", "42", "ΑΣ", "b"]
    salad = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(salad(n))) for i, n in enumerate([12, 25, 10, 9, 3, 60, 1])]
    items += [(7, None), (8, " ,, "), (None, " ".join(salad(14))), (1, " ".join(salad(11))), (9, items[0][1])]
    texts = [(100 + i, t) for i, t in enumerate([None, "", " \n", "a", ",The; of", "word " * 30000])]
    for i in range(40):
        passage = rng.choice([t for _, t in items if t]).split(" ")
        cut = passage[: rng.choice([len(passage), 10, 9])]
        parts = salad(rng.choice([0, 5, 40])) + cut + ["zz"] * (i % 2) + cut + salad(rng.choice([0, 7]))
        texts.append((i, rng.choice(["", "- "]) + rng.choice([" ", ", ", "\n"]).join(parts).upper().replace("É", "é").replace("Ü", "Ü")))
    return texts + [(None, "x " + items[0][1]), texts[-1], texts[-1], (texts[-1][0], "other text")], items


@pytest.fixture(scope="module")
def tables(spark, made_up):
    texts, items = made_up
    documents = spark.createDataFrame([(i, t, "a", "b") for i, t in texts], "doc_id long, text string, words string, key string")
    return documents, spark.createDataFrame([(*r, "c") for r in items], "item_id long, text string, doc_id string")


def test_hits_equal_a_plain_search(tables, made_up):
    texts, items = made_up
    got = decontamination.find_passages(*tables).collect()
    assert len(got) == len(texts)
    spans = lambda r: {w for s in r.spans for w in range(s.first, s.last + 1)}
    found = sorted((str(r.doc_id), r.n_words, sorted(spans(r)), r.items) for r in got)
    wanted = [(str(i), *brute_force(t, items)) for i, t in texts]
    assert found == sorted((i, n, sorted(covered), named) for i, n, covered, named in wanted)
    for row in got:
        assert row.n_hit == len(spans(row))
        assert all(a.last + 1 < b.first for a, b in zip(row.spans, row.spans[1:]))


def test_windows_too_many_to_send_give_the_same(tables, monkeypatch):
    whole = sorted(map(str, decontamination.find_passages(*tables).collect()))
    monkeypatch.setattr(decontamination, "SENT_WINDOWS", 0)
    assert sorted(map(str, decontamination.find_passages(*tables).collect())) == whole


def test_removal_takes_out_the_hit_words_and_nothing_else(tables, made_up):
    texts, items = made_up
    cleaned = decontamination.remove_passages(*tables)
    assert cleaned.columns == tables[0].columns
    wanted = []
    for i, text in texts:
        _, covered, _ = brute_force(text, items)
        pieces = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*", text or "")
        kept = "".join(p for at, p in enumerate(pieces) if at not in covered)
        lead = (text or "")[: len(text or "") - len("".join(pieces))]
        wanted.append((i, text if not covered else lead + kept))
    assert sorted((str(r.doc_id), str(r.text)) for r in cleaned.collect()) == sorted((str(i), str(t)) for i, t in wanted)
    clean = decontamination.remove_passages(*tables, whole_documents=True)
    assert sorted(str(r.text) for r in clean.collect()) == sorted(str(t) for _, t in texts if not brute_force(t, items)[1])


def test_empty_tables(tables):
    documents, benchmark = tables
    assert decontamination.find_passages(documents.limit(0), benchmark).count() == 0
    assert decontamination.find_passages(documents, benchmark.limit(0)).where("n_hit = 0").count() == documents.count()


def test_the_job_returns_its_columns(spark, sf0001):
    got = jobs.contaminated_documents(spark, sf0001)
    assert got.dtypes == [("doc_id", "bigint"), ("n_words", "bigint"), ("n_hit", "bigint"), ("n_items", "bigint"), ("items_sha256", "string"), ("contaminated", "boolean")]
    assert 0 < got.where("contaminated").count() < got.count()
