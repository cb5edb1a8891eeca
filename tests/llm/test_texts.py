"""Text operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from riskforge.llm import bloom_lm, byte_bpe, jaccard_join, language_id, license_scan, mixture, token_files, warc_derivatives
from riskforge.session import run_dir
from pyspark.sql import functions as F

LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, ids string, n_tokens string, score string, component_id string"


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER))


def made_up_texts(n=60, seed=3):
    """Invented word salad in which some texts are edited copies of others."""
    rng, texts = random.Random(seed), [None, "", " \n ", "é", "a b", "A  B", "a b 😀x  y   z\n\n q", "word " * 4000]
    for _ in range(n):
        base = [rng.choice(["The", "of", "tion,", "größe", "ñ", "it's", "42", "b"]) for _ in range(rng.choice([4, 7, 12, 40, 150]))]
        for _ in range(rng.randint(1, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    return [(i, t) for i, t in enumerate(texts)] + [(None, "a b c"), (5, "A  B"), (5, "A  B")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """With extra columns that bear the names of results."""
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def definition():
    return byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference():
    import base64

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_whole_text_encoding_and_decodes_back(documents, rows, definition, reference, empty):
    got = byte_bpe.decode(byte_bpe.encode(documents, definition), definition).select("doc_id", "text", "ids", "decoded").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    for row in got:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    assert byte_bpe.encode(empty, definition).count() == 0


def test_encoding_is_right_around_odd_white_space(definition, reference):
    import pyarrow as pa

    from riskforge.llm.words import text_chunks

    rng = random.Random(1)
    texts = ["".join(rng.choice([" ", " ", "\n", "\t", " ", " ", "a", "é", "'s", "1", "!", "😀"]) for _ in range(rng.randint(0, 25))) for _ in range(2000)]
    encoder = byte_bpe.Encoder(definition)
    for first, end, data, starts in text_chunks(pa.array(texts), 5000):
        ids, begins = encoder(data, starts)
        for i in range(first, end):
            assert ids[begins[i - first] : begins[i - first + 1]].tolist() == reference.encode_ordinary(texts[i]), repr(texts[i])


def test_split_characters_are_counted_and_offsets_name_characters(spark, definition):
    df = spark.createDataFrame([("😀 é a",)], "text string")
    row = byte_bpe.encode(df, definition, offsets=True).first()
    assert len(row.char_starts) == len(row.ids) and row.char_starts[0] == 0 and row.char_starts[-1] == 3
    cut = spark.createDataFrame([(row.ids[:1],), (None,)], "ids array<int>")
    part = byte_bpe.decode(cut, definition).collect()
    assert part[0].split_bytes == len(part[0].decoded) > 0 and part[1].decoded == b""


def test_token_files_hold_all_tokens_in_document_order(spark, documents, rows, definition, reference, empty):
    folder = "file://" + run_dir(spark, "test_tokens").removeprefix("file://").removeprefix("file:")
    token_files.write_token_files(documents, definition, folder)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    expected = Counter((i, tuple([*reference.encode_ordinary(t or ""), 0])) for i, t in rows)
    assert Counter((r.doc_id, tuple(memoryview(bytes(r.tokens)).cast("I"))) for r in got) == expected
    position = 0
    for before, row in zip([None, *got], got):
        assert row.start == position
        assert before is None or before.doc_id is None or before.doc_id <= row.doc_id
        position += len(row.tokens) // 4
    token_files.write_token_files(empty, definition, folder + "-empty")
    assert token_files.read_token_files(spark, folder + "-empty").count() == 0


def test_blocks_keep_values_that_need_every_width():
    import numpy as np

    rng = np.random.default_rng(2)
    ids = np.concatenate([rng.integers(0, 1 << bits, 1024) for bits in (1, 5, 9, 16, 31)] + [np.full(1024, 7), np.arange(1024) ** 3])
    data, index = token_files.encode_blocks(ids, 0)
    assert (token_files.decode_blocks(data, index) == ids).all()


def linked_by_hand(rows, size=5, percent=80):
    sets = []
    for _, text in rows:
        w = words(text)
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    return Counter((i, len(s), smallest[g]) for (i, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("percent", [80, 60])
def test_jaccard_groups_equal_all_pairs(documents, rows, empty, percent):
    got = Counter(tuple(r) for r in jaccard_join.linked_groups(documents, percent=percent).collect())
    assert got == linked_by_hand(rows, percent=percent)
    assert jaccard_join.linked_groups(empty).count() == 0


def test_marks_never_differ_in_more_places_than_their_sets(spark):
    values = np.random.default_rng(1).integers(0, 2**63, 3000, dtype=np.uint64)
    sets = [np.unique(values[a:b]) for a, b in ((0, 1000), (0, 1030), (100, 1100), (0, 2500), (0, 20), (0, 1), (0, 0))]
    marks = jaccard_join._marks(np.concatenate(sets), np.cumsum([0, *map(len, sets)])).to_pylist()
    pairs = [(len(np.setxor1d(a, b)), x, y) for a, x in zip(sets, marks) for b, y in zip(sets, marks)]
    found = spark.createDataFrame(pairs, "apart int, x array<long>, y array<long>").selectExpr("apart", f"{jaccard_join._unlike_bits('x', 'y')} AS bits")
    assert all(row.bits <= row.apart and (row.apart - row.bits) % 2 == 0 for row in found.collect())


def test_license_phrases_and_notices(spark, empty):
    texts = {
        1: "x CC-BY y cc by, All rights\nreserved",
        2: "Licensed under the Apache License, Version 2.0.",
        3: "rights reserved all; general license public",
        4: None,
        5: "Permission is hereby granted, free of charge, to any person obtaining a copy of that software and associated documentation files",
        6: "the released license was under a table",
    }
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, matches int")
    got = {r.doc_id: r for r in license_scan.scan(df).collect()}
    assert sorted((m.label, m.start) for m in got[1].matches if m.exact) == [("cc-by", 1), ("cc-by", 4), ("reserved", 6)]
    assert {i: {m.label for m in got[i].matches} for i in (2, 3, 4, 5, 6)} == {2: {"apache-2.0"}, 3: set(), 4: set(), 5: {"mit"}, 6: set()}
    assert got[5].matches[0].containment < 1 and got[4].n_words == 0
    assert license_scan.scan(empty).count() == 0


@pytest.mark.parametrize("in_memory", [8_000_000, 0])
def test_language_model_base_is_exact_and_the_model_beats_it(documents, rows, empty, monkeypatch, in_memory):
    monkeypatch.setattr(bloom_lm, "COUNTS_IN_MEMORY", in_memory)
    got = bloom_lm.score(documents, bloom_lm.fit(documents.where("doc_id % 3 <> 0"))).select("doc_id", "n_tokens", "n_known", "base_score", "score").collect()
    tokens = [(i, [*words(t), ""]) for i, t in rows]
    counts = Counter(w for i, ws in tokens if i is not None and i % 3 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    base = lambda ws: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == Counter((i, len(ws), sum(w in counts for w in ws), round(base(ws), 6)) for i, ws in tokens)
    assert all(r.score <= 0 for r in got)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    assert bloom_lm.score(empty, bloom_lm.fit(empty)).count() == 0


def test_language_model_learns_pairs_of_rare_words(spark):
    # Made-up texts: 20,000 words that all occur three times, each always followed by the same one.
    pairs = [f"a{i} b{i}" for i in range(10_000)]
    model = bloom_lm.fit(spark.createDataFrame([(" ".join(pairs[i : i + 100]),) for i in range(0, 10_000, 100)] * 3, "text string"))
    asked = spark.createDataFrame([(i, f"a{i} b{i + k}") for i in range(9_000, 9_900) for k in (0, 50)], "i int, text string")
    got = {r.text: r.score for r in bloom_lm.score(asked, model).collect()}
    assert sum(got[f"a{i} b{i}"] > got[f"a{i} b{i + 50}"] + 1 for i in range(9_000, 9_900)) > 880


def test_language_model_keeps_every_pair_when_its_filter_outgrows_memory(documents, monkeypatch):
    model = bloom_lm.fit(documents.where("doc_id % 3 <> 0"))
    result = lambda: sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in bloom_lm.score(documents, model).collect())
    in_memory = result()
    monkeypatch.setattr(bloom_lm, "FILTER_IN_MEMORY", model.filter_bytes - 1)
    monkeypatch.setattr(bloom_lm, "_score_in_memory", None)
    assert result() == in_memory


def test_a_model_beyond_memory_scores_texts_where_they_are(documents, monkeypatch):
    model = bloom_lm.fit(documents)
    monkeypatch.setattr(bloom_lm, "FILTER_IN_MEMORY", 0)
    plan = bloom_lm.score(documents, model)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_a_large_batch_of_texts_is_counted_in_parts():
    # Made-up texts of 12 MB in one batch.
    batch = pa.record_batch({"text": [f"w{i % 3} " * 1000 for i in range(4000)]})
    found = list(bloom_lm._counter(lambda data, starts: bloom_lm._tokens(data, starts)[0])([batch]))
    assert max(n.sum() for _, n in found) < 1_500_000
    assert sum(n.sum() for _, n in found) == 4_004_000 and all(len(keys) == 4 for keys, _ in found)


def test_count_filter_gives_counts_back(spark):
    import numpy as np

    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 5000)
    counts = spark.createDataFrame([(int(k), 1 + i % 1000) for i, k in enumerate(keys)], "key long, n long")
    held = bloom_lm.build_filter(counts)
    found = held.counts(keys.view(np.uint64))
    true = 1 + np.arange(5000) % 1000
    # Rounded down to a power of two, so counts after a word never add up to more than the word's own.
    assert (found > true / 2).all() and (found <= true).mean() > 0.95
    assert (held.levels(np.random.default_rng(2).integers(0, 2**63, 5000, dtype=np.uint64)) > 0).mean() < 0.1


def test_languages_of_held_out_texts(spark, sf001, empty):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.fit(documents.where("doc_id % 4 <> 0"))
    held_out = language_id.predict(documents.where("doc_id % 4 = 0"), model)
    assert held_out.where("lang = lang_pred").count() >= 0.97 * held_out.count()
    odd = spark.createDataFrame([(None, 1), ("", 1), ("12 !?", 1), ("é", 1)], "text string, score int")
    assert [r.lang_pred == "und" for r in language_id.predict(odd, model).collect()] == [True, True, True, False]
    assert {r.lang_pred for r in language_id.predict(odd, language_id.fit(empty.withColumn("lang", F.lit("en")))).collect()} == {"und"}
    assert (language_id.codewords(12) @ language_id.codewords(12).T < 40).sum() == 12 * 11


def test_pipeline_keeps_documents_that_no_language_stands_out_in(spark):
    # Made-up texts; two letters alone are as likely in any language.
    texts = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("le chien et le chat", "fr"), ("zq", None), ("12 !?", None), (None, None)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    assert {r.text for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {t for t, _ in texts[:4]}


def test_mixture_passes_shortage_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 100.0), ("b", "x", 30.0), ("b", "y", 500.0)], "top string, low string, capacity double")
    got = {(r.top, r.low): r.budget for r in mixture.budgets(leaves, ["top", "low"], {}, 200.0).collect()}
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 30, ("b", "y"): 70})
    got = {(r.top, r.low): r.budget for r in mixture.budgets(leaves, ["top", "low"], {"top": {"a": 3.0}}, 400.0).collect()}
    assert got == pytest.approx({("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 30, ("b", "y"): 260})


def test_mixture_repeats_scarce_sources_and_keeps_budgets(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 10 else "small", 0) for i in range(2000)] + [(None, None, None, 0), (3, "w", "big", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch int")
    mixed = mixture.mix_sources(df, {"source": F.col("source")}, {}, share=0.6, max_epochs=3)
    total = sum(len((t or "").split()) for _, t, _, _ in rows)
    by_source = {r.source: r for r in mixed.groupBy("source").agg(F.sum("n_tokens").alias("n"), F.max("epoch").alias("epochs")).collect()}
    assert by_source["small"].epochs == 3
    assert 0.59 * total < by_source["small"].n + by_source["big"].n <= 0.6 * total
    copies = mixed.where("source = 'small'").groupBy("doc_id").count()
    assert copies.agg(F.min("count"), F.max("count")).first()[:] == (3, 3)
    assert mixture.mix_sources(df.limit(0), {"source": F.col("source")}, {}).count() == 0


def test_derived_records_refer_to_their_response(spark):
    page = "<html><head><title>A &amp; b</title><script>var x='<p>no</p>'</script></head><body><p>One<br>two &eacute;<a href='/x?a=1&amp;b=2'>link</a><!-- <p>not this</p> --></body>"
    rows = [("<urn:a>", "http://e.org/d/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nX-Test: 1", page, 5), (None, None, None, None, None, 5)]
    df = spark.createDataFrame(rows, "record_id string, target_uri string, warc_date string, http_headers string, payload string, content int")
    metadata, text = sorted(warc_derivatives.derive(df).where("refers_to = '<urn:a>'").collect(), key=lambda r: r.warc_type, reverse=True)
    assert text.content == "A & b\nOne\ntwo élink"
    assert '"url": "http://e.org/x?a=1&b=2"' in metadata.content and '"X-Test"' in metadata.content
    for record in (metadata, text):
        assert record.refers_to_digest == warc_derivatives.digest(page.encode())
        assert "WARC-Refers-To: <urn:a>\r\n" in record.header
        assert f"WARC-Block-Digest: {warc_derivatives.digest(record.content.encode())}\r\n" in record.header
        assert f"Content-Length: {len(record.content.encode())}\r\n" in record.header
    assert warc_derivatives.derive(df).count() == 4 and warc_derivatives.derive(df.limit(0)).count() == 0


def test_derived_records_keep_digest_and_headers_of_their_response_in_an_archive(spark):
    # A made-up response; its digest is not that of the payload.
    rows = [("<urn:a>", "http://e.org/", "HTTP/1.1 200 OK\r\nX-Test: 1", "<p>One", "sha1:GIVEN")]
    df = spark.createDataFrame(rows, "record_id string, target_uri string, http_headers string, payload string, payload_digest string").selectExpr("*", "'2024-01-01T00:00:00Z' AS warc_date")
    records = {r.warc_type: r for r in warc_derivatives.derive(df).collect()}
    assert all("WARC-Refers-To-Digest: sha1:GIVEN\r\n" in r.header for r in records.values())
    assert f"WARC-Refers-To-Metadata: {records['metadata'].record_id}\r\n" in records["conversion"].header
    assert '"X-Test"' in records["metadata"].content


def test_columns_with_the_names_of_helper_columns_stay(spark, definition):
    df = spark.createDataFrame([("a b", "mine", "x", 3)], "text string, _text string, text_ string, whole int").withColumn("rest", F.lit(7)).withColumn("doc_id", F.lit(1))
    row = byte_bpe.encode(df, definition).first()
    assert (row.text, row._text, row.text_, row.rest, len(row.ids)) == ("a b", "mine", "x", 7, 2)
    mixed = mixture.mix_sources(df, {"source": F.col("_text")}, {}).first()
    assert (mixed.whole, mixed.rest) == (3, 7)
