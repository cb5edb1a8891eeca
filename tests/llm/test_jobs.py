"""Names and types of what the corpus jobs return."""

from __future__ import annotations

import pytest

from riskforge.llm import jobs

COLUMNS = {
    "token_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    "packed_token_files": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "embedding_duplicates": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "embedding_neighbours": "query_id bigint, rank int, vec_id bigint, score double",
    "document_groups": "doc_id bigint, n_shingles bigint, component_id bigint",
    "document_languages": "doc_id bigint, held_out boolean, lang_pred string, score double",
    "license_notices": "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
    "document_scores": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
}


@pytest.mark.parametrize("job", COLUMNS)
def test_columns(spark, sf0001, job):
    got = getattr(jobs, job)(spark, sf0001)
    wanted = [tuple(c.split(" ")) for c in COLUMNS[job].split(", ")]
    assert got.dtypes[: len(wanted)] == wanted
