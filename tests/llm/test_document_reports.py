"""Every column of the reports over whole tables, worked out again document by document."""

import hashlib
import os
import zlib

import pytest
from hearth.llm.bpe_codec import document_token_digests
from hearth.llm.html_text import page_main_text
from hearth.llm.line_dedup import document_line_dedup
from hearth.llm.near_duplicates import document_near_duplicates
from hearth.llm.quality import document_quality
from hearth.llm.sharding import document_shards
from hearth.llm.token_counts import document_token_counts
from tests.llm.test_lines_and_shards import expected_lines
from tests.llm.test_similarity import groups_by_brute_force
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    rows = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_reports(spark, small_dir, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    ids = {k: library.encode(t, add_special_tokens=False).ids for k, t in texts.items()}
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in document_token_counts(
        spark, small_dir).collect()} == {k: (len(t.encode()), len(ids[k]), len(ids[k]) > 512) for k, t in texts.items()}
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in document_token_digests(
        spark, small_dir).collect()} == {
        k: (len(i), sha(",".join(map(str, i))), sha(library.decode(i, skip_special_tokens=False))) for k, i in ids.items()}


def test_line_group_and_shard_reports(spark, small_dir, texts):
    kept = dict(expected_lines(list(texts.items())))
    for r in document_line_dedup(spark, small_dir).collect():
        assert (r.n_lines, r.kept_sha256) == (texts[r.doc_id].count("\n") + 1, sha(kept[r.doc_id]))
    groups = groups_by_brute_force(list(texts.items()), 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in document_near_duplicates(
        spark, small_dir).collect()} == {k: (n, least, k == least) for k, (n, least) in groups.items()}
    for r in document_shards(spark, small_dir).collect():
        text = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32, r.law) == (len(text) + 8, zlib.crc32(text), "key")
        assert 0 <= r.shard < 24 and r.grown_shard in (r.shard, 24)


def test_quality_and_page_reports(spark, small_dir, texts):
    found = document_quality(spark, small_dir).collect()
    assert {r.doc_id for r in found} == set(texts)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
    assert all(r.n_chars == len(r.text) > 0 for r in page_main_text(spark, small_dir).collect())
