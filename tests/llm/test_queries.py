"""The corpus queries as a whole: columns, digests and held-out rows, on a dirty table and on empty ones."""

import hashlib
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from deskmetrics.llm import queries

COLUMNS = {
    "source_mixture": ["doc_id", "size", "source_size", "target", "taken"],
    "quality_verdicts": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    "quality_scores": ["doc_id", "held_out", "score", "predicted"],
    "simhash_components": ["doc_id", "fingerprint", "component_id"],
    "license_documents": ["doc_id", "licenses", "n_statements", "statements"],
    "page_texts": ["page_id", "url", "text", "n_chars"],
    "document_sketches": ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    "repeated_passages": ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    "language_predictions": ["doc_id", "held_out", "lang_pred", "score"],
    "phrase_collocations": ["lang", "rank", "phrase", "a", "l", "r", "n", "score"],
    "manifest_proofs": ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
}
TOKENS = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR must name the folder with the tokenizers' files")


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts(odd):
    table = pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"]).to_pydict()
    return {doc: text or "" for doc, text in zip(table["doc_id"], table["text"])}


@pytest.fixture(scope="module")
def nothing(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "pages", "labels"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", COLUMNS)
def test_empty_tables_give_no_rows(spark, nothing, name):
    found = getattr(queries, name)(spark, nothing)
    assert found.columns == COLUMNS[name]
    assert found.count() == 0


@TOKENS
def test_token_digests_equal_the_tokenizers_library(spark, odd, texts):
    plain = Tokenizer.from_str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text())
    found = queries.token_round_trip(spark, odd).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = plain.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert r.decoded_sha256 == sha(plain.decode(ids, skip_special_tokens=False))


@TOKENS
def test_token_files_hold_every_document_in_order(spark, odd, texts):
    plain = Tokenizer.from_str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    found, start = {r.doc_id: r for r in queries.token_files(spark, odd).collect()}, 0
    for doc in sorted(texts):
        ids = [*plain.encode(texts[doc], add_special_tokens=False).ids, 1]
        assert tuple(found[doc])[:4] == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_sketches_compare_the_edited_text(spark, odd, texts):
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1]))
    marks = {}
    for r in queries.document_sketches(spark, odd).collect():
        text, third = texts[r.doc_id], len(texts[r.doc_id]) // 3
        edited = text[:len(text) - third] + texts[after[r.doc_id]][:third]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(edited))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert marks.setdefault(text, r.fingerprint) == r.fingerprint
        assert edited != text or r.near_edited == 1


@pytest.mark.parametrize("name", ["quality_scores", "language_predictions"])
def test_a_quarter_of_the_documents_is_held_out(spark, odd, texts, name):
    found = getattr(queries, name)(spark, odd).collect()
    assert {r.doc_id: r.held_out for r in found} == {doc: zlib.crc32(str(doc).encode()) % 4 == 2 for doc in texts}
    assert all(0 <= r.score <= 1 for r in found)


def test_tampered_documents_are_refused(spark, odd, texts):
    found = queries.manifest_proofs(spark, odd).collect()
    assert len(found) == len(texts) and len({r.root for r in found}) == 1
    for r in found:
        capitals = any("A" <= c <= "Z" for c in texts[r.doc_id])
        assert r.verified == (r.folded_root == r.root) == (not capitals or zlib.crc32(str(r.doc_id).encode()) % 5 > 0)
