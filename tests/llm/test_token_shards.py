import os
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from deskmetrics.llm import token_shards as shards


@pytest.mark.parametrize("size", [1, 63, 64, 65, 1_000])
def test_wavelet_matrix_answers_like_the_sequence(size):
    tokens = np.random.default_rng(size).choice([0, 1, 7, 300, 65_535], size).astype(np.uint16)
    built = shards.WaveletMatrix.of(tokens)
    matrix = shards.WaveletMatrix.from_bytes(size, built.to_bytes())
    assert (matrix.tokens() == tokens).all()
    assert [matrix.token(i) for i in range(size)] == tokens.tolist()
    for token in (0, 7, 65_535, 5):
        assert matrix.places(token).tolist() == np.flatnonzero(tokens == token).tolist()
        assert all(matrix.rank(token, i) == (tokens[:i] == token).sum() for i in range(0, size + 1, 9))


def test_few_words_are_unpacked_for_a_rare_token(monkeypatch):
    tokens = np.full(100_000, 9, np.uint16)
    tokens[[5, 70_000]] = 4
    matrix = shards.WaveletMatrix.of(tokens)
    unpacked, unpack = [], np.unpackbits
    monkeypatch.setattr(np, "unpackbits", lambda data, **how: unpacked.append(len(data)) or unpack(data, **how))
    assert matrix.places(4).tolist() == [5, 70_000]
    assert sum(unpacked) <= 2 * 8 * shards.ID_BITS


@pytest.mark.parametrize("room", [1 << 20, 40])
def test_documents_come_back_in_order(spark, documents, odd_documents, no_documents, tmp_path, monkeypatch, room):
    monkeypatch.setattr(shards, "SHARD_TOKENS", room)
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(definition)
    some = documents([f"Document {i}, with {'some ' * (i % 7)}words" for i in range(200)])
    for number, docs in enumerate((some, odd_documents, no_documents)):
        path = str(tmp_path / str(number))
        shards.write_shards(docs, definition, 1, path)
        stored = shards.read_shards(spark, path)
        found = sorted(shards.shard_documents(stored).collect(), key=lambda r: r.start)
        rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
        start, places = 0, []
        for got, row in zip(found, rows, strict=True):
            ids = [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
            assert tuple(got) == (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
            start += len(ids)
            places += [(row.doc_id, i) for i, token in enumerate(ids) if token == 1]
        assert sorted(map(tuple, shards.token_places(stored, 1).collect()), key=str) == sorted(places, key=str)
