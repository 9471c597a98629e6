import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskmetrics.llm import token_codec as codec

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR must name the folder with the tokenizers' files", allow_module_level=True)
FOLDER = Path(os.environ["TOKENIZER_DIR"])
TRICKY = ["", " ", "  a  b", "a \n\n b", "it's  'll 12 345", "x<|endoftext|>y <|endoftext|>", "é  a  b", "🙂 🙂", "a\r\n\tb ", "́ a"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    definition = (FOLDER / request.param).read_text()
    return codec.Encoder(definition), Tokenizer.from_str(definition)


def ids(encoder, text):
    found = encoder.encode(text.encode())
    return [int.from_bytes(found[i:i + 4], "little") for i in range(0, len(found), 4)]


@pytest.mark.parametrize("text", TRICKY)
def test_tricky_texts_encode_like_the_library(both, text):
    assert ids(both[0], text) == both[1].encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.sampled_from(" \n\t'.,!19aBé ́🙂<|>"), st.characters(codec="utf-8")), max_size=80))
def test_any_text_encodes_like_the_library(both, text):
    assert ids(both[0], text) == both[1].encode(text, add_special_tokens=False).ids


def test_fragments_end_only_where_no_token_passes():
    definition = (FOLDER / "byte_bpe_50k.json").read_text()
    encoder = codec.Encoder(definition)
    assert encoder.fragments(b"two words\n\nand  more ") == [b"two", b" words", b"\n\nand", b"  more", b" "]


def test_texts_come_back_from_their_ids(odd_documents, no_documents):
    definition = (FOLDER / "byte_bpe_50k.json").read_text()
    for docs in (odd_documents, no_documents):
        encoded = docs.select("text", codec.encode(F.col("text"), definition).alias("ids"))
        back = encoded.withColumn("back", codec.decode(F.col("ids"), definition)).collect()
        assert all(r.back == (r.text or "") for r in back)
        assert len(back) == docs.count()


def test_checked_ids_are_those_of_encoding(odd_documents, no_documents):
    definition = (FOLDER / "byte_bpe_50k.json").read_text()
    for docs in (odd_documents, no_documents):
        text = F.col("text")
        rows = docs.select(codec.encode(text, definition).alias("ids"), codec.encode_checked(text, definition).alias("c")).collect()
        assert len(rows) == docs.count() and all(r.c.ids == r.ids and r.c.decodes for r in rows)


def test_cut_ids_decode_to_a_replacement_character(spark):
    definition = (FOLDER / "byte_bpe_50k.json").read_text()
    first = ids(codec.Encoder(definition), "☃")[:1]
    rows = spark.createDataFrame([(first,), (None,)], "ids array<int>").select(codec.decode(F.col("ids"), definition)).collect()
    assert [r[0] for r in rows] == [Tokenizer.from_str(definition).decode(first, skip_special_tokens=False), ""]
