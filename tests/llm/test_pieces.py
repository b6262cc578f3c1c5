"""Piece encoding and decoding against the sentencepiece library, on odd texts made up for the test."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm.piece_codec import MODEL, PieceModel, decode_pieces, encode_texts
from ledgerflow.llm.token_units import tokenizer_file

ODD = ["", " ", "  a", "a  b ", "▁x", " \n x\t", "\x00a", "日本語🙂", " <s> </s><0x0A>", "﻿a", "  " * 100 + "return x", " " * 33,
       "=" * 1000, "ab" * 300, "\n" * 50, "x" * 20000, " " * 20000, "ñandú ½ " * 50]
OWN, LIBRARY = PieceModel(tokenizer_file(MODEL), max_words=50), SentencePieceProcessor(model_file=tokenizer_file(MODEL))
TEXT = st.text(st.one_of(st.sampled_from(list("the and ing   =-\n日")), st.characters(exclude_categories=["Cs"])), max_size=60)


def same_as_library(texts):
    for text, packed in zip(texts, OWN.encode(texts), strict=True):
        ids = np.frombuffer(packed, "<i4").tolist()
        assert ids == LIBRARY.encode(text)
        assert OWN.decode(ids) == LIBRARY.decode(ids)


def test_odd_texts_have_the_library_pieces():
    same_as_library(ODD)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=5))
def test_any_text_has_the_library_pieces(texts):
    same_as_library(texts)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 31999)), max_size=8))
def test_any_ids_have_the_library_text(ids):
    assert OWN.decode(ids) == LIBRARY.decode(ids)


def test_tables_keep_every_row(spark):
    rows = [(i, t) for i, t in enumerate(ODD)] + [(None, "null id"), (900, None), (901, "twice"), (901, "twice")]
    df = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, piece_ids int")
    got = decode_pieces(encode_texts(df, batch_bytes=100)).collect()
    want = [(i, LIBRARY.encode(t or ""), LIBRARY.decode(LIBRARY.encode(t or ""))) for i, t in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert decode_pieces(encode_texts(df.limit(0))).count() == 0
    extra = spark.createDataFrame([(None, "kept", "replaced"), ([], "kept", "replaced")], "piece_ids array<int>, note string, decoded_text string")
    assert [(r.note, r.decoded_text) for r in decode_pieces(extra).collect()] == [("kept", "")] * 2
