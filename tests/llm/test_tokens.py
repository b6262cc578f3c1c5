"""Token counts and packing against the tokenizers library, on odd texts made up for the test."""

import unicodedata
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerflow.llm.packing import VOCABULARY as WORDS
from ledgerflow.llm.packing import difference_partition, fill_windows, pack_documents, power_lengths
from ledgerflow.llm.token_counts import VOCABULARY as BYTES
from ledgerflow.llm.token_counts import count_tokens
from ledgerflow.llm.token_units import ByteLevelCounter, WordEndEncoder, pack_ids, safe_parts, tokenizer_file

ODD = ["", " ", "  a  b\n\n c\t\td ", "it's <|endoftext|> x<|endoftext|>", "a\x1cb \x1c c\x85d", "日本語 テキスト ½²3 ΟΔΟΣ", "x" * 5000,
       "one two " * 3000, "é É 'S 's", "\x00 a\x00b", "İstanbul ß", "!!,. a.b,c ,, .", "<|startoftext|>Hi<|ENDOFTEXT|>", "é Å 가",
       "it's we'll 'tis ''s !'s they'd've 'st rock'n'roll I'M", "\u0958 \u09dc \u0a33"]
COUNTER, ENCODER = ByteLevelCounter(tokenizer_file(BYTES), part_chars=50), WordEndEncoder(tokenizer_file(WORDS), max_words=20)
BYTE_LIBRARY, WORD_LIBRARY = Tokenizer.from_file(tokenizer_file(BYTES)), Tokenizer.from_file(tokenizer_file(WORDS))
TEXT = st.text(st.sampled_from(list("abThe és.,'!1 \n\t 日Σ<|>")), max_size=80)


def same_as_library(texts):
    assert COUNTER.lengths(texts) == [len(BYTE_LIBRARY.encode(t, add_special_tokens=False).ids) for t in texts]
    assert ENCODER.encode(pa.array(texts, pa.string())) == [pack_ids(WORD_LIBRARY.encode(t, add_special_tokens=False).ids) for t in texts]


def test_odd_texts_have_the_library_tokens():
    same_as_library(ODD)
    assert "".join(safe_parts(ODD[7], 100)) == ODD[7] and len(safe_parts(ODD[7], 100)) > 100


def test_every_character_has_the_library_tokens():
    letters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000 and unicodedata.category(chr(c)) not in ("Cn", "Co")]
    texts = ["".join(f"ab{c}d {c} e{c}" for c in letters[i:i + 40]) for i in range(0, len(letters), 40)]
    own = WordEndEncoder(tokenizer_file(WORDS)).encode(pa.array(texts, pa.string()))
    wrong = [i for i, (t, ids) in enumerate(zip(texts, own)) if ids != pack_ids(WORD_LIBRARY.encode(t, add_special_tokens=False).ids)]
    assert not wrong


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=5))
def test_any_text_has_the_library_tokens(texts):
    same_as_library(texts)


def test_counts_keep_every_row(spark):
    rows = [(1, "One two"), (1, "One two"), (None, "x"), (2, None), (3, "a " * 2000)]
    df = spark.createDataFrame([(i, t, "kept out") for i, t in rows], "doc_id long, text string, n_tokens string")
    got = {(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(df).collect()}
    assert got == {(1, 7, 2, False), (None, 1, 1, False), (2, 0, 0, False), (3, 4000, 2001, True)}
    assert count_tokens(df).count() == 5 and count_tokens(df.limit(0)).count() == 0


def test_packing_places_every_id_once(spark):
    rows = [(i, t) for i, t in enumerate(ODD * 3)] + [(None, "null id"), (900, None), (900, None)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), capacity=64, max_piece=16, windows=8).collect()
    places, ids = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.token_ids) == 4 * p.length
        places[p.sequence_id].append((p.offset, p.length))
        ids[p.doc_id].append((p.start, bytes(p.token_ids), p.doc_tokens))
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    for i, text in rows[:len(ODD) * 3]:
        whole = b"".join(x for _, x, _ in sorted(ids[i]))
        assert whole == pack_ids([*WORD_LIBRARY.encode(text, add_special_tokens=False).ids, 1]) and ids[i][0][2] * 4 == len(whole)
    assert len(ids[900]) == 2 and zlib.crc32(ids[900][0][1]) == zlib.crc32(pack_ids([1]))


def test_differencing_balances_and_windows_grow():
    sizes = np.random.default_rng(1).integers(1, 500, 600).tolist()
    groups = difference_partition(sizes, 60)
    sums = [sum(sizes[i] for i in g) for g in groups]
    assert sorted(i for g in groups for i in g) == list(range(600)) and max(sums) - min(sums) < 10
    assert len(fill_windows([60, 60, 60], 100)) == 3 and fill_windows([], 100) == []
    assert power_lengths(13) == [8, 4, 1]
