"""Exact round trips of the range coder and of token files."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casebook.llm.range_coder import BadBlock, decode, encode
from casebook.llm.token_files import (
    VOCABULARY, _Encoder, read_token_files, token_digests, tokenizer_definition, write_token_files,
)


@pytest.mark.parametrize("ids", [
    [], [0], [2**31 - 1] * 70, list(range(70)), [5, 6] * 500, [0] * 64, [0] * 65,
    np.random.default_rng(1).integers(0, 2**31, 999), np.random.default_rng(2).zipf(1.4, 3000) % 50257])
def test_coder_round_trip(ids):
    assert decode(encode(np.array(ids, np.uint32), 64)).tolist() == list(ids)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 2**17), max_size=200))
def test_coder_round_trip_of_any_ids(ids):
    assert decode(encode(np.array(ids, np.uint32), 16)).tolist() == ids


def test_predictable_ids_shrink():
    ids = np.tile(np.arange(1000, 1100, dtype=np.uint32), 100)
    assert len(encode(ids)) < len(ids) // 2


def test_codes_are_shorter_than_plain_frequencies_allow():
    """Ids of a Zipf-like frequency in no order, but that some pairs always go together."""
    pick = np.random.default_rng(5)
    ids = pick.permutation(50_000)[np.minimum(pick.zipf(1.3, 100_000), 4000)]
    ids = np.stack([ids, ids * 7 % 50_000], axis=1).ravel()
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    assert len(encode(ids)) * 8 < -(share * np.log2(share)).sum() * len(ids)


def test_damage_in_the_list_of_ids_is_found():
    data = bytearray(encode(np.arange(5000) * 3))
    data[25] ^= 255
    with pytest.raises(BadBlock):
        decode(bytes(data))


def test_damage_is_found():
    data = bytearray(encode(np.arange(500, dtype=np.uint32)))
    data[-20] ^= 1
    with pytest.raises(BadBlock):
        decode(bytes(data))


# Made-up texts with odd spacing, marks and a special token's name.
TEXTS = ["the cat's  hat \n is 9cm, (very) small ", "", None, "  a\n b \n  c\t d", "ünï çödé 字 字 😀 x_y _z",
         "end <|endoftext|> of it<|endoftext|>", "no break   x", "ha " * 3000, "a", "a"]


def test_pieces_give_the_ids_of_whole_texts():
    definition = tokenizer_definition()
    whole = Tokenizer.from_str(definition)
    texts = [t or "" for t in TEXTS]
    encoder = _Encoder(definition)
    assert encoder.by_unit
    for text, ids in zip(texts, encoder(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder() -> _Encoder:
    return _Encoder(tokenizer_definition())


def _same_as_whole_texts(encoder: _Encoder, texts: list[str]) -> None:
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder(texts)] == [e.ids for e in whole]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(" \n\t\r\x1c\x85\xa0\u2003\u3000'stlaZé×÷ß1²,.—字\u0301😀", max_size=30), max_size=4))
def test_any_marks_and_spaces_give_the_ids_of_whole_texts(encoder, texts):
    _same_as_whole_texts(encoder, texts)


def test_letters_of_all_scripts_give_the_ids_of_whole_texts(encoder):
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    _same_as_whole_texts(encoder, ["".join(f" a{c}b {c}," for c in letters[k:k + 5000]) for k in range(0, len(letters), 5000)])


def test_known_words_are_not_tokenized_again_beside_other_marks():
    encoder = _Encoder(tokenizer_definition())
    encoder(["one thing, été. one; (", "thing"])
    known = len(encoder.kept)
    encoder(["thing; one. été, thing,"])
    assert len(encoder.kept) == known


def test_token_files(spark):
    rows = [(100 - i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "null id", "x"), (3, "same id", "x"), (3, "same", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    got = sorted(token_digests(docs).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    start = 0
    expected = {}
    for i, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.setdefault(i, set()).add((len(ids), crc32(ids.tobytes())))
    for row in got:
        assert row.start == start and (row.n_tokens, row.ids_crc32) in expected[row.doc_id]
        start += row.n_tokens


def test_a_text_longer_than_a_segment(spark, tmp_path):
    long = "one two " * 1_100_000
    docs = spark.createDataFrame([(1, "one"), (2, long), (3, "two")], "doc_id long, text string")
    written = write_token_files(docs, str(tmp_path / "tokens"), tokenizer_definition())
    first, second, third = read_token_files(spark, written).orderBy("doc_id").collect()
    assert (first.start, second.start, third.start) == (0, first.n_tokens, first.n_tokens + second.n_tokens)
    whole = Tokenizer.from_str(tokenizer_definition()).encode("one two " * 50, add_special_tokens=False).ids
    assert np.frombuffer(second.ids, "<u4")[:90].tolist() == whole[:90] and second.n_tokens > 2_200_000


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = write_token_files(docs, str(tmp_path / "ids"), tokenizer_definition())
    assert read_token_files(spark, path).count() == 0
