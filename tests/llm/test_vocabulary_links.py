"""Links between two vocabularies against a plain reading of the rule, by the vocabularies' own libraries."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from casebook.llm.corpus import documents
from casebook.llm.vocabulary_links import link_vocabularies, merge_in_step, read_vocabularies


def expected(rows):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = dict(zip(map(chr, visible), visible)) | {
        chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in visible)}

    def piece_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    results, links, times = [], [], Counter()
    for doc_id, text in rows:
        own = (" " + text).encode() if text else b""
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        parts = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a], [piece_bytes(i) for i in ids_b]
        if any(b"".join(p) != own for p in parts):
            ids_a, ids_b, parts = [], [], ([], [])
        ends = [np.cumsum([0, *map(len, p)])[1:].tolist() for p in parts]
        groups, met = defaultdict(lambda: ([], [])), []
        shared = sorted(set(ends[0]) & set(ends[1]))
        for side, ids in enumerate((ids_a, ids_b)):
            for end, i in zip(ends[side], ids):
                groups[next(cut for cut in shared if cut >= end)][side].append(i)
        for end, i in zip(ends[0], ids_a):
            met += [(i, j) for stop, j in zip(ends[1], ids_b) if stop == end]
        text = ";".join("|".join(",".join(map(str, ids)) for ids in groups[cut]) for cut in shared)
        results.append((doc_id, len(ids_a), len(ids_b), len(groups), len(met), sha256(text.encode()).hexdigest() if ids_a else ""))
        links.append(met)
        times.update(met)
    most = Counter()
    for (_, j), n in times.items():
        most[j] = max(most[j], n)
    return times, sorted(((*r[:5], sum(times[x] == most[x[1]] for x in met), sum(times[x] for x in met), r[5])
                          for r, met in zip(results, links)), key=str)


@pytest.fixture(scope="module")
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_vocabularies()


# Made up for the test: white space, special names, rare characters and a mark that B reads as a space.
ODD = ["", None, " ", "  a  b ", "\n\n x\t y\r\n", "<|endoftext|> <s> it's", "▁ b c", "naïve café ☃ 𝒳 \x00\x1c a", "a" * 300,
       "word " * 500, " 12 3456 ,,, !?", "\xa0 b  c", "don't  stop   now", "don't stop now"]


def test_matches_brute_force(spark, sf0001, vocabularies):
    texts = [row.text for row in documents(spark, sf0001).select("text").filter("length(text) < 1500").limit(60).collect()]
    rows = [(i, text) for i, text in enumerate(ODD + texts)] + [(None, texts[0]), (3, texts[0])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_a int").repartition(3)
    result, pairs = link_vocabularies(docs, *vocabularies, chunk_bytes=5000)
    times, wanted = expected(rows)
    assert sorted(map(tuple, result.collect()), key=str) == wanted
    assert {(r.a, r.b): r["count"] for r in pairs.collect()} == dict(times)


def test_empty_table(spark, vocabularies):
    assert link_vocabularies(spark.createDataFrame([], "doc_id long, text string"), *vocabularies)[0].count() == 0


def test_lockstep_merges_texts_of_any_length():
    ends_a, ends_b = [[2, 3, 7], [], [4], [1, 2, 3, 4, 5]], [[3, 5, 7], [], [1, 4], [5]]
    flat = lambda ends: (np.array(sum(ends, [])), np.cumsum([0, *map(len, ends)]))
    a, b = merge_in_step(*flat(ends_a), *flat(ends_b))
    assert list(zip(a.tolist(), b.tolist())) == [(1, 0), (2, 2), (3, 4), (8, 5)]
