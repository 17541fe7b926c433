"""Sequence packing: every token once, nothing overlaps, and hardly a sequence more than needed.

All texts are made up for the tests.
"""

from __future__ import annotations

import json
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobgrid.llm import packing


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


ODD = ["", " ", "  two  spaces ", "a <|endoftext|>b  <|endoftext|>", "tab\t\n\n x", "漢字 😀́", "a\x85\x1c b c",
       "don't I'LL", "x" * 3000, " " * 5000 + "y"]


def test_ids_are_those_of_the_tokenizer(tokenizer_json):
    exact, encode = Tokenizer.from_str(tokenizer_json), packing.encoder(tokenizer_json)
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("aeb th \n'.1é漢") for _ in range(200)) for _ in range(200)] + [" " * 1_200_000 + "z"]
    for text in texts:
        assert encode(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_other_kinds_of_tokenizers_give_their_own_ids(tokenizer_json):
    other = json.loads(tokenizer_json)
    other["pre_tokenizer"]["add_prefix_space"] = True
    text = json.dumps(other)
    assert packing.encoder(text)("hello you").tolist() == Tokenizer.from_str(text).encode("hello you").ids


@pytest.mark.parametrize("size", [16, 1024])
def test_pieces_hold_every_token_once(spark, tokenizer_json, size):
    rng = random.Random(2)
    texts = ODD + [None] + [" ".join(rng.choice(["one", "two", "three", "four"]) for _ in range(rng.choice([1, 9, 40, 300, 2500])))
                            for _ in range(250)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id bigint, text string, ids int, length int")
    rows = packing.packed_sequences(docs.repartition(5), tokenizer_json, size).collect()
    exact = Tokenizer.from_str(tokenizer_json)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(pieces) == len(texts)
    for i, text in enumerate(texts):
        wanted = exact.encode(text or "", add_special_tokens=False).ids + [2]
        mine = sorted(pieces[i])
        assert [p[0] for p in mine] == list(range(len(mine))) and sum((p[3] for p in mine), []) == wanted
        assert all(start == sum(p[2] for p in mine[:k]) for k, (_, start, _, _) in enumerate(mine))
        assert all(p[2] == size for p in mine[1:]) and (len(mine) == 1) == (len(wanted) <= size)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= size
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / size + 1


def test_no_documents_need_no_sequences(spark, tokenizer_json):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.packed_sequences(docs, tokenizer_json).collect() == []


def test_equal_lengths_are_packed_tightly():
    histogram = np.zeros(1025, np.int64)
    histogram[[300, 1024, 7, 1000]] = 100_000, 5, 3, 40_000
    groups = packing.packing_plan(histogram, 1024)
    held = np.zeros(1025, np.int64)
    for times, lengths in groups:
        assert sum(lengths) <= 1024
        for n in lengths:
            held[n] += times
    assert (held == histogram).all()
    assert sum(times for times, _ in groups) == 40_000 + 5 + 33_334
