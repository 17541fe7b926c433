"""Fill-in-middle examples against plain slicing, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

from jobgrid.llm import infill


def plain(doc_id, text):
    text = text or ""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return doc_id, n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_plain_slices_and_turn_back(spark):
    rng = random.Random(4)
    letters = "ab <>PSM\n\téß漢😀́"
    rows = [(i, "".join(rng.choice(letters) for _ in range(rng.choice([1, 2, 5, 40, 300])))) for i in range(400)]
    rows += [(900, None), (901, ""), (902, "x<S>y"), (903, "long 漢 " * 200_000), (904, "<" * 50), (None, "no id"), (-5, "below zero"), rows[3]]
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id bigint, text string, output string, n int")
    got = infill.texts_of(infill.fill_in_middle(docs)).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted((plain(*r) for r in rows), key=str)
    assert sorted((str(r.doc_id), r.restored) for r in got) == sorted((str(i), t or "") for i, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_documents_give_no_examples(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert infill.texts_of(infill.fill_in_middle(docs)).collect() == []


def test_rotation_exchanges_neighbours():
    data = bytearray(b"..abcXY..")
    infill.rotate(data, 2, 5, 7)
    assert data == b"..XYabc.."
