"""Hard negatives against plain loops over all pairs, on small made-up vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest

from jobgrid.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, label int, values array<double>, rank string, score string"


def plain(rows, anchors, positives=5, negatives=3):
    def usable(r):
        return None not in r[:3] and all(x is not None and np.isfinite(x) for x in r[2])

    rows = [r for r in rows if usable(r)]
    out = []
    for a in {r[0]: r for r in sorted(filter(usable, anchors), key=lambda r: (r[1], r[2]), reverse=True)}.values():
        scored = sorted((-int(np.dot(a[2], r[2])), r[0], r[1]) for r in rows if r[0] != a[0] and len(r[2]) == len(a[2]))
        for s, positive, _ in [x for x in scored if x[2] == a[1]][:positives]:
            hits = [x for x in scored if x[2] != a[1] and 50 * -s <= 100 * -x[0] <= 95 * -s][:negatives]
            out += [(a[0], positive, k + 1, x[1], -s, -x[0]) for k, x in enumerate(hits)]
    return sorted(out)


def vectors(rng, n, width, spread):
    centers = [[rng.randint(-spread, spread) for _ in range(width)] for _ in range(6)]
    return [(i, rng.randrange(3), [float(c + rng.randint(-3, 3)) for c in rng.choice(centers)], "x", "y") for i in range(n)]


@pytest.mark.parametrize("spread", [0, 8])
def test_negatives_match_all_pairs(spark, spread):
    rng = random.Random(spread)
    rows = vectors(rng, 700, 9, spread)
    rows += [(1000 + i, 1, rows[5][2], "x", "y") for i in range(60)]  # many equal vectors, so many ties
    rows += [(2000, None, rows[1][2], "", ""), (2001, 1, None, "", ""), (2002, 1, [1.0, None] * 4 + [2.0], "", ""),
             (2003, 1, [float("nan")] * 9, "", ""), (None, 1, rows[2][2], "", ""), (2005, 1, [1.0, 2.0], "", ""),
             (2006, 2, [1.0, 2.0], "", ""), (2007, 1, [1.0, 2.0], "", ""), (2008, 1, [], "", ""), (2009, 2, [], "", "")]
    anchors = [r for r in rows if r[0] is None or r[0] % 13 == 0 or r[0] > 1995]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(anchors, SCHEMA),
                            shard_rows=100, block_rows=20)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, anchors)


def test_no_vectors_give_no_negatives(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(none, none).collect() == []


def test_cells_come_in_order_and_once():
    rng = np.random.default_rng(1)
    first, second = rng.integers(0, 9, 7).astype(float), rng.integers(0, 9, 7).astype(float)
    seen = list(hn.cells_by_bound(first, second))
    assert sorted((i, j) for _, i, j in seen) == [(i, j) for i in range(7) for j in range(7)]
    assert [b for b, *_ in seen] == sorted((first[:, None] + second).ravel(), reverse=True)


def test_clustered_vectors_are_found_without_scoring_most_rows():
    rng = np.random.default_rng(2)
    values = (rng.normal(size=(40, 16))[rng.integers(0, 40, 8000)] * 300 + rng.normal(size=(8000, 16)) * 5).round()
    index = hn.build_index(np.arange(8000), np.zeros(8000, np.int64), values)
    anchor = values[3]
    bounds = [part @ index[n].T + np.linalg.norm(part) * index[f"radii_{n}"]
              for n, part in (("first", anchor[:8]), ("second", anchor[8:]))]
    best, scored = hn.best_in_windows(index, tuple(bounds), anchor, np.ones(8000, bool), np.array([-np.inf]), np.array([np.inf]), 5)
    assert best[0][1].tolist() == np.sort(values @ anchor)[::-1][:5].tolist()
    assert scored < 2000
