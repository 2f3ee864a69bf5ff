"""Mined negatives against brute force, on vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pipewright.llm import hard_negatives


def brute_force(rows, is_anchor):
    rows = [r for r in rows if None not in r]
    ids, labels, v = (np.array(x) for x in zip(*rows))
    out = []
    for i, label, own in zip(ids, labels, v):
        if not is_anchor(i):
            continue
        scores = v @ own
        order = sorted((k for k in range(len(ids)) if ids[k] != i), key=lambda k: (-scores[k], ids[k]))
        for p in [k for k in order if labels[k] == label][:5]:
            fit = [k for k in order if labels[k] != label and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            out += [(i, ids[p], n, ids[k], scores[p], scores[k]) for n, k in enumerate(fit[:3], 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("spread", [0.3, 5.0])  # close groups, where most blocks are skipped, and one cloud
def test_hard_negatives_match_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "ZONE_ROWS", 5)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(8, 6)) * 20
    v = np.floor(centres[rng.integers(0, 8, 900)] + rng.normal(size=(900, 6)) * spread)
    v[200:330] = v[3]  # many equal rows, so that ties decide
    v[400:420] = 0
    rows = [(i, int(rng.integers(0, 4)), x.tolist()) for i, x in enumerate(v)]
    rows += [(None, 1, v[0].tolist()), (900, None, v[1].tolist()), (950, 1, None), (1000, 9, v[5].tolist())]
    frame = spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, label int, vector array<double>, score string")
    got = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, lambda i: i % 10 == 0)
    assert hard_negatives.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    place = hard_negatives.hilbert(cells, 3)
    assert sorted(place.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_bounds_hold_every_score():
    rng = np.random.default_rng(2)
    points, anchors = rng.normal(size=(50, 4)), rng.normal(size=(30, 4))
    low, high = hard_negatives.score_bounds(anchors, points.min(axis=0)[None], points.max(axis=0)[None])
    scores = anchors @ points.T
    assert (scores >= low - 1e-12).all() and (scores <= high + 1e-12).all()
