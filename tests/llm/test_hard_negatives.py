"""Hard negatives against scoring all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tillcast.llm.hard_negatives import hard_negatives, hard_negatives_job, vertical_scan

COLUMNS = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def all_pairs(rows, is_anchor, positives=5, negatives=5, percent=80):
    """Rows are (id, label, components); repeated rows count each on their own."""
    usable = [(i, *r) for i, r in enumerate(rows) if r[1] is not None and r[2] is not None and None not in r[2]]
    found = []
    for at, anchor, label, parts in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(parts, v)), i, lab) for n, i, lab, v in usable if n != at and len(v) == len(parts))
        for top, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [(n, i) for n, i, lab in scored if lab != label and percent * -top <= 100 * -n <= 100 * -top][:negatives]
            found += [(anchor, positive, rank, i, -top, -n) for rank, (n, i) in enumerate(near, 1)]
    return sorted(found)


def run(spark, rows, **options):
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, label int, parts array<bigint>, row string")
    return sorted(tuple(r[c] for c in COLUMNS) for r in hard_negatives(vectors, vectors.vec_id % 10 == 0, **options).collect())


@pytest.mark.parametrize("spread", [1, 40])
def test_equals_scoring_all_pairs(spark, spread):
    rng = random.Random(spread)
    centres = [[rng.gauss(0, 60) for _ in range(20)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [math.floor(c + rng.gauss(0, spread)) for c in rng.choice(centres)]) for i in range(400)]
    # Ties, vectors without direction, of other lengths and with missing parts.
    rows += [(400 + i, i % 3, rows[10][2]) for i in range(20)] + [(500, 0, [0] * 20), (510, 1, []), (511, 1, []), (512, 2, []), (520, 1, [5, 7])]
    rows += [(530, None, [1] * 20), (531, 1, None), (540, 1, [None] * 20), (10, rows[10][1], rows[10][2])]
    assert run(spark, rows) == all_pairs(rows, lambda i: i % 10 == 0)
    assert run(spark, rows, positives=2, negatives=3, percent=95) == all_pairs(rows, lambda i: i % 10 == 0, 2, 3, 95)


def test_scores_beyond_exact_doubles(spark):
    rng = random.Random(4)
    rows = [(i, i % 2, [2**30 + rng.randrange(9), 2**29 + rng.randrange(9)]) for i in range(40)]
    assert run(spark, rows) == all_pairs(rows, lambda i: i % 10 == 0)


def test_empty_table(spark):
    assert run(spark, []) == []


def test_scan_drops_candidates_early():
    rng = np.random.default_rng(1)
    dimensions = rng.normal(size=(64, 5000)) * np.linspace(30, 1, 64)[:, None]
    anchor, seen = dimensions[:, 0].copy(), []

    def needed(low, high):
        seen.append(len(low))
        return high >= np.partition(low, -5)[-5]

    places, scores = vertical_scan(anchor, dimensions, dimensions.min(1), dimensions.max(1), np.ones(5000, bool), needed)
    best = np.argsort(-(anchor @ dimensions))[:5]
    assert set(best) <= set(places) and len(places) < 50
    assert scores == pytest.approx((anchor @ dimensions)[places])
    assert seen[-1] < 500


def test_job_rounds_down_and_moves_every_seventh_label(spark, tmp_path):
    rng = random.Random(6)
    made = [(i, [rng.uniform(-1, 1) for _ in range(6)], rng.randrange(10)) for i in range(0, 700, 5)]
    made += [(701, None, 1), (702, [float("nan")] * 6, 1), (703, [float("inf")] * 6, 1), (704, [0.5] * 6, None)]
    spark.createDataFrame(made, "vec_id bigint, embedding array<double>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    rows = [(i, (lab + 1) % 10 if i % 7 == 0 else lab, [math.floor(256 * x) for x in v]) for i, v, lab in made[:-4]]
    got = sorted(tuple(r[c] for c in COLUMNS) for r in hard_negatives_job(spark, str(tmp_path)).collect())
    assert got == all_pairs(rows, lambda i: i % 100 == 0) and got
