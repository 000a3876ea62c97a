"""Hard negatives against a full ranking of small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.llm import negatives

VECTORS = "id long, label int, point array<long>, row_part string, width string"


def plain(rows, is_anchor, positives=5, count=5, share=80):
    rows = {i: (label, point) for i, label, point, *_ in sorted(rows, key=lambda r: str(r[1:3]), reverse=True)
            if i is not None and label is not None and point}
    out = []
    for anchor in filter(is_anchor, rows):
        label, own = rows[anchor]
        scores = {i: sum(a * b for a, b in zip(own, point)) for i, (_, point) in rows.items()
                  if i != anchor and len(point) == len(own)}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if rows[i][0] == label][:positives]:
            top = scores[positive]
            below = [i for i in ranked if rows[i][0] != label and share * top <= 100 * scores[i] <= 100 * top]
            out += [(anchor, positive, n + 1, i, top, scores[i]) for n, i in enumerate(below[:count])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 60, (4, 20))
    rows = [(i, int(i % 3), (centres[i % 4] + rng.normal(0, 40, 20)).astype(int).tolist(), "x", "y") for i in range(400)]
    rows += [(1000 + i, i % 2, rows[0][2], "x", "y") for i in range(30)]  # equal points: ties
    rows += [(2000 + i, 1, [0] * 20, "", "") for i in range(12)]
    rows += [(3000 + i, i % 2, [5, i], "", "") for i in range(20)]  # another length
    return rows + [(None, 1, [1] * 20, "", ""), (4000, None, [1] * 20, "", ""), (4010, 1, None, "", ""), (4020, 1, [], "", "")]


@pytest.mark.parametrize("sizes", [{}, {"tile_rows": 50, "tile_anchors": 7}])
def test_negatives_equal_a_full_ranking(spark, rows, sizes):
    found = negatives.hard_negatives(spark.createDataFrame(rows, VECTORS).repartition(3), F.col("id") % 10 == 0, **sizes)
    expected = plain(rows, lambda i: i % 10 == 0)
    assert len(expected) > 300 and sorted(tuple(r) for r in found.collect()) == expected


def test_lists_leave_out_rests_that_cannot_reach_the_threshold():
    points = np.random.default_rng(0).normal(0, [100] * 8 + [1] * 24, (500, 32))
    tails = negatives._tails(points)
    index = negatives.ThresholdIndex(points, tails, 50.0)
    assert [len(rows) for rows, _, _ in index.lists][1:] == [0, 0, 0]
    found = index.candidates(points[3], tails[3], 50.0 * tails[3, 0])
    reached = np.flatnonzero(points @ points[3] >= 50.0 * tails[3, 0])
    assert set(reached) <= set(found) and len(found) < 250


def test_window_floor_is_exact():
    scores = np.array([-7, 0, 1, 99, 100, 101, 2**62])
    assert negatives._window_floor(scores, 80).tolist() == [-(-80 * int(s) // 100) for s in scores]


def test_repeated_ids_and_no_rows(spark, rows):
    twice = spark.createDataFrame(rows + rows[:50], VECTORS)
    found = negatives.hard_negatives(twice, F.col("id") % 50 == 0)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, lambda i: i % 50 == 0)
    assert negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.col("id") % 10 == 0).collect() == []
