"""Robustness checks, nearest shapes and similar names against plain NumPy and Python, over small rows made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.operators.bootstrap import drawn_medians, drawn_sums, draws, in_blocks
from spendscope.operators.nearest import nearest_shapes
from spendscope.operators.similar_names import similar_pairs
from spendscope.plans import neighbours, robustness

DI = "district_id string, area_id long, area_name string, income double, cumulative_expenditure double, ratio double"


@pytest.fixture(scope="module")
def di(spark):
    rng = np.random.default_rng(4)
    rows = [(f"T-{i}", int(a := rng.integers(0, 12)), f"A{a}", 2e4 + 5e3 * int(a), float(rng.gamma(2, 3e6)),
             float(rng.gamma(2, 3)) if i % 9 else None) for i in range(120)]
    return spark.createDataFrame(rows, DI).cache()


def test_undefined_clustered_fits_keep_their_rows(spark, di):
    for rows, n in ((di.limit(0), 0), (di.where("area_id < 2"), None), (di.withColumn("income", F.lit(5e4)), None)):
        found = robustness.clustered_slopes(rows).collect()
        assert sorted(r.metric for r in found) == ["ratio", "spending"]
        assert all(r.std_error is r.t is r.p is r.verdict is None and (n is None or r.n == n) for r in found)


def test_every_reading_of_the_brackets_is_fitted(spark, di):
    counts = [(f"A{a}", *np.random.default_rng(a).integers(1, 900, 5).tolist()) for a in range(12)]
    snapshot = spark.createDataFrame(counts, "area_name string, c1 long, c2 long, c3 long, c4 long, c5 long")
    found = {(r.metric, r.scenario): r for r in robustness.bracket_sensitivity(di, snapshot).collect()}
    assert len(found) == 486
    rows = di.toPandas()
    for name in ("MMMMM", "LLLLL", "HLMLH"):
        amounts = [robustness.BRACKET_AMOUNTS[letter][i] for i, letter in enumerate(name)]
        means = {area: np.dot(c, amounts) / sum(c) for area, *c in counts}
        x, y = rows.area_name.map(means) / 1e3, rows.cumulative_expenditure / 1e6
        row = found["spending", name]
        assert (row.n, row.slope, row.r) == pytest.approx((120, np.polyfit(x, y, 1)[0], np.corrcoef(x, y)[0, 1]), rel=1e-7)
    assert {r.n for (metric, _), r in found.items() if metric == "ratio"} == {int((rows.ratio < 10).sum())}


def test_draws_take_as_many_as_there_are(spark):
    units = spark.range(50).selectExpr("string(id) name")
    taken = draws(units, "name", 40)
    assert {r.n for r in taken.groupBy("draw").agg(F.sum("weight").alias("n")).collect()} == {50}
    assert sorted(taken.collect()) == sorted(draws(units.repartition(7), "name", 40).collect())
    assert draws(units.limit(0), "name", 40).collect() == []


def test_sums_and_medians_equal_those_of_the_drawn_units(spark):
    rng = np.random.default_rng(3)
    rows = [(i, float(v), int(a), int(b)) for i, (v, a, b) in enumerate(zip(np.sort(rng.gamma(2, 9, 100)), rng.integers(0, 3, 100), rng.integers(0, 2, 100)))]
    units = spark.createDataFrame(rows, "id long, v double, a int, b int").repartition(5)
    blocks, drawn = in_blocks(units, "id", 60, block_units=16)
    assert blocks.select("block").distinct().count() == 7 and (drawn.places.sum(axis=1) == 100).all()
    sums = drawn_sums(blocks, drawn, ["v", "a", "b"])
    medians = {r.draw: r for r in drawn_medians(blocks, drawn, sums, "v", ["a", "b"]).collect()}
    totals = {r.draw: r for r in sums.groupBy("draw").agg(F.sum("v").alias("v"), F.sum("a").alias("a")).collect()}
    _, v, a, b = np.array(rows).T
    for draw in range(60):
        weights = np.concatenate([drawn.weights(block, draw) for block in range(7)])
        assert (totals[draw].v, totals[draw].a) == pytest.approx((weights @ v, weights @ a))
        for found, times in ((medians[draw].a, a), (medians[draw].b, b)):
            assert found == pytest.approx(np.median(np.repeat(v, (weights * times).astype(int))))


def test_a_planted_break_is_found(spark):
    rows = [(year, tier, (3.0 if year < 2019 else 9.0) * (1 + year % 2 / 10) if tier == 3 else 1.0)
            for year in range(2012, 2025) for tier in (1, 3)]
    found = robustness.gap_breaks(spark.createDataFrame(rows, "year int, tier int, expenditure double")).collect()
    assert [r.year for r in found if r.is_break] == [2019] and len(found) == 10
    level = spark.createDataFrame([(y, t, 2.0) for y in range(5) for t in (1, 3)], "year int, tier int, expenditure double")
    assert {(r.unexplained, r.is_break) for r in robustness.gap_breaks(level).collect()} == {(None, False)}
    assert robustness.gap_breaks(level.where("year < 3")).collect() == []


@pytest.mark.parametrize("k", [1, 3, 100])
def test_nearest_shapes_equal_brute_force(spark, k):
    rng = np.random.default_rng(k)
    ends = np.concatenate([rng.normal(0, 1, (40, 4)), rng.normal(50, .01, (10, 4)), [[-90, 0, 90, 1.0]], [[5, 5, 5, 5.0]]])
    shapes = np.append(np.arange(50) // 3, [100, 101])
    spots = np.concatenate([rng.normal(0, 2, (20, 2)), [[50, 50], [400, -300.0]]])
    segments = spark.createDataFrame([(int(s), *e.tolist()) for s, e in zip(shapes, ends)], "id long, x1 double, y1 double, x2 double, y2 double")
    points = spark.createDataFrame([(i, *p.tolist()) for i, p in enumerate(spots)], "key long, px double, py double")
    found = {}
    for row in nearest_shapes(points, segments, k).collect():
        found.setdefault(row.key, []).append((row.distance, row.id))
    for i, spot in enumerate(spots):
        a, b = ends[:, :2], ends[:, 2:]
        t = np.clip(((spot - a) * (b - a)).sum(1) / np.maximum(((b - a) ** 2).sum(1), 1e-300), 0, 1)
        away = np.hypot(*(spot - a - t[:, None] * (b - a)).T)
        best = sorted((away[shapes == s].min(), int(s)) for s in set(shapes))[:k]
        assert [s for _, s in sorted(found[i])] == [s for _, s in best]
        assert [d for d, _ in sorted(found[i])] == pytest.approx([d for d, _ in best], abs=1e-9)


def test_neighbours_resemble_each_other_where_halves_differ(spark):
    square = lambda x: [[[[x, 0.0], [x + 1, 0.0], [x + 1, 1.0], [x, 1.0], [x, 0.0]]]]
    areas = spark.createDataFrame([(i, True, square(2.0 * i)) for i in range(10)],
                                  "area_id long, is_valid boolean, geometry array<array<array<array<double>>>>")
    profile = spark.createDataFrame([(i, 10.0 * (i > 4), 7.0) for i in range(10)], "area_id long, income double, spending double")
    found = {(r.measure, r.area_id): r for r in neighbours.area_resemblance(areas, profile, 2).collect()}
    assert found["income", 0].neighbour_mean == 0 and found["income", 4].neighbour_mean == 5
    assert found["income", 9].pattern == "high-high" and found["income", 5].pattern == "high-low"
    assert found["income", 0].moran_i == pytest.approx(0.8)
    assert found["spending", 3][2:] == (7.0, 7.0, None, None)


@pytest.mark.parametrize("least", [0.1, 0.5, 0.8, 1.0])
def test_similar_names_equal_all_pairs(spark, least):
    rng = np.random.default_rng(7)
    draw = lambda n: sorted({"".join(rng.choice(list("ABé "), rng.integers(0, 9))) for _ in range(n)})
    left, right = draw(60), draw(60)
    runs = lambda s: {s[i:i + 3] for i in range(max(len(s) - 2, 1))} if s else set()
    table = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    found = {(r.left_name, r.right_name): r.similarity for r in similar_pairs(table(left), table(right), least).collect()}
    share = {(a, b): len(runs(a) & runs(b)) / len(runs(a) | runs(b)) for a in left for b in right if a or b}
    assert found == {pair: s for pair, s in share.items() if s >= least}


def test_common_runs_of_names_are_not_gathered(spark):
    names = lambda ends: spark.createDataFrame([(f"NORTH PARK {end}",) for end in ends], "name string")
    pairs = similar_pairs(names("ABCDEFGH"), names("STUVWXYZ"), 0.5)
    assert pairs.count() == 64
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    # Pairs come straight from the join, so nothing is grouped or made distinct above it.
    assert "Aggregate" not in plan[:plan.index("Join")]
