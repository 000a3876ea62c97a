"""Findings against values worked out by hand or by NumPy, over small rows made up for the tests."""

import numpy as np
import pytest

from spendscope.operators.spatial import spatial_join_within
from spendscope.plans import ledger, reports


def test_a_huge_polygon_leaves_small_ones_their_own_grid(spark):
    square = lambda x, y, side: [[[[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]]]
    shapes = [(0, square(-1000.0, -1000.0, 3000.0), -1000.0, -1000.0, 2000.0, 2000.0)]
    shapes += [(i + 1, square(i * 1.0, 0.0, 0.5), i * 1.0, 0.0, i + 0.5, 0.5) for i in range(20)]
    polygons = spark.createDataFrame(shapes, "area_id long, geometry array<array<array<array<double>>>>, "
                                             "x_min double, y_min double, x_max double, y_max double")
    points = spark.range(20).selectExpr("id pid", "named_struct('x', id + 0.25D, 'y', 0.25D) pt")
    found = spatial_join_within(points, polygons, "pt", key=["pid"]).collect()
    assert {(r.pid, r.area_id) for r in found} == {(i, a) for i in range(20) for a in (0, i + 1)}


def test_figure_marks(spark):
    di = spark.createDataFrame(
        [(f"T-{i}", f"d{i}", 1e6 * i, 20.0 if i == 5 else i / 10, None, i, f"A{i}", 1e4 * i, i // 2, f"Q{i // 2}")
         for i in range(1, 12)],
        "district_id string, district_name string, cumulative_expenditure double, ratio double, centroid struct<x: double, y: double>, "
        "area_id long, area_name string, income double, quintile int, label string")
    layer = spark.createDataFrame([("T-1", 2.5), ("T-2", None)], "district_id string, spend_m_capped double").selectExpr("*", "null geometry")
    trend = spark.createDataFrame([(2020, "Low", 3e6)], "year int, tier_label string, expenditure double")
    found = {}
    for row in reports.figure_marks(layer, di, trend).collect():
        found.setdefault(row.figure, []).append(row)
    assert {name: len(rows) for name, rows in found.items()} == {
        "map": 2, "spending": 11, "ratio": 10, "spending line": 200, "ratio line": 200, "trend": 1}
    assert {(r.district_id, r.y) for r in found["map"]} == {("T-1", 2.5), ("T-2", None)}
    assert all((r.x, r.y, r.series) == (10.0 * r.area_id, r.area_id, f"Q{r.area_id // 2}") for r in found["spending"])
    # Quintiles are drawn anew over the ten rows left, two in each.
    assert sorted(r.series for r in found["ratio"]) == sorted(["Q1", "Q2", "Q3", "Q4", "Q5"] * 2)
    ends = sorted(found["spending line"], key=lambda r: r.position)
    assert (ends[0].x, ends[0].y, ends[-1].x, ends[-1].y) == pytest.approx((10, 1, 110, 11))
    assert found["trend"][0][1:7] == ("Low", None, None, 2020, 2020.0, 3.0)


def test_ledger_rows_meet_one_table_when_ids_are_repaired(spark):
    raw = spark.createDataFrame([(1, "T-1", "Oak"), (2, "T-9", "Oak TIF"), (3, None, " elm "), (4, None, None), (4, None, None),
                                 (5, "T-8", "Two")], "record_id long, tif_number string, tif_name string")
    union = spark.createDataFrame([("T-1", "OAK"), ("T-2", "Elm TIF"), ("T-3", "Two"), ("T-4", "Two"), (None, "Oak")],
                                  "district_id string, name string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repaired = ledger.repair_ids(raw, union)
        assert repaired._jdf.queryExecution().sparkPlan().toString().count("Join") == 1
        rows = repaired.where("needs_id").select("record_id", "tif_number", "n_candidates", "proposed_id").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(map(tuple, rows), key=str) == [
        (2, "T-1", 1, "T-1"), (3, "T-2", 1, "T-2"), (4, None, 0, None), (4, None, 0, None), (5, "T-8", 2, None)]
