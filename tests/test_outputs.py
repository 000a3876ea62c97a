"""Jobs whose result has no SQL statement: round trips, written tables and properties."""

import json
import os

import pytest
from pyspark.sql import functions as F

from spendscope import jobs
from spendscope.plans import analyses, reports


def test_geojson_round_trip(spark, data_root):
    folder = os.path.join(data_root, "odd")
    features = jobs.boundary_geojson_export(spark, folder)
    catalog = {r.district_id: r for r in jobs.catalog(spark, folder).where("is_valid").collect()}
    rows = features.collect()
    assert len(rows) == len(catalog)
    for r in rows:
        f = json.loads(r.feature)
        c = catalog[r.district_id]
        assert f["type"] == "Feature" and f["geometry"]["type"] == "MultiPolygon"
        assert f["geometry"]["coordinates"] == [[[list(v) for v in ring] for ring in part] for part in c.geometry]
        props = f["properties"]
        assert set(props) == {"district_id", "district_name", "cumulative_expenditure", "ratio"}
        assert props["ratio"] == c.ratio
        if c.cumulative_expenditure is None:
            assert props["cumulative_expenditure"] is None


def test_ledger_clean_writes_partitioned_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    df = jobs.ledger_clean(spark, folder)
    raw = spark.read.parquet(os.path.join(folder, "tif_ledger.parquet"))
    assert df.count() == raw.count()
    assert df.where("bad").count() == df.where("district_id IS NULL OR year IS NULL").count()
    files = df.inputFiles()
    assert any("year=" in f for f in files)


def test_approx_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    approx = {r.prob: r.value for r in jobs.approx_spending_quantiles(spark, folder).collect()}
    values = sorted(float(r.total) for r in jobs.district_year_spend(spark, folder).collect())
    n = len(values)
    assert approx[0.0] == values[0] and approx[1.0] == values[-1]
    for p, v in approx.items():
        ranks = [i for i, x in enumerate(values) if x == v]
        assert ranks, f"{v} is not a data value"
        target = p * (n - 1)
        assert min(abs(i - target) for i in ranks) <= max(0.001 * n, 1)


def test_tier_totals_reconcile_with_ledger(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    trend_total = jobs.tier_trend(spark, folder).agg(F.sum("expenditure")).collect()[0][0]
    rows = jobs.ledger_income_lookup(spark, folder).where("year IS NOT NULL AND expenditure IS NOT NULL")
    assert trend_total == rows.agg(F.sum("expenditure")).collect()[0][0]


def test_metric_layer_scales_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for metric in ("income", "spending", "ratio"):
        layer = jobs.district_metric_layer(spark, folder, metric=metric)
        assert layer.count() == jobs.catalog(spark, folder).count()
        bad = layer.where("NOT no_data AND (scaled < 0 OR scaled > 1)").count()
        assert bad == 0
        assert layer.where("no_data AND scaled IS NOT NULL").count() == 0
        classes = jobs.metric_classes(spark, folder, metric=metric).orderBy("class").collect()
        assert [c["class"] for c in classes] == [1, 2, 3, 4, 5]


def test_fit_by_year_matches_single_year_fit(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    by_year = {r.year: r for r in jobs.spending_income_fit_by_year(spark, folder).collect()}
    assert by_year
    year = max(by_year)
    lookup = jobs.lookup(spark, folder)
    spend = jobs.district_year_spend(spark, folder).where(F.col("year") == year).join(lookup, "district_id")
    pts = [(r.income / 1000.0, float(r.total) / 1e6) for r in spend.collect()]
    n = len(pts)
    mx = sum(x for x, _ in pts) / n
    my = sum(y for _, y in pts) / n
    sxx = sum((x - mx) ** 2 for x, _ in pts)
    sxy = sum((x - mx) * (y - my) for x, y in pts)
    assert by_year[year].n == n
    assert abs(by_year[year].slope - sxy / sxx) < 1e-9


def test_district_income_edges_do_not_repeat(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    di = jobs.matched(spark, folder)
    q = analyses.income_quantiles(di).orderBy("prob").collect()
    values = [r.value for r in q]
    assert values == sorted(values) and len(set(values)) == len(values)


def test_matching_and_rollup_plans_stay_relational(spark, data_root):
    """The point-in-polygon join uses equi-join keys (no nested loop or Cartesian
    product), and neither it nor the ledger rollup evaluates Python per row."""
    from spendscope import jobs
    from spendscope.plans import matching
    folder = os.path.join(data_root, "odd")
    pairs = matching.matched_districts(jobs.catalog(spark, folder), jobs.area_income_rows(spark, folder))
    for df in (pairs, jobs.district_rollup(spark, folder)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for node in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert node not in plan, node


def test_map_layer_starts_from_written_tables(spark, data_root):
    layer = jobs.district_metric_layer(spark, os.path.join(data_root, "sf0.001"))
    assert not [f for f in layer.inputFiles() if "ledger" in f or "bounds" in f]


def test_report_shapes_start_from_written_tables(spark, data_root, monkeypatch):
    seen, figure_marks = [], reports.figure_marks
    monkeypatch.setattr(reports, "figure_marks", lambda layer, *rest: seen.append(layer) or figure_marks(layer, *rest))
    marks = jobs.report_figures(spark, os.path.join(data_root, "sf0.001"))
    assert not [f for f in seen[0].inputFiles() if "ledger" in f or "bounds" in f]
    assert marks.where("figure = 'map'").count() == seen[0].count()
