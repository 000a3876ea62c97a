"""Column functions and small operators on rows built here, including odd ones."""

import math

import pytest
from pyspark.sql import functions as F

from spendscope.functions.geometry import contains_point, parse_wkt
from spendscope.functions.numeric import bracket_mean, round_half_even, row_total, safe_ratio
from spendscope.functions.text import format_money, normalize_id, normalize_name, parse_count, parse_currency, parse_year
from spendscope.operators.aggregates import latest_non_null, latest_snapshot
from spendscope.operators.distribution import box_outliers, box_stats
from spendscope.operators.quantiles import cut_by_edges, exact_quantiles, quantile_bins
from spendscope.operators.spatial import polygon_centroids, spatial_join_within


def col_values(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_currency(spark):
    got = col_values(spark, ["$1,234.50", "-$20", "(5)", "nan", "", None, " $9.99 ", "$-0.00", "inf", "pending"],
                     parse_currency)
    assert [None if g is None else float(g) for g in got] == [1234.5, -20.0, None, None, None, None, 9.99, 0.0,
                                                              None, None]


def test_parse_year(spark):
    assert col_values(spark, ["2017", "2017.0", " 2017", "5d", "inf", "FY2017", "", None, "2017.5"],
                      parse_year) == [2017, 2017, 2017, None, None, None, None, None, None]


def test_parse_count(spark):
    assert col_values(spark, ["1,269", "$5", "1269.0", "N/A", "-", "*", ""], parse_count) == [
        1269, None, 1269, None, None, None, None]


def test_normalize_id(spark):
    assert col_values(spark, ["T- 87", "T-087", "T-100", "T-000", "t-01", None, " T-0042 ", "T-326\t"],
                      normalize_id) == ["T-87", "T-87", "T-100", "T-", "t-01", None, "T-42", "T-326"]


def test_normalize_name(spark):
    assert col_values(spark, ["\told harbour\n", "Old  Harbour ", " x "], normalize_name) == [
        "OLD HARBOUR", "OLD  HARBOUR", "X"]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(5.0, 0.0), (0.0, 0.0), (5.0, None), (5.0, -10.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [None, None, None, -0.5]


def test_bracket_total_and_mean(spark):
    cols = ["c1", "c2", "c3", "c4", "c5"]
    df = spark.createDataFrame([(186, 113, 36, 61, 34), (1, None, 1, 1, 1), (0, 0, 0, 0, 0)],
                               ", ".join(f"{c} bigint" for c in cols))
    rows = df.select(row_total(cols).alias("t"), bracket_mean(cols).alias("m")).collect()
    assert rows[0].t == 430 and rows[0].m == pytest.approx(20862500 / 430)
    assert rows[1].t == 4 and rows[1].m is None
    assert rows[2].t == 0 and rows[2].m is None


def test_money_text_and_rounding(spark):
    df = spark.createDataFrame([(250000.0, 1234.5), (-1234.5, 2.25)], "a double, b double")
    r = df.select(round_half_even(F.col("a") / 1e6, 1).alias("m"), format_money(F.col("b")).alias("t")).collect()
    assert r[0].m == 0.2 and r[0].t == "$1,234"
    assert r[1].t == "$2"
    neg = df.select(format_money(F.col("a"))).collect()[1][0]
    assert neg == "$-1,234"


def test_latest_non_null(spark):
    df = spark.createDataFrame([("a", 2020, 1, 10), ("a", 2021, 2, None)], "k string, year int, row_id long, v int")
    assert latest_non_null(df, ["k"], "v", ["year", "row_id"]).collect()[0].v == 10
    more = df.union(spark.createDataFrame([("a", None, 3, 20)], df.schema))
    assert latest_non_null(more, ["k"], "v", ["year", "row_id"]).collect()[0].v == 20


def test_latest_snapshot_mixes_periods(spark):
    df = spark.createDataFrame([("x", 2020, 1, 2), ("x", 2021, 3, None)], "k string, year int, a int, b int")
    r = latest_snapshot(df, ["k"], ["year"], ["a", "b"]).collect()[0]
    assert (r.a, r.b, r.latest_year) == (3, 2, 2021)


def test_exact_quantiles(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 7, 10]] + [(None,)], "v double")
    q = exact_quantiles(df, "v", [0, 1 / 3, 2 / 3, 1]).collect()[0].q
    assert q == pytest.approx([1, 2, 16 / 3, 10])


def test_quantile_bins_ties_and_snapping(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 4, 5, 6, 7, 8, 9]], "v double")
    got = [r.bin for r in quantile_bins(df, "v", 5).orderBy("v").collect()]
    assert got == [1, 1, 1, 2, 3, 3, 4, 4, 5, 5]
    four = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4]], "v double")
    assert [r.bin for r in quantile_bins(four, "v", 3).orderBy("v").collect()] == [1, 1, 2, 3]


def test_quantile_bins_fail_on_repeated_edges(spark):
    const = spark.createDataFrame([(1.0,)] * 5, "v double")
    with pytest.raises(Exception):
        quantile_bins(const, "v", 5).collect()


def test_cut_by_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (3.0,), (None,), (-1.0,)], "v double")
    assert [r[0] for r in df.select(cut_by_edges(F.col("v"), [0, 1, 2])).collect()] == [1, 1, 2, None, None, None]


def test_box_stats_and_outliers(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 3, 4, 100]], "g int, v double")
    s = box_stats(df, ["g"], "v").collect()[0]
    assert (s.q25, s.median, s.q75, s.whisker_low, s.whisker_high, s.n_outliers) == (2, 3, 4, 1, 4, 1)
    out = box_outliers(df, ["g"], "v").collect()
    assert [(r.v, r.side) for r in out] == [(100.0, "high")]


SQUARE = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"
HOLED = "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))"


def parsed(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, wkt string")
    return df.select("id", parse_wkt(F.col("wkt")).alias("g")).select("id", "g.geometry", "g.is_valid")


def test_wkt_validity(spark):
    texts = [SQUARE, "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 0)))", "POLYGON ((0 0, 4 0", "POLYGON EMPTY", "POINT (1 2)",
             None, "POLYGON ((0 0, 4 0, 4 4, 0 4))", "POLYGON ((0 0 1, 4 0 1, 4 4 1, 0 0 1))"]
    assert [r.is_valid for r in parsed(spark, texts).orderBy("id").collect()] == [
        True, True, False, False, False, False, False, False]


def centroid_of(spark, wkt):
    g = parsed(spark, [wkt])
    return polygon_centroids(g, ["id"]).collect()[0].centroid


def test_centroids(spark):
    assert tuple(centroid_of(spark, SQUARE)) == pytest.approx((2, 2))
    assert tuple(centroid_of(spark, "POLYGON ((0 0, 0 4, 4 4, 4 0, 0 0))")) == pytest.approx((2, 2))
    assert tuple(centroid_of(spark, HOLED)) == pytest.approx((2.033333, 2.033333), abs=1e-6)
    two = "MULTIPOLYGON (((0 0, 2 0, 2 2, 0 2, 0 0)), ((10 0, 11 0, 11 1, 10 1, 10 0)))"
    assert tuple(centroid_of(spark, two)) == pytest.approx((2.9, 0.9))
    u = "POLYGON ((0 0, 3 0, 3 3, 2 3, 2 1, 1 1, 1 3, 0 3, 0 0))"
    assert tuple(centroid_of(spark, u)) == pytest.approx((1.5, 1.357143), abs=1e-6)


def test_point_in_polygon_join(spark):
    polys = parsed(spark, [HOLED]).withColumnRenamed("id", "area_id")
    polys = polys.select("*", F.lit(0.0).alias("x_min"), F.lit(0.0).alias("y_min"),
                         F.lit(4.0).alias("x_max"), F.lit(4.0).alias("y_max"))
    pts = [(1, 3.0, 3.0), (2, 0.5, 1.0), (3, 1.5, 1.5), (4, 1.0, 1.5), (5, 0.0, 2.0), (6, 4.0, 4.0), (7, 5.0, 2.0)]
    points = spark.createDataFrame(pts, "pid int, x double, y double").select(
        "pid", F.struct("x", "y").alias("pt"))
    got = {r.pid: r.area_id for r in spatial_join_within(points, polys, "pt", "area_id", key=["pid"]).collect()}
    assert got == {1: 0, 2: 0, 3: None, 4: None, 5: None, 6: None, 7: None}
    # The row-level predicate agrees with the join.
    both = points.crossJoin(polys.select("geometry")).select("pid", contains_point("geometry", "pt").alias("c"))
    assert {r.pid: r.c for r in both.collect()} == {k: v is not None for k, v in got.items()}


def test_point_in_overlapping_polygons(spark):
    polys = parsed(spark, [SQUARE, "POLYGON ((2 2, 6 2, 6 6, 2 6, 2 2))"]).withColumnRenamed("id", "area_id")
    polys = polys.select("*", F.lit(0.0).alias("x_min"), F.lit(0.0).alias("y_min"),
                         F.lit(6.0).alias("x_max"), F.lit(6.0).alias("y_max"))
    points = spark.createDataFrame([(1, 3.0, 3.0)], "pid int, x double, y double").select(
        "pid", F.struct("x", "y").alias("pt"))
    got = sorted(r.area_id for r in spatial_join_within(points, polys, "pt", "area_id", key=["pid"]).collect())
    assert got == [0, 1]


def test_join_ignores_cell_size(spark):
    polys = parsed(spark, [HOLED]).withColumnRenamed("id", "area_id").select(
        "*", F.lit(0.0).alias("x_min"), F.lit(0.0).alias("y_min"), F.lit(4.0).alias("x_max"), F.lit(4.0).alias("y_max"))
    pts = spark.createDataFrame([(i, i * 0.37 % 4, i * 0.53 % 4) for i in range(60)], "pid int, x double, y double")
    points = pts.select("pid", F.struct("x", "y").alias("pt"))
    results = []
    for cell in (0.3, 1.0, 10.0):
        rows = spatial_join_within(points, polys, "pt", "area_id", key=["pid"], cell=cell).collect()
        results.append(sorted((r.pid, r.area_id) for r in rows))
    assert results[0] == results[1] == results[2]


def test_quarantine_reason_names_what_is_missing(spark):
    from spendscope.plans.ledger import quarantine_rows
    # Made-up raw ledger rows: one clean, one without an id, one with an unusable
    # year, and one missing both.
    rows = [(1, "T-7", "2021", "$5"), (2, None, "2021", "$5"), (3, "T-8", "FY2021", "$5"),
            (4, None, "", "$5")]
    raw = spark.createDataFrame(rows, "record_id bigint, tif_number string, report_year string, "
                                      "total_expenditure string")
    got = {r.record_id: r.reason for r in quarantine_rows(raw).collect()}
    assert got == {2: "missing district id", 3: "missing report year",
                   4: "missing district id; missing report year"}


def _brute_quantiles(values, probs):
    from fractions import Fraction
    a, n, out = sorted(values), len(values), []
    for p in probs:
        f = Fraction(p).limit_denominator(10_000)
        lo, rem = divmod((n - 1) * f.numerator, f.denominator)
        pos = p * (n - 1)
        out.append(a[lo] if rem == 0 else (lo + 1 - pos) * a[lo] + (pos - lo) * a[lo + 1])
    return out


@pytest.mark.parametrize("range_values", [100_000, 40])
def test_exact_quantiles_selection_matches_sorting(spark, range_values):
    import random
    from spendscope.operators.quantiles import exact_quantiles
    rng = random.Random(7)
    probs = [0.0, 0.05, 0.2, 1 / 3, 0.5, 2 / 3, 0.95, 0.99, 1.0]
    # Many repeated small integers plus spread-out values, in two groups, with a null.
    rows = [(rng.choice(["a", "b"]), float(rng.choice([rng.randint(0, 20), rng.random() * 1e6])))
            for _ in range(2500)] + [("a", None), ("c", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    whole = exact_quantiles(df, "v", probs, range_values=range_values).collect()
    expected = _brute_quantiles([v for _, v in rows if v is not None], probs)
    assert whole[0].n == 2501
    assert whole[0].q == pytest.approx(expected, rel=1e-12)
    grouped = {r.g: r.q for r in exact_quantiles(df, "v", probs, by=["g"], range_values=range_values).collect()}
    for key in ("a", "b", "c"):
        sub = [v for k, v in rows if k == key and v is not None]
        assert grouped[key] == pytest.approx(_brute_quantiles(sub, probs), rel=1e-12)
    empty = spark.createDataFrame([("a", None)], "g string, v double")
    assert exact_quantiles(empty, "v", probs, range_values=range_values).collect() == []
    weighted = spark.createDataFrame([(1.0, 3), (2.0, 0), (5.0, 1)], "v double, w int")
    assert exact_quantiles(weighted, "v", [0, 0.5, 1], weight="w", range_values=range_values).collect()[0].q == [
        1.0, 1.0, 5.0]
