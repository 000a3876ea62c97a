"""Edge cases with results worked out by hand."""

import os

import pytest
from pyspark.sql import functions as F

from spendscope import jobs
from spendscope.functions.geometry import with_parsed_geometry
from spendscope.operators.quantiles import approx_quantiles, exact_quantiles
from spendscope.plans import ledger



@pytest.fixture
def rows(spark):
    return spark.sql("""SELECT row_id, district_id, CAST(year AS INT) year, CAST(spent AS DECIMAL(18,2)) expenditure,
        CAST(inc AS DECIMAL(18,2)) increment_cum, CAST(filed AS TIMESTAMP) filed_at FROM VALUES
        (1, 'T-1', 2020, 10, 100, '2022-06-01'), (2, 'T-1', 2021, 20, 200, '2021-06-01'), (3, 'T-1', 2021, 30, 250, null),
        (4, 'T-1', 2022, 40, null, null), (5, 'T-2', null, 5, 50, null), (6, 'T-2', 2024, 5, 10, null),
        (7, 'T-3', 99999999, null, null, '2024-01-01'), (8, 'T-3', 2147483647, null, null, '2024-01-01')
        AS t(row_id, district_id, year, spent, inc, filed)""")


def test_rollup_takes_the_last_increment_by_hash_aggregation(rows):
    rolled = ledger.district_rollup(rows)
    assert {r.district_id: (r.cumulative_expenditure, r.cumulative_increment) for r in rolled.collect()} == {
        "T-1": (100, 250), "T-2": (10, 50), "T-3": (0, None)}
    latest = ledger.latest_increment(rows)
    assert {r.district_id: (r.increment, r.latest_year) for r in latest.collect()} == {
        "T-1": (250, 2021), "T-2": (50, None)}
    for df in (rolled, latest):
        assert "SortAggregate" not in df._jdf.queryExecution().executedPlan().toString()


def test_impossible_years_are_not_late(rows):
    assert [(r.record_id, r.days_late) for r in ledger.late_filings(rows).collect()] == [(1, 151)]


def test_report_years_ascend(rows):
    years = [(r.year, r.is_latest) for r in ledger.report_years(rows).collect()]
    assert [y for y, _ in years] == sorted(y for y, _ in years) and years[-1][1]


@pytest.mark.parametrize("text, valid", [
    ("POLYGON ((0 0, 4 0, 4 4, 0 0))", True), ("POLYGON ((0 0, 4 0, 4 4, 0 0)))", False),
    ("POLYGON ((0 0, 4 0, 4 4, 0 0)", False), ("POLYGON ((0 0, 4 0, 4 4, 0 0)), ((1 1, 2 1, 2 2, 1 1))", False),
    ("MULTIPOLYGON (((0 0, 4 0, 4 4, 0 0)), ((9 9, 8 9, 8 8, 9 9)))", True),
    ("MULTIPOLYGON (((0 0, 4 0, 4 4, 0 0)))) ((", False)])
def test_text_after_a_shape_makes_it_invalid(spark, text, valid):
    parsed = with_parsed_geometry(spark.createDataFrame([(text,)], "wkt string"), "wkt").first()
    assert (parsed.is_valid, parsed.geometry is not None) == (valid, valid)


def test_fine_probabilities_are_exact(spark):
    values = spark.range(11).select(F.col("id").cast("double").alias("v"))
    assert exact_quantiles(values, "v", [0.99999, 0.00004, 0.2, 2 / 3]).first().q == pytest.approx(
        [9.9999, 0.0004, 2.0, 20 / 3], rel=1e-12)


def test_approximate_quantiles_take_the_nearest_rank(spark):
    values = spark.range(417).select(F.col("id").cast("double").alias("v"))
    probs = [i / 100 for i in range(101)]
    found = {r.prob: r.value for r in approx_quantiles(values, "v", probs).collect()}
    assert all(abs(found[p] - p * 416) <= 0.5 for p in probs)


def test_stream_reads_a_ledger_of_several_files(spark, data_root, tmp_path):
    whole = spark.read.parquet(os.path.join(data_root, "sf0.001", "tif_ledger.parquet"))
    whole.repartition(3).write.parquet(str(tmp_path / "tif_ledger.parquet"))
    streamed = jobs.ledger_stream_rollup(spark, str(tmp_path)).collect()
    assert streamed and sorted(streamed) == sorted(jobs.district_rollup(spark, str(tmp_path)).collect())


def test_stream_reads_a_ledger_of_one_file(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert os.path.isfile(os.path.join(folder, "tif_ledger.parquet"))
    streamed = jobs.ledger_stream_rollup(spark, folder).collect()
    assert streamed and sorted(streamed) == sorted(jobs.district_rollup(spark, folder).collect())
