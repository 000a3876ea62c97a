import os

import pytest

from spendscope import jobs
from spendscope.sources.tables import (TABLE_COLUMNS, MissingColumnsError, column_profile, csv_scan, load_csv_inputs,
                                       table_path)


@pytest.fixture()
def export(tmp_path):
    # Made up for the test: odd fields under padded headers.
    path = tmp_path / "areas.csv"
    path.write_text(' Area ID , Note \n1,"a ""b"", c\\"\n2,\n3,""\n4,"two\nlines"\n5,"  N/A "\n5, nan\n')
    return str(path)


def test_fields_arrive_as_written(spark, export):
    df = csv_scan(spark, export, ["area_id"], {"area_id": "bigint"})
    assert df.dtypes == [("area_id", "bigint"), ("note", "string")]
    assert sorted((tuple(r) for r in df.collect()), key=str) == sorted([
        (1, 'a "b", c\\'), (2, None), (3, ""), (4, "two\nlines"), (5, "  N/A "), (5, " nan")], key=str)


def test_carriage_returns_end_lines_but_stay_in_fields(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes(b'id,note\r\n1,a\r\n2,"b\r\nc"\r\n\r\n3,"d\re"\n4,\r\n')
    assert sorted(map(tuple, csv_scan(spark, str(tmp_path / "one.csv")).collect())) == [
        ("1", "a"), ("2", "b\r\nc"), ("3", "d\re"), ("4", None)]


def test_lines_are_neither_written_nor_shuffled(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,note\n" + "".join(f'{i},"a, b"\n' for i in range(50)))
    df = csv_scan(spark, str(tmp_path / "one.csv"))
    assert df.count() == 50 and "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    assert [os.path.basename(f) for f in df.inputFiles()] == ["one.csv"]


def test_missing_columns_fail(spark, export):
    with pytest.raises(MissingColumnsError, match="the_geom"):
        csv_scan(spark, export, ["the_geom"])


def test_profile_counts_each_column(spark, export):
    df = csv_scan(spark, export, types={"area_id": "bigint"})
    assert {tuple(r) for r in column_profile(df, "areas").collect()} == {
        ("areas", "area_id", 6, 0, 5, None), ("areas", "note", 6, 1, 5, 9)}
    assert {tuple(r) for r in column_profile(df.limit(0), "none").collect()} == {
        ("none", "area_id", 0, 0, 0, None), ("none", "note", 0, 0, 0, None)}


def test_load_counts_what_it_writes(spark, tmp_path):
    # Made up for the test: a repeated row, nulls, empty text, a line break, and a table without rows.
    for name, columns in TABLE_COLUMNS.items():
        first = "7," + "," * (len(columns) - 2)
        rows = [] if name == "area_bounds" else [first, first, f'8,"","two\nlines"{"," * (len(columns) - 3)}']
        (tmp_path / f"{name}.csv").write_text("\n".join([",".join(columns), *rows, ""]))
    counts = load_csv_inputs(spark, str(tmp_path), str(tmp_path / "loaded"))
    scans = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("parquet")
    for name in TABLE_COLUMNS:
        table = spark.read.parquet(table_path(str(tmp_path / "loaded"), name))
        counted, scanned = column_profile(table, name, counts[name]), column_profile(table, name)
        assert sorted(map(tuple, counted.collect()), key=str) == sorted(map(tuple, scanned.collect()), key=str)
        assert (scans(counted), scans(scanned)) == (1, 2)
    found = {(r[0], r[1]): tuple(r[2:]) for r in jobs.csv_intake(spark, str(tmp_path)).collect()}
    assert found["district_bounds", "ref"] == (3, 2, 1, 0) and found["district_bounds", "name"] == (3, 2, 1, 9)
    assert found["area_bounds", "community"] == (0, 0, 0, None) and found["tif_ledger", "record_id"] == (3, 0, 2, None)
