"""Large CSV files in many splits, and the survey as its publisher heads it. All rows are made up for the tests."""

import csv
import random

import pytest

from spendscope import jobs
from spendscope.sources.tables import MissingColumnsError, column_name, csv_scan


@pytest.mark.parametrize("split_bytes", [64, 1000, 1 << 20])
def test_rows_do_not_depend_on_the_splits(spark, tmp_path, split_bytes):
    rng = random.Random(1)
    pieces = ["a", "b,", '"', "\n", "\n\n", "\r\n", " ", "\\", "é漢", '""', "x" * 30]
    rows = [(str(i), "".join(rng.choices(pieces, k=rng.randint(1, 12))), rng.choice(["", "y", "N/A"])) for i in range(300)]
    for part, some in enumerate((rows[:250], rows[250:])):
        with open(tmp_path / f"{part}.csv", "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n" if part else "\r\n")
            writer.writerows([(" ID ", "Some Text", "Note"), *some])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        found = csv_scan(spark, str(tmp_path), ["id"])
        assert found.columns == ["id", "some_text", "note"]
        assert sorted(tuple(r) for r in found.collect()) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


PUBLISHED = ["Record ID", "ACS Year", " Community Area ", "Under $25,000", "$25,000 to $49,999", "$50,000 to $74,999",
             "$75,000 to $125,000", "$125,000 +", "Male 0 to 17", "Female 65 +", "Total Population"]


def test_published_survey_loads_by_its_headers(spark, tmp_path):
    path = tmp_path / "survey.csv"
    with open(path, "w", newline="") as out:
        csv.writer(out, quoting=csv.QUOTE_ALL).writerows(
            [PUBLISHED, ("2023_OAK", "2023", "Oak ", "1,269", "2", "3", "N/A", "5", "1", "2", "47,830")])
    [row] = jobs.published_survey(spark, str(path)).collect()
    assert tuple(row) == ("2023_OAK", 2023, "OAK", 1269, 2, 3, None, 5, 47830)
    assert [column_name(h) for h in PUBLISHED[8:10]] == ["male_0_17", "female_65_up"]


def test_published_survey_names_what_is_missing(spark, tmp_path):
    path = tmp_path / "survey.csv"
    path.write_text(",".join(f'"{h}"' for h in PUBLISHED if h != "$125,000 +") + "\n")
    with pytest.raises(MissingColumnsError, match="from_125000_up"):
        jobs.published_survey(spark, str(path))
