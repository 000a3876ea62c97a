"""Readers for the five raw inputs.

Every input is read as stored; text columns stay text, and cleaning is the jobs'
work. Before a table is used its required columns are checked by name, so a
renamed or missing column fails fast with a clear message instead of deep inside a
plan. Only the columns a job needs are selected, so Parquet scans read just those.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

# Raw columns each job family relies on, per input table.
LEDGER_COLUMNS = ("record_id", "tif_number", "report_year", "total_expenditure",
                  "property_tax_increment_cumulative", "property_tax_revenue", "filed_at")
BOUNDARY_COLUMNS = ("objectid", "ref", "name", "the_geom")
AREA_COLUMNS = ("area_id", "community", "the_geom")
BRACKET_COUNT_COLUMNS = ("under_25000", "from_25000_to_49999", "from_50000_to_74999",
                         "from_75000_to_125000", "from_125000_up")
BRACKET_COLUMNS = ("acs_year", "community_area") + BRACKET_COUNT_COLUMNS + ("record_id",)

TABLE_COLUMNS = {
    "tif_ledger": LEDGER_COLUMNS,
    "district_bounds": BOUNDARY_COLUMNS,
    "district_bounds_retired": BOUNDARY_COLUMNS,
    "area_bounds": AREA_COLUMNS,
    "income_brackets": BRACKET_COLUMNS,
}


# Columns that aren't text, per input table.
_BOUNDARY_TYPES = {"objectid": "bigint", "approval_date": "timestamp_ntz"}
COLUMN_TYPES = {
    "tif_ledger": {"record_id": "bigint", "filed_at": "timestamp_ntz"},
    "district_bounds": _BOUNDARY_TYPES,
    "district_bounds_retired": _BOUNDARY_TYPES,
    "area_bounds": {"area_id": "bigint"},
}

# Stands for an unquoted empty field while a CSV is read; no export holds this text.
_NO_TEXT = "\u0000no text\u0000"


class MissingColumnsError(ValueError):
    """A raw input lacks columns a job needs."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def require_columns(df: DataFrame, required, source: str) -> DataFrame:
    """Fail when any required column is absent; return ``df`` unchanged otherwise."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks required columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns=None, required=None) -> DataFrame:
    """Read one raw Parquet table, check its required columns, and select ``columns``.

    ``required`` defaults to the table's known required columns; ``columns`` defaults
    to all columns. Reading the schema touches only the file footer.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df, required if required is not None else TABLE_COLUMNS.get(name, ()), name)
    if columns is not None:
        require_columns(df, columns, name)
        df = df.select(*columns)
    return df


# The survey's income brackets as its publisher heads them.
PUBLISHED_HEADERS = {
    "under $25,000": "under_25000",
    "$25,000 to $49,999": "from_25000_to_49999",
    "$50,000 to $74,999": "from_50000_to_74999",
    "$75,000 to $125,000": "from_75000_to_125000",
    "$125,000 +": "from_125000_up",
}


def column_name(header: str) -> str:
    """The jobs' name for a header: lower case, with ``_`` for blanks and signs (`` TIF Number `` is tif_number).

    Published income brackets have names of their own, and ages lose words: ``Male 0 to 17`` is male_0_17 and
    ``Female 65+`` is female_65_up.
    """
    text = re.sub(r"\s+", " ", header.strip().lower())
    ages = re.sub(r"(\d) ?\+$", r"\1 up", re.sub(r"(\d) to (\d)", r"\1 \2", text))
    return PUBLISHED_HEADERS.get(text) or re.sub(r"[^0-9a-z]+", "_", ages).strip("_")


def _join_lines(splits: dict[int, tuple[int, int, bool]]):
    """Join the lines of each split to records.

    ``splits`` tells each split's place in the order of all, whether it begins inside a field (1) and whether it begins a file.
    A record that lies across splits comes in parts: they are numbered in order, and a part that begins its record
    has an odd number. Other records have no number. ``header`` marks the first record of a file.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, open_, begun, place, inside, first = None, [], 0, 0, 0, False

        def rows(found: list[tuple[bytes, int | None, bool]]) -> pa.RecordBatch:
            record, part, header = zip(*found)
            return pa.record_batch([pa.array(record, pa.binary()), pa.array(part, pa.int64()), pa.array(header)],
                                   names=["record", "part", "header"])

        for batch in batches:
            ids = batch.column("split").to_numpy()
            edges = np.flatnonzero(np.diff(ids, prepend=ids[:1] + 1, append=ids[-1:] + 1))
            for start, stop in zip(edges, edges[1:]):
                if ids[start] != now:
                    if open_:
                        yield rows([(b"\n".join(open_), 2 * place + begun, header)])
                    now, open_, begun, header = ids[start], [], 0, False
                    place, inside, first = splits[int(now)]
                lines = batch.column("value").slice(start, stop - start)
                quotes = pc.count_substring(lines, '"').to_numpy()
                after = (inside + np.cumsum(quotes)) % 2
                before = (after - quotes) % 2
                inside = int(after[-1])
                alone = (before == 0) & (after == 0)
                found = []
                if first and alone[0]:
                    found.append((lines[0].as_py(), None, True))
                    first = False
                others = np.flatnonzero(~alone)
                alone[:len(found)] = False
                for line, was, is_ in zip(lines.take(pa.array(others)).to_pylist(), before[others], after[others]):
                    if not was:
                        begun, header, first = 1, first, False
                    open_.append(line)
                    if not is_:
                        found.append((b"\n".join(open_), None if begun else 2 * place, header))
                        open_, begun, header = [], 0, False
                if found:
                    yield rows(found)
                whole = lines.filter(pa.array(alone))
                yield pa.record_batch([whole, pa.nulls(len(whole), pa.int64()), pa.array(np.zeros(len(whole), bool))],
                                      names=["record", "part", "header"])
        if open_:
            yield rows([(b"\n".join(open_), 2 * place + begun, header)])
    return run


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record but the headers of a CSV file or folder of files, read in as many tasks as it has splits.

    A line break belongs to a field when an odd number of quotes stands before it. So each split's quotes are counted
    first, and the sums over the splits before it tell whether it begins inside a field. Every task then joins its own
    lines to records; only records that lie across splits are shuffled.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    split = F.xxhash64("file", "start").alias("split")
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    counts = (lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
              .select("*", split).orderBy("file", "start").collect())
    splits, inside = {}, 0
    for place, row in enumerate(counts):
        inside = inside if row["start"] else 0
        splits[row["split"]] = place, inside, row["start"] == 0
        inside = (inside + row["quotes"]) % 2
    joined = lambda rows: rows.select(F.col("value").cast("binary").alias("value"), split).mapInArrow(
        _join_lines(splits), "record binary, part long, header boolean")
    records = joined(lines).where("part is null and not header").select(F.col("record").cast("string").alias("record"))
    order = list(splits)
    cut = {end for one, two in zip(order, order[1:]) if splits[two][1] for end in (one, two)}
    if cut:
        # Two parts per split at most. They are in the order of the files, and each file begins with a new record.
        latest = F.max(F.when(F.col("part") % 2 == 1, F.col("part"))).over(Window.orderBy("part"))
        parts = joined(lines.where(split.isin(cut))).where("part is not null")
        text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "record"))),
                                        lambda p: p["record"].cast("string")), "\n")
        records = records.unionByName(parts.withColumn("first", latest).groupBy("first").agg(
            text.alias("record"), F.max("header").alias("header")).where("not header").select("record"))
    # Few files end their lines with a carriage return, and a regular expression over every record is slow.
    record = F.col("record")
    return records.select(
        F.when(record.contains("\r"), F.regexp_replace(record, "\r$", "")).otherwise(record).alias("record"))


def csv_scan(spark: SparkSession, path: str, required=(), types: dict[str, str] | None = None) -> DataFrame:
    """Read a headed CSV file or folder of files; columns without an entry in ``types`` are text.

    Quoted fields may hold commas, doubled quotes, backslashes and line breaks; fields with quotes must be quoted. An
    unquoted empty field is null and a quoted one is empty text; every other text stays as written. Empty lines are no
    rows, and rows come in no particular order. Headers become the jobs' column names, and missing required columns fail. All files of a folder have
    the same headers in the same order. Large files are read by many tasks (see :func:`csv_records`).
    """
    options = {"quote": '"', "escape": '"', "nullValue": _NO_TEXT, "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}
    headers = spark.read.options(header="true", multiLine="true", **options).csv(path).columns
    names = [column_name(c) for c in headers]
    if len(set(names)) < len(names):
        raise ValueError(f"{path} has several columns for {', '.join(sorted({n for n in names if names.count(n) > 1}))}")
    schema = ", ".join(f"`{n}` string" for n in names)
    require_columns(spark.createDataFrame([], schema), required, path)
    rows = csv_records(spark, path).where("record <> ''").select(F.from_csv("record", schema, options).alias("row"))
    return rows.select(*[F.col(f"row.`{n}`").cast((types or {}).get(n, "string")).alias(n) for n in names])


def load_csv_inputs(spark: SparkSession, csv_dir: str, data_dir: str) -> dict[str, dict[str, int | None]]:
    """Write the five inputs from ``csv_dir/<table>.csv`` as typed tables into the new folder ``data_dir``.

    Every job can then start from ``data_dir``. Returns each table's :func:`column_counts`, taken while it is written.
    """
    counts = {}
    for name, required in TABLE_COLUMNS.items():
        loaded = csv_scan(spark, os.path.join(csv_dir, f"{name}.csv"), required, COLUMN_TYPES.get(name))
        written = Observation()
        loaded.observe(written, *column_counts(loaded)).write.parquet(table_path(data_dir, name))
        counts[name] = written.get
    return counts


def column_counts(df: DataFrame) -> list[Column]:
    """Aggregates over ``df``: ``rows``, and by each column's place its values (``n0``) and longest text (``l0``)."""
    is_text = {f.name: f.dataType.simpleString() == "string" for f in df.schema}
    return [F.count("*").alias("rows"), *[F.count(c).alias(f"n{i}") for i, c in enumerate(df.columns)],
            *[F.max(F.char_length(c) if is_text[c] else F.lit(None)).cast("bigint").alias(f"l{i}")
              for i, c in enumerate(df.columns)]]


def column_profile(df: DataFrame, name: str, counts: dict[str, int | None] | None = None) -> DataFrame:
    """One row per column of ``df``: rows, nulls, distinct values and the longest text.

    Only different values are shuffled, and texts of 32 bytes or more as their SHA-256. With the :func:`column_counts`
    of ``df`` at hand, it is read only for its distinct values.
    """
    places = range(len(df.columns))
    if counts is None:
        counts = df.agg(*column_counts(df))
    else:
        counts = df.sparkSession.range(0, 1, numPartitions=1).select(
            *[F.lit(n).cast("bigint").alias(c) for c, n in counts.items()])
    found = counts.select(F.inline(F.array(*[F.struct(
        F.lit(i).alias("place"), F.lit(c).alias("column_name"), F.col("rows").alias("n_rows"),
        (F.col("rows") - F.col(f"n{i}")).alias("n_missing"), F.col(f"l{i}").alias("max_length"))
        for i, c in enumerate(df.columns)])))
    text = [F.col(c).cast("string") for c in df.columns]
    value = [F.when(F.octet_length(t) < 32, t.cast("binary")).otherwise(F.unhex(F.sha2(t, 256))) for t in text]
    distinct = (df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("place"), value[i].alias("value")) for i in places])))
                .where("value is not null").distinct().groupBy("place").agg(F.count("*").alias("n")))
    return found.join(distinct, "place", "left").select(
        F.lit(name).alias("table_name"), "column_name", "n_rows", "n_missing",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_distinct"), "max_length")
