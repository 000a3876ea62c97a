"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every function here reads the raw Parquet inputs it needs (``<data_dir>/<name>.parquet``),
composes the DataFrame plans from :mod:`spendscope.plans`, and returns the result
DataFrame. Jobs that publish tables write them under the session's shared folder
(``spark.checkpoint.dir``) and return the table read back.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators.borders import simplify_shared_borders
from spendscope.plans import analyses as N
from spendscope.plans import areas as A
from spendscope.plans import boundaries as B
from spendscope.plans import findings as K
from spendscope.plans import layers as Y
from spendscope.plans import ledger as L
from spendscope.plans import matching as M
from spendscope.plans import neighbours as S
from spendscope.plans import robustness as R
from spendscope.plans import trend as T
from spendscope.session import materialize, new_output_dir, write_and_reload
from spendscope.sources.tables import (AREA_COLUMNS, BOUNDARY_COLUMNS, BRACKET_COLUMNS, LEDGER_COLUMNS, TABLE_COLUMNS,
                                       column_profile, csv_scan, load_csv_inputs, read_table, table_path)

log = logging.getLogger("spendscope")


# Inputs

def raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tif_ledger", columns=LEDGER_COLUMNS)


def parsed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_ledger(raw_ledger(spark, data_dir))


def typed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed ledger as a written table, for jobs that read it several times."""
    return materialize(parsed_ledger(spark, data_dir), "typed_ledger")


def rollup(spark: SparkSession, data_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    return L.district_rollup(ledger or parsed_ledger(spark, data_dir))


def csv_intake(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the five inputs from headed CSV exports into typed tables; returns what arrived per column."""
    data_dir = new_output_dir(spark, "inputs")
    counts = load_csv_inputs(spark, csv_dir, data_dir)
    return reduce(DataFrame.unionByName, [
        column_profile(spark.read.parquet(table_path(data_dir, name)), name, counts[name]) for name in TABLE_COLUMNS])


def published_survey(spark: SparkSession, csv_path: str) -> DataFrame:
    """The household survey from its published CSV file: year, area name, bracket counts and population per row.

    Headers are matched by name in any order; a missing one fails the load.
    """
    required = (*BRACKET_COLUMNS, "total_population")
    return A.survey_rows(csv_scan(spark, csv_path, required))


# Ledger

def ledger_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed ledger partitioned by year and the quarantined raw rows.

    Returns the typed ledger read back from its table.
    """
    raw = read_table(spark, data_dir, "tif_ledger")
    typed = L.parse_ledger(raw.select(*LEDGER_COLUMNS))
    write_and_reload(L.quarantine_rows(raw), new_output_dir(spark, "ledger_quarantine"))
    path = new_output_dir(spark, "ledger_clean")
    # One group of files per year instead of one file per task and year; a large year is split.
    written = write_and_reload(typed.hint("rebalance", F.col("year")), path, partition_by=["year"])
    return written.select("row_id", "district_id", "year", "expenditure", "increment_cum",
                          "revenue", "filed_at", "bad")


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ledger rows that cleaning sets aside, with the reason for each."""
    return L.quarantine_rows(read_table(spark, data_dir, "tif_ledger")).select(
        "record_id", "tif_number", "report_year", "reason")


def currency_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.currency_fields(raw_ledger(spark, data_dir))


def report_year_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.year_counts(raw_ledger(spark, data_dir))


def report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.report_years(parsed_ledger(spark, data_dir))


def district_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.district_total_spend(parsed_ledger(spark, data_dir))


def district_year_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.district_year_spend(parsed_ledger(spark, data_dir))


def latest_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.latest_increment(parsed_ledger(spark, data_dir))


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup(spark, data_dir)


def complete_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.complete_rows(parsed_ledger(spark, data_dir))


def ledger_year_slice(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    return L.year_slice(parsed_ledger(spark, data_dir), year)


def ratio_outlier_filter(spark: SparkSession, data_dir: str, limit: float = 10.0) -> DataFrame:
    return L.ratio_below(rollup(spark, data_dir), limit)


def spending_in_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.spending_in_units(rollup(spark, data_dir))


def money_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.money_labels(rollup(spark, data_dir))


def late_filings(spark: SparkSession, data_dir: str, lag_days: int = 365) -> DataFrame:
    return L.late_filings(parsed_ledger(spark, data_dir), lag_days)


def ledger_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "tif_ledger")
    return L.duplicate_groups(raw)


def repeat_spending_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.repeat_impact(read_table(spark, data_dir, "tif_ledger"))


def ledger_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger with proposed ids filled in, and return the rows that lacked a usable id."""
    repaired = materialize(L.repair_ids(read_table(spark, data_dir, "tif_ledger"), boundary_rows(spark, data_dir)),
                           "ledger_repaired")
    return repaired.where("needs_id").select("record_id", "district_id", "n_candidates", "proposed_id")


# Boundaries


def boundary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    current = read_table(spark, data_dir, "district_bounds", columns=BOUNDARY_COLUMNS)
    retired = read_table(spark, data_dir, "district_bounds_retired", columns=BOUNDARY_COLUMNS)
    return B.boundary_union(current, retired)


def catalog(spark: SparkSession, data_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    return B.district_catalog(boundary_rows(spark, data_dir), rollup(spark, data_dir, ledger))


def boundary_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return boundary_rows(spark, data_dir)


def boundary_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.boundary_dedup(boundary_rows(spark, data_dir)).select(
        "district_id", "objectid", "source_rank", "name", "n_candidates")


def district_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.name_pairs(boundary_rows(spark, data_dir))


def district_geometry_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.geometry_parse(boundary_rows(spark, data_dir))


def area_geometry_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.area_geometry(read_table(spark, data_dir, "area_bounds", columns=AREA_COLUMNS))


def district_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as a table, log how many boundaries did not parse, and return it."""
    written = write_and_reload(catalog(spark, data_dir), new_output_dir(spark, "district_catalog"))
    invalid = B.invalid_geometry_count(written)
    log.info("district catalog: %d invalid geometries", invalid)
    return written


def district_id_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger_ids = read_table(spark, data_dir, "tif_ledger", columns=["tif_number"])
    current = read_table(spark, data_dir, "district_bounds", columns=["ref"])
    retired = read_table(spark, data_dir, "district_bounds_retired", columns=["ref"])
    return B.id_spellings(ledger_ids, current, retired)


def district_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.district_centroids(catalog(spark, data_dir))


def catalog_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.coverage_audit(parsed_ledger(spark, data_dir), boundary_rows(spark, data_dir))


def boundary_geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one GeoJSON feature per line and return the features read back."""
    path = new_output_dir(spark, "district_features")
    B.geojson_features(catalog(spark, data_dir)).select("feature").write.mode("errorifexists").text(path)
    return B.read_features(spark, path)


# Areas and income


def raw_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "area_bounds", columns=AREA_COLUMNS)


def raw_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "income_brackets")


def area_income_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.area_income(raw_areas(spark, data_dir), raw_brackets(spark, data_dir))


def bracket_count_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.bracket_counts(raw_brackets(spark, data_dir))


def bracket_household_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.household_totals(A.bracket_counts(raw_brackets(spark, data_dir)))


def bracket_mean_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.mean_income(A.bracket_counts(raw_brackets(spark, data_dir)))


def latest_bracket_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.latest_brackets(raw_brackets(spark, data_dir))


def area_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_income_rows(spark, data_dir).select(
        "area_id", "area_name", "geometry", "is_valid", "income", "households")


def area_income_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.area_income_join(raw_areas(spark, data_dir), raw_brackets(spark, data_dir))


def area_name_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.name_keys(raw_areas(spark, data_dir), raw_brackets(spark, data_dir))


def income_edge_cut(spark: SparkSession, data_dir: str,
                    edges=(0.0, 40000.0, 60000.0, 80000.0, 1e9)) -> DataFrame:
    return A.income_edge_cut(area_income_rows(spark, data_dir), edges)


def income_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.income_minmax(area_income_rows(spark, data_dir))


def area_income_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.income_ranges(area_income_rows(spark, data_dir))


# Matching and analyses


def matched(spark: SparkSession, data_dir: str, ledger: DataFrame | None = None, cat: DataFrame | None = None,
            areas: DataFrame | None = None) -> DataFrame:
    """The matched table with quintiles, computed once and persisted for the analyses.

    The point-in-polygon join reads the catalog and the area table several times
    (grid cells, edge strips, the join back). Both are small, one row per
    boundary, so they are cached for the one write of the matched pairs and
    released once that table is on shared storage; the ledger under the catalog is
    scanned once. Jobs that have written both tables pass them as ``cat`` and ``areas``.
    """
    if cat is not None and areas is not None:
        return materialize(M.with_quintiles(materialize(M.matched_districts(cat, areas), "matched_pairs")),
                           "matched_districts")
    cat = catalog(spark, data_dir, ledger).persist()
    areas = area_income_rows(spark, data_dir).persist()
    try:
        pairs = materialize(M.matched_districts(cat, areas), "matched_pairs")
    finally:
        cat.unpersist()
        areas.unpersist()
    return materialize(M.with_quintiles(pairs), "matched_districts")


def centroid_area_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.centroid_area_join(catalog(spark, data_dir), area_income_rows(spark, data_dir))


def district_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matched table (failing if quintile edges repeat) and return it."""
    return matched(spark, data_dir).select(*M.DISTRICT_INCOME_COLUMNS)


def income_quantiles(spark: SparkSession, data_dir: str, probs=N.QUINTILE_PROBS) -> DataFrame:
    return N.income_quantiles(matched(spark, data_dir), probs)


def income_quintile_bins(spark: SparkSession, data_dir: str, q: int = 5) -> DataFrame:
    return N.income_bins(matched(spark, data_dir), q)


def income_tail_districts(spark: SparkSession, data_dir: str, q: float = 2 / 3,
                          side: str = "upper") -> DataFrame:
    return N.income_tail(matched(spark, data_dir), q, side)


def analysis_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.analysis_extent(matched(spark, data_dir))


def quintile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.quintile_describe(matched(spark, data_dir))


def spending_by_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.spending_by_quintile(matched(spark, data_dir), area_income_rows(spark, data_dir))


def spending_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.spending_outliers(matched(spark, data_dir))


def ratio_by_quintile(spark: SparkSession, data_dir: str, limit: float = 10.0) -> DataFrame:
    return N.ratio_by_quintile(matched(spark, data_dir), limit)


def median_spending_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.median_spending_gap(matched(spark, data_dir))


def spending_vs_income(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.spending_vs_income(matched(spark, data_dir))


def ratio_vs_income(spark: SparkSession, data_dir: str, limit: float = 10.0) -> DataFrame:
    return N.ratio_vs_income(matched(spark, data_dir), limit).drop("t")


def ratio_fit_significance(spark: SparkSession, data_dir: str, limit: float = 10.0) -> DataFrame:
    return N.ratio_vs_income(matched(spark, data_dir), limit).select("n", "t", "p", "verdict")


def fitted_line(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    return N.spending_line(matched(spark, data_dir), points)


def ratio_fitted_line(spark: SparkSession, data_dir: str, limit: float = 10.0, points: int = 200) -> DataFrame:
    return N.ratio_line(matched(spark, data_dir), limit, points)


# Trend


def lookup(spark: SparkSession, data_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    return T.income_lookup(matched(spark, data_dir, ledger))


def trend(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = typed_ledger(spark, data_dir)
    return T.tier_trend(ledger, lookup(spark, data_dir, ledger))


def ledger_income_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.ledger_with_income(parsed_ledger(spark, data_dir), lookup(spark, data_dir))


def tier_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend(spark, data_dir)


def year_tier_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.year_tier_pivot(trend(spark, data_dir))


def tier_trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.tier_trend_table(trend(spark, data_dir))


def gap_growth(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    return T.gap_growth(trend(spark, data_dir), start, end)


def spending_income_fit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = typed_ledger(spark, data_dir)
    return T.fit_by_year(ledger, lookup(spark, data_dir, ledger))


# Layers and rankings


def annual_spending_layer(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    ledger = typed_ledger(spark, data_dir)
    return Y.annual_spending_layer(catalog(spark, data_dir, ledger), ledger, year)


def spending_winsorize(spark: SparkSession, data_dir: str, year: int | None = None,
                       q: float = 0.99) -> DataFrame:
    return Y.winsorize_year(typed_ledger(spark, data_dir), year, q)


def ratio_robust_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    return Y.ratio_robust_clip(rollup(spark, data_dir))


def equal_width_ranges(spark: SparkSession, data_dir: str, year: int | None = None, n: int = 5) -> DataFrame:
    return Y.spending_ranges(spark, parsed_ledger(spark, data_dir), year, n)


def metric_layer_rows(spark: SparkSession, data_dir: str, year: int | None = None,
                      metric: str = "spending", areas: DataFrame | None = None) -> DataFrame:
    """The map layer over a catalog and area incomes (``areas``, if already written) that are each computed once."""
    ledger = typed_ledger(spark, data_dir)
    cat = materialize(catalog(spark, data_dir, ledger), "catalog")
    areas = areas or materialize(area_income_rows(spark, data_dir), "area_income")
    return Y.metric_layer(cat, ledger, matched(spark, data_dir, ledger, cat, areas), areas, year, metric)


def district_metric_layer(spark: SparkSession, data_dir: str, year: int | None = None,
                          metric: str = "spending") -> DataFrame:
    return metric_layer_rows(spark, data_dir, year, metric)


def metric_classes(spark: SparkSession, data_dir: str, year: int | None = None,
                   metric: str = "spending") -> DataFrame:
    areas = materialize(area_income_rows(spark, data_dir), "area_income")
    return Y.metric_classes(spark, metric_layer_rows(spark, data_dir, year, metric, areas), areas, metric)


def top_districts(spark: SparkSession, data_dir: str, year: int | None = None, k: int = 10) -> DataFrame:
    return Y.top_districts(parsed_ledger(spark, data_dir), boundary_rows(spark, data_dir), year, k)


def approx_spending_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Y.approx_spending_quantiles(parsed_ledger(spark, data_dir))


# Findings

def _district_areas(spark: SparkSession, data_dir: str):
    """Rollup, catalog, area income, and each centroid's areas, every one written once."""
    rolled = materialize(rollup(spark, data_dir), "district_rollup")
    cat = materialize(B.district_catalog(boundary_rows(spark, data_dir), rolled), "catalog")
    areas = materialize(area_income_rows(spark, data_dir), "area_income")
    return rolled, cat, areas, materialize(M.centroid_area_join(cat, areas), "centroid_areas")


def unmatched_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    rolled, cat, areas, placed = _district_areas(spark, data_dir)
    return K.unmatched_districts(rolled, cat, placed, areas)


def area_equity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    rolled, _, areas, placed = _district_areas(spark, data_dir)
    return K.area_profile(areas, raw_brackets(spark, data_dir), placed, rolled)


def increment_controlled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = typed_ledger(spark, data_dir)
    return K.increment_controlled_fit(matched(spark, data_dir, ledger), rollup(spark, data_dir, ledger))


def spending_vs_income_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each area's income growth as a table and fit spending on it."""
    growth = materialize(K.income_growth(raw_brackets(spark, data_dir)), "income_growth")
    return K.spending_vs_growth(matched(spark, data_dir), growth)


def metric_scalings(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    ledger = typed_ledger(spark, data_dir)
    return K.metric_scalings(materialize(catalog(spark, data_dir, ledger), "catalog"), ledger,
                             matched(spark, data_dir, ledger), area_income_rows(spark, data_dir), year)


def key_findings(spark: SparkSession, data_dir: str, start: int = 2017, end: int = 2024) -> DataFrame:
    ledger = typed_ledger(spark, data_dir)
    di = matched(spark, data_dir, ledger)
    growth = materialize(T.gap_growth(T.tier_trend(ledger, T.income_lookup(di)), start, end), "gap_growth")
    return K.key_findings(N.median_spending_gap(di), growth, materialize(N.spending_vs_income(di), "spending_fit"),
                          materialize(N.ratio_vs_income(di), "ratio_fit"))


def rollup_as_filed(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.rollup_as_filed(parsed_ledger(spark, data_dir))


def redistribution_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, areas, placed = _district_areas(spark, data_dir)
    return K.redistribution_by_year(parsed_ledger(spark, data_dir), areas, placed)


def nearest_area_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest area's income for districts in no area, and write the matched table with them added."""
    rolled, cat, areas, placed = _district_areas(spark, data_dir)
    near = materialize(S.nearest_income(K.unmatched_districts(rolled, cat, placed, areas), placed, areas), "nearest_income")
    columns = ["district_id", "area_id", "area_name", "income", "cumulative_expenditure"]
    found = M.matched_districts(cat, areas).select(*columns, F.lit(0.0).alias("distance"))
    materialize(found.unionByName(near.select(*columns, "distance")), "matched_with_nearest")
    return near


def area_resemblance(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    rolled, _, areas, placed = _district_areas(spark, data_dir)
    profile = materialize(K.area_profile(areas, raw_brackets(spark, data_dir), placed, rolled), "area_profile")
    return S.area_resemblance(areas, profile, k)


def area_name_proposals(spark: SparkSession, data_dir: str, min_similarity: float = 0.5) -> DataFrame:
    return A.name_proposals(raw_areas(spark, data_dir), raw_brackets(spark, data_dir), min_similarity)


def bracket_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bracket_sensitivity(matched(spark, data_dir), A.latest_brackets(raw_brackets(spark, data_dir)))


def clustered_slope_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.clustered_slopes(matched(spark, data_dir))


def gap_break_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.gap_breaks(trend(spark, data_dir))


def gap_intervals(spark: SparkSession, data_dir: str, start: int = 2017, end: int = 2024) -> DataFrame:
    ledger = typed_ledger(spark, data_dir)
    di = matched(spark, data_dir, ledger)
    growth = T.gap_growth(T.tier_trend(ledger, T.income_lookup(di)), start, end)
    return R.gap_intervals(di, ledger, N.median_spending_gap(di), growth, start, end)


def area_spending_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed boundaries once and share each district's spending among the areas it covers."""
    areas = materialize(A.area_geometry(raw_areas(spark, data_dir)), "area_geometry")
    return K.spending_allocation(materialize(catalog(spark, data_dir), "catalog"), areas)


def simplified_shared_borders(spark: SparkSession, data_dir: str, tolerance: float = 0.002) -> DataFrame:
    """Every valid area with fewer vertices, for maps; ``tolerance`` is in the units of the coordinates."""
    areas = materialize(A.area_geometry(raw_areas(spark, data_dir)).where("is_valid"), "area_geometry")
    return simplify_shared_borders(areas, tolerance)


# Streaming

def ledger_stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger table's files into a fresh rollup table and return the final rollup."""
    from spendscope.streaming.ledger_stream import stream_rollup_once
    schema = read_table(spark, data_dir, "tif_ledger").schema
    root = new_output_dir(spark, "ledger_stream_rollup")
    # As a pattern, the path may name one file or a folder of files.
    path = table_path(data_dir, "tif_ledger")
    return stream_rollup_once(spark, f"{path[:-1]}[{path[-1]}]", root, schema)


# Reports

def equity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the written report into a fresh folder; returns the section manifest."""
    from spendscope.plans import reports
    return reports.equity_report(spark, new_output_dir(spark, "equity_report"), parsed_ledger(spark, data_dir),
                                 boundary_rows(spark, data_dir), raw_areas(spark, data_dir),
                                 raw_brackets(spark, data_dir))


def report_figures(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Write every mark that the report's figures draw, one folder per figure; returns the table."""
    from spendscope.plans import reports
    ledger = typed_ledger(spark, data_dir)
    cat = materialize(catalog(spark, data_dir, ledger), "catalog")
    areas = materialize(area_income_rows(spark, data_dir), "area_income")
    layer = Y.annual_spending_layer(cat, ledger, year)
    di = matched(spark, data_dir, ledger, cat, areas)
    marks = reports.figure_marks(layer, di, T.tier_trend(ledger, T.income_lookup(di)))
    return write_and_reload(marks, new_output_dir(spark, "report_figures"), partition_by=["figure"]).select(marks.columns)


def dashboard_year_refresh(spark: SparkSession, data_dir: str, year: int | None = None,
                           metric: str = "spending") -> DataFrame:
    """Rebuild the dashboard tables for a year and metric; returns the section manifest."""
    from spendscope.plans import reports
    return reports.dashboard_year_refresh(spark, new_output_dir(spark, "dashboard"), parsed_ledger(spark, data_dir),
                                          boundary_rows(spark, data_dir), raw_areas(spark, data_dir),
                                          raw_brackets(spark, data_dir), year, metric)
