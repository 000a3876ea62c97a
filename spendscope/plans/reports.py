"""Composite reports: the written equity report and the dashboard refresh.

Both build their shared inputs once (ledger rollup, catalog, area income and
the matched table), persist them in the run folder, and derive every section
from those copies, so the spatial match runs once per report rather than once
per section. Each section is written as its own Parquet table; the result is a
manifest with one row per section.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.functions.geometry import GEOMETRY_TYPE
from spendscope.functions.numeric import scale_units
from spendscope.plans import analyses as N
from spendscope.plans import areas as A
from spendscope.plans import boundaries as B
from spendscope.plans import layers as Y
from spendscope.plans import ledger as L
from spendscope.plans import matching as M
from spendscope.plans import trend as T
from spendscope.session import materialize, write_and_reload

MANIFEST_SCHEMA = "section string, path string, n_rows bigint"


class ReportWriter:
    """Writes report sections under one run folder and records a manifest."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.entries = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(self.root, name)
        table = write_and_reload(df, path)
        self.entries.append((name, path, table.count()))
        return table

    def manifest(self) -> DataFrame:
        return self.spark.createDataFrame(self.entries, MANIFEST_SCHEMA)


def _shared_inputs(w: ReportWriter, ledger: DataFrame, union: DataFrame, areas: DataFrame, brackets: DataFrame):
    rollup = w.write("district_rollup", L.district_rollup(ledger))
    catalog = w.write("district_catalog", B.district_catalog(union, rollup))
    area_inc = w.write("area_income", A.area_income(areas, brackets))
    matched = w.write("district_income", M.with_quintiles(M.matched_districts(catalog, area_inc)))
    return rollup, catalog, area_inc, matched


def equity_report(spark: SparkSession, root: str, ledger: DataFrame, union: DataFrame, areas: DataFrame,
                  brackets: DataFrame) -> DataFrame:
    """Rollup, catalog, area income, matching, quintile tables, both fits, fitted lines and tier trend."""
    w = ReportWriter(spark, root)
    ledger = materialize(ledger, "typed_ledger")
    _, catalog, area_inc, di = _shared_inputs(w, ledger, union, areas, brackets)
    w.write("annual_spending_layer", Y.annual_spending_layer(catalog, ledger))
    w.write("quintile_describe", N.quintile_describe(di))
    w.write("spending_by_quintile", N.spending_by_quintile(di, area_inc))
    w.write("spending_box_outliers", N.spending_outliers(di))
    w.write("ratio_by_quintile", N.ratio_by_quintile(di))
    w.write("spending_vs_income", N.spending_vs_income(di))
    w.write("ratio_vs_income", N.ratio_vs_income(di))
    w.write("spending_fitted_line", N.spending_line(di))
    w.write("ratio_fitted_line", N.ratio_line(di))
    trend = w.write("tier_trend", T.tier_trend(ledger, T.income_lookup(di)))
    w.write("tier_trend_table", T.tier_trend_table(trend))
    w.write("gap_growth", T.gap_growth(trend))
    w.write("median_spending_gap", N.median_spending_gap(di))
    return w.manifest()


def dashboard_year_refresh(spark: SparkSession, root: str, ledger: DataFrame, union: DataFrame, areas: DataFrame,
                           brackets: DataFrame, year=None, metric: str = "spending") -> DataFrame:
    """For one year and map metric: the map layer, legend classes, top ten and headline gaps."""
    w = ReportWriter(spark, root)
    ledger = materialize(ledger, "typed_ledger")
    _, catalog, area_inc, di = _shared_inputs(w, ledger, union, areas, brackets)
    w.write("ratio_vs_income", N.ratio_vs_income(di))
    layer = w.write("map_layer", Y.metric_layer(catalog, ledger, di, area_inc, year, metric))
    w.write("legend_classes", Y.metric_classes(spark, layer, area_inc, metric))
    w.write("top_districts", Y.top_districts(ledger, union, year))
    w.write("median_spending_gap", N.median_spending_gap(di))
    w.write("gap_growth", T.gap_growth(T.tier_trend(ledger, T.income_lookup(di))))
    return w.manifest()


MARK_COLUMNS = {"series": "string", "district_id": "string", "area_id": "bigint", "position": "int", "x": "double",
                "y": "double", "geometry": GEOMETRY_TYPE}


def figure_marks(year_layer: DataFrame, di: DataFrame, trend: DataFrame, ratio_limit: float = 10.0) -> DataFrame:
    """What the report's figures draw, one row per mark: map shapes, scatter points, fitted lines, trend points.

    Incomes are in thousands and spending in millions. Columns that a figure has no use for are null.
    """
    def marks(figure: str, rows: DataFrame, **values) -> DataFrame:
        return rows.select(F.lit(figure).alias("figure"), *[
            values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in MARK_COLUMNS.items()])

    c = F.col
    spot = {"district_id": c("district_id"), "area_id": c("area_id"), "x": c("income") / 1000.0, "series": c("label")}
    low_ratio = M.with_quintiles(di.where(c("ratio") < ratio_limit).select(*M.MATCHED_COLUMNS))
    line = {"position": c("i"), "x": c("x"), "y": c("y")}
    return reduce(DataFrame.unionByName, [
        marks("map", year_layer, district_id=c("district_id"), geometry=c("geometry"), y=c("spend_m_capped")),
        marks("spending", di, **spot, y=scale_units("cumulative_expenditure", 1e6)),
        marks("ratio", low_ratio, **spot, y=c("ratio")),
        marks("spending line", N.spending_line(di), **line),
        marks("ratio line", N.ratio_line(di, ratio_limit), **line),
        marks("trend", trend, series=c("tier_label"), position=c("year"), x=c("year"), y=scale_units("expenditure", 1e6))])
