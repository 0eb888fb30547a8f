"""Sparse-demand forecasts, category forecasts split over products, and accuracy per segment."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesforge.operators.demand import smoothed_demand, split_by_recent_sales
from salesforge.operators.metrics import accuracy_by_segment


def smoothed(spark, quantities: list[float]) -> tuple:
    row = spark.createDataFrame([(quantities,)], "q array<double>").select(smoothed_demand(F.col("q")).alias("d")).first().d
    return row.demands, row.size, row.interval


def test_size_and_interval_are_smoothed_from_demand_to_demand(spark):
    assert smoothed(spark, [0.0, 4.0, 0.0, 0.0, 2.0]) == (2, pytest.approx(3.8), pytest.approx(2.1))
    assert smoothed(spark, [0.0, 4.0, 0.0, 0.0, 2.0, 0.0, 0.0]) == smoothed(spark, [0.0, 4.0, 0.0, 0.0, 2.0])
    assert smoothed(spark, [0.0, 0.0]) == (0, None, None)


def test_category_forecasts_split_by_sales_of_the_last_year(spark):
    recent, old, month = dt.date(2024, 3, 1), dt.date(2023, 10, 1), dt.date(2024, 11, 1)
    sales = spark.createDataFrame(
        [("M", "a", recent, 3.0), ("M", "b", recent, 1.0), ("M", "b", old, 50.0), ("M", "c", old, 9.0), ("M", "d", old, 2.0), ("N", "a", recent, 7.0)],
        "market string, product_code string, month date, quantity double",
    )
    master = spark.createDataFrame(
        [("a", "CAT1"), ("a", "CAT1"), ("b", "CAT1"), ("c", "CAT2"), ("d", "CAT2"), ("b", "CAT2"), ("e", None)], "product_code string, category string"
    )
    rows = spark.createDataFrame(
        [(1, "M", "CAT1", month, 8.0), (2, "M", "CAT2", month, 6.0), (3, "M", "CAT9", month, 5.0), (4, "N", "CAT1", month, 2.0)],
        "ID long, market string, category string, date date, quantity double",
    )
    got = {(r.ID, r.product_code): (r.share, r.quantity) for r in split_by_recent_sales(rows, sales, master).collect()}
    assert got == {(1, "a"): (0.75, 6.0), (1, "b"): (0.25, 2.0), (2, "b"): (1.0, 6.0), (2, "c"): (0.0, 0.0), (2, "d"): (0.0, 0.0), (4, "a"): (1.0, 2.0)}
    unsold = split_by_recent_sales(rows, sales.where(F.col("month") == old), master).where("ID = 2")
    assert [r.share for r in unsold.collect()] == [pytest.approx(1 / 3)] * 3


def test_series_are_scored_once_and_averaged_per_segment(spark):
    actuals = spark.createDataFrame(
        [(1, "M-a", 4.0), (2, "M-a", None), (3, "M-b", 0.0), (4, "M-c", 0.0), (5, "M-CAT1", 9.0)], "ID long, unique_code string, quantity double"
    )
    forecasts = spark.createDataFrame([(1, 4.0, 0.0), (2, 0.0, 0.0), (3, 0.0, 1.0), (4, 0.0, 0.0), (5, 0.0, 0.0), (6, 1.0, 1.0)], "ID long, good double, bad double")
    stages = spark.createDataFrame([("a", "New"), ("a", "Old"), ("a", "Old"), ("b", "Old")], "product_code string, segment string")
    rows = accuracy_by_segment(forecasts, ["good", "bad"], actuals, {"stage": stages, "class": stages.limit(0)}).collect()
    got = {(r.segment_type, r.segment): (r.series, round(r.good_rwmape, 6), round(r.bad_rwmape, 6)) for r in rows}
    assert got == {
        ("stage", "New"): (1, 0.0, 1.2),
        ("stage", "Old"): (2, 0.0, 1.1),
        ("stage", None): (1, 0.0, 0.0),
        ("class", None): (3, 0.0, 1.1),
    }
