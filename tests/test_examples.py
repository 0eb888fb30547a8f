"""Worked examples, thresholds and properties of the operators that no single SQL statement states."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from salesforge.config import DEFAULT_CONFIG
from salesforge.models import ensemble as EN
from salesforge.models.recursive import history_state, linear_rule_forecast, step_features
from salesforge.operators import lifecycle as L
from salesforge.operators import reports as R
from salesforge.operators.features import engineer_features
from salesforge.operators.panel import cv_folds
from salesforge.operators.profile import approx_market_cardinality, approx_quantity_quantiles, sample_rows
from salesforge.plans.reports import load_sales
from tests.conftest import data_dir

SALES_SCHEMA = "market string, product_code string, date date, month date, quantity double"


def _sales(spark, rows):
    return spark.createDataFrame(
        [(m, p, d, dt.date(d.year, d.month, 1), q) for m, p, d, q in rows], SALES_SCHEMA
    )


def test_abc_classes_take_the_lower_class_at_a_cut(spark):
    d = dt.date(2023, 1, 1)
    s = _sales(spark, [("M", "a", d, 50.0), ("M", "b", d, 30.0), ("M", "c", d, 15.0), ("M", "d", d, 5.0)])
    got = {r["product_code"]: r["ABC_class"] for r in R.abc_classify(s).collect()}
    assert got == {"a": "A", "b": "A", "c": "B", "d": "C"}
    s2 = _sales(spark, [("M", "a", d, 90.0), ("M", "b", d, 10.0)])
    got2 = {r["product_code"]: r["ABC_class"] for r in R.abc_classify(s2).collect()}
    assert got2 == {"a": "B", "b": "C"}


def test_abc_ties_break_by_code(spark):
    d = dt.date(2023, 1, 1)
    s = _sales(spark, [("M", "z", d, 10.0), ("M", "a", d, 10.0), ("M", "m", d, 10.0)])
    got = sorted((r["rank"], r["product_code"]) for r in R.abc_classify(s).collect())
    assert [c for _, c in got] == ["a", "m", "z"]


def test_demand_pattern_examples(spark):
    df = spark.createDataFrame(
        [("a", 90.0, 9.99), ("b", 90.0, 10.0), ("c", 70.0, 30.0), ("d", 39.99, 0.0), ("e", 50.0, None)],
        "product_code string, activity_rate double, zero_rate double",
    )
    got = {r["product_code"]: r["demand_pattern"] for r in L.demand_pattern(df).collect()}
    assert got == {"a": "Smooth", "b": "Regular", "c": "Intermittent", "d": "Sporadic", "e": "Intermittent"}


def test_lifecycle_stage_examples(spark):
    as_of = dt.date(2024, 10, 1)
    rows = []
    for code, years in [("n1", -0.5), ("n2", 1.0), ("g", 3.0), ("m", 7.0), ("l", 7.01)]:
        start = as_of - dt.timedelta(days=math.floor(years * 365.25) if years > 0 else round(years * 365.25))
        rows.append((code, None, None, None, None, None, None, None, start, None))
    rows.append(("u", None, None, None, None, None, None, None, None, None))
    rows.append(("x", None, None, None, None, None, None, None, dt.date(2000, 1, 1), dt.date(2030, 1, 1)))
    master = spark.createDataFrame(
        rows,
        "product_code string, business_line_code string, sector string, business_line string, category string, "
        "structure_code string, brand string, factory string, start_production_date date, end_production_date date",
    )
    got = {r["product_code"]: r["lifecycle_stage"] for r in L.lifecycle_stage(master, F.lit(as_of)).collect()}
    assert got == {
        "n1": L.STAGE_NEW,
        "n2": L.STAGE_NEW,
        "g": L.STAGE_GROWING,
        "m": L.STAGE_MATURE,
        "l": L.STAGE_LEGACY,
        "u": L.STAGE_UNKNOWN,
        "x": L.STAGE_DISCONTINUED,
    }


def test_cv_folds_follow_the_forecast_start():
    assert [(te, ve) for _, te, ve in cv_folds(DEFAULT_CONFIG)] == [
        (dt.date(2024, 7, 1), dt.date(2024, 8, 1)),
        (dt.date(2024, 8, 1), dt.date(2024, 9, 1)),
        (dt.date(2024, 9, 1), dt.date(2024, 10, 1)),
    ]


def _run_with(scores, level="product"):
    run = EN.LevelRun(level, DEFAULT_CONFIG, None, [])
    run.scores = scores
    EN._weigh(run)
    return run


def test_ensemble_weights_example():
    specs = EN.members_for("category")
    scores = []
    for spec, s in zip(specs, [0.2, 0.4, math.inf]):
        scores.append({"member": spec.name, "score": s, "best_round": None, "fold": 1})
    run = _run_with(scores, "category")
    w = [run.weights[s.name] for s in specs]
    assert w == pytest.approx([2 / 3, 1 / 3, 0.0], rel=1e-6)
    assert sum(w) == pytest.approx(1.0)


def test_all_failed_members_weigh_equally():
    specs = EN.members_for("category")
    run = _run_with([{"member": s.name, "score": math.inf, "best_round": None, "fold": 1} for s in specs], "category")
    assert [run.weights[s.name] for s in specs] == pytest.approx([1 / 3] * 3)


def _toy_panel(spark, values, key="s"):
    rows = []
    for i, v in enumerate(values):
        y, m = divmod(i, 12)
        rows.append(("M", key, dt.date(2022 + y, m + 1, 1), float(v)))
    return spark.createDataFrame(rows, "market string, product_code string, date date, quantity double")


def test_features_never_look_at_the_current_or_later_months(spark):
    base = [3, 0, 5, 1, 0, 0, 7, 2, 2, 9, 0, 4, 6, 1, 0, 3, 8, 0, 2, 5]
    changed = list(base)
    changed[10] = 100.0
    keys = ["market", "product_code"]
    a = {r["date"]: r for r in engineer_features(_toy_panel(spark, base), keys).collect()}
    b = {r["date"]: r for r in engineer_features(_toy_panel(spark, changed), keys).collect()}
    dates = sorted(a)
    skip = {"quantity", "is_zero_sale"}
    for d in dates[:11]:
        for c in a[d].asDict():
            if c not in skip:
                assert a[d][c] == b[d][c], (d, c)
    assert any(a[dates[11]][c] != b[dates[11]][c] for c in ["lag_1", "roll_mean_3"])


def test_warm_up_rules(spark):
    vals = [0.0] * 14
    out = sorted(engineer_features(_toy_panel(spark, vals), ["market", "product_code"]).collect(), key=lambda r: r["date"])
    assert [r["rolling_zero_count_6"] for r in out[:7]] == [0, 0, 0, 0, 0, 0, 6]
    assert out[11]["sale_probability_12"] == 0.0 and out[12]["sale_probability_12"] == pytest.approx(0.0)
    assert out[0]["roll_mean_3"] == 0.0 and out[0]["lag_1"] == 0.0


def test_state_array_features_equal_window_features(spark):
    vals = [3, 0, 5, 1, 0, 0, 7, 2, 2, 9, 0, 4, 6, 1, 0, 3, 8, 0, 2, 5, 1, 0, 0, 4, 2, 2, 0, 1, 6, 0, 0, 3, 2, 7]
    panel = _toy_panel(spark, vals)
    keys = ["market", "product_code"]
    window = {r["date"]: r for r in engineer_features(panel, keys).collect()}
    # Features of the last history month from the 12 months before it.
    target = dt.date(2024, 10, 1)
    state = history_state(panel.where(F.col("date") < F.lit(target)), keys, cfg=DEFAULT_CONFIG.__class__(history_end=dt.date(2024, 9, 1)))
    got = step_features(state, target).collect()[0]
    for c in ["lag_1", "lag_2", "lag_3", "lag_6", "lag_12", "roll_mean_3", "roll_mean_6", "roll_mean_12",
              "rolling_zero_count_6", "sale_probability_12", "month_sin", "lag_ratio_1_3", "roll_ratio_3_12"]:
        assert got[c] == pytest.approx(window[target][c]), c


def test_linear_rule_example(spark):
    # Rule 0.5·lag_1 alone from a last value of 5 gives 2, 1, 0, 0, ...
    vals = [0.0] * 33 + [5.0]
    state = history_state(_toy_panel(spark, vals), ["market", "product_code"])
    grown = state.select(
        F.aggregate(
            F.sequence(F.lit(1), F.lit(12)),
            F.col("hist"),
            lambda acc, _: F.concat(acc, F.array(F.greatest(F.rint(F.lit(0.5) * F.element_at(acc, -1)), F.lit(0.0)))),
        ).alias("h")
    ).collect()[0]["h"]
    assert grown[12:16] == [2.0, 1.0, 0.0, 0.0]
    out = linear_rule_forecast(state, ["market", "product_code"]).collect()
    assert len(out) == 12 and all(r["quantity"] >= 0 and r["quantity"] == int(r["quantity"]) for r in out)


def test_sample_is_repeatable_and_never_repeats_a_row_too_often(spark):
    tables = data_dir("sf0.01")
    from salesforge.sources.tables import read_sales_feed

    feed = read_sales_feed(spark, tables)
    a = sample_rows(feed, 5000, 42).collect()
    b = sample_rows(feed, 5000, 42).collect()
    assert len(a) == 5000 and sorted(map(repr, a)) == sorted(map(repr, b))
    counts = {}
    for r in a:
        counts[tuple(r)] = counts.get(tuple(r), 0) + 1
    feed_counts = {tuple(r): c for *r, c in feed.groupBy(*feed.columns).count().collect()}
    assert all(c <= feed_counts[k] for k, c in counts.items())
    assert sample_rows(feed, 10**9, 42).count() == feed.count()


def test_approximate_cardinality_within_five_percent(spark):
    tables = data_dir("sf0.01")
    sales = load_sales(spark, tables)
    got = {r["market"]: r for r in approx_market_cardinality(sales).collect()}
    exact = sales.groupBy("market").agg(
        F.countDistinct("product_code").alias("skus"), F.countDistinct("product_code", "month").alias("sm")
    ).collect()
    for r in exact:
        assert abs(got[r["market"]]["skus"] - r["skus"]) <= 0.05 * r["skus"] + 1
        assert abs(got[r["market"]]["series_months"] - r["sm"]) <= 0.05 * r["sm"] + 1


def test_approximate_quantiles_within_rank_tolerance(spark):
    import os

    tables = data_dir("sf0.01")
    got = {r["market"]: r for r in approx_quantity_quantiles(load_sales(spark, tables)).collect()}
    con = duckdb.connect()
    path = os.path.join(tables, "sales_feed.parquet")
    rows = con.execute(
        f"SELECT market, list(quantity ORDER BY quantity) FROM read_parquet('{path}') "
        "WHERE market IS NOT NULL AND product_code IS NOT NULL AND quantity IS NOT NULL GROUP BY market"
    ).fetchall()
    for market, values in rows:
        n = len(values)
        assert got[market]["n"] == n
        for col, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            v = got[market][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (market, col)
