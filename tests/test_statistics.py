"""Statistical operators against worked examples and independent NumPy computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesforge.operators import stats as ST
from salesforge.operators.lifecycle import correlation_matrix
from salesforge.operators.quantiles import box_stats, exact_quantiles, histogram, kernel_density
from salesforge.plans import series as SE
from tests.conftest import data_dir


def _series(spark, values, key="A"):
    start = dt.date(2022, 1, 1)
    rows = []
    for i, v in enumerate(values):
        y, m = divmod(i, 12)
        rows.append((key, dt.date(start.year + y, m + 1, 1), float(v)))
    return spark.createDataFrame(rows, "market string, date date, x double")


def test_acf_worked_example(spark):
    out = {r["lag"]: r for r in ST.acf(_series(spark, [1, 2, 3, 4, 5]), lags=4).collect()}
    assert out[0]["acf"] == pytest.approx(1.0)
    assert out[1]["acf"] == pytest.approx(0.4)
    assert out[2]["acf"] == pytest.approx(-0.1)
    assert out[0]["band"] is None
    assert out[1]["band"] == pytest.approx(1.96 * math.sqrt(1 / 5))
    assert out[2]["band"] == pytest.approx(1.96 * math.sqrt((1 + 2 * 0.16) / 5))


def test_pacf_worked_example(spark):
    out = {r["lag"]: r["pacf"] for r in ST.pacf(_series(spark, [1, 2, 3, 4, 5]), lags=4).collect()}
    assert out[0] == pytest.approx(1.0)
    assert out[1] == pytest.approx(0.4)
    assert out[2] == pytest.approx(-0.309524, abs=1e-6)


def _pacf_by_yule_walker(r):
    """Lag-k partial autocorrelation as the last coefficient of the order-k Yule-Walker system."""
    out = [1.0]
    for k in range(1, len(r)):
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        out.append(float(np.linalg.solve(toeplitz, np.asarray(r[1 : k + 1]))[-1]))
    return out


def test_pacf_expression_matches_yule_walker_solve(spark):
    rng = np.random.default_rng(11)
    x = np.cumsum(rng.normal(size=60)) + rng.normal(size=60)
    d = x - x.mean()
    r = [float(np.dot(d[k:], d[: len(d) - k]) / np.dot(d, d)) for k in range(13)]
    df = spark.createDataFrame([(r,)], "r array<double>")
    got = df.select(ST.durbin_levinson_column(F.col("r"), 12).alias("p")).collect()[0]["p"]
    assert got == pytest.approx(_pacf_by_yule_walker(r), rel=1e-9, abs=1e-12)


def test_pacf_expression_nulls_out_on_missing_autocorrelation(spark):
    df = spark.createDataFrame([([1.0, None, 0.2],), ([1.0, float("nan"), 0.1],)], "r array<double>")
    got = [row["p"] for row in df.select(ST.durbin_levinson_column(F.col("r"), 2).alias("p")).collect()]
    assert got == [None, None]


def test_constant_series_has_null_autocorrelation(spark):
    out = ST.acf(_series(spark, [3] * 20), lags=3).collect()
    assert all(r["acf"] is None for r in out)


def test_kruskal_wallis_worked_example(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 2.0), ("b", 2.0), ("b", 3.0), ("b", 4.0)]
    df = spark.createDataFrame(rows, "g string, quantity double")
    r = ST.kruskal_wallis(df, "g").collect()[0]
    assert r["groups"] == 2 and r["n"] == 6
    assert r["h"] == pytest.approx(2.634409, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.104571, abs=1e-6)
    assert r["significant"] is False


@pytest.mark.parametrize("df_", [1, 2, 3, 4, 9, 10])
def test_chi2_tail_matches_numeric_integral(df_):
    x = 7.3
    k = df_ / 2
    grid = np.linspace(x, 400, 400001)
    dens = np.exp((k - 1) * np.log(grid) - grid / 2 - k * math.log(2) - math.lgamma(k))
    assert ST.chi2_sf(x, df_) == pytest.approx(np.trapezoid(dens, grid), rel=1e-5)


@pytest.mark.parametrize("x", [0.3, 2.634409, 7.3, 25.0, 60.0])
@pytest.mark.parametrize("df_", [1, 2, 3, 8, 9])
def test_chi2_tail_column_matches_python(spark, x, df_):
    got = spark.range(1).select(ST.chi2_sf_column(F.lit(x), F.lit(df_)).alias("p")).collect()[0]["p"]
    assert got == pytest.approx(ST.chi2_sf(x, df_), rel=1e-6, abs=1e-12)


def test_decomposition_matches_numpy(spark):
    rng = np.random.default_rng(3)
    months = np.arange(34)
    x = 100 + 2 * months + 20 * np.sin(2 * np.pi * months / 12) + rng.uniform(0, 5, 34)
    got = {r["date"]: r for r in ST.seasonal_decompose(_series(spark, x)).collect()}
    trend = np.full(34, np.nan)
    for t in range(6, 28):
        trend[t] = (x[t - 6] / 2 + x[t - 5 : t + 6].sum() + x[t + 6] / 2) / 12
    ratio = x / trend
    raw = np.array([np.nanmean(ratio[m::12]) for m in range(12)])
    idx = raw / raw.mean()
    dates = sorted(got)
    for t, d in enumerate(dates):
        r = got[d]
        if np.isnan(trend[t]):
            assert r["trend"] is None
        else:
            assert r["trend"] == pytest.approx(trend[t])
            assert r["residual"] == pytest.approx(x[t] / (trend[t] * idx[t % 12]))
        assert r["seasonal"] == pytest.approx(idx[t % 12])


def test_decomposition_needs_positive_values(spark):
    x = [5.0] * 34
    x[3] = 0.0
    out = ST.seasonal_decompose(_series(spark, x)).collect()
    assert all(r["trend"] is None and r["seasonal"] is None for r in out)


def test_exact_quantiles_match_numpy(spark):
    # Made-up values with heavy ties and a negative tail.
    vals = [float(v) for v in [-3, 0, 0, 0, 1, 1, 2, 5, 5, 5, 5, 9, 40, 1000]]
    df = spark.createDataFrame([(v,) for v in vals], "q double")
    probs = {"a": 0.0, "b": 0.01, "c": 0.25, "d": 0.5, "e": 0.9, "f": 1.0}
    got = exact_quantiles(df, "q", probs).collect()[0]
    for name, p in probs.items():
        assert got[name] == pytest.approx(np.quantile(vals, p))


def test_box_stats_match_numpy(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 4.0, 4.0, 4.0, 5.0, 6.0, 30.0, -20.0]
    df = spark.createDataFrame([("m", v) for v in vals], "market string, q double")
    r = box_stats(df, "q", ["market"]).collect()[0]
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    iqr = q3 - q1
    inside = [v for v in vals if q1 - 1.5 * iqr <= v <= q3 + 1.5 * iqr]
    assert r["q1"] == pytest.approx(q1) and r["q3"] == pytest.approx(q3)
    assert r["lower_whisker"] == min(inside) and r["upper_whisker"] == max(inside)
    assert r["outliers"] == len(vals) - len(inside)


def test_histogram_matches_numpy(spark):
    vals = [0.0, 0.5, 1, 1, 2, 3.3, 7, 9.99, 10]
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = sorted(histogram(df, 5, "x").collect(), key=lambda r: r["bin"])
    counts, edges = np.histogram(vals, bins=5)
    assert [r["count"] for r in got] == list(counts)
    assert [r["lower"] for r in got] == pytest.approx(list(edges[:-1]))


def test_histogram_of_equal_values(spark):
    df = spark.createDataFrame([(4.0,), (4.0,)], "v double")
    got = sorted(histogram(df, 10, "x").collect(), key=lambda r: r["bin"])
    counts, edges = np.histogram([4.0, 4.0], bins=10)
    assert [r["count"] for r in got] == list(counts)
    assert got[0]["lower"] == pytest.approx(3.5)


def test_kernel_density_matches_numpy(spark):
    vals = np.array([0.0, 1, 1, 2, 5, 8, 8, 8, 20])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = sorted(kernel_density(df, 7, "x").collect(), key=lambda r: r["point"])
    h = vals.std(ddof=1) * len(vals) ** (-0.2)
    grid = np.linspace(vals.min(), vals.max(), 7)
    want = [np.exp(-(((x - vals) / h) ** 2) / 2).sum() / (len(vals) * h * math.sqrt(2 * math.pi)) for x in grid]
    assert [r["x"] for r in got] == pytest.approx(list(grid))
    assert [r["density"] for r in got] == pytest.approx(want)


def test_market_series_autocorrelation_runs_on_tables(spark):
    out = SE.autocorrelation(spark, data_dir("sf0.001"))
    assert out.where(F.col("market").isNull()).count() == 13


def test_correlations_reduce_rows_in_their_tasks(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(1e6, 1.0, 400)
    y = x + rng.normal(size=400)
    rows = [(float(a), None if i % 7 == 0 else float(b), 0.1, None) for i, (a, b) in enumerate(zip(x, y))]
    out = correlation_matrix(spark.createDataFrame(rows, "x double, y double, same double, none double").repartition(5), ["x", "y", "same", "none"])
    got = {(r["x"], r["y"]): (r["n"], r["r"]) for r in out.collect()}
    known = np.arange(400) % 7 != 0
    assert len(got) == 16
    assert got["x", "y"] == got["y", "x"] == (known.sum(), pytest.approx(np.corrcoef(x[known], y[known])[0, 1], rel=1e-9))
    assert got["x", "x"] == (400, pytest.approx(1.0))
    assert got["x", "same"] == got["same", "same"] == (400, None)
    assert got["x", "none"] == got["none", "none"] == (0, None)
    # rows are not copied once per pair: the only explode turns pairs round
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Generate ") == 1
