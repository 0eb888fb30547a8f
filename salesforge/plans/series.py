"""Named panel, feature and time-series jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesforge.operators import demand as DE
from salesforge.operators import features as FE
from salesforge.operators import panel as PN
from salesforge.operators import stats as ST
from salesforge.operators.lifecycle import correlation_matrix
from salesforge.plans.reports import load_enriched, load_sales
from salesforge.sources.tables import read_product_master

CORRELATION_FEATURES = [
    "quantity",
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_6",
    "lag_12",
    "roll_mean_3",
    "roll_mean_6",
    "roll_mean_12",
    "rolling_zero_count_6",
    "lag_ratio_1_3",
    "roll_ratio_3_12",
]


def product_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense monthly panel per (market, product)."""
    return PN.product_panel(load_sales(spark, tables_dir))


def category_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense monthly panel per (market, category) with breadth."""
    return PN.category_panel(load_enriched(spark, tables_dir))


def series_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.series_features(product_panel(spark, tables_dir))


def category_series_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.category_series_features(category_panel(spark, tables_dir))


def product_attribute_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.product_attribute_features(product_panel(spark, tables_dir), read_product_master(spark, tables_dir))


def demand_context_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread, growth, market penetration and category context of every product panel row."""
    return DE.demand_context_features(load_sales(spark, tables_dir), load_enriched(spark, tables_dir), read_product_master(spark, tables_dir))


def cv_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PN.cv_splits(product_panel(spark, tables_dir))


def future_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PN.future_rows(load_sales(spark, tables_dir))


def _market_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PN.market_series(load_sales(spark, tables_dir))


def seasonal_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.seasonal_decompose(_market_series(spark, tables_dir))


def autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.acf(_market_series(spark, tables_dir))


def partial_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.pacf(_market_series(spark, tables_dir))


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation_matrix(series_features(spark, tables_dir), CORRELATION_FEATURES)
