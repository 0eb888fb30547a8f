"""Named sales-report jobs over a folder of input tables.

Each job takes a session and the folder holding ``sales_feed.parquet`` and
``product_master.parquet`` and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesforge.operators import reports as R
from salesforge.operators.prep import enrich_sales, sales_rows
from salesforge.sources.tables import read_product_master, read_sales_feed


def load_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_rows(read_sales_feed(spark, tables_dir))


def load_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_sales(load_sales(spark, tables_dir), read_product_master(spark, tables_dir))


def enriched_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows with master attributes and calendar parts."""
    return load_enriched(spark, tables_dir)


def abc_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A/B/C class of every SKU by cumulative share of volume."""
    return R.abc_classify(load_sales(spark, tables_dir))


def abc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU count and volume per ABC class."""
    return R.abc_summary(R.abc_classify(load_sales(spark, tables_dir)))


def pareto_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many SKUs make up 80% of volume."""
    return R.pareto_summary(load_sales(spark, tables_dir))


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.market_summary(load_enriched(spark, tables_dir))


def business_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.business_line_summary(load_enriched(spark, tables_dir))


def sector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sector_summary(load_enriched(spark, tables_dir))


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.category_summary(load_enriched(spark, tables_dir))


def factory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.factory_summary(load_enriched(spark, tables_dir))


def brand_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.brand_summary(load_enriched(spark, tables_dir))


def top_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_rankings(load_enriched(spark, tables_dir))


def share_with_other(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.share_with_other(load_enriched(spark, tables_dir))


def top_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_trends(load_enriched(spark, tables_dir))


def factory_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.factory_efficiency(load_enriched(spark, tables_dir))


def peak_and_low_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.peak_and_low_month(load_sales(spark, tables_dir))


def sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sales_trend(load_sales(spark, tables_dir))


def yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.yearly_growth(load_sales(spark, tables_dir))


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_growth(load_sales(spark, tables_dir))


def market_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.market_growth(load_sales(spark, tables_dir))


def period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.period_totals(load_sales(spark, tables_dir))


def monthly_total_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the total of a calendar month varies across the years."""
    return R.monthly_total_spread(load_sales(spark, tables_dir))


def seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.seasonal_profile(load_sales(spark, tables_dir))


def year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.year_over_year(load_sales(spark, tables_dir))


def hierarchy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hierarchy_rollup(load_enriched(spark, tables_dir))


def market_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.market_month_matrix(load_sales(spark, tables_dir))


def category_market_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.category_market_matrix(load_enriched(spark, tables_dir))


def factory_category_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.factory_category_matrix(load_enriched(spark, tables_dir))


def market_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.market_seasonality(load_sales(spark, tables_dir))
