"""Named lifecycle, SKU activity and SKU statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesforge.operators import lifecycle as L
from salesforge.operators.stats import kruskal_top_groups
from salesforge.plans.reports import load_enriched, load_sales
from salesforge.sources.tables import read_product_master, read_sales_feed


def _stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_sales_feed(spark, tables_dir)
    return L.lifecycle_stage(read_product_master(spark, tables_dir), L.as_of_date(feed))


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.staged_sales(load_sales(spark, tables_dir), _stages(spark, tables_dir))


def _sku_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.sku_statistics(load_enriched(spark, tables_dir), _stages(spark, tables_dir))


def _new(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_sales_feed(spark, tables_dir)
    return L.new_products(read_product_master(spark, tables_dir), L.as_of_date(feed))


def product_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of every master row at the latest sales date."""
    feed = read_sales_feed(spark, tables_dir)
    return L.product_age(read_product_master(spark, tables_dir), L.as_of_date(feed))


def lifecycle_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifecycle stage of every master row."""
    return _stages(spark, tables_dir)


def lifecycle_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lifecycle_stage_counts(_stages(spark, tables_dir))


def portfolio_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.portfolio_status(product_age(spark, tables_dir))


def launches_and_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.launches_and_exits(read_product_master(spark, tables_dir))


def lifecycle_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lifecycle_sales(_staged(spark, tables_dir))


def lifecycle_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lifecycle_trends(_staged(spark, tables_dir))


def new_product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.new_product_summary(_new(spark, tables_dir), load_sales(spark, tables_dir))


def top_new_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.top_new_products(_new(spark, tables_dir), load_sales(spark, tables_dir))


def lifespan_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lifespan_stats(read_product_master(spark, tables_dir))


def lifespan_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lifespan_by_category(read_product_master(spark, tables_dir))


def sku_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.sku_activity(load_enriched(spark, tables_dir))


def activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.activity_summary(sku_activity(spark, tables_dir))


def demand_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.demand_pattern(sku_activity(spark, tables_dir))


def demand_pattern_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.demand_pattern_summary(sku_activity(spark, tables_dir))


def sku_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sku_stats(spark, tables_dir)


def sales_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.sales_by_age_group(_sku_stats(spark, tables_dir))


def demand_variability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.demand_variability(_sku_stats(spark, tables_dir))


def seasonality_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.seasonality_strength(load_enriched(spark, tables_dir))


def age_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.age_sales_trend(_sku_stats(spark, tables_dir))


def sku_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.correlation_matrix(_sku_stats(spark, tables_dir), L.SKU_STAT_VARIABLES)


def kruskal_wallis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do row quantities differ across the ten largest markets, and categories?"""
    return kruskal_top_groups(load_enriched(spark, tables_dir))
