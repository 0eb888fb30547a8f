"""Named data-quality and profiling jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesforge.operators import profile as P
from salesforge.operators.profile import _union
from salesforge.plans.reports import load_enriched, load_sales
from salesforge.sources.tables import read_product_master, read_sales_feed


def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {"sales_feed": read_sales_feed(spark, tables_dir), "product_master": read_product_master(spark, tables_dir)}


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape and column types of the two raw inputs."""
    return P.table_overview(_raw(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, moments and quartiles of numeric columns; distinct and top values of text columns."""
    return _union([P.column_profile(n, df) for n, df in _raw(spark, tables_dir).items()])


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([P.distinct_counts(n, df) for n, df in _raw(spark, tables_dir).items()])


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([P.missing_values(n, df) for n, df in _raw(spark, tables_dir).items()])


def null_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([P.null_patterns(n, df) for n, df in _raw(spark, tables_dir).items()])


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([P.duplicate_rows(n, df) for n, df in _raw(spark, tables_dir).items()])


def quantity_sign_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.quantity_sign_counts(read_sales_feed(spark, tables_dir))


def quantity_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.quantity_percentiles(read_sales_feed(spark, tables_dir))


def quantity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.quantity_histograms(read_sales_feed(spark, tables_dir))


def quantity_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.quantity_density(read_sales_feed(spark, tables_dir))


def quantity_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.quantity_box_stats(load_sales(spark, tables_dir))


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.date_coverage(read_sales_feed(spark, tables_dir))


def hierarchy_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.hierarchy_cardinality(load_enriched(spark, tables_dir))


def sparsity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.sparsity_report(load_enriched(spark, tables_dir))


def zero_rate_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.zero_rate_by_dimension(load_enriched(spark, tables_dir))


def sales_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable sample of 50,000 feed rows without replacement."""
    return P.sample_rows(read_sales_feed(spark, tables_dir), 50000, 42)


def key_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.key_overlap(read_sales_feed(spark, tables_dir), read_product_master(spark, tables_dir))


def merge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.merge_quality(read_sales_feed(spark, tables_dir), read_product_master(spark, tables_dir))


def approx_market_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_market_cardinality(load_sales(spark, tables_dir))


def approx_quantity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_quantity_quantiles(load_sales(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.late_arrival_profile(read_sales_feed(spark, tables_dir))


def latest_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.latest_per_series(load_sales(spark, tables_dir))
