"""Ingest, export, refresh and overview jobs that read the input tables and write tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.operators import lifecycle as L
from salesforge.operators import reports as R
from salesforge.plans.reports import load_enriched, load_sales
from salesforge.sources import ingest as IG
from salesforge.sources.sinks import export_summaries
from salesforge.sources.tables import read_product_master, read_sales_feed, table_path
from salesforge.streaming.panel_refresh import refresh_panel

REFRESH_CUT = dt.datetime(2024, 11, 1)


def sales_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated monthly sales table, written partitioned by month; bad rows quarantined."""
    out = IG.job_dir(spark, "sales_feed_ingest", table_path(tables_dir, "sales_feed"))
    return IG.ingest_sales_feed(read_sales_feed(spark, tables_dir), out)


def product_master_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean master row per product; codes with conflicting rows quarantined."""
    out = IG.job_dir(spark, "product_master_ingest", table_path(tables_dir, "product_master"))
    return IG.ingest_product_master(read_product_master(spark, tables_dir), out)


def product_panel_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored product panel from early loads, refreshed month by month of later loads."""
    out = IG.job_dir(spark, "product_panel_refresh", table_path(tables_dir, "sales_feed"))
    return refresh_panel(read_sales_feed(spark, tables_dir), f"{out}/panel", REFRESH_CUT)


def eda_summary_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four CSV summaries (markets, categories, SKU ABC classes, product lifecycle) in one folder."""
    out = IG.job_dir(spark, "eda_summary_export", tables_dir)
    enriched = load_enriched(spark, tables_dir)
    feed = read_sales_feed(spark, tables_dir)
    stages = L.lifecycle_stage(read_product_master(spark, tables_dir), L.as_of_date(feed))
    frames = {
        "market_summary": R.market_summary(enriched),
        "category_summary": R.category_summary(enriched),
        "sku_abc_classification": R.abc_classify(load_sales(spark, tables_dir)),
        "product_lifecycle": stages,
    }
    return export_summaries(spark, frames, out)


def executive_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row overview: coverage, counts, leaders, lifecycle, Pareto, ABC, nulls and zeros."""
    feed = read_sales_feed(spark, tables_dir)
    master = read_product_master(spark, tables_dir)
    sales = load_sales(spark, tables_dir)
    enriched = load_enriched(spark, tables_dir)

    def leader(dim: str):
        top = R.top_values(enriched, dim, 1)
        grand = R.value_totals(enriched, dim).agg(F.sum("total")).scalar()
        return top.select(dim).scalar(), top.select(F.lit(100.0) * F.col("total") / grand).scalar()

    top_market, market_share = leader("market")
    top_category, category_share = leader("category")
    top_brand, brand_share = leader("brand")
    peak = R.peak_and_low_month(sales)
    ages = L.product_age(master, L.as_of_date(feed))
    pareto = R.pareto_summary(sales)
    abc = R.abc_summary(R.abc_classify(sales))

    def abc_field(cls: str, col: str):
        return abc.where(F.col("ABC_class") == cls).select(col).scalar()

    null_cells = feed.agg(sum(F.count_if(F.col(c).isNull()) for c in feed.columns)).scalar()
    base = sales.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("market").alias("markets"),
        F.countDistinct("product_code").alias("skus"),
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("total_quantity"),
        F.count_if(F.col("quantity") == 0).alias("zero_rows"),
    )
    return base.select(
        "first_date",
        "last_date",
        "records",
        "markets",
        "skus",
        enriched.agg(F.countDistinct("category")).scalar().alias("categories"),
        "total_quantity",
        top_market.alias("top_market"),
        market_share.alias("top_market_share"),
        top_category.alias("top_category"),
        category_share.alias("top_category_share"),
        top_brand.alias("top_brand"),
        brand_share.alias("top_brand_share"),
        peak.select("peak_month").scalar().alias("peak_month"),
        peak.select("low_month").scalar().alias("low_month"),
        peak.select("variation").scalar().alias("seasonal_variation"),
        ages.agg(F.count_if(F.col("is_active"))).scalar().alias("active_products"),
        ages.agg(F.count_if(F.col("is_discontinued"))).scalar().alias("discontinued_products"),
        ages.agg(F.avg("age_years")).scalar().alias("mean_age_years"),
        ages.agg(F.count_if(F.col("age_years") < 1)).scalar().alias("products_under_1_year"),
        pareto.select("pct_skus_for_80").scalar().alias("pct_skus_for_80"),
        abc_field("A", "skus").alias("a_skus"),
        abc_field("A", "qty_pct").alias("a_qty_pct"),
        abc_field("B", "skus").alias("b_skus"),
        abc_field("B", "qty_pct").alias("b_qty_pct"),
        abc_field("C", "skus").alias("c_skus"),
        abc_field("C", "qty_pct").alias("c_qty_pct"),
        null_cells.alias("null_cells"),
        "zero_rows",
        (F.lit(100.0) * F.col("zero_rows") / F.col("records")).alias("zero_percent"),
    )


__all__ = [
    "sales_feed_ingest",
    "product_master_ingest",
    "product_panel_refresh",
    "eda_summary_export",
    "executive_summary",
]
