"""Dense monthly panels, horizon rows and backtest folds.

A panel has one row per series and calendar month of the history, zero where
nothing sold.  It is built without a join: sales are summed per series and
month (a map-side combine that also tames hot keys), each series gathers its
at most one-entry-per-month map, and the month spine is exploded against that
map.  The result stays hash partitioned by the series key, so the feature
windows that follow reuse the partitioning instead of shuffling again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.config import DEFAULT_CONFIG, ForecastConfig
from salesforge.functions.columns import clip_at_zero, series_code

PRODUCT_KEYS = ["market", "product_code"]
CATEGORY_KEYS = ["market", "category"]


def month_spine(start: dt.date, end: dt.date) -> Column:
    """Array of every first-of-month from ``start`` to ``end`` inclusive."""
    return F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 month"))


def add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    return dt.date(d.year + y, m + 1, 1)


def series_month_maps(rows: DataFrame, keys: list[str], cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per series, a map month → clipped monthly sum over the history months.

    ``rows`` carries ``keys``, ``month`` and ``quantity``.  Every series with
    any row is kept, even when all its rows fall outside the history.
    """
    in_hist = (F.col("month") >= F.lit(cfg.history_start)) & (F.col("month") <= F.lit(cfg.history_end))
    monthly = rows.groupBy(*keys, "month").agg(
        F.sum(F.when(in_hist, clip_at_zero("quantity"))).alias("q")
    )
    return monthly.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.when(in_hist, F.struct("month", "q")))).alias("sums")
    )


def explode_panel(maps: DataFrame, keys: list[str], cfg: ForecastConfig = DEFAULT_CONFIG, extra: list[str] = ()) -> DataFrame:
    """Every history month of each series, with quantity 0 where the month is absent."""
    spine = month_spine(cfg.history_start, cfg.history_end)
    return maps.select(*keys, *extra, "sums", F.explode(spine).alias("date")).select(
        *keys,
        *extra,
        "date",
        F.coalesce(F.element_at("sums", F.col("date")), F.lit(0.0)).alias("quantity"),
    )


def product_panel(sales: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dense (market, product_code) panel of clipped monthly sums."""
    maps = series_month_maps(sales, PRODUCT_KEYS, cfg)
    panel = explode_panel(maps, PRODUCT_KEYS, cfg)
    return panel.select(
        "market", "product_code", series_code("market", "product_code").alias("unique_code"), "date", "quantity"
    )


def category_breadth(enriched: DataFrame) -> DataFrame:
    """Distinct products and non-null brands per (market, category) over all dates."""
    return (
        enriched.where(F.col("category").isNotNull())
        .groupBy(*CATEGORY_KEYS)
        .agg(
            F.countDistinct("product_code").alias("cat_product_count"),
            F.countDistinct("brand").alias("cat_brand_diversity"),
        )
    )


def category_panel(enriched: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dense (market, category) panel with category breadth; null categories dropped."""
    rows = enriched.where(F.col("category").isNotNull())
    maps = series_month_maps(rows, CATEGORY_KEYS, cfg).join(category_breadth(rows), CATEGORY_KEYS, "inner")
    panel = explode_panel(maps, CATEGORY_KEYS, cfg, extra=["cat_product_count", "cat_brand_diversity"])
    return panel.select(
        "market",
        "category",
        series_code("market", "category").alias("unique_code"),
        "date",
        "quantity",
        "cat_product_count",
        "cat_brand_diversity",
    )


def market_series(sales: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG, overall: bool = True) -> DataFrame:
    """Monthly clipped totals per market over the history (gaps 0), plus the all-markets series.

    This equals the product panel summed per market and month, computed from
    the sales rows directly so no per-series rows are built.
    """
    rows = sales.select("market", "month", "quantity")
    per_market = explode_panel(series_month_maps(rows, ["market"], cfg), ["market"], cfg)
    if not overall:
        return per_market.withColumnRenamed("quantity", "x")
    everything = explode_panel(
        series_month_maps(rows.withColumn("market", F.lit(None).cast("string")), ["market"], cfg), ["market"], cfg
    )
    return per_market.unionByName(everything).withColumnRenamed("quantity", "x")


def future_rows(sales: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every product series × the horizon months, quantity unknown, with its last history value."""
    maps = series_month_maps(sales, PRODUCT_KEYS, cfg)
    horizon = month_spine(cfg.forecast_start, cfg.horizon_end)
    return maps.select(
        "market",
        "product_code",
        series_code("market", "product_code").alias("unique_code"),
        F.explode(horizon).alias("date"),
        F.lit(None).cast("double").alias("quantity"),
        F.coalesce(F.element_at("sums", F.lit(cfg.history_end)), F.lit(0.0)).alias("last_history_quantity"),
    )


def cv_folds(cfg: ForecastConfig = DEFAULT_CONFIG) -> list[tuple[int, dt.date, dt.date]]:
    """Expanding-window folds (fold, train_end, val_end), oldest first.

    Fold i validates the ``val_months`` ending ``1 + i·val_months`` months
    before the forecast start; ``gap_months`` final training months are held
    out between training and validation.
    """
    folds = []
    for i in range(cfg.folds):
        val_end = add_months(cfg.forecast_start, -(1 + i * cfg.val_months))
        train_end = add_months(val_end, -cfg.val_months)
        if train_end < cfg.history_start:
            continue
        folds.append((train_end, val_end))
    folds.sort()
    return [(k + 1, te, ve) for k, (te, ve) in enumerate(folds)]


def cv_splits(panel: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Folds with the number of panel rows each trains and validates on, counted in one pass."""
    folds = cv_folds(cfg)
    aggs = []
    for k, te, ve in folds:
        train_cut = add_months(te, -cfg.gap_months)
        aggs.append(F.count_if(F.col("date") <= F.lit(train_cut)).alias(f"t{k}"))
        aggs.append(F.count_if((F.col("date") > F.lit(te)) & (F.col("date") <= F.lit(ve))).alias(f"v{k}"))
    one = panel.agg(*aggs)
    rows = [
        F.struct(
            F.lit(k).cast("int").alias("fold"),
            F.lit(te).alias("train_end"),
            F.lit(ve).alias("val_end"),
            F.col(f"t{k}").cast("bigint").alias("train_rows"),
            F.col(f"v{k}").cast("bigint").alias("val_rows"),
        )
        for k, te, ve in folds
    ]
    return one.select(F.explode(F.array(*rows)).alias("f")).select("f.*")
