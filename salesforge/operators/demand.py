"""Demand-driven forecasts and model inputs.

Series stay one row each, with a map of month to quantity, until the last step:
joins with products and categories meet one row per series, not one per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.config import DEFAULT_CONFIG, ForecastConfig
from salesforge.functions.columns import safe_div, series_code
from salesforge.operators.panel import CATEGORY_KEYS, PRODUCT_KEYS, add_months, explode_panel, month_spine, series_month_maps

SPARSE_PATTERNS = ("Sporadic", "Intermittent")


def smoothed_demand(quantities: Column, smoothing: float = 0.1) -> Column:
    """Demands of an array of monthly quantities, their smoothed size and smoothed interval.

    Only months with a demand change the state, so zeros after the last one do not matter.
    """
    kinds = {"month": "int", "last": "int", "demands": "long", "size": "double", "interval": "double"}
    state = lambda **values: F.struct(*[values[k].cast(kind).alias(k) for k, kind in kinds.items()])
    blend = lambda new, old: F.when(old.isNull(), new).otherwise(smoothing * new + (1 - smoothing) * old)

    def step(s: Column, q: Column) -> Column:
        month = s["month"] + 1
        sold = state(
            month=month, last=month, demands=s["demands"] + 1, size=blend(q, s["size"]), interval=blend((month - s["last"]).cast("double"), s["interval"])
        )
        return F.when(q > 0, sold).otherwise(state(month=month, last=s["last"], demands=s["demands"], size=s["size"], interval=s["interval"]))

    return F.aggregate(quantities, state(month=F.lit(0), last=F.lit(0), demands=F.lit(0), size=F.lit(None), interval=F.lit(None)), step)


def intermittent_forecasts(sales: DataFrame, patterns: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """A constant monthly forecast for series of sparse demand: mean size over mean interval between demands."""
    sparse = patterns.where(F.col("demand_pattern").isin(*SPARSE_PATTERNS)).select("product_code", "demand_pattern")
    months = F.transform(month_spine(cfg.history_start, cfg.history_end), lambda m: F.coalesce(F.element_at("sums", m), F.lit(0.0)))
    found = series_month_maps(sales, PRODUCT_KEYS, cfg).join(sparse, "product_code").withColumn("_d", smoothed_demand(months))
    return found.select(
        *PRODUCT_KEYS,
        series_code(*PRODUCT_KEYS).alias("unique_code"),
        "demand_pattern",
        F.col("_d.demands").alias("demand_months"),
        F.col("_d.size").alias("mean_size"),
        F.col("_d.interval").alias("mean_interval"),
        F.coalesce(F.col("_d.size") / F.col("_d.interval"), F.lit(0.0)).alias("forecast"),
    )


def split_by_recent_sales(category_rows: DataFrame, sales: DataFrame, master: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Splits category forecasts over their products by the last twelve months' sales.

    ``category_rows`` holds ID, market, category, date and quantity.  Products share
    equally if none of the category sold; a product listed under two categories is part of both.
    """
    recent = F.map_filter("sums", lambda month, _: month > F.lit(add_months(cfg.history_end, -12)))
    sold = F.aggregate(F.map_values(recent), F.lit(0.0), lambda a, q: a + F.coalesce(q, F.lit(0.0)))
    listed = master.where("category is not null").select("product_code", "category").distinct()
    members = series_month_maps(sales, PRODUCT_KEYS, cfg).select(*PRODUCT_KEYS, sold.alias("sold")).join(listed, "product_code")
    totals = members.groupBy(*CATEGORY_KEYS).agg(F.sum("sold").alias("total"), F.count("*").alias("products"))
    share = F.when(F.col("total") > 0, F.col("sold") / F.col("total")).otherwise(1 / F.col("products"))
    shares = members.join(totals, CATEGORY_KEYS).select(*CATEGORY_KEYS, "product_code", share.alias("share"))
    rows = category_rows.withColumnRenamed("quantity", "category_quantity").join(shares, CATEGORY_KEYS)
    return rows.select("ID", *CATEGORY_KEYS, "product_code", "date", "share", "category_quantity", (F.col("share") * F.col("category_quantity")).alias("quantity"))


def _category_context(rows: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Per (market, category), a map of month to its lag, rolling mean and seasonal index."""
    panel = explode_panel(series_month_maps(rows, CATEGORY_KEYS, cfg), CATEGORY_KEYS, cfg)
    before = Window.partitionBy(*CATEGORY_KEYS).orderBy("date")
    same_month = Window.partitionBy(*CATEGORY_KEYS, F.month("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    mean = lambda w: F.avg("quantity").over(w)
    context = F.struct(
        F.coalesce(F.lag("quantity").over(before), F.lit(0.0)).alias("lag"),
        F.coalesce(mean(before.rowsBetween(-12, -1)), F.lit(0.0)).alias("mean"),
        F.coalesce(safe_div(mean(same_month), mean(before.rowsBetween(Window.unboundedPreceding, -1))), F.lit(1.0)).alias("season"),
    )
    months = panel.select(*CATEGORY_KEYS, "date", context.alias("context"))
    return months.groupBy(*CATEGORY_KEYS).agg(F.map_from_entries(F.collect_list(F.struct("date", "context"))).alias("category_months"))


def _markets_by_month(maps: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Per product, a map of month to the markets that sold it in the twelve months before."""
    sold = F.map_keys(F.map_filter("sums", lambda _, q: q > 0))
    months = month_spine(cfg.history_start, cfg.history_end)
    counted = F.filter(months, lambda m: F.exists(sold, lambda s: (s < m) & (s >= F.add_months(m, -12))))
    per_month = maps.select("product_code", F.explode(counted).alias("month")).groupBy("product_code", "month").count()
    return per_month.groupBy("product_code").agg(F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias("market_months"))


def demand_context_features(sales: DataFrame, enriched: DataFrame, master: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Spread, yearly growth, market penetration and category context of every product panel row.

    All of them look at earlier months only.  A code listed under several categories takes the least.
    """
    maps = series_month_maps(sales, PRODUCT_KEYS, cfg)
    category = master.where("category is not null").groupBy("product_code").agg(F.min("category").alias("category"))
    joined = (
        maps.join(category, "product_code", "left")
        .join(_markets_by_month(maps, cfg), "product_code", "left")
        .join(_category_context(enriched.where("category is not null"), cfg), CATEGORY_KEYS, "left")
        .repartition(*PRODUCT_KEYS)  # while series are one row each; the windows below keep it
    )
    at = lambda name: F.element_at(name, F.col("date"))
    spine = month_spine(cfg.history_start, cfg.history_end)
    panel = joined.select("*", F.explode(spine).alias("date")).select(
        *PRODUCT_KEYS, "date", "category",
        F.coalesce(at("sums"), F.lit(0.0)).alias("quantity"),
        F.coalesce(at("market_months"), F.lit(0)).cast("long").alias("markets_12"),
        at("category_months").alias("context"),
    )
    order = Window.partitionBy(*PRODUCT_KEYS).orderBy("date")
    over = lambda name, n, skip=0: F.coalesce(getattr(F, name)("quantity").over(order.rowsBetween(-n - skip, -1 - skip)), F.lit(0.0))
    rolled = [over(name, n).alias(f"roll_{short}_{n}") for name, short in (("stddev_samp", "std"), ("min", "min"), ("max", "max")) for n in cfg.windows]
    full = F.col("date") >= F.lit(add_months(cfg.history_start, 24))
    growth = F.when(full, safe_div(over("sum", 12), over("sum", 12, skip=12)) - 1)
    return panel.select(
        *PRODUCT_KEYS, "date", "category", *rolled,
        F.coalesce(growth, F.lit(0.0)).alias("yoy_growth"),
        "markets_12",
        F.coalesce("context.lag", F.lit(0.0)).alias("category_lag_1"),
        F.coalesce("context.mean", F.lit(0.0)).alias("category_roll_mean_12"),
        F.coalesce("context.season", F.lit(1.0)).alias("seasonal_index"),
    )
