"""Lag, rolling, intermittency, calendar and ratio features of a dense panel.

All window features share one partition/order specification, so Catalyst
plans a single sort per series and no extra exchange when the panel is
already hash partitioned by the series key.  Features look only at earlier
rows (apart from ``is_zero_sale``), so no feature leaks the month it describes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesforge.config import DEFAULT_CONFIG, ForecastConfig

RATIO_EPS = 1e-9


def lag_name(k: int) -> str:
    return f"lag_{k}"


def roll_name(n: int) -> str:
    return f"roll_mean_{n}"


def feature_names(cfg: ForecastConfig = DEFAULT_CONFIG, include_zero_flag: bool = False) -> list[str]:
    """The shared model inputs in their canonical order."""
    names = [lag_name(k) for k in cfg.lags] + [roll_name(n) for n in cfg.windows]
    if include_zero_flag:
        names.append("is_zero_sale")
    names += [
        "rolling_zero_count_6",
        "sale_probability_12",
        "month",
        "year",
        "quarter",
        "month_sin",
        "month_cos",
        "lag_ratio_1_3",
        "roll_ratio_3_12",
    ]
    return names


def engineer_features(panel: DataFrame, keys: list[str], cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds every feature column to a panel with ``keys``, ``date`` and ``quantity``."""
    w = Window.partitionBy(*keys).orderBy("date")
    q = F.col("quantity")
    zero = F.when(q == 0, 1).otherwise(0)
    cols = {}
    for k in cfg.lags:
        cols[lag_name(k)] = F.coalesce(F.lag(q, k).over(w), F.lit(0.0))
    for n in cfg.windows:
        cols[roll_name(n)] = F.coalesce(F.avg(q).over(w.rowsBetween(-n, -1)), F.lit(0.0))
    cols["is_zero_sale"] = zero.cast("int")
    w6 = w.rowsBetween(-6, -1)
    w12 = w.rowsBetween(-12, -1)
    cols["rolling_zero_count_6"] = F.when(F.count(q).over(w6) == 6, F.sum(zero).over(w6)).otherwise(0).cast("int")
    cols["sale_probability_12"] = F.when(
        F.count(q).over(w12) == 12, F.lit(1.0) - F.avg(zero).over(w12)
    ).otherwise(F.lit(0.0))
    out = panel.withColumns(cols)
    return add_calendar_and_ratios(out)


def add_calendar_and_ratios(df: DataFrame) -> DataFrame:
    m = F.month("date")
    angle = F.lit(2 * math.pi) * m / 12
    return df.withColumns(
        {
            "month": m,
            "year": F.year("date"),
            "quarter": F.quarter("date"),
            "month_sin": F.sin(angle),
            "month_cos": F.cos(angle),
        }
    ).withColumns(
        {
            "lag_ratio_1_3": F.col("lag_1") / (F.col("lag_3") + RATIO_EPS),
            "roll_ratio_3_12": F.col("roll_mean_3") / (F.col("roll_mean_12") + RATIO_EPS),
        }
    )


SERIES_FEATURE_COLUMNS = [
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_6",
    "lag_12",
    "roll_mean_3",
    "roll_mean_6",
    "roll_mean_12",
    "is_zero_sale",
    "rolling_zero_count_6",
    "sale_probability_12",
    "month",
    "year",
    "quarter",
    "month_sin",
    "month_cos",
    "lag_ratio_1_3",
    "roll_ratio_3_12",
]


def series_features(panel: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    feats = engineer_features(panel, ["market", "product_code"], cfg)
    return feats.select("market", "product_code", "date", "quantity", *SERIES_FEATURE_COLUMNS)


def category_series_features(panel: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    feats = engineer_features(panel, ["market", "category"], cfg)
    return feats.select(
        "market", "category", "date", "quantity", "cat_product_count", "cat_brand_diversity", *SERIES_FEATURE_COLUMNS
    )


def label_codes(df: DataFrame, col: str, out: str) -> DataFrame:
    """0-based position of each value among the distinct values sorted by code point.

    The distinct values form a dimension-sized table; adaptive execution picks
    broadcast or shuffle for the join back from its measured size.
    """
    values = df.select(col).distinct()
    ranked = values.select(col, (F.dense_rank().over(Window.orderBy(col)) - 1).cast("int").alias(out))
    return df.join(ranked, col, "left")


def product_attribute_features(panel: DataFrame, master: DataFrame) -> DataFrame:
    """Label-encoded brand and factory (null as NA) and months since production start."""
    attrs = master.select("product_code", "brand", "factory", "start_production_date")
    joined = panel.select("market", "product_code", "date").join(attrs, "product_code", "left")
    joined = joined.withColumns(
        {"brand": F.coalesce("brand", F.lit("NA")), "factory": F.coalesce("factory", F.lit("NA"))}
    )
    enc = label_codes(label_codes(joined, "brand", "brand_le"), "factory", "factory_le")
    s = F.col("start_production_date")
    months = 12 * (F.year("date") - F.year(s)) + F.month("date") - F.month(s)
    return enc.select(
        "market",
        "product_code",
        "date",
        "brand",
        "factory",
        "brand_le",
        "factory_le",
        F.coalesce(months, F.lit(0)).cast("int").alias("start_prod_months"),
    )
