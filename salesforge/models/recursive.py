"""Recursive multi-month forecasting over per-series state arrays.

Each series carries its static columns and an array of its most recent
monthly values (12 months covers every lag and window).  A step derives the
features of the next month from that array with array expressions (equal to
the window features of the panel), predicts, rounds half to even, clips at
zero and appends the value.  Steps need no shuffle; lineage is cut after each
step so twelve steps plan as twelve small jobs, not one growing plan.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.config import DEFAULT_CONFIG, ForecastConfig
from salesforge.operators.features import RATIO_EPS
from salesforge.operators.panel import add_months
from salesforge.session import cut_lineage

STATE_LEN = 12


def history_state(panel: DataFrame, keys: list[str], static: list[str] = (), cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per series: static columns and the last ``STATE_LEN`` monthly values, oldest first."""
    first = add_months(cfg.history_end, -(STATE_LEN - 1))
    recent = panel.where(F.col("date") >= F.lit(first))
    agg = [F.first(c).alias(c) for c in static]
    state = recent.groupBy(*keys).agg(
        *agg, F.sort_array(F.collect_list(F.struct("date", F.col("quantity").cast("double").alias("q")))).alias("_h")
    )
    return state.select(*keys, *static, F.transform("_h", lambda s: s["q"]).alias("hist"))


def restrict_history(history: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the series that ``asked`` names; it may name a series often."""
    return history.join(asked.select(*keys), keys, "left_semi")


def _window_sum(h: Column, n: int) -> Column:
    return F.aggregate(F.slice(h, -n, n), F.lit(0.0), lambda a, x: a + x)


def _zeros(h: Column, n: int) -> Column:
    return F.size(F.filter(F.slice(h, -n, n), lambda x: x == 0))


def step_features(state: DataFrame, date, lags=(1, 2, 3, 6, 12), windows=(3, 6, 12)) -> DataFrame:
    """Features of month ``date`` from each series' ``hist`` array."""
    h = F.col("hist")
    cols = {"date": F.lit(date)}
    for k in lags:
        cols[f"lag_{k}"] = F.element_at(h, -k)
    for n in windows:
        cols[f"roll_mean_{n}"] = _window_sum(h, n) / n
    cols["rolling_zero_count_6"] = _zeros(h, 6).cast("int")
    cols["sale_probability_12"] = F.lit(1.0) - _zeros(h, 12) / 12.0
    out = state.withColumns(cols)
    m = F.month("date")
    out = out.withColumns(
        {
            "month": m,
            "year": F.year("date"),
            "quarter": F.quarter("date"),
            "month_sin": F.sin(F.lit(2 * math.pi) * m / 12),
            "month_cos": F.cos(F.lit(2 * math.pi) * m / 12),
        }
    )
    return out.withColumns(
        {
            "lag_ratio_1_3": F.col("lag_1") / (F.col("lag_3") + RATIO_EPS),
            "roll_ratio_3_12": F.col("roll_mean_3") / (F.col("roll_mean_12") + RATIO_EPS),
        }
    )


def round_forecast(c: Column) -> Column:
    """Half-to-even rounding, clipped at zero."""
    return F.greatest(F.rint(c), F.lit(0.0))


def recursive_forecast(
    state: DataFrame,
    keys: list[str],
    predict: Callable[[DataFrame], DataFrame],
    cfg: ForecastConfig = DEFAULT_CONFIG,
    extra: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Forecast ``cfg.horizon`` months; ``predict`` adds a ``blend`` column to a step frame.

    Returns ``keys, date, quantity`` rows, one per series and horizon month.
    """
    outputs = []
    cur = state
    for i in range(cfg.horizon):
        date = add_months(cfg.forecast_start, i)
        feats = step_features(cur, date, cfg.lags, cfg.windows)
        if extra is not None:
            feats = extra(feats)
        scored = predict(feats).withColumn("_v", round_forecast(F.col("blend")))
        scored = cut_lineage(scored.select(*state.columns, "date", "_v"))
        outputs.append(scored.select(*keys, "date", F.col("_v").alias("quantity")))
        cur = scored.select(
            *[c for c in state.columns if c != "hist"],
            F.concat(F.slice("hist", 2, STATE_LEN - 1), F.array("_v")).alias("hist"),
        )
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out


def linear_rule_forecast(state: DataFrame, keys: list[str], cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """The fixed rule 0.5·lag_1 + 0.25·roll_mean_3 + 0.25·lag_12, recursed in one array expression.

    All twelve steps run inside one ``aggregate`` per row, so the whole
    recursion is a single narrow projection.
    """

    def step(acc, _):
        pred = (
            F.lit(0.5) * F.element_at(acc, -1)
            + F.lit(0.25) * ((F.element_at(acc, -1) + F.element_at(acc, -2) + F.element_at(acc, -3)) / 3.0)
            + F.lit(0.25) * F.element_at(acc, -12)
        )
        return F.concat(acc, F.array(round_forecast(pred)))

    steps = F.sequence(F.lit(1), F.lit(cfg.horizon))
    grown = F.aggregate(steps, F.col("hist"), step)
    future = F.slice(grown, STATE_LEN + 1, cfg.horizon)
    return state.select(*keys, F.posexplode(future).alias("i", "quantity")).select(
        *keys, F.add_months(F.lit(cfg.forecast_start), F.col("i")).alias("date"), "quantity"
    )
