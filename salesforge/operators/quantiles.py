"""Exact quantiles, box statistics, histograms and kernel density.

Quantiles are exact with linear interpolation between order statistics.  The
values are first reduced to (value, count) pairs with a map-side combine, so
the work scales with distinct values.  A running count over the sorted values
locates each rank.  It is taken over all keys in one order with the two-phase
global running sum, so no task sorts the whole of a frequent key.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.operators.ranking import global_running_sum
from salesforge.session import cut_lineage


def value_counts(df: DataFrame, value: str | Column, keys: list[str] = ()) -> DataFrame:
    """Non-null values with their multiplicity, as ``(keys..., v, c)``."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        df.select(*keys, v.cast("double").alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy(*keys, "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def cumulative_counts(counts: DataFrame, keys: list[str] = ()) -> DataFrame:
    """Adds ``cum`` (inclusive running count in value order) and ``n`` per key."""
    order = [F.col(c).asc() for c in [*keys, "v"]]
    ranked = global_running_sum(counts, order, "c", running="cum", total="n").drop("position")
    if not keys:
        return ranked
    # Keys follow one another in the global order: what precedes a key is taken off its running counts.
    sizes = ranked.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.sum("c").alias("_n"), F.min(F.col("cum") - F.col("c")).alias("_before")
    )
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    return ranked.join(sizes, same_key).select(
        *counts.columns, (F.col("cum") - F.col("_before")).alias("cum"), F.col("_n").alias("n")
    )


def _value_at_rank(r: Column) -> Column:
    # The 0-based order statistic r is the least value whose running count exceeds r.
    return F.min(F.when(F.col("cum") > r, F.col("v")))


def quantile_aggs(probs: dict[str, float]) -> list[Column]:
    """Aggregates over a ``cumulative_counts`` frame giving each named quantile."""
    out = []
    for name, p in probs.items():
        h = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.floor(h), F.ceil(h)
        v_lo, v_hi = _value_at_rank(lo), _value_at_rank(hi)
        frac = F.max(h - lo)
        out.append((v_lo + frac * (v_hi - v_lo)).alias(name))
    return out


def exact_quantiles(df: DataFrame, value: str | Column, probs: dict[str, float], keys: list[str] = ()) -> DataFrame:
    """One row per key with the named quantiles and ``n``."""
    cum = cumulative_counts(value_counts(df, value, keys), keys)
    return cum.groupBy(*keys).agg(F.max("n").alias("n"), *quantile_aggs(probs))


def box_stats_from_counts(counts: DataFrame, keys: list[str] = ()) -> DataFrame:
    """Quartiles, whiskers and outlier count from ``(keys..., v, c)`` value counts.

    Each whisker is the furthest value inside its fence (1.5 IQR beyond the
    quartile), so the values outside the whiskers are exactly the values
    outside the fences: one join of the counts with the quartiles gives both
    whiskers and the outlier count.  The quartile table has one row per key;
    with no keys it is a one-row broadcast.
    """
    cum = cumulative_counts(counts, keys)
    gk = list(keys) or ["_g"]
    if not keys:
        counts = counts.withColumn("_g", F.lit(0))
        cum = cum.withColumn("_g", F.lit(0))
    q = cum.groupBy(*gk).agg(
        F.max("n").alias("n"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        *quantile_aggs({"q1": 0.25, "median": 0.5, "q3": 0.75}),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    side = F.broadcast(q) if not keys else q
    joined = counts.join(side, gk, "inner")
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    out = joined.groupBy(*gk, "n", "min", "max", "q1", "median", "q3", "iqr").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((F.col("v") < lo_fence) | (F.col("v") > hi_fence), F.col("c"))), F.lit(0)).alias(
            "outliers"
        ),
    )
    return out.drop("_g") if not keys else out


def box_stats(df: DataFrame, value: str | Column, keys: list[str] = ()) -> DataFrame:
    """Box statistics of ``value`` per key; the input is scanned once into checkpointed value counts."""
    return box_stats_from_counts(cut_lineage(value_counts(df, value, keys)), keys)


def histogram(values: DataFrame, bins: int, variant: str) -> DataFrame:
    """Equal-width bins from the least to the greatest value; the last bin is closed.

    ``values`` has one double column ``v`` (nulls already removed).  When all
    values are equal the range is widened to [v - 0.5, v + 0.5].
    """
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    return histograms_from_counts(counts.withColumn("variant", F.lit(variant)), {variant: bins})


def histograms_from_counts(tagged: DataFrame, bins: dict[str, int]) -> DataFrame:
    """``histogram`` of several variants at once from ``(variant, v, c)`` value counts.

    The ranges are one aggregate grouped by variant, one row per variant, so
    broadcasting them is bounded by the variant list; the bin counts are one
    more grouped aggregate.  A variant without values has no bins.
    """
    n_bins = F.create_map(*[x for name, b in bins.items() for x in (F.lit(name), F.lit(b))])
    lo_raw, hi_raw = F.col("lo_raw"), F.col("hi_raw")
    ranges = (
        tagged.groupBy("variant")
        .agg(F.min("v").alias("lo_raw"), F.max("v").alias("hi_raw"))
        .select(
            "variant",
            n_bins[F.col("variant")].alias("bins"),
            F.when(lo_raw == hi_raw, lo_raw - 0.5).otherwise(lo_raw).alias("lo"),
            F.when(lo_raw == hi_raw, hi_raw + 0.5).otherwise(hi_raw).alias("hi"),
        )
        .withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))
    )
    bin_of = F.least(F.floor((F.col("v") - F.col("lo")) / F.col("width")) + 1, F.col("bins")).cast("int")
    per_bin = (
        tagged.join(F.broadcast(ranges), "variant")
        .groupBy("variant", bin_of.alias("bin"))
        .agg(F.sum("c").alias("count"))
    )
    spine = ranges.select("variant", "lo", "width", F.explode(F.sequence(F.lit(1), F.col("bins"))).alias("bin"))
    return spine.join(per_bin, ["variant", "bin"], "left").select(
        "variant",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def kernel_density(values: DataFrame, points: int, variant: str) -> DataFrame:
    """Gaussian kernel density with bandwidth s·n^(-1/5) on an even grid.

    Each distinct value contributes to every grid point: the grid is a fixed
    ``points``-long array exploded per distinct value, then summed per point.
    """
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    stats = values.agg(
        F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    n = stats.select("n").scalar()
    s = stats.select("s").scalar()
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    h = s * F.pow(n.cast("double"), F.lit(-0.2))
    step = (hi - lo) / F.lit(points - 1)
    grid = counts.select("v", "c", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    x = lo + (F.col("point") - 1) * step
    contrib = F.col("c") * F.exp(-F.pow((x - F.col("v")) / h, 2) / 2)
    dens = grid.groupBy("point").agg(F.sum(contrib).alias("_s"))
    norm = n * h * F.lit(math.sqrt(2 * math.pi))
    return dens.where((n >= 2) & (h > 0)).select(
        F.lit(variant).alias("variant"),
        F.col("point").cast("int"),
        (lo + (F.col("point") - 1) * step).alias("x"),
        (F.col("_s") / norm).alias("density"),
    )
