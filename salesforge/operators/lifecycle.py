"""Product lifecycle, SKU activity and demand-pattern operators.

Ages are measured at ``as_of``, the latest sales date, attached as a scalar
subquery.  Every master row counts, duplicates included, as the master is
delivered; joins to sales match a code listed twice twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.functions.columns import round2, safe_div
from salesforge.operators.quantiles import box_stats, exact_quantiles
from salesforge.operators.ranking import top_k
from salesforge.session import cut_lineage

DAYS_PER_MONTH = 30.44
DAYS_PER_YEAR = 365.25

# Stage labels in the order their rules are tried.
STAGE_DISCONTINUED = "Discontinued"
STAGE_UNKNOWN = "Unknown"
STAGE_NEW = "New (0-1 yr)"
STAGE_GROWING = "Growing (1-3 yrs)"
STAGE_MATURE = "Mature (3-7 yrs)"
STAGE_LEGACY = "Legacy (7+ yrs)"


def as_of_date(feed: DataFrame) -> Column:
    """The greatest sales date, as a scalar subquery column."""
    return feed.agg(F.max("date")).scalar()


def product_age(master: DataFrame, as_of: Column) -> DataFrame:
    days = F.datediff(as_of, F.col("start_production_date"))
    disc = F.col("end_production_date").isNotNull()
    return master.select(
        "product_code",
        "start_production_date",
        "end_production_date",
        days.cast("int").alias("age_days"),
        (days / DAYS_PER_MONTH).alias("age_months"),
        (days / DAYS_PER_YEAR).alias("age_years"),
        disc.alias("is_discontinued"),
        (~disc).alias("is_active"),
    )


def stage_of(age_years: Column, discontinued: Column) -> Column:
    """First matching rule wins; negative ages count as new."""
    return (
        F.when(discontinued, STAGE_DISCONTINUED)
        .when(age_years.isNull(), STAGE_UNKNOWN)
        .when(age_years <= 1, STAGE_NEW)
        .when(age_years <= 3, STAGE_GROWING)
        .when(age_years <= 7, STAGE_MATURE)
        .otherwise(STAGE_LEGACY)
    )


def lifecycle_stage(master: DataFrame, as_of: Column) -> DataFrame:
    years = F.datediff(as_of, F.col("start_production_date")) / DAYS_PER_YEAR
    disc = F.col("end_production_date").isNotNull()
    return master.select(
        "product_code",
        "category",
        "brand",
        "factory",
        "start_production_date",
        "end_production_date",
        years.alias("product_age_years"),
        (~disc).alias("is_active"),
        stage_of(years, disc).alias("lifecycle_stage"),
    )


def lifecycle_stage_counts(stages: DataFrame) -> DataFrame:
    total = stages.agg(F.count(F.lit(1))).scalar()
    return stages.groupBy("lifecycle_stage").agg(F.count(F.lit(1)).alias("products")).select(
        "lifecycle_stage", "products", (F.lit(100.0) * F.col("products") / total).alias("percent")
    )


def portfolio_status(ages: DataFrame) -> DataFrame:
    median = exact_quantiles(ages, "age_years", {"median_age_years": 0.5}).select("median_age_years").scalar()
    return ages.agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(~F.col("is_discontinued")).alias("active"),
        F.count_if(F.col("is_discontinued")).alias("discontinued"),
    ).select(
        "products",
        "active",
        "discontinued",
        (F.lit(100.0) * safe_div(F.col("discontinued"), F.col("products"))).alias("discontinuation_rate"),
        median.alias("median_age_years"),
    )


def launches_and_exits(master: DataFrame) -> DataFrame:
    events = master.select(
        F.explode(
            F.array(
                F.struct(F.year("start_production_date").alias("year"), F.lit(1).alias("l"), F.lit(0).alias("e")),
                F.struct(F.year("end_production_date").alias("year"), F.lit(0).alias("l"), F.lit(1).alias("e")),
            )
        ).alias("ev")
    ).select("ev.*")
    return (
        events.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.sum("l").cast("bigint").alias("launches"), F.sum("e").cast("bigint").alias("exits"))
        .select(F.col("year").cast("int"), "launches", "exits")
    )


def staged_sales(sales: DataFrame, stages: DataFrame) -> DataFrame:
    """Sales rows with the stage of their product at ``as_of`` (rows without one dropped)."""
    return sales.join(stages.select("product_code", "lifecycle_stage"), "product_code", "inner")


def lifecycle_sales(staged: DataFrame) -> DataFrame:
    per = staged.groupBy("lifecycle_stage").agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("total"),
        F.avg("quantity").alias("mean"),
        F.count("quantity").alias("records"),
        F.countDistinct("product_code").alias("skus"),
    )
    grand = per.agg(F.sum("total")).scalar()
    return per.select(
        "lifecycle_stage",
        round2("total").alias("total"),
        round2("mean").alias("mean"),
        "records",
        "skus",
        round2(F.lit(100.0) * safe_div(F.col("total"), grand)).alias("percent"),
        round2(safe_div(F.col("total"), F.col("skus"))).alias("qty_per_sku"),
    )


def lifecycle_trends(staged: DataFrame) -> DataFrame:
    """Month × stage totals; the stage list is at most six labels, exploded per month."""
    per = cut_lineage(staged.groupBy("month", "lifecycle_stage").agg(F.sum("quantity").alias("total")))
    stage_list = per.select("lifecycle_stage").distinct().agg(F.collect_list("lifecycle_stage")).scalar()
    grid = per.select("month").distinct().select("month", F.explode(stage_list).alias("lifecycle_stage"))
    return grid.join(per, ["month", "lifecycle_stage"], "left").select(
        "month", "lifecycle_stage", F.coalesce("total", F.lit(0.0)).alias("total")
    )


def new_products(master: DataFrame, as_of: Column, days: int = 730) -> DataFrame:
    return master.where(F.col("start_production_date") >= F.date_sub(as_of, days))


def product_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_code").agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("total"))


def new_product_summary(new: DataFrame, sales: DataFrame) -> DataFrame:
    codes = new.select("product_code").distinct()
    totals = product_totals(sales.join(codes, "product_code", "left_semi"))
    q = exact_quantiles(totals, "total", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    stats = totals.agg(
        F.count(F.lit(1)).alias("with_sales"),
        F.avg("total").alias("mean"),
        F.stddev_samp("total").alias("std"),
        F.min("total").alias("min"),
        F.max("total").alias("max"),
    )
    n_new = new.agg(F.count(F.lit(1))).scalar()
    return stats.select(
        n_new.alias("new_products"),
        "with_sales",
        "mean",
        "std",
        "min",
        q.select("p25").scalar().alias("p25"),
        q.select("p50").scalar().alias("p50"),
        q.select("p75").scalar().alias("p75"),
        "max",
    )


def top_new_products(new: DataFrame, sales: DataFrame, k: int = 20) -> DataFrame:
    codes = new.select("product_code").distinct()
    totals = product_totals(sales.join(codes, "product_code", "left_semi"))
    return top_k(totals, "total", "product_code", k)


def lifespans(master: DataFrame) -> DataFrame:
    both = F.col("start_production_date").isNotNull() & F.col("end_production_date").isNotNull()
    return master.where(both).withColumn(
        "lifespan_years", F.datediff("end_production_date", "start_production_date") / DAYS_PER_YEAR
    )


def lifespan_stats(master: DataFrame) -> DataFrame:
    life = lifespans(master)
    median = exact_quantiles(life, "lifespan_years", {"m": 0.5}).select("m").scalar()
    return life.agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("lifespan_years").alias("mean"),
        F.min("lifespan_years").alias("min"),
        F.max("lifespan_years").alias("max"),
    ).select("products", "mean", median.alias("median"), "min", "max")


def lifespan_by_category(master: DataFrame, k: int = 15) -> DataFrame:
    life = lifespans(master).where(F.col("category").isNotNull())
    med = exact_quantiles(life, "lifespan_years", {"median_lifespan_years": 0.5}, ["category"])
    per = med.select("category", F.col("n").cast("bigint").alias("products"), "median_lifespan_years")
    return top_k(per, "median_lifespan_years", "category", k)


# ------------------------------------------------------------- SKU activity


def sku_activity(enriched: DataFrame) -> DataFrame:
    """Per-SKU totals, zero rows, first and last sale, active months and markets.

    Distinct months and markets are exact set sizes: each set is bounded by
    the calendar and the market list, and combines map-side, so a SKU with a
    third of all rows still ships one small set per task, and one shuffle
    suffices.  The date span is a scalar subquery over a light min/max scan.
    """
    span = enriched.agg(F.datediff(F.max("date"), F.min("date"))).scalar() / DAYS_PER_MONTH
    per = enriched.groupBy("product_code").agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("total"),
        F.avg("quantity").alias("mean"),
        F.count("quantity").alias("records"),
        F.count_if(F.col("quantity") == 0).alias("zero_count"),
        F.min("date").alias("first_sale"),
        F.max("date").alias("last_sale"),
        F.size(F.collect_set("month")).cast("bigint").alias("active_months"),
        F.size(F.collect_set("market")).cast("bigint").alias("markets"),
    )
    return per.select(
        "product_code",
        "total",
        "mean",
        "records",
        "zero_count",
        "first_sale",
        "last_sale",
        "active_months",
        "markets",
        round2(F.lit(100.0) * safe_div(F.col("active_months"), span)).alias("activity_rate"),
        round2(F.lit(100.0) * safe_div(F.col("zero_count"), F.col("records"))).alias("zero_rate"),
    )


def activity_summary(activity: DataFrame) -> DataFrame:
    return activity.agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if(F.col("activity_rate") >= 95).alias("high_activity"),
        F.count_if(F.col("activity_rate") < 50).alias("low_activity"),
        F.count_if(F.col("zero_rate") > 50).alias("mostly_zero"),
    )


def demand_class(activity_rate: Column, zero_rate: Column) -> Column:
    """Smooth, Regular, Intermittent or Sporadic; a null rate fails its tests."""
    return (
        F.when((activity_rate >= 90) & (zero_rate < 10), "Smooth")
        .when((activity_rate >= 70) & (zero_rate < 30), "Regular")
        .when(activity_rate >= 40, "Intermittent")
        .otherwise("Sporadic")
    )


def demand_pattern(activity: DataFrame) -> DataFrame:
    return activity.select(
        "product_code",
        "activity_rate",
        "zero_rate",
        demand_class(F.col("activity_rate"), F.col("zero_rate")).alias("demand_pattern"),
    )


def demand_pattern_summary(activity: DataFrame) -> DataFrame:
    return (
        activity.withColumn("demand_pattern", demand_class(F.col("activity_rate"), F.col("zero_rate")))
        .groupBy("demand_pattern")
        .agg(F.count(F.lit(1)).alias("skus"), F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"))
    )


def sku_statistics(enriched: DataFrame, stages: DataFrame) -> DataFrame:
    per = enriched.groupBy("product_code").agg(
        F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("total_qty"),
        F.avg("quantity").alias("mean_qty"),
        F.stddev_samp("quantity").alias("std_qty"),
        F.min("quantity").alias("min_qty"),
        F.max("quantity").alias("max_qty"),
        F.countDistinct("market").alias("n_markets"),
        F.countDistinct("month").alias("n_months"),
    )
    attrs = stages.select("product_code", "category", "brand", "product_age_years")
    joined = per.join(attrs, "product_code", "left")
    cv = F.when(F.col("mean_qty") != 0, safe_div(F.col("std_qty"), F.col("mean_qty")))
    return joined.select(
        "product_code",
        "total_qty",
        "mean_qty",
        "std_qty",
        "min_qty",
        "max_qty",
        "n_markets",
        "n_months",
        "category",
        "brand",
        "product_age_years",
        cv.alias("cv"),
    )


def age_group(age: Column) -> Column:
    """Right-closed bins (0,1], (1,3], (3,5], (5,10], (10,100]; anything else null."""
    return (
        F.when((age > 0) & (age <= 1), "0-1yr")
        .when((age > 1) & (age <= 3), "1-3yr")
        .when((age > 3) & (age <= 5), "3-5yr")
        .when((age > 5) & (age <= 10), "5-10yr")
        .when((age > 10) & (age <= 100), "10+yr")
    )


def sales_by_age_group(stats: DataFrame) -> DataFrame:
    grouped = stats.withColumn("age_group", age_group(F.col("product_age_years"))).where(
        F.col("age_group").isNotNull()
    )
    b = box_stats(grouped, "total_qty", ["age_group"])
    return b.select(
        "age_group",
        F.col("n").cast("bigint"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("bigint"),
    )


def pearson(x: Column, y: Column) -> Column:
    """Pearson's r over rows where both are present; null when undefined."""
    mx = F.when(y.isNotNull(), x)
    my = F.when(x.isNotNull(), y)
    n = F.count(mx)
    sx = F.stddev_samp(mx)
    sy = F.stddev_samp(my)
    r = F.try_divide(F.covar_samp(mx, my), sx * sy)
    return F.when((n >= 2) & (sx > 0) & (sy > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def demand_variability(stats: DataFrame) -> DataFrame:
    with_cv = stats.where(F.col("cv").isNotNull())
    p99 = exact_quantiles(with_cv, "cv", {"p": 0.99}).select("p").scalar()
    kept = with_cv.where(F.col("cv") < p99)
    median = exact_quantiles(kept, "cv", {"m": 0.5}).select("m").scalar()
    return kept.agg(
        F.count(F.lit(1)).alias("rows_kept"),
        pearson(F.col("cv"), F.col("total_qty")).alias("corr_cv_total"),
    ).select(
        with_cv.agg(F.count(F.lit(1))).scalar().alias("rows_with_cv"),
        "rows_kept",
        p99.alias("cv_p99"),
        median.alias("median_cv"),
        "corr_cv_total",
    )


def seasonality_strength(enriched: DataFrame) -> DataFrame:
    monthly = (
        enriched.where(F.col("category").isNotNull())
        .groupBy("category", F.month("date").alias("m"))
        .agg(F.avg("quantity").alias("mean"))
    )
    per = monthly.groupBy("category").agg(
        F.count("mean").alias("months"),
        F.stddev_samp("mean").alias("_sd"),
        F.avg("mean").alias("_avg"),
    )
    strength = F.when(F.col("_avg") > 0, safe_div(F.col("_sd"), F.col("_avg")))
    scored = per.select("category", "months", strength.alias("strength"))
    return top_k(scored, "strength", "category", None)


def age_sales_trend(stats: DataFrame, min_rows: int = 10) -> DataFrame:
    rows = stats.where(F.col("product_age_years").isNotNull() & F.col("total_qty").isNotNull())
    y, x = F.col("total_qty"), F.col("product_age_years")
    ok = (F.count(F.lit(1)) > min_rows) & (F.var_pop(x) > 0)
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.when(ok, F.regr_slope(y, x)).alias("slope"),
        F.when(ok, F.regr_intercept(y, x)).alias("intercept"),
    )


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson's r for every ordered pair of ``cols``.

    Each task reduces its rows to one row per unordered pair: count, means and
    co-moments, which are then added up.  Means are taken as a distance from one
    of the values, so a constant column has a variance of exactly 0.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    left, right = np.triu_indices(len(cols))
    names = ["n", "mean_a", "mean_b", "aa", "bb", "ab"]

    def moments(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if not len(x):
            return np.zeros((len(names), len(a)))
        away = x - x[0]
        mean = away.mean(axis=0)
        co = (away - mean).T @ (away - mean)
        mean += x[0]
        return np.array([np.full(len(a), float(len(x))), mean[a], mean[b], co[a, a], co[b, b], co[a, b]])

    def merged(s: np.ndarray, t: np.ndarray) -> np.ndarray:
        n = s[0] + t[0]
        share = t[0] / np.maximum(n, 1)
        da, db = t[1] - s[1], t[2] - s[2]
        return np.array([n, s[1] + da * share, s[2] + db * share, *(s[3:] + t[3:] + s[0] * share * np.array([da * da, db * db, da * db]))])

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if any(c.null_count for c in batch.columns):
                known = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns])
                each = [moments(x[known[:, a] & known[:, b]][:, [a, b]], np.array([0]), np.array([1])) for a, b in zip(left, right)]
                found = np.concatenate(each, axis=1)
            else:
                found = moments(x, left, right)
            if len(x):
                total = found if total is None else merged(total, found)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(left), dtype=np.int32)), *map(pa.array, total)], ["pair", *names])

    parts = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(reduced, "pair int, " + ", ".join(f"{c} double" for c in names))
    least = lambda c: F.min(F.when(F.col("n") > 0, F.col(c))).over(Window.partitionBy("pair"))
    parts = parts.withColumns({"a": F.col("mean_a") - least("mean_a"), "b": F.col("mean_b") - least("mean_b")})
    n = F.col("n")
    co = lambda a, b: F.sum(F.col(a + b) + n * F.col(a) * F.col(b)) - F.try_divide(F.sum(n * F.col(a)) * F.sum(n * F.col(b)), F.sum(n))
    sums = parts.groupBy("pair").agg(F.sum(n).alias("n"), *[co(*ab).alias(ab) for ab in ("aa", "bb", "ab")])
    r = F.try_divide(F.col("ab"), F.sqrt("aa") * F.sqrt("bb"))
    defined = (n >= 2) & (F.col("aa") > 0) & (F.col("bb") > 0)
    per = sums.select("pair", "n", F.when(defined, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r"))
    first = F.array(*[F.lit(a) for a, _ in pairs])[F.col("pair")]
    second = F.array(*[F.lit(b) for _, b in pairs])[F.col("pair")]
    ordered = per.select(
        F.explode(
            F.when(
                first == second, F.array(F.struct(first.alias("x"), second.alias("y")))
            ).otherwise(
                F.array(F.struct(first.alias("x"), second.alias("y")), F.struct(second.alias("x"), first.alias("y")))
            )
        ).alias("xy"),
        "n",
        "r",
    )
    return ordered.select("xy.x", "xy.y", F.col("n").cast("bigint").alias("n"), "r")


SKU_STAT_VARIABLES = ["total_qty", "mean_qty", "std_qty", "n_markets", "n_months", "product_age_years", "cv"]
