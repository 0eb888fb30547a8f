"""Sales reports: Pareto and ABC, dimension summaries, rankings, trends and matrices.

Inputs are *sales rows* (``prep.sales_rows``) or *enriched rows*
(``prep.enrich_sales``).  Quantities are used as given (unclipped) unless a
report says otherwise.  Totals sum the non-null quantities; a group whose
quantities are all null totals 0.  Ties in every ranking break by the key
ascending, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesforge.functions.columns import clip_at_zero, round2, safe_div
from salesforge.operators.quantiles import box_stats
from salesforge.operators.ranking import global_running_sum, rank_all, top_k
from salesforge.session import cut_lineage


def total_of(c="quantity"):
    return F.coalesce(F.sum(c), F.lit(0.0))


# ---------------------------------------------------------------- Pareto / ABC


def sku_cumulative_share(sales: DataFrame, key: str = "product_code") -> DataFrame:
    """Per-SKU totals in descending order with their cumulative percent of all sales."""
    totals = sales.groupBy(key).agg(total_of().alias("quantity"))
    ranked = global_running_sum(totals, [F.col("quantity").desc(), F.col(key).asc()], "quantity")
    return ranked.select(
        key,
        "quantity",
        (F.lit(100.0) * safe_div("running", "grand_total")).alias("cumsum_pct"),
        F.col("position").alias("rank"),
    )


def abc_classify(sales: DataFrame, a_cut: float = 80.0, b_cut: float = 95.0) -> DataFrame:
    """A up to ``a_cut`` percent of cumulative volume, B up to ``b_cut``, else C.

    The SKU that crosses a cut takes the lower class, so class A can be empty.
    """
    share = sku_cumulative_share(sales)
    cls = (
        F.when(F.col("cumsum_pct") <= a_cut, "A")
        .when(F.col("cumsum_pct") <= b_cut, "B")
        .otherwise("C")
    )
    return share.select("product_code", "quantity", "cumsum_pct", cls.alias("ABC_class"), "rank")


def abc_summary(abc: DataFrame) -> DataFrame:
    """SKU count and volume per class with percent shares, 2 dp."""
    per = abc.groupBy("ABC_class").agg(F.count(F.lit(1)).alias("skus"), total_of().alias("quantity"))
    all_skus = abc.agg(F.count(F.lit(1))).scalar()
    all_qty = abc.agg(total_of()).scalar()
    return per.select(
        "ABC_class",
        "skus",
        round2("quantity").alias("quantity"),
        round2(F.lit(100.0) * safe_div(F.col("skus"), all_skus)).alias("sku_pct"),
        round2(F.lit(100.0) * safe_div(F.col("quantity"), all_qty)).alias("qty_pct"),
    )


def pareto_summary(sales: DataFrame, cut: float = 80.0, curve_points: int = 100) -> DataFrame:
    """How many SKUs carry ``cut`` percent of volume, and the share of the top ``curve_points``."""
    share = sku_cumulative_share(sales)
    n = share.agg(F.count(F.lit(1))).scalar()
    out = share.agg(
        F.count(F.lit(1)).alias("skus"),
        F.count_if(F.col("cumsum_pct") <= cut).alias("skus_for_80"),
        F.max_by("cumsum_pct", F.when(F.col("rank") <= F.least(F.lit(curve_points), n), F.col("rank"))).alias(
            "top100_pct"
        ),
    )
    return out.select(
        "skus",
        "skus_for_80",
        (F.lit(100.0) * safe_div(F.col("skus_for_80"), F.col("skus"))).alias("pct_skus_for_80"),
        "top100_pct",
    )


# ----------------------------------------------------------- dimension summary


def dimension_summary(
    enriched: DataFrame,
    dim: str,
    distinct: dict[str, str],
    with_std: bool = False,
) -> DataFrame:
    """Total, mean, non-null records, distinct counts and percent share per value of ``dim``.

    ``distinct`` maps output names to the columns counted distinctly.  Values
    are 2 dp (half to even); the rank uses the unrounded total.
    """
    rows = enriched.where(F.col(dim).isNotNull())
    aggs = [total_of().alias("total"), F.avg("quantity").alias("mean")]
    if with_std:
        aggs.append(F.stddev_samp("quantity").alias("std"))
    aggs.append(F.count("quantity").alias("records"))
    aggs += [F.countDistinct(c).alias(name) for name, c in distinct.items()]
    per = rows.groupBy(dim).agg(*aggs)
    # One row per dimension value: the rank and the grand total share one
    # single-partition window over that small table, so the fact table is
    # scanned once.
    ranked = rank_all(per, "total", dim).withColumn("_grand", F.sum("total").over(Window.partitionBy()))
    cols = [dim, round2("total").alias("total"), round2("mean").alias("mean")]
    if with_std:
        cols.append(round2("std").alias("std"))
    cols += ["records", *distinct.keys()]
    cols += [round2(F.lit(100.0) * safe_div(F.col("total"), F.col("_grand"))).alias("percent"), "rank"]
    return ranked.select(*cols)


def market_summary(enriched: DataFrame) -> DataFrame:
    return dimension_summary(enriched, "market", {"skus": "product_code"}, with_std=True)


def business_line_summary(enriched: DataFrame) -> DataFrame:
    return dimension_summary(enriched, "business_line_code", {"skus": "product_code", "markets": "market"})


def sector_summary(enriched: DataFrame) -> DataFrame:
    return dimension_summary(enriched, "sector", {"skus": "product_code", "categories": "category"})


def category_summary(enriched: DataFrame) -> DataFrame:
    return dimension_summary(enriched, "category", {"skus": "product_code", "markets": "market"})


def factory_summary(enriched: DataFrame) -> DataFrame:
    return dimension_summary(
        enriched, "factory", {"skus": "product_code", "categories": "category", "markets": "market"}
    )


def brand_summary(enriched: DataFrame) -> DataFrame:
    return dimension_summary(enriched, "brand", {"skus": "product_code", "markets": "market"})


# ------------------------------------------------------------------- rankings


def value_totals(enriched: DataFrame, dim: str) -> DataFrame:
    """Total of non-null quantities per non-null value of ``dim``."""
    return enriched.where(F.col(dim).isNotNull()).groupBy(dim).agg(total_of().alias("total"))


def top_values(enriched: DataFrame, dim: str, k: int) -> DataFrame:
    """The k largest values of ``dim`` by total, with rank."""
    return top_k(value_totals(enriched, dim), "total", dim, k)


def dimension_totals(enriched: DataFrame, dims) -> DataFrame:
    """``(dimension, value, total)`` for every non-null value of each dimension, from one scan.

    Each row is tagged once per dimension and the tagged rows combine
    map-side, so only one partial total per (dimension, value) and task is
    shuffled, however hot a value is.
    """
    tagged = enriched.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"), F.col("quantity").alias("q"))
                    for d in dims
                ]
            )
        ).alias("r")
    ).select("r.*")
    return tagged.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(total_of("q").alias("total"))


def _rank_in_dimension(totals: DataFrame) -> DataFrame:
    # One window partition per dimension over its per-value totals: as many
    # rows as the dimension has values, never the fact rows.
    w = Window.partitionBy("dimension").orderBy(F.col("total").desc_nulls_last(), F.col("value").asc())
    return totals.withColumn("rank", F.row_number().over(w).cast("int"))


def _limit_of(dims: dict[str, int]):
    return F.create_map(*[x for d, k in dims.items() for x in (F.lit(d), F.lit(k))])[F.col("dimension")]


TOP_RANKING_DIMS = {"market": 15, "category": 15, "factory": 15, "brand": 15, "business_line_code": 10}


def top_rankings(enriched: DataFrame, dims: dict[str, int] = TOP_RANKING_DIMS) -> DataFrame:
    """Top values per dimension, with each value's share of the kept rows."""
    ranked = _rank_in_dimension(dimension_totals(enriched, list(dims)))
    kept = ranked.where(F.col("rank") <= _limit_of(dims))
    return kept.select(
        "dimension",
        "value",
        "rank",
        "total",
        (F.lit(100.0) * safe_div(F.col("total"), F.sum("total").over(Window.partitionBy("dimension")))).alias("share"),
    )


SHARE_DIMS = {"market": 10, "category": 5, "factory": 5, "brand": 5}


def share_with_other(enriched: DataFrame, dims: dict[str, int] = SHARE_DIMS) -> DataFrame:
    """Top values plus one ``Other`` row (present even at 0); shares of the dimension total.

    All dimensions are totalled in one scan; ranking, the Other bucket and
    the shares work on the per-value totals.
    """
    ranked = _rank_in_dimension(dimension_totals(enriched, list(dims)))
    k = _limit_of(dims)
    bucket = ranked.select(
        "dimension",
        F.when(F.col("rank") <= k, F.col("value")).otherwise(F.lit("Other")).alias("value"),
        F.when(F.col("rank") <= k, F.col("rank")).otherwise(k + 1).alias("rank"),
        "total",
    )
    spark = enriched.sparkSession
    empty_other = spark.createDataFrame(
        [(d, "Other", kk + 1, 0.0) for d, kk in dims.items()], "dimension string, value string, rank int, total double"
    )
    grouped = bucket.unionByName(empty_other).groupBy("dimension", "value", "rank").agg(F.sum("total").alias("total"))
    return grouped.select(
        "dimension",
        "value",
        F.col("rank").cast("int"),
        "total",
        (F.lit(100.0) * safe_div(F.col("total"), F.sum("total").over(Window.partitionBy("dimension")))).alias("share"),
    )


def top_trends(enriched: DataFrame, dims: tuple[str, ...] = ("market", "category"), k: int = 5) -> DataFrame:
    """Monthly totals of the top values of each dimension over the full month range.

    One scan gives (dimension, value, month) sums, null values kept so the
    month range covers every row; the top lists, the spine and the cells all
    read that small checkpointed table.
    """
    tagged = enriched.select(
        "month",
        "quantity",
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])).alias("t"),
    ).select("t.dimension", "t.value", "month", "quantity")
    monthly = cut_lineage(
        tagged.groupBy("dimension", "value", "month").agg(F.sum("quantity").alias("total"))
    )
    span = monthly.agg(F.struct(F.min("month").alias("lo"), F.max("month").alias("hi")).alias("s")).scalar()
    totals = monthly.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(total_of("total").alias("total"))
    top = _rank_in_dimension(totals).where(F.col("rank") <= k).select("dimension", "value")
    spine = top.select(
        "dimension", "value", F.explode(F.sequence(span["lo"], span["hi"], F.expr("interval 1 month"))).alias("month")
    )
    return spine.join(monthly, ["dimension", "value", "month"], "left").select("dimension", "value", "month", "total")


def factory_efficiency(enriched: DataFrame, k: int = 15) -> DataFrame:
    """Factories with the highest sales per distinct SKU."""
    per = (
        enriched.where(F.col("factory").isNotNull())
        .groupBy("factory")
        .agg(total_of().alias("total"), F.countDistinct("product_code").alias("skus"))
        .withColumn("qty_per_sku", safe_div(F.col("total"), F.col("skus")))
    )
    return top_k(per, "qty_per_sku", "factory", k).select("factory", "total", "skus", "qty_per_sku", "rank")


# ---------------------------------------------------------- time and seasonality


def peak_and_low_month(sales: DataFrame) -> DataFrame:
    """Calendar months with the highest and lowest mean quantity (earliest wins a tie)."""
    means = (
        sales.groupBy(F.month("date").alias("m"))
        .agg(F.avg("quantity").alias("mean"))
        .where(F.col("mean").isNotNull())
    )
    return means.agg(
        F.min_by("m", F.struct(-F.col("mean"), F.col("m"))).alias("peak_month"),
        F.max("mean").alias("peak_mean"),
        F.min_by("m", F.struct(F.col("mean"), F.col("m"))).alias("low_month"),
        F.min("mean").alias("low_mean"),
        F.avg("mean").alias("_avg"),
    ).select(
        F.col("peak_month").cast("int"),
        "peak_mean",
        F.col("low_month").cast("int"),
        "low_mean",
        (F.lit(100.0) * safe_div(F.col("peak_mean") - F.col("low_mean"), F.col("_avg"))).alias("variation"),
    )


def _month_window():
    # Periods are months or years: a few dozen rows, so one ordered window is cheap.
    return Window.partitionBy().orderBy("month")


def sales_trend(sales: DataFrame, n: int = 3) -> DataFrame:
    """Clipped total per observed month and its trailing n-month mean (null until n rows)."""
    per = sales.groupBy("month").agg(total_of(clip_at_zero("quantity")).alias("total"))
    w = _month_window().rowsBetween(-(n - 1), 0)
    return per.select(
        "month",
        "total",
        F.when(F.count("total").over(w) == n, F.avg("total").over(w)).alias("ma_3"),
    )


def _growth(total, prev):
    return F.when(prev != 0, F.lit(100.0) * (total - prev) / prev)


def yearly_growth(sales: DataFrame) -> DataFrame:
    """Yearly totals and the percent change from the preceding year present."""
    per = sales.groupBy(F.year("month").alias("year")).agg(total_of().alias("total"))
    w = Window.partitionBy().orderBy("year")
    prev = F.lag("total").over(w)
    return per.select(F.col("year").cast("int"), "total", _growth(F.col("total"), prev).alias("growth"))


def monthly_growth(sales: DataFrame, smooth: int = 3) -> DataFrame:
    """Month-over-month percent change and its full-window smoothed value."""
    per = sales.groupBy("month").agg(total_of().alias("total"))
    w = _month_window()
    g = per.withColumn("growth", _growth(F.col("total"), F.lag("total").over(w)))
    fw = w.rowsBetween(-(smooth - 1), 0)
    return g.select(
        "month",
        "total",
        "growth",
        F.when(F.count("growth").over(fw) == smooth, F.avg("growth").over(fw)).alias("growth_ma_3"),
    )


def market_growth(sales: DataFrame, k: int = 20) -> DataFrame:
    """Latest-year growth per market; a missing year repeats the market's previous total."""
    per = sales.groupBy("market", F.year("month").alias("year")).agg(total_of().alias("total"))
    years = sales.select(F.year("month").alias("year")).distinct()
    latest = years.agg(F.max("year")).scalar()
    preceding = years.where(F.col("year") < latest).agg(F.max("year")).scalar()
    per_market = per.groupBy("market").agg(
        F.max_by("total", F.when(F.col("year") <= latest, F.col("year"))).alias("latest_total"),
        F.max_by("total", F.when(F.col("year") <= preceding, F.col("year"))).alias("prev_total"),
    )
    scored = per_market.where(preceding.isNotNull()).withColumn(
        "growth", _growth(F.col("latest_total"), F.col("prev_total"))
    )
    return top_k(scored, "growth", "market", k).select("market", "latest_total", "growth", "rank")


def period_totals(sales: DataFrame) -> DataFrame:
    """Monthly totals over the full month range (gaps 0) and yearly totals."""
    per_month = sales.groupBy("month").agg(total_of().alias("total"))
    lo = sales.agg(F.min("month")).scalar()
    hi = sales.agg(F.max("month")).scalar()
    spine = sales.sparkSession.range(1).select(
        F.explode(F.sequence(lo, hi, F.expr("interval 1 month"))).alias("month")
    )
    months = spine.join(per_month, "month", "left").select(
        F.lit("month").alias("grain"), F.col("month").alias("period"), F.coalesce("total", F.lit(0.0)).alias("total")
    )
    years = sales.groupBy(F.trunc("month", "year").alias("period")).agg(total_of().alias("total"))
    return months.unionByName(years.select(F.lit("year").alias("grain"), "period", "total"))


def monthly_total_spread(sales: DataFrame) -> DataFrame:
    """Box statistics of the clipped monthly totals that share each calendar month.

    The totals are one row per observed month, so the per-calendar-month
    quantile windows run over a few years of rows each.
    """
    per = sales.groupBy("month").agg(total_of(clip_at_zero("quantity")).alias("total"))
    per = per.select(F.month("month").cast("int").alias("month_of_year"), "total")
    box = box_stats(per, "total", ["month_of_year"])
    return box.select(
        "month_of_year",
        F.col("n").cast("bigint").alias("months"),
        "min",
        "q1",
        "median",
        "q3",
        "max",
        "lower_whisker",
        "upper_whisker",
    )


def seasonal_profile(sales: DataFrame) -> DataFrame:
    """Mean quantity per row by calendar month and by quarter, with row counts."""
    by_month = sales.groupBy(F.month("date").alias("value")).agg(
        F.avg("quantity").alias("mean"), F.count(F.lit(1)).alias("rows")
    )
    by_quarter = sales.groupBy(F.quarter("date").alias("value")).agg(
        F.avg("quantity").alias("mean"), F.count(F.lit(1)).alias("rows")
    )
    return by_month.select(F.lit("month").alias("part"), F.col("value").cast("int"), "mean", "rows").unionByName(
        by_quarter.select(F.lit("quarter").alias("part"), F.col("value").cast("int"), "mean", "rows")
    )


def year_over_year(sales: DataFrame) -> DataFrame:
    """Calendar month × year totals; a cell with no rows is null."""
    per = sales.groupBy(F.month("date").alias("month_of_year"), F.year("date").alias("year")).agg(
        F.sum("quantity").alias("total")
    )
    years = sales.select(F.year("date").alias("year")).distinct()
    grid = years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_of_year"))
    return grid.join(per, ["month_of_year", "year"], "left").select(
        F.col("month_of_year").cast("int"), F.col("year").cast("int"), "total"
    )


def hierarchy_rollup(enriched: DataFrame) -> DataFrame:
    """Positive (business line, sector, category) leaves summed up the hierarchy."""
    keys = ["business_line_code", "sector", "category"]
    leaves = (
        enriched.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull())
        .groupBy(*keys)
        .agg(total_of().alias("total"))
        .where(F.col("total") > 0)
    )
    rolled = leaves.rollup(*keys).agg(F.sum("total").alias("total"), F.grouping_id().alias("_g"))
    level = (
        F.when(F.col("_g") == 0, "category")
        .when(F.col("_g") == 1, "sector")
        .when(F.col("_g") == 3, "business_line_code")
    )
    return rolled.select(level.alias("level"), *keys, "total").where(F.col("level").isNotNull())


def _market_month_cells(sales: DataFrame) -> DataFrame:
    """Sum, non-null count and row count per (market, calendar month), checkpointed: at most 12 rows per market."""
    return cut_lineage(
        sales.groupBy("market", F.month("date").alias("month_of_year")).agg(
            F.sum("quantity").alias("total"), F.count("quantity").alias("n"), F.count(F.lit(1)).alias("rows")
        )
    )


def _top_markets(cells: DataFrame, k: int) -> DataFrame:
    totals = cells.where(F.col("market").isNotNull()).groupBy("market").agg(total_of("total").alias("total"))
    return top_k(totals, "total", "market", k).select("market")


def market_month_matrix(sales: DataFrame, k: int = 15) -> DataFrame:
    """Top markets × calendar months; a cell with no rows is null."""
    cells = _market_month_cells(sales)
    top = _top_markets(cells, k)
    grid = top.select("market", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_of_year"))
    return grid.join(cells, ["market", "month_of_year"], "left").select(
        "market", F.col("month_of_year").cast("int"), "total"
    )


def pair_matrix(enriched: DataFrame, row_dim: str, col_dim: str, k: int = 10) -> DataFrame:
    """Totals for every pair of a top-k ``row_dim`` and a top-k ``col_dim`` value; 0 when absent.

    One scan gives the totals of every (row, column) pair, null values kept,
    checkpointed; each dimension's totals are sums over that small table.
    Both top lists hold k values, so the k × k grid and its broadcasts are
    bounded.
    """
    pairs = cut_lineage(enriched.groupBy(row_dim, col_dim).agg(total_of().alias("total")))

    def top_of(dim: str) -> DataFrame:
        totals = pairs.where(F.col(dim).isNotNull()).groupBy(dim).agg(F.sum("total").alias("total"))
        return top_k(totals, "total", dim, k).select(dim)

    rows_top, cols_top = top_of(row_dim), top_of(col_dim)
    col_values = cols_top.agg(F.collect_list(col_dim)).scalar()
    grid = rows_top.select(row_dim, F.explode(col_values).alias(col_dim))
    return grid.join(pairs, [row_dim, col_dim], "left").select(
        row_dim, col_dim, F.coalesce("total", F.lit(0.0)).alias("total")
    )


def category_market_matrix(enriched: DataFrame, k: int = 10) -> DataFrame:
    return pair_matrix(enriched, "category", "market", k)


def factory_category_matrix(enriched: DataFrame, k: int = 10) -> DataFrame:
    return pair_matrix(enriched, "factory", "category", k)


def market_seasonality(sales: DataFrame, k: int = 5) -> DataFrame:
    """Mean quantity per row by calendar month for each top market."""
    cells = _market_month_cells(sales)
    top = _top_markets(cells, k)
    grid = top.select("market", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month_of_year"))
    return grid.join(cells, ["market", "month_of_year"], "left").select(
        "market",
        F.col("month_of_year").cast("int"),
        safe_div(F.col("total"), F.col("n")).alias("mean"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
