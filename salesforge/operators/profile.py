"""Data-quality profiles of the raw inputs and of the sales rows.

Each profile is one pass of aggregates over the table.  Column-wise profiles
aggregate every column in a single ``agg`` and then unpivot the one-row
result, so the table is scanned once however many columns it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesforge.functions.columns import clip_at_zero, safe_div
from salesforge.operators.quantiles import (
    box_stats_from_counts,
    cumulative_counts,
    exact_quantiles,
    histograms_from_counts,
    kernel_density,
    quantile_aggs,
    value_counts,
)
from salesforge.operators.ranking import global_running_sum, rank_all
from salesforge.session import cut_lineage


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and the type of every column of each table."""
    parts = []
    for name, df in tables.items():
        spark = df.sparkSession
        schema_rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
        meta = spark.createDataFrame(
            schema_rows,
            T.StructType(
                [
                    T.StructField("position", T.IntegerType()),
                    T.StructField("column", T.StringType()),
                    T.StructField("data_type", T.StringType()),
                ]
            ),
        )
        rows = df.agg(F.count(F.lit(1))).scalar()
        parts.append(
            meta.select(
                F.lit(name).alias("table"),
                "position",
                "column",
                "data_type",
                rows.alias("table_rows"),
                F.lit(len(schema_rows)).cast("int").alias("table_columns"),
            )
        )
    return _union(parts)


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Describe double columns (moments and quartiles) and string columns (distinct, top)."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    parts = []
    if numeric:
        long = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("x")) for c in numeric])).alias("kv")
        ).select("kv.column", "kv.x")
        moments = long.groupBy("column").agg(
            F.count("x").alias("count"),
            F.avg("x").alias("mean"),
            F.stddev_samp("x").alias("std"),
            F.min("x").alias("min"),
            F.max("x").alias("max"),
        )
        quart = exact_quantiles(long, "x", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, ["column"]).drop("n")
        parts.append(
            moments.join(quart, "column", "left").select(
                F.lit(name).alias("table"),
                "column",
                "count",
                "mean",
                "std",
                "min",
                "p25",
                "p50",
                "p75",
                "max",
                F.lit(None).cast("bigint").alias("distinct"),
                F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("bigint").alias("freq"),
            )
        )
    if text:
        long = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("x")) for c in text])).alias("kv")
        ).select("kv.column", "kv.x")
        freq = long.groupBy("column", "x").agg(F.count(F.lit(1)).alias("f"))
        summary = freq.groupBy("column").agg(
            F.coalesce(F.sum(F.when(F.col("x").isNotNull(), F.col("f"))), F.lit(0)).alias("count"),
            F.count("x").alias("distinct"),
            F.min_by("x", F.when(F.col("x").isNotNull(), F.struct(-F.col("f"), F.col("x")))).alias("top"),
            F.max(F.when(F.col("x").isNotNull(), F.col("f"))).alias("freq"),
        )
        parts.append(
            summary.select(
                F.lit(name).alias("table"),
                "column",
                F.col("count").cast("bigint"),
                *[F.lit(None).cast("double").alias(c) for c in ["mean", "std", "min", "p25", "p50", "p75", "max"]],
                F.when(F.col("count") > 0, F.col("distinct")).cast("bigint").alias("distinct"),
                "top",
                F.col("freq").cast("bigint"),
            )
        )
    return _union(parts)


def _per_column(df: DataFrame, exprs: dict[str, F.Column]) -> DataFrame:
    """One aggregate per column in a single pass, unpivoted to ``(column, value)``."""
    one = df.agg(*[e.alias(c) for c, e in exprs.items()])
    return one.unpivot([], list(exprs.keys()), "column", "value")


def distinct_counts(name: str, df: DataFrame) -> DataFrame:
    """Distinct non-null values per column.

    Each column is reduced to its distinct values with a partial aggregate on
    (column, value) rather than a per-column hash set in one task.
    """
    cols = df.columns

    def as_text(f):
        # Adding 0.0 folds -0.0 into 0.0, which compare equal as numbers.
        # Two instants of a repeated autumn hour have one text, so they count as microseconds.
        if isinstance(f.dataType, T.TimestampType):
            return F.unix_micros(f.name).cast("string")
        c = F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        return c.cast("string")

    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("column"), as_text(f).alias("x")) for f in df.schema.fields])
        ).alias("kv")
    ).select("kv.column", "kv.x")
    # Values are compared in their string form; dates, numbers and text keep
    # one string per value, so distinctness is unchanged.
    per = long.where(F.col("x").isNotNull()).distinct().groupBy("column").count()
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(per, "column", "left").select(
        F.lit(name).alias("table"), "column", F.coalesce("count", F.lit(0)).cast("bigint").alias("distinct")
    )


def missing_values(name: str, df: DataFrame) -> DataFrame:
    """Null count and percent per column with nulls, ranked highest first."""
    cols = df.columns
    pos = {c: i + 1 for i, c in enumerate(cols)}
    counts = _per_column(df, {c: F.count_if(F.col(c).isNull()) for c in cols})
    rows = df.agg(F.count(F.lit(1))).scalar()
    pos_map = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(pos[c]))])
    withpos = counts.where(F.col("value") > 0).withColumn("_pos", pos_map[F.col("column")])
    w = Window.partitionBy().orderBy(F.col("value").desc(), F.col("_pos"))
    return withpos.select(
        F.lit(name).alias("table"),
        "column",
        F.col("value").cast("bigint").alias("nulls"),
        (F.lit(100.0) * F.col("value") / rows).alias("percent"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def null_patterns(name: str, df: DataFrame) -> DataFrame:
    """Row count per combination of null columns (names in column order, comma separated)."""
    pattern = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns])
    return df.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table"), "pattern", "rows"
    )


def duplicate_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows (nulls equal) and the rows that repeat an earlier one."""
    per = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(name).alias("table"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint"),
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
    )


def quantity_sign_counts(feed: DataFrame) -> DataFrame:
    q = F.col("quantity")
    n = F.count(F.lit(1))
    return feed.agg(
        F.count_if(q < 0).alias("negative"),
        F.count_if(q == 0).alias("zero"),
        F.count_if(q > 0).alias("positive"),
        F.count_if(q.isNull()).alias("null"),
        (F.lit(100.0) * F.count_if(q == 0) / n).alias("zero_percent"),
        (F.lit(100.0) * F.count_if(q > 0) / n).alias("positive_percent"),
    )


PERCENTILES = (0, 1, 5, 10, 25, 50, 75, 90, 95, 99, 100)


def quantity_percentiles(feed: DataFrame, ps: tuple[int, ...] = PERCENTILES) -> DataFrame:
    q = exact_quantiles(feed, "quantity", {f"p{p}": p / 100 for p in ps})
    return q.unpivot([], [f"p{p}" for p in ps], "name", "value").select(
        F.substring("name", 2, 3).cast("int").alias("p"), F.col("value").cast("double")
    )


def quantity_histograms(feed: DataFrame) -> DataFrame:
    """Histograms of raw, log1p, clipped, clipped-positive and trimmed clipped quantity.

    One scan reduces the feed to checkpointed (value, count) pairs; every
    variant, and the 1st and 99th percentiles of the trimmed one, work on
    those pairs.
    """
    counts = cut_lineage(value_counts(feed, "quantity"))
    clipped = counts.groupBy(clip_at_zero("v").alias("v")).agg(F.sum("c").alias("c"))
    bounds = cumulative_counts(clipped).agg(
        F.struct(*quantile_aggs({"p1": 0.01, "p99": 0.99})).alias("b")
    ).scalar()
    p1, p99 = bounds["p1"], bounds["p99"]
    variants = [
        counts.withColumn("variant", F.lit("raw")),
        counts.where(F.col("v") > 0).select(F.log1p("v").alias("v"), "c", F.lit("log1p").alias("variant")),
        clipped.withColumn("variant", F.lit("clipped")),
        clipped.where(F.col("v") > 0).withColumn("variant", F.lit("clipped_positive")),
        clipped.where((F.col("v") >= p1) & (F.col("v") <= p99)).withColumn("variant", F.lit("clipped_trimmed")),
    ]
    bins = {"raw": 100, "log1p": 100, "clipped": 50, "clipped_positive": 50, "clipped_trimmed": 50}
    return histograms_from_counts(_union(variants), bins)


def quantity_density(feed: DataFrame, points: int = 200) -> DataFrame:
    clipped = feed.where(F.col("quantity").isNotNull()).select(clip_at_zero("quantity").alias("v"))
    return kernel_density(clipped, points, "clipped").unionByName(
        kernel_density(clipped.where(F.col("v") > 0), points, "clipped_positive")
    )


def quantity_box_stats(sales: DataFrame) -> DataFrame:
    """Box statistics of raw quantity per market and overall (market null).

    One scan reduces the rows to (market, quantity, count), null quantities
    included so markets without values still get a row; the per-market and
    overall statistics both read that checkpointed table.
    """
    cols = ["market", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"]
    all_counts = cut_lineage(
        sales.groupBy("market", F.col("quantity").cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c"))
    )
    counts = all_counts.where(F.col("v").isNotNull())
    markets = all_counts.select("market").distinct()
    per = markets.join(box_stats_from_counts(counts, ["market"]), "market", "left").fillna(0, ["n", "outliers"])
    overall = box_stats_from_counts(counts.groupBy("v").agg(F.sum("c").alias("c"))).withColumn(
        "market", F.lit(None).cast("string")
    )
    return per.select(*cols).unionByName(overall.select(*cols)).select(
        "market",
        F.col("n").cast("bigint"),
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("bigint"),
    )


def date_coverage(feed: DataFrame) -> DataFrame:
    return feed.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct(F.trunc("date", "month")).alias("months"),
        F.sort_array(F.collect_set(F.year("date"))).alias("years"),
    )


HIERARCHY_LEVELS = ("business_line_code", "sector", "business_line", "category", "structure", "product_code")


def hierarchy_cardinality(enriched: DataFrame) -> DataFrame:
    # Counting several columns repeats each row per column, so only distinct products take part.
    products = enriched.select(*HIERARCHY_LEVELS).distinct()
    one = products.agg(*[F.countDistinct(c).alias(c) for c in HIERARCHY_LEVELS])
    return one.unpivot([], list(HIERARCHY_LEVELS), "level", "distinct").select(
        "level", F.col("distinct").cast("bigint")
    )


SPARSITY_LEVELS = {"sku": ["market", "product_code"], "category": ["market", "category"], "brand": ["market", "brand"]}


def sparsity_report(enriched: DataFrame) -> DataFrame:
    """Expected versus present series-months per level, counted without building a grid."""
    # One scan: every count below needs only the distinct series-months.
    enriched = cut_lineage(enriched.select("market", "product_code", "category", "brand", "month").distinct())
    lo = enriched.agg(F.min("month")).scalar()
    hi = enriched.agg(F.max("month")).scalar()
    periods = (F.months_between(hi, lo) + 1).cast("bigint")
    parts = []
    for level, keys in SPARSITY_LEVELS.items():
        combos = enriched.select(*keys).distinct().agg(F.count(F.lit(1))).scalar()
        nonnull = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()
        actual = enriched.where(nonnull).select(*keys, "month").distinct().agg(F.count(F.lit(1))).scalar()
        expected = combos * periods
        parts.append(
            enriched.sparkSession.range(1).select(
                F.lit(level).alias("level"),
                combos.cast("bigint").alias("combinations"),
                periods.alias("periods"),
                expected.cast("bigint").alias("expected"),
                actual.cast("bigint").alias("actual"),
                (expected - actual).cast("bigint").alias("missing"),
                (F.lit(100.0) * safe_div(expected - actual, expected)).alias("missing_percent"),
                (F.lit(1.0) - safe_div(actual, expected)).alias("sparsity"),
            )
        )
    return _union(parts)


def zero_rate_by_dimension(enriched: DataFrame, dims: tuple[str, ...] = ("market", "category")) -> DataFrame:
    parts = []
    for dim in dims:
        per = (
            enriched.where(F.col(dim).isNotNull())
            .groupBy(F.col(dim).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("quantity") == 0).alias("zero_rows"))
            .withColumn("zero_rate", F.lit(100.0) * F.col("zero_rows") / F.col("rows"))
        )
        ranked = rank_all(per, "zero_rate", "value")
        parts.append(ranked.select(F.lit(dim).alias("dimension"), "value", "rows", "zero_rows", "zero_rate", "rank"))
    return _union(parts)


def sample_rows(df: DataFrame, n: int = 50000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, repeatable for a seed.

    The sample is the n rows with the smallest seeded hash of all their
    columns (ties by the columns themselves).  A histogram of the top 16
    hash bits, at most 65,536 rows, gives the smallest hash prefix that holds
    n rows; only rows up to that prefix are ranked, by the distributed
    running count, and the first n kept.  No task ever holds more than its
    range of the candidates, whatever n is.
    """
    cols = df.columns
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    # The shift is arithmetic, so prefixes keep the order of the signed hash.
    prefix = F.shiftright(F.col("_h"), 48)
    hist = hashed.groupBy(prefix.alias("_b")).agg(F.count(F.lit(1)).alias("_c"))
    # The histogram has at most 2^16 rows, so one ordered window over it is cheap.
    upto = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cut = hist.withColumn("_cum", F.sum("_c").over(upto)).where(F.col("_cum") >= n).agg(F.min("_b")).scalar()
    candidates = hashed.where(cut.isNull() | (prefix <= cut)).withColumn("_one", F.lit(1))
    order = [F.col("_h").asc(), *[F.col(c).asc_nulls_first() for c in cols]]
    ranked = global_running_sum(candidates, order, "_one", running="_pos", position="_p", total="_n")
    return ranked.where(F.col("_pos") <= n).select(*cols)


def key_overlap(sales_codes: DataFrame, master_codes: DataFrame) -> DataFrame:
    """Distinct codes only in sales, only in the master, and in both."""
    s = sales_codes.where(F.col("product_code").isNotNull()).select("product_code").distinct().withColumn("_s", F.lit(1))
    m = master_codes.where(F.col("product_code").isNotNull()).select("product_code").distinct().withColumn("_m", F.lit(1))
    both = s.join(m, "product_code", "full")
    side = (
        F.when(F.col("_s").isNotNull() & F.col("_m").isNotNull(), "both")
        .when(F.col("_s").isNotNull(), "sales_only")
        .otherwise("master_only")
    )
    counts = both.groupBy(side.alias("side")).agg(F.count(F.lit(1)).alias("codes"))
    sides = sales_codes.sparkSession.createDataFrame([("sales_only",), ("master_only",), ("both",)], "side string")
    return sides.join(counts, "side", "left").select("side", F.coalesce("codes", F.lit(0)).cast("bigint").alias("codes"))


def merge_quality(feed: DataFrame, master: DataFrame) -> DataFrame:
    """Rows before and after the left join to the master, counted without performing it.

    Each sales code contributes its row count times its master multiplicity
    (at least one), so the join is never materialised.
    """
    per_code = feed.groupBy("product_code").agg(F.count(F.lit(1)).alias("rows"))
    m = master.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("copies"), F.count_if(F.col("category").isNull()).alias("null_cat")
    )
    joined = per_code.join(m, "product_code", "left")
    return joined.agg(
        F.sum("rows").alias("rows_before"),
        F.sum(F.col("rows") * F.coalesce(F.col("copies"), F.lit(1))).alias("rows_after"),
        F.count_if(
            F.col("product_code").isNotNull() & (F.col("copies").isNull() | (F.col("null_cat") > 0))
        ).alias("products_without_category"),
    ).select(
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        F.col("products_without_category").cast("bigint"),
    )


def approx_market_cardinality(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct SKUs and series-months per market."""
    return sales.groupBy("market").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("product_code", rsd).alias("skus"),
        F.approx_count_distinct(F.xxhash64("product_code", "month"), rsd).alias("series_months"),
    )


def approx_quantity_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna sketches of the median, 90th and 99th percentile per market."""
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], accuracy)
    return (
        sales.where(F.col("quantity").isNotNull())
        .groupBy("market")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("market", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def late_arrival_profile(feed: DataFrame) -> DataFrame:
    """Rows and quantity per sales month and months between it and the load month."""
    sales = feed.where(F.col("market").isNotNull() & F.col("product_code").isNotNull()).select(
        F.trunc("date", "month").alias("month"), "quantity", "loaded_at"
    )
    lag = (
        12 * (F.year("loaded_at") - F.year("month")) + F.month("loaded_at") - F.month("month")
    ).cast("int")
    per = sales.groupBy("month", lag.alias("lag_months")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("quantity")
    )
    w = Window.partitionBy("month")
    return per.select(
        "month", "lag_months", "rows", "quantity", (F.col("rows") / F.sum("rows").over(w)).alias("share_of_month")
    )


def latest_per_series(sales: DataFrame) -> DataFrame:
    """Latest month and latest non-null monthly quantity per (market, product) series."""
    per = sales.groupBy("market", "product_code", "month").agg(
        F.sum("quantity").alias("q"), F.count("quantity").alias("nn")
    )
    has = F.when(F.col("nn") > 0, F.col("month"))
    return per.groupBy("market", "product_code").agg(
        F.max("month").alias("last_month"),
        F.max(has).alias("last_value_month"),
        F.max_by("q", has).alias("last_value"),
    )


__all__ = [
    "table_overview",
    "column_profile",
    "distinct_counts",
    "missing_values",
    "null_patterns",
    "duplicate_rows",
    "quantity_sign_counts",
    "quantity_percentiles",
    "quantity_histograms",
    "quantity_density",
    "quantity_box_stats",
    "date_coverage",
    "hierarchy_cardinality",
    "sparsity_report",
    "zero_rate_by_dimension",
    "sample_rows",
    "key_overlap",
    "merge_quality",
    "approx_market_cardinality",
    "approx_quantity_quantiles",
    "late_arrival_profile",
    "latest_per_series",
    "value_counts",
    "cumulative_counts",
    "quantile_aggs",
]
