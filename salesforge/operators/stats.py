"""Time-series and statistical tests, keyed so any number of series run at once.

Series are long frames ``(key, date, x)``.  Decomposition and autocorrelation
are window and aggregate expressions per key.  The partial autocorrelation
runs the Durbin-Levinson recursion over each key's 13 autocorrelations as an
array aggregate.  The Kruskal-Wallis statistic comes from value counts and
mid-ranks, and its chi-square tail is a closed-form expression.  Nothing
leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.operators.ranking import global_running_sum, top_k
from salesforge.session import cut_lineage


_ALL = "\u0000all"


def seasonal_decompose(series: DataFrame, key: str = "market", period: int = 12) -> DataFrame:
    """Multiplicative decomposition with a centred 2×12 moving-average trend.

    A series is eligible when every value is positive and it spans at least
    two periods; other series get null components.  A null key (the
    all-markets series) is its own series.
    """
    half = period // 2
    tagged = series.withColumn(key, F.coalesce(F.col(key), F.lit(_ALL)))
    w = Window.partitionBy(key).orderBy("date")
    whole = Window.partitionBy(key)
    x = F.col("x")
    centred = w.rowsBetween(-half, half)
    trend = F.when(
        F.count(x).over(centred) == 2 * half + 1,
        (F.sum(x).over(centred) - 0.5 * F.lag(x, half).over(w) - 0.5 * F.lead(x, half).over(w)) / period,
    )
    eligible = (F.min(x).over(whole) > 0) & (F.count(x).over(whole) >= 2 * period)
    base = tagged.select(key, "date", "x", F.when(eligible, trend).alias("trend"), eligible.alias("_ok"))
    raw = (
        base.where(F.col("trend").isNotNull())
        .groupBy(key, F.month("date").alias("_m"))
        .agg(F.avg(x / F.col("trend")).alias("_raw"))
    )
    scaled = raw.withColumn("seasonal", F.col("_raw") / F.avg("_raw").over(Window.partitionBy(key)))
    joined = base.withColumn("_m", F.month("date")).join(scaled.select(key, "_m", "seasonal"), [key, "_m"], "left")
    return joined.select(
        F.when(F.col(key) != _ALL, F.col(key)).alias(key),
        "date",
        "x",
        "trend",
        F.when(F.col("_ok"), F.col("seasonal")).alias("seasonal"),
        F.when(F.col("_ok"), x / (F.col("trend") * F.col("seasonal"))).alias("residual"),
    )


def acf(series: DataFrame, key: str = "market", lags: int = 12) -> DataFrame:
    """Autocorrelations r_0..r_lags per key with the Bartlett 95% band."""
    arr = acf_arrays(series, key, lags)
    rows = arr.select(key, "n", "r", F.posexplode("r").alias("lag", "acf"))
    cum_sq = F.aggregate(
        F.slice("r", 2, F.greatest(F.col("lag") - 1, F.lit(1))),
        F.lit(0.0),
        lambda acc, v: acc + v * v,
    )
    band = F.when(
        (F.col("lag") >= 1) & F.col("acf").isNotNull(),
        1.96 * F.sqrt((1 + 2 * F.when(F.col("lag") > 1, cum_sq).otherwise(F.lit(0.0))) / F.col("n")),
    )
    return rows.select(key, F.col("lag").cast("int"), "acf", band.alias("band"))


def acf_arrays(series: DataFrame, key: str = "market", lags: int = 12) -> DataFrame:
    w = Window.partitionBy(key).orderBy("date")
    d = F.col("x") - F.avg("x").over(Window.partitionBy(key))
    centred = series.select(key, "date", d.alias("d"))
    prods = centred.select(key, *[(F.col("d") * F.lag("d", k).over(w)).alias(f"p{k}") for k in range(lags + 1)])
    sums = prods.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"p{k}").alias(f"s{k}") for k in range(lags + 1)])
    r = [F.when(F.col("s0") > 0, F.col(f"s{k}") / F.col("s0")) for k in range(lags + 1)]
    return sums.select(key, "n", F.array(*r).alias("r"))


def durbin_levinson_column(r: Column, lags: int) -> Column:
    """Partial autocorrelations 0..lags from the autocorrelations ``r`` (Yule-Walker), as one expression.

    Durbin-Levinson recursion: φ_kk = (r_k − Σ_{j<k} φ_j·r_{k−j}) / (1 − Σ_{j<k} φ_j·r_j)
    and φ_j ← φ_j − φ_kk·φ_{k−j} for j < k.  The coefficient array and the
    output so far are the state of an array aggregate over k = 1..lags, so it
    runs in the JVM.  A null or NaN autocorrelation gives a null result; a
    zero denominator gives null from that lag on.
    """
    zeros = F.array_repeat(F.lit(0.0), lags + 1)
    start = F.struct(zeros.alias("phi"), F.array(F.lit(1.0)).alias("out"))
    positions = F.sequence(F.lit(0), F.lit(lags))

    def step(acc, k):
        phi = acc["phi"]
        before = F.filter(F.sequence(F.lit(1), k), lambda j: j < k)
        num = F.get(r, k) - F.aggregate(before, F.lit(0.0), lambda t, j: t + F.get(phi, j) * F.get(r, k - j))
        den = F.lit(1.0) - F.aggregate(before, F.lit(0.0), lambda t, j: t + F.get(phi, j) * F.get(r, j))
        pk = F.when(den != 0, num / den)
        updated = F.transform(
            positions,
            lambda i: F.when(i == k, pk)
            .when((i >= 1) & (i < k), F.get(phi, i) - pk * F.get(phi, k - i))
            .otherwise(F.get(phi, i)),
        )
        return F.struct(updated.alias("phi"), F.concat(acc["out"], F.array(pk)).alias("out"))

    steps = F.sequence(F.lit(1), F.lit(lags)) if lags >= 1 else F.array().cast("array<int>")
    result = F.aggregate(steps, start, step, lambda acc: acc["out"])
    bad = F.exists(r, lambda x: x.isNull() | F.isnan(x))
    return F.when(r.isNull() | bad, F.lit(None)).otherwise(result)


def pacf(series: DataFrame, key: str = "market", lags: int = 12) -> DataFrame:
    """Partial autocorrelations 0..lags per key with the ±1.96/√n band."""
    arr = acf_arrays(series, key, lags).withColumn("p", durbin_levinson_column(F.col("r"), lags))
    rows = arr.select(key, "n", F.posexplode_outer("p").alias("lag", "pacf"))
    rows = rows.where(F.col("lag").isNotNull()).unionByName(
        arr.where(F.col("p").isNull()).select(key, "n", F.explode(F.sequence(F.lit(0), F.lit(lags))).alias("lag"), F.lit(None).cast("double").alias("pacf"))
    )
    band = F.when((F.col("lag") >= 1) & F.col("pacf").isNotNull(), 1.96 / F.sqrt(F.col("n")))
    pac = F.when(F.col("pacf").isNaN(), F.lit(None)).otherwise(F.col("pacf"))
    return rows.select(key, F.col("lag").cast("int"), pac.alias("pacf"), band.alias("band"))


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution with whole degrees of freedom."""
    if x is None or df is None or df <= 0 or math.isnan(x):
        return float("nan")
    if x <= 0:
        return 1.0
    if df % 2 == 0:
        term = math.exp(-x / 2)
        total = term
        for i in range(1, df // 2):
            term *= (x / 2) / i
            total += term
        return min(1.0, total)
    total = math.erfc(math.sqrt(x / 2))
    term = math.sqrt(2 * x / math.pi) * math.exp(-x / 2)
    for i in range(1, (df - 1) // 2 + 1):
        total += term
        term *= x / (2 * i + 1)
    return min(1.0, total)


def _erfc(z):
    """Complementary error function for z >= 0 (Chebyshev fit, fractional error < 1.2e-7)."""
    t = 1.0 / (1.0 + 0.5 * z)
    # Coefficients of the published rational Chebyshev approximation, in order.
    coeffs = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
              0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = F.lit(c) + t * poly
    return t * F.exp(-z * z + poly)


def chi2_sf_column(x, df):
    """Chi-square upper tail as a Spark expression, for whole degrees of freedom.

    Even df: e^(−x/2)·Σ_{i<df/2} (x/2)^i/i!.  Odd df: erfc(√(x/2)) plus
    √(2x/π)·e^(−x/2) times a finite series; both sums are array aggregates.
    """
    half = F.floor(df / 2).cast("int")
    empty = F.array().cast("array<int>")
    even_steps = F.when(half > 1, F.sequence(F.lit(1), half - 1)).otherwise(empty)
    even = F.exp(-x / 2) * F.aggregate(
        even_steps,
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda acc, i: F.struct(
            (acc["term"] * (x / 2) / i).alias("term"), (acc["total"] + acc["term"] * (x / 2) / i).alias("total")
        ),
        lambda acc: acc["total"],
    )
    odd_steps = F.when(half > 0, F.sequence(F.lit(1), half)).otherwise(empty)
    series = F.aggregate(
        odd_steps,
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda acc, i: F.struct((acc["term"] * x / (2 * i + 1)).alias("term"), (acc["total"] + acc["term"]).alias("total")),
        lambda acc: acc["total"],
    )
    odd = _erfc(F.sqrt(x / 2)) + F.sqrt(2 * x / math.pi) * F.exp(-x / 2) * series
    value = F.when(df % 2 == 0, even).otherwise(odd)
    return F.when(df <= 0, F.lit(None)).when(x <= 0, F.lit(1.0)).otherwise(F.least(value, F.lit(1.0)))


def kruskal_from_counts(counts: DataFrame, group: str) -> DataFrame:
    """H statistic with tie correction and its chi-square p-value from ``(v, group, c)`` counts.

    The mid-rank of a value is the count of smaller values plus (ties + 1) / 2,
    taken from a running count over the distinct values in order.
    """
    ties = counts.groupBy("v").agg(F.sum("c").alias("t"))
    ranked = global_running_sum(ties, [F.col("v").asc()], "t", running="cum", total="N")
    ranked = ranked.withColumn("mid", F.col("cum") - F.col("t") + (F.col("t") + 1) / 2.0)
    per_group = counts.join(ranked.select("v", "mid"), "v").groupBy(group).agg(
        F.sum("c").alias("n_g"), F.sum(F.col("c") * F.col("mid")).alias("R_g")
    )
    n_all = ranked.agg(F.max("N")).scalar().cast("double")
    tie_sum = ranked.agg(F.sum(F.pow(F.col("t"), 3) - F.col("t"))).scalar()
    stat = per_group.agg(F.count(F.lit(1)).alias("groups"), F.sum(F.pow("R_g", 2) / F.col("n_g")).alias("_s"))
    h_raw = F.lit(12.0) / (n_all * (n_all + 1)) * F.col("_s") - 3 * (n_all + 1)
    corr = F.lit(1.0) - tie_sum / (F.pow(n_all, 3) - n_all)
    h = F.when(corr > 0, h_raw / corr)
    out = stat.select(F.col("groups").cast("int"), n_all.cast("bigint").alias("n"), h.alias("h"))
    return out.withColumn("p_value", chi2_sf_column(F.col("h"), F.col("groups") - 1)).withColumn(
        "significant", F.col("p_value") < 0.05
    )


def kruskal_wallis(values: DataFrame, group: str, value: str = "quantity") -> DataFrame:
    """Kruskal-Wallis across the values of ``group`` over non-null ``value`` rows."""
    counts = values.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("v"), group).agg(
        F.count(F.lit(1)).alias("c")
    )
    return kruskal_from_counts(cut_lineage(counts), group)


def kruskal_top_groups(enriched: DataFrame, dims: tuple[str, ...] = ("market", "category"), k: int = 10) -> DataFrame:
    """Kruskal-Wallis across the k largest values of each dimension.

    One scan reduces the rows of every dimension to (dimension, value,
    quantity, count); totals for the top-k choice and the test itself both
    read that small checkpointed table.
    """
    tagged = enriched.select(
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("dim"), F.col(d).alias("value"), F.col("quantity").alias("v")) for d in dims])
        ).alias("r")
    ).select("r.*")
    counts = cut_lineage(
        tagged.where(F.col("value").isNotNull() & F.col("v").isNotNull())
        .groupBy("dim", "value", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    parts = []
    for dim in dims:
        mine = counts.where(F.col("dim") == dim)
        totals = mine.groupBy("value").agg(F.sum(F.col("v") * F.col("c")).alias("total"))
        top = top_k(totals, "total", "value", k).select("value")
        sample = mine.join(F.broadcast(top), "value", "left_semi").select("v", "value", "c")
        parts.append(kruskal_from_counts(sample, "value").select(F.lit(dim).alias("dimension"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
