"""Forecast metrics: pooled and grouped rWMAPE, the normalised score, alignment checks.

rWMAPE = (Σ|y − p| + λ·|Σy − Σp|) ÷ (Σ|y| + γ·Σ|p| + ε).  The grouped form is
the unweighted mean of the per-series value; a series whose actuals are all
zero is skipped when its forecasts are all zero too and scores 1.0 otherwise.
Everything is a grouped aggregate, so any number of entries score in one job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.config import BASELINE_GROUP_RWMAPE, RWMAPE_EPS, RWMAPE_GAMMA, RWMAPE_LAMBDA
from salesforge.functions.columns import item_of_code, level_of_code, market_of_code
from salesforge.operators.ranking import global_running_sum
from salesforge.session import cut_lineage


def rwmape_terms(actual: str = "y", pred: str = "p") -> list[Column]:
    y, p = F.col(actual), F.col(pred)
    return [
        F.sum(F.abs(y - p)).alias("_sae"),
        F.sum(y).alias("_sy"),
        F.sum(p).alias("_sp"),
        F.sum(F.abs(y)).alias("_say"),
        F.sum(F.abs(p)).alias("_sap"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(y != 0).alias("_nzy"),
        F.count_if(p != 0).alias("_nzp"),
    ]


def rwmape_value(gamma: float = RWMAPE_GAMMA, lam: float = RWMAPE_LAMBDA, eps: float = RWMAPE_EPS) -> Column:
    num = F.col("_sae") + F.lit(lam) * F.abs(F.col("_sy") - F.col("_sp"))
    den = F.col("_say") + F.lit(gamma) * F.col("_sap") + F.lit(eps)
    return num / den


def pooled_rwmape(pairs: DataFrame, by: list[str], actual: str = "y", pred: str = "p") -> DataFrame:
    """One rWMAPE per ``by`` group over all its rows, with the row count."""
    return pairs.groupBy(*by).agg(*rwmape_terms(actual, pred)).select(
        *by, F.col("_rows").alias("rows"), rwmape_value().alias("rwmape")
    )


def group_values(pairs: DataFrame, by: list[str], group: str = "unique_code", actual: str = "y", pred: str = "p") -> DataFrame:
    """Per (by…, group) rWMAPE with the zero rules; skipped groups have a null value."""
    g = pairs.groupBy(*by, group).agg(*rwmape_terms(actual, pred))
    all_zero_y = F.col("_nzy") == 0
    all_zero_p = F.col("_nzp") == 0
    value = F.when(all_zero_y & all_zero_p, F.lit(None).cast("double")).when(all_zero_y, F.lit(1.0)).otherwise(rwmape_value())
    return g.select(*by, group, value.alias("value"))


def group_rwmape(pairs: DataFrame, by: list[str], group: str = "unique_code", actual: str = "y", pred: str = "p") -> DataFrame:
    """Unweighted mean of the per-series values per ``by`` group (0.0 if none scored)."""
    vals = group_values(pairs, by, group, actual, pred)
    return vals.groupBy(*by).agg(
        F.count("value").alias("groups"), F.coalesce(F.avg("value"), F.lit(0.0)).alias("group_rwmape")
    )


def normalised_score(g: Column, baseline: float = BASELINE_GROUP_RWMAPE, eps: float = RWMAPE_EPS) -> Column:
    return F.lit(baseline) / (g + F.lit(eps))


def pair_with_actuals(forecasts: DataFrame, actuals: DataFrame, pred: str = "quantity") -> DataFrame:
    """Inner pairing by ID; nulls on either side count as 0."""
    a = actuals.select("ID", "unique_code", F.coalesce(F.col("quantity"), F.lit(0.0)).alias("y"))
    if "unique_code" in forecasts.columns:
        forecasts = forecasts.drop("unique_code")
    return forecasts.join(a, "ID", "inner").withColumn("p", F.coalesce(F.col(pred).cast("double"), F.lit(0.0)))


def pair_by_order(forecasts: DataFrame, actuals: DataFrame, order: list[str], pred: str = "quantity") -> DataFrame:
    """Pairs rows without a common ID by their place in ``order``, which both sides must have.

    ``order`` should leave no ties.  Sides of different length raise a
    ValueError; nulls count as 0.
    """

    sizes = forecasts.count(), actuals.count()
    if sizes[0] != sizes[1]:
        raise ValueError(f"{sizes[0]} forecasts cannot be paired in order with {sizes[1]} actuals")

    def placed(rows: DataFrame, *columns: Column | str) -> DataFrame:
        ranked = global_running_sum(rows.withColumn("_one", F.lit(1)), [F.col(c).asc_nulls_first() for c in order], "_one", position="_place")
        return ranked.select("_place", *columns)

    p = placed(forecasts, F.coalesce(F.col(pred).cast("double"), F.lit(0.0)).alias("p"))
    y = placed(actuals, "unique_code", F.coalesce(F.col("quantity"), F.lit(0.0)).alias("y"))
    return y.join(p, "_place").drop("_place")


def score_by_row_order(submissions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Scores each entry by pairing its rows with the actuals in order of ID, as for files without IDs.

    Rows with unknown IDs are not part of a file.  A file of the wrong length is not valid
    and has no score.  Equal IDs are ordered by quantity, null first.
    """
    known = submissions.join(actuals.select("ID").distinct(), "ID", "left_semi").select("submission_id", "ID", "quantity", F.lit(1).alias("_one"))
    order = [F.col("submission_id"), F.col("ID"), F.col("quantity").asc_nulls_first()]
    placed = global_running_sum(known, order, "_one", position="_place")
    # one row per entry; a window over so few rows is cheap
    sizes = submissions.groupBy("submission_id").agg(F.lit(0).alias("_none")).join(known.groupBy("submission_id").count(), "submission_id", "left")
    sizes = sizes.select("submission_id", F.coalesce("count", F.lit(0)).alias("forecast_rows"), actuals.agg(F.count("*")).scalar().alias("actual_rows"))
    before = F.sum("forecast_rows").over(Window.orderBy("submission_id")) - F.col("forecast_rows")
    files = cut_lineage(sizes.select("*", before.alias("_before"), (F.col("forecast_rows") == F.col("actual_rows")).alias("valid")))
    solution = global_running_sum(actuals.select("ID", "unique_code", F.coalesce("quantity", F.lit(0.0)).alias("y"), F.lit(1).alias("_one")), [F.col("ID")], "_one", position="_place")
    rows = placed.join(files.where("valid"), "submission_id").select("submission_id", (F.col("_place") - F.col("_before")).alias("_place"), F.coalesce("quantity", F.lit(0.0)).alias("p"))
    scores = group_rwmape(rows.join(solution.select("_place", "unique_code", "y"), "_place"), ["submission_id"])
    return files.join(scores, "submission_id", "left").select(
        "submission_id", "valid", "forecast_rows", "actual_rows", "group_rwmape", normalised_score(F.col("group_rwmape")).alias("score")
    )


def repeated_entries(submissions: DataFrame) -> DataFrame:
    """Per submission: whether any ID occurs twice, and the number of such IDs."""
    per_id = submissions.groupBy("submission_id", "ID").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("submission_id").agg(
        F.count_if(F.col("_n") > 1).alias("duplicate_ids"), F.count(F.lit(1)).alias("_distinct_ids")
    )


def submission_leaderboard(submissions: DataFrame, actuals: DataFrame) -> DataFrame:
    dup = repeated_entries(submissions)
    pairs = pair_with_actuals(submissions, actuals)
    matched = pairs.groupBy("submission_id").agg(F.count(F.lit(1)).alias("matched_rows"))
    scores = group_rwmape(pairs, ["submission_id"])
    out = dup.join(matched, "submission_id", "left").join(scores, "submission_id", "left")
    valid = F.col("duplicate_ids") == 0
    g = F.when(valid, F.coalesce(F.col("group_rwmape"), F.lit(0.0)))
    return out.select(
        "submission_id",
        valid.alias("valid"),
        F.coalesce("matched_rows", F.lit(0)).cast("bigint").alias("matched_rows"),
        g.alias("group_rwmape"),
        normalised_score(g).alias("score"),
    )


def valid_pairs(submissions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Pairs of the entries whose IDs never repeat."""
    ok = repeated_entries(submissions).where(F.col("duplicate_ids") == 0).select("submission_id")
    return pair_with_actuals(submissions.join(ok, "submission_id", "left_semi"), actuals)


def rwmape_by_market(submissions: DataFrame, actuals: DataFrame) -> DataFrame:
    pairs = valid_pairs(submissions, actuals).withColumn("market", market_of_code("unique_code"))
    per = pooled_rwmape(pairs, ["submission_id", "market"])
    overall = pooled_rwmape(pairs, ["submission_id"]).withColumn("market", F.lit(None).cast("string"))
    cols = ["submission_id", "market", F.col("rows").cast("bigint").alias("rows"), "rwmape"]
    return per.select(*cols).unionByName(overall.select(*cols))


def score_by_level(submissions: DataFrame, actuals: DataFrame) -> DataFrame:
    pairs = valid_pairs(submissions, actuals).withColumn("level", level_of_code("unique_code"))
    return group_rwmape(pairs, ["submission_id", "level"]).select(
        "submission_id", "level", F.col("groups").cast("bigint"), "group_rwmape"
    )


def alignment_check(submissions: DataFrame, actuals: DataFrame) -> DataFrame:
    actual_ids = actuals.select("ID").distinct().withColumn("_known", F.lit(True))
    n_actual = actual_ids.agg(F.count(F.lit(1))).scalar()
    actuals_repeat = actuals.groupBy("ID").count().where(F.col("count") > 1).agg(F.count(F.lit(1))).scalar()
    per_id = submissions.groupBy("submission_id", "ID").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("quantity").isNull()).alias("_nulls")
    )
    tagged = per_id.join(actual_ids, "ID", "left")
    agg = tagged.groupBy("submission_id").agg(
        F.sum("_n").alias("rows"),
        F.count_if(F.col("_n") > 1).alias("duplicate_ids"),
        F.count_if(F.col("_known").isNotNull()).alias("_present"),
        F.count_if(F.col("_known").isNull()).alias("unknown_ids"),
        F.sum("_nulls").alias("null_predictions"),
    )
    missing = n_actual - F.col("_present")
    aligned = (F.col("duplicate_ids") == 0) & (missing == 0) & (F.col("unknown_ids") == 0) & (actuals_repeat == 0)
    return agg.select(
        "submission_id",
        F.col("rows").cast("bigint"),
        F.col("duplicate_ids").cast("bigint"),
        missing.cast("bigint").alias("missing_ids"),
        F.col("unknown_ids").cast("bigint"),
        F.col("null_predictions").cast("bigint"),
        aligned.alias("aligned"),
    )


def accuracy_by_segment(forecasts: DataFrame, methods: list[str], actuals: DataFrame, segments: dict[str, DataFrame]) -> DataFrame:
    """Mean series rWMAPE of several methods per product segment.

    ``forecasts`` holds one column per method; ``segments`` maps a type to its
    (product_code, segment) rows.  Products without a row form the type's null
    segment.  Each series is scored once, before it meets its segments.
    """
    products = actuals.where(level_of_code("unique_code") == "product")
    values = group_values(pair_with_actuals(forecasts.unpivot(["ID"], methods, "method", "quantity"), products), ["method"])
    scored = values.groupBy("unique_code").pivot("method", methods).agg(F.first("value"))
    kinds = F.explode(F.array(*map(F.lit, segments))).alias("segment_type")
    series = scored.select("*", item_of_code("unique_code").alias("product_code"), kinds)
    rows = reduce(DataFrame.unionByName, [s.select(F.lit(kind).alias("segment_type"), "product_code", "segment").distinct() for kind, s in segments.items()])
    means = [F.coalesce(F.avg(m), F.lit(0.0)).alias(f"{m}_rwmape") for m in methods]
    return series.join(rows, ["segment_type", "product_code"], "left").groupBy("segment_type", "segment").agg(F.count("*").alias("series"), *means)
