"""Named backtest, ensemble and forecast jobs.

The ensemble of a level is trained once for its input files; the jobs below
report on that run (folds, out-of-fold rows, scores, weights, blends) or extend
it (refit and recursive forecast).  Its results stay in the output folder, so a
stopped job goes on where it ended if ``salesforge.output.dir`` names a lasting one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesforge.config import DEFAULT_CONFIG, ForecastConfig
from salesforge.models import ensemble as EN
from salesforge.models.recursive import history_state, linear_rule_forecast
from salesforge.operators.demand import split_by_recent_sales
from salesforge.operators.metrics import accuracy_by_segment, pooled_rwmape
from salesforge.operators.panel import CATEGORY_KEYS, PRODUCT_KEYS, product_panel
from salesforge.operators.routing import route_template
from salesforge.plans import lifecycle, reports, scoring
from salesforge.plans.reports import load_enriched, load_sales
from salesforge.session import output_root
from salesforge.sources.finished import inputs_digest
from salesforge.sources.sinks import write_forecast
from salesforge.sources.tables import read_actuals, read_product_master, read_template
from salesforge.sources.ingest import job_dir
from salesforge.functions.columns import series_code

MEMBER_COLUMNS = ["unique_code", "date", "actual", "prediction"]
FORECAST_FILE_SCHEMA = "ID bigint, unique_code string, date date, quantity double"


def _asked(spark: SparkSession, tables_dir: str, level: str, item: str) -> DataFrame:
    """The series of one level that the template names."""
    return route_template(read_template(spark, tables_dir)).where(F.col("level") == level).select("market", F.col("item").alias(item))


def _run(spark: SparkSession, tables_dir: str, level: str, cfg: ForecastConfig = DEFAULT_CONFIG) -> EN.LevelRun:
    """The ensemble run of one level on the tables as they are now."""
    inputs = [f"{tables_dir}/{name}.parquet" for name in ("sales_feed", "product_master", "forecast_template")]
    settings = uuid.uuid5(uuid.NAMESPACE_URL, repr((cfg, EN.members_for(level)))).hex
    folder = f"{output_root(spark)}/ensemble-{level}/{inputs_digest(spark, inputs)}-{settings}"
    if level == "product":
        return EN.level_run(level, lambda: EN.product_frame(load_sales(spark, tables_dir), read_product_master(spark, tables_dir), cfg), PRODUCT_KEYS, folder, cfg)
    return EN.level_run(level, lambda: EN.category_frame(load_enriched(spark, tables_dir), cfg), CATEGORY_KEYS, folder, cfg)


def _runs(spark: SparkSession, tables_dir: str) -> list[EN.LevelRun]:
    return [EN.backtested(_run(spark, tables_dir, level)) for level in ("product", "category")]


def out_of_fold_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member's backtest predictions with actuals, both levels."""
    runs = _runs(spark, tables_dir)
    return runs[0].oof.unionByName(runs[1].oof).drop("best_round", "failed")


def cross_validation_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled rWMAPE per level, fold and member, with the early-stopping round."""
    return EN.scores_frame(spark, _runs(spark, tables_dir)).select("level", "fold", "member", "rows", "score", "best_round")


def ensemble_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member weights per level and the boosting rounds of the final refit."""
    return EN.weights_frame(spark, _runs(spark, tables_dir))


def ensemble_blend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted blend of the newest fold's member predictions and its pooled score per level."""
    parts = []
    for run in _runs(spark, tables_dir):
        newest = max(r["fold"] for r in run.scores)
        names = [s.name for s in run.specs]
        wide = (
            run.oof.where(F.col("fold") == newest)
            .groupBy("level", "unique_code", "date", "actual")
            .pivot("member", names)
            .agg(F.first("prediction"))
            .withColumnsRenamed({n: f"p_{n}" for n in names})
        )
        blended = wide.withColumn("blend", EN.blend_column(run.weights))
        score = pooled_rwmape(blended, [], "actual", "blend").select("rwmape").scalar()
        parts.append(blended.select("level", "unique_code", "date", "actual", "blend", score.alias("level_score")))
    return parts[0].unionByName(parts[1])


def ensemble_strategy_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest scores of the weighted blend and of the plain mean, to choose ``ForecastConfig.blending``."""
    parts = []
    for run in _runs(spark, tables_dir):
        kept = F.create_map(*[F.lit(x) for name, w in run.weights.items() for x in (name, w if w > EN.WEIGHT_FLOOR else 0.0)])
        blends = {"weighted_average": F.sum(kept[F.col("member")] * F.col("prediction")), "mean": F.avg("prediction")}
        rows = run.oof.groupBy("level", "fold", "unique_code", "date", "actual").agg(*[F.greatest(b, F.lit(0.0)).alias(name) for name, b in blends.items()])
        parts.append(rows.unpivot(["level", "fold", "actual"], list(blends), "strategy", "blend"))
    scores = pooled_rwmape(parts[0].unionByName(parts[1]), ["level", "fold", "strategy"], "actual", "blend")
    return scores.select("level", "fold", "strategy", "rows", F.col("rwmape").alias("score"))


def tweedie_boosting_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweedie boosted trees in their three settings on the newest fold."""
    product, category = (_run(spark, tables_dir, level) for level in ("product", "category"))
    settings = [
        (product, "tweedie_boosting", "product_rate0.03_leaves31"),
        (product, "tweedie_boosting_deep", "product_rate0.05_depth8"),
        (category, "tweedie_boosting", "category_rate0.05_leaves63"),
    ]
    parts = [EN.newest_fold(run, member).select(F.lit(name).alias("setting"), *MEMBER_COLUMNS) for run, member, name in settings]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def categorical_boosting_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweedie boosting that splits on sets of brands and factories, product level, newest fold."""
    return EN.newest_fold(_run(spark, tables_dir, "product"), "categorical_boosting").select(*MEMBER_COLUMNS)


def squared_boosting_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosting under squared loss on the newest fold of the category level."""
    return EN.newest_fold(_run(spark, tables_dir, "category"), "squared_boosting").select(*MEMBER_COLUMNS)


def random_forest_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest on the newest fold of the product level."""
    return EN.newest_fold(_run(spark, tables_dir, "product"), "random_forest").select(*MEMBER_COLUMNS)


def robust_linear_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust linear regression on the newest fold of both levels."""
    parts = [EN.newest_fold(_run(spark, tables_dir, level), "robust_linear") for level in ("product", "category")]
    return parts[0].unionByName(parts[1]).select("level", *MEMBER_COLUMNS)


def _fill(template_rows: DataFrame, forecasts: DataFrame, item_col: str) -> DataFrame:
    f = forecasts.select("market", F.col(item_col).alias("item"), "date", F.col("quantity").alias("_q"))
    return template_rows.join(f, ["market", "item", "date"], "left").select(
        "ID", "unique_code", "date", F.coalesce("_q", F.lit(0.0)).alias("quantity")
    )


def product_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recursive product forecasts for every product row of the template (0 where none)."""
    forecasts = EN.forecasted(_run(spark, tables_dir, "product"), _asked(spark, tables_dir, "product", "product_code"))
    rows = route_template(read_template(spark, tables_dir)).where(F.col("level") == "product")
    return _fill(rows, forecasts, "product_code")


def category_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recursive category forecasts for every category row of the template (0 where none)."""
    forecasts = EN.forecasted(_run(spark, tables_dir, "category"), _asked(spark, tables_dir, "category", "category"))
    rows = route_template(read_template(spark, tables_dir)).where(F.col("level") == "category")
    return _fill(rows, forecasts, "category")


def top_down_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category forecasts split over the category's products, so that both levels agree."""
    rows = category_forecast(spark, tables_dir).select("ID", "quantity").join(route_template(read_template(spark, tables_dir)), "ID")
    rows = rows.select("ID", "market", F.col("item").alias("category"), "date", "quantity")
    return split_by_recent_sales(rows, load_sales(spark, tables_dir), read_product_master(spark, tables_dir))


def forecast_accuracy_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the ensemble beats the naive benchmarks: by lifecycle stage, demand pattern and ABC class."""
    segments = {
        "lifecycle_stage": lifecycle.lifecycle_stage(spark, tables_dir).select("product_code", F.col("lifecycle_stage").alias("segment")),
        "demand_pattern": lifecycle.demand_pattern(spark, tables_dir).select("product_code", F.col("demand_pattern").alias("segment")),
        "abc_class": reports.abc_classification(spark, tables_dir).select("product_code", F.col("ABC_class").alias("segment")),
    }
    naive = scoring.naive_forecasts(spark, tables_dir).select("ID", "last_value", "seasonal_naive")
    forecasts = product_forecast(spark, tables_dir).select("ID", F.col("quantity").alias("ensemble")).join(naive, "ID")
    scores = accuracy_by_segment(forecasts, ["ensemble", "last_value", "seasonal_naive"], read_actuals(spark, tables_dir), segments)
    wins = F.col("ensemble_rwmape") < F.least("last_value_rwmape", "seasonal_naive_rwmape")
    return scores.select("*", wins.alias("ensemble_wins"))


def forecast_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both levels end to end, written as the headed forecast file ordered by ID."""
    filled = product_forecast(spark, tables_dir).unionByName(category_forecast(spark, tables_dir))
    path = f"{job_dir(spark, 'forecast_run', tables_dir)}/forecast"
    write_forecast(filled, path)
    return spark.read.option("header", "true").schema(FORECAST_FILE_SCHEMA).csv(path)


def recursive_forecast_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve recursive months per product series with the fixed rule 0.5·lag_1 + 0.25·roll_mean_3 + 0.25·lag_12."""
    panel = product_panel(load_sales(spark, tables_dir))
    state = history_state(panel, ["market", "product_code"])
    out = linear_rule_forecast(state, ["market", "product_code"])
    return out.select("market", "product_code", series_code("market", "product_code").alias("unique_code"), "date", "quantity")


