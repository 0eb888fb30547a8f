"""Backtest, weight, refit and recursively forecast the member ensemble of one level.

Every member is fitted on each expanding-window fold (fresh fit, seed 42 + fold).  The
pooled rWMAPE of its validation rows gives its weight.  Then the members learn from all
history and forecast twelve months, each month from the one before.

The fits of a level share one stored frame and its bins.  Results are stored per input
files and settings: a run that was stopped goes on with the first missing fit, and the
reports on a run don't fit anything again.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesforge.config import DEFAULT_CONFIG, ForecastConfig
from salesforge.functions.columns import series_code
from salesforge.models.boosting import Binning, fit_binning, with_categories
from salesforge.models.members import CATEGORICAL, FittedMember, MemberSpec, features_for, fit_member, members_for
from salesforge.models.recursive import history_state, recursive_forecast, restrict_history
from salesforge.operators.features import category_series_features, engineer_features, label_codes
from salesforge.operators.metrics import pooled_rwmape
from salesforge.operators.panel import PRODUCT_KEYS, category_panel, cv_folds, explode_panel, series_month_maps
from salesforge.session import cut_lineage
from salesforge.sources.finished import finished

WEIGHT_FLOOR = 0.001


def product_static(sales: DataFrame, master: DataFrame) -> DataFrame:
    """Per sold product: label-encoded brand and factory (null as NA) and production start.

    A code listed twice in the master keeps its least (brand, factory, start)
    combination, so every series has one row per month.
    """
    codes = sales.select("product_code").distinct()
    attrs = codes.join(master.select("product_code", "brand", "factory", "start_production_date"), "product_code", "left")
    attrs = attrs.withColumns({"brand": F.coalesce("brand", F.lit("NA")), "factory": F.coalesce("factory", F.lit("NA"))})
    enc = label_codes(label_codes(attrs, "brand", "brand_le"), "factory", "factory_le")
    one = enc.groupBy("product_code").agg(F.min(F.struct("brand_le", "factory_le", "start_production_date")).alias("s"))
    return one.select("product_code", "s.brand_le", "s.factory_le", "s.start_production_date")


def months_since(date_col: str = "date", start_col: str = "start_production_date"):
    d, s = F.col(date_col), F.col(start_col)
    return F.coalesce(12 * (F.year(d) - F.year(s)) + F.month(d) - F.month(s), F.lit(0)).cast("int")


def product_frame(sales: DataFrame, master: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    """Product training frame: panel, features and attributes.

    The attributes join the series before these become one row per month, so the
    long rows of the panel are never shuffled.
    """
    maps = series_month_maps(sales, PRODUCT_KEYS, cfg).join(product_static(sales, master), "product_code", "left")
    panel = explode_panel(maps, PRODUCT_KEYS, cfg, extra=["brand_le", "factory_le", "start_production_date"])
    return engineer_features(panel, PRODUCT_KEYS, cfg).withColumns(
        {"unique_code": series_code("market", "product_code"), "start_prod_months": months_since()}
    )


def category_frame(enriched: DataFrame, cfg: ForecastConfig = DEFAULT_CONFIG) -> DataFrame:
    panel = category_panel(enriched, cfg)
    return category_series_features(panel, cfg).withColumn("unique_code", series_code("market", "category"))


LOG = logging.getLogger(__name__)


@dataclass
class LevelRun:
    level: str
    cfg: ForecastConfig
    frame: DataFrame
    keys: list[str]
    folder: str = ""
    binnings: dict[str, Binning] = field(default_factory=dict)
    oof: DataFrame | None = None
    scores: list[dict] = field(default_factory=list)
    weights: dict = field(default_factory=dict)
    mean_scores: dict = field(default_factory=dict)
    refit_rounds: dict = field(default_factory=dict)
    refitted: dict = field(default_factory=dict)
    forecast: DataFrame | None = None

    @property
    def specs(self) -> list[MemberSpec]:
        return members_for(self.level)

    def binning(self, spec: MemberSpec) -> Binning | None:
        """Bins of the features, found once for all fits of a kind."""
        if not self.binnings:
            self.binnings["boosted"] = fit_binning(self.frame, features_for(self.level))
            categorical = [c for c in CATEGORICAL if c in features_for(self.level)]
            self.binnings["forest"] = self.binnings["boosted"]
            self.binnings["categorical"] = with_categories(self.binnings["boosted"], self.frame, categorical)
        return self.binnings.get(spec.kind)


def fold_predictions(run: LevelRun, spec: MemberSpec, fold: int, train_end, val_end) -> DataFrame:
    """Predictions of one member for the validation rows of one fold, and its best round.

    A member that fails predicts 0; that is not stored, so the next run tries again.
    """
    learn = F.col("date") <= F.add_months(F.lit(train_end), -run.cfg.gap_months)
    held = (F.col("date") > F.lit(train_end)) & (F.col("date") <= F.lit(val_end))

    def rows(predicted: DataFrame, best: int | None, failed: bool) -> DataFrame:
        names = {"level": F.lit(run.level), "fold": F.lit(fold), "member": F.lit(spec.name)}
        return predicted.select(
            *[value.alias(name) for name, value in names.items()],
            "unique_code", "date", F.col("quantity").cast("double").alias("actual"), F.col("prediction").cast("double"),
            F.lit(best).cast("int").alias("best_round"), F.lit(failed).alias("failed"),
        )

    def fit() -> DataFrame:
        member = fit_member(spec, run.level, run.frame.where(learn | held), held, run.cfg.seed + fold, run.binning(spec))
        return rows(member.predict(run.frame.where(held)), member.best_round, False)

    try:
        return finished(run.frame.sparkSession, run.folder, f"fold{fold}-{spec.name}", fit)
    except Exception:
        LOG.exception("member %s failed on fold %s and predicts 0", spec.name, fold)
        return cut_lineage(rows(run.frame.where(held).withColumn("prediction", F.lit(0.0)), None, True))


def backtest(run: LevelRun) -> LevelRun:
    """Fit every member on every fold and keep out-of-fold rows and pooled scores.

    The fits are independent, so a thread pool submits them and Spark runs them side by
    side over the one stored frame (as ``CrossValidator(parallelism=...)`` does).
    """
    run.binning(run.specs[0])
    tasks = [(spec, *fold) for fold in cv_folds(run.cfg) for spec in run.specs]
    with ThreadPoolExecutor(max_workers=max(1, run.cfg.parallel_fits)) as pool:
        parts = list(pool.map(lambda task: fold_predictions(run, *task), tasks))
    run.oof = reduce(DataFrame.unionByName, parts)
    rounds = run.oof.groupBy("fold", "member").agg(F.max("best_round").alias("best_round"), F.bool_or("failed").alias("failed"))
    for r in pooled_rwmape(run.oof, ["fold", "member"], "actual", "prediction").join(rounds, ["fold", "member"]).orderBy("fold", "member").collect():
        score = math.inf if r.failed else r.rwmape
        run.scores.append({"level": run.level, "fold": r.fold, "member": r.member, "rows": r.rows, "score": score, "best_round": r.best_round})
    _weigh(run)
    return run


def _weigh(run: LevelRun) -> None:
    """Member weights that sum to 1.

    They are the inverse mean scores, where a failed fold weighs 0.  If all
    members failed, or the run blends by plain mean, the weights are equal.
    """
    names = [s.name for s in run.specs]
    for n in names:
        vals = [r["score"] for r in run.scores if r["member"] == n]
        run.mean_scores[n] = math.inf if any(math.isinf(v) for v in vals) else sum(vals) / len(vals)
    inv = {n: (0.0 if math.isinf(m) else 1.0 / (m + 1e-9)) for n, m in run.mean_scores.items()}
    total = sum(inv.values()) if run.cfg.blending == "weighted" else 0.0
    run.weights = {n: (v / total if total > 0 else 1.0 / len(names)) for n, v in inv.items()}
    preset = run.cfg.product_round_cap if run.level == "product" else run.cfg.category_round_cap
    for spec in run.specs:
        if not spec.boosted:
            run.refit_rounds[spec.name] = None
            continue
        bests = [r["best_round"] for r in run.scores if r["member"] == spec.name and r["best_round"] is not None]
        mean_best = sum(bests) / len(bests) if bests else 0
        run.refit_rounds[spec.name] = int(1.1 * int(mean_best)) if int(mean_best) > 0 else preset


def refit(run: LevelRun) -> LevelRun:
    """Retrain every member with weight on all history before the forecast start, side by side."""
    history = run.frame.where(F.col("date") < F.lit(run.cfg.forecast_start))
    todo = [s for s in run.specs if run.weights.get(s.name, 0.0) > WEIGHT_FLOOR]

    def one(spec: MemberSpec) -> FittedMember:
        return fit_member(spec, run.level, history, F.lit(False), run.cfg.refit_seed, run.binning(spec), run.refit_rounds[spec.name])

    with ThreadPoolExecutor(max_workers=max(1, run.cfg.parallel_fits)) as pool:
        fitted = list(pool.map(one, todo))
    for spec, fm in zip(todo, fitted):
        run.refitted[spec.name] = fm
    return run


def blend_column(weights: dict[str, float], prefix: str = "p_"):
    """Σ weight·prediction over members above the floor, not renormalised, clipped at 0."""
    terms = [F.lit(w) * F.col(f"{prefix}{n}") for n, w in weights.items() if w > WEIGHT_FLOOR]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.greatest(total, F.lit(0.0))


def forecast(run: LevelRun, asked: DataFrame | None = None) -> LevelRun:
    """Twelve recursive months from the refitted members' blend, for the ``asked`` series or for all."""
    if run.level == "product":
        state = history_state(run.frame, run.keys, ["unique_code", "brand_le", "factory_le", "start_production_date"], run.cfg)

        def extra(df: DataFrame) -> DataFrame:
            return df.withColumn("start_prod_months", months_since())

    else:
        state = history_state(run.frame, run.keys, ["unique_code", "cat_product_count", "cat_brand_diversity"], run.cfg)
        extra = None
    state = cut_lineage(state if asked is None else restrict_history(state, asked, run.keys))
    used = {n: w for n, w in run.weights.items() if w > WEIGHT_FLOOR and n in run.refitted}

    def predict(step: DataFrame) -> DataFrame:
        out = step
        for name in used:
            out = run.refitted[name].predict(out, f"p_{name}")
        return out.withColumn("blend", blend_column(used))

    out = recursive_forecast(state, run.keys + ["unique_code"], predict, run.cfg, extra)
    run.forecast = cut_lineage(out)
    return run


def newest_fold(run: LevelRun, member: str) -> DataFrame:
    """Out-of-fold rows of one member on the newest fold, without fitting any other."""
    return fold_predictions(run, next(s for s in run.specs if s.name == member), *max(cv_folds(run.cfg)))


_RUNS: dict[str, LevelRun] = {}


def level_run(level: str, frame: Callable[[], DataFrame], keys: list[str], folder: str, cfg: ForecastConfig) -> LevelRun:
    """The run of one level whose results and frame lie in ``folder``."""
    spark = SparkSession.getActiveSession()
    key = f"{spark.sparkContext.applicationId} {folder}"
    if key not in _RUNS:
        _RUNS[key] = LevelRun(level, cfg, finished(spark, folder, "frame", frame), keys, folder)
    return _RUNS[key]


def backtested(run: LevelRun) -> LevelRun:
    return run if run.scores else backtest(run)


def forecasted(run: LevelRun, asked: DataFrame) -> DataFrame:
    """Forecasts of the ``asked`` series; members learn from all."""

    def build() -> DataFrame:
        return forecast(refit(backtested(run)), asked).forecast

    return finished(run.frame.sparkSession, run.folder, "forecast", build)


def scores_frame(spark, runs: list[LevelRun]) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("level", T.StringType()),
            T.StructField("fold", T.IntegerType()),
            T.StructField("member", T.StringType()),
            T.StructField("rows", T.LongType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("best_round", T.IntegerType()),
        ]
    )
    rows = [(r["level"], r["fold"], r["member"], r["rows"], r["score"], r["best_round"]) for run in runs for r in run.scores]
    return spark.createDataFrame(rows, schema)


def weights_frame(spark, runs: list[LevelRun]) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("level", T.StringType()),
            T.StructField("member", T.StringType()),
            T.StructField("mean_score", T.DoubleType()),
            T.StructField("weight", T.DoubleType()),
            T.StructField("refit_rounds", T.IntegerType()),
        ]
    )
    rows = [
        (run.level, s.name, run.mean_scores[s.name], run.weights[s.name], run.refit_rounds[s.name])
        for run in runs
        for s in run.specs
    ]
    return spark.createDataFrame(rows, schema)

