"""Which series are forecast, how members blend, and how rows without an ID pair up."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from salesforge.config import DEFAULT_CONFIG
from salesforge.models import ensemble
from salesforge.models.recursive import restrict_history
from salesforge.operators.metrics import pair_by_order


def weights(blending: str, scores: list[float]) -> list[float]:
    run = ensemble.LevelRun("category", replace(DEFAULT_CONFIG, blending=blending), None, [])
    for spec, score in zip(run.specs, scores + [math.inf] * len(run.specs)):
        run.scores.append({"member": spec.name, "score": score, "best_round": 10})
    ensemble._weigh(run)
    return list(run.weights.values())


def test_members_count_by_inverse_score_or_all_alike():
    weighted = weights("weighted", [0.5, 1.0])
    assert weighted[:2] == pytest.approx([2 / 3, 1 / 3]) and not any(weighted[2:])
    plain = weights("mean", [0.5, 1.0])
    assert plain == pytest.approx([1 / len(plain)] * len(plain))


def test_only_series_that_were_asked_for_stay(spark):
    history = spark.createDataFrame([("A", "1", 5), ("A", "2", 6), ("B", "1", 7)], "market string, product_code string, q int")
    asked = spark.createDataFrame([("A", "1"), ("A", "1"), ("C", "9")], "market string, product_code string")
    assert [tuple(r) for r in restrict_history(history, asked, ["market", "product_code"]).collect()] == [("A", "1", 5)]


def test_rows_without_an_id_pair_by_their_order(spark):
    actuals = spark.createDataFrame([(30, "c", None), (10, "a", 1.0), (20, "b", 2.0)], "line int, unique_code string, quantity double")
    forecasts = spark.createDataFrame([(2, 8.0), (3, 9.0), (1, None)], "line int, quantity double")
    rows = {r.unique_code: (r.y, r.p) for r in pair_by_order(forecasts, actuals, ["line"]).collect()}
    assert rows == {"a": (1.0, 0.0), "b": (2.0, 8.0), "c": (0.0, 9.0)}
    with pytest.raises(ValueError):
        pair_by_order(forecasts.limit(2), actuals, ["line"])


def test_rows_of_the_training_frame_are_not_shuffled(spark):
    day = dt.date(2024, 1, 1)
    sales = spark.createDataFrame([("A", "1", day, 5.0), ("A", "2", day, 6.0)], "market string, product_code string, month date, quantity double")
    master = spark.createDataFrame([("1", "x", None, dt.date(2023, 12, 1))], "product_code string, brand string, factory string, start_production_date date")
    frame = ensemble.product_frame(sales, master)
    months, series = frame._jdf.queryExecution().executedPlan().toString().split("Generate", 1)
    assert "Exchange" not in months and "Exchange" in series
    found = frame.where(F.col("date") == F.lit(day)).orderBy("product_code").select("quantity", "brand_le", "factory_le", "start_prod_months")
    assert [tuple(r) for r in found.collect()] == [(5.0, 1, 0, 1), (6.0, 0, 0, 0)]
