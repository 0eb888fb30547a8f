"""Edge cases of ingest, exports, profiles and the panel refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from salesforge.operators.panel import product_panel
from salesforge.operators.profile import distinct_counts
from salesforge.sources.ingest import rejection_reason
from salesforge.sources.sinks import export_summaries

FEED = "market string, product_code string, date date, quantity double, loaded_at timestamp"


def test_a_market_that_ends_in_a_line_break_is_rejected(spark):
    day = dt.date(2023, 1, 1)
    feed = spark.createDataFrame([("VLK\n", "P1", day, 1.0, None), ("VLK", "P1", day, 1.0, None)], FEED)
    assert [r[0] for r in feed.select(rejection_reason()).collect()] == ["market_not_upper_letters", None]


def test_exported_rows_are_counted_even_if_a_text_holds_a_line_break(spark, tmp_path):
    frame = spark.createDataFrame([("a\nb",), ("c",)], "x string")
    assert export_summaries(spark, {"one": frame}, str(tmp_path)).first().row_count == 2


def test_both_instants_of_a_repeated_hour_count(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.createDataFrame([(1699162200,), (1699165800,)], "s long").select(F.timestamp_seconds("s").alias("t"))
        assert distinct_counts("x", times).first().distinct == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
