"""Stored streaming totals survive a stop while a batch is being written."""

from __future__ import annotations

import datetime as dt

import pytest

from salesforge.sources.tables import SALES_FEED_SCHEMA
from salesforge.streaming import totals

LOADED = dt.datetime(2024, 3, 1)


def land(spark, folder, name, rows):
    feed = spark.createDataFrame([(m, p, d, q, LOADED) for m, p, d, q in rows], SALES_FEED_SCHEMA)
    feed.coalesce(1).write.parquet(f"{folder}/{name}")


def test_totals_after_a_stop_during_the_write(spark, tmp_path, monkeypatch):
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, landing, "0", [("AAA", "p", january, 2.0), ("AAA", "q", january, 5.0), ("BBB", "p", february, 1.0)])
    totals.stream_monthly_sales(spark, landing, out)

    land(spark, landing, "1", [("AAA", "p", january, 3.0), ("aaa", "p", january, 9.0)])
    store = totals.store_batch

    def stops_halfway(updates, table_path, batch_id):
        store(updates.limit(0), table_path, batch_id)
        raise RuntimeError("stopped")

    monkeypatch.setattr(totals, "store_batch", stops_halfway)
    with pytest.raises(Exception, match="stopped"):
        totals.stream_monthly_sales(spark, landing, out)
    monkeypatch.setattr(totals, "store_batch", store)

    found = {tuple(r) for r in totals.stream_monthly_sales(spark, landing, out).collect()}
    assert found == {("AAA", "p", january, 5.0, 2), ("AAA", "q", january, 5.0, 1), ("BBB", "p", february, 1.0, 1)}
    rejected = spark.read.parquet(f"{out}/quarantine").select("market", "quantity", "reason").collect()
    assert [tuple(r) for r in rejected] == [("aaa", 9.0, "market_not_upper_letters")]


def test_no_batch_gives_no_rows(spark, tmp_path):
    empty = totals.current_totals(spark, str(tmp_path / "none"), ["market", "month"], totals.MARKET_MONTH_SCHEMA)
    assert empty.count() == 0 and empty.columns == totals.MARKET_MONTH_SCHEMA.names
