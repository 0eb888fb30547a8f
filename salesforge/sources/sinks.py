"""File sinks: the forecast file and the summary exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> None:
    """A headed CSV folder, replaced whole so a rerun writes the same files."""
    df.write.mode("overwrite").option("header", "true").csv(path)


def export_summaries(spark: SparkSession, frames: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each frame as a headed CSV under ``out_dir``; return rows written per export.

    The row count is taken from the written files, so it proves the write.
    """
    counts = []
    for name, df in frames.items():
        path = f"{out_dir}/{name}"
        write_csv(df, path)
        counts.append((name, spark.read.option("header", "true").option("multiLine", "true").csv(path).count()))
    schema = T.StructType([T.StructField("export", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


def write_forecast(forecast: DataFrame, path: str) -> None:
    """The filled template as a headed CSV of ID, unique_code, date, quantity ordered by ID."""
    write_csv(forecast.select("ID", "unique_code", "date", "quantity").orderBy("ID"), path)
