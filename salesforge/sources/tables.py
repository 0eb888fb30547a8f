"""Declared schemas and readers for the five input tables.

Tables are read with an explicit schema rather than inferred, so a file with
a drifting column type fails loudly instead of silently changing results.
Parquet is the default format; CSV with a header goes through the same schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_FEED_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

PRODUCT_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("product_code", T.StringType()),
        T.StructField("business_line_code", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("business_line", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("structure_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("factory", T.StringType()),
        T.StructField("start_production_date", T.DateType()),
        T.StructField("end_production_date", T.DateType()),
    ]
)

TEMPLATE_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("unique_code", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)

ACTUALS_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("unique_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("quantity", T.DoubleType()),
    ]
)

SUBMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("ID", T.LongType()),
        T.StructField("quantity", T.DoubleType()),
    ]
)

SCHEMAS = {
    "sales_feed": SALES_FEED_SCHEMA,
    "product_master": PRODUCT_MASTER_SCHEMA,
    "forecast_template": TEMPLATE_SCHEMA,
    "horizon_actuals": ACTUALS_SCHEMA,
    "forecast_submissions": SUBMISSIONS_SCHEMA,
}


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table with a declared schema; ``fmt`` is ``parquet`` or ``csv``."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    return reader.parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_sales_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "sales_feed"), SALES_FEED_SCHEMA)


def read_product_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "product_master"), PRODUCT_MASTER_SCHEMA)


def read_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "forecast_template"), TEMPLATE_SCHEMA)


def read_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "horizon_actuals"), ACTUALS_SCHEMA)


def read_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "forecast_submissions"), SUBMISSIONS_SCHEMA)
