"""Clean ingest jobs: validate the raw feed and master, quarantine bad rows, write clean tables.

Writes are idempotent: a job recomputes its output from the input and
replaces it whole, so a rerun after a stop leaves the same table.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesforge.session import output_root
from salesforge.sources.tables import PRODUCT_MASTER_SCHEMA

VALID_FROM = dt.date(2022, 1, 1)
VALID_TO = dt.date(2024, 10, 31)
# The end of the text, not of its last line.
MARKET_PATTERN = r"^[A-Z]+\z"

MONTHLY_SALES_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("rows", T.LongType()),
    ]
)


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder of a job for one input, so reruns land in the same place."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"


def rejection_reason(valid_from: dt.date = VALID_FROM, valid_to: dt.date = VALID_TO) -> Column:
    """The first rule a feed row breaks, or null for a valid row."""
    return (
        F.when(F.col("market").isNull(), "null_market")
        .when(F.col("product_code").isNull(), "null_product_code")
        .when(~F.col("market").rlike(MARKET_PATTERN), "market_not_upper_letters")
        .when(F.col("date").isNull(), "null_date")
        .when((F.col("date") < F.lit(valid_from)) | (F.col("date") > F.lit(valid_to)), "date_out_of_range")
    )


def monthly_sales(valid: DataFrame) -> DataFrame:
    """Sum of non-null quantities (null if none) and row count per series and month."""
    return valid.groupBy("market", "product_code", F.trunc("date", "month").alias("month")).agg(
        F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("rows")
    )


def ingest_sales_feed(feed: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine invalid rows and write the monthly table partitioned by month.

    Both outputs are overwritten whole, so a rerun after a failure yields the
    same tables.  Returns the monthly table as read back from storage.
    """
    spark = feed.sparkSession
    tagged = feed.withColumn("reason", rejection_reason())
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    monthly = monthly_sales(tagged.where(F.col("reason").isNull()))
    # Months split by product, so that no task writes a whole month.
    part = F.pmod(F.hash("product_code"), F.lit(16))
    monthly.repartition("month", part).write.mode("overwrite").partitionBy("month").parquet(f"{out_dir}/monthly_sales")
    return read_monthly_sales(spark, f"{out_dir}/monthly_sales")


def read_monthly_sales(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MONTHLY_SALES_SCHEMA).parquet(path).select(*MONTHLY_SALES_SCHEMA.names)


def ingest_product_master(master: DataFrame, out_dir: str) -> DataFrame:
    """Collapse exact repeats; quarantine every row of a code that still conflicts.

    Returns the clean master, one row per product code, as read back.
    """
    spark = master.sparkSession
    distinct = master.distinct()
    per_code = distinct.groupBy("product_code").agg(F.count(F.lit(1)).alias("_n"))
    tagged = distinct.join(per_code, "product_code", "inner")
    cols = PRODUCT_MASTER_SCHEMA.names
    tagged.where(F.col("_n") > 1).select(*cols, F.lit("conflicting_rows").alias("reason")).write.mode(
        "overwrite"
    ).parquet(f"{out_dir}/quarantine")
    tagged.where(F.col("_n") == 1).select(*cols).write.mode("overwrite").parquet(f"{out_dir}/product_master")
    return spark.read.schema(PRODUCT_MASTER_SCHEMA).parquet(f"{out_dir}/product_master")
