"""Structured Streaming jobs that keep monthly totals current as feed rows land.

The feed lands as parquet files in a folder, in load order.  Each micro-batch is
summed per key, and a ``foreachBatch`` sink stores these sums as a new partition
of a table, named by the batch.  The total of a key is the sum over its stored
partitions, so a row however late still updates its month.  No totals are held in
the memory of the executors, however many keys there are.  Stored rows are never
rewritten, so a stop at any moment loses nothing, and a replayed batch replaces
its own partition.  The query checkpoint lies beside the table in shared
storage: keep or remove both together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesforge.sources.ingest import rejection_reason
from salesforge.sources.tables import SALES_FEED_SCHEMA


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the landed feed files, also those in subfolders, oldest first, a few files per micro-batch."""
    return (
        spark.readStream.schema(SALES_FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def store_batch(updates: DataFrame, table_path: str, batch_id: int) -> None:
    """Store what a batch adds to the totals; a replay of the batch replaces it."""
    updates.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")


def current_totals(spark: SparkSession, table_path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The total of every key over all stored batches; no rows before the first batch."""
    if not _table_exists(spark, table_path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).parquet(table_path)
    merged = [MERGED[c](c).alias(c) for c in schema.names if c not in keys]
    return stored.groupBy(*keys).agg(*merged).select(*schema.names)


# How the stored parts of each column make up its total.
MERGED = {"quantity": F.sum, "rows": F.sum, "last_loaded_at": F.max}

MONTHLY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("rows", T.LongType()),
    ]
)

MARKET_MONTH_SCHEMA = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("rows", T.LongType()),
        T.StructField("last_loaded_at", T.TimestampType()),
    ]
)


def stream_monthly_sales(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Keep per (market, product, month) totals of valid rows current; quarantine the rest."""
    stream = read_landing(spark, landing_dir, files_per_batch).withColumn("reason", rejection_reason())
    valid = stream.where(F.col("reason").isNull())
    table = f"{out_dir}/monthly_sales"

    def sink(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("market", "product_code", F.trunc("date", "month").alias("month")).agg(
            F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("rows")
        )
        store_batch(sums, table, batch_id)

    q = (
        valid.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out_dir}/_checkpoint/totals")
        .trigger(availableNow=True)
        .start()
    )
    rejected = stream.where(F.col("reason").isNotNull())
    qr = (
        rejected.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/_checkpoint/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    qr.awaitTermination()
    return current_totals(spark, table, ["market", "product_code", "month"], MONTHLY_TOTALS_SCHEMA)


def stream_market_month_totals(spark: SparkSession, landing_dir: str, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Keep per (market, month) totals current, with the latest load time of each."""
    stream = read_landing(spark, landing_dir, files_per_batch)
    rows = stream.where(F.col("market").isNotNull() & F.col("product_code").isNotNull())
    table = f"{out_dir}/market_month_totals"

    def sink(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("market", F.trunc("date", "month").alias("month")).agg(
            F.sum("quantity").alias("quantity"),
            F.count(F.lit(1)).alias("rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        store_batch(sums, table, batch_id)

    q = (
        rows.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out_dir}/_checkpoint/market_month")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return current_totals(spark, table, ["market", "month"], MARKET_MONTH_SCHEMA)
