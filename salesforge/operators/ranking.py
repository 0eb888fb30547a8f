"""Ranks and running sums in one global order, computed without a single task.

An unpartitioned window sorts every row in one task.  Here rows are range
partitioned on the order, each range takes its local running sum, and small
per-range totals give each range its offset.  The range exchange is checkpointed
once, so both branches read the same range ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.session import cut_lineage


def _range_count(df: DataFrame) -> int:
    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return max(1, int(parts))


def global_running_sum(
    df: DataFrame,
    order: list[Column],
    value: str,
    running: str = "running",
    position: str = "position",
    total: str = "grand_total",
) -> DataFrame:
    """Adds a 1-based ``position``, the inclusive ``running`` sum of ``value`` and its ``grand_total``.

    ``order`` must be a total order (break ties with a key) so the result is
    deterministic.
    """
    n = _range_count(df)
    # Range bounds come from a seeded sample that differs between two
    # evaluations, so the ranged rows are checkpointed once and both
    # branches below read the same range ids.
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_rid", F.spark_partition_id()))
    local_w = Window.partitionBy("_rid").orderBy(*order)
    local = ranged.withColumns(
        {
            "_lpos": F.row_number().over(local_w),
            "_lsum": F.sum(value).over(local_w.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    sizes = ranged.groupBy("_rid").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    offsets_w = Window.orderBy("_rid")
    offsets = sizes.select(
        "_rid",
        (F.coalesce(F.sum("_n").over(offsets_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_noff"),
        (F.coalesce(F.sum("_s").over(offsets_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_soff"),
        F.sum("_s").over(Window.partitionBy()).alias(total),
    )
    # ``offsets`` has one row per range: its size is bounded by the partition
    # count, never by the data, so broadcasting it is always safe.
    out = local.join(F.broadcast(offsets), "_rid")
    return out.withColumns(
        {
            position: (F.col("_lpos") + F.col("_noff")).cast("bigint"),
            running: F.col("_lsum") + F.col("_soff"),
        }
    ).drop("_rid", "_lpos", "_lsum", "_noff", "_soff")


def top_k(df: DataFrame, measure: str, key: str, k: int | None, ascending: bool = False, rank_col: str = "rank") -> DataFrame:
    """The k best rows by ``measure`` (ties by ``key`` ascending) with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed TakeOrdered: each task keeps
    its own k best, so only k rows per task reach the final merge.
    """
    m = F.col(measure).asc_nulls_last() if ascending else F.col(measure).desc_nulls_last()
    ordered = df.orderBy(m, F.col(key).asc())
    if k is not None:
        ordered = ordered.limit(k)
    w = Window.orderBy(m, F.col(key).asc())
    # At most k rows remain, so this window is tiny.
    return ordered.withColumn(rank_col, F.row_number().over(w).cast("int"))


def rank_all(df: DataFrame, measure: str, key: str, partition: list[str] | None = None, ascending: bool = False, rank_col: str = "rank") -> DataFrame:
    """Rank every row by ``measure`` within ``partition`` (ties by key)."""
    m = F.col(measure).asc_nulls_last() if ascending else F.col(measure).desc_nulls_last()
    w = (Window.partitionBy(*partition) if partition else Window.partitionBy()).orderBy(m, F.col(key).asc())
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))
