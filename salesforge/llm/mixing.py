"""Mixes sources to target sizes with hash thresholds, without sorting documents.

Every document has a fixed hash.  A source takes whole copies of all its
documents, and one more copy of those whose hash lies below its threshold.  The
threshold comes from sums by hash bucket: only the bucket in which the budget
ends is looked at more closely, until a bucket holds about one document.
Thresholds are nested: a larger budget keeps every document of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.llm.text import stored

LEVELS, BITS = 3, 14


def source_targets(sized: DataFrame, ratio: float, most: float, weights: tuple[int, ...]) -> DataFrame:
    """Per source its size and target.

    Sources in order of their names, null last, get the ``weights`` in turn and
    share ``ratio`` times the whole size.  No target exceeds ``most`` times its
    source's size; what is left over is shared anew by weight.  Sources that
    reach their bound do so in order of bound per weight, so one pass over the
    (few) sources finds the level at which the others stop.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sizes.withColumn("weight", weight).withColumn("bound", F.lit(most) * F.col("source_size"))
    every = Window.partitionBy()
    order = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(ratio) * F.sum("source_size").over(every) - F.coalesce(F.sum("bound").over(order), F.lit(0.0))
    share = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(order), F.lit(0)))
    levelled = ranked.withColumn("share", share).withColumn("open", F.col("share") * F.col("weight") <= F.col("bound"))
    level = F.min(F.when(F.col("open"), F.struct(F.col("bound") / F.col("weight"), F.col("share").alias("share")))).over(every)["share"]
    target = F.least(F.col("bound"), F.coalesce(level * F.col("weight"), F.col("bound")))
    return levelled.select("source", "source_size", target.cast("double").alias("target"))


def _bits(level: int) -> Column:
    """The first ``level * BITS`` bits of a document's hash."""
    return F.shiftrightunsigned("hash", 64 - level * BITS) if level else F.lit(0).cast("long")


def mix(docs: DataFrame, size: Column, ratio: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Per row of ``docs``: doc_id, size, source_size, target and ``copies`` to take.

    Null texts should have size 0; they follow their hash like others.  A null
    source is a source of its own.  Rows with the same doc_id share their hash,
    so they are taken or left together.
    """
    sized = stored(docs.select("doc_id", "source", size.cast("long").alias("size"), F.xxhash64("doc_id").alias("hash")), "sizes")
    targets = stored(source_targets(sized, ratio, most, weights), "targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    search = targets.select(
        F.col("source").alias("s"), whole.alias("whole"), (F.col("target") - whole * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("cut")
    )
    by_source = F.col("source").eqNullSafe(F.col("s"))
    for level in range(1, LEVELS + 1):
        inside = sized.join(search, by_source & (_bits(level - 1) == F.col("cut")))
        cells = inside.groupBy("s", "whole", "budget", _bits(level).alias("cell")).agg(F.sum("size").alias("held"))
        upto = F.sum("held").over(Window.partitionBy("s").orderBy("cell"))
        # The cell in which the budget ends; what fills the cells before it is spent.
        last = F.min_by(F.struct("cell", (F.col("budget") - F.col("upto") + F.col("held")).alias("rest"), "held"), "cell")
        ends = cells.withColumn("upto", upto).where(F.col("upto") > F.col("budget")).groupBy("s", "whole").agg(last.alias("end"))
        step = F.when(F.lit(level == LEVELS) & (2 * F.col("end.rest") >= F.col("end.held")), 1).otherwise(0)
        search = stored(ends.select("s", "whole", F.col("end.rest").alias("budget"), (F.col("end.cell") + step).alias("cut")), "cuts")
    cuts = search.select("s", "cut")
    extra = F.when(_bits(LEVELS) < F.coalesce(F.col("cut"), F.lit(0)), 1).otherwise(0)
    return (
        sized.join(targets.withColumnsRenamed({"source": "t"}), F.col("source").eqNullSafe(F.col("t")))
        .join(cuts, by_source, "left")
        .select("doc_id", "source", "size", "source_size", "target", (whole + extra).alias("copies"))
    )
