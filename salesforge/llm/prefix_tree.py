"""Tree of the beginnings that conversations share, for storing or reusing them once.

A node is a sequence of first turns.  Turns become columns, ``WIDTH`` to a row, so
one ROLLUP over the columns counts all beginnings of a row together.  The rows of a
longer conversation carry a key that stands for the turns before them, which is the
key of the node where the row before ends.  So all lengths are grouped at once.

The smallest conversation of a node names it: (conv_id, depth) is unique.  A
conversation names the nodes from some depth on down to its end, or none.  So sums
over a subtree are sums over its conversations of what each of them names, less what
the node's own name has above the node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.llm.text import stored

WIDTH = 8
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
CHUNK = 1024


def turn_id(role: Column, text: Column) -> Column:
    """A turn as 24 bytes: the checksum of role and text, and the size of the text in bytes."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    size = F.octet_length(text)
    return F.unhex(F.concat(F.md5(F.concat_ws(":", F.octet_length(role).cast("string"), F.concat(role, text)).cast("binary")), F.lpad(F.hex(size), 16, "0")))


def turn_rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, block, a, b, t1 to t8, reach): the turns of a conversation, eight to a row.

    (a, b) is the key of the turns before the row.  ``reach`` is the number of turns
    up to the end of the row, and one more if others follow.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "id")
    ids = turns.where("conv_id is not null").select("conv_id", "turn", turn_id(F.col("role"), F.col("text")).alias("id"))
    placed = ids.select("conv_id", "id", (F.row_number().over(order) - 1).cast("long").alias("at"))
    empty = conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast("binary").alias("id"), F.lit(0).cast("long").alias("at"))
    cells = [F.max(F.when(F.col("at") % WIDTH == i, F.col("id"))).alias(t) for i, t in enumerate(TURNS)]
    rows = placed.unionByName(empty).groupBy("conv_id", F.expr(f"at div {WIDTH}").alias("block")).agg(*cells)
    blocks = Window.partitionBy("conv_id").orderBy("block")
    before = blocks.rowsBetween(Window.unboundedPreceding, -1)
    key = [F.coalesce(F.bit_xor(h).over(before), F.lit(0).cast("long")).alias(name) for name, h in zip("ab", row_keys())]
    more = F.lead("block").over(blocks).isNotNull().cast("int")
    held = sum((F.col(t).isNotNull().cast("int") for t in TURNS), F.lit(0))
    return rows.select("conv_id", "block", *key, *TURNS, (F.col("block") * WIDTH + held + more).alias("reach"))


def row_keys(turns: list[Column] | None = None) -> list[Column]:
    """Two checksums of the turns of a row and its place; missing turns leave them as they are."""
    turns = turns or [F.col(t) for t in TURNS]
    return [F.xxhash64(F.lit(salt), "block", *turns) for salt in (1, 2)]


def rollup(rows: DataFrame, sums: str) -> DataFrame:
    """``sums`` of all conversations that share a beginning, for every beginning in ``rows``."""
    turns = ", ".join(TURNS)
    held = " + ".join(f"int({t} is not null)" for t in TURNS)
    grouped = rows.sparkSession.sql(
        f"SELECT block, a, b, {turns}, {WIDTH} - bit_count(grouping_id()) AS level, {sums} FROM {{rows}} GROUP BY block, a, b, ROLLUP({turns})", rows=rows
    )
    return grouped.where(f"level = {held} AND (level > 0 OR block = 0)")


def node_key(level: Column) -> list[Column]:
    """Key of the node that ends with turn ``level`` of a row; the root has (0, 0)."""
    until = [F.when(level >= i, F.col(t)) for i, t in enumerate(TURNS, 1)]
    return [F.when(level > 0, F.col(name).bitwiseXOR(h)).otherwise(F.col(name)) for name, h in zip("ab", row_keys(until))]


def ends(rows: DataFrame) -> DataFrame:
    """(x, y, depth, ends_sha256): checksum of the sorted conversations that end at a node.

    A node may end a third of all conversations.  So their numbers are joined in
    pieces of up to ``CHUNK``, and the pieces of a node pass through one task in order,
    one at a time.
    """
    last = rows.where(f"reach <= (block + 1) * {WIDTH}")
    x, y = node_key(F.col("reach") - F.col("block") * WIDTH)
    at = last.select(x.alias("x"), y.alias("y"), F.col("reach").alias("depth"), "conv_id")
    listed = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = at.groupBy("x", "y", "depth", F.floor(F.col("conv_id") / CHUNK).alias("piece")).agg(listed.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state, done = None, None, []

        def batch() -> pa.RecordBatch:
            x, y, depth, digests = zip(*done) if done else ((), (), (), ())
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(depth, pa.int64()), pa.array(digests, pa.string())], ["x", "y", "depth", "ends_sha256"])

        for part in batches:
            for *here, ids in zip(*(part.column(c).to_pylist() for c in ("x", "y", "depth", "ids"))):
                if here == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = here, hashlib.sha256(ids.encode())
            yield batch()
            done.clear()
        if node:
            done.append((*node, state.hexdigest()))
            yield batch()

    sorted_pieces = pieces.repartition("x", "y", "depth").sortWithinPartitions("x", "y", "depth", "piece").select("x", "y", "depth", "ids")
    return sorted_pieces.mapInArrow(digest, "x long, y long, depth long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one at the root.

    ``turns`` has conv_id, turn, role and text.  Turns are in order of ``turn``, null
    first, and equal ones in a fixed order of their content; so a row that stands twice
    is two turns.  A null role or text is an empty one; rows without conv_id do not
    count.  ``conversations`` may name conversations (conv_id) that have no turns.
    Without any conversation there is no row.  Other columns are not used.

    conv_id: the smallest conversation that begins so.  depth: turns in the beginning.
    parent_conv_id: conv_id of the node one turn shorter.  n_convs: conversations that
    begin so.  n_children: nodes one turn longer.  n_leaves: nodes of the subtree
    without children.  saved_tokens: bytes of text saved in the subtree if each node's
    last turn is kept once.  ends_sha256: checksum of the conversations that end here.
    """
    known = turns.select("conv_id").unionByName(conversations.select("conv_id")) if conversations is not None else turns.select("conv_id")
    rows = stored(turn_rows(turns, known.distinct()), "turn-rows")
    x, y = node_key(F.col("level"))
    up, left = node_key(F.col("level") - 1)
    size = F.coalesce(F.conv(F.hex(F.substring(F.coalesce(*map(F.col, reversed(TURNS))), 17, 8)), 16, 10).cast("long"), F.lit(0))
    depth = (F.col("block") * WIDTH + F.col("level")).alias("depth")
    counted = rollup(rows, "min(conv_id) AS conv_id, count(*) AS n_convs, max(reach) AS reach")
    nodes = stored(
        counted.select("conv_id", depth, "n_convs", x.alias("x"), y.alias("y"), up.alias("up"), left.alias("left"), ((F.col("n_convs") - 1) * size).alias("saved"), (F.col("reach") == depth).cast("long").alias("leaf")),
        "conversation-nodes",
    )

    named = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaves"))
    below = rollup(rows.join(named, "conv_id"), "sum(saved) AS saved, sum(leaves) AS n_leaves").select(x.alias("x"), y.alias("y"), depth, "saved", "n_leaves")
    children = nodes.where("depth > 0").groupBy(F.col("up").alias("x"), F.col("left").alias("y"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    above = F.coalesce(F.sum("saved").over(Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    root = nodes.where("depth = 0").select("conv_id").first()
    names = nodes.select(F.col("x").alias("up"), F.col("y").alias("left"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    first = nodes.where("depth < 2").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(root and root[0])).cast(nodes.schema["conv_id"].dataType))
    linked = first.unionByName(nodes.where("depth > 1").join(names.where("depth > 1"), ["up", "left", "depth"]))
    at = ["x", "y", "depth"]
    joined = linked.withColumn("above", above).join(below.withColumnRenamed("saved", "within"), at).join(children, at, "left").join(ends(rows), at, "left")
    return joined.select(
        "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        (F.col("within") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
