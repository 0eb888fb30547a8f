"""Near-duplicate documents: an exact Jaccard join over word shingles.

Two documents with the required overlap must share a signature taken from the
start of their shingle lists, when all lists are in one order, rarest class
first.  A rare shingle is a signature by itself.  Frequent shingles only count
in combinations of two, for which the prefix is extended: they are dealt into
groups, and of each group one shared shingle may come without a partner.

Groups of copies are never expanded into all pairs.  Equal sets are one node.
In each signature, nodes are first compared with its most central one; only
those that remain in another component are compared with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesforge.llm.components import connected_components
from salesforge.llm.text import WordHashes, mixed, slices, stored, windows

CELLS = 17  # bits of the table of shingle counts
SIEVE = 22  # bits of the filter for documents worth comparing
SKETCH = 2048  # bits of the parity sketch of a set
REMEMBERED = 200_000  # texts whose signatures a task knows it has sent
SINGLE = 16  # below this size every shingle is a signature by itself


def shingles(text: bytes, hashes: WordHashes, width: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text, A to Z in lower case."""
    return np.unique(windows(hashes.of(text.lower().split()), width))


def node_of(found: np.ndarray) -> int:
    """A 64-bit name for a set of shingles; equal sets have equal names."""
    return int(mixed(np.array([mixed(found * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64) + np.uint64(len(found))]))[0].view(np.int64))


def parity(found: np.ndarray) -> bytes:
    """One bit per cell: whether an odd number of shingles falls into it.

    Sketches of two sets differ in at most as many bits as the sets do in shingles.
    """
    return np.packbits(np.bincount((found % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1).tobytes()


def profile(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set size, node and sketch, and per task the counts of its shingles by cell."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, loads = WordHashes(), np.zeros(1 << CELLS, np.int64)
        for part in slices(batches, "raw"):
            sets = [shingles(t or b"", hashes, width) for t in part.column("raw").to_pylist()]
            cells = (np.concatenate(sets) >> np.uint64(64 - CELLS)).astype(np.int64)
            loads += np.bincount(cells, minlength=1 << CELLS)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([node_of(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array(map(parity, sets), pa.binary()),
                    pa.nulls(len(sets), pa.list_(pa.int64())),
                ],
                names,
            )
        if loads.any():
            yield pa.RecordBatch.from_arrays([*[pa.nulls(1, pa.int64())] * 3, pa.nulls(1, pa.binary()), pa.array([loads], pa.list_(pa.int64()))], names)

    names = ["doc_id", "n_shingles", "node", "sketch", "loads"]
    return _raw(docs).mapInArrow(read, "doc_id long, n_shingles long, node long, sketch binary, loads array<long>")


def _raw(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("raw"))


def frequency_classes(loads: np.ndarray) -> np.ndarray:
    """0 for cells with the usual load; more for each doubling of what stands out."""
    usual = float(np.median(loads))
    noise = 6 * np.sqrt(usual) + 20
    return np.where(loads > usual + noise, 1 + np.log2(np.maximum(1, (loads - usual) / noise)), 0).astype(np.uint8)


def signatures(found: np.ndarray, classes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a sorted shingle set, and how many shingles a partner must miss before each.

    A partner that shares ``percent`` of the union misses at most ``spare``
    shingles of the set, so the prefix ends once that many are used up.
    """
    n = len(found)
    spare = n - -(-n * percent // 100)
    kind = classes[(found >> np.uint64(64 - CELLS)).astype(np.int64)]
    order = np.argsort(kind, kind="stable")
    ordered, rare = found[order], int((kind == 0).sum())
    if rare > spare or n < SINGLE:
        return ordered[: spare + 1], np.arange(min(n, spare + 1))
    names, needs = [ordered[:rare]], [np.arange(rare)]
    level = n.bit_length() - 1
    # A set near the next power of two also meets partners beyond it.
    levels = [level] if 100 * n < percent << (level + 1) else [level, level + 1]
    for at in levels:
        if 1 << at < 2 * SINGLE:
            names.append(ordered[rare : spare + 1])
            needs.append(np.arange(rare, spare + 1))
            continue
        frequent = ordered[rare:]
        group = (mixed(frequent) % np.uint64((1 << at) // 8)).astype(np.int64)
        fresh = np.zeros(len(group), bool)
        fresh[np.unique(group, return_index=True)[1]] = True
        used = rare + np.cumsum(~fresh) - ~fresh
        inside = used <= spare
        frequent, group, used = frequent[inside], group[inside], used[inside]
        place = np.argsort(group, kind="stable")
        frequent, group, used = frequent[place], group[place], used[place]
        for gap in range(1, len(group)):
            same = group[gap:] == group[:-gap]
            if not same.any():
                break
            first, second = frequent[:-gap][same], frequent[gap:][same]
            names.append(mixed(first * np.uint64(3) + mixed(second) + np.uint64(at)))
            needs.append(used[gap:][same])
    return np.concatenate(names), np.concatenate(needs)


def _columns(rows: list[tuple]) -> list[pa.Array]:
    names = [r[0].view(np.int64) for r in rows]
    repeat = [len(x) for x in names]
    return [
        pa.array(np.concatenate(names)),
        pa.array(np.repeat(np.array([r[1] for r in rows], np.int64), repeat)),
        pa.array(np.repeat(np.array([r[2] for r in rows], np.int32), repeat)),
        pa.array(np.concatenate([r[3] for r in rows]).astype(np.int32)),
    ]


def _reachable(percent: int, n: str, need: str, other: str, other_need: str) -> Column:
    """Whether both places lie in the prefix that holds for this pair of sizes."""
    overlap = F.ceil((F.col(n) + F.col(other)) * F.lit(percent) / F.lit(100.0 + percent) - F.lit(1e-9))
    return (F.col(need) <= F.col(n) - overlap) & (F.col(other_need) <= F.col(other) - overlap)


def signature_places(docs: DataFrame, classes: np.ndarray, percent: int, width: int) -> DataFrame:
    """(sig, node, n, need): the signatures of every text.

    A task sends those of equal texts once, or once more after ``REMEMBERED``
    other texts, so a large group of copies does not gather at its signatures.
    """
    table = docs.sparkSession.sparkContext.broadcast(classes)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sent = WordHashes(), set()
        for part in slices(batches, "raw"):
            rows = []
            for text in part.column("raw").to_pylist():
                found = shingles(text or b"", hashes, width)
                node = node_of(found)
                if len(found) and node not in sent:
                    if len(sent) >= REMEMBERED:
                        sent.clear()
                    sent.add(node)
                    names, needs = signatures(found, table.value, percent)
                    rows.append((names, node, len(found), needs))
            if rows:
                yield pa.RecordBatch.from_arrays(_columns(rows), ["sig", "node", "n", "need"])

    return _raw(docs).mapInArrow(sign, "sig long, node long, n int, need int")


def shared_signatures(docs: DataFrame, classes: np.ndarray, percent: int, width: int) -> DataFrame:
    """Places of the signatures that different nodes share, with the most central node of each."""
    places = signature_places(docs, classes, percent, width)
    every = Window.partitionBy("sig")
    return (
        places.withColumn("least", F.min("node").over(every))
        .withColumn("most", F.max("node").over(every))
        .withColumn("c", F.min(F.struct("need", "node", "n")).over(every))
        .where("least < most")
        .select("sig", "node", "n", "need", F.col("c.node").alias("c_node"), F.col("c.n").alias("c_n"), F.col("c.need").alias("c_need"))
        .distinct()
    )


def shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(node, packed shingles) of the given nodes, read from the texts again.

    A bit filter of fixed size, built from the nodes, spares most other
    documents; those it lets through do no harm.
    """
    place = F.shiftrightunsigned("node", 64 - SIEVE)
    bits = nodes.groupBy(F.shiftright(place, 6).cast("int").alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(node, {64 - SIEVE}) & 63 as int))")).alias("bits")).collect()
    sieve = np.zeros(1 << (SIEVE - 6), np.int64)
    for row in bits:
        sieve[row["at"]] = row["bits"]
    shared = docs.sparkSession.sparkContext.broadcast(sieve.view(np.uint64))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(batches, "raw"):
            names, sets = [], []
            for text in part.column("raw").to_pylist():
                found = shingles(text or b"", hashes, width)
                node = node_of(found)
                at = (node & 0xFFFFFFFFFFFFFFFF) >> (64 - SIEVE)
                if len(found) and int(shared.value[at >> 6]) >> (at & 63) & 1:
                    names.append(node)
                    sets.append(found.tobytes())
            yield pa.RecordBatch.from_pydict({"node": pa.array(names, pa.int64()), "found": pa.array(sets, pa.binary())})

    return _raw(docs).mapInArrow(read, "node long, found binary").dropDuplicates(["node"])


def linked(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets really share ``percent`` of their union.

    Sketches first rule out most pairs; whole sets meet only for the rest.
    """

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, SKETCH // 64) for c in ("a_sketch", "b_sketch"))
            both = batch.column("a_n").to_numpy() + batch.column("b_n").to_numpy()
            shared = (both - np.bitwise_count(x ^ y).sum(1, dtype=np.int64)) // 2
            yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * (both - shared)))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    drawn = nodes.select("node", "n_shingles", "sketch")
    sketched = pairs.join(drawn.toDF("a", "a_n", "a_sketch"), "a").join(drawn.toDF("b", "b_n", "b_sketch"), "b")
    likely = stored(sketched.mapInArrow(promising, "a long, b long"), "pairs")
    sets = stored(shingle_sets(docs, likely.select(F.explode(F.array("a", "b")).alias("node")), width), "sets")
    held = likely.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return stored(held.select("a", "b", "x", "y").mapInArrow(verify, "a long, b long"), "links")


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents link when their sets of ``width``-word shingles share ``percent``
    of the union; ``component_id`` is the smallest doc_id that links lead to.  A
    text with fewer words is one shingle; a null or empty one has none and stays
    alone.  Repeated rows come back repeated.  Further columns are not read.
    """
    seen = stored(profile(docs, width), "profile")
    loads = np.zeros(1 << CELLS)
    counted = seen.where("loads is not null").select(F.posexplode("loads").alias("cell", "held")).groupBy("cell").agg(F.sum("held").alias("held"))
    for row in counted.where("held > 0").collect():  # at most one row per cell, whatever the input
        loads[row["cell"]] = row["held"]
    places = stored(shared_signatures(docs, frequency_classes(loads), percent, width), "signatures")
    rows = seen.where("loads is null").select("doc_id", "n_shingles", "node", "sketch")
    nodes = stored(
        rows.where("node is not null").groupBy("node", "n_shingles").agg(F.min(F.struct("doc_id", "sketch")).alias("m")).select("node", "n_shingles", "m.*"), "nodes"
    )

    central = places.where("node != c_node").where(_reachable(percent, "n", "need", "c_n", "c_need"))
    nearest = central.groupBy("node").agg(F.min(F.struct("c_need", "c_node")).alias("c")).select(F.col("node").alias("a"), F.col("c.c_node").alias("b"))
    links = linked(docs, nearest, nodes, percent, width)
    joined = connected_components(links)

    group = joined.toDF("node", "group")
    main = joined.toDF("c_node", "main")
    told = places.join(group, "node", "left").join(main, "c_node", "left").select(
        "sig", "node", "n", "need", F.coalesce("group", "node").alias("group"), F.coalesce("main", "c_node").alias("main")
    )
    told = stored(told, "places")
    apart = told.where("group != main").select("sig", F.col("node").alias("a"), F.col("n").alias("a_n"), F.col("need").alias("a_need"), F.col("group").alias("a_group"))
    rest = (
        told.join(apart, "sig")
        .where("group != a_group and (group = main or a < node)")
        .where(_reachable(percent, "n", "need", "a_n", "a_need"))
        .select(F.greatest("a", "node").alias("a"), F.least("a", "node").alias("b"))
        .distinct()
    )
    every = connected_components(links.union(linked(docs, rest, nodes, percent, width)))

    named = nodes.select("node", F.col("doc_id").alias("first")).join(every, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows.join(named.join(least, "component").select("node", "component_id"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
