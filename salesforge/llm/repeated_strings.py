"""Removes every string of ``LENGTH`` bytes that stands in the corpus more than once.

Equal strings are neighbours in the sorted order of all suffixes.  No machine can hold
that order for a corpus, so it is built a bucket at a time.

A bucket is the strings whose least checksum over ``GRAM`` bytes is the same: equal
strings share it, and neighbouring strings mostly do too, so they travel as one piece
of text.  Buckets that hold one piece are dropped before any text is sent.  Within a
task, ``repeated_starts`` sorts the strings of its buckets.  It compares long ties by
the ranks of a difference cover: for any two places there is a shift below 8 that takes
both to places whose rank is known.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.llm.text import mixed, slices, stored
from salesforge.session import checkpoint_root

LENGTH, GRAM = 200, 64
LONGEST = 4096  # strings in a piece
BLOCK = 900_000  # bytes sorted at a time; ranks of a million places leave room for the place in 64 bits
CROWD = 20_000  # pieces of one bucket that are sorted in one task
COVER = np.array([0, 1, 2, 4])  # differences of these take all values modulo 8
SLOT = np.array([0, 1, 2, -1, 3, -1, -1, -1])


def slid(values: np.ndarray, width: int, least: np.ufunc) -> np.ndarray:
    """``least`` (or greatest) of each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values, done = least(values[:-done], values[done:]), 2 * done
    return least(values[: len(values) - width + done], values[width - done :]) if done < width else values


def pieces(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket, first start, number of starts and places of the least checksum, for each piece of the texts that end at ``ends``."""
    sums = text.astype(np.uint64) + np.uint64(1)
    for step in (1, 2, 4, 8, 16, 32):
        sums = sums[:-step] * np.uint64(0x9E3779B97F4A7C15) + mixed(sums[step:])
    sums, width = mixed(sums), LENGTH - GRAM + 1
    least = slid(sums, width, np.minimum)
    valid = np.ones(len(least) + 1, bool)
    for stop in ends.tolist():  # strings that reach into the next text are none
        valid[min(max(stop - LENGTH + 1, 0), len(least)) : min(stop, len(least))] = False
    valid[-1] = False
    cut = np.concatenate([[True], (least[1:] != least[:-1]) | (valid[1:-1] != valid[:-2])])
    first = np.flatnonzero(cut)
    count = np.diff(first, append=len(cut))
    first, count = first[valid[first]], count[valid[first]]
    parts = -(-count // LONGEST)
    order = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, count = np.repeat(first, parts) + order * LONGEST, np.minimum(np.repeat(count, parts) - order * LONGEST, LONGEST)

    bucket = least[first]
    edge = np.full(width - 1, least.min(initial=0))
    place = np.flatnonzero(sums == slid(np.concatenate([edge, least, edge]), width, np.maximum))
    known, number = np.unique(sums[place], return_inverse=True)
    at = np.sort((number << 32) | place)
    mine = np.searchsorted(known, bucket) << 32
    places = np.searchsorted(at, mine + first + count + width - 1) - np.searchsorted(at, mine + first)
    return bucket.view(np.int64), first, count, places


def same(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by ``key``, and the number of each entry's class of equals in that order."""
    if not len(key):
        return key, key
    bits = len(key).bit_length()
    if int(key.max()) >> (63 - bits):
        order = np.argsort(key)
        ranked = key[order]
    else:  # sorting values that carry their place is several times faster
        ranked = np.sort((key << bits) | np.arange(len(key)))
        order, ranked = ranked & ((1 << bits) - 1), ranked >> bits
    return order, np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])


def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for two ranks."""
    return (first << int(second.max(initial=0)).bit_length()) | second


def ranks(key: np.ndarray) -> np.ndarray:
    """Rank of each entry by ``key``; equal entries have equal ranks."""
    order, number = same(key)
    out = np.empty(len(order), np.int64)
    out[order] = number
    return out


def repeated_starts(text: np.ndarray, starts: np.ndarray, most: int = 1 << 18) -> np.ndarray:
    """Whether the ``LENGTH`` bytes at each of ``starts`` are also those at another one.

    All places are ranked by 8 bytes, those of the cover then by 16, 32, 64, 128 and 192.
    The strings are sorted about ``most`` at a time, by their first byte.  Those that tie
    in their first and last 8 bytes are told apart by the rank at the first shift that
    takes both to the cover.
    """
    padded = np.concatenate([text, np.zeros(LENGTH + 16 - len(text) % 8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        padded = (padded[:-step] << np.uint64(8 * step)) | padded[step:]
    near = ranks(padded[: (len(padded) - 8) // 8 * 8])
    rank = near.reshape(-1, 8)[:, COVER].ravel()

    def further(known: np.ndarray, step: int) -> np.ndarray:
        """Ranks by the bytes known from each place and from ``step`` bytes after it."""
        later = np.concatenate([known[step // 2 :] + 1, np.zeros(step // 2, np.int64)])
        return ranks(pair(known, later))

    for step in (8, 16, 32, 64, 64):
        rank = further(rank, step)

    found = np.zeros(len(starts), bool)
    by_byte = np.argsort(text[starts], kind="stable")
    sizes = np.bincount(text[starts], minlength=256)
    bucket = np.repeat(np.cumsum(sizes) // most, sizes)
    for chosen in np.split(by_byte, np.flatnonzero(np.diff(bucket)) + 1):
        at = starts[chosen]
        order, tie = same(pair(near[at], near[at + LENGTH - 8]))
        tied = np.bincount(tie)[tie] > 1
        chosen, at, tie = chosen[order][tied], at[order][tied], tie[tied]
        for shift in range(8):
            slot = SLOT[(at + shift) % 8]
            known = np.flatnonzero(slot >= 0)
            order, equal = same(pair(tie[known], rank[(at[known] + shift) // 8 * 4 + slot[known]]))
            again = np.zeros(len(order), bool)
            again[1:] = equal[1:] == equal[:-1]
            again[:-1] |= again[1:]
            found[chosen[known[order[again]]]] = True
    return found


def joined(starts: np.ndarray) -> list[dict]:
    """Runs of consecutive starts."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > 1)
    firsts, lasts = np.concatenate([starts[:1], starts[cuts + 1]]), np.concatenate([starts[cuts], starts[-1:]])
    return [{"first": a, "last": b} for a, b in zip(firsts.tolist(), lasts.tolist())]


SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
REMOVED = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def repeated_in_buckets(bodies: DataFrame) -> DataFrame:
    """(body_id, spans): runs of repeated strings in each piece, for (bucket, body_id, body, n) with ``n`` copies each."""

    def search(held: list[tuple]) -> pa.RecordBatch:
        ids, texts, copies = zip(*held)
        text = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        counts = np.diff(ends, prepend=0) - LENGTH + 1
        firsts = np.cumsum(counts) - counts
        offset = np.arange(counts.sum()) - np.repeat(firsts, counts)
        again = repeated_starts(text, np.repeat(ends - counts - LENGTH + 1, counts) + offset) | np.repeat(np.array(copies) > 1, counts)
        spans = [joined(np.flatnonzero(again[a : a + n])) for a, n in zip(firsts.tolist(), counts.tolist())]
        kept = [i for i, s in enumerate(spans) if s]
        return pa.RecordBatch.from_arrays([pa.array([ids[i] for i in kept], pa.binary()), pa.array([spans[i] for i in kept], SPANS)], ["body_id", "spans"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for bucket, *row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "body_id", "body", "n"))):
                if size > BLOCK and bucket != last:
                    yield search(held)
                    held, size = [], 0
                held.append(tuple(row))
                size, last = size + len(row[1]), bucket
        if held:
            yield search(held)

    return bodies.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(read, "body_id binary, spans array<struct<first: long, last: long>>")


def repeated_in_crowds(bodies: DataFrame) -> DataFrame:
    """The same by counting checksums of all strings, for buckets too large for one task."""
    at = F.explode(F.sequence(F.lit(0), F.octet_length("body") - LENGTH))
    strings = bodies.select("body_id", "n", "body", at.alias("at"))
    strings = strings.select("body_id", "n", "at", F.unhex(F.md5(F.expr(f"substring(body, at + 1, {LENGTH})"))).alias("string"))
    again = strings.groupBy("string").agg(F.sum("n").alias("copies")).where("copies > 1").select("string")
    alone = F.struct(F.col("at").cast("long").alias("first"), F.col("at").cast("long").alias("last"))
    return strings.join(again, "string").groupBy("body_id").agg(F.collect_set(alone).alias("spans"))


def in_buckets(df: DataFrame, column: str) -> DataFrame:
    """Writes ``df`` dealt out by ``column``, so that joins on it need not send the rows again."""
    spark, name = df.sparkSession, f"texts_{uuid.uuid4().hex}"
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}"
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(count, column).write.bucketBy(count, column).option("path", path).option("compression", "zstd").saveAsTable(name)
    return spark.table(name)


def drop_repeated_strings(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): each text as UTF-8 bytes without its repeated strings.

    A byte goes if it lies in ``LENGTH`` bytes that also start anywhere else, be it in
    the same text; all copies go, the first included.  ``spans`` are the removed runs of
    bytes (start, end), ``kept`` is what remains.  A null text is an empty one.  Rows are
    texts of their own even if they share a doc_id; a row that stands twice repeats itself.
    Columns other than doc_id and text are not used.  ``crowd`` is the number of pieces
    from which a bucket is searched by counting instead of sorting.
    """
    raw = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("raw")).withColumn("text_id", F.unhex(F.md5("raw")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "raw", 1 << 20):
            texts = part.column("raw").to_pylist()
            ends = np.cumsum([len(t) for t in texts])
            bucket, first, count, held = pieces(np.frombuffer(b"".join(texts), np.uint8), ends)
            of = np.searchsorted(ends, first, "right")
            first = first - np.concatenate([[0], ends])[of]
            yield pa.RecordBatch.from_arrays([pa.array(bucket), part.column("text_id").take(pa.array(of)), pa.array(first, pa.int32()), pa.array(count, pa.int32()), pa.array(held, pa.int32())], ["bucket", "text_id", "first", "count", "places"])

    places = raw.where(F.octet_length("raw") >= LENGTH).select("text_id", "raw").mapInArrow(cut, "bucket long, text_id binary, first int, count int, places int")
    shared = places.groupBy("bucket").agg(F.sum("places").alias("places")).where("places > 1").select("bucket")
    found = places.join(shared, "bucket").groupBy("text_id").agg(F.collect_set(F.struct("bucket", "first", "count")).alias("pieces"))
    texts = in_buckets(raw.join(found, "text_id", "left"), "text_id")

    sent = texts.select("text_id", "raw", F.explode("pieces").alias("p")).select("text_id", "p.bucket", "p.first", F.expr(f"substring(raw, p.first + 1, p.count + {LENGTH - 1})").alias("body"))
    sent = sent.withColumn("body_id", F.unhex(F.md5("body")))
    bodies = stored(sent.groupBy("bucket", "body_id").agg(F.first("body").alias("body"), F.count("*").alias("n")), "pieces")
    crowds = bodies.groupBy("bucket").agg(F.count("*").alias("size")).where(F.col("size") > crowd).select("bucket")
    if crowds.isEmpty():
        repeated = repeated_in_buckets(bodies)
    else:
        repeated = repeated_in_buckets(bodies.join(crowds, "bucket", "left_anti")).unionByName(repeated_in_crowds(bodies.join(crowds, "bucket")))

    starts = F.transform("spans", lambda s: F.struct((F.col("first") + s["first"]).alias("first"), (F.col("first") + s["last"]).alias("last")))
    by_text = sent.select("text_id", "first", "body_id").join(repeated, "body_id").groupBy("text_id").agg(F.array_sort(F.flatten(F.collect_set(starts))).alias("starts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "raw"):
            spans, kept = [], []
            for text, starts in zip(part.column("raw").to_pylist(), part.column("starts").to_pylist()):
                gone = []
                for run in starts or ():
                    if gone and run["first"] <= gone[-1]["end"]:
                        gone[-1]["end"] = max(gone[-1]["end"], run["last"] + LENGTH)
                    else:
                        gone.append({"start": run["first"], "end": run["last"] + LENGTH})
                cuts = [0, *(at for span in gone for at in span.values()), len(text)]
                spans.append(gone)
                kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            sizes = pc.binary_length(part.column("raw")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, pa.array(spans, REMOVED), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.select("text_id", "doc_id", "raw").join(by_text, "text_id", "left").select("doc_id", "raw", "starts").mapInArrow(remove, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
