"""Removes repeated passages, and single lines that many documents share.

A line goes if it lies in a passage of ``MATCH`` words or more that occurs
earlier.  Every such passage is covered by its shortest runs of whole lines that
hold ``MATCH`` words, those that start at a line and those that end at one.  So
each run is hashed, and all its places but the first are removed.  The same holds
for a shorter line once it stands in ``MANY`` documents: notices and menus
are shorter than passages, while a few equal short lines may be chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.llm.text import slices, stored

MATCH, MANY = 40, 7


def line_table(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number, hash and word count of each line that has a word; outer white space is ignored."""
    kept = [(i, xxhash.xxh64_intdigest(line.strip()), len(line.split())) for i, line in enumerate(text.split(b"\n")) if line.strip()]
    table = np.array(kept, np.uint64).reshape(-1, 3)
    return table[:, 0].astype(np.int64), table[:, 1], table[:, 2].astype(np.int64)


def fingerprints(hashes: np.ndarray, sizes: np.ndarray) -> dict[tuple[int, int], int]:
    """First and last line of the shortest runs of ``MATCH`` words from and up to each line, with their hashes."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    ends = np.searchsorted(total, total[:-1] + MATCH) - 1
    starts = np.searchsorted(total, total[1:] - MATCH, "right") - 1
    runs = {(i, int(j)) for i, j in enumerate(ends) if j < len(hashes)} | {(int(i), j) for j, i in enumerate(starts) if i >= 0}
    return {(i, j): xxhash.xxh64_intdigest(hashes[i : j + 1].tobytes()) for i, j in sorted(runs)}


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, lines): numbers of the lines in repeated runs or shared by many, for documents that have some.

    Lines without a word that stand within a run are among them.
    """
    raw = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("raw")).where("raw is not null")
    kinds = {"print": pa.int64(), "start": pa.int64(), "stop": pa.int64(), "again": pa.bool_(), "short": pa.bool_()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "raw"):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("raw").to_pylist()):
                places, hashes, sizes = line_table(text)
                if len(places):
                    found = fingerprints(hashes, sizes)
                    long = len(found)
                    found |= {(i, i): xxhash.xxh64_intdigest(hashes[i : i + 1].tobytes()) for i in np.flatnonzero(sizes < MATCH).tolist()}
                    prints = np.array(list(found.values()), np.uint64).view(np.int64)
                    again = np.ones(len(prints), bool)
                    again[np.unique(prints, return_index=True)[1]] = False
                    start, stop = places[np.array(list(found))].T
                    rows.append({"doc_id": doc_id, "print": prints, "start": start, "stop": stop, "again": again, "short": np.arange(len(prints)) >= long})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64())] + [(x, pa.list_(kind)) for x, kind in kinds.items()]))

    schema = "doc_id long, print array<long>, start array<long>, stop array<long>, again array<boolean>, short array<boolean>"
    tables = stored(raw.mapInArrow(read, schema), "lines").dropDuplicates(["doc_id"])
    places = tables.select("doc_id", F.explode(F.arrays_zip(*kinds)).alias("p")).select("doc_id", "p.*")
    held = places.groupBy("print", "short").agg(F.min("doc_id").alias("source"), F.count("*").alias("n"), F.count_if(~F.col("again")).alias("documents"))
    first = held.where(F.when(F.col("short"), F.col("documents") >= MANY).otherwise(F.col("n") > 1))
    later = places.join(first.select("print", "source"), "print").where("doc_id != source or again")
    runs = later.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("runs"))
    return runs.select("doc_id", F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["stop"])))).alias("lines"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text, removed_lines): every document without its repeated runs and shared lines.

    The earliest copy, by doc_id and line, stays, and so do lines without a word.
    A null text stays null.  Rows that share a doc_id are one document to this
    operator: the copies of a row are cut alike, never against each other.
    """
    runs = repeated_runs(docs).toDF("d", "gone")
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda line, i: ~F.array_contains("gone", i.cast("long")) | ~line.rlike(r"[^\x20\x09-\x0D]"))
    cut = docs.select(F.col("doc_id"), "text").join(runs, F.col("doc_id") == F.col("d"), "left").select("doc_id", "text", F.when(F.col("gone").isNotNull(), kept).alias("kept"))
    removed = F.when(F.col("kept").isNull(), 0).otherwise(F.size(lines) - F.size("kept")).cast("long")
    return cut.select("doc_id", F.coalesce(F.array_join("kept", "\n"), "text").alias("text"), removed.alias("removed_lines"))
