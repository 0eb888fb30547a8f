"""Words, folds and bounded batches shared by the corpus operators.

A word is a run of characters other than the six ASCII white-space characters.
Text travels to Python as UTF-8 bytes: ``bytes.split`` cuts at exactly those
characters and ``bytes.lower`` changes exactly A to Z.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.session import checkpoint_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    cut = F.split(F.coalesce(text, F.lit("")), WHITE_SPACE)
    return F.filter(cut, lambda w: w != "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` reads it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: the checksum of its id's digits, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a new table in the shared checkpoint folder and reads it back."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that ``column`` holds about ``most`` bytes in each piece."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


class WordHashes(dict):
    """64-bit hashes of words, remembered for up to ``LIMIT`` words at a time."""

    LIMIT = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that any of their bits may serve as a hash."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(33))


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` words; a shorter text counts as one run."""
    if not len(hashes):
        return hashes
    span = min(length, len(hashes))
    out = np.full(len(hashes) - span + 1, span, np.uint64)
    for k in range(span):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(out)]
    return mixed(out)
