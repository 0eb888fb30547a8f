"""Token ids in a compact binary table, packed by patched frame of reference.

Documents are encoded in ascending order of their id.  A segment holds the ids
of many whole documents; it is cut into blocks of ``BLOCK`` ids.  Each block
stores its minimum, the offsets above it at a bit width that fits most of them,
and the rest in a list of exceptions.  Block starts are indexed, so a reader
can unpack any block alone.  Segments are rows of a Parquet table: Spark commits
them whole, on any shared storage.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesforge.llm.text import slices

BLOCK = 128
SEGMENT_SCHEMA = """part int, seq long, before long, doc_ids array<long>, sizes array<int>, n_ids long, minima binary,
    widths binary, starts binary, packed binary, exception_at binary, exception_value binary"""


def pack(ids: np.ndarray, fitting: float = 0.9) -> dict[str, bytes]:
    """Packs ids; ``fitting`` is the share of a block's ids that its width must hold."""
    count = -(-len(ids) // BLOCK)
    table = np.zeros((count, BLOCK), np.uint32)
    table.ravel()[: len(ids)] = ids
    if len(ids) % BLOCK:
        table[-1, len(ids) % BLOCK :] = ids[-1]
    minima = table.min(1) if count else np.zeros(0, np.uint32)
    table -= minima[:, None]
    bits = np.frexp(table.astype(float))[1].astype(np.uint8)
    widths = np.sort(bits, 1)[:, int(fitting * (BLOCK - 1))] if count else np.zeros(0, np.uint8)
    at = np.flatnonzero((bits > widths[:, None]).ravel())
    values = table.ravel()[at]
    sizes = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        flags = (table[rows, :, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
        data = np.packbits(flags.astype(np.uint8).reshape(len(rows), -1), axis=1, bitorder="little")
        packed[starts[rows, None] + np.arange(data.shape[1])] = data
    return {
        "minima": minima.astype("<u4").tobytes(),
        "widths": widths.tobytes(),
        "starts": starts.astype("<u8").tobytes(),
        "packed": packed.tobytes(),
        "exception_at": at.astype("<u4").tobytes(),
        "exception_value": values.astype("<u4").tobytes(),
    }


def unpack(segment: dict, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids of the blocks ``first`` to ``last`` (exclusive); by default of the whole segment."""
    minima = np.frombuffer(segment["minima"], "<u4")[first:last]
    widths = np.frombuffer(segment["widths"], np.uint8)[first:last]
    starts = np.frombuffer(segment["starts"], "<u8")[first:last].astype(np.int64)
    packed = np.frombuffer(segment["packed"], np.uint8)
    table = np.zeros((len(minima), BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        data = packed[starts[rows, None] + np.arange(int(width) * (BLOCK // 8))]
        flags = np.unpackbits(data, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
        out = np.zeros((len(rows), BLOCK), np.uint32)
        for k in range(width):
            out |= flags[:, :, k].astype(np.uint32) << np.uint32(k)
        table[rows] = out
    at = np.frombuffer(segment["exception_at"], "<u4").astype(np.int64) - first * BLOCK
    inside = (at >= 0) & (at < table.size)
    table.ravel()[at[inside]] = np.frombuffer(segment["exception_value"], "<u4")[inside]
    table += minima[:, None]
    return table.ravel()[: max(0, segment["n_ids"] - first * BLOCK)]


class Encoder:
    """Encodes texts with a tokenizer file's content, remembering the ids of frequent words.

    A byte-level tokenizer never joins a word with what stands before its space,
    unless three or more white-space characters meet, or two at the text's end.
    So a text may be encoded word by word; those with such runs are encoded
    whole, and so are texts that spell out one of the tokenizer's added tokens.
    """

    LIMIT = 1_000_000

    def __init__(self, content: str, markers: bool = False):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = not markers
        rules = json.loads(content)
        cut = rules.get("pre_tokenizer") or {}
        self.by_word = rules.get("normalizer") is None and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        self.added = [t["content"] for t in rules.get("added_tokens") or []]
        self.long_run = re.compile(r"\s{3}")
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.spaced = any(" " in a for a in self.added)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where those of each text end."""
        flat, ends = array("I"), []
        for at in range(0, len(texts), 20_000):
            for coded in self.tokenizer.encode_batch_fast(texts[at : at + 20_000], add_special_tokens=False):
                flat.extend(coded.ids)
                ends.append(len(flat))
        return np.array(flat, np.uint32), np.array(ends, np.int64)

    def _word_ids(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``_ids`` of words with the space before them: many are encoded as one text.

        Only the first token of such a word starts with a space, which tells them apart again.
        """
        ids, _ = self._ids(["".join(units[at : at + 100]) for at in range(0, len(units), 100)])
        begins = np.flatnonzero(self.opens[ids])
        return (ids, np.append(begins[1:], len(ids))) if len(begins) == len(units) and not self.spaced else self._ids(units)

    def _undivided(self, text: str) -> bool:
        """Whether a text must be encoded whole."""
        return not self.by_word or text[-2:].isspace() or any(a in text for a in self.added) or bool(self.long_run.search(text))

    def _look_up(self, units: list[str]) -> np.ndarray:
        """The number of each unit: unit k has the ids from ``ends[k]`` to ``ends[k + 1]`` of ``flat``."""
        missing = set(units).difference(self.known)
        if len(self.known) + len(missing) > self.LIMIT or len(self.flat) > 8 * self.LIMIT:
            self._forget()
            missing = set(units)
        plain = [u for u in missing if u[:1] == " " and not u[1:2].isspace() and not u[-1].isspace()]
        other = list(missing.difference(plain))
        for some, encode in ((plain, self._word_ids), (other, self._ids)):
            if some:
                ids, ends = encode(some)
                self.known.update(zip(some, range(len(self.ends) - 1, len(self.ends) - 1 + len(some))))
                self.ends = np.concatenate([self.ends, len(self.flat) + ends])
                self.flat = np.concatenate([self.flat, ids])
        found = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
        for unit in [u for u in missing if len(u) > 64]:
            del self.known[unit]
        return found

    def _by_word(self, texts: list[str]) -> list[bytes]:
        """Looks each distinct word up once and copies its ids to all its places."""
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        coded, begins = words.values.dictionary_encode(), words.offsets.to_numpy()
        later = [" " + w for w in coded.dictionary.to_numpy(zero_copy_only=False)]
        first = words.values.take(words.offsets[:-1]).to_pylist()
        place = coded.indices.to_numpy().copy()
        place[begins[:-1]] = len(later) + np.arange(len(texts))
        units = self._look_up(later + first)[place]
        starts, taken = self.ends[units], self.ends[units + 1] - self.ends[units]
        ends = np.concatenate([[0], np.cumsum(taken)])
        ids = self.flat[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], taken)]
        cuts = ends[begins]
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]

    def encode(self, texts: list[str], end: int) -> list[bytes]:
        """Little-endian 32-bit ids of each text, followed by ``end``."""
        whole = [self._undivided(text) for text in texts]
        ids, ends = self._ids([t for t, w in zip(texts, whole) if w])
        at_once = (part.tobytes() for part in np.split(ids, ends[:-1]))
        divided = iter(self._by_word([t for t, w in zip(texts, whole) if not w]))
        stop = struct.pack("<I", end)
        return [next(at_once if w else divided) + stop for w in whole]


@lru_cache(maxsize=1)
def _encoder(content: str, markers: bool = False) -> Encoder:
    return Encoder(content, markers)


def pack_documents(docs: DataFrame, tokenizer_json: str, end: int = 2, markers: bool = False) -> DataFrame:
    """Segments of packed ids of every whole text, in ascending order of ``doc_id``.

    ``tokenizer_json`` is the content of a tokenizer file, so executors need no
    copy of it.  A special token spelled out in a text is plain text, unless
    ``markers`` is set: then it becomes that token.  A null text counts as empty and holds ``end`` alone.  Repeated
    ids stay as separate documents; null ids come first.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("raw"))
        .repartitionByRange(F.col("doc_id"), F.xxhash64("raw"))
        .sortWithinPartitions("doc_id", F.xxhash64("raw"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks already fill all cores; the tokenizer's own threads would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder, part, before = _encoder(shared.value, markers), TaskContext.get().partitionId(), 0
        for seq, rows in enumerate(slices(batches, "raw", 1 << 20)):
            encoded = encoder.encode(rows.column("raw").to_pylist(), end)
            ids = np.frombuffer(b"".join(encoded), "<u4")
            row = {
                "part": part,
                "seq": seq,
                "before": before,
                "doc_ids": rows.column("doc_id").to_pylist(),
                "sizes": [len(e) // 4 for e in encoded],
                "n_ids": len(ids),
            } | pack(ids)
            before += len(ids)
            yield pa.RecordBatch.from_pylist([row], SEGMENT_ARROW)

    return ordered.mapInArrow(write, SEGMENT_SCHEMA)


SEGMENT_ARROW = pa.schema(
    [("part", pa.int32()), ("seq", pa.int64()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32()))]
    + [("n_ids", pa.int64())]
    + [(name, pa.binary()) for name in ("minima", "widths", "starts", "packed", "exception_at", "exception_value")]
)


def token_index(segments: DataFrame) -> DataFrame:
    """Reads packed segments back: per document its position, length and checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # One row per written partition, however large the table is.
    offset = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("part", F.coalesce(offset, F.lit(0)).alias("offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = unpack(row).astype("<u4")
                ends = np.cumsum(row["sizes"])
                begins = ends - row["sizes"]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "start": pa.array(begins + row["before"] + row["offset"], pa.int64()),
                        "n_tokens": pa.array(row["sizes"], pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    return segments.join(F.broadcast(offsets), "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
