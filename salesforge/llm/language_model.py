"""Scores texts with a bigram model smoothed by deleted interpolation.

A word's probability mixes maximum-likelihood estimates of three orders: given
the word before it, on its own, and uniform.  The weights depend on how often
the word before it was seen; expectation-maximisation finds them on counts held
out from the estimates.

Counting and scoring share one exchange.  Documents are stored in blocks.  Each
block sends its distinct words and pairs, packed and cut into shards by hash;
each shard adds up what all blocks hold and answers every block in its own
order.  No task holds the vocabulary, and a frequent word costs each block one entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesforge.llm.text import WordHashes, mixed, stored

BLOCK_BYTES = 3 << 20
SHARD_KEYS = 800_000
EVEN_BYTES = 16 << 30  # of text; beyond it blocks and shards grow, see ``growth``
BLOCKS_PER_TASK = 2  # blocks travel to Python together with all their counts
END = b" "  # stands for the end of a text; no word is a space
ROLES = {"scored": 0, "counted": 1, "deleted": 2}
BINS = 8  # bins of a probability's logarithm per power of two
BUCKETS = 24
TOTAL = "<i8"  # counts over all blocks outgrow 32 bits; those of one block do not


def growth(size: int) -> float:
    """How much larger than usual blocks and shards are for ``size`` bytes of text.

    Each block sends a row to each shard.  With the square root of the input in
    both sizes, the number of those rows grows in proportion to the input.
    """
    return max(1.0, (size / EVEN_BYTES) ** 0.5)


def blocks(docs: DataFrame, role: Column, most: int = BLOCK_BYTES) -> DataFrame:
    """Documents of one role in immutable blocks of about ``most`` bytes, each with a name of its own."""
    raw = docs.select(F.col("doc_id").cast("long").alias("doc_id"), role.cast("int").alias("role"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("raw"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        rows: dict[int, list] = {}
        held: dict[int, int] = {}

        def block(role: int) -> pa.RecordBatch:
            nonlocal name
            name, held[role] = name + 1, 0
            ids, texts = zip(*rows.pop(role))
            kinds = {"block": pa.int64(), "role": pa.int32(), "doc_ids": pa.list_(pa.int64()), "texts": pa.list_(pa.binary())}
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((name, role, ids, texts), kinds.values())], list(kinds))

        for batch in batches:
            for doc_id, role, text in zip(*(batch.column(c) for c in ("doc_id", "role", "raw"))):
                role, text = role.as_py(), text.as_py()
                rows.setdefault(role, []).append((doc_id.as_py(), text))
                held[role] = held.get(role, 0) + len(text)
                if held[role] >= most:
                    yield block(role)
        for role in list(rows):
            yield block(role)

    return stored(raw.mapInArrow(gather, "block long, role int, doc_ids array<long>, texts array<binary>"), "blocks")


def planes(values: np.ndarray) -> bytes:
    """Integers by place of their bytes, compressed, after the length of these bytes.

    Most counts are small, so a block's row with all its counts stays small on
    its way through joins and to Python.
    """
    raw = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def from_planes(data: bytes, kind: str) -> np.ndarray:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


class Block:
    """The tokens of a block's documents, as places in its sorted distinct keys."""

    def __init__(self, texts: list[bytes], hashes: WordHashes):
        each = [hashes.of([*t.lower().split(), END]) for t in texts]
        self.sizes = np.array([len(e) for e in each])
        self.first = np.cumsum(self.sizes) - self.sizes
        word = mixed(np.concatenate(each))
        before = np.roll(word, 1)
        before[self.first] = mixed(np.array([hashes[END]], np.uint64))
        pair = mixed(before * np.uint64(0x9E3779B97F4A7C15) + word)
        self.keys, self.place = np.unique(np.concatenate([word, pair]), return_inverse=True)
        self.word, self.pair = np.split(self.place, 2)
        self.before = np.roll(self.word, 1)
        self.before[self.first] = np.searchsorted(self.keys, mixed(np.array([hashes[END]], np.uint64)))[0]


def shard_bounds(shards: int) -> np.ndarray:
    """The least key of each shard but the first."""
    return np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)


def add_up(group: pd.DataFrame) -> pd.DataFrame:
    """A shard's counts over all blocks, sent back to each block in the order of its keys."""
    each = [np.cumsum(from_planes(k, "<u8"), dtype=np.uint64) for k in group["keys"]]
    keys, sizes = np.concatenate(each), [len(k) for k in each]
    unique, place = np.unique(keys, return_inverse=True)
    word = np.zeros(len(unique), bool)
    word[place] = np.concatenate([np.unpackbits(np.frombuffer(w, np.uint8), count=n) for w, n in zip(group["is_word"], sizes)])
    total = lambda name: np.bincount(place, np.concatenate([from_planes(c, "<u4") for c in group[name]]), len(unique)).astype(np.int64)
    counts, deleted = total("counts"), total("deleted")
    cuts = np.cumsum(sizes)[:-1]
    spread = lambda values: [planes(x) for x in np.split(values[place].astype(TOTAL), cuts)]
    return pd.DataFrame(
        {
            "block": group["block"], "role": group["role"], "shard": group["shard"], "counts": spread(counts), "deleted": spread(deleted),
            "tokens": counts[word].sum(), "tokens_deleted": deleted[word].sum(), "kinds": int((counts[word] > 0).sum()),
        }
    )


def count_tokens(held: DataFrame, shards: int) -> DataFrame:
    """(block, shard, counts, deleted): how often each key of a block occurs in all of them.

    ``counts`` covers every document the model learns from, ``deleted`` those of
    them that are held out to find the weights.  Both follow the block's own
    order of keys.  ``words``, ``tokens`` and ``kinds`` describe a shard as a whole.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bounds = WordHashes(), shard_bounds(shards)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                own = Block(row["texts"], hashes)
                held_here = np.bincount(own.place, minlength=len(own.keys)).astype("<u4")
                none = np.zeros_like(held_here)
                counted = held_here if row["role"] else none
                deleted = held_here if row["role"] == ROLES["deleted"] else none
                is_word = np.zeros(len(own.keys), bool)
                is_word[own.word] = True
                cuts = [0, *np.searchsorted(own.keys, bounds), len(own.keys)]
                pieces = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array(range(shards), pa.int32()),
                        "block": pa.array([row["block"]] * shards, pa.int64()),
                        "role": pa.array([row["role"]] * shards, pa.int32()),
                        "keys": pa.array([planes(np.diff(own.keys[p], prepend=np.uint64(0))) for p in pieces], pa.binary()),
                        "is_word": pa.array([np.packbits(is_word[p]).tobytes() for p in pieces], pa.binary()),
                        "counts": pa.array([planes(counted[p]) for p in pieces], pa.binary()),
                        "deleted": pa.array([planes(deleted[p]) for p in pieces], pa.binary()),
                    }
                )

    sent = held.mapInArrow(send, "shard int, block long, role int, keys binary, is_word binary, counts binary, deleted binary")
    reply = "block long, role int, shard int, counts binary, deleted binary, tokens long, tokens_deleted long, kinds long"
    return stored(sent.groupBy("shard").applyInPandas(add_up, reply), "counts")


def answered(held: DataFrame, counts: DataFrame, *names: str) -> DataFrame:
    """Each block with the named counts of all its keys."""
    tasks = max(1, -(-held.count() // BLOCKS_PER_TASK))
    replies = counts.repartition(tasks, "block").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("shard", *names))).alias("replies"))
    return held.repartition(tasks, "block").join(replies, "block")


def _estimates(own: Block, counts: np.ndarray, total: int, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the context, and the estimates of the three orders, per token."""
    context = counts[own.before]
    pair = np.divide(counts[own.pair], context, out=np.zeros(len(context)), where=context > 0)
    alone = counts[own.word] / max(total, 1)
    bucket = np.minimum(np.frexp(context.astype(float))[1], BUCKETS - 1)
    return bucket, np.stack([np.minimum(pair, 1), alone, np.full(len(alone), 1 / (kinds + 1))])


def find_weights(held: DataFrame, counts: DataFrame, total: int, kinds: int, rounds: int = 40) -> np.ndarray:
    """Mixture weights (bucket, order) by expectation-maximisation on deleted documents.

    Estimates come from the counts without the deleted documents.  Tokens are
    added up by bucket and by the rounded logarithms of their estimates, so the
    rounds run on one table of bounded size.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                own = Block(row["texts"], hashes)
                seen, gone = (np.concatenate([from_planes(r[c], TOTAL) for r in row["replies"]]) for c in ("counts", "deleted"))
                bucket, orders = _estimates(own, seen - gone, total, kinds)
                pair, alone = np.round(np.log2(np.maximum(orders[:2], 2.0**-60)) * BINS).astype(np.int64) + 1000
                found, many = np.unique((bucket * 2000 + pair) * 2000 + alone, return_counts=True)
                columns = found // 4_000_000, found // 2000 % 2000 - 1000, found % 2000 - 1000, many
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], ["bucket", "pair", "alone", "n"])

    mine = F.col("role") == ROLES["deleted"]
    rows = answered(held.where(mine), counts.where(mine), "counts", "deleted").mapInArrow(tally, "bucket long, pair long, alone long, n long")
    table = rows.groupBy("bucket", "pair", "alone").agg(F.sum("n").alias("n")).collect()
    weights = np.full((BUCKETS, 3), 1 / 3)
    if table:
        bucket, pair, alone, n = np.array([tuple(r) for r in table]).T
        value = lambda b: np.where(b <= -60 * BINS, 0.0, 2.0 ** (b / BINS))
        orders = np.stack([value(pair), value(alone), np.full(len(n), 1 / (kinds + 1))], 1)
        for _ in range(rounds):
            share = weights[bucket] * orders
            share *= (n / share.sum(1))[:, None]
            summed = np.stack([np.bincount(bucket, share[:, k], BUCKETS) for k in range(3)], 1) + 0.1
            weights = summed / summed.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, role: Column) -> DataFrame:
    """Log10 probabilities of every whole text, under the model and a unigram base.

    ``role`` says what each document is for: 0 only scored, 1 counted, 2 counted
    and also held out to find the weights.  Returns doc_id, n_tokens, n_known,
    train_tokens, base_score and score, one row for each row of ``docs``.  A
    text's end counts as a token, so a null or empty text has one.  Without any
    counted document every estimate but the uniform one is 0.
    """
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    held = blocks(docs, role, int(BLOCK_BYTES * growth(size)))
    counts = count_tokens(held, max(1, -(-size // int(6 * SHARD_KEYS * growth(size)))))
    whole = counts.groupBy("shard").agg(F.max("tokens").alias("tokens"), F.max("tokens_deleted").alias("gone"), F.max("kinds").alias("kinds"))
    total, gone, kinds = (int(x or 0) for x in whole.agg(F.sum("tokens"), F.sum("gone"), F.sum("kinds")).first())
    weights = find_weights(held, counts, total - gone, kinds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                own = Block(row["texts"], hashes)
                seen = np.concatenate([from_planes(r["counts"], TOTAL) for r in row["replies"]])
                bucket, orders = _estimates(own, seen, total, kinds)
                mixture = np.log10((weights[bucket].T * orders).sum(0))
                known = seen[own.word]
                base = np.log10((known + 0.5) / (total + 0.5 * (kinds + 1)))
                summed = lambda values: np.add.reduceat(values, own.first)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_ids"], pa.int64()),
                        "n_tokens": pa.array(own.sizes, pa.int64()),
                        "n_known": pa.array(summed((known > 0).astype(np.int64))),
                        "train_tokens": pa.array(np.full(len(own.sizes), total), pa.int64()),
                        "base_score": pa.array(summed(base)),
                        "score": pa.array(summed(mixture)),
                    }
                )

    return answered(held, counts, "counts").mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
