"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents carry labels, so words get theirs first: a word is toxic if it
stands in many different contexts of toxic documents and hardly ever in clean
ones.  Counting contexts rather than occurrences keeps
the private vocabulary of a text with many copies from looking toxic.  The
chain learns from windows of those labelled words; forward-backward marginals
then tag whole texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesforge.llm.text import slices, words

FEATURES = 1 << 18
STEMS = (4, 6)


@dataclass(frozen=True)
class Tagger:
    """Weights of the hashed word features for the toxic label, and label transitions."""

    weights: np.ndarray
    transition: np.ndarray


def features(word: bytes) -> list[int]:
    """Hashed features of a word: itself, its first letters and its ending."""
    bare = word.strip(b".,;:!?\"'()*#%&$").lower()
    named = [b"w" + bare, b"e" + bare[-3:]] + [b"%d" % n + bare[:n] for n in STEMS]
    return [xxhash.xxh32_intdigest(x) % FEATURES for x in named]


def chain_marginals(odds: np.ndarray, first: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of label 1 and expected transitions of many chains laid end to end.

    ``odds`` is each token's factor for label 1 against label 0, ``first`` marks
    where a chain starts.  The steps are 2 x 2 matrices; their running products
    are taken over many equal blocks side by side, then blocks are linked.
    """
    n = len(odds)
    side = max(1, int(np.sqrt(n)))
    blocks = -(-n // side)
    step = np.tile(np.eye(2), (blocks * side, 1, 1))
    step[:n] = np.where(first[:, None, None], 1.0, transition)
    step[:n, :, 1] *= odds[:, None]
    step[:n] /= step[:n].sum((1, 2), keepdims=True)
    step = step.reshape(blocks, side, 2, 2)

    def run(order: range, before: bool) -> np.ndarray:
        """Normalised messages: into each token from the left, or from the right."""
        product = np.tile(np.eye(2), (blocks, 1, 1))
        products = np.empty_like(step)
        for k in order:
            product = product @ step[:, k] if before else step[:, k] @ product
            product /= product.sum((1, 2), keepdims=True)
            products[:, k] = product
        carry, edge = np.full(2, 0.5), np.empty((blocks, 2))
        for b in range(blocks) if before else reversed(range(blocks)):
            edge[b] = carry
            last = products[b, order[-1]]
            carry = carry @ last if before else last @ carry
            carry /= carry.sum()
        out = np.einsum("bi,bkij->bkj", edge, products) if before else np.einsum("bkij,bj->bki", products, edge)
        return (out / out.sum(-1, keepdims=True)).reshape(-1, 2)[:n]

    forward = run(range(side), True)
    into = run(range(side - 1, -1, -1), False)  # at t: everything from t's own step on
    after = np.vstack([into[1:], [[0.5, 0.5]]])
    both = forward * after
    marginal = both[:, 1] / both.sum(1)
    joint = forward[:-1, :, None] * step.reshape(-1, 2, 2)[1:n] * after[1:, None, :]
    joint /= joint.sum((1, 2), keepdims=True)
    return marginal, joint[~first[1:]].sum(0)


def windows_marginals(odds: np.ndarray, first: np.ndarray, transition: np.ndarray, most: int = 50_000) -> tuple[np.ndarray, np.ndarray]:
    """``chain_marginals`` of many short chains, about ``most`` tokens at a time to save memory."""
    begins = np.flatnonzero(first)
    cuts = np.unique(begins[np.searchsorted(begins, np.arange(0, len(odds), most), "right") - 1])
    parts = [chain_marginals(odds[a:b], first[a:b], transition) for a, b in zip(cuts, [*cuts[1:], len(odds)])]
    return np.concatenate([marginal for marginal, _ in parts]), sum(expected for _, expected in parts)


def labelled_documents(docs: DataFrame, labels: DataFrame, most: int = 8_000) -> DataFrame:
    """About ``most`` documents of each label, or all if there are fewer, chosen by a hash of their ids.

    Only ids meet the labels; texts are read for the chosen documents alone.  A
    document with several labels is toxic if any of them says so.
    """
    marked = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    known = marked.join(docs.select("doc_id"), "doc_id", "left_semi")
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    parts = 1 << 40
    share = lambda toxic: F.lit(min(parts, parts * most // max(1, sizes.get(toxic, 0))))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < F.when(F.col("toxic") == 1, share(1)).otherwise(share(0)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")


def labelled_windows(
    docs: DataFrame, labels: DataFrame, window: int = 40, toxic_windows: int = 10_000, clean_windows: int = 30_000, longest: int = 100
) -> DataFrame:
    """A bounded sample of word windows with their document's label.

    At most ``toxic_windows`` and ``clean_windows`` rows come back, chosen by a
    hash of their words so that reruns agree.  Words over ``longest`` characters
    teach nothing and are left out.
    """
    tokens = F.filter(words(F.col("text")), lambda w: F.length(w) <= longest)
    cut = (
        labelled_documents(docs, labels)
        .select("toxic", tokens.alias("words"))
        .where(F.size("words") > 0)
        .select("toxic", "words", F.explode(F.sequence(F.lit(1), F.size("words"), F.lit(window))).alias("at"))
        .select("toxic", F.array_join(F.slice("words", F.col("at"), window), " ").alias("words"))
        .distinct()
    )
    order = F.xxhash64("words")
    toxic = cut.where("toxic = 1").orderBy(order).limit(toxic_windows)
    return toxic.unionByName(cut.where("toxic = 0").orderBy(order).limit(clean_windows))


def _different(words: np.ndarray, contexts: np.ndarray, size: int) -> np.ndarray:
    """How many different contexts each of the words 0 to ``size`` has."""
    order = np.lexsort((contexts, words))
    words, contexts = words[order], contexts[order]
    fresh = np.ones(len(words), bool)
    fresh[1:] = (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1])
    return np.bincount(words[fresh], minlength=size)


def toxic_words(rows: list[tuple[int, list[bytes]]], surprise: float = 24.0, ratio: float = 10.0) -> set[bytes]:
    """Words that stand in far more contexts of toxic windows than chance allows.

    ``surprise`` is the least log-likelihood ratio, ``ratio`` the least excess
    over their frequency in clean windows.
    """
    known: dict[bytes, int] = {b"": 0}
    sizes, contexts = [1, 1], []
    for label in (0, 1):
        lengths = np.array([len(ws) for toxic, ws in rows if toxic == label], np.int64)
        padded = np.array([known.setdefault(w, len(known)) for toxic, ws in rows if toxic == label for w in (b"", *ws, b"")], np.int64)
        ends = np.cumsum(lengths + 2)
        inside = np.ones(len(padded), bool)
        inside[ends - 1] = inside[ends - lengths - 2] = False
        at = np.flatnonzero(inside)
        sizes[label] += len(at)
        contexts.append((padded[at], padded[at - 1], padded[at + 1]))
    clean, bad = (_different(word, left * len(known) + right, len(known)) for word, left, right in contexts)
    share = sizes[1] / sum(sizes)

    def stands_out(clean: int, bad: int) -> bool:
        usual = (clean + bad) * share
        gain = 2 * (bad * math.log(bad / usual) + clean * math.log(max(clean, 1) / (clean + bad - usual))) if bad > usual else 0
        return gain >= surprise and bad * (1 - share) >= ratio * share * clean

    return {word for word, at in known.items() if len(word) > 2 and bad[at] and stands_out(int(clean[at]), int(bad[at]))}


def fit_tagger(sample: list[tuple[int, str]], rounds: int = 40, penalty: float = 0.05) -> Tagger:
    """Fits the chain by AdaGrad on the penalised likelihood of labelled windows.

    Windows with a toxic word are all used, next to three times as many without.
    """
    same: dict[bytes, bytes] = {}  # one object per distinct word, however often it occurs
    bare = lambda w: same.setdefault(b := w.strip(b".,;:!?\"'()*#%&$").lower(), b)
    rows = [(int(toxic), list(map(bare, text.encode().split()))) for toxic, text in sample]
    bad_words = toxic_words(rows)
    marked = [not bad_words.isdisjoint(ws) for _, ws in rows]
    spare = 3 * sum(marked)
    rows = [r for r, m in zip(rows, marked) if m] + [r for r, m in zip(reversed(rows), reversed(marked)) if not m][:spare]
    vocabulary: dict[bytes, int] = {}
    index = np.array([vocabulary.setdefault(w, len(vocabulary)) for _, ws in rows for w in ws], np.int64)
    if not len(index) or not bad_words:
        return Tagger(np.full(FEATURES, -2.0, np.float32), np.ones((2, 2)))
    first = np.zeros(len(index), bool)
    first[np.cumsum([0] + [len(ws) for _, ws in rows[:-1]])] = True
    bad = np.array([w in bad_words for w in vocabulary])
    truth = bad[index] * np.repeat([float(toxic) for toxic, _ in rows], [len(ws) for _, ws in rows])
    hashed = np.array([features(w) for w in vocabulary])
    weights, bias, trans = np.zeros(FEATURES), -2.0, np.zeros((2, 2))
    pairs = np.zeros((2, 2))
    inner = ~first[1:]
    np.add.at(pairs, (truth[:-1][inner].astype(int), truth[1:][inner].astype(int)), 1)
    speed, speed_t = np.full(FEATURES, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        score = weights[hashed].sum(1) + bias
        marginal, expected = windows_marginals(np.exp(np.clip(score, -30, 30))[index], first, np.exp(trans))
        by_word = np.bincount(index, truth - marginal, len(vocabulary))
        slope = np.bincount(hashed.ravel(), np.repeat(by_word, hashed.shape[1]), FEATURES) - penalty * weights
        speed += slope**2
        weights += 0.5 * slope / np.sqrt(speed)
        slope_t = pairs - expected - trans
        speed_t += slope_t**2
        trans += 0.1 * slope_t / np.sqrt(speed_t)
    return Tagger((weights + bias / hashed.shape[1]).astype(np.float32), np.exp(trans))


class _Odds(dict):
    """Factor for the toxic label per word, remembered for a bounded number of words."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights.tolist()

    def __missing__(self, word: bytes) -> float:
        if len(self) >= 200_000:
            self.clear()
        value = self[word] = math.exp(max(-30.0, min(30.0, sum([self.weights[i] for i in features(word)]))))
        return value


def _spans(text: bytes, marginals: np.ndarray, least: float) -> list[dict]:
    """Code-point offsets of runs of words whose marginal reaches ``least``."""
    out, at, open_ = [], 0, False
    for word, p in zip(text.split(), marginals):
        start = text.index(word, at)
        at = start + len(word)
        if p >= least:
            if open_:
                out[-1][1:] = [at, max(out[-1][2], p)]
            else:
                out.append([start, at, p])
        open_ = p >= least
    place = lambda b: len(text[:b].decode())
    return [{"start": place(a), "end": place(b), "probability": float(p)} for a, b, p in out]


SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("probability", T.DoubleType())])


def tag_toxicity(docs: DataFrame, tagger: Tagger, least: float = 0.5) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with ``score`` and the toxic ``spans``.

    The score is the chance that any word of the whole text is toxic, from the
    words' marginals of 0.05 or more, so that length alone makes no text toxic.
    A null or empty text scores 0 and has no span.  Rows are never joined, so repeated
    rows and further columns pass through as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    packed = docs.select(F.struct("*").alias("row"))
    place = [name.lower() for name in docs.columns].index("text")
    arrow_span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))

    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        """The batch with a view of its texts, which so travel once."""
        row = batch.column("row")
        return pa.RecordBatch.from_arrays([row, row.field(place).cast(pa.binary())], ["row", "raw"])

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds = _Odds(shared.value.weights)
        for part in slices(map(with_text, batches), "raw", 1 << 20):
            texts = [t or b"" for t in part.column("raw").to_pylist()]
            values = [np.fromiter(map(odds.__getitem__, t.split()), float) for t in texts]
            sizes = np.array([len(v) for v in values])
            scores, spans = np.zeros(len(texts)), [[] for _ in texts]
            if sizes.sum():
                ends = np.cumsum(sizes)
                first = np.zeros(ends[-1], bool)
                first[(ends - sizes)[sizes > 0]] = True
                marginals, _ = chain_marginals(np.concatenate(values), first, shared.value.transition)
                full = np.flatnonzero(sizes)
                clean = np.log1p(-np.where(marginals < 0.05, 0, np.minimum(marginals, 1 - 1e-9)))
                scores[full] = -np.expm1(np.add.reduceat(clean, (ends - sizes)[full]))
                for i in np.flatnonzero(np.maximum.reduceat(marginals, (ends - sizes)[full]) >= least):
                    i = full[i]
                    spans[i] = _spans(texts[i], marginals[ends[i] - sizes[i] : ends[i]], least)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(np.clip(scores, 0, 1)), pa.array(spans, arrow_span)], ["row", "score", "spans"]
            )

    schema = T.StructType([packed.schema["row"], T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(SPAN))])
    return packed.mapInArrow(tag, schema)


def train_tagger(docs: DataFrame, labels: DataFrame) -> Tagger:
    """A tagger from the labelled documents; without toxic labels it finds nothing."""
    return fit_tagger([(r[0], r[1]) for r in labelled_windows(docs, labels).collect()])
