"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesforge.llm.text import slices

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
PIECE = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by n-gram bucket and language, and log-priors."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray


def grams(text: str) -> Iterator[np.ndarray]:
    """Buckets of a text's character n-grams, piece by piece so that memory stays bounded."""
    reach = max(ORDERS) - 1
    for at in range(0, len(text), PIECE):
        piece = text[max(0, at - reach) : at + PIECE].lower()
        points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        seen = min(at, reach)
        for n in ORDERS:
            own = points[max(0, seen - n + 1) :]
            if len(own) < n:
                continue
            out = np.full(len(own) - n + 1, n, np.uint32)
            for k in range(n):
                out = (out ^ own[k : k + len(out)]) * np.uint32(0x9E3779B1)
                out ^= out >> np.uint32(15)
            yield out & np.uint32(BUCKETS - 1)


def fit_language_model(docs: DataFrame, most: int = 2_000, smoothing: float = 0.5) -> LanguageModel:
    """Learns from at most ``most`` different texts of each language.

    The sample is chosen by a hash of the text; copies count once.  Every task counts its own
    documents' n-grams per language, so only one bounded table of counts per
    task and language meets the driver.  Rows without a language or text are left out.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    # The cut is found on hashes alone; texts are read again only below it.
    keyed = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", F.xxhash64("text").alias("order"))
    bound = keyed.select("lang", "order").distinct().groupBy("lang", F.shiftright("order", 50).alias("cell")).count()
    before = F.sum("count").over(Window.partitionBy("lang").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    cells = bound.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < most).groupBy("lang").agg(F.max("cell").alias("last"))
    sample = (
        keyed.join(F.broadcast(cells), "lang")
        .where(F.shiftright("order", 50) <= F.col("last"))
        .groupBy("lang", "order")
        .agg(F.min("text").alias("text"))
        .withColumn("rank", rank)
        .where(F.col("rank") <= most)
        .select("lang", "text")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        docs_seen: dict[str, int] = {}
        for part in slices(batches, "text"):
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for part_grams in grams(text):
                    total += np.bincount(part_grams, minlength=BUCKETS)
                docs_seen[lang] = docs_seen.get(lang, 0) + 1
        for lang, total in totals.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang], "docs": [docs_seen[lang]], "counts": [total.astype("<i8").tobytes()]}
            )

    totals: dict[str, np.ndarray] = {}
    seen: dict[str, int] = {}
    for row in sample.mapInArrow(count, "lang string, docs long, counts binary").collect():
        totals[row.lang] = totals.get(row.lang, 0) + np.frombuffer(row.counts, "<i8")
        seen[row.lang] = seen.get(row.lang, 0) + row.docs
    names = sorted(totals)
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    table = np.stack([totals[x] for x in names], 1) + smoothing
    prior = np.array([seen[x] for x in names], float)
    return LanguageModel(names, np.log(table / table.sum(0)).astype(np.float32), np.log(prior / prior.sum()))


def identify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The likeliest language and its posterior; ``und`` for a text without letters."""
    if not model.languages or text is None or not any(map(str.isalpha, text)):
        return "und", 0.0
    log = sum((model.log_prob[g].sum(0, dtype=float) for g in grams(text)), model.log_prior)
    odds = np.exp(log - log.max())
    best = int(odds.argmax())
    return model.languages[best], float(odds[best] / odds.sum())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with ``lang_pred`` and its posterior ``score``.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    packed = docs.select(F.struct("*").alias("row"), F.col("text").alias("raw"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "raw"):
            found = [identify(t.as_py(), shared.value) for t in part.column("raw")]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["row", "lang_pred", "score"],
            )

    schema = T.StructType([packed.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return packed.mapInArrow(predict, schema)
