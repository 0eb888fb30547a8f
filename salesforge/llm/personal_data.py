"""Personal data in texts: exact patterns, and a semi-Markov conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  They miss
numbers that stand side by side or lack a country code.  The field scores whole
candidate segments by their shape, digits and checksums, and chooses boundaries
and kinds together.  It learns from what the patterns find; segments have a
bounded number of tokens, so its work grows with the text alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesforge.llm.text import slices

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    # Starts with a whole number only, so a long run of digits is read once.
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
TRIGGER = re.compile(r"[0-9@]")
NEXT_NUMBER = re.compile(r" [ ().+-]*[0-9]")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
SOLID = LOCAL | frozenset("@()")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s+|.", re.S)
LONGEST = 14  # tokens in a segment
FEATURES = 1 << 14

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def valid(kind: str, found: str) -> bool:
    """Whether a pattern's match passes the check of its kind."""
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    digits = "".join(c for c in found if "0" <= c <= "9")
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and @ that hold every match, in order and apart from each other.

    Only numbers go on after a space, so a stretch crosses spaces between numbers alone.
    """
    at, match = 0, TRIGGER.search(text)
    while match:
        start, end = match.start(), match.end()
        while start > at and text[start - 1] in SOLID:
            start -= 1
        while end < len(text):
            if text[end] in SOLID:
                end += 1
                continue
            number = NEXT_NUMBER.match(text, end)
            if not number:
                break
            end = number.end()
        yield start, end
        at, match = end, TRIGGER.search(text, end)


def matches(kind: str, text: str, start: int, end: int) -> Iterator[re.Match]:
    """A pattern's leftmost matches in a stretch, in time that grows with its length.

    An address can only begin where the characters before its @ do, so these are
    looked up backwards from each @ instead of being tried from every place.
    """
    if kind != "email":
        yield from PATTERNS[kind].finditer(text, start, end)
        return
    done, at = start, text.find("@", start, end)
    while at >= 0:
        first = at
        while first > done and text[first - 1] in LOCAL:
            first -= 1
        found = PATTERNS[kind].match(text, first, end) if first < at else None
        if found:
            yield found
        done = found.end() if found else at + 1
        at = text.find("@", done, end)


def pieces(text: str, start: int, end: int, most: int = 2_000) -> Iterator[tuple[int, int]]:
    """Cuts a stretch of numbers into pieces of bounded length, at spaces where it has some."""
    while end - start > 2 * most:
        cut = text.find(" ", start + most, start + 2 * most)
        cut = cut if cut >= 0 else start + 2 * most
        yield start, cut
        start = cut
    yield start, end


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns' matches: those that pass their checks, and those that fail."""
    good, bad = [], []
    for start, end in regions(text):
        for kind in PATTERNS:
            for m in matches(kind, text, start, end):
                (good if valid(kind, m[0]) else bad).append((kind, m.start(), m.end()))
    return good, bad


def segments(text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int]], np.ndarray]:
    """Token edges of a stretch, its candidate segments and their hashed features."""
    tokens = [(m.start(), m.end(), m[0]) for m in TOKEN.finditer(text, start, end)]
    places, rows = [], []
    solid = [not t[2].isspace() for t in tokens]
    for j in range(1, len(tokens) + 1):
        for i in range(max(0, j - LONGEST), j) if solid[j - 1] else ():
            if not solid[i]:
                continue
            a, b = tokens[i][0], tokens[j - 1][1]
            found = text[a:b]
            digits = "".join(c for c in found if "0" <= c <= "9")
            shape = re.sub(r"[^\W\d_]+", "a", re.sub("[0-9]+", lambda m: str(min(len(m[0]), 20)), found))
            tidy = (text[a - 1 : a].isspace() or not a, b == len(text) or not text[b].isalnum())
            seen = (
                f"shape {shape}",
                f"form {re.sub('[0-9]+', '9', shape)}",
                f"digits {len(digits)} {'@' in found} {tidy}",
                f"card {12 <= len(digits) <= 19 and shape.replace(' ', '').replace('-', '').isdigit() and luhn(digits)}",
                f"ip {bool(PATTERNS['ip'].fullmatch(found)) and valid('ip', found)}",
                f"email {bool(PATTERNS['email'].fullmatch(found))} {tidy}",
                f"size {j - i}",
            )
            places.append((i, j))
            rows.append([zlib.crc32(s.encode()) % FEATURES for s in seen])
    edges = [t[0] for t in tokens] + [end]
    return edges, places, np.array(rows, np.int64).reshape(-1, 7)


def _by_end(places: list[tuple[int, int]], size: int) -> list[slice]:
    """Segments come in order of their ends; the slice of each end."""
    ends = np.array([j for _, j in places], np.int64)
    return [slice(*np.searchsorted(ends, [j, j + 1])) for j in range(size)]


def posteriors(places: list[tuple[int, int]], scores: np.ndarray, size: int) -> np.ndarray:
    """Probability of each segment and kind, by the forward-backward sums over all segmentations."""
    starts, by_end = np.array([i for i, _ in places], np.int64), _by_end(places, size + 1)
    forward, backward = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
    forward[0] = backward[size] = 0.0
    for j in range(1, size + 1):
        s = by_end[j]
        forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[starts[s], None] + scores[s]).ravel()])
    for j in range(size, 0, -1):
        s = by_end[j]
        backward[j - 1] = np.logaddexp(backward[j - 1], backward[j])
        backward[starts[s]] = np.logaddexp(backward[starts[s]], np.logaddexp.reduce(scores[s], 1) + backward[j])
    ends = np.array([j for _, j in places], np.int64)
    return np.exp(forward[starts, None] + scores + backward[ends, None] - forward[size])


def best_segments(places: list[tuple[int, int]], scores: np.ndarray, size: int) -> list[int]:
    """Places and kinds of the best segmentation, as indexes into the flattened scores."""
    best, back = np.zeros(size + 1), [-1] * (size + 1)
    for j, s in enumerate(_by_end(places, size + 1)):
        if j:
            best[j] = best[j - 1]
        for k in range(s.start, s.stop):
            kind = int(scores[k].argmax())
            total = best[places[k][0]] + scores[k, kind]
            if total > best[j]:
                best[j], back[j] = total, k * len(KINDS) + kind
    out, j = [], size
    while j > 0:
        if back[j] >= 0 and best[j] > best[j - 1]:
            out.append(back[j])
            j = places[back[j] // len(KINDS)][0]
        else:
            j -= 1
    return out[::-1]


@dataclass(frozen=True)
class SpanModel:
    """Weights by hashed feature and kind."""

    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(1)


def fit_span_model(texts: list[str], rounds: int = 8, rate: float = 0.5) -> SpanModel:
    """Learns from short texts and what the patterns find in them.

    Texts in which a long match fails its check teach nothing and are left out.
    Each phone number is also shown without its country code.
    """
    examples = []
    for text in texts:
        good, bad = pattern_spans(text)
        if any(b - a >= 9 for _, a, b in bad):
            continue
        examples.append((text, good))
        for kind, a, b in good:
            code = re.match(r"\+[0-9]+ ", text[a:b])
            if kind == "phone" and code and len(good) == 1:
                examples.append((text[:a] + text[a + code.end() :], [(kind, a, b - code.end())]))
    weights, speed = np.full((FEATURES, len(KINDS)), -0.3), np.full((FEATURES, len(KINDS)), 1e-3)
    ready = []
    for text, good in examples:
        for start, end in regions(text):
            edges, places, features = segments(text, start, end)
            truth = np.zeros((len(places), len(KINDS)))
            where = {(edges[i], edges[j - 1] + len(TOKEN.match(text, edges[j - 1])[0])): k for k, (i, j) in enumerate(places)}
            inside = [(k, a, b) for k, a, b in good if start <= a < end]
            if places and all((a, b) in where for _, a, b in inside):
                for kind, a, b in inside:
                    truth[where[a, b], KINDS.index(kind)] = 1
                ready.append((places, features, truth, len(edges) - 1))
    for _ in range(rounds):
        for places, features, truth, size in ready:
            slope = truth - posteriors(places, weights[features].sum(1), size)
            change, flat = np.repeat(slope, features.shape[1], 0), features.ravel()
            np.add.at(speed, flat, change**2)
            np.add.at(weights, flat, rate * change / np.sqrt(speed[flat]))
    return SpanModel(weights.astype(np.float32))


def sample_texts(docs: DataFrame, most: int = 400, around: int = 40) -> list[str]:
    """At most ``most`` short pieces of text around digits and @, chosen by hash."""
    piece = rf"(?s).{{0,{around}}}[0-9@][^\n]{{0,{around}}}"
    found = docs.where(F.col("text").rlike("[0-9@]")).select(F.explode(F.regexp_extract_all("text", F.lit(piece), F.lit(0))).alias("piece")).distinct()
    return [r[0] for r in found.orderBy(F.xxhash64("piece"), "piece").limit(most).collect()]


def all_spans(text: str, model: SpanModel, least: float = 0.9) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and all spans: those and the field's that touch none of them."""
    good, _ = pattern_spans(text)
    more = []
    for start, end in (piece for region in regions(text) for piece in pieces(text, *region)):
        if "@" not in text[start:end] and sum("0" <= c <= "9" for c in text[start:end]) < 7:
            continue
        covered = [(a, b) for _, a, b in good if a < end and start < b]
        if len(covered) == 1 and covered[0][1] - covered[0][0] >= end - start - 2:
            continue
        edges, places, features = segments(text, start, end)
        if not places:
            continue
        scores = model.scores(features).astype(float)
        chance = posteriors(places, scores, len(edges) - 1).ravel()
        for k in best_segments(places, scores, len(edges) - 1):
            i, j = places[k // len(KINDS)]
            a, b = edges[i], TOKEN.match(text, edges[j - 1]).end()
            if chance[k] >= least and all(b <= x or y <= a for x, y in covered):
                more.append((KINDS[k % len(KINDS)], a, b))
    order = lambda s: (s[1], KINDS.index(s[0]))
    return sorted(good, key=order), sorted(good + more, key=order)


SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """(doc_id, base, spans): personal data of every whole text, with code-point offsets.

    ``base`` are the patterns' spans; ``spans`` also has what the field adds.  A
    null or empty text has none.  Repeated rows come back repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    raw = docs.select(F.col("doc_id"), F.coalesce(F.col("text"), F.lit("")).alias("raw"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
        for part in slices(batches, "raw"):
            found = [all_spans(t, shared.value) for t in part.column("raw").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([named(f[0]) for f in found], kind), pa.array([named(f[1]) for f in found], kind)],
                ["doc_id", "base", "spans"],
            )

    schema = T.StructType([raw.schema["doc_id"], T.StructField("base", T.ArrayType(SPAN)), T.StructField("spans", T.ArrayType(SPAN))])
    return raw.mapInArrow(find, schema)
