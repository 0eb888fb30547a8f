"""Finds stretches of text that repeat with a fixed period, such as looping output.

A run is a longest stretch of words in which words one period apart are equal.
Under the plain or under the reversed order of words, each run holds a Lyndon word
of its period's length.  ``lyndon_groups`` finds the longest Lyndon word at every
place by grouping suffixes, the first phase of a grouping suffix sorter, and puts
equal Lyndon words into one group.  Two neighbours of a group are a repetition,
which ``runs_of`` extends both ways to the run around them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesforge.llm.text import slices

LEAST_WORDS, LEAST_TIMES = 24, 3


def lyndon_groups(symbols: list[int], backwards: bool = False) -> tuple[list[int], list[int]]:
    """Length of the longest Lyndon word at each place, and the number of its group.

    Groups hold suffixes with a common beginning and are taken from the greatest to
    the least.  Each suffix of the group at hand extends the nearest suffix before it
    that is still in a lesser group.  Suffixes extended equally often leave their
    group together, for a new one just above it.
    """
    places = defaultdict(set)
    for place, symbol in enumerate(symbols):
        places[symbol].add(place)
    members = [places[symbol] for symbol in sorted(places, reverse=backwards)]
    lengths, below, above = [1] * len(members), list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    group = [0] * len(symbols)
    for number, held in enumerate(members):
        for place in held:
            group[place] = number

    lesser = list(range(len(symbols) + 1))  # from place + 1 towards the nearest place in a lesser group, plus 1; 0 if none

    def nearest(at: int) -> int:
        end = at
        while lesser[end] != end:
            end = lesser[end]
        while lesser[at] != end:
            lesser[at], at = end, lesser[at]
        return end

    current = len(members) - 1
    while current >= 0:
        times: dict[int, int] = defaultdict(int)
        for place in members[current]:
            lesser[place + 1] = place
        for place in members[current]:
            times[nearest(place)] += 1
        times.pop(0, None)
        moves = defaultdict(list)
        for place, count in times.items():
            moves[group[place - 1], -count].append(place - 1)
        for source, count in sorted(moves):  # of one group, those extended most often move first and end up highest
            moved, length = moves[source, count], lengths[source] - count * lengths[current]
            new, upper = len(members), above[source]
            members[source].difference_update(moved)
            members.append(set(moved))
            lengths.append(length)
            below.append(source)
            above.append(upper)
            above[source] = new
            if upper >= 0:
                below[upper] = new
            for place in moved:
                group[place] = new
        current = below[current]
    return [lengths[g] for g in group], group


def runs_of(symbols: list[int], least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs with ``least`` symbols and ``times`` periods or more; ``times`` is 3 at least.

    A run that long holds its Lyndon word twice in a row, so both are in one group.
    """
    found = set()
    for backwards in (False, True):
        lengths, group = lyndon_groups(symbols, backwards)
        for place, period in enumerate(lengths):
            after = place + period
            if after >= len(symbols) or group[after] != group[place] or (place >= period and group[place - period] == group[place]):
                continue
            start, stop = place, after + period
            while start and symbols[start - 1] == symbols[start - 1 + period]:
                start -= 1
            while stop < len(symbols) and symbols[stop] == symbols[stop - period]:
                stop += 1
            if stop - start >= max(least, times * period):
                found.add((start, stop - start, period))
    return found


def repetitive_parts(codes: np.ndarray, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> Iterator[tuple[int, int]]:
    """The parts that can hold a run: in them, every word occurs ``times`` or more.

    Each word of a run occurs that often within it, so rarer words part the text,
    and then each part by itself, until nothing changes.
    """
    parts = [(0, len(codes))]
    while parts:
        start, stop = parts.pop()
        if stop - start < least:
            continue
        part = codes[start:stop] - codes[start:stop].min()
        rare = np.flatnonzero(np.bincount(part)[part] < times)
        if not len(rare):
            yield start, stop
            continue
        cuts = np.concatenate([[-1], rare, [stop - start]])
        wide = np.flatnonzero(np.diff(cuts) > least)
        parts += [(start + int(cuts[i]) + 1, start + int(cuts[i + 1])) for i in wide]


def find_runs(docs: DataFrame, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> DataFrame:
    """(doc_id, n_words, runs, collapsed): the runs of each text, and the text with one period of each.

    ``runs`` are (start, length, period) in words, by start and then period.
    ``collapsed`` joins by single spaces the words that no run repeats.  A null text
    is an empty one.  Each row is judged by itself, so repeated rows give equal rows;
    columns other than doc_id and text are not used.
    """
    raw = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("raw"))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "raw"):
            sizes, runs, kept = [], [], []
            for text in part.column("raw").to_pylist():
                words = text.split()
                code = {word: number for number, word in enumerate(dict.fromkeys(words))}
                codes = np.fromiter(map(code.__getitem__, words), np.int64, len(words))
                found = sorted((start + s, n, p) for start, stop in repetitive_parts(codes, least, times) for s, n, p in runs_of(codes[start:stop].tolist(), least, times))
                if found:
                    stays = np.ones(len(words), bool)
                    for start, length, period in found:
                        stays[start + period : start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays).tolist()]
                sizes.append(len(codes))
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                kept.append(b" ".join(words))
            columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return raw.mapInArrow(read, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
