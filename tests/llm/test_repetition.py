"""Shared beginnings, repeated strings and periodic runs, against brute force on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesforge.llm import periodic_runs, prefix_tree, repeated_strings
from tests.llm.test_scoring import frame


def plain_runs(symbols, least, times):
    """Every longest stretch of each period, kept if no smaller period fits it."""
    found = set()
    for period in range(1, len(symbols) // times + 1):
        start = 0
        for at in range(len(symbols) - period + 1):
            if at == len(symbols) - period or symbols[at] != symbols[at + period]:
                length = at - start + period
                part = symbols[start : start + length]
                if length >= max(least, times * period) and all(part[q:] != part[:-q] for q in range(1, period)):
                    found.add((start, length, period))
                start = at + 1
    return found


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=8), st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 6), st.lists(st.integers(0, 2), max_size=12))
def test_runs_equal_a_plain_search(before, loop, times, after):
    symbols = before + loop * times + after
    assert periodic_runs.runs_of(symbols, 4, 3) == plain_runs(symbols, 4, 3)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=14), st.booleans())
def test_groups_hold_the_longest_lyndon_word(symbols, backwards):
    signed = [-s if backwards else s for s in symbols]
    longest = [max(n for n in range(1, len(signed) - i + 1) if all(signed[i : i + n] < signed[i + k : i + n] for k in range(1, n))) for i in range(len(signed))]
    assert periodic_runs.lyndon_groups(symbols, backwards)[0] == longest


def test_texts_lose_repeated_periods(spark):
    loop = "turn it off and on again "
    rows = [(1, "well " + loop * 5 + "thanks"), (2, loop * 3), (3, None), (4, ""), (5, "a b c"), (5, "x " * 24), (6, "word " * 30_000)]
    docs = frame(spark, rows).withColumn("n_words", F.lit("clash"))
    got = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.find_runs(docs).collect()}
    assert got == {
        (1, 32, ((1, 30, 6),), "well turn it off and on again thanks"),
        (2, 18, (), (loop * 3).strip()),
        (3, 0, (), ""), (4, 0, (), ""), (5, 3, (), "a b c"), (5, 24, ((0, 24, 1),), "x"),
        (6, 30_000, ((0, 30_000, 1),), "word"),
    }
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0


def plain_removal(rows, length=200):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    for doc_id, text in texts:
        gone = {x for k in range(len(text) - length + 1) if seen[text[k : k + length]] > 1 for x in range(k, k + length)}
        yield doc_id, len(text), len(gone), sum(x - 1 not in gone for x in gone), bytes(b for x, b in enumerate(text) if x not in gone)


def passages(seed):
    chance = random.Random(seed)
    make = lambda n: "".join(chance.choice("ab é\n") for _ in range(n))
    shared, rows = make(900), []
    for _ in range(60):
        start = chance.randrange(700)
        rows.append(make(chance.randrange(150)) + shared[start : start + chance.randrange(150, 500)] + make(chance.randrange(150)))
    rows += [None, "", make(199), make(5000), "abc" * 90, "ab" * 3000, rows[0], rows[0]]
    return [(k % 60, text) for k, text in enumerate(rows)]


def test_repeated_strings_equal_brute_force(spark):
    rows = passages(5)
    docs = frame(spark, rows).withColumn("text_id", F.lit(1))
    want = sorted(plain_removal(rows))
    for crowd in (repeated_strings.CROWD, 2):  # sorted in tasks, then counted by checksum
        cut = repeated_strings.drop_repeated_strings(docs, crowd).collect()
        assert sorted((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in cut) == want
    assert repeated_strings.drop_repeated_strings(docs.limit(0)).count() == 0


def plain_tree(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        ends[turns].append(c)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, held in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(held) - 1) * len(node[-1][1].encode()) if node else 0
    for node, held in members.items():
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        yield min(held), len(node), min(members[node[:-1]]) if node else None, len(held), children[node], leaves[node], saved[node], digest


def test_prefix_tree_equals_brute_force(spark):
    chance = random.Random(2)
    conversations = {}
    for c in range(-3, 3000, 11):
        turns = [(chance.choice(["user", ""]), chance.choice(["", "hé", "yes"])) for _ in range(chance.choice([0, 1, 2, 7, 8, 9, 16, 17, 30]))]
        like = chance.choice(list(conversations.values()) or [()])
        conversations[c] = like[: chance.randrange(40)] + tuple(turns)
    rows = [(c, k or None, role or None, text or None, 1) for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", 1)], "conv_id long, turn int, role string, text string, depth int")
    tree = prefix_tree.prefix_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert sorted(map(tuple, tree.collect())) == sorted(plain_tree(conversations))
    assert prefix_tree.prefix_tree(turns.limit(0)).count() == 0


def test_many_conversations_end_at_one_node(spark):
    turns = spark.range(5000).select(F.col("id").alias("conv_id"), F.lit(1).alias("turn"), F.lit("user").alias("role"), F.lit("hello").alias("text"))
    _, leaf = sorted(prefix_tree.prefix_tree(turns).collect(), key=lambda r: r.depth)
    assert (leaf.n_convs, leaf.saved_tokens) == (5000, 4999 * 5)
    assert leaf.ends_sha256 == hashlib.sha256(",".join(map(str, range(5000))).encode()).hexdigest()
