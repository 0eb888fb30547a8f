"""Near-duplicates, repeated lines and benchmark leaks, against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesforge.llm import components, decontamination, line_runs, similarity
from tests.llm.test_scoring import frame


def shingle_set(text, width=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force_groups(rows):
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [(i, shingle_set(t)) for i, t in rows]
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return sorted((i, len(s), root(i)) for i, s in sets)


def copies(seed, families=12, size=14):
    """Families of texts with more and more changed words, next to texts that share a passage."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    passage, rows = [word() for _ in range(40)], []
    for _ in range(families):
        base = [word() for _ in range(rng.choice([3, 5, 8, 30, 120, 400]))]
        for k in range(size):
            text = list(base)
            for _ in range(rng.randrange(1 + k // 2)):
                text[rng.randrange(len(text))] = word()
            rows.append(" ".join(text))
        rows.append(" ".join([word() for _ in range(60)] + passage))
    rows += ["", None, "Same Text", "same text", rows[0], rows[0]]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_groups_equal_brute_force(spark):
    for seed in (1, 2):
        rows = copies(seed)
        got = similarity.near_duplicates(frame(spark, rows))
        assert sorted(map(tuple, got.collect())) == brute_force_groups(rows)


def test_groups_equal_brute_force_when_every_shingle_counts_as_frequent(spark, monkeypatch):
    monkeypatch.setattr(similarity, "frequency_classes", lambda loads: (np.arange(len(loads)) % 3).astype(np.uint8))
    rows = copies(3)
    assert sorted(map(tuple, similarity.near_duplicates(frame(spark, rows)).collect())) == brute_force_groups(rows)


def test_copies_send_their_signatures_once(spark):
    text, classes = " ".join(f"w{i}" for i in range(100)), np.zeros(1 << similarity.CELLS, np.uint8)
    sent = lambda n: similarity.signature_places(frame(spark, [(i, text) for i in range(n)]).coalesce(1), classes, 80, 5).count()
    assert sent(50) == sent(1) > 0


def test_no_documents_make_no_groups(spark):
    assert similarity.near_duplicates(frame(spark, [])).count() == 0
    assert similarity.near_duplicates(frame(spark, [(4, None), (4, None)])).collect() == [(4, 0, 4), (4, 0, 4)]


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 400), st.integers(0, 2**32 - 1), st.floats(0, 1))
def test_similar_sets_always_share_a_signature(size, seed, frequent):
    rng = np.random.default_rng(seed)
    pool = np.unique(rng.integers(0, 2**64, 2 * size + 4, np.uint64))
    classes = (rng.random(1 << similarity.CELLS) < frequent).astype(np.uint8)
    x = np.sort(rng.choice(pool, size, replace=False))
    lost = rng.integers(0, size // 5 + 1)
    fresh = np.setdiff1d(pool, x)[: rng.integers(0, size // 5 + 1)]
    y = np.sort(np.concatenate([rng.choice(x, size - lost, replace=False), fresh]))
    shared = len(np.intersect1d(x, y))
    if 100 * shared < 80 * (len(x) + len(y) - shared):
        return
    (a, need_a), (b, need_b) = (similarity.signatures(s, classes, 80) for s in (x, y))
    least = -(-4 * (len(x) + len(y)) // 9)
    reach = lambda names, needs, n: {int(s) for s, need in zip(names, needs) if need <= n - least}
    assert reach(a, need_a, len(x)) & reach(b, need_b, len(y))


def test_components_of_chains_loops_and_repeated_edges(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70), (5, 9)]
    got = dict(map(tuple, components.connected_components(frame(spark, edges, "a long, b long")).collect()))
    assert got == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


# Invented lines; each long line has 12 words.
LONG = [" ".join(f"{c}{i}" for i in range(12)) for c in "abcdefghijklmnop"]


def test_later_copies_of_a_passage_go_and_the_first_stays(spark):
    passage = LONG[:6]
    rows = [
        (1, "\n".join(["intro", *passage, "end"])),
        (2, "\n".join(["other start", "", *passage[:3], "", *passage[3:], "other end"])),
        (3, "\n".join([*LONG[6:9], *passage[:2], LONG[9]])),
        (4, " ".join(LONG[10:15])),
        (5, "x\n" + " ".join(LONG[10:15]) + "\ny"),
        (6, None),
        (7, ""),
        (8, "\n".join([*passage, "middle", *passage])),
    ]
    got = {r.doc_id: r for r in line_runs.drop_repeated_lines(frame(spark, rows)).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1] and got[4].text == rows[3][1]
    assert got[2].text == "other start\n\n\nother end" and got[2].removed_lines == 6
    assert got[5].text == "x\ny"
    assert got[6].text is None and got[7].text == "" and got[8].text == "middle"


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 15), max_size=40), st.lists(st.integers(0, 15), max_size=40), st.lists(st.integers(0, 15), min_size=5, max_size=9))
def test_every_long_shared_run_shares_a_fingerprint(before, after, run):
    prints = []
    for lines in (before + run + after, after + run):
        _, hashes, sizes = line_runs.line_table("\n".join(LONG[i] for i in lines).encode())
        prints.append(set(line_runs.fingerprints(hashes, sizes).values()))
    assert prints[0] & prints[1]


def test_a_run_is_compared_with_all_earlier_copies(spark):
    first, second = LONG[:5], LONG[5:7]
    rows = [(1, "\n".join(first)), (2, "\n".join([*first, *second])), (3, "\n".join(["start", *first, *second, "end"]))]
    got = {r.doc_id: r.text for r in line_runs.drop_repeated_lines(frame(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "\n".join(second), 3: "start\nend"}


def test_short_lines_of_many_documents_stay_only_once(spark):
    many, few = range(line_runs.MANY), range(line_runs.MANY - 1)
    rows = [(i, "\n".join([f"own {i}", "All rights reserved.", *["Read more"] * (i in few), "", " All rights reserved."])) for i in many]
    got = {r.doc_id: r for r in line_runs.drop_repeated_lines(frame(spark, rows)).collect()}
    assert got[0].text == "own 0\nAll rights reserved.\nRead more\n" and got[0].removed_lines == 1
    assert all(got[i].text == f"own {i}\nRead more\n" and got[i].removed_lines == 2 for i in few[1:])
    assert got[many[-1]].text == f"own {many[-1]}\n"


def repeated_lines(texts):
    """Brute force: every pair of places, extended as far as the lines agree, and lines of many documents."""
    shared, seen = Counter(x for t in texts for x in set(t)), set()
    gone = [{i for i, x in enumerate(t) if shared[x] >= line_runs.MANY and (x in seen or seen.add(x))} for t in texts]
    for d, mine in enumerate(texts):
        for e, other in enumerate(texts[: d + 1]):
            for i in range(len(mine)):
                for j in range(i if d == e else len(other)):
                    n = 0
                    while i + n < len(mine) and j + n < len(other) and mine[i + n] == other[j + n]:
                        n += 1
                    if sum(len(x.split()) for x in mine[i : i + n]) >= line_runs.MATCH:
                        gone[d].update(range(i, i + n))
    return gone


def test_removed_lines_equal_brute_force(spark):
    rng = random.Random(4)
    pool = [" ".join([f"{c}{i}"] * rng.choice([1, 5, 15, 45])) for i, c in enumerate("abcdefghijklmnopqrst" * 2)]
    stock = [rng.choice(pool) for _ in range(60)]
    texts = []
    for _ in range(40):
        parts = [stock[(at := rng.randrange(50)) : at + rng.randrange(1, 9)] for _ in range(3)]
        texts.append([line for part in parts for line in [*part, f"own{rng.random()}"]])
    want = [[x for i, x in enumerate(t) if i not in gone] for t, gone in zip(texts, repeated_lines(texts))]
    got = line_runs.drop_repeated_lines(frame(spark, [(i, "\n".join(t)) for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["\n".join(t) for t in want]
    assert [r.removed_lines for r in got] == [len(t) - len(w) for t, w in zip(texts, want)]


# Invented benchmark questions.
ITEM = "A train leaves the station with 40 people and picks up 15 people at the stop where Anna waits for 10 minutes"


def leaks(spark, *texts):
    docs = frame(spark, list(enumerate(texts)))
    items = frame(spark, [(7, ITEM), (8, "too short"), (9, None)], "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(docs, items).collect()}


def test_items_are_found_word_for_word_and_with_other_values(spark):
    changed = ITEM.replace("40", "1,250").replace("15", "90").replace("Anna", "Boris").replace("minutes", "hours")
    texts = [f"Some words first. {ITEM}. And more.", f"Before, {changed}", "Nothing of the kind is said in this rather long text here", None, "", ITEM.upper()]
    assert leaks(spark, *texts) == {(0, 7), (1, 7), (5, 7)}


def test_slots_must_be_filled_consistently(spark):
    item = "First put 5 apples in the bag then put 5 apples in the box and put 5 apples on the table"
    docs = frame(spark, [(1, item.replace("5", "9")), (2, item.replace("5", "9", 1).replace("5", "8", 1))])
    found = decontamination.find_benchmark_items(docs, frame(spark, [(1, item)], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [1]


def test_a_large_benchmark_is_joined_without_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    assert leaks(spark, ITEM) == {(0, 7)}


def test_a_large_benchmark_is_looked_up_by_parts_of_its_hashes(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", 5)
    assert leaks(spark, ITEM.replace("Anna", "Boris"), "Nothing of the kind is said in this rather long text") == {(0, 7)}


def test_windows_of_long_items_do_not_carry_the_whole_text(spark):
    item = " ".join(f"word{k} 7" for k in range(500))
    windows = decontamination.item_windows(frame(spark, [(1, item)], "item_id long, text string"))
    rows = windows.select(F.octet_length(F.to_json(F.struct("*"))).alias("size")).collect()
    assert len(rows) == 993 and max(r["size"] for r in rows) < 250


def test_items_are_found_with_longer_names_and_inserted_or_dropped_words(spark):
    longer = ITEM.replace("Anna", "Anna Maria Berg")
    # 30 words with a name in the middle.
    item = "every morning before school the children of the village bring 12 baskets of apples to Omar who sells 7 of them and keeps the others for his family until the evening"
    texts = [item.replace("Omar", "Omar Haddad").replace("12", "31"), item.replace("to Omar", "to old Omar"), item.replace("of apples ", ""), item.replace("sells 7", "sells off about 9")]
    halves = item.split(" to ")[0] + " and so on for a long while, as said in many other words that matter little here"
    docs = frame(spark, list(enumerate([*texts, halves])))
    found = decontamination.find_benchmark_items(docs, frame(spark, [(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [0, 1, 2, 3]
    assert leaks(spark, longer) == {(0, 7)}


def test_slots_must_be_consistent_over_all_parts_of_an_occurrence(spark):
    item = "First put 5 apples in the bag on the left side then wait and put 5 apples in the box on the right side of the door"
    same, other = (item.replace("5", "9", 1).replace("5", x).replace("then", "then please") for x in "98")
    found = decontamination.find_benchmark_items(frame(spark, [(1, same), (2, other)]), frame(spark, [(1, item)], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [1]
