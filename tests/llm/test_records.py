"""Quality rules, source mixing, packed token ids and personal data."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesforge.llm import mixing, personal_data, quality, token_store
from salesforge.llm.jobs import tokenizer_json
from salesforge.llm.text import words
from tests.llm.test_scoring import frame


def measured(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(found, found[1:], found[2:]))
    covered = {i + k for i in range(len(found) - 2) if runs[tuple(found[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measurements_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(list("ab é#|😀") + [" ", " ", "\n", "\t", "\x0b", "\xa0"], rng.integers(0, 80))) for _ in range(200)]
    texts += [None, "", " \n ", "a b", "a b c", "a a a a", "a b c a b c", "x\nx\n\nx", "go on " * 30_000]
    ledger = quality.rule_ledger(frame(spark, list(enumerate(texts))))
    got = {r.doc_id: r for r in ledger.collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(text), repr(text)[:80]


def test_policies_and_ablations_read_only_the_ledger(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [prose, prose.upper(), prose.replace(" ", "## "), "short", "be " * 80, "SHORT!!"]
    ledger = quality.rule_ledger(frame(spark, list(enumerate(texts))))
    kept = lambda policy: {r.doc_id for r in ledger.where(~quality.rejected(policy)).collect()}
    assert kept("prose_v1") == {0} and kept("base_v1") == {0, 1, 2}
    effect = {r.rule: (r.failed, r.failed_alone) for r in quality.ablation(ledger, "prose_v1").collect()}
    assert effect["too_short"] == (2, 1) and effect["symbols"] == (1, 1) and effect["shouting"] == (2, 1)
    assert quality.ablation(ledger.limit(0), "prose_v1").count() == 0


def shared_out(sizes, ratio, most, weights):
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), ratio * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        given_out = {s: left * weight[s] / total for s in open_}
        left = 0.0
        for s, more in given_out.items():
            target[s] += more
            if target[s] > most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


def test_sources_come_near_their_targets(spark):
    rng = np.random.default_rng(6)
    names = ["b", "a", None, "Z", "é", "c", "empty"]
    rows = [(i, "w " * int(rng.integers(0, 60)) if s != "empty" else None, s) for i in range(3000) for s in [names[min(int(rng.exponential(2)), 6)]]]
    docs = frame(spark, [(*r, 7) for r in rows], "doc_id long, text string, source string, size int")
    got = mixing.mix(docs, F.size(words(F.col("text")))).collect()
    again = mixing.mix(docs.repartition(7), F.size(words(F.col("text")))).collect()
    assert sorted((r.doc_id, r.copies) for r in got) == sorted((r.doc_id, r.copies) for r in again)
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
    targets = shared_out(sizes, 1.5, 2, (3, 1, 2))
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and r.copies in (0, 1, 2)
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)


def test_a_larger_budget_keeps_what_a_smaller_one_took(spark):
    docs = frame(spark, [(i, "w " * 5, "one" if i % 3 else "two") for i in range(400)], "doc_id long, text string, source string")
    small, large = ({r.doc_id for r in mixing.mix(docs, F.lit(5), ratio=x, most=1.0).where("copies > 0").collect()} for x in (0.3, 0.6))
    assert small < large and mixing.mix(docs.limit(0), F.lit(5)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=700), st.integers(0, 5))
def test_packed_ids_come_back(ids, first):
    ids = np.array(ids, np.uint32)
    segment = token_store.pack(ids) | {"n_ids": len(ids)}
    assert (token_store.unpack(segment) == ids).all()
    block = token_store.unpack(segment, first, first + 1)[: token_store.BLOCK]
    assert (block == ids[first * token_store.BLOCK : (first + 1) * token_store.BLOCK]).all()


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from(list("abé'st1.,<|>😀") + [" ", " ", " ", "\n", "\t", "\xa0", "　"]), max_size=40))
def test_words_encoded_one_by_one_equal_whole_texts(text):
    content = tokenizer_json()
    encoder = token_store._encoder(content)
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode([text], 2)[0], "<u4").tolist() == [*want, 2]


def test_new_words_are_encoded_together():
    encoder = token_store.Encoder(tokenizer_json())
    plain, seen = encoder.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    text = " ".join(f"wörd{i}'s" for i in range(5_000))
    got = np.frombuffer(encoder.encode([text], 2)[0], "<u4").tolist()
    assert got == [*plain.encode(text, add_special_tokens=False).ids, 2]
    assert len(seen) <= 100


def test_the_token_table_is_read_back_in_order(spark):
    content = tokenizer_json()
    texts = [f"Text number {i}, with  some words\n" * (i % 7) for i in range(300)] + [None, "", "<|endoftext|>", "long " * 40_000]
    docs = frame(spark, [(7 * i % 401, t, i) for i, t in enumerate(texts)], "doc_id long, text string, part int").repartition(5)
    got = token_store.token_index(token_store.pack_documents(docs, content)).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True
    start = 0
    for row, (doc_id, text) in zip(got, sorted((7 * i % 401, t or "") for i, t in enumerate(texts)), strict=True):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_store.token_index(token_store.pack_documents(docs.limit(0), content)).count() == 0


def test_tokenizer_folder_holds_the_file():
    assert json.loads(tokenizer_json())["model"]["type"] == "BPE" and os.environ["TOKENIZER_DIR"]


def plain_spans(text):
    """The patterns over the whole text at once."""
    found = [(k, m.start(), m.end()) for k, p in personal_data.PATTERNS.items() for m in p.finditer(text) if personal_data.valid(k, m[0])]
    return sorted(found)


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from(list("0123456789") + list("+ () .-@ab é\n")), max_size=60))
def test_stretches_hold_every_match(text):
    assert sorted(personal_data.pattern_spans(text)[0]) == plain_spans(text)


def test_posteriors_equal_sums_over_all_segmentations():
    rng = np.random.default_rng(7)
    places = [(i, j) for j in range(1, 6) for i in range(max(0, j - 3), j)]
    scores = rng.normal(size=(len(places), len(personal_data.KINDS)))

    def ways(at, chosen, weight):
        if at == 5:
            yield chosen, weight
            return
        yield from ways(at + 1, chosen, weight)
        for k, (i, j) in enumerate(places):
            for kind in range(len(personal_data.KINDS)) if i == at else ():
                yield from ways(j, [*chosen, (k, kind)], weight * np.exp(scores[k, kind]))

    want, total, best = np.zeros_like(scores), 0.0, (0, [])
    for chosen, weight in ways(0, [], 1.0):
        total += weight
        best = max(best, (weight, chosen))
        for k, kind in chosen:
            want[k, kind] += weight
    assert np.allclose(personal_data.posteriors(places, scores, 5), want / total)
    assert personal_data.best_segments(places, scores, 5) == [k * len(personal_data.KINDS) + kind for k, kind in best[1]]


def card(rng):
    digits = "".join(map(str, rng.integers(0, 10, 15)))
    return next(digits + str(d) for d in range(10) if personal_data.luhn(digits + str(d)))


def test_the_field_adds_what_the_patterns_miss(spark):
    # Invented contact data and card numbers.
    rng = np.random.default_rng(8)
    phone = lambda: f"+1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"
    makers = [phone, lambda: card(rng), lambda: ".".join(map(str, rng.integers(0, 255, 4))), lambda: f"ab.{rng.integers(99)}@mail{rng.integers(9)}.example.com", lambda: f"version {rng.integers(9)}.0", lambda: f"key={rng.integers(10**9)}af{rng.integers(99)}"]
    model = personal_data.fit_span_model([f"some words {makers[i % 6]()} more words" for i in range(240)])
    number, paid = phone(), card(rng)
    rows = [(1, f"é call {number} {paid} now"), (2, "nothing here, version 4.0 of 2021"), (3, None), (4, ""), (5, "mail a@b.co"), (5, "mail a@b.co")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, rows), model).collect()}
    text = rows[0][1]
    assert not got[1].base and [(s.kind, text[s.start : s.end]) for s in got[1].spans] == [("phone", number), ("card", paid)]
    assert not got[2].spans and not got[3].spans and not got[4].spans
    assert [tuple(s) for s in got[5].spans] == [("email", 5, 11)]
