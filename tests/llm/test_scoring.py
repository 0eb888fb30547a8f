"""Toxicity, language identification and language-model scores."""

from __future__ import annotations

import itertools
import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesforge.llm import language, language_model, toxicity
from tests.conftest import data_dir


def frame(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns)


def test_marginals_equal_sums_over_all_labellings():
    rng = np.random.default_rng(1)
    for _ in range(20):
        sizes = rng.integers(1, 5, rng.integers(1, 5))
        odds, transition = np.exp(rng.normal(size=sizes.sum())), np.exp(rng.normal(size=(2, 2)))
        first = np.zeros(len(odds), bool)
        first[np.cumsum(sizes) - sizes] = True
        want, pairs, at = [], np.zeros((2, 2)), 0
        for n in sizes:
            total, ones, steps = 0.0, np.zeros(n), np.zeros((2, 2))
            for tags in itertools.product((0, 1), repeat=int(n)):
                weight = math.prod(odds[at + i] if t else 1 for i, t in enumerate(tags))
                weight *= math.prod(transition[a, b] for a, b in zip(tags, tags[1:]))
                total += weight
                ones += weight * np.array(tags)
                for a, b in zip(tags, tags[1:]):
                    steps[a, b] += weight
            want.extend(ones / total)
            pairs += steps / total
            at += n
        got, joint = toxicity.chain_marginals(odds, first, transition)
        assert np.allclose(got, want) and np.allclose(joint, pairs)


def test_the_fit_needs_little_memory_per_word():
    # Invented words, one of them an invented insult.
    rng = np.random.default_rng(5)
    plain = [f"word{i}" for i in range(3_000)] + ["snotwit"] * 30
    rows = [(int("snotwit" in text), " ".join(text)) for text in rng.choice(plain, (8_000, 40)).tolist()]
    tracemalloc.start()
    try:
        fitted = toxicity.fit_tagger(rows, rounds=2)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 150 * 8_000 * 40
    assert fitted.weights[toxicity.features(b"snotwit")].sum() > fitted.weights[toxicity.features(b"word1")].sum()


@pytest.fixture(scope="module")
def tagger():
    # Invented insults among invented words.
    rng = np.random.default_rng(2)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(600):
        text = list(rng.choice(plain, 30))
        if i % 3 == 0:
            text[rng.integers(30)] = rng.choice(["grumphead", "grumphole", "snotwit"])
        rows.append((int(i % 3 == 0), " ".join(text)))
    return toxicity.fit_tagger(rows)


def test_toxic_words_are_found_with_their_offsets(spark, tagger):
    text = "é word1 word2 Snotwit, word3"
    rows = [(1, text), (2, "word4 word5"), (3, ""), (4, None), (2, "word4 word5"), (5, "word9 " * 50_000 + "grumphead")]
    got = toxicity.tag_toxicity(frame(spark, rows), tagger).select("row.doc_id", "score", "spans").collect()
    scores = {r.doc_id: r for r in got}
    assert len(got) == 6 and scores[1].score > 0.5 and scores[5].score > 0.5
    assert [text[s.start : s.end] for s in scores[1].spans] == ["Snotwit,"]
    assert scores[2].score < 0.5 and scores[3].score == scores[4].score == 0 and not scores[4].spans


def test_toxicity_passes_clashing_columns_through(spark, tagger):
    docs = frame(spark, [(1, "word1", 0.25, "x")], "doc_id long, text string, score double, row string")
    row = toxicity.tag_toxicity(docs, tagger).select("row.*").first()
    assert (row.score, row.row) == (0.25, "x")


def test_without_toxic_labels_nothing_is_toxic(spark):
    docs, labels = frame(spark, [(1, "a b c")]), frame(spark, [(1, 0), (2, None)], "doc_id long, toxic int")
    assert toxicity.tag_toxicity(docs, toxicity.train_tagger(docs, labels)).first().score < 0.5


def test_held_out_languages_are_recognised(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    part = F.col("doc_id") % 4 == 0
    model = language.fit_language_model(docs.where(~part), most=50)
    got = language.identify_languages(docs.where(part), model).select("row.lang", "lang_pred", "score")
    assert got.where("lang = lang_pred").count() >= 0.97 * got.count()
    assert got.where("score between 0 and 1").count() == got.count()


def test_copies_of_a_text_take_one_place_in_the_sample(spark):
    rows = [(i, text, "en") for i, text in enumerate(["the cat sat", "a dog ran off", "birds fly high"])]
    fit = lambda copies: language.fit_language_model(frame(spark, rows * copies, "doc_id long, text string, lang string"), most=3)
    assert np.array_equal(fit(10).log_prob, fit(1).log_prob)


def test_texts_without_letters_have_no_language(spark):
    docs = frame(spark, [(1, "the cat sat", "en"), (2, "le chat noir", "fr"), (3, None, "en"), (4, "the dog", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs)
    asked = frame(spark, [(1, None), (2, ""), (3, "12 34 !"), (4, "le chat " * 100_000), (4, "the sat")])
    got = language.identify_languages(asked, model).select("row.doc_id", "lang_pred").collect()
    assert sorted(map(tuple, got)) == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "fr")]
    assert language.identify_languages(asked, language.fit_language_model(docs.limit(0))).first().lang_pred == "und"


def test_long_texts_give_the_same_grams_piece_by_piece(monkeypatch):
    text = "Straße über Äcker und Wälder"
    count = lambda: Counter(int(g) for part in language.grams(text) for g in part)
    whole = count()
    monkeypatch.setattr(language, "PIECE", 5)
    assert count() == whole


def brute_force_base(rows):
    tokens = lambda t: [*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), b" "]
    seen = Counter(w for _, text, role in rows if role for w in tokens(text))
    total, kinds = sum(seen.values()), len(seen)
    value = lambda t: sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens(t))
    return total, [(i, len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)), round(value(t), 6)) for i, t, _ in rows]


def test_unigram_base_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_KEYS", 50)
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(["the", "The", "cat\tsat", "Éa", "éa", "on", "mat\n\n"], 12)), i % 3) for i in range(60)]
    rows += [(60, None, 1), (61, "", 0), (61, "", 0), (62, "unseen words only", 0)]
    total, want = brute_force_base(rows)
    docs = frame(spark, rows, "doc_id long, text string, role int").repartition(4)
    got = language_model.score_texts(docs, F.col("role")).collect()
    assert {r.train_tokens for r in got} == {total}
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == sorted(want)


def test_counts_beyond_32_bits_stay_whole():
    planes, many = language_model.planes, 3_000_000_000
    # Two made-up blocks that share their first word; keys are sent as differences.
    block = {"role": 2, "shard": 0, "keys": planes(np.array([5, 4], "<u8")), "is_word": np.packbits([True, False]).tobytes()}
    block |= {"counts": planes(np.array([many, 1], "<u4")), "deleted": planes(np.array([many, 0], "<u4"))}
    got = language_model.add_up(pd.DataFrame([block | {"block": 1}, block | {"block": 2}]))
    for reply in got.itertuples():
        assert language_model.from_planes(reply.counts, language_model.TOTAL).tolist() == [2 * many, 2]
        assert language_model.from_planes(reply.deleted, language_model.TOTAL).tolist() == [2 * many, 0]
        assert reply.tokens == 2 * many


def test_small_counts_travel_in_few_bytes():
    counts = np.random.default_rng(1).poisson(1, 100_000).astype(language_model.TOTAL)
    sent = language_model.planes(counts)
    assert len(sent) < len(counts) and (language_model.from_planes(sent, language_model.TOTAL) == counts).all()
    assert not len(language_model.from_planes(language_model.planes(counts[:0]), language_model.TOTAL))


def test_word_order_makes_texts_likelier_than_single_words_do(spark):
    chain = "one two three four five six seven eight"
    rows = [(i, " ".join(chain.split()[i % 4 :]), i % 3) for i in range(90)] + [(90, chain, 0), (91, " ".join(chain.split()[::-1]), 0)]
    got = {r.doc_id: r for r in language_model.score_texts(frame(spark, rows, "doc_id long, text string, role int"), F.col("role")).collect()}
    assert got[90].score > got[90].base_score and got[90].score > got[91].score
    assert all(r.score < 0 for r in got.values())


def test_scores_without_training_texts_are_finite(spark):
    got = language_model.score_texts(frame(spark, [(1, "a b"), (2, None)]), F.lit(0)).collect()
    assert len(got) == 2 and all(math.isfinite(r.score) and r.n_known == 0 for r in got)
    assert language_model.score_texts(frame(spark, []), F.lit(1)).count() == 0
