"""Shortcuts must give what the plain way gives, on random texts made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
from tokenizers import Tokenizer

from salesforge.llm import personal_data, token_store


def made_up(pieces: list[str], most: int, count: int) -> list[str]:
    chance = random.Random(7)
    return ["".join(chance.choices(pieces, k=chance.randint(0, most))) for _ in range(count)]


def test_encoding_word_by_word_equals_encoding_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    plain, encoder = Tokenizer.from_str(content), token_store.Encoder(content, markers=True)
    texts = made_up(["a", "the", " ", "  ", "\n", "\t", " ", "1", "'s", "!", "é", "<|endoftext|>", "word"], 9, 5_000)
    for text, found in zip(texts, encoder.encode(texts, 2)):
        assert np.frombuffer(found, "<u4").tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2], repr(text)


def test_patterns_find_what_a_search_of_the_whole_text_finds():
    simple = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    for text in made_up([*"ab1234567890..@@+- ()_,é\n", "4111 1111 1111 1111", "10.0.0.1", "+1 202 555 0101", "a@b.co"], 25, 10_000):
        found = [(kind, m.start(), m.end()) for kind, pattern in simple.items() for m in re.finditer(pattern, text) if personal_data.valid(kind, m[0])]
        assert sorted(personal_data.pattern_spans(text)[0]) == sorted(found), repr(text)


def test_long_runs_of_digits_and_letters_are_read_once():
    for text in ("1" * 300_000, "a" * 300_000 + "1@"):
        assert personal_data.pattern_spans(text)[0] == []
