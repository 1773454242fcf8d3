"""Operators on texts that are very long or full of what they look for."""

from __future__ import annotations

import os
import re
import time

import numpy as np
import pytest

from eventflow.llm import token_counts
from eventflow.llm.personal_data import disguised_spans, plain_spans


def test_long_white_space_gives_the_usual_tokens(monkeypatch):
    direct = token_counts.default_tokenizer()
    monkeypatch.setattr(token_counts, "LONG_SPACE", 3)
    apart = token_counts.default_tokenizer()
    rng = np.random.default_rng(6)
    parts = [" ", " ", "\n", "\t", " ", " ", "\x1c", "word", "7", "é", "!"]
    for _ in range(300):
        text = "".join(rng.choice(parts, rng.integers(1, 40)))
        assert apart.token_ends(text).tolist() == direct.token_ends(text).tolist(), repr(text)


def test_a_million_spaces():
    import tokenizers

    other = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in (" " * 1_000_000 + "word", "a" + "\n" * 1_000_000):
        assert len(token_counts.default_tokenizer().token_ends(text)) == len(other.encode(text).ids)


@pytest.mark.parametrize("prose", ["Look at this dot com", "They arrived at work dot done", "We meet at noon. At home dot dot dot"])
def test_prose_is_no_address(prose):
    assert disguised_spans(prose, plain_spans(prose)) == []


@pytest.mark.parametrize(
    "text", ["Mail jane at example dot com", "jane dot doe at example dot com", "write jane7 at example dot org now", "jane at mail dot example dot com", "jane@example dot com", "host 10 dot 0 dot 0 dot 1"]
)
def test_addresses_in_words_are_found_where_they_stand(text):
    # Made-up addresses.
    ((start, end, _),) = disguised_spans(text, plain_spans(text))
    assert re.fullmatch(r"jane.* (com|org)|10.*1", text[start:end])


def test_many_spans_take_seconds():
    text = "Ореn " + " ".join(f"user{i}@example.com" for i in range(100_000)) + " jane (at) example (dot) com"
    started = time.monotonic()
    known = plain_spans(text)
    assert len(known) == 100_000
    assert [text[a:b] for a, b, _ in disguised_spans(text, known)] == ["jane (at) example (dot) com"]
    assert time.monotonic() - started < 20
