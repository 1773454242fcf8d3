"""The language model's word pairs: their weights, and scores that don't depend on where the weights are kept."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from eventflow.llm import word_pairs
from eventflow.llm.language_model import score_texts


def test_weights_equal_a_plain_count_and_leave_whole_chances(spark):
    """Each context's chances over a whole class add up to one."""
    rng = np.random.default_rng(5)
    class_words = [64 << word_pairs.WORD_BITS | i for i in range(30)]
    chances = rng.dirichlet(np.ones(30))
    seen = [(int(c), class_words[w]) for c, w in zip(rng.integers(0, 6, 800), rng.zipf(1.5, 800) % 30, strict=True)]
    rows = [(context << 32 | word, 1) for context, word in seen] + [(7 << 32 | class_words[0], 3)]
    counts = spark.createDataFrame(rows, "pair bigint, n bigint").repartition(5)
    table = spark.createDataFrame([(w, float(p)) for w, p in zip(class_words, chances, strict=True)], "word bigint, chance double")
    got = {r["feature"]: r["weight"] for r in word_pairs.pair_weights(counts, table).collect()}

    pairs, totals, kept = Counter(seen), Counter(context for context, _ in seen), defaultdict(dict)
    for (context, word), n in pairs.items():
        share = (n - word_pairs.DISCOUNT) / totals[context]
        if n >= word_pairs.MIN_PAIRS and share > chances[class_words.index(word)]:
            kept[context][word] = share
    assert len(got) == sum(len(words) + 1 for words in kept.values()) > 20
    for context, words in kept.items():
        rest = got[word_pairs.context_features(context << 32 | class_words[0])]
        total = 0
        for word, chance in zip(class_words, chances, strict=True):
            weight = got.get(context << 32 | word, 0) + rest
            total += chance * 10**weight
            if word in words:
                assert weight == pytest.approx(log10(words[word] / chance))
        assert total == pytest.approx(1)


def test_scores_do_not_depend_on_the_lookups_and_learn_word_pairs(spark):
    """Made-up texts in which one word always follows another: its chance rises only after that word."""
    rng = np.random.default_rng(8)
    common = [f"{a}{b}" for a in "klmnprst" for b in "aeiouxyz"]
    fruit = [f"{a}{b}berry" for a in "bcdfgh" for b in "aeiou"]
    texts = []
    for _ in range(300):
        words = list(rng.choice(common, 40))
        for at in range(5, 40, 10):
            i = int(rng.integers(len(fruit)))
            words[at : at + 2] = [f"tree{i}", fruit[i]]
        texts.append(" ".join(words))
    texts += [f"tree{i} {fruit[i]}" for i in range(30)] + [f"tree{i} {fruit[(i + 7) % 30]}" for i in range(30)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id bigint, text string").repartition(3)
    held = {r["doc_id"]: r for r in score_texts(docs).collect()}
    joined = {r["doc_id"]: r for r in score_texts(docs, lookup_words=3, lookup_features=3).collect()}
    assert len(held) == len(joined) == len(texts) + 2
    for i, row in held.items():
        assert joined[i]["base_score"] == pytest.approx(row["base_score"])
    right = np.mean([held[300 + i]["score"] for i in range(30)])
    wrong = np.mean([held[330 + i]["score"] for i in range(30)])
    assert right > wrong + 1
    looked_up = {r["doc_id"]: r["score"] for r in score_texts(docs, lookup_features=3).collect()}
    for i, row in held.items():
        assert looked_up[i] == pytest.approx(row["score"])


def test_only_columns_that_do_not_follow_from_others_are_stored(spark, monkeypatch):
    kept, stored = {}, word_pairs.stored
    monkeypatch.setattr(word_pairs, "stored", lambda session, df, job: stored(session, kept.setdefault(job, df), job))
    word = 64 << word_pairs.WORD_BITS
    counts = spark.createDataFrame([(5 << 32 | word, 9), (5 << 32 | word + 1, 1)], "pair bigint, n bigint")
    chances = spark.createDataFrame([(word, 0.5), (word + 1, 0.5)], "word bigint, chance double")
    assert word_pairs.pair_weights(counts, chances).count() == 2
    assert kept["pairs"].columns == ["pair", "n", "context_n", "chance"]
