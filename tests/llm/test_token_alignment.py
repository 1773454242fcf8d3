"""Token alignment against a plain version that follows every token."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from eventflow.llm import token_alignment
from eventflow.llm.sparse_rows import SparseRows
from eventflow.llm.token_alignment import TokenizerFiles, link_tokens, token_groups

SCHEMA = "doc_id bigint, text string, row string, pair string, links int, n_docs int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts in several scripts, with special tokens, control characters and long runs of one character."""
    words = "the quick Straße naïve жжж λόγος 東京 don't 12345 <|endoftext|> <s> ▁x \t\n\n  \x00 é 🙂 ſ ﬁ unbelievable".split(" ")
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(words, rng.integers(1, 60))) for _ in range(60)] + ["plain words only here"] * 5
    texts += [None, "", " ", "\n", "a", "x" * 70_000, " " * 70_000, "no blank here", "ж" * 5000]
    return [(i if i != 12 else None, text) for i, text in enumerate(texts)] + [(3, texts[3])]


def plain_groups(text):
    """Groups of ids by both tokenizers, cut where tokens of both end."""
    import sentencepiece
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def groups(text):
        if not text:
            return []
        whole = " " + text
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(whole, add_special_tokens=False).ids]
        b = []
        for i in second.encode(text):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if any(b"".join(data for _, data in side) != whole.encode() for side in (a, b)):
            return []
        found, left, right, reached = [], [], [], [0, 0]
        a, b = a[::-1], b[::-1]
        while a or b:
            side = int(reached[0] > reached[1] or not a)
            number, data = (a, b)[side].pop()
            (left, right)[side].append(number)
            reached[side] += len(data)
            if reached[0] == reached[1]:
                found.append((left, right))
                left, right = [], []
        return found

    return groups(text)


@pytest.mark.parametrize("broadcast_pairs", [100_000, 5])
def test_links_equal_a_plain_version(spark, rows, monkeypatch, broadcast_pairs):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast_pairs)
    grouped = [plain_groups(text) for _, text in rows]
    links = [Counter() for _ in rows]
    for counter, groups in zip(links, grouped):
        for left, right in groups:
            for a, n in Counter(left).items():
                for b, m in Counter(right).items():
                    counter[a, b] += n * m
    n_docs = Counter(pair for counter in links for pair in counter)
    highest = Counter()
    for (a, _), n in n_docs.items():
        highest[a] = max(highest[a], n)
    want = Counter()
    for (key, _), groups, counter in zip(rows, grouped, links):
        text = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        best = sum(n for (a, b), n in counter.items() if n_docs[a, b] == highest[a])
        count_sum = sum(n * n_docs[pair] for pair, n in counter.items())
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        want[(key, *sizes, len(groups), sum(counter.values()), best, count_sum, hashlib.sha256(text.encode()).hexdigest() if text else "")] += 1
    docs = spark.createDataFrame([(*row, "x", "y", 0, 0) for row in rows], SCHEMA).repartition(4)
    assert Counter(tuple(row) for row in link_tokens(docs).collect()) == want


def test_documents_without_rows_or_tokens(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert link_tokens(none, TokenizerFiles.in_folder()).count() == 0
    empty = spark.createDataFrame([(1, None, "", "", 0, 0)], SCHEMA)
    assert [tuple(row) for row in link_tokens(empty).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]


def test_groups_end_where_both_sides_end():
    first, second = token_groups(np.array([2, 3, 1, 1, 3]), np.array([5, 3, 2]))
    assert first.tolist() == [0, 0, 1, 1, 1] and second.tolist() == [0, 1, 1]


def test_sparse_products_equal_dense_ones(monkeypatch):
    monkeypatch.setattr("eventflow.llm.sparse_rows.TERMS", 50)
    rng = np.random.default_rng(1)
    (a, b), (c, d) = rng.integers(0, 9, (2, 70)), rng.integers(0, 9, (2, 70))
    left, right = SparseRows.count(a, b, 10, 9), SparseRows.count(c, d, 9, 12)
    dense = np.zeros((10, 9), int), np.zeros((9, 12), int)
    np.add.at(dense[0], (a, b), 1)
    np.add.at(dense[1], (c, d), 1)
    product = left.times(right)
    found = np.zeros((10, 12), int)
    found[product.row_numbers, product.columns] = product.values
    assert (found == dense[0] @ dense[1]).all()
