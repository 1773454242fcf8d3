"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the model will see. So
each text is encoded once, every token gets its place in the text, and tokens
are matched with the sections they fall into. A token that crosses a border
goes by a stated rule: to the section of its first byte (``first``), or to the
section that holds most of its bytes, the earlier on a tie (``largest``).
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from eventflow.llm.frames import fields

#: How the byte-pair vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

#: White space of this length is encoded apart, as the split pattern can't search through runs of any length.
LONG_SPACE = 10_000


class Tokenizer:
    """A byte-level tokenizer that travels to the tasks with its vocabulary, about 1 MB."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = None
        # Of the characters below, U+001C to U+001F are white space to Python alone.
        self.long_space = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_SPACE},}}")

    def __getstate__(self):
        return {"ranks": self.ranks, "encoding": None, "long_space": self.long_space}

    def token_ends(self, text: str) -> np.ndarray:
        """The byte offset at which each token of the text ends."""
        if self.encoding is None:
            import tiktoken

            settings = {"mergeable_ranks": self.ranks, "special_tokens": {}}
            self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, **settings)
            self.unsplit = tiktoken.Encoding("run", pat_str=r"[\s\S]+", **settings)
            self.lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
            for token, rank in self.ranks.items():
                self.lengths[rank] = len(token)
        tokens, at = [], 0
        for run in self.long_space.finditer(text):
            # The pattern leaves the last character of a run to the word after it.
            end = run.end() - (run.end() < len(text))
            tokens += [self._encode(text[at : run.start()]), self.unsplit.encode_to_numpy(text[run.start() : end], disallowed_special=())]
            at = end
        tokens.append(self._encode(text[at:]))
        return np.cumsum(self.lengths[np.concatenate(tokens)])

    def _encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, disallowed_special=())


def default_tokenizer() -> Tokenizer:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def tokens_per_section(ends: np.ndarray, section_ends: np.ndarray, rule: str = "first") -> np.ndarray:
    """How many tokens each section gets; all offsets in bytes, sections without gaps between them."""
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    own = np.searchsorted(section_ends, starts, "right")
    if rule == "largest":
        borders = np.concatenate([[0], section_ends])
        last = np.searchsorted(section_ends, ends - 1, "right")
        for i in np.flatnonzero(last > own):
            held = np.minimum(borders[own[i] + 1 : last[i] + 2], ends[i]) - np.maximum(borders[own[i] : last[i] + 1], starts[i])
            own[i] += int(np.argmax(held))
    return np.bincount(own, minlength=len(section_ends))[: len(section_ends)]


def line_ends(data: np.ndarray) -> np.ndarray:
    """Byte offsets after each line, its line break included; none for an empty text."""
    ends = np.flatnonzero(data == 0x0A) + 1
    return ends if len(data) == 0 or (len(ends) and ends[-1] == len(data)) else np.append(ends, len(data))


SECTIONS = fields(section=LongType(), start=LongType(), end=LongType(), n_tokens=LongType())


def count_section_tokens(docs: DataFrame, tokenizer: Tokenizer, rule: str = "first", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per line of each document: ``doc_id``, ``section`` (from 0), ``start``, ``end`` and ``n_tokens``.

    Offsets count characters; a line includes its line break, so the lines
    cover the text and their tokens add up to the whole text's. A null, empty
    text has no lines and gives one row with an empty section 0.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), text)
    schema = StructType([docs.schema["doc_id"], *SECTIONS.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                yield count(batch.slice(first, 1000))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, columns = [], []
        for row, value in enumerate(batch.column(1).to_pylist()):
            data = np.frombuffer((value or "").encode(), np.uint8)
            ends = line_ends(data) if len(data) else np.zeros(1, np.int64)
            tokens = tokens_per_section(tokenizer.token_ends(value), ends, rule) if value else np.zeros(1, np.int64)
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[ends]
            rows.append(np.full(len(ends), row))
            columns.append((np.arange(len(ends)), np.concatenate([[0], characters[:-1]]), characters, tokens))
        ids = batch.column(0).take(pa.array(np.concatenate(rows)))
        return pa.RecordBatch.from_arrays([ids, *(pa.array(np.concatenate(c), pa.int64()) for c in zip(*columns, strict=True))], names=schema.names)

    return docs.mapInArrow(run, schema)
