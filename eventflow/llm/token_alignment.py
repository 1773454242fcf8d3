"""Which tokens of two tokenizers stand for the same text.

To carry over what one model learnt to another with other tokens, one needs to
know which of their tokens go together. Both tokenizers encode the same bytes,
so each document gives two sparse matrices of tokens by bytes. Their product
links the tokens that overlap. Where a token of each ends at the same byte, the
text can be cut; between two cuts lies a group of tokens that only together
stand for the same bytes, and products with the groups link all its members.
The number of documents that link two tokens then tells real partners from
chance.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from eventflow.llm.frames import fields, stored
from eventflow.llm.sparse_rows import SparseRows, row_starts

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

#: Texts encoded together, in characters; a longer text is encoded alone.
SLICE_CHARACTERS = 1 << 18
#: The most linked pairs that are broadcast to all tasks. They are the most frequent ones.
BROADCAST_PAIRS = 100_000


@dataclass(frozen=True)
class TokenizerFiles:
    """The contents of a byte-level and a piece vocabulary, about 2 MB, which travel to the tasks."""

    byte_level: str
    pieces: bytes

    @staticmethod
    def in_folder(folder: str | None = None) -> TokenizerFiles:
        """The vocabularies in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, BYTE_VOCABULARY), encoding="utf-8") as a, open(os.path.join(folder, PIECE_VOCABULARY), "rb") as b:
            return TokenizerFiles(a.read(), b.read())


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes for the letters from 256 on.
    """
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, files: TokenizerFiles):
        # Spark already runs a task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(files.byte_level)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=files.pieces)
        letters, words = _byte_letters(), self.first.get_vocab()
        self.first_bytes = [b""] * (max(words.values()) + 1)
        for word, number in words.items():
            self.first_bytes[number] = bytes(letters[c] for c in word) if all(c in letters for c in word) else word.encode()
        self.second_bytes = [self._piece(i) for i in range(self.second.get_piece_size())]

    def _piece(self, number: int) -> bytes:
        piece = self.second.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Tokens of each text after a space, by both; none where the tokens don't give back the text."""
        spaced = [" " + text for text in texts]
        first = [e.ids if text else [] for text, e in zip(texts, self.first.encode_batch_fast(spaced, add_special_tokens=False))]
        second = self.second.encode(texts, num_threads=1)
        for i, text in enumerate(spaced):
            data = text.encode()
            if b"".join(map(self.first_bytes.__getitem__, first[i])) != data or b"".join(map(self.second_bytes.__getitem__, second[i])) != data:
                first[i], second[i] = [], []
        return first, second


@lru_cache(maxsize=1)
def _loaded(files: TokenizerFiles) -> tuple[TokenizerPair, Alignment]:
    pair = TokenizerPair(files)
    return pair, Alignment([len(b) for b in pair.first_bytes], [len(b) for b in pair.second_bytes])


@dataclass
class Aligned:
    """Groups and links of some documents."""

    n_groups: np.ndarray
    n_links: np.ndarray
    #: Per document, its distinct linked pairs of ids, ``first << 32 | second``, and how many links each has.
    pair_starts: np.ndarray
    pairs: np.ndarray
    links: np.ndarray
    digests: list[str]


class Alignment:
    """Aligns the tokens of two vocabularies, given the length of every token in bytes."""

    def __init__(self, first_lengths: list[int], second_lengths: list[int]):
        self.lengths = np.array(first_lengths), np.array(second_lengths)
        # Every id as text with each separator that may follow it.
        size = max(map(len, self.lengths))
        self.names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(size)], object)
        self.size = size

    def align(self, first: list[list[int]], second: list[list[int]]) -> Aligned:
        """Align each document's tokens; both lists of a document cover the same bytes."""
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, sum(map(len, side))) for side in (first, second))
        a_document, b_document = (np.repeat(np.arange(len(side)), [len(ids) for ids in side]) for side in (first, second))
        a_group, b_group = token_groups(self.lengths[0][a], self.lengths[1][b])
        n = int(a_group[-1]) + 1 if len(a) else 0

        # Rows for each id of each document by group, times groups by ids.
        placed = np.sort((a_document * self.size + a) * max(n, 1) + a_group)
        owner = placed // max(n, 1)
        new = np.diff(owner, prepend=-1) != 0
        rows = owner[new]
        members = SparseRows.count(np.cumsum(new) - 1, placed - owner * max(n, 1), len(rows), max(n, 1))
        linked = members.times(SparseRows.count(b_group, b, max(n, 1), self.size))
        row = rows[linked.row_numbers]
        document = row // self.size
        borders = np.arange(len(first) + 1)

        # The groups as text: the first tokens of each, then the second ones.
        a_first, b_first = (row_starts(group, n) for group in (a_group, b_group))
        text = np.empty(len(a) + len(b), np.int64)
        text[np.arange(len(a)) + b_first[a_group]] = a + self.size * (np.diff(a_group, append=n) != 0)
        text[np.arange(len(b)) + a_first[b_group + 1]] = b + 2 * self.size * (np.diff(b_group, append=n) != 0)
        ends = np.cumsum([0] + [len(x) + len(y) for x, y in zip(first, second)])
        return Aligned(
            n_groups=np.bincount(a_document[a_first[:-1]], minlength=len(first)),
            n_links=np.bincount(document, linked.values, len(first)).astype(np.int64),
            pair_starts=np.searchsorted(document, borders),
            pairs=(row % self.size << 32) | linked.columns,
            links=linked.values,
            digests=[self._digest(text[start:end]) for start, end in zip(ends, ends[1:])],
        )

    def _digest(self, names: np.ndarray) -> str:
        return hashlib.sha256("".join(self.names[names].tolist())[:-1].encode()).hexdigest() if len(names) else ""


def overlaps(first_lengths: np.ndarray, second_lengths: np.ndarray) -> SparseRows:
    """How many bytes each token of one side shares with each of the other, from their lengths in order."""
    n = int(first_lengths.sum())
    ones = np.ones(n, np.int8)
    first = SparseRows(np.concatenate([[0], np.cumsum(first_lengths)]), np.arange(n), ones, n)
    # The second matrix is turned on its side: every byte is a row with one token.
    second = SparseRows(np.arange(n + 1), np.repeat(np.arange(len(second_lengths)), second_lengths), ones, len(second_lengths))
    return first.times(second)


def token_groups(first_lengths: np.ndarray, second_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token. A new group starts where no token reaches over from the last one."""
    if len(first_lengths) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    shared = overlaps(first_lengths, second_lengths)
    lowest, highest = shared.columns[shared.starts[:-1]], shared.columns[shared.starts[1:] - 1]
    starts = np.concatenate([[True], lowest[1:] > highest[:-1]])
    return np.cumsum(starts) - 1, np.searchsorted(lowest[starts], np.arange(len(second_lengths)), "right") - 1


ALIGNED = fields(
    n_a=LongType(), n_b=LongType(), n_groups=LongType(), n_links=LongType(), groups_sha256=StringType(),
    pairs=ArrayType(LongType()), links=ArrayType(LongType()),
)


def align_documents(docs: DataFrame, files: TokenizerFiles, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's tokens, groups and links: ``doc_id`` and the columns of ``ALIGNED``.

    ``pairs`` are the document's distinct linked ids, ``first << 32 | second``,
    and ``links`` says how many links each has.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = StructType([docs.schema["doc_id"], *ALIGNED.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.utf8_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(batch):
                before = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, before + SLICE_CHARACTERS, "right")))
                yield align(batch.slice(start, stop - start))
                start = stop

    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokenizers, alignment = _loaded(files)
        first, second = tokenizers.encode([text or "" for text in batch.column(1).to_pylist()])
        found = alignment.align(first, second)
        lists = [pa.ListArray.from_arrays(pa.array(found.pair_starts, pa.int32()), pa.array(v, pa.int64())) for v in (found.pairs, found.links)]
        counts = [pa.array(c, pa.int64()) for c in (list(map(len, first)), list(map(len, second)), found.n_groups, found.n_links)]
        return pa.RecordBatch.from_arrays([batch.column(0), *counts, pa.array(found.digests), *lists], names=schema.names)

    return docs.mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each pair of ids, and whether none of the first id's pairs is in more of them."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_docs"))
    # The window of an id holds at most one row per token of the other vocabulary.
    highest = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "n_docs", (F.col("n_docs") == highest).alias("is_best"))


def _frequent(counts: DataFrame) -> int:
    """The lowest power of two that at most ``BROADCAST_PAIRS`` pairs reach."""
    sizes = dict(counts.groupBy(F.floor(F.log2("n_docs")).cast("int").alias("power")).count().collect())
    power = max(sizes, default=0) + 1
    total = 0
    while power > 0 and total + sizes.get(power - 1, 0) <= BROADCAST_PAIRS:
        power -= 1
        total += sizes.get(power, 0)
    return 2**power


def link_tokens(docs: DataFrame, files: TokenizerFiles | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How well each document's links agree with the whole corpus.

    Returns ``doc_id``, the tokens by each tokenizer (``n_a``, ``n_b``), the
    groups between common cuts, the links (pairs of tokens in one group),
    ``n_best`` (links to the partner that the first token's id has in most
    documents, ties included), ``count_sum`` (over the links, the number of
    documents that have such a link) and ``groups_sha256``, a digest of all
    groups.

    A null or empty text has no tokens, and neither has one that the tokens
    don't give back byte for byte; such rows hold zeros and an empty digest.
    Texts are encoded whole, however long. Every row is a document of its own,
    also if it repeats another or has no id.
    """
    spark = docs.sparkSession
    aligned = align_documents(docs, files or TokenizerFiles.in_folder(), doc_id, text)
    aligned = stored(spark, aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(spark, pair_counts(aligned), "token-pairs")

    # Frequent pairs are broadcast, so the shuffle of the others has no hot key.
    least = _frequent(counts)
    frequent, rare = F.broadcast(counts.where(F.col("n_docs") >= least)), counts.where(F.col("n_docs") < least)
    links = aligned.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("links").alias("links"))))
    counted = links.join(frequent, "pair").unionByName(links.join(frequent, "pair", "left_anti").join(rare, "pair"))
    sums = counted.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("n_docs")).alias("count_sum")
    )
    per_link = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *per_link, "groups_sha256")
