"""Scoring texts with a hashed maximum-entropy language model.

A word's probability is that of its class given the words before it, times
that of the word within its class. The class model is a softmax over features
hashed into a fixed number of weight rows: the class before, the pair of
classes before (n-gram features), and the class two back alone (a skip
feature). The most frequent words are classes of their own; the others share
classes by their last letters. So the class contexts are few, their counts over
all training texts are small, and the gradients cover the whole corpus.

Within a class, the actual word before decides (``word_pairs``). Word counts and
pair weights grow with the corpus. The most frequent ones are looked up in each
task; the rest are joined, and none of them is frequent enough to make a hot
key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from eventflow.llm.frames import fields, stored
from eventflow.llm.textarrays import Texts, text_slices, words_of
from eventflow.llm.word_pairs import (
    LOOKUP_FEATURES,
    WORD_BITS,
    PairLookup,
    context_features,
    most_frequent,
    pair_features,
    pair_weights,
    read_lookup,
)

CLASSES = 128
#: Class 0 is the end of a text; the next ones are single frequent words.
WORD_CLASSES = 64
FORM_CLASSES = CLASSES - WORD_CLASSES

#: Rows of class weights that the features are hashed into.
FEATURE_ROWS = 1 << 15

#: Frequent words whose counts every task holds (at most this many, 6 MB).
LOOKUP_WORDS = 1 << 18

#: Rounds of distributed training, and gradient steps of each task in a round.
ROUNDS = 4
STEPS = 40
RATE = 0.5

END = np.uint64(1)

CONTEXTS = np.arange(CLASSES * CLASSES)


def forms_of(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A class from 0 to ``FORM_CLASSES - 1`` for each word, by its last two bytes."""
    last = texts.data[ends - 1].astype(np.uint32)
    before = np.where(ends - starts > 1, texts.data[np.maximum(ends - 2, 0)], 0).astype(np.uint32)
    lower = [np.where((c >= 65) & (c <= 90), c + 32, c) for c in (before, last)]
    return ((lower[0] * 256 + lower[1]) * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(FORM_CLASSES)


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 1, F.lit(False))


WORD_COUNTS = fields(word=LongType(), form=IntegerType(), n=LongType())


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word hash occurs, with the word's form; the end of each text is a word too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, forms = [np.full(len(batch), END)], [np.zeros(len(batch), np.uint32)]
            for texts in text_slices(batch.column(0)):
                words = words_of(texts, lower=True)
                hashes.append(words.hashes)
                forms.append(forms_of(texts, words.starts, words.ends))
            found, first, counts = _unique(np.concatenate(hashes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(np.concatenate(forms)[first].astype(np.int32)), pa.array(counts)], names=WORD_COUNTS.names
            )

    return docs.select(text).mapInArrow(run, WORD_COUNTS).groupBy("word", "form").agg(F.sum("n").alias("n"))


def _unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found, first, counts = np.unique(values, return_index=True, return_counts=True)
    return found, first, counts.astype(np.int64)


@dataclass
class Lexicon:
    """The frequent words in order of their hashes, and the totals of all training words."""

    words: np.ndarray
    counts: np.ndarray
    word_class: np.ndarray
    total: int
    distinct: int
    class_total: np.ndarray
    class_distinct: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place in the lexicon, and whether it is there."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def count(self, at: np.ndarray, known: np.ndarray) -> np.ndarray:
        """How often training texts have each word; 0 for those not in the lexicon."""
        return np.where(known, self.counts[at], 0) if len(self.counts) else np.zeros(len(at), np.int64)

    def classes(self, at: np.ndarray, known: np.ndarray, forms: np.ndarray) -> np.ndarray:
        own = self.word_class[at] if len(self.word_class) else np.zeros(len(at), np.int64)
        return np.where(known & (own >= 0), own, WORD_CLASSES + forms.astype(np.int64))


def read_lexicon(vocabulary: DataFrame, lookup_words: int = LOOKUP_WORDS) -> Lexicon:
    """The lexicon of a table of word counts; at most ``lookup_words`` rows come to the driver."""
    frequent = vocabulary.where(most_frequent(vocabulary, lookup_words) | (F.col("word") == int(END)))
    top = frequent.select("word", "form", "n").toPandas().sort_values(["n", "word"], ascending=[False, True])
    hashes, counts = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    forms = top["form"].to_numpy(np.int64)
    own = np.full(len(top), -1)
    frequent = np.flatnonzero(hashes != END)[: WORD_CLASSES - 1]
    own[frequent] = 1 + np.arange(len(frequent))
    own[hashes == END] = 0
    totals = np.zeros((2, CLASSES), np.int64)
    for row in vocabulary.groupBy("form").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        totals[:, WORD_CLASSES + row["form"]] += (row["n"], row["words"])
    for place in np.flatnonzero(own >= 0):
        totals[:, own[place]] += (counts[place], 1)
        totals[:, WORD_CLASSES + forms[place]] -= (counts[place], 1)
    order = np.argsort(hashes)
    every = totals.sum(1)
    return Lexicon(hashes[order], counts[order], own[order], int(every[0]), int(every[1]), totals[0], totals[1])


@dataclass
class _Sequence:
    """The classes of a slice's words and text ends, in reading order.

    ``pairs`` are the features of the words that share their class with others,
    and ``pair_owner`` says which text each is from.
    """

    classes: np.ndarray
    contexts: np.ndarray
    owner: np.ndarray
    pairs: np.ndarray
    pair_owner: np.ndarray


def _sequence(lexicon: Lexicon, texts: Texts, words, at: np.ndarray, known: np.ndarray) -> _Sequence:
    """Each text is its words' classes and one end; before it stand two ends."""
    classes = lexicon.classes(at, known, forms_of(texts, words.starts, words.ends))
    first = words.first + np.arange(len(words.first))
    every = np.zeros(first[-1], np.int64)
    owner = np.repeat(np.arange(len(texts)), words.counts + 1)
    places = np.arange(len(classes)) + words.text_of()
    every[places] = classes
    hashes = np.full(len(every) + 1, END)
    hashes[places + 1] = words.hashes
    shared = places[classes >= WORD_CLASSES]
    before = np.concatenate([[0], every[:-1]]) if len(every) else every
    two_before = np.concatenate([[0, 0], every[:-2]]) if len(every) > 1 else np.zeros(len(every), np.int64)
    # What precedes a text's first words is the end of the text before it, so
    # only the class two back of each first word has to be cleared.
    two_before[first[:-1]] = 0
    pairs = pair_features(hashes[shared], every[shared], hashes[shared + 1])
    return _Sequence(every, before * CLASSES + two_before, owner, pairs, owner[shared])


CONTEXT_COUNTS = fields(context=IntegerType(), next=IntegerType(), n=LongType())


def context_counts(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """How often each class follows each pair of classes: at most ``CLASSES ** 3`` rows."""
    lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                words = words_of(texts, lower=True)
                found = _sequence(lexicon.value, texts, words, *lexicon.value.find(words.hashes))
                np.add.at(total, found.contexts * CLASSES + found.classes, 1)
        seen = np.flatnonzero(total)
        columns = [pa.array((seen // CLASSES).astype(np.int32)), pa.array((seen % CLASSES).astype(np.int32)), pa.array(total[seen])]
        yield pa.RecordBatch.from_arrays(columns, names=CONTEXT_COUNTS.names)

    return docs.select(text).mapInArrow(run, CONTEXT_COUNTS).groupBy("context", "next").agg(F.sum("n").alias("n"))


PAIR_COUNTS = fields(pair=LongType(), n=LongType())

#: Pairs that a task gathers before it adds up equal ones.
PAIRS_AT_ONCE = 1 << 22


def pair_counts(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """How often each pair of words occurs, counted in parts: a pair may have several rows."""
    lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                words = words_of(texts, lower=True)
                gathered.append(_sequence(lexicon.value, texts, words, *lexicon.value.find(words.hashes)).pairs)
                size += len(gathered[-1])
                if size >= PAIRS_AT_ONCE:
                    yield counted(gathered)
                    gathered, size = [], 0
        if size:
            yield counted(gathered)

    def counted(gathered: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], names=PAIR_COUNTS.names)

    return docs.select(text).mapInArrow(run, PAIR_COUNTS)


def word_chances(vocabulary: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The ``chance`` of each ``word`` that shares its class, by the word's part of its pair features."""
    alone = [int(word) for word in lexicon.words[lexicon.word_class >= 0].view(np.int64)]
    word = F.shiftleft(F.col("form").cast("long") + WORD_CLASSES, WORD_BITS).bitwiseOR(F.col("word").bitwiseAND(F.lit((1 << WORD_BITS) - 1)))
    totals = F.array(*[F.lit(float(n)) for n in (lexicon.class_total + 0.5 * (lexicon.class_distinct + 1))[WORD_CLASSES:]])
    chance = (F.col("n") + 0.5) / F.get(totals, F.col("form"))
    return vocabulary.where(~F.col("word").isin(alone)).groupBy(word.alias("word")).agg(F.sum(chance).alias("chance"))


def feature_rows(contexts: np.ndarray) -> np.ndarray:
    """The hashed weight rows of each context: class before, pair of classes, class two back, and a bias."""
    before, two_before = contexts // CLASSES, contexts % CLASSES
    named = np.stack([before, CLASSES + contexts, CLASSES + CLASSES**2 + two_before]).astype(np.uint64)
    hashed = (named * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)
    return np.concatenate([hashed.astype(np.int64) % (FEATURE_ROWS - 1) + 1, np.zeros((1, len(contexts)), np.int64)])


def class_log_probabilities(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """The natural log-probability of each class after each context."""
    scores = weights[feature_rows(contexts)].sum(0, dtype=np.float64)
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def train_task(weights: np.ndarray, contexts: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Gradient steps on some contexts; returns the weight rows used and their new values."""
    rows = feature_rows(contexts)
    used, places = np.unique(rows, return_inverse=True)
    places = places.reshape(rows.shape)
    own = weights[used].astype(np.float64)
    # To add up rows by place quickly, put equal places side by side once.
    orders = [np.argsort(place, kind="stable") for place in places]
    starts = [np.flatnonzero(np.diff(place[order], prepend=-1)) for place, order in zip(places, orders, strict=True)]
    totals = counts.sum(1, keepdims=True)
    seen = np.full(own.shape, 1e-8)
    scale = 1 / totals.mean()
    for _ in range(steps):
        scores = own[places].sum(0)
        scores = np.exp(scores - scores.max(1, keepdims=True))
        missing = (counts - totals * scores / scores.sum(1, keepdims=True)) * scale
        gradient = np.zeros(own.shape)
        for place, order, start in zip(places, orders, starts, strict=True):
            gradient[place[order[start]]] += np.add.reduceat(missing[order], start)
        gradient -= 1e-4 * own
        seen += gradient**2
        own += RATE * gradient / np.sqrt(seen)
    return used, own.astype(np.float32)


UPDATES = fields(row=IntegerType(), weight=DoubleType(), values=ArrayType(DoubleType()))


def train(counts: DataFrame, rounds: int = ROUNDS, parts: int = 16) -> np.ndarray:
    """The weights after some rounds of parallel training.

    In each round every task improves the weights on its own contexts, and the
    results are averaged by the words behind them.
    """
    spark = counts.sparkSession
    grouped = counts.groupBy("context").agg(F.collect_list(F.struct("next", "n")).alias("nexts"))
    grouped = stored(spark, grouped.repartition(parts, "context").select("context", "nexts"), "contexts")
    weights = np.zeros((FEATURE_ROWS, CLASSES), np.float32)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            contexts, table = [], []
            for batch in batches:
                nexts = batch.column(1)
                flat, sizes = nexts.flatten(), nexts.value_lengths().to_numpy()
                dense = np.zeros((len(batch), CLASSES))
                dense[np.repeat(np.arange(len(batch)), sizes), flat.field(0).to_numpy()] = flat.field(1).to_numpy()
                contexts.append(batch.column(0).to_numpy())
                table.append(dense)
            if not contexts or not sum(map(len, contexts)):
                return
            contexts, table = np.concatenate(contexts).astype(np.int64), np.concatenate(table)
            used, values = train_task(shared.value, contexts, table)
            rows = feature_rows(contexts)
            behind = np.zeros(FEATURE_ROWS)
            for row in rows:
                np.add.at(behind, row, table.sum(1))
            lists = pa.ListArray.from_arrays(np.arange(0, values.size + 1, CLASSES, dtype=np.int32), values.astype(np.float64).ravel())
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(behind[used]), lists], names=UPDATES.names)

        updates = grouped.mapInArrow(run, UPDATES).toArrow().combine_chunks()
        rows, weight = updates["row"].to_numpy(), updates["weight"].to_numpy()
        values = np.concatenate([chunk.flatten().to_numpy() for chunk in updates["values"].chunks] or [np.zeros(0)])
        total, behind = np.zeros(weights.shape), np.bincount(rows, weight, len(weights))
        np.add.at(total, rows, weight[:, None] * values.reshape(-1, CLASSES))
        weights = np.where(behind[:, None] > 0, total / np.maximum(behind, 1)[:, None], weights).astype(np.float32)
        shared.destroy()
    return weights


TIMES = fields(key=LongType(), times=IntegerType())
SCORES = StructType(
    [
        StructField("row", LongType()),
        StructField("n_tokens", LongType()),
        StructField("n_known", LongType()),
        StructField("base_score", DoubleType()),
        StructField("score", DoubleType()),
        StructField("rare", ArrayType(TIMES)),
        StructField("pairs", ArrayType(TIMES)),
    ]
)


def _score(docs: DataFrame, lexicon: Lexicon, weights: np.ndarray, lookup: PairLookup) -> DataFrame:
    """Scores that count words outside the lexicon as never seen, and those words in ``rare``.

    Likewise ``pairs`` has the pair features that may have a weight outside the lookup.
    """
    context = docs.sparkSession.sparkContext
    lexicon, weights, lookup = context.broadcast(lexicon), context.broadcast(weights), context.broadcast(lookup)
    schema = StructType([*docs.schema.fields[:-1], *SCORES.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words = lexicon.value
        after = (class_log_probabilities(weights.value, CONTEXTS) / np.log(10)).astype(np.float32).ravel()
        in_class = -np.log10(np.maximum(known_words.class_total + 0.5 * (known_words.class_distinct + 1), 0.5))
        all_words = -np.log10(known_words.total + 0.5 * (known_words.distinct + 1))
        end_at, end_known = known_words.find(np.full(1, END))
        end_seen = np.log10(known_words.count(end_at, end_known)[0] + 0.5)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for texts in text_slices(batch.column(batch.num_columns - 1), 1 << 20):
                words = words_of(texts, lower=True)
                at, known = known_words.find(words.hashes)
                found = _sequence(known_words, texts, words, at, known)
                own = np.bincount(words.text_of(), np.log10(known_words.count(at, known) + 0.5), len(texts)) + end_seen
                n = words.counts + 1
                classed = np.bincount(found.owner, after[found.contexts * CLASSES + found.classes] + in_class[found.classes], len(texts))
                n_known = np.bincount(words.text_of()[known], minlength=len(texts)) + int(end_known[0])
                rare = _times(words.text_of()[~known], words.hashes[~known].view(np.int64), len(texts))
                features = np.concatenate([found.pairs, context_features(found.pairs)])
                pair_owner = np.tile(found.pair_owner, 2)
                gains, elsewhere = lookup.value.find(features)
                classed += np.bincount(pair_owner, gains, len(texts))
                pairs = _times(pair_owner[elsewhere], features[elsewhere], len(texts))
                part = batch.slice(texts.rows.start, len(texts))
                columns = [np.arange(row, row + len(texts)), n, n_known, own + n * all_words, own + classed]
                row += len(texts)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, columns), rare, pairs], names=schema.names)

    return docs.mapInArrow(run, schema)


def _times(text: np.ndarray, keys: np.ndarray, n_texts: int) -> pa.ListArray:
    """For each text its distinct keys, and how often it has each."""
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (keys[1:] != keys[:-1])
    firsts = np.flatnonzero(new)
    times = np.diff(np.append(firsts, len(text))).astype(np.int32)
    found = pa.StructArray.from_arrays([pa.array(keys[firsts]), pa.array(times)], names=TIMES.names)
    sizes = np.bincount(text[firsts], minlength=n_texts)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), found)


def score_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lookup_words: int = LOOKUP_WORDS, lookup_features: int = LOOKUP_FEATURES) -> DataFrame:
    """Log10 probabilities of every text, from a model of the texts that are not held out.

    One row per document: ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (each word by its own smoothed frequency) and ``score`` (the
    model). A null text has only its end. A row without an id is for training.
    Rows that repeat an id are scored each. A text is scored whole, whatever its
    length.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), is_held_out(F.col(doc_id)).alias("held_out"), F.col(text).alias("text"))
    training = docs.where("not held_out")
    vocabulary = stored(spark, word_counts(training), "words")
    lexicon = read_lexicon(vocabulary, lookup_words)
    weights = train(context_counts(training, lexicon))
    pairs = pair_weights(pair_counts(training, lexicon), word_chances(vocabulary, lexicon))
    scored = stored(spark, _score(docs, lexicon, weights, read_lookup(pairs, lexicon.total, lookup_features)), "scores")
    # Words outside the lexicon were scored as unseen; those that do occur in
    # training add the difference. Pairs outside the lookup add their weights.
    rare = scored.select("row", F.explode("rare").alias("rare")).select("row", "rare.*")
    rare = rare.join(vocabulary.select(F.col("word").alias("key"), "n"), "key")
    more_words = rare.select("row", F.col("times").alias("known"), (F.col("times") * F.log10((F.col("n") + 0.5) / 0.5)).alias("gain"), F.lit(0.0).alias("pair_gain"))
    other = scored.select("row", F.explode("pairs").alias("pair")).select("row", "pair.*")
    other = other.join(pairs.select(F.col("feature").alias("key"), "weight"), "key")
    more_pairs = other.select("row", F.lit(0).alias("known"), F.lit(0.0).alias("gain"), (F.col("times") * F.col("weight")).alias("pair_gain"))
    more = more_words.unionByName(more_pairs).groupBy("row").agg(*[F.sum(c).alias(c) for c in ("known", "gain", "pair_gain")])
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.drop("rare", "pairs").join(more, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(lexicon.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + gain).alias("base_score"),
        (F.col("score") + gain + F.coalesce("pair_gain", F.lit(0.0))).alias("score"),
    )
