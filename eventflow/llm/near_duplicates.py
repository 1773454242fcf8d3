"""Near-duplicate documents by min-max hashing.

A document's set is its distinct five-word shingles. Two documents are linked
when their sets have a similarity (intersection over union) of at least 0.75,
and a component is everything reachable over links.

1. Documents with equal sets are one class; only its smallest id goes on.
2. Each set gets a signature of the smallest and the largest shingle hash
   under each permutation, cut into bands. Classes that share a band meet in
   a bucket. Buckets with the same members as another are left out.
3. Each bucket's full sets are compared exactly inside one task, which returns
   a few links that hold its components together, not all pairs. A bucket too
   large for a task is dealt over several; see ``_bucket_links``.
4. Links become components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from eventflow.llm.blocked_filter import with_keys, without_keys
from eventflow.llm.components import connected_components
from eventflow.llm.frames import fields, stored
from eventflow.llm.textarrays import Texts, text_slices, whole_windows, windows, words_of

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

#: Bands of signature values. Two documents whose shingle sets have a
#: similarity of 0.75 agree in at least one band with a probability of
#: 1 - (1 - 0.75**5)**40, which is over 0.99998.
BANDS = 40
BAND_VALUES = 5

#: Shingles that one task compares at once.
GROUP_SHINGLES = 2_000_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**32, BANDS * BAND_VALUES // 2, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, BANDS * BAND_VALUES // 2, dtype=np.uint32)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's shingles, repeats included, and each text's first of them.

    A text with fewer words than a shingle has one shingle of all its words;
    a text without words has none.
    """
    words = words_of(texts, lower=True)
    positions, begins = whole_windows(words.first, SHINGLE_WORDS)
    found = windows(words.hashes, tuple(range(SHINGLE_WORDS)))[positions]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    if not len(short):
        return found, begins
    own = np.array([_whole(words.hashes[words.first[i] : words.first[i + 1]]) for i in short], np.uint64)
    added = np.zeros(len(texts) + 1, np.int64)
    added[short + 1] = 1
    return np.insert(found, begins[short], own), begins + np.cumsum(added)


def _whole(hashes: np.ndarray) -> np.uint64:
    return windows(np.append(hashes, np.uint64(len(hashes))), tuple(range(len(hashes) + 1)))[0]


def band_keys(found: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One row of ``BANDS`` keys for each text that has shingles.

    Each permutation of the shingle hashes gives two signature values, the
    smallest and the largest, so half as many permutations are needed.
    """
    starts = begins[:-1][np.diff(begins) > 0]
    if not len(starts):
        return np.zeros((0, BANDS), np.uint64)
    items = (found >> np.uint64(32)).astype(np.uint32)
    signature = np.empty((len(_FACTORS), 2, len(starts)), np.uint64)
    for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
        moved = items * factor + shift
        signature[i, 0] = np.minimum.reduceat(moved, starts)
        signature[i, 1] = np.maximum.reduceat(moved, starts)
    keys = np.empty((len(starts), BANDS), np.uint64)
    for n, band in enumerate(signature.reshape(BANDS, BAND_VALUES, len(starts))):
        numbered = np.concatenate([band, np.full((1, len(starts)), n, np.uint64)])
        keys[:, n] = windows(numbered, tuple(range(BAND_VALUES + 1)))[0]
    return keys


def _distinct_sets(texts: Texts) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    found, begins = shingles(texts)
    return [np.unique(found[a:b]) for a, b in zip(begins[:-1], begins[1:], strict=True)], found, begins


SKETCH = fields(doc_id=LongType(), n_shingles=LongType(), set_a=LongType(), set_b=LongType(), bands=ArrayType(LongType()))


def sketch(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the size of its set, a 128-bit key of the set, and its band keys.

    The key and the bands are null for a text without words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for texts in text_slices(batch.column(1)):
                sets, found, begins = _distinct_sets(texts)
                sizes += [len(s) for s in sets]
                keys += [(s.sum(), (s * (s >> np.uint64(7))).sum()) if len(s) else (None, None) for s in sets]
                banded = iter(band_keys(found, begins).view(np.int64))
                bands += [next(banded) if len(s) else None for s in sets]
            key_a, key_b = ([None if k[i] is None else int(k[i].astype(np.int64)) for k in keys] for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(key_a, pa.int64()), pa.array(key_b, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                names=SKETCH.names,
            )

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).mapInArrow(run, SKETCH)


def shingle_sets(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``id`` and ``items``, the sorted distinct shingle hashes of each document."""
    schema = fields(id=LongType(), items=ArrayType(LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for texts in text_slices(batch.column(1)) for s in _distinct_sets(texts)[0]]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=schema.names)

    return docs.select(F.col(doc_id).cast("long").alias("id"), text).mapInArrow(run, schema)


def links_within(ids: np.ndarray, items: np.ndarray, begins: np.ndarray, asks: np.ndarray, joined: np.ndarray) -> tuple[list, np.ndarray]:
    """Links that connect what is similar in one group of sets, and which members are connected with the first.

    ``items[begins[i]:begins[i + 1]]`` is the set of ``ids[i]``. Members that
    ask are compared with all others. The first member is the bucket's leader,
    and those ``joined`` are known to be connected with it. Whoever is connected
    with the leader need not ask: its other links are found from their far side.
    """
    _, codes = np.unique(items, return_inverse=True)
    sizes = np.diff(begins)
    own = np.where(joined, 0, np.arange(len(ids)))
    flag = np.zeros(len(items), np.int64)
    links = []
    for i in np.flatnonzero(asks):
        if own[i] == own[0] and i:
            continue
        mine = codes[begins[i] : begins[i + 1]]
        flag[mine] = 1
        common = np.add.reduceat(flag[codes], begins[:-1])
        flag[mine] = 0
        near = np.flatnonzero(100 * common >= MIN_SIMILARITY_PERCENT * (sizes + sizes[i] - common))
        for j in near:
            if own[j] != own[i]:
                links.append((ids[i], ids[j]))
                old, new = max(own[i], own[j]), min(own[i], own[j])
                own[own == old] = new
    return links, own == own[0]


FOUND = fields(a=LongType(), b=LongType(), bucket=LongType())


def _compare_groups(members: DataFrame) -> DataFrame:
    """Compare the sets of each group of ``members(group, asks, joined, id, items, bucket, parts)`` inside one task.

    Returns links ``a``, ``b``; and for a bucket dealt over several parts also
    its members that have no connection with the first, as ``a`` with a null ``b``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            rest = table if rest is None else pa.concat_tables([rest, table])
            groups = rest["group"].to_numpy()
            ready = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
            if ready:
                yield compare(rest.slice(0, ready))
                rest = rest.slice(ready)
        if rest is not None and rest.num_rows:
            yield compare(rest)

    def compare(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        groups, ids, asks, joins, parts, bucket = (table[c].to_numpy() for c in ("group", "id", "asks", "joined", "parts", "bucket"))
        lists = table["items"].chunk(0)
        items, begins = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        borders = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
        out = []
        for first, last in zip(borders[:-1], borders[1:], strict=True):
            own = begins[first : last + 1]
            links, joined = links_within(ids[first:last], items[own[0] : own[-1]], own - own[0], asks[first:last], joins[first:last])
            out += [(a, b, bucket[first]) for a, b in links]
            if parts[first] > 1:
                out += [(a, None, bucket[first]) for a in ids[first:last][~joined]]
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names=FOUND.names)

    columns = ["group", "asks", "joined", "id", "items", "bucket", "parts"]
    return members.select(columns).repartition("group").sortWithinPartitions("group", "asks", "id").mapInArrow(run, FOUND)


def _bucket_links(spark: SparkSession, members: DataFrame, sets: DataFrame, group_shingles: int) -> DataFrame:
    """Links between similar sets that share a bucket.

    ``members`` has ``bucket``, ``id``, ``n`` (shingles), ``leader`` (the
    bucket's smallest id) and ``total`` (its shingles). A bucket of more than
    ``group_shingles`` is dealt over parts. Each part is first compared in
    itself and with the bucket's leader; then only the members without a
    connection to the leader are compared with every part, each other included.
    So a large group of copies of the leader costs in proportion to its size.
    """
    dealt = members.withColumn("parts", F.ceil(F.col("total") / group_shingles).cast("long"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    everywhere = F.when(F.col("id") == F.col("leader"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(part))
    rows = dealt.select("*", F.explode(everywhere).alias("part"))
    rows = rows.select(F.xxhash64("bucket", "part").alias("group"), F.lit(True).alias("asks"), F.lit(False).alias("joined"), "id", "bucket", "parts")
    found = stored(spark, _compare_groups(rows.join(sets, "id")), "links")
    links = found.where("b is not null").select("a", "b")
    unjoined = found.where("b is null").select("bucket", F.col("a").alias("id")).distinct()
    if unjoined.isEmpty():
        return links
    unjoined = unjoined.join(dealt, ["bucket", "id"])
    asked = unjoined.groupBy("bucket").agg(F.ceil(F.sum("n") / group_shingles).cast("long").alias("ask_parts"))
    ask_part = F.pmod(F.xxhash64("id"), F.col("ask_parts"))
    asking = unjoined.join(asked, "bucket").select(
        "bucket",
        "id",
        F.lit(True).alias("asks"),
        F.lit(False).alias("joined"),
        ask_part.alias("ask_part"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
    )
    apart = unjoined.select("bucket", "id", F.lit(True).alias("apart"))
    answering = (
        dealt.join(asked, "bucket")
        .join(apart, ["bucket", "id"], "left")
        .select("bucket", "id", "apart", everywhere.alias("places"), ask_part.alias("own_ask_part"), F.explode(F.sequence(F.lit(0), F.col("ask_parts") - 1)).alias("ask_part"))
        # Where a member asks, it is already there.
        .where("apart is null or ask_part <> own_ask_part")
        .select("bucket", "id", F.lit(False).alias("asks"), F.col("apart").isNull().alias("joined"), "ask_part", F.explode("places").alias("part"))
    )
    rows = asking.unionByName(answering).select(
        F.xxhash64("bucket", "part", "ask_part").alias("group"), "asks", "joined", "id", "bucket", F.lit(1).cast("long").alias("parts")
    )
    return links.unionByName(_compare_groups(rows.join(sets, "id")).select("a", "b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", group_shingles: int = GROUP_SHINGLES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links, and only that
    document is kept. Null, empty and blank texts have no shingles and stand
    alone; a row without an id is kept and has no component. Rows that repeat
    an id are one document. Other columns are ignored.
    """
    spark = docs.sparkSession
    sketches = stored(spark, sketch(docs, doc_id, text), "sketches")
    classes = (
        sketches.where("set_a is not null and doc_id is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n"), F.count("*").alias("copies"))
    )
    banded = classes.select("id", "n", F.explode("bands").alias("bucket"))
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("id").alias("leader"), F.sum("n").alias("total"), F.bit_xor(F.xxhash64("id")).alias("who"))
        .where("size > 1")
        .dropDuplicates(["size", "leader", "total", "who"])
        .select("bucket", "leader", "total")
    )
    members = stored(spark, banded.join(buckets, "bucket"), "members")
    sets = stored(spark, shingle_sets(with_keys(docs, doc_id, members.select("id").distinct()), doc_id, text), "sets")
    sets = sets.dropDuplicates(["id"])
    links = _bucket_links(spark, members, sets, group_shingles)
    component = connected_components(spark, links)
    # A class of equal sets is listed only if it has copies or links.
    placed = (
        classes.select("set_a", "set_b", F.col("id").alias("class_id"), "copies")
        .join(component, F.col("class_id") == F.col("id"), "left")
        .where("copies > 1 or component is not null")
        .select("set_a", "set_b", F.coalesce("component", "class_id").alias("component"))
    )
    found = sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(placed, ["set_a", "set_b"], "left")
    component_id = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component_id).alias("component_id"),
        F.coalesce(F.col("doc_id") == component_id, F.lit(True)).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller id."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return without_keys(docs, "doc_id", dropped)
