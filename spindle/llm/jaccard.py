"""Documents whose sets of word n-grams overlap: a Jaccard join by prefix filtering.

All n-grams stand in one order, rarest first. If two sets are similar enough, the first few
n-grams of each (its prefix) share at least one, so only documents that share a prefix n-gram
are compared. Before a pair's sets are read, three bounds rule out most pairs:

* length: the smaller set can't be too small beside the larger;
* position: what follows the shared n-gram in both sets can't be too little;
* suffix: a bitmap of each set (each n-gram flips one bit) can't differ in too many bits, as
  no two sets differ in fewer n-grams than their bitmaps do in bits.

Documents are wanted in groups, so pairs inside a group that is already joined need no
comparison. First every document is compared with one other for each of its prefix n-grams,
which joins most of a large group with few comparisons. Then all remaining pairs between
different groups are compared, so no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from .columns import add_columns, documents
from ..operators.bits import hash_bits, may_hold
from ..operators.components import connected_components
from .words import mix, ngram_hashes

COUNTERS = 1 << 20  # for the n-grams' frequencies, whatever the corpus
COUNTER_BLOCK = 1 << 14
ID_BITS = 27  # binary logarithm of the bits that tell whose texts a comparison needs: 16 MB
MAPS = 8  # words of 64 bits in a set's bitmap
_MAP_NAMES = [f"m{k}" for k in range(MAPS)]


def _sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct n-gram hashes of each text, in ascending order."""
    for at in range(0, len(texts), 200):
        hashes, rows = ngram_hashes(texts.slice(at, 200), n)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            yield np.unique(hashes[a:b])


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(44)).astype(np.int64)


def ngram_frequencies(df: DataFrame, text: str, n: int) -> np.ndarray:
    """In how many documents the n-grams of each counter occur, over all documents.

    The counters are of fixed number, whatever the table's size, and are summed on the executors.
    N-grams that share a counter are taken for equally frequent, which can cost comparisons but
    no pair.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            for found in _sets(batch.column(0), n):
                np.add.at(total, _counter(found), 1)
        yield from as_blocks({b: total[b * COUNTER_BLOCK: (b + 1) * COUNTER_BLOCK]
                              for b in range(COUNTERS // COUNTER_BLOCK)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts = np.frombuffer(counts, np.int32)
                sums[block] = sums[block] + counts if block in sums else counts.astype(np.int64)
        yield from as_blocks({b: np.minimum(c, 2**31 - 1).astype(np.int32) for b, c in sums.items()})

    def as_blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()),
                                          pa.array([c.tobytes() for c in blocks.values()], pa.binary())],
                                         ["block", "counts"])

    fields = "block int, counts binary"
    parts = df.select(text).mapInArrow(count, fields).repartition("block").mapInArrow(add, fields).toArrow()
    out = np.zeros(COUNTERS, np.int32)
    for block, counts in zip(parts["block"].to_pylist(), parts["counts"].to_pylist()):
        out[block * COUNTER_BLOCK: (block + 1) * COUNTER_BLOCK] = np.frombuffer(counts, np.int32)
    return out


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """``texts`` without most rows whose id is not in the column ``id`` of ``ids``.

    What is left still has to be joined, but texts that no pair needs are not shuffled.
    """
    key = F.xxhash64("id").alias("key")
    wanted = ids.sparkSession.sparkContext.broadcast(hash_bits(ids.select(key), "key", ID_BITS))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).filter(pa.array(may_hold(wanted.value, batch.column(2).to_numpy())))

    return texts.where("id is not null").select("id", "text", key).mapInArrow(keep, "id long, text string")


def _differences(size_a: Column, size_b: Column, percent: int) -> Column:
    """In how many n-grams two sets of these sizes can differ at most, if they are similar enough."""
    return F.floor((size_a + size_b) * (100 - percent) / (100 + percent))


def _bitmaps_allow(a: str, b: str, percent: int) -> Column:
    bits = [F.bit_count(F.col(f"{a}.{m}").bitwiseXOR(F.col(f"{b}.{m}"))) for m in _MAP_NAMES]
    return sum(bits[1:], bits[0]) <= _differences(F.col(f"{a}.size"), F.col(f"{b}.size"), percent)


def _lengths_allow(a: str, b: str, percent: int) -> Column:
    small, large = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    return small * 100 >= large * percent


def _positions_allow(a: str, b: str, percent: int) -> Column:
    """The shared n-gram is the first that both have, or an earlier one has admitted the pair."""
    shared = 1 + F.least(F.col(f"{a}.size") - F.col(f"{a}.position"), F.col(f"{b}.size") - F.col(f"{b}.position"))
    return shared * (100 + percent) >= (F.col(f"{a}.size") + F.col(f"{b}.size")) * percent


def _verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for x, y in zip(_sets(part.column(2), n), _sets(part.column(3), n)):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    texts = _texts_of(ids, texts).dropDuplicates(["id"])
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b") \
        .mapInArrow(check, "a long, b long")


def similar_groups(df: DataFrame, n: int = 5, percent: int = 80, text: str = "text",
                   doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``df``.

    Two documents are linked if their sets of ``n``-word runs share at least ``percent`` of a
    hundred of their union. ``component_id`` is the smallest id that links lead to, the
    document's own included. A text of fewer than ``n`` words is one run; null, empty and blank
    texts have none and are linked with nothing. Rows with equal ids are taken for one document
    each, with the same component.
    """
    spark = df.sparkSession
    source = df.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    counts = spark.sparkContext.broadcast(ngram_frequencies(source, "text", n))

    def describe(texts: pa.Array):
        """Size, a hash and a bitmap of each set, and its prefix from the rarest n-gram on."""
        frequency = counts.value
        sizes, copies, maps, prefixes = [], [], [], []
        for found in _sets(texts, n):
            sizes.append(len(found))
            mixed = mix(found)
            copies.append(int(np.bitwise_xor.reduce(mixed)) - (1 << 63) if len(found) else None)
            bits = np.bincount((mixed & np.uint64(64 * MAPS - 1)).astype(np.int64), minlength=64 * MAPS) & 1
            maps.append(np.packbits(bits.astype(np.uint8)).view(">i8"))
            length = len(found) - -(-len(found) * percent // 100) + 1 if len(found) else 0
            rank = frequency[_counter(found)].astype(np.int64)
            if length < len(found):  # the rarest, and all that tie with the last of them
                near = np.flatnonzero(rank <= np.partition(rank, length - 1)[length - 1])
            else:
                near = np.arange(len(found))
            order = near[np.lexsort((mixed[near], rank[near]))][:length]
            prefixes.append(found[order].view(np.int64))
        maps = np.array(maps, np.int64).reshape(-1, MAPS)
        cuts = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
        grams = np.concatenate(prefixes) if prefixes else np.empty(0, np.int64)
        return [pa.array(sizes, pa.int64()), pa.array(copies, pa.int64()),
                *[pa.array(maps[:, k]) for k in range(MAPS)],
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(grams))]

    def written(table: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, f"ngram-{name}")
        table.write.parquet(path)
        return spark.read.parquet(path)

    fields = ", ".join(["size long", "copy long", *[f"{m} long" for m in _MAP_NAMES], "prefix array<long>"])
    described = written(add_columns(source, "text", fields, describe, keep=["id"]), "sets")

    # Documents with equal sets are one class, which its smallest id stands for.
    equal = ["copy", "size", *_MAP_NAMES]
    classes = described.where("size > 0").groupBy(*equal).agg(F.min("id").alias("head"))
    members = written(described.select("id", *equal).join(classes, equal, "left")
                      .select("id", "size", F.coalesce("head", "id").alias("head")), "classes")
    heads = described.join(members.where("id = head and size > 0").select("id").distinct(), "id", "left_semi") \
        .dropDuplicates(["id"])
    heads = written(heads.drop("copy"), "heads")
    maps = heads.drop("prefix")
    entries = heads.select("id", "size", F.posexplode("prefix").alias("position", "gram")) \
        .withColumn("position", F.col("position") + 1)
    # An n-gram in one prefix only makes no pair.
    hubs = entries.groupBy("gram").agg(F.min(F.struct(F.xxhash64("id", "gram"), "id")).alias("hub"),
                                       F.count("*").alias("n")).where("n > 1").select("gram", F.col("hub.id").alias("hub"))
    entries = written(entries.join(hubs, "gram"), "entries")

    def admitted(pairs: DataFrame) -> DataFrame:
        """Pairs that their lengths and bitmaps allow."""
        a, b = maps.alias("a"), maps.alias("b")
        return pairs.join(a, F.col("p.a") == F.col("a.id")).join(b, F.col("p.b") == F.col("b.id")) \
            .where(_lengths_allow("a", "b", percent) & _bitmaps_allow("a", "b", percent)).select("p.a", "p.b")

    first = entries.where("id != hub").select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")) \
        .distinct().alias("p")
    compared = written(admitted(first), "pairs")
    links = written(_verified(compared, source, n, percent), "links")
    groups = connected_components(links)

    grouped = entries.drop("hub").join(groups, F.col("id") == F.col("node"), "left") \
        .withColumn("component", F.coalesce("component", "id")).drop("node")
    mixed = grouped.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low != high").select("gram")
    rest = written(grouped.join(mixed, "gram", "left_semi").join(maps.drop("size"), "id"), "rest")
    a, b = rest.alias("a"), rest.alias("b")
    others = a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.id") > F.col("b.id"))
                    & (F.col("a.component") != F.col("b.component")) & _lengths_allow("a", "b", percent)
                    & _positions_allow("a", "b", percent) & _bitmaps_allow("a", "b", percent)) \
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct().join(compared, ["a", "b"], "left_anti")
    more = written(_verified(written(others, "pairs"), source, n, percent), "links")
    groups = connected_components(links.unionByName(more))
    return members.join(groups, F.col("head") == F.col("node"), "left") \
        .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                F.coalesce("component", "head").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs.

    Columns ``doc_id, n_shingles, component_id``.
    """
    return similar_groups(documents(spark, tables_dir), n=3, percent=90)
