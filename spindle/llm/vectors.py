"""Links between vectors of high cosine, found by small-world graphs.

Equal vectors are merged to one that counts for all. These are dealt to shards. Each shard's
graph has layers: all vectors in the lowest, a sixteenth of each layer in the next. A search walks from the top layer down, keeping a beam
of the nearest vectors seen, and then follows every link inside the wanted cosine. Each shard
audits its own graph with vectors made to lie just inside that cosine of known ones, and
widens its beam until almost all of them are found; if none is wide enough, it compares all its
vectors. Every vector is looked up in every shard.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.tables import table
from ..session import work_path
from ..operators.components import connected_components

COSINE = 0.9
SHARDS = 8  # at least, for small tables
SHARD_VECTORS = 50_000  # with their links some 500 bytes each, and QUERIES bytes while searched, in a task's memory
LINKS = 24  # of a vector in each layer
CANDIDATES = 48  # that a new vector's links are chosen from
LAYER_SHARE = 16
INSERTED = 256  # vectors put into a graph at a time
BEAM = 48  # to begin with
AUDITED, AUDIT_RECALL = 300, 0.99
QUERIES = 1024  # searched at a time
FOLLOWED = 250_000  # pairs inside the cosine whose links are followed at a time
COMPARED = 8192  # vectors at a time, where a graph isn't enough
_SLACK = 1e-4  # cosines are searched in single and checked in double precision


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Graph:
    """A navigable small-world graph over unit vectors; ``groups`` names each vector's group of links."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, exact: np.ndarray):
        self.ids, self.copies = ids, copies
        self.exact, self.vectors = exact, exact.astype(np.float32)
        self.layers: list[np.ndarray] = []
        self.start, self.beam = 0, BEAM
        self.groups = ids

    @classmethod
    def build(cls, ids: np.ndarray, copies: np.ndarray, exact: np.ndarray, cosine: float) -> Graph:
        order = np.random.default_rng(1).permutation(len(ids))  # the first are the upper layers
        graph = cls(ids[order], copies[order], exact[order])
        sizes = [len(ids)]
        while sizes[-1] > 4 * LAYER_SHARE:
            sizes.append(sizes[-1] // LAYER_SHARE)
        for size in reversed(sizes):
            graph.layers.insert(0, np.full((size, LINKS), -1, np.int32))
            for at in range(0, size, INSERTED):
                graph._insert(at, min(size, at + INSERTED))
        graph._audit(cosine)
        graph._group(cosine)
        return graph

    def _insert(self, lo: int, hi: int) -> None:
        """Link the vectors from ``lo`` to ``hi`` in the lowest layer so far, to earlier ones and each other."""
        new = self.vectors[lo:hi]
        inside = new @ new.T
        np.fill_diagonal(inside, -np.inf)
        ids = np.broadcast_to(np.arange(lo, hi), inside.shape)
        if lo:
            found, near, _ = self.search(new, CANDIDATES)
            ids, inside = np.hstack([ids, found]), np.hstack([inside, near])
        self._choose(np.arange(lo, hi), ids, inside)
        # Each chosen vector gets a link back, and chooses anew among its old and new ones.
        links = self.layers[0][lo:hi]
        source, target = np.repeat(np.arange(lo, hi), LINKS), links.ravel()
        source, target = source[target >= 0], target[target >= 0]
        strength = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        by = np.lexsort((-strength, target))
        source, target, strength = source[by], target[by], strength[by]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        row = np.repeat(np.arange(len(nodes)), counts)
        fits = place < LINKS
        ids = np.full((len(nodes), 2 * LINKS), -1, np.int64)
        ids[:, LINKS:] = self.layers[0][nodes]
        near = np.einsum("ij,ikj->ik", self.vectors[nodes], self.vectors[ids])
        ids[row[fits], place[fits]], near[row[fits], place[fits]] = source[fits], strength[fits]
        again = (ids[:, LINKS:, None] == ids[:, None, :LINKS]).any(axis=2)
        near[ids < 0] = -np.inf
        near[:, LINKS:][again] = -np.inf
        self._choose(nodes, ids, near)

    def _choose(self, nodes: np.ndarray, ids: np.ndarray, near: np.ndarray) -> None:
        """Links in different directions first: a vector nearer to a chosen one than to the node waits."""
        best = np.argsort(-near, axis=1)[:, :CANDIDATES]
        ids, near = np.take_along_axis(ids, best, 1), np.take_along_axis(near, best, 1)
        there = self.vectors[ids]
        between = there @ there.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            covered = np.where(chosen, between[:, k], -np.inf).max(axis=1) > near[:, k]
            chosen[:, k] = ~covered & (near[:, k] > -np.inf) & (chosen.sum(axis=1) < LINKS - LINKS // 4)
        # Then the nearest of those that waited.
        order = np.argsort(np.where(near > -np.inf, ~chosen, 2), axis=1, kind="stable")[:, :LINKS]
        picked = np.where(np.take_along_axis(near, order, 1) > -np.inf, np.take_along_axis(ids, order, 1), -1)
        self.layers[0][nodes, : picked.shape[1]] = picked

    def search(self, queries: np.ndarray, beam: int, cosine: float = np.inf):
        """The ``beam`` nearest ids and cosines found for each query, and all found within ``cosine``."""
        entries = np.zeros((len(queries), 1), np.int64)
        for links in self.layers[:0:-1]:
            entries = self._walk(links, queries, entries, 8, np.inf)[0][:, :4]
        return self._walk(self.layers[0], queries, entries, beam, cosine)

    def _walk(self, links, queries, entries, beam, cosine):
        count = len(links)
        seen = np.zeros(len(queries) * count, bool)
        ids = np.full((len(queries), beam), -1, np.int64)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        is_open = np.zeros((len(queries), beam), bool)
        hits: list[np.ndarray] = []

        def look(keys: np.ndarray):
            """Cosines of new pairs of query and vector, each given as one number."""
            keys = np.unique(keys[~seen[keys]])
            seen[keys] = True
            q, v = np.divmod(keys, count)
            found = np.einsum("ij,ij->i", queries[q], self.vectors[v])
            hits.append(keys[found >= cosine])
            return q, v, found

        def neighbours(q: np.ndarray, v: np.ndarray) -> np.ndarray:
            around = links[v]
            return (q[:, None] * count + around)[around >= 0]

        keys = (np.arange(len(queries))[:, None] * count + entries)[entries >= 0]
        while len(keys):
            q, v, found = look(keys)
            rows, first, counts = np.unique(q, return_index=True, return_counts=True)
            if len(rows):
                width = beam + int(counts.max())
                more_ids = np.full((len(rows), width), -1, np.int64)
                more_near = np.full((len(rows), width), -np.inf, np.float32)
                more_open = np.zeros((len(rows), width), bool)
                more_ids[:, :beam], more_near[:, :beam], more_open[:, :beam] = ids[rows], near[rows], is_open[rows]
                row = np.repeat(np.arange(len(rows)), counts)
                place = beam + np.arange(len(q)) - np.repeat(first, counts)
                more_ids[row, place], more_near[row, place], more_open[row, place] = v, found, True
                best = np.argpartition(-more_near, beam - 1, axis=1)[:, :beam]
                ids[rows], near[rows] = np.take_along_axis(more_ids, best, 1), np.take_along_axis(more_near, best, 1)
                is_open[rows] = np.take_along_axis(more_open, best, 1)
            # The nearest few of each beam whose links have not been followed.
            ahead = np.where(is_open, near, -np.inf)
            next_few = np.argpartition(-ahead, 3, axis=1)[:, :4]
            row, k = np.nonzero(np.take_along_axis(ahead, next_few, 1) > -np.inf)
            column = next_few[row, k]
            is_open[row, column] = False
            keys = neighbours(row, ids[row, column])
        if cosine < np.inf:
            at = 0
            while at < len(hits):  # all that can be reached inside the cosine, however many
                fresh = np.concatenate(hits[at:])
                at = len(hits)
                for k in range(0, len(fresh), FOLLOWED):
                    look(neighbours(*np.divmod(fresh[k: k + FOLLOWED], count)))
        order = np.argsort(-near, axis=1)
        return (np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1),
                np.concatenate(hits) if hits else np.empty(0, np.int64))

    def links_of(self, exact: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and vector whose cosine, in double precision, is ``cosine`` or more."""
        queries, count = exact.astype(np.float32), len(self.vectors)
        if self.beam < count:
            q, v = np.divmod(self.search(queries, self.beam, cosine - _SLACK)[2], count)
        else:
            parts = [(q, v + at) for at in range(0, count, COMPARED)
                     for q, v in [np.nonzero(queries @ self.vectors[at: at + COMPARED].T >= cosine - _SLACK)]]
            q, v = map(np.concatenate, zip(*parts))
        good = np.concatenate([np.einsum("ij,ij->i", exact[q[k: k + 100_000]], self.exact[v[k: k + 100_000]]) >= cosine
                               for k in range(0, len(q), 100_000)] or [np.empty(0, bool)])
        return q[good], v[good]

    def _audit(self, cosine: float) -> None:
        rng = np.random.default_rng(2)
        known = rng.choice(len(self.ids), min(AUDITED, len(self.ids)), replace=False)
        aside = rng.normal(size=(len(known), self.exact.shape[1]))
        aside -= (aside * self.exact[known]).sum(axis=1, keepdims=True) * self.exact[known]
        inside = min(1.0, cosine + _SLACK)
        length = np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        queries = inside * self.exact[known] + np.sqrt(1 - inside**2) * aside / length
        while self.beam < len(self.ids):
            q, v = self.links_of(queries, cosine)
            if (v == known[q]).sum() >= AUDIT_RECALL * len(known):
                break
            self.beam *= 2

    def _group(self, cosine: float) -> None:
        """Give vectors that links inside the shard connect the smallest of their ids."""
        parent = np.arange(len(self.ids))
        for at in range(0, len(self.ids), QUERIES):
            a, b = self.links_of(self.exact[at: at + QUERIES], cosine)
            a = a + at
            while (apart := parent[a] != parent[b]).any():
                a, b = a[apart], b[apart]
                low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
                np.minimum.at(parent, high, low)
                while (parent != parent[parent]).any():
                    parent = parent[parent]
        least = np.full(len(self.ids), np.iinfo(np.int64).max)
        np.minimum.at(least, parent, self.ids)
        self.groups = least[parent]

    def save(self, path: str) -> None:
        out = io.BytesIO()
        np.savez(out, ids=self.ids, copies=self.copies, exact=self.exact, groups=self.groups, beam=self.beam,
                 **{f"layer{k}": layer for k, layer in enumerate(self.layers)})
        store, where = fs.FileSystem.from_uri(path)
        with store.open_output_stream(where) as f:
            f.write(out.getbuffer())

    @classmethod
    def load(cls, path: str) -> Graph:
        store, where = fs.FileSystem.from_uri(path)
        with store.open_input_file(where) as f:
            saved = np.load(io.BytesIO(f.read()))
        graph = cls(saved["ids"], saved["copies"], saved["exact"])
        graph.groups, graph.beam = saved["groups"], int(saved["beam"])
        graph.layers = [saved[f"layer{k}"] for k in range(sum(n.startswith("layer") for n in saved.files))]
        return graph


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``rows`` or more, but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if size:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _stacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, numbers of copies and vectors, in columns 0 to 2, of each length that occurs in a batch."""
    for batch in batches:
        lists = batch.column(2)
        lengths, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy(zero_copy_only=False)
        starts, ids, copies = np.cumsum(lengths) - lengths, batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            yield ids[rows], copies[rows], values[starts[rows][:, None] + np.arange(length)]


def link_vectors(df: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", cosine: float = COSINE,
                 shards: int | None = None) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``df``.

    ``n_links`` counts the other vectors of at least that cosine, ``component_id`` is the smallest
    id that links lead to, and ``kept`` marks the vector that has it. Vectors that are null, empty
    or zero, or hold a null or a number that isn't finite, link with nothing, nor do vectors of
    different lengths. Rows with equal ids are one vector. Without ``shards``, their number
    follows from that of different vectors.
    """
    spark = df.sparkSession
    rows = df.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    good = rows.where(F.col("id").isNotNull() & finite)
    folder = work_path(spark, "vector-graphs")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Two different hashes, 96 bits, stand for a vector.
    keyed = good.select("id", "v", F.struct(F.xxhash64("v").alias("a"), F.hash("v").alias("b")).alias("key"))
    members = written(keyed.groupBy("id").agg(F.min("key").alias("key")), "members")
    merged = written(members.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                     .join(keyed.select("key", "v").dropDuplicates(["key"]), "key"), "merged")
    shards = shards or max(SHARDS, -(-merged.count() // SHARD_VECTORS))
    at = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/graphs")
    at.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(at)

    def build(groups: Iterator[pa.RecordBatch]) -> pa.Table:
        ids, copies, vectors = map(np.concatenate, zip(*_stacked(groups)))
        path = f"{folder}/graphs/{uuid.uuid4().hex}.npz"
        order = np.argsort(ids)
        Graph.build(ids[order], copies[order], unit(vectors[order]), cosine).save(path)
        return pa.table({"path": [path], "length": pa.array([vectors.shape[1]], pa.int32())})

    merged.select("id", "copies", "v", F.size("v").alias("length"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard")) \
        .repartitionByRange(shards, "length", "shard").groupBy("length", "shard").applyInArrow(lambda t: build(iter(t.select(["id", "copies", "v"]).to_batches())),
                                                 "path string, length int").write.parquet(f"{folder}/manifest")
    # One short row a shard; files of task attempts that were lost are not among them.
    graphs = [(r.path, r.length) for r in spark.read.parquet(f"{folder}/manifest").collect()]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each graph is loaded once for as many vectors as it holds itself.
        for ids, copies, vectors in _stacked(_gathered(batches, SHARD_VECTORS)):
            exact = unit(vectors)
            counts, groups = copies - 1, [set() for _ in ids]
            for path, length in graphs:
                if length != vectors.shape[1]:
                    continue
                graph = Graph.load(path)
                for lo in range(0, len(ids), QUERIES):
                    q, v = graph.links_of(exact[lo: lo + QUERIES], cosine)
                    q = q + lo
                    others = graph.ids[v] != ids[q]
                    counts += np.bincount(q[others], graph.copies[v[others]], len(ids)).astype(np.int64)
                    for i, group in np.unique(np.stack([q, graph.groups[v]]), axis=1).T.tolist():
                        groups[i].add(group)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts),
                                              pa.array([list(g) for g in groups], pa.list_(pa.int64()))],
                                             ["id", "n", "groups"])

    # Searching costs far more than the few bytes of a vector suggest, hence the fixed number of tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = written(merged.select("id", "copies", "v").repartition(tasks, "id")
                    .mapInArrow(search, "id long, n long, groups array<long>"), "found")
    components = connected_components(found.select(F.col("id").alias("a"), F.explode("groups").alias("b")))
    of_key = merged.select("key", "id").join(found.select("id", "n"), "id") \
        .join(components, F.col("id") == F.col("node"), "left") \
        .select("key", "n", F.coalesce("component", "id").alias("component"))
    return rows.select("id").join(members, "id", "left").join(of_key, "key", "left") \
        .select(F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"),
                (F.coalesce("component", "id") == F.col("id")).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return link_vectors(table(spark, tables_dir, "embeddings"))
