"""Near duplicates among embeddings by navigable small-world graphs.

Equal vectors are one class from the start, as a graph cannot tell them apart.
The classes are dealt over shards by a hash of their identifier and every
shard gets a hierarchical graph. Every class then queries every shard. A
query widens its beam until the beam reaches beyond the similarity asked for,
and an audit against exact neighbours of a sample widens all beams until
enough links are found. Where even wide beams miss links, as among very many
almost equal vectors, all vectors are compared. Found links are verified in
double precision and connected links make a component.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.llm.components import components
from sendlist.llm.frames import open_fs
from sendlist.llm.tables import load, stage
from sendlist.session import new_work_dir

SIMILARITY = 0.95
SHARD_VECTORS = 100_000
LEAST_SHARDS = 4
NEIGHBOURS = 16
BUILD_BEAM = 40
BEAM = 32
WIDEST_BEAM = 512
LEVEL_RATIO = 16
BATCH = 512
# Vectors of a shard that a batch of queries is compared with at once.
BLOCK = 8192
# Vectors that are audited: more where fewer than LINKED_VECTORS of them have links.
AUDIT_VECTORS = (256, 4096)
LINKED_VECTORS = 50
AUDIT_RECALL = 0.98


class SmallWorld:
    """A hierarchical graph over unit vectors; upper levels hold the first vectors only."""

    def __init__(self, vectors: np.ndarray, levels: list[np.ndarray] | None = None):
        self.vectors = vectors
        self.levels = levels if levels is not None else []
        sizes = [len(vectors)]
        while sizes[-1] > BATCH:
            sizes.append(sizes[-1] // LEVEL_RATIO)
        for size in reversed(sizes) if levels is None else ():
            self._add_level(size)

    def _similar(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.where(ids >= 0, np.einsum("qkd,qd->qk", self.vectors[ids], queries), -np.inf)

    def _select(self, centres: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Up to NEIGHBOURS of each row's candidates, nearest first, each nearer to the centre than to those chosen before.

        Places left over go to the nearest of the others.
        """
        ids = np.sort(ids, axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        near = self._similar(self.vectors[centres], np.where(ids == centres[:, None], -1, ids))
        order = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_BEAM]
        ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
        points = self.vectors[ids]
        between = points @ points.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, dtype=bool)
        for i in range(ids.shape[1]):
            hidden = (np.where(chosen[:, :i], between[:, i, :i], -np.inf) > near[:, i, None]).any(axis=1)
            chosen[:, i] = ~hidden & np.isfinite(near[:, i])
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :NEIGHBOURS]
        kept = np.where(np.isfinite(np.take_along_axis(near, order, 1)), np.take_along_axis(ids, order, 1), -1)
        return np.pad(kept, ((0, 0), (0, NEIGHBOURS - kept.shape[1])), constant_values=-1)

    def _add_level(self, size: int) -> None:
        links = np.full((size, NEIGHBOURS), -1, dtype=np.int32)
        self.levels.append(links)
        done = 0
        while done < size:
            new = np.arange(done, min(size, done + BATCH))
            queries = self.vectors[new]
            peers = np.broadcast_to(new, (len(new), len(new)))
            if len(new) > BUILD_BEAM:
                peers = new[np.argpartition(-(queries @ queries.T), BUILD_BEAM, axis=1)[:, :BUILD_BEAM]]
            found = [peers] if not done else [peers, self.search(queries, BUILD_BEAM, done)[0]]
            links[new] = self._select(new, np.concatenate(found, axis=1).astype(np.int32))
            # The other ends choose anew among their neighbours and up to NEIGHBOURS of those that chose them.
            source, target = np.repeat(new, NEIGHBOURS), links[new].ravel()
            source, target = source[target >= 0], target[target >= 0]
            near = np.einsum("ed,ed->e", self.vectors[source], self.vectors[target])
            order = np.lexsort((-near, target))
            source, target = source[order], target[order]
            ends, first, count = np.unique(target, return_index=True, return_counts=True)
            place = np.arange(len(target)) - np.repeat(first, count)
            offers = np.full((len(ends), NEIGHBOURS), -1, dtype=np.int32)
            kept = place < NEIGHBOURS
            offers[np.repeat(np.arange(len(ends)), count)[kept], place[kept]] = source[kept]
            links[ends] = self._select(ends, np.concatenate([links[ends], offers], axis=1))
            done += len(new)

    def search(self, queries: np.ndarray, beam: int, filled: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest ``beam`` vectors found for every query and their similarities."""
        ids = np.broadcast_to(np.arange(min(NEIGHBOURS, len(self.levels[0]), filled or len(self.vectors))), (len(queries), min(NEIGHBOURS, len(self.levels[0]), filled or len(self.vectors))))
        for links in self.levels[:-1]:
            ids = self._walk(links, queries, ids, 8)[0]
        return self._walk(self.levels[-1], queries, ids, beam)

    def _walk(self, links: np.ndarray, queries: np.ndarray, ids: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links) + 1), dtype=bool)  # the last column takes the empty places
        seen[rows, ids] = True
        seen[:, -1] = True
        near = self._similar(queries, ids)
        fresh = ids >= 0
        at_once = 4
        while fresh.any():
            order = np.argsort(np.where(fresh, -near, np.inf), axis=1)[:, :at_once]
            nodes = np.where(np.take_along_axis(fresh, order, 1), np.take_along_axis(ids, order, 1), -1)
            np.put_along_axis(fresh, order, False, 1)
            reached = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(queries), -1)
            reached = np.sort(reached, axis=1)
            reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = -1
            reached[seen[rows, reached]] = -1
            seen[rows, reached] = True
            ids = np.concatenate([ids, reached], axis=1)
            near = np.concatenate([near, self._similar(queries, reached)], axis=1)
            fresh = np.concatenate([fresh, reached >= 0], axis=1)
            if ids.shape[1] > beam:
                best = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
                ids, near, fresh = (np.take_along_axis(x, best, 1) for x in (ids, near, fresh))
        return ids, near

    def within(self, queries: np.ndarray, similarity: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query number and vector number that are at least about this similar.

        A query whose whole beam lies within goes on with twice the beam.
        """
        pairs, todo = [], np.arange(len(queries))
        while len(todo):
            ids, near = self.search(queries[todo], beam)
            full = (near >= similarity).all(axis=1) & (ids.shape[1] < len(self.vectors))
            row, column = np.nonzero((near >= similarity) & ~full[:, None])
            pairs.append((todo[row], ids[row, column]))
            todo, beam = todo[full], 2 * beam
        return tuple(map(np.concatenate, zip(*pairs)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` in double precision at length 1; vectors without a direction are left out."""
    vector = F.col(vector_col).cast("array<double>")
    valid = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    # Dividing by the largest component first keeps squares from overflowing.
    scaled = df.filter(valid).select(F.col(id_col).cast("bigint").alias("id"), vector.alias("v"), F.array_max(F.transform(vector, F.abs)).alias("m"))
    scaled = scaled.filter("m > 0 AND id IS NOT NULL").select("id", F.transform("v", lambda x: x / F.col("m")).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return scaled.withColumn("n", norm).select("id", F.transform("v", lambda x: x / F.col("n")).alias("vector"))


def _build(folder: str):
    """Writes the graph of one shard; the file of a repeated attempt replaces the first, as both are equal."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        shard, ids = table.column("shard")[0].as_py(), table.column("id").to_numpy()
        order = np.random.default_rng(5).permutation(len(ids))
        vectors = _matrix(table.column("vector").combine_chunks())[order]
        graph = SmallWorld(vectors.astype(np.float32))
        data = io.BytesIO()
        np.savez(data, ids=ids[order], vectors=vectors, **{f"level{i}": links for i, links in enumerate(graph.levels)})
        system, path = open_fs(folder)
        system.create_dir(path, recursive=True)
        with system.open_output_stream(f"{path}/{shard}-{len(ids)}.npz", compression=None) as file:
            file.write(data.getvalue())
        return pa.table({"file": [f"{shard}-{len(ids)}.npz"]})

    return build


def _all_within(queries: np.ndarray, vectors: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """What ``SmallWorld.within`` looks for, by comparing every query with every vector."""
    pairs = []
    for first in range(0, len(vectors), BLOCK):
        query, found = np.nonzero(queries @ vectors[first : first + BLOCK].T >= similarity)
        pairs.append((query, found + first))
    return tuple(map(np.concatenate, zip(*pairs)))


def _search(folder: str, files: list[str], similarity: float, beam: int):
    """Looks up every vector of a partition in one shard after another; beyond the widest beam without the graphs."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        ids, vectors = np.concatenate([b.column("id").to_numpy() for b in held]), np.concatenate([_matrix(b.column("vector")) for b in held])
        system, path = open_fs(folder)
        for name in files:
            with system.open_input_file(f"{path}/{name}") as file:
                shard = np.load(io.BytesIO(file.read()))
            exact, owners = shard["vectors"], shard["ids"]
            graph = SmallWorld(exact.astype(np.float32), [shard[k] for k in sorted(k for k in shard if k.startswith("level"))])
            for start in range(0, len(ids), BATCH):
                queries = vectors[start : start + BATCH]
                if beam > WIDEST_BEAM:
                    query, found = _all_within(queries, exact, similarity - 1e-5)
                else:
                    query, found = graph.within(queries.astype(np.float32), similarity - 1e-5, beam)
                query = query + start
                linked = np.einsum("ed,ed->e", vectors[query], exact[found]) >= similarity
                a, b = ids[query[linked]], owners[found[linked]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)[a != b]), pa.array(np.maximum(a, b)[a != b])], names=["a", "b"])

    return search


def near_links(vectors: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs ``a < b`` of identifiers whose unit vectors are at least this similar."""
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vector-graphs")
    shards = max(LEAST_SHARDS, math.ceil(vectors.count() / SHARD_VECTORS))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    # One file name per shard comes to the driver.
    files = sorted(r["file"] for r in dealt.groupBy("shard").applyInArrow(_build(folder), "file string").collect())
    audit = _audited_links(vectors, similarity)
    expected = audit.groupBy("id").agg(F.count("*").alias("expected"))
    beam, spread = BEAM, vectors.repartition("id")
    while True:
        links = stage(spread.mapInArrow(_search(folder, files, similarity, beam), "a bigint, b bigint").distinct(), "vector-links")
        both = links.select(F.col("a").alias("id"), F.col("b").alias("other")).union(links.select("b", "a"))
        found = audit.join(both, ["id", "other"]).groupBy("id").agg(F.count("*").alias("found"))
        # Recall is the mean over vectors, so a large group cannot hide what is missed elsewhere.
        recall = expected.join(found, "id", "left").agg(F.avg(F.coalesce("found", F.lit(0)) / F.col("expected"))).first()[0]
        if recall is None or recall >= AUDIT_RECALL or beam > WIDEST_BEAM:
            return links
        beam *= 2


def _audited_links(vectors: DataFrame, similarity: float) -> DataFrame:
    """``id, other``: all links of some vectors, by exact comparison with the whole table.

    The vectors are drawn by a hash of their identifiers. Where links are so
    rare that those drawn have hardly any, many more are drawn.
    """
    rows = vectors.count()
    for wanted in AUDIT_VECTORS:
        share = int(min(1.0, wanted / max(1, rows)) * (1 << 40))
        sample = vectors.filter(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 40)) < share).collect()
        if not sample:
            continue
        sample_ids, sample_vectors = np.array([r["id"] for r in sample]), np.array([r["vector"] for r in sample])

        def exact(batches: Iterator[pa.RecordBatch], ids: np.ndarray = sample_ids, known: np.ndarray = sample_vectors) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK):
                    part = batch.slice(start, BLOCK)
                    row, query = np.nonzero(_matrix(part.column("vector")) @ known.T >= similarity)
                    other, own = part.column("id").to_numpy()[row], ids[query]
                    yield pa.RecordBatch.from_arrays([pa.array(own[own != other]), pa.array(other[own != other])], names=["id", "other"])

        links = stage(vectors.mapInArrow(exact, "id bigint, other bigint"), "audit")
        if wanted == AUDIT_VECTORS[-1] or len(sample) >= rows or links.select("id").distinct().count() >= LINKED_VECTORS:
            return links
    return vectors.sparkSession.createDataFrame([], "id bigint, other bigint")


def near_groups(df: DataFrame, similarity: float = SIMILARITY, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, n_links, component_id, kept`` for every row.

    ``n_links`` counts the other vectors whose cosine reaches ``similarity``;
    ``component_id`` is the smallest identifier that a chain of links reaches.
    Vectors that are null, zero or hold a null or non-finite component link
    with nothing, nor do rows without identifier and vectors of another length
    than most. Rows that repeat an identifier stand for one vector, the greatest
    of theirs, and get the same result.
    """
    digest = F.sha2(F.array_join(F.col("vector").cast("array<string>"), " "), 256)
    vectors = stage(_unit_vectors(df, id_col, vector_col).withColumn("digest", digest), "unit-vectors")
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    vectors = vectors.filter(F.size("vector") == (lengths["length"] if lengths else 0))
    if not vectors.groupBy("id").count().filter("count > 1").isEmpty():  # vectors are moved only where this is needed
        vectors = stage(vectors.groupBy("id").agg(F.max(F.struct("vector", "digest")).alias("v")).select("id", "v.*"), "single-vectors")
    classes = vectors.groupBy("digest").agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    classes = stage(classes, "vector-classes")
    links = near_links(classes.select(F.col("rep").alias("id"), "vector"), similarity)
    both = links.union(links.select("b", "a")).toDF("rep", "other")
    others = both.join(classes.select(F.col("rep").alias("other"), "copies"), "other").groupBy("rep").agg(F.sum("copies").alias("others"))
    near = classes.join(others, "rep", "left").join(components(links).withColumnRenamed("id", "rep"), "rep", "left").select(
        "digest", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component")
    )
    found = vectors.select("id", "digest").join(near, "digest")
    return df.select(F.col(id_col).alias("id")).join(found, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its near duplicates counted and grouped."""
    return near_groups(load(spark, data_dir, "embeddings"))
