"""Near copies by the Jaccard similarity of word shingles.

Texts become sets of hashed five-word shingles. Texts with equal sets are one
class from the start. MinHash signatures are cut into bands, and classes that
agree on a whole band become candidates. Candidates connected with each other
are brought together, in blocks where they are many, and compared on their full
shingle sets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.llm.components import components
from sendlist.llm.tables import load, stage

WORDS_PER_SHINGLE = 5
SIMILARITY = 0.8
# Share of the pairs at exactly the similarity asked for that become candidates.
RECALL = 0.999
MAX_HASHES = 128
# Connected candidates are compared in blocks of about this many texts.
BLOCK_TEXTS = 300
COLUMNS = 4096
GROUP_TEXTS = 500
# A cache that grows past this many entries is emptied; that costs time, never results.
CACHE_ENTRIES = 500_000


def banding(similarity: float, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows per band: the most rows, hence the fewest false candidates, that reach ``recall``."""
    for rows in range(max_hashes, 0, -1):
        hit = similarity**rows
        bands = 1 if hit >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-hit)) if hit > 0 else max_hashes + 1
        if bands * rows <= max_hashes:
            return bands, rows
    return max_hashes, 1


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes."""

    def __init__(self) -> None:
        self._known: dict[str, bytes] = {}
        self._words = re.compile(r"\w+").findall

    def sets(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """One array per text. Case and punctuation do not count; a text of fewer than five words is one shingle."""
        for start in range(0, len(texts), GROUP_TEXTS):
            yield from self._group(pc.utf8_lower(pc.fill_null(texts.slice(start, GROUP_TEXTS), "")))

    def _group(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        parts = pc.split_pattern(texts, " ")
        coded = parts.flatten().dictionary_encode()
        stretches = coded.dictionary.to_pylist()
        for s in stretches:
            if s not in self._known:
                self._known[s] = b"".join(xxhash.xxh64_digest(w) for w in self._words(s))
        hashes = [self._known[s] for s in stretches]
        if len(self._known) > CACHE_ENTRIES:
            self._known.clear()
        codes, offsets = coded.indices.to_numpy(), parts.offsets.to_numpy() - parts.offsets[0].as_py()
        for low, high in zip(offsets[:-1], offsets[1:]):
            words = np.frombuffer(b"".join([hashes[c] for c in codes[low:high].tolist()]), dtype=np.uint64)
            size = min(WORDS_PER_SHINGLE, len(words))
            value = np.full(len(words) - size + 1 if size else 0, size, dtype=np.uint64)
            for i in range(size):
                value = (value ^ words[i : i + len(value)]) * np.uint64(0x9E3779B97F4A7C15)
                value ^= value >> np.uint64(29)
            yield np.unique(value)


def _signatures(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """Band hashes, one line per set; every set holds a shingle at least."""
    rng = np.random.default_rng(11)
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.zeros((bands, len(sets)), dtype=np.uint64)
    for band in out:
        for _ in range(rows):
            mask, factor = rng.integers(0, 2**63, 2, dtype=np.uint64)
            least = np.minimum.reduceat((flat ^ mask) * (factor << np.uint64(1) | np.uint64(1)), starts)
            band[:] = (band ^ least) * np.uint64(0x9E3779B97F4A7C15)
            band ^= band >> np.uint64(32)
    return out.T.view(np.int64)


def _sign(df: DataFrame, bands: int, rows: int) -> DataFrame:
    """``id, digest, bands`` per row of ``id, text``; a text without words has a null digest."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP_TEXTS):
                part = batch.slice(start, GROUP_TEXTS)
                sets = list(shingler.sets(part.column("text")))
                full = [s for s in sets if len(s)]
                hashes = iter(_signatures(full, bands, rows).tolist() if full else [])
                digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                band_hashes = pa.array([next(hashes) if len(s) else [] for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(digests, pa.binary()), band_hashes], names=["id", "digest", "bands"])

    return df.mapInArrow(sign, "id bigint, digest binary, bands array<bigint>")


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of sets has in common."""
    owners = [np.repeat(np.arange(len(side)), [len(s) for s in side]) for side in (left, right)]
    values = [np.concatenate(side) for side in (left, right)]
    common = np.intersect1d(*values)
    places = [np.searchsorted(common, v) for v in values]
    kept = [(p < len(common)) & (common[np.minimum(p, len(common) - 1)] == v) if len(common) else np.zeros(len(v), bool) for p, v in zip(places, values)]
    order = [np.flatnonzero(k)[np.argsort(p[k], kind="stable")] for p, k in zip(places, kept)]
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    for first in range(0, len(common), COLUMNS):
        sides = []
        for side, owner, place, rows in zip((left, right), owners, places, order):
            low, high = np.searchsorted(place[rows], [first, first + COLUMNS])
            here = rows[low:high]
            incidence = np.zeros((len(side), COLUMNS), dtype=np.float32)
            incidence[owner[here], place[here] - first] = 1
            sides.append(incidence)
        out += sides[0] @ sides[1].T
    return out


def _verify(similarity: float):
    """Compares the texts of one block, or of two blocks with each other."""

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        sets = list(Shingler().sets(pa.array(rows["text"], pa.string())))
        within = rows["first"].iat[0] == rows["second"].iat[0]
        block = rows["block"].to_numpy()
        sides = [np.arange(len(rows))] * 2 if within else [np.flatnonzero(block == rows[c].iat[0]) for c in ("first", "second")]
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        links, root = np.zeros(len(rows), dtype=np.int64), ids.copy()
        if min(map(len, sides)):
            a, b = sides
            sizes = np.array([len(s) for s in sets], dtype=np.float64)
            shared = _shared([sets[i] for i in a], [sets[i] for i in b]).astype(np.float64)
            linked = shared / (sizes[a][:, None] + sizes[b] - shared) >= similarity
            if within:
                np.fill_diagonal(linked, False)
            links[a] += linked @ copies[b]
            if not within:
                links[b] += linked.T @ copies[a]
            while True:  # each text takes the smallest identifier that a chain of links reaches
                old = root.copy()
                high = np.iinfo(np.int64).max
                root[a] = np.minimum(root[a], np.where(linked, root[b], high).min(axis=1))
                root[b] = np.minimum(root[b], np.where(linked, root[a][:, None], high).min(axis=0))
                if (root == old).all():
                    break
        return pd.DataFrame({"id": ids, "links": links, "root": root})

    return verify


def near_groups(df: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, class_id, n_links`` for every row with an identifier.

    ``n_links`` counts the other rows whose shingle sets have at least the
    Jaccard ``similarity`` with this one's; ``class_id`` is the smallest
    identifier that a chain of links reaches. Null and empty texts, and texts
    without any word, link with nothing. Of rows that repeat an identifier each
    counts as a copy. Rows with a null identifier are left out, as nothing could refer to them.
    """
    texts = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    signed = stage(_sign(texts, *banding(similarity)), "signatures")
    classes = signed.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
    classes = stage(classes, "shingle-classes")

    buckets = classes.select("rep", F.posexplode("bands").alias("band", "hash"))
    hubs = buckets.groupBy("band", "hash").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).filter("n > 1").drop("n")
    candidates = components(buckets.join(hubs, ["band", "hash"]).select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    placed = (
        candidates.join(sizes, "component").join(classes.select(F.col("rep").alias("id"), "copies"), "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    )
    together = (
        placed.join(texts.dropDuplicates(["id"]) if _repeats(signed) else texts, "id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    )
    found = together.select("component", "first", "second", "block", "id", "copies", "text").groupBy("component", "first", "second")
    verified = stage(found.applyInPandas(_verify(similarity), "id bigint, links bigint, root bigint"), "verified-links")
    links = verified.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(verified.select(F.col("id").alias("a"), F.col("root").alias("b")))
    near = classes.join(links.withColumnRenamed("id", "rep"), "rep", "left").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
    near = near.select("digest", F.coalesce("component", "rep").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("id", "digest").join(near, "digest", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _repeats(signed: DataFrame) -> bool:
    """Whether an identifier stands on several rows."""
    return not signed.groupBy("id").count().filter("count > 1").isEmpty()


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies and its number of links."""
    return near_groups(load(spark, data_dir, "documents"))
