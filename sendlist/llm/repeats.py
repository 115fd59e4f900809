"""Passages that an earlier document already holds.

Every byte is removed that lies in a 50-byte string which also starts in a
document with a smaller identifier. The search never brings whole texts
together:

1. Each 50-byte window is named after its minimizer, the smallest hash of its
   24-byte substrings, so equal windows bear one name wherever they stand.
   Neighbouring windows of one name form a segment.
2. Hashes of names and segments are grouped. A segment that an earlier
   document holds too repeats as a whole.
3. Where one name has different segments, the windows of their first holders
   are grouped in turn; that finds matches that end inside a segment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.llm.tables import load, stage

WINDOW = 50
NAME = 24
# What Spark puts in place of bytes that are no character.
BROKEN = "\ufffd"
# Texts are hashed in groups of about this many bytes; one longer text is a group of its own.
GROUP_BYTES = 1_000_000
# Bytes of text whose hashes are grouped in one bucket.
BUCKET_BYTES = 8_000_000
_FACTORS = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)]


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of their two parts."""
    value = left * _FACTORS[0]
    value ^= value >> np.uint64(31)
    value += right
    value *= _FACTORS[1]
    value ^= value >> np.uint64(29)
    return value


class Windows:
    """The 50-byte windows of several texts: hash, name and segment of each."""

    def __init__(self, texts: list[bytes]):
        lengths = np.array([len(t) for t in texts])
        self.ends = np.cumsum(lengths)
        codes = np.frombuffer(b"".join(texts), dtype=np.uint8)
        n = max(0, len(codes) - WINDOW + 1)
        h = {1: (np.arange(1, 257, dtype=np.uint64) * _FACTORS[1])[codes]}
        for size, a, b in ((2, 1, 1), (4, 2, 2), (8, 4, 4), (16, 8, 8), (NAME, 16, 8), (48, NAME, NAME), (WINDOW, 48, 2)):
            count = max(0, len(codes) - size + 1)
            h[size] = _join(h[a][:count], h[b][a : a + count])
        names, hashes, span, wanted = h[NAME], h[WINDOW], 1, WINDOW - NAME + 1
        del h
        while span < wanted:  # smallest hash among the next ``span`` places
            step = min(span, wanted - span)
            names = np.minimum(names[: len(names) - step], names[step:])
            span += step
        # Windows that would run into the next text do not exist.
        inside = np.zeros(len(codes) + 1, dtype=np.int64)
        valid = lengths >= WINDOW
        np.add.at(inside, (self.ends - lengths)[valid], 1)
        np.add.at(inside, (self.ends - WINDOW + 1)[valid], -1)
        self.at = np.flatnonzero(np.cumsum(inside)[:n])
        self.hashes, names = hashes[self.at].view(np.int64), names[self.at]
        # A segment ends with its name, its text, or after 50 windows: then the first and the last window cover it.
        new = np.ones(len(self.at), dtype=bool)
        new[1:] = (names[1:] != names[:-1]) | (np.diff(self.at) != 1)
        first = np.flatnonzero(new)
        since = np.arange(len(self.at)) - first[np.cumsum(new) - 1] if len(first) else np.zeros(0, dtype=np.int64)
        self.starts = np.flatnonzero(since % WINDOW == 0)
        self.sizes = np.diff(np.append(self.starts, len(self.at)))
        last = self.hashes[self.starts + self.sizes - 1].view(np.uint64)
        self.segments = _join(self.hashes[self.starts].view(np.uint64), last + self.sizes.astype(np.uint64)).view(np.int64)
        self.names = names[self.starts]
        self.texts = np.searchsorted(self.ends, self.at[self.starts], side="right")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        texts, start, size = [], 0, 0
        for i, text in enumerate(batch.column("body")):
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= GROUP_BYTES or i + 1 == batch.num_rows:
                yield batch.slice(start, len(texts)), texts
                texts, start, size = [], i + 1, 0


def _parcels(names: np.ndarray, keys: np.ndarray, ids: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket of names, with the arrays packed as bytes."""
    bucket = (names >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    present, cuts = np.unique(bucket[order], return_index=True)
    packed = [[part.tobytes() for part in np.split(a[order], cuts[1:])] for a in (names.astype(np.uint32), keys, ids)]
    if len(present):
        yield pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), *(pa.array(p, pa.binary()) for p in packed)], names=["bucket", "names", "keys", "ids"])


PARCEL = "bucket int, names binary, keys binary, ids binary"


def _compare(table: pa.Table) -> pa.Table:
    """Per document, the keys that an earlier document holds, and those to look into more closely.

    ``open`` marks first holders of a key whose name other documents give to other keys.
    """
    names, keys, ids = (np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=t) for c, t in (("names", np.uint32), ("keys", np.int64), ("ids", np.int64)))
    order = np.lexsort((ids, keys))
    names, keys, ids = names[order], keys[order], ids[order]
    new = np.append(True, keys[1:] != keys[:-1])
    first = ids[np.flatnonzero(new)][np.cumsum(new) - 1]
    repeated = ids > first
    holders = np.flatnonzero(new)
    by_name = holders[np.argsort(names[holders], kind="stable")]
    starts = np.flatnonzero(np.append(True, names[by_name][1:] != names[by_name][:-1]))
    least, most = np.minimum.reduceat(ids[by_name], starts), np.maximum.reduceat(ids[by_name], starts)
    open_ = np.zeros(len(keys), dtype=bool)
    open_[by_name] = np.repeat(least != most, np.diff(np.append(starts, len(by_name))))
    told = np.flatnonzero(repeated | open_)
    told = told[np.argsort(ids[told], kind="stable")]
    return pa.table({"id": ids[told], "key": keys[told], "open": open_[told]})


def _ask(df: DataFrame, parcels: Callable) -> DataFrame:
    """Group the parcels by bucket and compare; one row per document with its keys."""
    found = df.mapInArrow(parcels, PARCEL).groupBy("bucket").applyInArrow(_compare, "id bigint, key bigint, open boolean")
    key = F.col("key")
    return found.groupBy("id").agg(F.collect_list(F.when(~F.col("open"), key)).alias("repeated"), F.collect_list(F.when(F.col("open"), key)).alias("open"))


def _isin(values: np.ndarray, owners: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which values stand in the list of their own text."""
    wanted = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    of = pc.list_parent_indices(lists).to_numpy().astype(np.uint64)
    return np.isin(_join(values.view(np.uint64), owners.astype(np.uint64)), _join(wanted.view(np.uint64), of))


def find_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with ``spans``, the removed ``[start, end)`` byte ranges, and ``rest``, the bytes that remain.

    Ranges that touch are one span. Null and empty texts have no spans and an
    empty rest. Rows without identifier are neither cut nor count as earlier;
    rows that repeat an identifier count as one document.
    """
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(id_col).cast("bigint").alias("id"))
    body = F.encode(F.col(text_col), "UTF-8").alias("body")
    bodies = df.select(F.col(id_col).cast("bigint").alias("id"), body).filter(f"id IS NOT NULL AND length(body) >= {WINDOW}")
    buckets = 1 + (df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) // BUCKET_BYTES

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _groups(batches):
            w = Windows(texts)
            yield from _parcels(w.names, w.segments, part.column("id").to_numpy()[w.texts], buckets)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _groups(batches):
            w = Windows(texts)
            chosen = _isin(w.segments, w.texts, part.column("open"))
            every = np.repeat(chosen, w.sizes)
            names, owners = np.repeat(w.names, w.sizes)[every], np.repeat(w.texts, w.sizes)[every]
            yield from _parcels(names, w.hashes[every], part.column("id").to_numpy()[owners], buckets)

    known = stage(_ask(bodies, segments), "segments")
    closer = _ask(bodies.join(known.filter("size(open) > 0").select("id", "open"), "id"), windows).select("id", F.col("repeated").alias("windows"))
    # The text crosses the shuffle once, inside its row.
    marked = rows.join(known.select("id", "repeated").join(closer, "id", "full"), "id", "left").select("row", F.encode(F.col("row")[text_col], "UTF-8").alias("body"), *(F.coalesce(c, F.array().cast("array<bigint>")).alias(c) for c in ("repeated", "windows")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _groups(batches):
            w = Windows(texts)
            hit = np.repeat(_isin(w.segments, w.texts, part.column("repeated")), w.sizes)
            hit |= _isin(w.hashes, np.repeat(w.texts, w.sizes), part.column("windows"))
            spans, rest = [], []
            places, owner = w.at[hit], np.searchsorted(w.ends, w.at[hit], side="right")
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            for i, text in enumerate(texts):
                at = places[bounds[i] : bounds[i + 1]] - (w.ends[i] - len(text))
                breaks = np.flatnonzero(np.diff(at) > WINDOW)
                starts = at[np.append(0, breaks + 1)].tolist() if len(at) else []
                ends = (at[np.append(breaks, len(at) - 1)] + WINDOW).tolist() if len(at) else []
                spans.append([{"start": a, "end": b} for a, b in zip(starts, ends)])
                rest.append(b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(spans, kind), pa.array(rest, pa.binary())], names=["row", "spans", "rest"])

    row = rows.schema["row"].dataType.simpleString()
    out = marked.mapInArrow(cut, f"row {row}, spans array<struct<start: bigint, end: bigint>>, rest binary")
    return out.select(*[F.col(f"row.`{c}`") for c in df.columns if c not in ("spans", "rest")], "spans", "rest")


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with repeated passages cut from its texts, and ``n_chars`` renewed where there is one.

    Characters of which a cut leaves only some bytes go as a whole, except in
    texts that hold replacement characters already; there they become one.
    """
    # Plain names for the columns, as any of them may be called like a result of the search.
    names = {c: f"c{i}" for i, c in enumerate(df.columns)}
    found = find_repeats(df.toDF(*names.values()), names[id_col], names[text_col])
    text = F.col(names[text_col])
    whole = F.make_valid_utf8(F.col("rest").cast("string"))
    whole = F.when(F.contains(text, F.lit(BROKEN)), whole).otherwise(F.replace(whole, F.lit(BROKEN), F.lit("")))
    cut = found.withColumn(names[text_col], F.when(F.size("spans") > 0, whole).otherwise(text))
    if "n_chars" in names:
        cut = cut.withColumn(names["n_chars"], F.length(text).cast(df.schema["n_chars"].dataType))
    return cut.select(*names.values()).toDF(*names)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document earlier documents already hold, and a digest of the rest."""
    found = find_repeats(load(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )
