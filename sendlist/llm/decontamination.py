"""Benchmark passages in training texts, by a distributed positional inverted index.

Every shard of documents gets an inverted index: its distinct words and, for
each, the ascending places where it stands. The index is a table with one row
per shard, so it is built once for any number of benchmarks, no word gathers
in one task however common it is, and a search moves no documents.

A benchmark item is cut into windows of consecutive words. In every shard, the
list of a window's rarest word gives the candidates; the lists of its other
words, moved by their distance in the window, are intersected with them from
the next rarest on. That finds exact occurrences and, with words put in
between, occurrences in proximity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.llm.byte_words import TextBytes, byte_class, text_groups
from sendlist.llm.frames import open_fs
from sendlist.llm.tables import load, stage
from sendlist.session import new_work_dir

WINDOW = 10
# Words that may stand in between for a window to count as near.
SLOP = 3
# Digits, letters, and every character beyond ASCII; A to Z count as a to z.
LETTERS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Candidates that are intersected at once, and bytes of items that a task holds at once.
CANDIDATES = 1 << 20
BLOCK_BYTES = 32_000_000
SHARDS = "ids array<bigint>, n_words binary, terms binary, counts binary, places binary"
FOUND = "doc_id bigint, n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>, near_items array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _ranges(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... anew for every size."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)


def build_index(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The positional index of all texts, one row per shard.

    Places number the words of a shard; an empty place after every text keeps
    windows from running into the next. Null and empty texts have no words.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_groups(batch.column("text")):
                hashes, owner = TextBytes(texts).words(LETTERS, lower=True)
                order = np.argsort(hashes, kind="stable")
                terms, counts = np.unique(hashes[order], return_counts=True)
                n_words = np.bincount(owner, minlength=len(texts))
                packed = [n_words, terms, counts, (np.arange(len(owner)) + owner)[order]]
                kinds = ["<i8", "<u8", "<i8", "<u4" if len(owner) + len(texts) < 2**32 else "<u8"]
                columns = [pa.array([a.astype(kind).tobytes()], pa.binary()) for a, kind in zip(packed, kinds)]
                ids = pa.array([batch.column("id").slice(start, len(texts)).to_pylist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["ids", "n_words", "terms", "counts", "places"])

    return df.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).mapInArrow(build, SHARDS)


class Postings:
    """The inverted index of one shard."""

    def __init__(self, terms: bytes, counts: bytes, places: bytes):
        self._terms, self.counts = np.frombuffer(terms, "<u8"), np.frombuffer(counts, "<i8")
        total = int(self.counts.sum())
        self._places = np.frombuffer(places, "<u4" if len(places) == 4 * total else "<u8").astype(np.int64)
        self._firsts = np.cumsum(self.counts) - self.counts
        # Word number and place in one ascending row, so that one search serves all lists.
        self._keys = np.repeat(np.arange(len(self._terms)), self.counts) << 36 | self._places

    def find(self, words: np.ndarray) -> np.ndarray:
        """The number of each word's list, -1 for words that the shard lacks."""
        if not len(self._terms):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self._terms, words), len(self._terms) - 1)
        return np.where(self._terms[at] == words, at, -1)

    def all_places(self, lists: np.ndarray) -> np.ndarray:
        counts = self.counts[lists]
        return self._places[np.repeat(self._firsts[lists], counts) + _ranges(counts)]

    def next(self, lists: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The first place in each list that is not before the given one; very far where there is none."""
        at = np.searchsorted(self._keys, lists << 36 | np.clip(places, 0, (1 << 36) - 1))
        key = self._keys[np.minimum(at, len(self._keys) - 1)]
        return np.where((at < len(self._keys)) & (key >> 36 == lists), key & (1 << 36) - 1, 1 << 40)


def search_windows(postings: Postings, words: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Occurrences of windows ``words[first : first + size]``: window number, first place, and the place after the last.

    The words of an occurrence stand in order, with at most ``slop`` others in between.
    """
    lists = postings.find(words)
    missing = np.concatenate([[0], np.cumsum(lists < 0)])
    window = np.flatnonzero(missing[firsts + sizes] == missing[firsts])
    if not len(window):
        return
    columns = np.arange(sizes.max())
    inside = columns < sizes[window][:, None]
    terms = lists[np.minimum(firsts[window][:, None] + columns, len(words) - 1)]
    rarity = np.argsort(np.where(inside, postings.counts[terms], np.iinfo(np.int64).max), axis=1, kind="stable")
    rarest = terms[np.arange(len(window)), rarity[:, 0]]
    parts = np.cumsum(postings.counts[rarest]) // CANDIDATES
    for rows in np.split(np.arange(len(window)), np.flatnonzero(np.diff(parts)) + 1):
        row = np.repeat(rows, postings.counts[rarest[rows]])
        start = postings.all_places(rarest[rows]) - rarity[row, 0]
        for k in range(1, len(columns)):
            column = rarity[row, k]
            wanted, term = start + column, terms[row, column]
            kept = ~inside[row, column] | (postings.next(term, wanted - slop) <= wanted + slop)
            row, start = row[kept], start[kept]
        if slop:
            row, start, end = _tightest(postings, terms, sizes[window], row, start, slop)
        else:
            end = start + sizes[window[row]]
        yield window[row], start, end


def _tightest(postings: Postings, terms: np.ndarray, sizes: np.ndarray, row: np.ndarray, start: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each candidate, the shortest run of words that holds the window in order and starts up to ``slop`` places before."""
    size = sizes[row]
    best, begin = np.full(len(row), 1 << 40), start.copy()
    for shift in range(-slop, 1):
        first = start + shift
        end = np.where(postings.next(terms[row, 0], first) == first, first, 1 << 38)
        for k in range(1, terms.shape[1]):
            end = np.where(k < size, postings.next(terms[row, np.minimum(k, size - 1)], end + 1), end)
        length = end - first
        better = (length < best) | (length == best) & (shift == 0)
        best, begin = np.where(better, length, best), np.where(better, first, begin)
    kept = best + 1 <= size + slop
    return row[kept], begin[kept], (begin + best + 1)[kept]


def _pack_items(items: DataFrame, folder: str, id_col: str, text_col: str) -> None:
    """Write the items' words, in files that a task can hold one at a time."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_groups(batch.column("text")):
                hashes, owner = TextBytes(texts).words(LETTERS, lower=True)
                words = np.split(hashes, np.searchsorted(owner, np.arange(1, len(texts))))
                yield pa.RecordBatch.from_arrays([batch.column("item").slice(start, len(texts)), pa.array([w.tobytes() for w in words], pa.binary())], names=["item", "words"])

    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).alias("text")).filter("text IS NOT NULL")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows.repartition(1 + size // BLOCK_BYTES).mapInArrow(pack, "item string, words binary").write.parquet(folder)


@lru_cache(maxsize=2)
def _read_items(folder: str, file: str, window: int) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Items of one file, their words in a row, and each window's item, first word and size."""
    table = ds.dataset(file, filesystem=open_fs(folder)[0], format="parquet").to_table()
    words = [np.frombuffer(w, "<u8") for w in table.column("words").to_pylist()]
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    windows = np.where(lengths > 0, np.maximum(lengths - window, 0) + 1, 0)
    item = np.repeat(np.arange(len(words)), windows)
    firsts = (np.cumsum(lengths) - lengths)[item] + _ranges(windows)
    return table.column("item").to_pylist(), np.concatenate([np.zeros(0, np.uint64), *words]), item, firsts, np.minimum(lengths, window)[item]


def _add_names(pairs: np.ndarray, items: list[str], names: list[set[str]]) -> None:
    """Add the items of pairs of text and item, numbered in one row, to the names of each text."""
    for pair in np.unique(pairs).tolist():
        names[pair // len(items)].add(items[pair % len(items)])


def find_passages(index: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = SLOP, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per indexed document: ``doc_id, n_words, spans, items, near_items``.

    ``spans`` are the maximal runs ``[start, end)`` of words that lie in an
    exact occurrence of ``window`` consecutive words of an item; an item of
    fewer words is one window. ``items`` names, in ascending order, the items
    with such occurrences, and ``near_items`` those that occur only with up to
    ``slop`` other words in between. Items without words occur nowhere, those
    without identifier are named by an empty text, and items that share an
    identifier count as one. Repeated documents get a row each.

    The items' words are written to shared storage in files of bounded size,
    which the tasks read in turn, so neither side has to fit into memory.
    """
    folder = new_work_dir(index.sparkSession, "benchmark-words")
    _pack_items(items, folder, id_col, text_col)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_fs(folder)
        files = sorted(ds.dataset(path, filesystem=system, format="parquet").files)
        for batch in batches:
            for ids, n_words, *lists in zip(*(c.to_pylist() for c in batch.columns)):
                n_words, postings = np.frombuffer(n_words, "<i8"), Postings(*lists)
                begins = np.cumsum(n_words + 1) - n_words - 1  # the place of each text's first word
                steps = np.zeros(int((n_words + 1).sum()) + 1, dtype=np.int64)
                exact_names, near_names = ([set() for _ in ids] for _ in range(2))
                for file in files:
                    names, words, item, firsts, sizes = _read_items(folder, file, window)
                    for found, start, end in search_windows(postings, words, firsts, sizes, slop) if len(firsts) else ():
                        text = np.searchsorted(begins, start, side="right") - 1
                        within = end <= begins[text] + n_words[text]
                        exact = within & (end - start == sizes[found])
                        np.add.at(steps, start[exact], 1)
                        np.add.at(steps, end[exact], -1)
                        pairs = text * len(names) + item[found]
                        _add_names(pairs[exact], names, exact_names)
                        _add_names(pairs[within & ~exact], names, near_names)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(steps) > 0]).astype(np.int8)))
                starts, ends = edges[::2], edges[1::2]
                text = np.searchsorted(begins, starts, side="right") - 1
                offsets = np.searchsorted(text, np.arange(len(ids) + 1))
                runs = pa.StructArray.from_arrays([pa.array(starts - begins[text]), pa.array(ends - begins[text])], names=["start", "end"])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()), pa.array(n_words), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs).cast(_SPANS),
                        pa.array([sorted(n) for n in exact_names], pa.list_(pa.string())),
                        pa.array([sorted(n - e) for n, e in zip(near_names, exact_names)], pa.list_(pa.string())),
                    ],
                    names=["doc_id", "n_words", "spans", "items", "near_items"],
                )

    return index.mapInArrow(search, FOUND)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of benchmark items, and in which."""
    index = stage(build_index(load(spark, data_dir, "documents")), "positional-index")
    found = find_passages(index, load(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )
