"""Byte-level BPE encoding and decoding in numpy.

Distinct words stand as rows of padded matrices, one matrix per length bucket.
In each round every row merges its leftmost pair of minimum rank: a hash table
finds the ranks of neighbouring pairs, and the row closes the gap. Rows
without a pair that merges are done. Very long words merge in the same order,
but by a queue of pairs over linked neighbours, so their time grows with their
length and not with its square.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.llm.tables import load
from sendlist.llm.words import SPLIT_PATTERN, WordEncoder

NO_PAIR = np.int32(2**31 - 1)
# Cells of one padded matrix at most; larger buckets are encoded in parts.
MATRIX_CELLS = 1 << 20
# Words of more bytes merge by a queue.
MATRIX_BYTES = 256
# A cache that grows past this many words is emptied; that costs time, never results.
CACHE_WORDS = 100_000


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their merge."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        bits = max(4, int(np.ceil(np.log2(4 * max(1, len(left))))))
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._keys = np.full(1 << bits, -1, dtype=np.int64)
        self._values = np.full(1 << bits, NO_PAIR, dtype=np.int32)
        keys, at, self._probes = self._key(left, right), None, 0
        at = self._slot(keys)
        while len(keys):
            # One of the keys that want a free slot gets it; the others move on.
            free = self._keys[at] == -1
            self._keys[at[free]] = keys[free]
            placed = self._keys[at] == keys
            self._values[at[placed]] = merged[placed]
            keys, merged, at = keys[~placed], merged[~placed], (at[~placed] + 1) & self._mask
            self._probes += 1

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right.astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the merged pairs, ``NO_PAIR`` where a pair does not merge."""
        keys = self._key(left, right)
        at = self._slot(keys)
        found = np.where(self._keys[at] == keys, self._values[at], NO_PAIR)
        open_ = np.flatnonzero((self._keys[at] != keys) & (self._keys[at] != -1))
        for _ in range(self._probes - 1):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) & self._mask
            here = self._keys[at[open_]]
            hit = here == keys[open_]
            found[open_[hit]] = self._values[at[open_[hit]]]
            open_ = open_[~hit & (here != -1)]
        return found


class ByteBPE:
    """A vocabulary of byte strings whose ids are their merge ranks."""

    def __init__(self, ranks: bytes):
        """``ranks`` is a rank file: a base64 token and its rank on each line."""
        pairs = (line.split() for line in ranks.splitlines() if line)
        self._ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self._ids.values()) + 1)
        for token, rank in self._ids.items():
            self.tokens[rank] = token
        self._bytes = np.array([self._ids[bytes([b])] for b in range(256)], dtype=np.int32)
        # Any two tokens merge whose bytes together are a token.
        merges = [
            (self._ids[token[:i]], self._ids[token[i:]], rank)
            for token, rank in self._ids.items()
            for i in range(1, len(token))
            if token[:i] in self._ids and token[i:] in self._ids
        ]
        self._pairs = PairTable(*np.array(merges or np.empty((0, 3)), dtype=np.int32).T)
        self._merges = {(left, right): merged for left, right, merged in merges}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._words: dict[str, bytes] = {}

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and each piece's number of ids; every match of the split pattern is encoded on its own."""
        if len(self._words) > CACHE_WORDS:
            self._words.clear()
        split = [[p] if p[1:].isalpha() and p[0] == " " else self._split(p) for p in pieces]
        new = [w for w in set().union(*split) if w not in self._words]
        self._words.update(zip(new, self.encode_words(new)))
        ids = [b"".join(map(self._words.__getitem__, words)) for words in split]
        return np.frombuffer(b"".join(ids), dtype="<i4"), np.fromiter(map(len, ids), np.int64, len(ids)) // 4

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as little-endian 32-bit integers."""
        raw = [w.encode() for w in words]
        out: list[bytes] = [b""] * len(raw)
        buckets: dict[int, list[int]] = {}
        for i, word in enumerate(raw):
            if (whole := self._ids.get(word)) is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(word) > MATRIX_BYTES:
                out[i] = self._encode_long(word)
            else:
                buckets.setdefault(max(4, 1 << (len(word) - 1).bit_length()) if word else 0, []).append(i)
        buckets.pop(0, None)
        for width, members in buckets.items():
            rows = max(1, MATRIX_CELLS // width)
            for start in range(0, len(members), rows):
                part = members[start : start + rows]
                for i, ids in zip(part, self._encode_matrix([raw[i] for i in part], width)):
                    out[i] = ids
        return out

    def _encode_matrix(self, words: list[bytes], width: int) -> list[bytes]:
        padded = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(-1, width)
        lengths = np.array([len(w) for w in words])
        ids = self._bytes[padded]
        columns = np.arange(width)
        ranks = np.full(ids.shape, NO_PAIR, dtype=np.int32)
        inside = columns[1:] < lengths[:, None]
        ranks[:, :-1][inside] = self._pairs.find(ids[:, :-1][inside], ids[:, 1:][inside])
        done_ids, done_lengths, rows = ids.copy(), lengths.copy(), np.arange(len(words))
        while len(rows):
            at = ranks.argmin(axis=1)
            line = np.arange(len(rows))
            merged = ranks[line, at]
            going = merged != NO_PAIR
            if not going.all():
                ended = ~going
                done_ids[rows[ended], : ids.shape[1]] = ids[ended]
                done_lengths[rows[ended]] = lengths[ended]
                rows, ids, ranks, lengths, at, merged = (x[going] for x in (rows, ids, ranks, lengths, at, merged))
                if not len(rows):
                    break
                used = int(lengths.max())
                ids, ranks = ids[:, :used], ranks[:, :used]
                line = np.arange(len(rows))
            columns = np.arange(ids.shape[1])
            source = np.minimum(columns + (columns > at[:, None]), ids.shape[1] - 1)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ids[line, at] = merged
            lengths = lengths - 1
            ranks[line, lengths - 1] = NO_PAIR
            for left in (at - 1, at):
                near = np.flatnonzero((left >= 0) & (left + 1 < lengths))
                ranks[near, left[near]] = self._pairs.find(ids[near, left[near]], ids[near, left[near] + 1])
        return [row[:n].astype("<i4").tobytes() for row, n in zip(done_ids, done_lengths)]

    def _encode_long(self, word: bytes) -> bytes:
        ids, merges = self._bytes[np.frombuffer(word, dtype=np.uint8)].tolist(), self._merges
        n = len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # Merge and place of each pair: the smallest is the leftmost pair of minimum rank.
        queue = [(merges[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
        heapq.heapify(queue)
        while queue:
            merged, i = heapq.heappop(queue)
            right = after[i]
            if ids[i] < 0 or right >= n or merges.get((ids[i], ids[right])) != merged:
                continue  # one of the two has merged since
            ids[i], ids[right] = merged, -1
            after[i] = after[right]
            if after[i] < n:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < n and (pair := merges.get((ids[left], ids[after[left]]))) is not None:
                    heapq.heappush(queue, (pair, left))
        return np.array([i for i in ids if i >= 0], dtype="<i4").tobytes()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _model(ranks: bytes) -> tuple[ByteBPE, WordEncoder]:
    """The vocabulary and its store of encoded pieces, shared by all tasks of a Python worker."""
    model = ByteBPE(ranks)
    return model, WordEncoder(model.encode_pieces)


def load_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """A vocabulary's rank file for all executors; by default the 50k byte-level one in ``TOKENIZER_DIR``.

    The file holds the vocabulary only, whose size does not depend on the texts.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(df: DataFrame, ranks: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, token_ids array<int>`` for every row; null and empty texts have no tokens."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _model(ranks.value)[1]
        for batch in batches:
            at = 0
            for ids, counts in encoder.encode(batch.column("text")):
                tokens = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(counts)), tokens], names=["id", "token_ids"])
                at += len(counts)

    rows = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>").withColumnRenamed("id", id_col)


def count_tokens(df: DataFrame, ranks: Broadcast, text_col: str = "text") -> DataFrame:
    """``df`` with each text's number of token ids in place of its column ``n_tokens``, if any."""
    rows = df.drop("n_tokens")
    schema = rows.withColumn("n_tokens", F.lit(0).cast("bigint")).schema

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _model(ranks.value)[1]
        for batch in batches:
            counts = pa.array(encoder.count(batch.column(text_col)), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], names=[*batch.schema.names, "n_tokens"])

    return rows.mapInArrow(count, schema)


def decode_ids(df: DataFrame, ranks: Broadcast, ids_col: str = "token_ids") -> DataFrame:
    """``df`` with the decoded bytes of ``ids_col`` in place of its column ``decoded``, if any."""
    rows = df.drop("decoded")
    schema = rows.withColumn("decoded", F.lit(b"")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(ranks.value)[0]
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = pa.array([model.decode(ids or ()) for ids in part.column(ids_col).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*part.schema.names, "decoded"])

    return rows.mapInArrow(decode, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = load_ranks(spark)
    tokens = encode_texts(load(spark, data_dir, "documents"), ranks)
    digests = tokens.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "token_ids",
    )
    return decode_ids(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
