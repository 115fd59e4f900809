"""Toxicity scores from subword-bag embeddings.

A word is the bag of its character n-grams and of the word itself; a text is
the average of its words, where a stretch between spaces that repeats counts
once. Embeddings and a linear softmax over the average are trained together in
numpy. A misspelt or inflected word that training never
saw still shares most of its n-grams, and so their vectors, with the known one.

As the softmax is linear, a trained model comes down to one number per n-gram
bucket; the score of a text is the logistic of the mean over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.llm.tables import load

WORDS = re.compile(r"\w+")
NGRAMS = (3, 4, 5)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
HASH_BASE = np.uint64(1_000_003)
HASH_SPREAD = np.uint64(0x9E3779B97F4A7C15)
DIMENSIONS = 4
EPOCHS = 120
LEARNING_RATE = 0.05
# Pull of embeddings and softmax towards zero, against learning single texts by heart.
DECAY = 1e-5
# Toxic words are a few in a hundred; the gain brings their mean to the scale of a logit.
GAIN = 50.0
# An n-gram must occur in this share of the training texts, and in three at least; rarer ones would only tell texts apart.
MIN_SHARE = 0.005
# Neutral words added to every text, so that a handful of words cannot decide alone.
NEUTRAL_WORDS = 10
# The classifier learns from at most this many labelled texts of each class,
# each of at most this many characters. Scores cover every text as a whole.
TRAIN_TEXTS = 2_000
TRAIN_CHARS = 10_000
HASH_VALUES = 1 << 40
THRESHOLD = 0.7
# A cache that grows past this many entries is emptied; that costs time, never results.
CACHE_ENTRIES = 200_000
# Texts that are scored at once.
GROUP_TEXTS = 400


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the words and of their character n-grams, as pairs of word number and bucket.

    Marks at both ends tell prefixes and suffixes from inner n-grams.
    """
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    ends = np.cumsum(lengths)
    word, place = np.repeat(np.arange(len(words), dtype=np.int32), lengths), np.arange(len(codes))
    left = ends[word] - place
    mark = np.power(HASH_BASE, (lengths[word] - left).astype(np.uint64))
    owners, hashes = [np.arange(len(words))], [np.add.reduceat(codes * mark, ends - lengths) if len(words) else codes]
    for n in NGRAMS:
        starts = np.flatnonzero(left >= n)
        value = np.full(len(starts), n, dtype=np.uint64)
        for i in range(n):
            value = value * HASH_BASE + codes[starts + i]
        owners.append(word[starts])
        hashes.append(value)
    return np.concatenate(owners, dtype=np.int32), (np.concatenate(hashes) * HASH_SPREAD >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


class _Links:
    """A weighted bipartite graph that sums vectors from either side to the other.

    Vectors stand as columns: numpy sums long rows fastest.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, weight: np.ndarray, n_left: int, n_right: int):
        self._sides = []
        for key, other, size in ((left, right, n_left), (right, left, n_right)):
            order = np.argsort(key, kind="stable")
            present, starts = np.unique(key[order], return_index=True)
            self._sides.append((other[order], weight[order].astype(np.float32), present, starts, size))

    def _sum(self, side: int, rows: np.ndarray) -> np.ndarray:
        other, weight, present, starts, size = self._sides[side]
        out = np.zeros((len(rows), size), dtype=np.float32)
        if len(other):
            for row, total in zip(rows, out):
                total[present] = np.add.reduceat(row[other] * weight, starts)
        return out

    def to_left(self, rows: np.ndarray) -> np.ndarray:
        return self._sum(0, rows)

    def to_right(self, rows: np.ndarray) -> np.ndarray:
        return self._sum(1, rows)


def train(texts: list[str], toxic: list[int], weights: list[float], epochs: int = EPOCHS, seed: int = 7) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax; returns the weight of each bucket and the bias.

    ``weights`` say how many labelled texts each training text stands for.
    Without texts of both classes the bias alone gives the share of toxic texts.
    """
    y, share = np.array(toxic, dtype=np.int64), np.array(weights, dtype=np.float32)
    share = share / max(share.sum(), 1e-9)
    rate = float(np.clip((share * y).sum(), 1e-3, 1 - 1e-3))
    if len(set(toxic)) < 2:
        return np.zeros(BUCKETS, dtype=np.float32), float(np.log(rate / (1 - rate)))
    vocabulary: dict[str, int] = {}
    docs, words, counts = [], [], []
    for text in texts:
        distinct = dict.fromkeys(text.lower().split(" "))
        ids = [vocabulary.setdefault(w, len(vocabulary)) for stretch in distinct for w in WORDS.findall(stretch)]
        unique, n = np.unique(np.array(ids, dtype=np.int64), return_counts=True)
        docs.append(np.full(len(unique), len(docs)))
        words.append(unique)
        counts.append(n / (len(ids) + NEUTRAL_WORDS))
    doc, word, count = map(np.concatenate, (docs, words, counts))
    owner, bucket = features(list(vocabulary))
    in_texts = np.bincount(word, minlength=len(vocabulary))
    common = np.bincount(bucket, weights=in_texts[owner], minlength=BUCKETS) >= max(3, MIN_SHARE * len(texts))
    used, compact = np.unique(bucket[common[bucket]], return_inverse=True)
    sizes = np.bincount(owner, minlength=len(vocabulary))
    owner = owner[common[bucket]]
    in_words = _Links(owner, compact.astype(np.int32), 1 / sizes[owner], len(vocabulary), len(used))
    in_docs = _Links(doc, word, count, len(texts), len(vocabulary))

    rng = np.random.default_rng(seed)
    state = [rng.normal(0, 0.1, (DIMENSIONS, len(used))), rng.normal(0, 0.1, (DIMENSIONS, 2)), np.log([[1 - rate, rate]])]
    state = [s.astype(np.float32) for s in state]
    first, second = [np.zeros_like(s) for s in state], [np.zeros_like(s) for s in state]
    for step in range(1, epochs + 1):
        embeddings, softmax, bias = state
        average = GAIN * in_docs.to_left(in_words.to_left(embeddings))
        logits = average.T @ softmax + bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(y)), y] -= 1
        error = p * share[:, None]
        slopes = [GAIN * in_words.to_right(in_docs.to_right(softmax @ error.T)), average @ error, error.sum(axis=0, keepdims=True)]
        for i, slope in enumerate(slopes):  # Adam
            slope = slope + DECAY * state[i] * (i < 2)
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            state[i] = state[i] - LEARNING_RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    embeddings, softmax, bias = state
    table = np.zeros(BUCKETS, dtype=np.float32)
    table[used] = GAIN * (softmax[:, 1] - softmax[:, 0]) @ embeddings
    return table, float(bias[0, 1] - bias[0, 0])


class Scorer:
    """Scores texts with a trained model, working out each distinct word once."""

    def __init__(self, table: bytes, bias: float):
        self._table, self._bias = np.frombuffer(table, dtype=np.float32), bias
        self._known: dict[str, tuple[float, int]] = {}

    def _learn(self, stretches: list[str]) -> None:
        """Remember the sum of the word scores and the number of words of each stretch."""
        words = [WORDS.findall(s) for s in stretches]
        distinct = {w: i for i, w in enumerate(set().union(*words))}
        owner, bucket = features(list(distinct))
        means = np.bincount(owner, weights=self._table[bucket], minlength=len(distinct)) / np.maximum(np.bincount(owner, minlength=len(distinct)), 1)
        scores = dict(zip(distinct, means.tolist()))
        self._known.update((s, (sum(map(scores.__getitem__, ws)), len(ws))) for s, ws in zip(stretches, words))

    def score(self, texts: pa.StringArray) -> np.ndarray:
        """The probability that each text is toxic; a text without words has that of the bias."""
        parts = pc.split_pattern(pc.utf8_lower(pc.fill_null(texts, "")), " ")
        coded = parts.flatten().dictionary_encode()
        stretches = coded.dictionary.to_pylist()
        self._learn([s for s in stretches if s not in self._known])
        sums, sizes = np.array([self._known[s] for s in stretches], dtype=np.float64).reshape(-1, 2).T
        if len(self._known) > CACHE_ENTRIES:
            self._known.clear()
        text = np.repeat(np.arange(len(texts)), np.diff(parts.offsets.to_numpy()))
        distinct = np.unique(text * len(stretches) + coded.indices.to_numpy())
        text, stretch = distinct // max(1, len(stretches)), distinct % max(1, len(stretches))
        total = np.bincount(text, weights=sums[stretch], minlength=len(texts))
        words = np.bincount(text, weights=sizes[stretch], minlength=len(texts))
        return 1 / (1 + np.exp(-(total / (words + NEUTRAL_WORDS) + self._bias)))


@lru_cache(maxsize=2)
def _scorer(table: bytes, bias: float) -> Scorer:
    return Scorer(table, bias)


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> tuple[np.ndarray, float]:
    """Train on a bounded sample of the labelled documents, chosen by a hash of the identifier.

    Identifiers are chosen from the labels alone; only the texts of the chosen
    ones are read, by a broadcast of at most ``TRAIN_TEXTS`` identifiers a
    class. Chosen documents that are missing or longer than ``TRAIN_CHARS``
    are left out, as are rows with a null label or identifier.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).filter("toxic IN (0, 1) AND id IS NOT NULL")
    counts = dict(known.groupBy("toxic").count().collect())
    # The share of hash values that gives about the wanted number of rows, whatever the number of partitions.
    place = F.pmod(F.xxhash64("id"), F.lit(HASH_VALUES))
    share = F.when(F.col("toxic") == 1, _share(counts.get(1, 0))).otherwise(_share(counts.get(0, 0)))
    drawn = known.withColumn("place", place).filter(F.col("place") < share).collect()
    chosen = [r for kind in (0, 1) for r in sorted((r for r in drawn if r["toxic"] == kind), key=lambda r: (r["place"], r["id"]))[:TRAIN_TEXTS]]
    ids = F.broadcast(documents.sparkSession.createDataFrame([(r["id"], r["toxic"]) for r in chosen], known.schema))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(ids, "id").filter(F.length("text") <= TRAIN_CHARS)
    sample = sorted(texts.collect(), key=lambda r: (r["toxic"], r["id"]))
    found = Counter(r["toxic"] for r in sample)
    return train([r["text"] for r in sample], [r["toxic"] for r in sample], [counts[r["toxic"]] / found[r["toxic"]] for r in sample])


def _share(count: int) -> int:
    """Below this place stand about ``TRAIN_TEXTS`` of ``count`` evenly spread hash values, and rarely fewer."""
    return int(HASH_VALUES * min(1.0, 1.1 * TRAIN_TEXTS / max(1, count)))


def score_texts(df: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``df`` with a column ``score_col`` from 0 to 1, in place of one of that name.

    Every text is scored as a whole; null and empty texts get the score of a
    text without words.
    """
    rows = df.drop(score_col)
    packed = df.sparkSession.sparkContext.broadcast((model[0].tobytes(), model[1]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(*packed.value)
        for batch in batches:
            for start in range(0, batch.num_rows, GROUP_TEXTS):
                part = batch.slice(start, GROUP_TEXTS)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scorer.score(part.column(text_col)))], names=[*part.schema.names, score_col])

    return rows.mapInArrow(score, rows.withColumn(score_col, F.lit(0.0)).schema)


def held_out(id_col: str = "doc_id"):
    """True for the third of all identifiers whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of held-out documents."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(documents, load(spark, data_dir, "labels").filter(~held_out()))
    scored = score_texts(documents, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
