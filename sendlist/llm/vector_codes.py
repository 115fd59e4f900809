"""Product-quantised codes of embeddings in exact integer arithmetic.

Components become integers and vectors are cut into equal parts; a codebook
per part replaces each part by the number of its nearest entry. The distances
come from matrix products: integers are broken into limbs so small that every
sum inside a float64 product stays below 2^53, where float64 is exact, and the
products of limbs are put together in 64-bit integers. So codes, codebooks and
errors do not depend on the order of rows, on partitions or on the machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.llm.tables import load, stage
from sendlist.operators.sizing import bounded_count

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
LIMB_BITS = 20
# Sums of squared distances stay within 64 bits up to this size of a component.
LARGEST = 1 << 28
ROWS = 4096
# Labels up to this many are broadcast with their total error; more are joined by shuffle.
BROADCAST_LABELS = 1_000_000
# A label's total is repeated this often in a shuffled join, so that a label with very many rows spreads.
SALTS = 32


def _limbs(values: np.ndarray) -> list[np.ndarray]:
    """Limbs of ``LIMB_BITS`` bits, lowest first; the last one carries the sign."""
    limbs = []
    while len(values) and (values.max() >= 1 << LIMB_BITS or values.min() < -(1 << LIMB_BITS)):
        limbs.append((values & (1 << LIMB_BITS) - 1).astype(np.float64))
        values = values >> LIMB_BITS
    return [*limbs, values.astype(np.float64)]


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of 64-bit integers, modulo 2^64.

    A product of limbs sums one term of at most 2^40 per column, so up to 2^13
    columns are multiplied at once.
    """
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for first in range(0, left.shape[1], 1 << 13):
        columns = slice(first, first + (1 << 13))
        rights = _limbs(right[:, columns])
        for i, a in enumerate(_limbs(left[:, columns])):
            for j, b in enumerate(rights):
                if LIMB_BITS * (i + j) < 64:
                    total += (a @ b.T).astype(np.int64) << LIMB_BITS * (i + j)
    return total


def nearest(vectors: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of the nearest entries for every vector, and the squared distance to it."""
    away = (vectors**2).sum(axis=1)[:, None] - 2 * exact_product(vectors, codebook) + (codebook**2).sum(axis=1)
    entry = away.argmin(axis=1)
    return entry, away[np.arange(len(vectors)), entry]


def _integers(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and their components as integers."""
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy()
    fitting = np.flatnonzero(sizes == length)
    flat = column.take(pa.array(fitting)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    scaled = np.floor(flat.reshape(-1, length) * SCALE)
    usable = (np.abs(scaled) < LARGEST).all(axis=1)  # false for null, NaN and infinite components
    return fitting[usable], scaled[usable].astype(np.int64)


def _vectors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            rows, vectors = _integers(part.column("vector"), length)
            if len(rows):
                yield part.take(pa.array(rows)), vectors


def _first_vectors(rows: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The usable vectors with the smallest identifiers.

    Identifiers are ranked first, so the driver gets no more than ``entries`` vectors.
    """
    size = F.size("vector")
    usable = rows.filter(F.forall("vector", lambda x: F.coalesce(F.abs(F.floor(x.cast("double") * SCALE)) < LARGEST, F.lit(False)) & ~F.isnan(x)))
    usable = usable.filter((size > 0) & (size % parts == 0) & F.col("id").isNotNull())
    lengths = usable.orderBy("id").select("id", size.alias("size")).limit(1).collect()
    if not lengths:
        return np.zeros((0, parts), dtype=np.int64)
    length = lengths[0]["size"]
    ids = [r["id"] for r in usable.filter(size == length).select("id").orderBy("id").limit(entries).collect()]
    found = usable.filter((size == length) & F.col("id").isin(ids)).collect()
    vectors = sorted((r["id"], np.floor(np.array(r["vector"], dtype=np.float64) * SCALE).astype(np.int64).tolist()) for r in found)
    return np.array([v for _, v in vectors[:entries]], dtype=np.int64)


def fit_codebooks(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array by part, entry and position within the part.

    They start from the vectors with the smallest identifiers. Every round
    assigns all parts of the table and moves each entry to the mean of its
    parts, rounded down; entries without parts stay. Tasks add up their own
    parts, so the driver gets one sum per part and entry.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = _first_vectors(rows, parts, entries)
    books = np.stack(np.split(first, parts, axis=1))
    length = first.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
        for _, vectors in _vectors(batches, length):
            for part, (book, own) in enumerate(zip(books, np.split(vectors, parts, axis=1))):
                entry = nearest(own, book)[0]
                np.add.at(sums[part], entry, own)
                counts[part] += np.bincount(entry, minlength=len(book))
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "total"]
        )

    for _ in range(rounds if len(first) else 0):
        found = rows.filter("id IS NOT NULL").select("vector").mapInArrow(add_up, "part bigint, entry bigint, n bigint, total array<bigint>")
        total = F.array(*[F.sum(F.col("total")[i]) for i in range(books.shape[2])])
        moved = books.copy()
        for r in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), total.alias("total")).collect():
            moved[r["part"], r["entry"]] = np.array(r["total"], dtype=np.int64) // r["n"]
        books = moved
    return books


def encode_vectors(df: DataFrame, books: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``id_col, label_col, code, error``: two hex digits per part, and the squared distance to the entries named.

    Left out are rows without identifier, and vectors that are null, of
    another length than the codebooks, or hold a component that is null, not
    finite or beyond ``LARGEST`` after scaling.
    """
    rows = df.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).filter("id IS NOT NULL")
    length = books.shape[0] * books.shape[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in _vectors(batches, length):
            found = [nearest(own, book) for own, book in zip(np.split(vectors, len(books), axis=1), books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = np.sum([away for _, away in found], axis=0)
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], names=["id", "label", "code", "error"])

    kinds = [rows.schema[c].dataType.simpleString() for c in ("id", "label")]
    coded = rows.mapInArrow(encode, f"id {kinds[0]}, label {kinds[1]}, code string, error bigint") if books.size else rows.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")).limit(0)
    return coded.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error")


def with_label_error(coded: DataFrame, label_col: str = "label") -> DataFrame:
    """``coded`` with ``label_error``, the total error of all rows of the same label; nulls count as one label."""
    totals = coded.groupBy(F.col(label_col).alias("_label")).agg(F.sum("error").alias("label_error"))
    same = F.col(label_col).eqNullSafe(F.col("_label"))
    if bounded_count(totals, BROADCAST_LABELS) <= BROADCAST_LABELS:
        return coded.join(F.broadcast(totals), same).drop("_label")
    salted = totals.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    spread = coded.withColumn("_own", F.pmod(F.xxhash64("code", "error"), F.lit(SALTS)).cast("int"))
    return spread.join(salted, same & (F.col("_own") == F.col("_salt"))).drop("_label", "_own", "_salt")


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, and the error of its label."""
    vectors = load(spark, data_dir, "embeddings")
    books = fit_codebooks(vectors)
    coded = with_label_error(stage(encode_vectors(vectors, books), "vector-codes"))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
