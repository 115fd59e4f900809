"""Training batches from optimal length buckets.

A sequence is padded to the upper bound of its length bucket. The bucket
bounds come from the histogram of all lengths: dynamic programming finds the
bounds with the least padding. Inside each bucket, sequences fill batches up
to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sendlist.llm.byte_bpe import count_tokens, load_ranks
from sendlist.llm.tables import load, stage

BUCKETS = 16
BATCH_TOKENS = 65_536
# Lengths up to this one have a histogram bin each; longer ones share bins
# whose width is at most 1/256 of the length. That keeps the histogram, which
# the driver reads, under 15,000 rows for texts of any length.
EXACT_LENGTHS = 4_096
# Sequences of a bucket are numbered inside splits of about this many rows, so
# that no bucket has to be sorted in one task.
SPLIT_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null and empty texts."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("bigint")


def _bin(length: Column) -> Column:
    """The smallest histogram length that holds ``length``."""
    width = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))) - 8).cast("bigint")
    return F.when(length <= EXACT_LENGTHS, length).otherwise(F.ceil(length / width) * width).cast("bigint")


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that pad the histogram least.

    ``lengths`` ascend. ``best[j]`` is the least total of padded tokens for the
    first ``j`` lengths; each pass allows one bucket more. Splits move right
    with ``j``, so a pass halves the range of splits at each middle.
    """
    n = len(lengths)
    if not n:
        return []
    before = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    best = np.concatenate([[0.0], before[1:] * lengths])
    splits = []
    for _ in range(min(buckets, n) - 1):
        new, cut = np.zeros(n + 1), np.zeros(n + 1, dtype=np.int64)
        todo = [(1, n, 0, n - 1)]
        while todo:
            low, high, first, last = todo.pop()
            if low > high:
                continue
            j = (low + high) // 2
            i = np.arange(first, min(last, j - 1) + 1)
            costs = best[i] + (before[j] - before[i]) * lengths[j - 1]
            at = int(np.argmin(costs))
            new[j], cut[j] = costs[at], i[at]
            todo += [(low, j - 1, first, int(i[at])), (j + 1, high, int(i[at]), last)]
        best = new
        splits.append(cut)
    bounds, j = [], n
    for cut in reversed(splits):
        bounds.append(int(lengths[j - 1]))
        j = int(cut[j])
        if not j:
            return bounds[::-1]
    return [int(lengths[j - 1]), *bounds[::-1]]


def pack(df: DataFrame, length: Column, id_col: str = "doc_id", buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """``df`` with ``n_tokens, bucket_length, batch_id, slot`` for every row.

    ``bucket_length`` is the padded length of the row's batch and
    ``batch_id`` names the batch; a batch never exceeds ``batch_tokens`` padded
    tokens unless it holds a single longer sequence. Null lengths count as 0,
    and sequences of length 0 take a place but no tokens. Columns of ``df``
    that bear one of the new names are replaced. An empty table gives an
    empty result.
    """
    new = ["n_tokens", "bucket_length", "batch_id", "slot"]
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in new]).alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(length, F.lit(0)).cast("bigint").alias("n_tokens"),
    )
    histogram = rows.groupBy(_bin(F.col("n_tokens")).alias("length")).count().orderBy("length").collect()
    lengths = np.array([r["length"] for r in histogram], dtype=np.int64)
    counts = np.array([r["count"] for r in histogram], dtype=np.int64)
    bounds = best_bounds(lengths, counts, buckets) or [0]
    at = np.searchsorted(bounds, lengths)
    sizes = np.bincount(at, weights=counts, minlength=len(bounds)) if len(lengths) else np.zeros(1)
    room = [max(1, batch_tokens // max(1, b)) for b in bounds]
    splits = [max(1, round(n / max(SPLIT_ROWS, 20 * r))) for n, r in zip(sizes, room)]

    def of_bucket(values: list[int]) -> Column:
        return F.element_at(F.array(*[F.lit(int(v)).cast("bigint") for v in values]), F.col("bucket"))

    bucket = F.lit(1)
    for bound in bounds[:-1]:
        bucket = bucket + (_bin(F.col("n_tokens")) > bound).cast("int")
    placed = rows.withColumn("bucket", bucket).withColumn("split", F.pmod(F.xxhash64("id", "n_tokens"), of_bucket(splits)))
    place = F.row_number().over(Window.partitionBy("bucket", "split").orderBy("n_tokens", "id")) - 1
    return placed.withColumn("place", place).select(
        "row.*",
        "n_tokens",
        of_bucket(bounds).alias("bucket_length"),
        F.concat_ws("-", F.col("bucket"), F.col("split"), F.floor(F.col("place") / of_bucket(room))).alias("batch_id"),
        F.pmod(F.col("place"), of_bucket(room)).alias("slot"),
    )


def pack_texts(df: DataFrame) -> DataFrame:
    """``pack`` for rows with ``doc_id`` and ``text``, by each text's number of byte-level BPE tokens.

    The counted rows are written once, as packing reads them twice.
    """
    return pack(stage(count_tokens(df, load_ranks(df.sparkSession)), "token-counts"), F.col("n_tokens"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch and slot of every document, by its number of tokens."""
    documents = load(spark, data_dir, "documents").select("doc_id", "text")
    counted = stage(count_tokens(documents, load_ranks(spark)).drop("text"), "token-counts")
    return pack(counted, F.col("n_tokens"))
