"""Exact duplicates by content sort.

Sampled splitters range-partition the rows by their normalised text, an
external sort inside each partition places equal texts next to each other,
and comparing each text with its neighbour finds the groups. The identifier
is the last sort key, so a text with very many copies spreads over several
partitions; runs that continue across a partition boundary are joined
afterwards from one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.llm.tables import load, stage

# Characters of the normalised text that lead the sort key. Splitters are
# sampled on the driver, so they hold this much text and a digest, never whole texts.
PREFIX_CHARS = 64


def normalised(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the sorted texts by the number of the run of equal texts each row belongs to."""
    part, run, last = TaskContext.get().partitionId(), -1, None
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("text")
        opens = texts[0].as_py() != last
        starts = pa.concat_arrays([pa.array([opens]), pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1))])
        runs = pc.add(pc.cumulative_sum(starts.cast(pa.int64())), run)
        run, last = runs[-1].as_py(), texts[-1].as_py()
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("digest"), pa.array([part] * len(texts), pa.int32()), runs, starts],
            names=["row", "digest", "part", "run", "starts"],
        )


def _sorted_runs(df: DataFrame, id_col: str, text_col: str, carried: list[str]) -> DataFrame:
    text = normalised(F.col(text_col))
    keyed = df.select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"),
        F.col(id_col).alias("id"),
        text.alias("text"),
        F.substring(text, 1, PREFIX_CHARS).alias("prefix"),
        F.sha2(text, 256).alias("digest"),
    )
    order = ["prefix", "digest", F.asc_nulls_last("id")]
    row = keyed.schema["row"].dataType.simpleString()
    return (
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("row", "digest", "text")
        .mapInArrow(_number_runs, f"row {row}, digest string, part int, run bigint, starts boolean")
    )


def _boundaries(runs: DataFrame) -> DataFrame:
    """Per partition: the number to add to its runs, and whether its first run continues the one before.

    The driver sees one row per partition.
    """
    ends = (
        runs.filter("starts")
        .groupBy("part")
        .agg(F.min_by("digest", "run").alias("first"), F.max_by("digest", "run").alias("last"), F.max("run").alias("runs"))
        .orderBy("part")
        .collect()
    )
    rows, total, last = [], 0, None
    for end in ends:
        continues = end["first"] == last
        rows.append((end["part"], total - continues, continues))
        total += end["runs"] + 1 - continues
        last = end["last"]
    return F.broadcast(runs.sparkSession.createDataFrame(rows, "part int, shift bigint, continues boolean"))


def mark_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their normalised forms are. The row with the smallest
    identifier of each group is kept. A null identifier ranks last; of rows
    that repeat an identifier and a text exactly one is kept. Null and empty
    texts form one group. An empty table gives an empty result.
    """
    ids = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    runs = stage(_sorted_runs(ids, "id", "body", ["id"]).select(F.col("row.id").alias("id"), "digest", "part", "run", "starts"), "content-sort")
    rows = runs.join(_boundaries(runs), "part").select(
        "id", "digest", "part", "run", (F.col("run") + F.col("shift")).alias("group"), (F.col("starts") & ~(F.col("continues") & (F.col("run") == 0))).alias("kept")
    )
    # Joined by partition and run, a text with very many copies stays spread over the partitions it was sorted into.
    parts = rows.groupBy("part", "run").agg(F.min("id").alias("first"), F.count("*").alias("n"), F.first("group").alias("group"))
    groups = parts.groupBy("group").agg(F.min("first").alias("keep_id"), F.sum("n").alias("group_size")).filter("group_size > 1")
    repeated = parts.join(groups, "group").select("part", "run", "keep_id", "group_size")
    return rows.join(repeated, ["part", "run"], "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "kept",
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that ``mark_copies`` keeps, with all their columns."""
    runs = stage(_sorted_runs(df, id_col, text_col, df.columns).filter("starts"), "content-sort")
    return runs.join(_boundaries(runs), "part").filter("NOT (continues AND run = 0)").select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, over the whole table."""
    return mark_copies(load(spark, data_dir, "documents"))
