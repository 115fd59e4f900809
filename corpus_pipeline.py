"""The corpus pipeline: from raw documents to training batches.

Each stage reads what the stage before it wrote. ``run`` applies them to the
documents of a folder of tables:

1. toxicity: drop documents that the classifier rejects
2. exact_dedup: keep one document of each text
3. near_dedup: keep one document of each group of near copies
4. repeats: cut passages that an earlier document already holds
5. packing: batches of documents with similar numbers of tokens
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.llm import exact_dedup, packing, repeats, shingles, toxicity
from sendlist.llm.tables import load, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold; learns from the documents with known labels."""
    model = toxicity.fit(docs, load(spark, sf_dir, "labels").filter(~toxicity.held_out()))
    score = "_".join(["toxicity", *docs.columns])  # a name that no column bears
    return toxicity.score_texts(docs, model, score_col=score).filter(F.col(score) < toxicity.THRESHOLD).drop(score)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text that is equal but for white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    groups = shingles.near_groups(docs).select(F.col("doc_id").alias("near_id"), "class_id")
    copies = groups.filter("near_id != class_id").select(F.col("near_id").alias("doc_id"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that a document with a smaller identifier holds."""
    return repeats.remove_repeats(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining document with its training batch."""
    return packing.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("repeats", cut_repeats),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
