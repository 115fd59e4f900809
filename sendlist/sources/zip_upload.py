"""Uploaded ZIP lists: a one-column CSV whose first line is a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_zip_upload(spark: SparkSession, path: str, *, header: bool = True, split_commas: bool = False) -> DataFrame:
    """Raw entries of an uploaded list as ``zip_code`` (clean them with ``clean_zip_list``).

    By default the first line of each file is a header and each line holds one
    optionally quoted entry; lines with more than one field are skipped. With
    ``split_commas`` every comma-separated item of a line is an entry.
    """
    if split_commas:
        lines = spark.read.option("header", header).schema("line string").option("sep", "\u0001").csv(path)
        items = lines.select(F.explode(F.split(F.col("line"), ",")).alias("item"))
        return items.select(F.regexp_replace(F.col("item"), r'^"|"$', "").alias("zip_code"))
    return (
        spark.read.schema("zip_code string")
        .option("header", header)
        .option("mode", "DROPMALFORMED")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
