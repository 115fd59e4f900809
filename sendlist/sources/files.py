"""Inspecting delivered files: cleaned list lines and per-file manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendlist.sources.delivery import NULL_LINE, read_delivery


def clean_lines(spark: SparkSession, path: str, header_names: tuple[str, ...] = ("email", "md5hash")) -> DataFrame:
    """Cleaned lines of one-column list files under ``path`` (gzip is decompressed on read).

    Each line loses every double quote and its outer white space; lines empty
    after that, header lines and marks of NULL are dropped. Equal lines stay separate.
    """
    text = spark.read.text(path)
    line = F.trim(F.regexp_replace(F.col("value"), r'"', ""), F.lit(" \t\r\n\f\u000b"))
    cleaned = text.select(line.alias("line"))
    return cleaned.filter((F.col("line") != F.lit("")) & ~F.col("line").isin(*header_names, NULL_LINE))


def file_listing(spark: SparkSession, path: str, glob: str = "*.gz") -> DataFrame:
    """(uri, path, name, size_bytes, modified_at) for files under ``path``; contents are not read."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .select(F.col("_metadata.file_path").alias("uri"), "path", "length", "modificationTime")
    )
    return listing.select(
        F.col("uri"),
        F.col("path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def file_manifest(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """(name, path, size_bytes, data_rows) per delivery part under ``path``.

    Rows are counted by the delivery reader, so headers are never counted and
    a quoted value spanning lines is one row; files with no rows report 0.
    """
    rows = (
        read_delivery(spark, path, schema)
        .select(F.col("_metadata.file_path").alias("uri"))
        .groupBy("uri")
        .agg(F.count(F.lit(1)).alias("data_rows"))
    )
    files = file_listing(spark, path)
    joined = files.join(rows, "uri", "left")
    return joined.select(
        "name", "path", "size_bytes", F.coalesce(F.col("data_rows"), F.lit(0)).cast("long").alias("data_rows")
    )


def list_manifest(spark: SparkSession, path: str, schema: T.StructType | str, key: str | None = None) -> DataFrame:
    """``key, rows, bytes, path`` per delivered list under ``path``, however many files each has.

    ``key`` is the column by which the lists are split into sub-folders; it is
    NULL where ``path`` holds one list. A folder without files has no rows.
    """
    name = F.col(key) if key else F.lit(None).cast("string")
    rows = read_delivery(spark, path, schema).groupBy(F.col("_metadata.file_path").alias("uri")).agg(F.count("*").alias("rows"), F.first(name).alias("key"))
    files = file_listing(spark, path).withColumn("folder", F.regexp_extract("path", "^(.*)/[^/]*$", 1))
    lists = files.join(rows, "uri", "left").groupBy("folder").agg(F.first("key", ignorenulls=True).alias("key"), F.sum("rows").alias("rows"), F.sum("size_bytes").alias("bytes"))
    return lists.select("key", F.coalesce("rows", F.lit(0)).alias("rows"), "bytes", F.col("folder").alias("path"))
