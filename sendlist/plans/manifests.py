"""Delivery manifests: which files a run delivered, and folding them back into the ledger.

A manifest is one JSON array per request, one object per delivered file
(``filename``, ``channel``, ``path``, ``row_count``). Manifests are stored
as text, upserted by request id, and decoded back into rows when the ledger
is reconciled with what was actually delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sendlist.functions.channels import MERGED_REQUEST_TYPE, channel_from_file
from sendlist.functions.display import format_size
from sendlist.plans.ledger import NOT_SELECTED, channel_long
from sendlist.schemas import CHANNEL_FIELDS, CHANNELS, MANIFEST_ENTRY

MANIFEST_ARRAY = T.ArrayType(MANIFEST_ENTRY)


def encode_manifests(requests: DataFrame) -> DataFrame:
    """(id, jsondata): each request's recorded files as a JSON array; NULL when it has none."""
    entries = F.array(
        *[
            F.struct(
                F.col(f"{c.lower()}_filename").alias("filename"),
                F.lit(c).alias("channel"),
                F.col(f"{c.lower()}_filepath").alias("path"),
                F.col(f"{c.lower()}_filesize").alias("row_count"),
            )
            for c in CHANNELS
        ]
    )
    files = F.filter(entries, lambda e: e["filename"].isNotNull())
    return requests.select("id", F.when(F.size(files) > 0, F.to_json(files)).alias("jsondata"))


def decode_manifests(manifests: DataFrame, text_col: str = "jsondata", key: str = "id", keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, position, filename, channel, path, row_count) and ``keep``: one row per entry; NULL, empty or unreadable text gives none."""
    parsed = F.from_json(F.col(text_col), MANIFEST_ARRAY, {"mode": "PERMISSIVE"})
    return manifests.select(key, *keep, F.posexplode(parsed).alias("position", "entry")).select(
        key, "position", "entry.filename", "entry.channel", "entry.path", "entry.row_count", *keep
    )


def upsert_manifests(current: DataFrame, updates: DataFrame, key: str = "requestid") -> DataFrame:
    """A new snapshot: updates insert or replace by key, each key keeps its first ``created_at``.

    Both sides have (key, requestname, filespath, jsondata, created_at,
    updated_at). Written as a full outer join into a new snapshot, so the
    snapshot being read is never overwritten in place.
    """
    values = ["requestname", "filespath", "jsondata"]
    times = ["created_at", "updated_at"]
    old = current.select(key, *[F.col(c).alias(f"_old_{c}") for c in values + times])
    new = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in values + times], F.lit(True).alias("_in_new"))
    joined = old.join(new, key, "full")
    has_new = F.col("_in_new").isNotNull()
    return joined.select(
        key,
        *[F.when(has_new, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c) for c in values],
        F.coalesce(F.col("_old_created_at"), F.col("_new_created_at")).alias("created_at"),
        F.when(has_new, F.coalesce(F.col("_new_updated_at"), F.col("_new_created_at")))
        .otherwise(F.col("_old_updated_at"))
        .alias("updated_at"),
    )


def reconcile_manifest(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """(id, channel, status, row_count, path) after folding a manifest into the ledger.

    Each entry names its channel, or the channel is inferred from its file
    name; entries for unknown channels are ignored. A channel marked
    NOT_SELECTED is never changed. Otherwise the last entry per channel (by
    position in the manifest) marks it Completed with that entry's count and
    path; a missing path defaults to the channel's delivery folder, ending
    ``_COMPLETE`` for merged requests and ``_FINAL`` otherwise.
    """
    named = F.upper(F.trim(F.col("channel")))
    channel = F.when(named.isin(*CHANNELS), named).otherwise(channel_from_file(F.col("filename")))
    known = entries.select("id", "position", "filename", "path", "row_count", channel.alias("channel")).filter(
        F.col("channel").isNotNull()
    )
    last = known.groupBy("id", "channel").agg(
        F.max_by(F.struct("path", "row_count", "filename"), F.col("position")).alias("_last")
    )
    long = channel_long(requests, tuple(f for f, _ in CHANNEL_FIELDS), keep=("id", "request_type", "output_dir"))
    joined = long.join(last, ["id", "channel"], "left")
    suffix = F.when(F.col("request_type") == F.lit(MERGED_REQUEST_TYPE), F.lit("_COMPLETE")).otherwise(F.lit("_FINAL"))
    default_path = F.concat(F.col("output_dir"), F.lit("/"), F.col("channel"), suffix)
    update = F.col("_last").isNotNull() & (F.col("status").isNull() | (F.col("status") != F.lit(NOT_SELECTED)))
    return joined.select(
        "id",
        "channel",
        F.when(update, F.lit("Completed")).otherwise(F.col("status")).alias("status"),
        F.when(update, F.col("_last.row_count")).otherwise(F.col("filesize")).alias("row_count"),
        F.when(update, F.coalesce(F.col("_last.path"), default_path)).otherwise(F.col("filepath")).alias("path"),
    )


def manifest_summary(entries: DataFrame) -> DataFrame:
    """(id, channel, filename, line): one notification line per delivered file.

    The line carries the channel tag, the row count with thousands separators
    and the recorded size in human-readable form.
    """
    tag = F.when(F.col("channel").isNotNull(), F.concat(F.lit("["), F.col("channel"), F.lit("] "))).otherwise(F.lit(""))
    rows = F.format_number(F.coalesce(F.col("row_count"), F.lit(0)).cast("long"), 0)
    line = F.concat(tag, F.coalesce(F.col("filename"), F.lit("")), F.lit(" - rows: "), rows, F.lit(", size: "), format_size(F.col("row_count")))
    return entries.select("id", "channel", "filename", line.alias("line"))


MANIFEST_LINE = T.StructType([
    *MANIFEST_ENTRY.fields, T.StructField("position", T.IntegerType()), T.StructField("request_id", T.LongType()), T.StructField("written_at", T.TimestampNTZType())
])


def write_manifests(manifests: DataFrame, folder: str, key: str = "id", written_at: Column | None = None) -> None:
    """Append the manifests' entries as JSON lines to one table for all requests, partitioned by the day they were written.

    ``written_at`` is the time of each manifest, now by default. Files follow
    the amount of data, not the number of requests.
    """
    time = F.localtimestamp() if written_at is None else written_at
    stamped = manifests.select(F.col(key).cast("bigint").alias("request_id"), "jsondata", time.cast("timestamp_ntz").alias("written_at"))
    entries = decode_manifests(stamped, key="request_id", keep=("written_at",))
    entries.withColumn("day", F.to_date("written_at")).hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").json(folder)


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries written by :func:`write_manifests`; unreadable lines are skipped, a missing folder is an error."""
    reader = spark.read.schema(MANIFEST_LINE).option("mode", "DROPMALFORMED").option("recursiveFileLookup", True)
    return reader.json(folder).filter("request_id IS NOT NULL")


def latest_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """(request_id, path, modified_at): the file that holds each request's newest manifest, by the time in its lines.

    Ties in time go to the greater path.
    """
    lines = read_manifests(spark, folder).select("request_id", F.col("_metadata.file_path").alias("path"), F.col("written_at").alias("modified_at"))
    newest = lines.groupBy("request_id").agg(F.max(F.struct("modified_at", "path")).alias("newest"))
    return newest.select("request_id", "newest.path", "newest.modified_at")
