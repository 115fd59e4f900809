"""Delivery manifests kept with the ledger: encode, store, decode, reconcile, summarise."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.plans import manifests as M
from sendlist.session import shared_folder
from sendlist.sources.manifests import ManifestStore
from sendlist.sources.tables import Tables

FILEDETAILS_SCHEMA = (
    "requestid string, requestname string, filespath string, jsondata string, created_at timestamp_ntz, updated_at timestamp_ntz"
)


def filedetails_rows(requests: DataFrame) -> DataFrame:
    """One manifest row per request in the stored layout (keyed by the id as text)."""
    encoded = M.encode_manifests(requests)
    return requests.select("id", "request_name", "output_dir", "created_at").join(encoded, "id").select(
        F.col("id").cast("string").alias("requestid"),
        F.col("request_name").alias("requestname"),
        F.col("output_dir").alias("filespath"),
        "jsondata",
        "created_at",
        F.col("created_at").alias("updated_at"),
    )


def store_manifests(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Upsert manifest rows into the snapshot under ``folder`` and return the new snapshot.

    Each upsert writes a new snapshot folder and reads it back; the previous
    snapshot is only read, never overwritten.
    """
    snapshot = f"{folder.rstrip('/')}/snapshot-{uuid.uuid4().hex[:12]}"
    rows.write.mode("error").parquet(snapshot)
    return spark.read.schema(FILEDETAILS_SCHEMA).parquet(snapshot)


def recorded_manifests(spark: SparkSession, data_dir: str) -> ManifestStore:
    """The stored manifests of the files that the ledger in ``data_dir`` records; one place per data folder, kept between runs."""
    return ManifestStore(spark, shared_folder(spark, f"recorded/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"))


def manifest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's delivered files, stored as a JSON manifest and decoded back into rows.

    A later run stores new versions; every manifest keeps its first creation time.
    """
    requests, store = Tables(spark, data_dir).requests, recorded_manifests(spark, data_dir)
    rows = M.encode_manifests(requests).join(requests.select("id", "request_name", "output_dir"), "id")
    store.append_texts(rows.select(F.col("id").alias("request_id"), "request_name", F.col("output_dir").alias("folder"), "jsondata"))
    known = store.current().join(requests.select(F.col("id").alias("request_id")), "request_id", "left_semi")
    return M.decode_manifests(known, key="request_id").select(F.col("request_id").alias("id"), "filename", "channel", "path", "row_count")


def _entries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    requests = Tables(spark, data_dir).requests
    return requests, M.decode_manifests(M.encode_manifests(requests))


def reconcile_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger channel statuses after folding in each request's delivery manifest."""
    requests, entries = _entries(spark, data_dir)
    return M.reconcile_manifest(requests, entries)


def manifest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One notification line per delivered file."""
    _, entries = _entries(spark, data_dir)
    return M.manifest_summary(entries)


MANIFEST_ENTRIES_SQL = " UNION ALL ".join(
    f"SELECT id, {c}_filename AS filename, '{c.upper()}' AS channel, {c}_filepath AS path, {c}_filesize AS row_count "
    f"FROM requests WHERE {c}_filename IS NOT NULL"
    for c in ("green", "blue", "arcamax", "orange", "apptness")
)

_RECONCILE_UNION = " UNION ALL ".join(
    f"SELECT id, request_type, output_dir, '{c.upper()}' AS channel, {c}_status AS status, {c}_filename AS filename, "
    f"{c}_filepath AS filepath, {c}_filesize AS filesize FROM requests"
    for c in ("green", "blue", "arcamax", "orange", "apptness")
)
RECONCILE_MANIFEST_SQL = (
    "SELECT id, channel, CASE WHEN upd THEN 'Completed' ELSE status END AS status, filesize AS row_count, "
    "CASE WHEN upd THEN coalesce(filepath, output_dir || '/' || channel || "
    "CASE WHEN request_type = 'Doordash' THEN '_COMPLETE' ELSE '_FINAL' END) ELSE filepath END AS path "
    "FROM (SELECT *, filename IS NOT NULL AND (status IS NULL OR status <> 'NOT_SELECTED') AS upd "
    f"FROM ({_RECONCILE_UNION}))"
)
