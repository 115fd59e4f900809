"""Where named jobs deliver files and keep their ledger.

``spark.sendlist.outputRoot`` and ``spark.sendlist.ledgerRoot`` name the
folders; without them both are fixed folders under the shared root named by
``spark.checkpoint.dir``, so a rerun of a request writes over its earlier
deliverables and appends to the same ledger.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from sendlist.session import shared_folder
from sendlist.sources.ledger import LedgerStore
from sendlist.sources.manifests import ManifestStore


def output_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sendlist.outputRoot", None) or shared_folder(spark, "deliveries")


def ledger_store(spark: SparkSession) -> LedgerStore:
    return LedgerStore(spark, spark.conf.get("spark.sendlist.ledgerRoot", None) or shared_folder(spark, "ledger"))


def manifest_store(spark: SparkSession) -> ManifestStore:
    return ManifestStore(spark, ledger_store(spark).root)
