"""Export checks: write an extract in the delivery format and inspect what was written."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from sendlist.jobs.audiences import green_age_complete
from sendlist.plans.runs import stage
from sendlist.session import new_work_dir, remove_tree
from sendlist.sources.delivery import read_delivery, write_delivery
from sendlist.sources.files import file_manifest

EXTRACT_SCHEMA = "email string, condition_field string"
# The round trip splits the extract into at least this many parts.
ROUNDTRIP_PARTS = 4


def export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the GREEN age-50 extract as several delivery parts and read every part back.

    The extract is staged once (its row count observed on that write); the
    part size is derived from the count so that more than one part is written
    at any data size, without repartitioning the data.
    """
    work = new_work_dir(spark, "roundtrip")
    staged_path = f"{work}/staged"
    rows = stage(green_age_complete(spark, data_dir), staged_path)
    folder = f"{work}/GREEN_COMPLETE"
    staged = spark.read.parquet(staged_path)
    write_delivery(staged, folder, max_records_per_file=max(1, math.ceil(rows / ROUNDTRIP_PARTS)), count_rows=False)
    remove_tree(spark, staged_path)
    return read_delivery(spark, folder, EXTRACT_SCHEMA)


def export_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the GREEN age-50 extract, then list each written part with its size and data rows."""
    folder = f"{new_work_dir(spark, 'export')}/GREEN_COMPLETE"
    write_delivery(green_age_complete(spark, data_dir), folder, count_rows=False)
    return file_manifest(spark, folder, EXTRACT_SCHEMA)
