"""Intake of the ZIP lists that requests bring along."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.jobs.ledger import NORMALIZE_REQUESTS_SQL
from sendlist.jobs.locations import ledger_store
from sendlist.operators.zips import MAX_ZIP_LENGTH
from sendlist.plans.ledger import normalize_requests
from sendlist.sources.ledger import next_seq
from sendlist.sources.tables import Tables


def zip_upload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, lines, blank, too_long, kept, codes, status) of every ZIP request's uploaded list.

    Rejected lines are set aside with their reason and the distinct codes are
    stored by request, both under ``uploads`` in the ledger folder. A request
    without a usable code is FAILED, any other READY.
    """
    tables = Tables(spark, data_dir)
    requests = normalize_requests(tables.requests).filter(F.col("criteria_type") == "zips").select("id")
    code = F.col("zip_code")
    reason = F.when(code.isNull() | (F.trim(code) == ""), "blank").when(F.char_length(code) > MAX_ZIP_LENGTH, "too_long")
    lines = tables.zip_uploads.join(requests, F.col("request_id") == F.col("id"), "left_semi").withColumn("reason", reason)

    folder = f"{ledger_store(spark).root}/uploads/run-{next_seq()}"
    lines.filter("reason IS NOT NULL").write.parquet(f"{folder}/quarantine")
    kept = lines.filter("reason IS NULL").groupBy("request_id", "zip_code").agg(F.count("*").alias("lines"))
    kept.write.parquet(f"{folder}/codes")

    rejected = spark.read.schema("request_id bigint, reason string").parquet(f"{folder}/quarantine").groupBy("request_id").agg(
        F.count_if(F.col("reason") == "blank").alias("blank"), F.count_if(F.col("reason") == "too_long").alias("too_long")
    )
    codes = spark.read.schema("request_id bigint, lines bigint").parquet(f"{folder}/codes").groupBy("request_id").agg(
        F.sum("lines").alias("kept"), F.count("*").alias("codes")
    )
    counted = requests.withColumnRenamed("id", "request_id").join(rejected, "request_id", "left").join(codes, "request_id", "left").na.fill(0)
    return counted.select(
        F.col("request_id").alias("id"),
        (F.col("blank") + F.col("too_long") + F.col("kept")).alias("lines"),
        "blank",
        "too_long",
        "kept",
        "codes",
        F.when(F.col("codes") > 0, "READY").otherwise("FAILED").alias("status"),
    )


ZIP_UPLOAD_INTAKE_SQL = (
    "SELECT r.id, count(u.request_id) AS lines, count(*) FILTER (kind = 'blank') AS blank, count(*) FILTER (kind = 'long') AS too_long, "
    "count(*) FILTER (kind = 'kept') AS kept, count(DISTINCT zip_code) FILTER (kind = 'kept') AS codes, "
    "CASE WHEN count(*) FILTER (kind = 'kept') > 0 THEN 'READY' ELSE 'FAILED' END AS status "
    f"FROM ({NORMALIZE_REQUESTS_SQL}) r LEFT JOIN (SELECT *, CASE WHEN zip_code IS NULL OR trim(zip_code) = '' THEN 'blank' "
    "WHEN length(zip_code) > 10 THEN 'long' ELSE 'kept' END AS kind FROM zip_uploads) u ON u.request_id = r.id "
    "WHERE r.criteria_type = 'zips' GROUP BY r.id"
)
