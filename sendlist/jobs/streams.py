"""Streaming jobs: latest matching transactions and the status of running requests."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.functions.dates import cutoff_date
from sendlist.jobs.locations import ledger_store
from sendlist.schemas import CHANNEL_UPDATES
from sendlist.session import shared_folder
from sendlist.sources.tables import table_path, table_stream
from sendlist.streaming.latest import LatestMatchingTable, transaction_stream
from sendlist.streaming.runs import TIME_LIMIT, LiveRuns, record_timed_out, run_status

AS_OF = dt.date(2026, 6, 1)


def _own_folder(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """The place of a stream's state and progress, one per data folder."""
    return shared_folder(spark, f"{purpose}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}")


def transactions_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction feed as a stream; per e-mail keep the rows at its latest transaction at age 50 and over.

    State and progress stay under the session's shared folder, one place per
    data folder, so a restart reads only files that arrived since.
    """
    table = LatestMatchingTable(spark, _own_folder(spark, "latest-transactions", data_dir), F.col("dob") <= F.lit(cutoff_date(50, AS_OF)))
    for query in table.start(transaction_stream(spark, table_path(data_dir, "transactions"))):
        query.awaitTermination()
    return table.result()


def live_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the channel status log as a stream: each run's overall status, failed where it took over two hours.

    A restart reads only updates that arrived since. Runs that exceeded their
    time are recorded as failed in the ledger.
    """
    live = LiveRuns(spark, _own_folder(spark, "live-runs", data_dir))
    live.start(table_stream(spark, table_path(data_dir, "channel_updates"), CHANNEL_UPDATES)).awaitTermination()
    runs = run_status(live.states())
    record_timed_out(runs, ledger_store(spark))
    return runs


_ENDED = "status IN ('Completed', 'No Data Retrieved', 'Failed')"
LIVE_RUN_STATUS_SQL = (
    "WITH c AS (SELECT request_id, run_no, channel, min(updated_at) AS first_at, "
    "last(status ORDER BY updated_at NULLS FIRST, update_id NULLS FIRST) FILTER (status IS NOT NULL) AS status "
    "FROM channel_updates GROUP BY ALL), "
    f"r AS (SELECT request_id, run_no, min(first_at) AS started_at, bool_and(coalesce({_ENDED}, false)) AS ended, "
    "bool_or(coalesce(status = 'Failed', false)) AS failed FROM c GROUP BY ALL), "
    f"t AS (SELECT *, NOT ended AND coalesce((SELECT max(updated_at) FROM channel_updates) >= started_at + INTERVAL {TIME_LIMIT} SECOND, false) AS timed_out FROM r) "
    "SELECT request_id, run_no, CASE WHEN timed_out OR failed THEN 'failed' WHEN NOT ended THEN 'inprogress' ELSE 'completed' END AS status, "
    "timed_out, started_at FROM t"
)
