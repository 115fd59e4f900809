"""Status of every request run, from a stream of channel updates.

Spark's streaming state holds one row per channel of a run: its newest status
and the times of its first and last update. These only ever move one way, so
arrival order, late rows and repeated writes do not matter: each batch writes
the rows that changed, and a reader takes the newest of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sendlist.plans.ledger import COMPLETED_STATUS, FAILED_STATUS, NO_DATA_STATUS
from sendlist.sources.ledger import LedgerStore

RUN = ("request_id", "run_no")
CHANNEL_STATES = (
    "request_id bigint, run_no int, channel string, state struct<at: timestamp_ntz, id: bigint, status: string>, "
    "first_at timestamp_ntz, last_at timestamp_ntz"
)
# A run that has not ended after this many seconds has failed.
TIME_LIMIT = 7_200


def run_status(states: DataFrame, time_limit: int = TIME_LIMIT) -> DataFrame:
    """``request_id, run_no, status, timed_out, started_at`` from the newest state of every channel.

    The newest update of all runs tells the time. A channel whose updates
    never named a status has not ended.
    """
    status = F.col("state.status")
    ended = F.coalesce(status.isin(COMPLETED_STATUS, NO_DATA_STATUS, FAILED_STATUS), F.lit(False))
    runs = states.groupBy(*RUN).agg(
        F.min("first_at").alias("started_at"), F.bool_and(ended).alias("ended"), F.bool_or(F.coalesce(status == FAILED_STATUS, F.lit(False))).alias("failed")
    )
    late = F.timestamp_diff("SECOND", F.col("started_at"), F.col("now")) >= time_limit
    runs = runs.crossJoin(F.broadcast(states.agg(F.max("last_at").alias("now"))))  # one row
    runs = runs.withColumn("timed_out", ~F.col("ended") & F.coalesce(late, F.lit(False)))
    word = F.when(F.col("timed_out") | F.col("failed"), "failed").when(~F.col("ended"), "inprogress").otherwise("completed")
    return runs.select(*RUN, word.alias("status"), "timed_out", "started_at")


class LiveRuns:
    """The state of every channel of every run, kept under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _write(self, changed: DataFrame, batch_id: int) -> None:
        # A batch that runs again after a failure replaces its own rows.
        changed.write.mode("overwrite").parquet(f"{self.folder}/states/batch={batch_id}")

    def start(self, updates: DataFrame, *, processing_time: str | None = None) -> StreamingQuery:
        """Follow the updates: those that are there now, or for good if ``processing_time`` sets a pace."""
        named = F.when(F.col("status").isNotNull(), F.struct(F.col("updated_at").alias("at"), F.col("update_id").alias("id"), "status"))
        states = updates.groupBy(*RUN, "channel").agg(
            F.max(named).alias("state"), F.min("updated_at").alias("first_at"), F.max("updated_at").alias("last_at")
        )
        writer = states.writeStream.outputMode("update").foreachBatch(self._write).option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()

    def states(self) -> DataFrame:
        """The newest state of every channel; needs a finished batch."""
        written = self.spark.read.schema(CHANNEL_STATES).option("recursiveFileLookup", True).parquet(f"{self.folder}/states")
        return written.groupBy(*RUN, "channel").agg(F.max("state").alias("state"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def record_timed_out(runs: DataFrame, ledger: LedgerStore) -> None:
    """Record the runs that exceeded their time as failed requests in the ledger, each run once."""
    reason = F.format_string("run %d timed out", "run_no")
    late = runs.filter("timed_out AND request_id IS NOT NULL").select("request_id", F.lit("failed").alias("overall_status"), reason.alias("error"))
    if ledger.committed(ledger.request_path, "day-*/update-*"):
        late = late.join(ledger.request_runs().select("request_id", "error"), ["request_id", "error"], "left_anti")
    ledger.append_requests(late)
