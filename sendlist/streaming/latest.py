"""Latest matching transactions of a stream.

The result equals the batch answer - every row at each e-mail's latest
matching time, ties and non-matching tied rows included - whatever the arrival
order, batch sizes or restarts. A row that does not match may still belong to
it, as a matching one of the same instant can arrive later. So two streaming
queries read the source:

* one appends all rows that have an e-mail and a time to a plain Parquet table;
* one holds each e-mail's latest matching time in Spark's streaming state,
  which a hot e-mail enters pre-aggregated, and writes the times that changed.

Readers join the two on e-mail and time. Spark's checkpoints record what each
query has done, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sendlist.operators.latest import EMAIL, TIME
from sendlist.schemas import TRANSACTIONS
from sendlist.sources.tables import table_stream

TIMES = f"{EMAIL} string, latest_at timestamp_ntz"


class LatestMatchingTable:
    """The rows at each e-mail's latest transaction that meets ``predicate``, kept under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, predicate: Column):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.predicate = predicate

    def _write_times(self, changed: DataFrame, batch_id: int) -> None:
        # A batch that runs again after a failure replaces its own times.
        changed.write.mode("overwrite").parquet(f"{self.folder}/times/batch={batch_id}")

    def start(self, source: DataFrame, *, processing_time: str | None = None) -> list[StreamingQuery]:
        """Start both queries: over what is there now, or for good if ``processing_time`` sets a pace."""
        keyed = source.select(*TRANSACTIONS.fieldNames()).filter(F.col(EMAIL).isNotNull() & F.col(TIME).isNotNull())
        times = keyed.filter(self.predicate).groupBy(EMAIL).agg(F.max(TIME).alias("latest_at"))

        def run(writer: DataStreamWriter, name: str) -> StreamingQuery:
            writer = writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()

        return [
            run(keyed.writeStream.format("parquet").option("path", f"{self.folder}/rows"), "rows"),
            run(times.writeStream.outputMode("update").foreachBatch(self._write_times), "times"),
        ]

    def result(self) -> DataFrame:
        """The current result; needs a finished batch of both queries."""
        rows = self.spark.read.schema(TRANSACTIONS).parquet(f"{self.folder}/rows")
        written = self.spark.read.schema(TIMES).option("recursiveFileLookup", True).parquet(f"{self.folder}/times")
        latest = written.groupBy(F.col(EMAIL).alias("_email")).agg(F.max("latest_at").alias("_at"))
        return rows.join(latest, (F.col(EMAIL) == F.col("_email")) & (F.col(TIME) == F.col("_at")), "left_semi")


def transaction_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The transactions in the Parquet file ``path``, or in files that arrive in the folder ``path``, as a stream."""
    return table_stream(spark, path, TRANSACTIONS, max_files_per_trigger)
