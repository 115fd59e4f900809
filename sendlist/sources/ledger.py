"""Append-only ledger of request runs.

Progress is never updated in place: every status change appends a small row
to ``channel_runs`` or ``request_runs`` under the ledger folder, with a
sequence number. The current state is derived by reading the log (last write
wins per attribute, see :func:`sendlist.plans.ledger.current_status`), so
writers never rewrite a table that readers may be scanning, and a retried
write only adds a duplicate that the derivation ignores.

Appends are kept in a folder per day. A snapshot covers all days before its
own and the one before, so readers list the folders of a few days only,
however long the log is.
"""

from __future__ import annotations

import datetime as dt
import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlist.schemas import CHANNEL_RUNS, LONG, STR, struct_of
from sendlist.session import list_dirs

REQUEST_RUNS = struct_of(
    ("request_id", LONG),
    ("seq", LONG),
    ("overall_status", STR),
    ("total_rows", LONG),
    ("merged_email_path", STR),
    ("merged_email_rows", LONG),
    ("merged_md5hash_path", STR),
    ("merged_md5hash_rows", LONG),
    ("error", STR),
)

_last_seq = [0]
_seq_lock = threading.Lock()


def next_seq() -> int:
    """Increasing sequence number: wall-clock nanoseconds, strictly increasing within the process."""
    with _seq_lock:
        _last_seq[0] = max(time.time_ns(), _last_seq[0] + 1)
        return _last_seq[0]


def day_folder(seq: int, days_before: int = 0) -> str:
    """The folder of the UTC day on which ``seq`` was given out, or of one some days before."""
    day = dt.datetime.fromtimestamp(seq / 1e9, dt.timezone.utc) - dt.timedelta(days=days_before)
    return f"day-{day:%Y%m%d}"


def append_name(seq: int) -> str:
    """Where an append stands in its table."""
    return f"{day_folder(seq)}/update-{seq}"


def _conform(df: DataFrame, schema) -> DataFrame:
    """Columns of ``schema`` in order: present ones cast, missing ones NULL, ``seq`` stamped when absent."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "seq":
            cols.append(F.lit(next_seq()).alias("seq"))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class LedgerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def channel_path(self) -> str:
        return f"{self.root}/channel_runs"

    @property
    def request_path(self) -> str:
        return f"{self.root}/request_runs"

    def record_channels(self, rows: list[dict]) -> None:
        """Append channel updates: dicts with request_id, channel and any of status, filename, path, row_count, size_bytes."""
        if not rows:
            return
        names = [f.name for f in CHANNEL_RUNS.fields]
        data = [tuple(r.get(n) if n != "seq" else (r.get("seq") or next_seq()) for n in names) for r in rows]
        self._append(self.spark.createDataFrame(data, CHANNEL_RUNS), self.channel_path)

    def record_channel(self, request_id: int, channel: str, **values) -> None:
        self.record_channels([{"request_id": request_id, "channel": channel, **values}])

    def record_request(self, request_id: int, overall_status: str, **values) -> None:
        names = [f.name for f in REQUEST_RUNS.fields]
        row = {"request_id": request_id, "overall_status": overall_status, "seq": next_seq(), **values}
        data = [tuple(row.get(n) for n in names)]
        self._append(self.spark.createDataFrame(data, REQUEST_RUNS), self.request_path)

    @staticmethod
    def _append(df: DataFrame, table: str, coalesce: bool = True) -> None:
        """Each append is its own folder, so concurrent writers never share a commit area."""
        (df.coalesce(1) if coalesce else df).write.mode("error").parquet(f"{table}/{append_name(next_seq())}")

    def append_channels(self, updates: DataFrame) -> None:
        """Append a DataFrame of channel updates (any subset of the columns; ``seq`` defaults to now)."""
        self._append(_conform(updates, CHANNEL_RUNS), self.channel_path, coalesce=False)

    def append_requests(self, updates: DataFrame) -> None:
        """Append a DataFrame of request updates (any subset of the columns; ``seq`` defaults to now)."""
        self._append(_conform(updates, REQUEST_RUNS), self.request_path, coalesce=False)

    def channel_runs(self, appends: list[str] | None = None) -> DataFrame:
        """Channel updates; with ``appends`` only those of the named append folders."""
        if appends is None:
            return self.spark.read.schema(CHANNEL_RUNS).option("recursiveFileLookup", True).parquet(self.channel_path)
        if not appends:
            return self.spark.createDataFrame([], CHANNEL_RUNS)
        return self.spark.read.schema(CHANNEL_RUNS).parquet(*[f"{self.channel_path}/{n}" for n in appends])

    def committed(self, folder: str, pattern: str) -> list[str]:
        """Folders under ``folder`` that fit ``pattern`` and whose write has ended."""
        jvm = self.spark.sparkContext._jvm
        marks = jvm.org.apache.hadoop.fs.Path(f"{folder}/{pattern}/_SUCCESS")
        found = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
        return [status.getPath().getParent().toString() for status in found or []]

    def committed_appends(self, first_day: str = "") -> list[str]:
        """Names of the append folders of channel updates whose write has ended, from the day folder ``first_day`` on."""
        days = sorted(day for day in list_dirs(self.spark, self.channel_path) if day.startswith("day-") and day >= first_day)
        found = self.committed(self.channel_path, f"{{{','.join(days)}}}/update-*") if days else []
        return sorted("/".join(path.rsplit("/", 2)[1:]) for path in found)

    @property
    def snapshot_path(self) -> str:
        return f"{self.root}/channel_snapshots"

    def request_runs(self) -> DataFrame:
        return self.spark.read.schema(REQUEST_RUNS).option("recursiveFileLookup", True).parquet(self.request_path)
