"""Reruns, empty audiences and overlapping writes keep deliveries and ledger in step."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendlist.jobs.streams import transactions_stream_latest
from sendlist.plans import ledger as L
from sendlist.sources import ledger as ledger_source
from sendlist.sources.ledger import LedgerStore, append_name, next_seq


def test_append_that_overlaps_a_snapshot_still_counts(spark, scratch):
    store = LedgerStore(spark, scratch)
    early = next_seq()
    store.record_channel(1, "GREEN", status="Completed")
    L.snapshot_channel_status(store)
    late = spark.createDataFrame([(2, "BLUE", early, "Failed")], "request_id long, channel string, seq long, status string")
    late = late.select("*", *(F.lit(None).cast(t).alias(n) for n, t in (("filename", "string"), ("path", "string"), ("row_count", "long"), ("size_bytes", "long"))))
    late.write.parquet(f"{store.channel_path}/{append_name(early)}")
    assert {(r.request_id, r.status) for r in L.current_channel_status(store).collect()} == {(1, "Completed"), (2, "Failed")}


def test_snapshots_build_on_each_other_and_close_old_days(spark, scratch, monkeypatch):
    store, day = LedgerStore(spark, scratch), 86_400 * 10**9
    clock = [time.time_ns() + day]
    for module in (ledger_source, L):
        monkeypatch.setattr(module, "next_seq", lambda: clock.__setitem__(0, clock[0] + 1) or clock[0])
    for n in range(4):  # an update and a snapshot a day
        store.record_channel(n, "GREEN", status="Completed", row_count=n)
        store.record_channel(0, "GREEN", size_bytes=n)
        L.snapshot_channel_status(store)
        clock[0] += day
    store.record_channel(9, "BLUE", status="Failed")
    listed = []
    read = LedgerStore.channel_runs
    monkeypatch.setattr(LedgerStore, "channel_runs", lambda self, names=None: listed.extend(names or ()) or read(self, names))
    found = {(r.request_id, r.status, r.row_count, r.size_bytes) for r in L.current_channel_status(store).collect()}
    assert found == {(0, "Completed", 0, 3), (1, "Completed", 1, None), (2, "Completed", 2, None), (3, "Completed", 3, None), (9, "Failed", None, None)}
    assert len(listed) == 1 and len(store.committed_appends()) == 9


def test_stream_reads_a_folder_of_parts_and_resumes(spark, sf_small, scratch):
    rows = spark.read.parquet(f"{sf_small}/transactions.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/transactions.parquet")
    rows.write.parquet(f"{scratch}/whole/transactions.parquet")
    first = transactions_stream_latest(spark, scratch).count()
    assert first == transactions_stream_latest(spark, f"{scratch}/whole").count() > 0
    late = rows.filter("dob <= DATE '1970-01-02'").limit(1).select(*(F.lit("new@late.example").alias(c) if c == "email_address" else F.col(c) for c in rows.columns))
    late.write.mode("append").parquet(f"{scratch}/transactions.parquet")
    assert transactions_stream_latest(spark, scratch).count() == first + 1
